"""A byte-level BPE tokenizer that tasks can use without access to its vocabulary file."""

import base64
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from ratebook.llm.batches import chunks, map_batches
from ratebook.llm.corpus import DOCUMENT_KEY_SCHEMA, document_key, sanitize_text

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern: BPE merges apply only within each match. The group of 256 whitespace
# characters does not affect what matches. Without it, the regex engine keeps backtracking state for
# every position in a whitespace run and fails on a run of a million characters.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256})*\s+(?!\S)|\s+"


class Codec:
    """A task-local encoder and decoder that uses the smallest dtype that fits all token ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str, end_token: int):
        self._end = np.array([end_token], np.min_scalar_type(end_token))
        self._encoding = tiktoken.Encoding(
            "corpus",
            pat_str=pattern,
            mergeable_ranks=ranks,
            special_tokens={"<|end|>": end_token},
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode `text` and append the end token, which the text itself can never produce."""
        tokens = self._encoding.encode_to_numpy(text, disallowed_special=())
        return np.concatenate([tokens.astype(self._end.dtype), self._end])

    def decode(self, tokens: list[int]) -> str:
        """Decode `tokens` back to the original text, dropping the trailing end token."""
        return self._encoding.decode(tokens[:-1])


class Tokenizer:
    """Encodes full texts and terminates each with `end_token`, the first id after the vocabulary.

    `path` points to a tiktoken-format ranks file on the driver. It defaults to `DEFAULT_VOCABULARY`
    in the directory given by the TOKENIZER_DIR environment variable.
    """

    def __init__(self, path: str | None = None, pattern: str = SPLIT_PATTERN):
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"give a path, or set TOKENIZER_DIR to find {DEFAULT_VOCABULARY}"
            )
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        entries = map(bytes.split, vocab_path.read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._pattern = pattern
        self.end_token = max(self._ranks.values()) + 1

    def codecs(self, spark: SparkSession) -> Callable[[], Codec]:
        """Broadcast the vocabulary and return a factory that creates a `Codec` inside a task."""
        settings = spark.sparkContext.broadcast(
            (self._ranks, self._pattern, self.end_token)
        )
        return lambda: Codec(*settings.value)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each row, returning its `document` key and `tokens`."""
        codec_factory = self.codecs(docs.sparkSession)

        def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            codec = codec_factory()
            for chunk in chunks(batches):
                yield [
                    chunk["document"],
                    list(map(codec.encode, chunk["text"].to_pylist())),
                ]

        texts = docs.select(document_key(), sanitize_text())
        return map_batches(
            texts, encode_batches, f"{DOCUMENT_KEY_SCHEMA}, tokens array<int>"
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode rows of `document` and `tokens` into `doc_id` and `text`."""
        codec_factory = self.codecs(encoded.sparkSession)

        def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            codec = codec_factory()
            for batch in batches:
                yield [
                    batch["doc_id"],
                    [codec.decode(row.as_py()) for row in batch["tokens"]],
                ]

        doc_tokens = encoded.select("document.doc_id", "tokens")
        return map_batches(doc_tokens, decode_batches, "doc_id bigint, text string")
