"""Pack documents into training sequences of several allowed lengths.

Uses best-fit decreasing for variable-sized bin packing (Friesen and Langston, 1986; Kang and Park,
2003). Pieces are placed longest first, each in the open sequence that it fits most tightly,
regardless of that sequence's length. If none has capacity, a new sequence is opened at the length
with the lowest cost per token. Finally, each sequence is downsized to the cheapest length that
holds its contents.

A document is split only if it exceeds the maximum length. Pieces are hash-partitioned into shards
of bounded size, which are packed independently. Text is tokenized once and the tokens are shuffled
once, using the smallest integer type that fits the vocabulary.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.batches import (
    to_list_array,
    chunks,
    get_utf8_buffer,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
)
from ratebook.llm.corpus import document_key, sanitize_text
from ratebook.llm.tokens import Tokenizer
from ratebook.session import get_shuffle_partitions
from ratebook.storage.scratch import materialize

# Cost of a training step by sequence length, in tokens: a fixed overhead, a linear term for the
# tokens, and a quadratic term for attention.
SEQUENCE_COSTS = MappingProxyType(
    {
        length: 512 + length + length**2 / 32768
        for length in (512, 1024, 2048, 4096, 8192)
    }
)

# Approximate number of tokens in each output batch of a task.
TOKENS_AT_ONCE = 1 << 19

_SEQUENCES_PER_SHARD = 1 << 32

# The unique key of a piece, and the metadata that a sequence stores for each of its pieces.
_PIECE_KEY_COLUMNS = ("doc_id", "text_hash", "copy", "token_start")
_PIECE_COLUMNS = (*_PIECE_KEY_COLUMNS, "n_tokens", "offset")
_SEQUENCES_SCHEMA = (
    "sequence_id bigint, sequence_length bigint, n_tokens bigint, tokens array<int>,"
    f" pieces array<struct<{', '.join(f'{name}: bigint' for name in _PIECE_COLUMNS)}>>"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    shard_pieces: int = 4096,
) -> DataFrame:
    """Tokenize `docs` and pack all tokens into sequences whose lengths are keys of `costs`.

    Returns one row per sequence, ready for training. Its `tokens` are padded from `n_tokens` to
    `sequence_length` with the end token. `pieces` lists, in order, each piece's source document
    (`doc_id`, `text_hash`, `copy`), token range (`token_start`, `n_tokens`) and `offset` in the
    sequence, so that attention can be masked between pieces.

    Null or empty text yields only the end token, and long text is split into several pieces.
    Duplicate rows are all packed, as `copy` 0, 1 and so on. Ties are broken by ID, so the result
    does not depend on input partitioning. An empty table yields no sequences.
    """
    if not costs or min(costs) < 1 or min(costs.values()) <= 0 or shard_pieces < 1:
        raise ValueError(
            "sequence lengths, their costs and shard_pieces must be positive"
        )
    costs, max_length, end_token = dict(costs), max(costs), tokenizer.end_token
    texts = docs.select(document_key(), sanitize_text())
    # A token is at least one byte, which gives an upper bound on the piece count without tokenizing.
    max_pieces = F.sum(F.floor(F.octet_length("text") / max_length) + 1).alias("pieces")
    doc_stats = materialize(
        texts.groupBy("document").agg(F.count("*").alias("copies"), max_pieces)
    )
    n_pieces, max_copies = doc_stats.agg(F.sum("pieces"), F.max("copies")).first()
    n_shards = math.ceil((n_pieces or 1) / shard_pieces)
    numbered_texts = texts.withColumn("copy", F.lit(0))
    if (max_copies or 0) > 1:
        duplicate_counts = materialize(
            doc_stats.filter(F.col("copies") > 1).drop("pieces")
        )
        unique_texts = numbered_texts.join(duplicate_counts, "document", "left_anti")
        numbered_texts = unique_texts.unionByName(
            _expand_duplicates(texts, duplicate_counts, shard_pieces)
        )

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_shard(pa.Table.from_batches(batches), costs, end_token)

    shard_id = F.pmod(F.xxhash64(*_PIECE_KEY_COLUMNS), F.lit(n_shards)).cast("int")
    return (
        _pieces(numbered_texts, tokenizer, max_length)
        .withColumn("shard", shard_id)
        .repartitionById(
            min(n_shards, get_shuffle_partitions(docs.sparkSession)), "shard"
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, _SEQUENCES_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece with its metadata, `sequence_id`, `sequence_length` and `tokens`."""
    tokens = F.slice(
        "tokens", F.col("piece.offset") + 1, F.col("piece.n_tokens")
    ).alias("tokens")
    pieces = sequences.withColumn("piece", F.explode("pieces"))
    return pieces.select("piece.*", "sequence_id", "sequence_length", tokens)


def unpack_documents(sequences: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Reconstruct the `doc_id` and `text` of each packed row. Null text becomes an empty string."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("token_start", "tokens")))
    return tokenizer.decode(
        explode_pieces(sequences)
        .groupBy(F.struct("doc_id", "text_hash").alias("document"), "copy")
        .agg(F.flatten(sorted_pieces["tokens"]).alias("tokens"))
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list, list, list]:
    """Pack `sizes` in order. Return each item's sequence and offset, and each sequence's length."""
    assignments, offsets, token_counts = [], [], []
    open_by_capacity: list[tuple[int, int]] = []
    remaining_tokens = sum(sizes)
    for size in sizes:
        best_fit_index = bisect_left(open_by_capacity, (size, 0))
        if best_fit_index < len(open_by_capacity):
            capacity, sequence_index = open_by_capacity.pop(best_fit_index)
        else:
            capacity = _cheapest_length(costs, size, remaining_tokens)
            sequence_index = len(token_counts)
            token_counts.append(0)
        assignments.append(sequence_index)
        offsets.append(token_counts[sequence_index])
        token_counts[sequence_index] += size
        remaining_tokens -= size
        if capacity > size:
            insort(open_by_capacity, (capacity - size, sequence_index))
    return (
        assignments,
        offsets,
        [_cheapest_length(costs, count, count) for count in token_counts],
    )


def _cheapest_length(costs: Mapping[int, float], needed: int, available: int) -> int:
    """Return the length >= `needed` with the lowest cost per token, given `available` tokens."""
    candidates = sorted(length for length in costs if length >= needed)
    return min(candidates, key=lambda length: costs[length] / min(length, available))


def _expand_duplicates(
    texts: DataFrame, duplicate_counts: DataFrame, batch_size: int
) -> DataFrame:
    """Regenerate duplicate rows with a `copy` index, in batches that are spread across tasks."""
    first_copy = F.col("first_copy")
    last_copy = F.col("copies") - 1
    return (
        texts.join(duplicate_counts, "document")
        .distinct()
        .withColumn(
            "first_copy", F.explode(F.sequence(F.lit(0), last_copy, F.lit(batch_size)))
        )
        .repartition(get_shuffle_partitions(texts.sparkSession), "document", first_copy)
        .withColumn(
            "copy",
            F.explode(
                F.sequence(first_copy, F.least(first_copy + batch_size - 1, last_copy))
            ),
        )
        .drop("copies", "first_copy")
    )


def _pieces(texts: DataFrame, tokenizer: Tokenizer, max_length: int) -> DataFrame:
    """Tokenize each text and split it into pieces of up to `max_length`, with binary `tokens`."""
    codec_factory = tokenizer.codecs(texts.sparkSession)

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        codec = codec_factory()
        for chunk in chunks(batches):
            pieces = [
                (row_index, start, tokens[start : start + max_length])
                for row_index, tokens in enumerate(
                    map(codec.encode, chunk["text"].to_pylist())
                )
                for start in range(0, len(tokens), max_length)
            ]
            row_indices, starts, tokens = map(list, zip(*pieces))
            key_columns = chunk.drop_columns("text").take(row_indices).columns
            yield [
                *key_columns,
                starts,
                list(map(len, tokens)),
                [piece.tobytes() for piece in tokens],
            ]

    schema = ", ".join(f"{name} bigint" for name in (*_PIECE_KEY_COLUMNS, "n_tokens"))
    return map_batches(
        texts.select("document.*", "copy", "text"),
        tokenize_and_split,
        f"{schema}, tokens binary",
    )


def _pack_shard(
    shard: pa.Table, costs: Mapping[int, float], end_token: int
) -> Iterator[pa.RecordBatch]:
    """Pack the pieces of one shard and yield batches of padded sequences."""
    shard = shard.sort_by(
        [("n_tokens", "descending"), *((c, "ascending") for c in _PIECE_KEY_COLUMNS)]
    )
    assignments, offsets, lengths = map(
        np.array, pack_best_fit(shard["n_tokens"].to_pylist(), costs)
    )
    shard = shard.append_column("offset", [offsets])
    sort_indices = np.lexsort((offsets, assignments))
    first_id = shard["shard"][0].as_py() * _SEQUENCES_PER_SHARD
    piece_counts = np.bincount(assignments)
    piece_starts = lengths_to_offsets(piece_counts)
    batch_size = max(TOKENS_AT_ONCE // max(costs), 1)

    for low, high in pairwise([*range(0, len(lengths), batch_size), len(lengths)]):
        pieces = (
            shard.take(sort_indices[piece_starts[low] : piece_starts[high]])
            .combine_chunks()
            .to_batches()[0]
        )
        token_counts = np.add.reduceat(
            pieces["n_tokens"].to_numpy(), piece_starts[low:high] - piece_starts[low]
        )
        sequence_starts = lengths_to_offsets(lengths[low:high])
        tokens = np.full(sequence_starts[-1], end_token, np.int32)
        token_bytes, _ = get_utf8_buffer(pieces["tokens"])
        tokens[concat_ranges(sequence_starts[:-1], token_counts)] = np.frombuffer(
            token_bytes, np.min_scalar_type(end_token)
        )
        yield pa.record_batch(
            {
                "sequence_id": first_id + np.arange(low, high),
                "sequence_length": lengths[low:high],
                "n_tokens": token_counts,
                "tokens": to_list_array(tokens, lengths[low:high]),
                "pieces": to_list_array(
                    pieces.select(_PIECE_COLUMNS).to_struct_array(),
                    piece_counts[low:high],
                ),
            }
        )
