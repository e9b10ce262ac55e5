"""Unigram language model with add-one (Laplace) smoothing, used as a baseline for other models.

Text is tokenized into words, with A-Z lowercased, followed by a single end token.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.batches import LOWERCASE_TABLE, Items, iter_word_slices
from ratebook.llm.frequencies import count_items, collect_most_common, sum_common_items

# Words are never empty, so the end token cannot collide with one.
END_TOKEN = ""

# Longer words are never broadcast, which bounds the broadcast size in bytes as well as in words.
MAX_BROADCAST_WORD_BYTES = 40


@dataclass(frozen=True)
class UnigramModel:
    """Training token frequencies (`item`, `count`), total token count and vocabulary size."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int

    @classmethod
    def train(cls, docs: DataFrame) -> "UnigramModel":
        """Count the tokens in all rows, including duplicate rows."""
        counts = count_items(docs, _iter_tokens, "string")
        total_tokens, vocab_size = counts.agg(F.sum("count"), F.count("*")).first()
        return cls(counts, total_tokens or 0, vocab_size)

    def score(self, docs: DataFrame, max_broadcast_words: int = 500_000) -> DataFrame:
        """Compute `n_tokens`, `n_known` (in-vocabulary tokens) and `log10_probability` per row.

        The result also includes `doc_id` and the `document` key. Rows are scored independently,
        regardless of id. A null or empty text yields only the end token. Long texts are processed
        in slices, and empty input gives an empty result. `max_broadcast_words` only affects
        performance.
        """
        weights = self.counts.withColumn("value", F.log10(F.col("count") + 1))
        broadcastable_weights = weights.filter(
            F.octet_length("item") <= MAX_BROADCAST_WORD_BYTES
        )
        partial_sums = sum_common_items(
            docs,
            _iter_tokens,
            "string",
            collect_most_common(broadcastable_weights, max_broadcast_words),
        )
        log_normalizer = F.col("n_items") * F.log10(
            F.lit(self.tokens + self.distinct_tokens + 1)
        )
        return partial_sums.totals(weights.select("item", "value")).select(
            "document",
            "document.doc_id",
            F.col("n_items").alias("n_tokens"),
            F.col("n_found").alias("n_known"),
            (F.col("sum") - log_normalizer).alias("log10_probability"),
        )


def _iter_tokens(texts: pa.Array) -> Iterator[Items]:
    """Yield tokens one slice at a time, appending every text's end token to the last slice."""
    for words, row_idx, _, is_last in iter_word_slices(texts, LOWERCASE_TABLE):
        end_token_row_idx = np.arange(len(texts) if is_last else 0)
        tokens = pa.concat_arrays([words, pa.repeat(END_TOKEN, len(end_token_row_idx))])
        yield Items(tokens, np.concatenate([row_idx, end_token_row_idx]))
