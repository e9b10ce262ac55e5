"""Text scoring with prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

The model predicts each byte from the longest context seen in training. If the byte never followed
that context, the model applies an escape probability and backs off to a context one byte shorter,
excluding the bytes that the longer context would have predicted. The empty context backs off to a
uniform distribution over all bytes.

The context trie is stored as a table with one row per node, so it can scale to any size. Two
properties reduce trie traversal to a join and a sum. First, a node's symbols are a subset of its
parent's, so exclusion contributes one factor per node, which is included in its `escape`. Second, a
symbol's `gain` is its log probability in a node minus its log probability in the parent. A byte's
log probability is therefore the uniform log probability plus, for each node on its path, the gain
if the node contains the symbol or the escape otherwise.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm.batches import Items, get_utf8_buffer
from ratebook.llm.frequencies import count_items, collect_most_common, sum_common_items
from ratebook.operators.joins import salted_join
from ratebook.storage.scratch import materialize

ALPHABET_SIZE = 256
UNIFORM_LOG_PROB = -math.log10(ALPHABET_SIZE)

# This byte never occurs in UTF-8. It pads the initial context and marks the end of a text.
BOUNDARY_BYTE = b"\xff"

# An n-gram (a context plus its symbol) must fit in one positive 64-bit integer.
MAX_ORDER = 6

# Maximum number of n-grams a task holds in memory at once, regardless of text length.
GRAMS_AT_ONCE = 1 << 19

# Maps each escape method to (symbol count discount, constant escape weight, escape weight per
# distinct symbol in the context).
ESCAPE_METHODS = {"A": (0.0, 1.0, 0.0), "C": (0.0, 0.0, 1.0), "D": (0.5, 0.0, 0.5)}


@dataclass(frozen=True)
class PpmModel:
    """A pretrained PPM model over UTF-8 bytes, with A-Z lowercased.

    `trie` can be saved as a table and passed back with the same `order` to restore the model.
    """

    trie: DataFrame
    order: int

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 4, escape_method: str = "D"
    ) -> "PpmModel":
        """Train on every context of up to `order` bytes in all rows, including duplicates.

        The trie is not pruned. Empty input produces a uniform distribution over all bytes.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must be between 0 and {MAX_ORDER}")
        if escape_method not in ESCAPE_METHODS:
            raise ValueError(
                f"escape_method must be one of {', '.join(ESCAPE_METHODS)}"
            )
        gram_counts = count_items(docs, partial(_extract_ngrams, order=order), "bigint")
        nodes = materialize(
            _with_contexts(gram_counts, order)
            .groupBy("depth", "context", "symbol")
            .agg(F.sum("count").alias("count"))
            .groupBy("depth", "context")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("symbol", "count"))).alias(
                    "counts"
                )
            )
        )
        return cls(materialize(_with_probabilities(nodes, escape_method)), order)

    def score(self, docs: DataFrame, broadcast_grams: int = 500_000) -> DataFrame:
        """Compute `n_symbols`, `log10_probability`, `code_bits` and `bits_per_symbol` per row.

        The result also includes `doc_id` and the `document` key. Symbols are the text's bytes plus
        an end marker, so a null or empty text has one symbol. Rows are scored independently,
        regardless of their ids. Long texts are processed in slices, and empty input returns an
        empty result. `broadcast_grams` only affects performance: it limits how many of the most
        frequent trie leaves are broadcast for lookup without a join.
        """
        leaves = self._leaves()
        common_grams = collect_most_common(leaves, broadcast_grams)
        sums = sum_common_items(
            docs, partial(_extract_ngrams, order=self.order), "bigint", common_grams
        )
        # Score each distinct rare n-gram once. Only those with no matching leaf need a traversal.
        rare_counts = sums.rare().groupBy("item").count()
        rare_grams = materialize(rare_counts.join(leaves.drop("count"), "item", "left"))
        unseen_grams = rare_grams.filter(F.col("value").isNull()).select("item")
        log_probs = (
            rare_grams.dropna().drop("count").unionByName(self._walked(unseen_grams))
        )
        totals = sums.totals(log_probs, rare_counts=rare_grams)
        log10_probability = F.col("sum")
        code_bits = log10_probability * -math.log2(10)
        return totals.select(
            "document",
            "document.doc_id",
            F.col("n_items").alias("n_symbols"),
            log10_probability.alias("log10_probability"),
            code_bits.alias("code_bits"),
            (code_bits / F.col("n_items")).alias("bits_per_symbol"),
        )

    def _walked(self, grams: DataFrame) -> DataFrame:
        """Compute the log probability (`value`) of each n-gram `item` by traversing the trie."""
        paths = _with_contexts(grams, self.order)
        nodes = self.trie.select("depth", "context", "gains", "escape")
        term = F.coalesce(
            F.try_element_at("gains", F.col("symbol")), "escape", F.lit(0.0)
        )
        path_nodes = salted_join(paths, nodes, ["depth", "context"], "left")
        return path_nodes.groupBy("item").agg(
            (UNIFORM_LOG_PROB + F.sum(term)).alias("value")
        )

    def _leaves(self) -> DataFrame:
        """Return the leaf n-grams, which need no escape, with their count and log probability."""
        edges = self.trie.filter(F.col("depth") == self.order).select(
            "context", "discount", "mass", F.explode("counts").alias("symbol", "count")
        )
        return edges.select(
            (F.col("context") * ALPHABET_SIZE + F.col("symbol")).alias("item"),
            "count",
            F.log10((F.col("count") - F.col("discount")) / F.col("mass")).alias(
                "value"
            ),
        )


def _extract_ngrams(texts: pa.Array, order: int) -> Iterator[Items]:
    """Yield n-grams as integers, with the symbol in the lowest byte and its context above it."""
    data, offsets = get_utf8_buffer(texts)
    # Pad each text with seven leading boundary bytes and one trailing boundary byte, so an 8-byte
    # window ending at any of its symbols never overlaps another text.
    padding, stream = BOUNDARY_BYTE * 7, bytearray()
    for start, stop in pairwise(offsets):
        stream += padding
        stream += data[start:stop]
        stream += BOUNDARY_BYTE
    padded_offsets = offsets + 8 * np.arange(len(offsets))
    n_windows = len(stream) - 7
    for start in range(0, n_windows, GRAMS_AT_ONCE):
        stop = min(start + GRAMS_AT_ONCE, n_windows)
        grams = np.ndarray(
            stop - start, ">i8", stream[start : stop + 7].lower(), strides=1
        )
        starts, ends = (
            np.clip(pos, start, stop)
            for pos in (padded_offsets[:-1], padded_offsets[1:] - 7)
        )
        spans = zip((starts - start).tolist(), (ends - start).tolist())
        grams = np.concatenate(
            [grams[begin:end] for begin, end in spans], dtype=np.int64
        )
        grams &= ALPHABET_SIZE ** (order + 1) - 1
        yield Items(pa.array(grams), np.repeat(np.arange(len(texts)), ends - starts))


def _with_contexts(grams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram `item` into one row per trie `depth`, with its `context` and `symbol`."""
    return (
        grams.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(order))))
        .withColumn("context", _last_bytes(F.shiftright("item", 8), F.col("depth")))
        .withColumn("symbol", (F.col("item") % ALPHABET_SIZE).cast("int"))
    )


def _last_bytes(context: Column, n_bytes: Column) -> Column:
    return context.bitwiseAND(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), n_bytes * 8) - 1
    )


def _with_probabilities(nodes: DataFrame, escape_method: str) -> DataFrame:
    """Add `gains` and `escape`. A node has at most 256 children, so the join has no hot key."""
    discount, escape_constant, escape_per_symbol = ESCAPE_METHODS[escape_method]
    n_symbols = F.size("counts")
    escape_weight = escape_constant + escape_per_symbol * n_symbols
    total = F.aggregate(
        F.map_values("counts"), F.lit(0.0), lambda acc, count: acc + count
    )
    with_mass = nodes.withColumn("mass", total - discount * n_symbols + escape_weight)
    parents = with_mass.select(
        (F.col("depth") + 1).alias("depth"),
        F.col("context").alias("parent"),
        F.col("counts").alias("parent_counts"),
        F.col("mass").alias("parent_mass"),
    )
    parent_depth = F.greatest(F.col("depth") - 1, F.lit(0))
    children = with_mass.withColumn(
        "parent", _last_bytes(F.col("context"), parent_depth)
    )

    # The root's parent is the uniform distribution, which gives every byte a weight of one.
    parent_mass = F.coalesce("parent_mass", F.lit(float(ALPHABET_SIZE)))

    def get_parent_weight(symbol: Column) -> Column:
        return F.coalesce(
            F.try_element_at("parent_counts", symbol) - discount, F.lit(1.0)
        )

    def compute_gain(symbol: Column, count: Column) -> Column:
        return F.log10(
            (count - discount) / F.col("mass") * parent_mass / get_parent_weight(symbol)
        )

    excluded_mass = F.aggregate(
        F.map_keys("counts"),
        F.lit(0.0),
        lambda acc, symbol: acc + get_parent_weight(symbol),
    )
    escape = escape_weight / F.col("mass") * parent_mass / (parent_mass - excluded_mass)
    return children.join(parents, ["depth", "parent"], "left").select(
        "depth",
        "context",
        "counts",
        "mass",
        F.lit(discount).alias("discount"),
        F.transform_values("counts", compute_gain).alias("gains"),
        F.log10(escape).alias("escape"),
    )
