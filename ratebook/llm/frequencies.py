"""Count item frequencies in a corpus and sum per-item values for each document.

A few frequent items account for most of any text, so they are looked up map-side in a broadcast
table of bounded size. Only rare items are shuffled for an exact join, pre-aggregated into counts
per document and item.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.batches import (
    HASH_MULTIPLIER,
    Items,
    to_list_array,
    chunks,
    hash_words,
    map_batches,
    small_batches,
)
from ratebook.llm.corpus import DOCUMENT_KEY_SCHEMA, document_key, sanitize_text
from ratebook.operators.joins import salted_join, union_all
from ratebook.storage.scratch import materialize

# A task merges and flushes its buffer at PENDING_COUNTS entries, in batches of COUNTS_PER_BATCH.
PENDING_COUNTS = 1 << 19
COUNTS_PER_BATCH = 1 << 15

_BUCKET_BITS = 20

# Splits an array of texts into items, yielded in batches of bounded size.
Splitter = Callable[[pa.Array], Iterable[Items]]


class ItemSums(NamedTuple):
    """Partial aggregates from `sum_common_items`, with one or more `parts` per input row."""

    parts: DataFrame

    def rare(self) -> DataFrame:
        """Return each `item` missing from the broadcast table, with its `row` and `occurrences`."""
        return self.parts.select("row", F.inline("rare"))

    def totals(
        self, values: DataFrame, rare_counts: DataFrame | None = None
    ) -> DataFrame:
        """Join each rare item's `value` and return `document`, `n_items`, `n_found` and `sum` per row.

        `rare_counts` optionally provides the number of rows in `rare` for each `item`.
        """
        matched = salted_join(
            self.rare(), values, ["item"], "left", rare_counts
        ).filter(F.col("value").isNotNull())
        occurrences = F.col("occurrences")
        rare_sums = matched.select(
            "row",
            occurrences.alias("n_found"),
            (occurrences * F.col("value")).alias("sum"),
        )
        # Flatten the document key so all aggregates are numeric, avoiding a sort-based aggregation.
        return (
            union_all(
                [
                    self.parts.select("*", "document.*").drop("document", "rare"),
                    rare_sums,
                ]
            )
            .groupBy("row")
            .agg(
                F.struct(*(F.max(c).alias(c) for c in ("doc_id", "text_hash"))).alias(
                    "document"
                ),
                *(F.sum(name).alias(name) for name in ("n_items", "n_found", "sum")),
            )
            .drop("row")
        )


def count_items(docs: DataFrame, split: Splitter, item_type: str) -> DataFrame:
    """Return a materialized DataFrame of each `item` produced by `split` and its total `count`."""

    def merge_counts(pending: list[pa.StructArray]) -> list[list[pa.Array]]:
        table = pa.Table.from_struct_array(pa.chunked_array(pending))
        totals = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        return [batch.columns for batch in totals.to_batches(COUNTS_PER_BATCH)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        pending = []
        for chunk in chunks(batches):
            for items, _ in split(chunk["text"]):
                pending.append(pc.value_counts(items))
                if sum(map(len, pending)) >= PENDING_COUNTS:
                    yield from merge_counts(pending)
                    pending = []
        if pending:
            yield from merge_counts(pending)

    partial_counts = map_batches(
        docs.select(sanitize_text()), count_partition, f"item {item_type}, count bigint"
    )
    with small_batches(docs.sparkSession):
        return materialize(
            partial_counts.groupBy("item").agg(F.sum("count").alias("count"))
        )


def collect_most_common(table: DataFrame, limit: int) -> pa.Table:
    """Collect `item` and `value` for up to `limit` top rows, using a power-of-two `count` cutoff."""
    bit_length = F.length(F.bin("count"))
    min_bits, total_rows = 64, 0
    for n_bits, n_rows in sorted(
        table.groupBy(bit_length).count().collect(), reverse=True
    ):
        total_rows += n_rows
        if total_rows > limit:
            break
        min_bits = n_bits
    return table.filter(bit_length >= min_bits).select("item", "value").toArrow()


def sum_common_items(
    docs: DataFrame, split: Splitter, item_type: str, common_items: pa.Table
) -> ItemSums:
    """For each row of `docs`, sum the values found in `common_items` and count unmatched items."""
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        _Lookup.of(common_items)
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in chunks(batches):
            for items, rows in split(chunk["text"]):
                nonempty_rows, *aggregates = broadcast_lookup.value.sum_by_row(
                    items, rows
                )
                yield [
                    chunk["row"].take(nonempty_rows),
                    chunk["document"].take(nonempty_rows),
                    *aggregates,
                ]

    schema = (
        f"row bigint, {DOCUMENT_KEY_SCHEMA}, n_items bigint, n_found bigint, sum double,"
        f" rare array<struct<item: {item_type}, occurrences: bigint>>"
    )
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), document_key(), sanitize_text()
    )
    with small_batches(docs.sparkSession):
        return ItemSums(materialize(map_batches(texts, sum_partition, schema)))


class _Lookup(NamedTuple):
    """A hash table of items sorted by hash, with the start offset of each bucket.

    It is stored in flat arrays, so tasks can use it without rebuilding an index.
    """

    firsts: np.ndarray
    hashes: np.ndarray
    items: pa.Array
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Lookup":
        hashes = _hash_items(table["item"].combine_chunks())
        sorted_table = table.take(np.argsort(hashes))
        # Append a sentinel that matches no item so that every probe terminates.
        hashes = np.append(np.sort(hashes), np.uint64(2**64 - 1))
        items = pa.concat_arrays(
            [*sorted_table["item"].chunks, pa.nulls(1, table["item"].type)]
        )
        bucket_offsets = np.searchsorted(
            _assign_buckets(hashes), np.arange(1 << _BUCKET_BITS)
        ).astype(np.int32)
        return cls(
            bucket_offsets,
            hashes,
            items,
            np.append(sorted_table["value"].to_numpy(), 0.0),
        )

    def sum_by_row(self, items: pa.Array, rows: np.ndarray) -> list:
        """Return the indices of non-empty rows and their `n_items`, `n_found`, `sum` and `rare`."""
        slots = self._places(_hash_items(items))
        misses = np.flatnonzero(
            pc.not_equal(self.items.take(slots), items).fill_null(True)
        )
        slots[misses] = len(self.values) - 1
        encoded = items.take(misses).dictionary_encode()
        packed_keys = rows[misses] << 32 | encoded.indices.to_numpy()
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        rare_items = pa.StructArray.from_arrays(
            [encoded.dictionary.take(packed_keys & 0xFFFFFFFF), counts],
            ["item", "occurrences"],
        )
        n_items = np.bincount(rows)
        nonempty_rows = np.flatnonzero(n_items)
        return [
            nonempty_rows,
            n_items[nonempty_rows],
            (n_items - np.bincount(rows[misses], minlength=len(n_items)))[
                nonempty_rows
            ],
            np.bincount(rows, self.values[slots])[nonempty_rows],
            to_list_array(
                rare_items,
                np.bincount(packed_keys >> 32, minlength=len(n_items))[nonempty_rows],
            ),
        ]

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        slots = self.firsts[_assign_buckets(hashes)].astype(np.int64)
        unresolved = np.flatnonzero(self.hashes[slots] < hashes)
        while len(unresolved):
            slots[unresolved] += 1
            unresolved = unresolved[self.hashes[slots[unresolved]] < hashes[unresolved]]
        return slots


def _hash_items(items: pa.Array) -> np.ndarray:
    if pa.types.is_integer(items.type):
        return items.to_numpy().view(np.uint64) * HASH_MULTIPLIER
    return hash_words(items)


def _assign_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _BUCKET_BITS)).view(np.int64)
