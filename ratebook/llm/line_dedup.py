"""Incremental cross-document line deduplication, with support for inserts and deletes.

Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
lowercased. A key is a duplicate if it meets the minimum length and document count. Its lines are
then retained only in its `keeper`, the document with the largest id.

The index tracks exactly which documents reference each key. Sharded cuckoo filters store the
current duplicate keys, at about four bytes each, and prefilter lines before the exact lookup.
Unlike Bloom filters they support deletion, so deleting a document undoes its insertion.

All tables are stored by shard and pruned to a batch's keys before any shuffle. The cost of an
update therefore scales with the documents it changes, not with the size of the index.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.batches import to_utf8_bytes, map_batches, map_chunks, iter_key_runs
from ratebook.llm.corpus import (
    DOCUMENT_KEY_SCHEMA,
    with_join_hint,
    doc_id,
    document_key,
    unique_column_name,
    sanitize_text,
)
from ratebook.llm.cuckoo import CuckooFilter
from ratebook.llm.expressions import index_range, let
from ratebook.llm.sharded_table import ShardedTable
from ratebook.operators.joins import salted_join, colocate_by_key
from ratebook.storage.scratch import materialize

# Keys are stored as SHA-256 digests truncated to this many bytes. The collision probability for a
# trillion keys is about 1e-15.
KEY_BYTES = 16

# The index is resharded above this limit so that a whole shard always fits in a task's memory.
REFERENCES_PER_SHARD = 1 << 22
MIN_SHARDS = 64

_REFERENCES_SCHEMA = "line_key binary, doc_id bigint"
_COUNTS_SCHEMA = "line_key binary, documents bigint, keeper bigint"
_FILTERS_SCHEMA = "shard int, slots binary"
_SETTING_NAMES = ("min_chars", "min_documents", "shards", "n_references")


class _Tables(NamedTuple):
    """Index tables. References are stored by line (`holders`) and by document (`holdings`)."""

    holders: ShardedTable
    holdings: ShardedTable
    counts: ShardedTable
    filters: ShardedTable

    @classmethod
    def empty(cls, spark: SparkSession) -> "_Tables":
        return cls(
            ShardedTable.empty(spark, "line_key", _REFERENCES_SCHEMA),
            ShardedTable.empty(spark, "doc_id", _REFERENCES_SCHEMA),
            ShardedTable.empty(spark, "line_key", _COUNTS_SCHEMA),
            ShardedTable.empty(spark, "shard", _FILTERS_SCHEMA),
        )


@dataclass(frozen=True)
class LineIndex:
    """An index of the documents containing each line. Updates return a new index; this one stays valid.

    An update writes only the affected keys and shards, as a delta on top of the existing tables.
    `save` compacts the deltas into plain tables; call it after a large update or many small ones.
    """

    tables: _Tables
    min_chars: int
    min_documents: int
    shards: int
    n_references: int = 0

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        min_chars: int = 20,
        min_documents: int = 3,
        shards: int = MIN_SHARDS,
    ) -> "LineIndex":
        """Create an empty index.

        A key is a duplicate if it has at least `min_chars` code points and appears in at least
        `min_documents` documents.
        """
        if min_documents < 1 or shards < 1:
            raise ValueError("min_documents and shards must be positive")
        return cls(_Tables.empty(spark), min_chars, min_documents, shards)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LineIndex":
        """Load an index written by `save`."""
        settings = spark.read.parquet(f"{folder}/settings").first().asDict()
        tables = _Tables.empty(spark)._asdict().items()
        loaded = (
            table.load(f"{folder}/{name}", settings["shards"]) for name, table in tables
        )
        return cls(_Tables(*loaded), **settings)

    def save(self, folder: str) -> None:
        """Write the index to a new folder. A partially written index cannot be loaded."""
        for name, table in self.tables._asdict().items():
            table.save(f"{folder}/{name}", self.shards)
        settings = (
            F.lit(getattr(self, name)).cast("bigint").alias(name)
            for name in _SETTING_NAMES
        )
        self.counts.sparkSession.range(1).select(*settings).write.parquet(
            f"{folder}/settings"
        )

    @property
    def counts(self) -> DataFrame:
        """The document count (`documents`) and largest document id (`keeper`) per `line_key`."""
        return self.tables.counts.rows

    @property
    def filters(self) -> DataFrame:
        """The serialized cuckoo filter (`slots`) of each `shard` that has had a duplicate key."""
        return self.tables.filters.rows

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add the lines of `docs` to the index.

        A document counts once per key, even if it is inserted again or several rows share its id.
        Rows with a null id are ignored. To replace a text, delete the document first.
        """
        return self._with_lines(materialize(_extract_line_keys(docs, self.min_chars)))

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """Remove the documents listed in the `doc_id` column. Unknown and null ids are ignored."""
        deleted_ids = materialize(doc_ids.select(doc_id()).distinct())
        decrements = materialize(
            _count_references(self.tables.holdings.matching(deleted_ids))
        )
        affected = materialize(
            self.tables.counts.matching(decrements).join(decrements, "line_key")
        )
        refs_by_line, refs_by_doc = (
            table.without(deleted_ids, "doc_id") for table in self.tables[:2]
        )
        # Only keys whose keeper was deleted need their remaining references scanned.
        n_remaining = F.col("documents") - F.col("count")
        is_keeper_deleted = F.col("keeper") == F.col("largest")
        new_keepers = _count_references(
            refs_by_line.matching(
                affected.filter(is_keeper_deleted & (n_remaining > 0))
            )
        )
        new_keepers = new_keepers.select("line_key", F.col("largest").alias("heir"))
        changes = affected.join(new_keepers, "line_key", "left").select(
            "line_key",
            F.col("documents").alias("before"),
            n_remaining.alias("documents"),
            F.coalesce("heir", "keeper").alias("keeper"),
        )
        n_references = self.n_references - (
            decrements.agg(F.sum("count")).first()[0] or 0
        )
        return self._changed(refs_by_line, refs_by_doc, n_references, changes)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate lines from each row of `docs`, unless that row is the line's keeper.

        Returns `doc_id`, `text` (the retained lines), `n_lines` (the original line count) and
        `dropped` (the zero-based `number` and `line` of each removed line). A null or empty text
        counts as one empty line. A row with all its lines removed is returned with an empty text.
        A row with a null id retains no duplicate lines. Duplicate rows are all returned, texts are
        never truncated, and empty input returns an empty result.
        """
        return self._deduplicated(
            docs, materialize(_extract_line_keys(docs, self.min_chars))
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return all rows and columns of `docs`, with `text` processed as in `deduplicate`."""
        return self._filtered(
            docs, materialize(_extract_line_keys(docs, self.min_chars))
        )

    def _with_lines(self, lines: DataFrame) -> "LineIndex":
        """Add the (line key, document id) references in `lines` that are not yet indexed."""
        incoming_refs = lines.select("line_key", "document.doc_id").dropna()
        existing_refs = self.tables.holdings.matching(incoming_refs)
        new_refs = materialize(
            incoming_refs.distinct().join(
                existing_refs, ["line_key", "doc_id"], "left_anti"
            )
        )
        previous_count = F.coalesce("documents", F.lit(0))
        changes = _count_references(new_refs).join(
            self.tables.counts.matching(new_refs), "line_key", "left"
        )
        changes = changes.select(
            "line_key",
            previous_count.alias("before"),
            (previous_count + F.col("count")).alias("documents"),
            F.greatest("keeper", "largest").alias("keeper"),
        )
        refs_by_line, refs_by_doc = (table.plus(new_refs) for table in self.tables[:2])
        return self._changed(
            refs_by_line, refs_by_doc, self.n_references + new_refs.count(), changes
        )

    def _deduplicated(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        df, result_col = self._with_parts(docs.select(doc_id(), "text"), lines)
        return df.select("doc_id", F.inline(F.array(result_col)))

    def _filtered(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        df, result_col = self._with_parts(docs, lines)
        return df.withColumn("text", F.col(result_col)["text"]).drop(result_col)

    def _with_parts(self, docs: DataFrame, lines: DataFrame) -> tuple[DataFrame, str]:
        """Add a struct of retained and dropped lines. Return the DataFrame and the column name."""
        key_col = unique_column_name(docs, "document")
        result_col = unique_column_name(docs, "parts")
        candidates = materialize(self._probe(lines))
        duplicate_keys = self._repeated(self.tables.counts.near(candidates)).drop(
            "documents"
        )
        confirmed = materialize(
            candidates.groupBy("line_key").count().join(duplicate_keys, "line_key")
        )
        lines_to_drop = (
            salted_join(
                candidates, confirmed.drop("count"), ["line_key"], key_counts=confirmed
            )
            .filter(~F.col("document.doc_id").eqNullSafe(F.col("keeper")))
            .groupBy(F.col("document").alias(key_col))
            .agg(F.sort_array(F.collect_set("number")).alias(result_col))
        )
        line_numbers = F.coalesce(result_col, F.array())
        result = let(
            F.split(sanitize_text(), "\n"),
            lambda text_lines: _drop_lines(text_lines, line_numbers),
        )
        joined = (
            docs.withColumn(key_col, document_key())
            .join(with_join_hint(lines_to_drop), key_col, "left")
            .drop(key_col)
        )
        return joined.withColumn(result_col, result), result_col

    def _repeated(self, counts: DataFrame) -> DataFrame:
        return counts.filter(F.col("documents") >= self.min_documents)

    def _changed(
        self,
        refs_by_line: ShardedTable,
        refs_by_doc: ShardedTable,
        n_references: int,
        changes: DataFrame,
    ) -> "LineIndex":
        """Upsert the changed counts and update the filters for keys that cross the threshold.

        If the index needs more shards, all filters are rebuilt from the counts instead.
        """
        changes = materialize(changes)
        upserts = changes.filter(F.col("documents") > 0).drop("before")
        counts = self.tables.counts.without(changes, "line_key").plus(upserts)
        required_shards = math.ceil(n_references / REFERENCES_PER_SHARD)
        shards = 2 * required_shards if required_shards > self.shards else self.shards
        members = _assign_shards(self._repeated(counts.rows), shards)
        if shards == self.shards:
            was_duplicate, is_duplicate = (
                F.col(name) >= self.min_documents for name in ("before", "documents")
            )
            crossings = _assign_shards(
                changes.filter(was_duplicate != is_duplicate),
                shards,
                is_duplicate.alias("enters"),
            )
            filters = _update_filters(self.tables.filters, crossings, members)
        else:
            filters = _Tables.empty(changes.sparkSession).filters.plus(
                _build_filters(members)
            )
        tables = _Tables(refs_by_line, refs_by_doc, counts, filters)
        return replace(self, tables=tables, shards=shards, n_references=n_references)

    def _probe(self, lines: DataFrame) -> DataFrame:
        """Stream rows through their shard's filter, keeping those that may be duplicates."""
        sharded_lines = _assign_shards(lines, self.shards, "*")
        shard_counts = materialize(sharded_lines.groupBy("shard").count())
        colocated = colocate_by_key(
            sharded_lines,
            self.tables.filters.near(shard_counts),
            ["shard"],
            shard_counts,
        )
        return map_batches(colocated, _probe_filters, lines.schema.toDDL())


def deduplicate_lines(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Index `docs` and deduplicate them against each other; see `LineIndex.deduplicate`."""
    index, lines = _build_index_and_keys(docs, min_chars, min_documents)
    return index._deduplicated(docs, lines)


def remove_duplicate_lines(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return all rows and columns of `docs`, with `text` processed as in `deduplicate_lines`."""
    index, lines = _build_index_and_keys(docs, min_chars, min_documents)
    return index._filtered(docs, lines)


def restore_lines(deduplicated: DataFrame) -> DataFrame:
    """Reinsert the `dropped` lines into `text`, reversing `LineIndex.deduplicate`."""
    line_numbers = F.array_except(
        index_range(F.col("n_lines").cast("int")), F.col("dropped.number")
    )
    lines = F.slice(F.split("text", "\n"), 1, F.size(line_numbers))
    retained_lines = F.zip_with(
        line_numbers,
        lines,
        lambda n, line: F.struct(n.alias("number"), line.alias("line")),
    )
    text = F.array_join(F.sort_array(F.concat(retained_lines, "dropped"))["line"], "\n")
    return deduplicated.withColumn("text", text).drop("n_lines", "dropped")


def _build_index_and_keys(
    docs: DataFrame, min_chars: int, min_documents: int
) -> tuple[LineIndex, DataFrame]:
    """Return a new index of `docs` and their line keys, using a single pass over the texts."""
    index = LineIndex.empty(docs.sparkSession, min_chars, min_documents)
    lines = materialize(_extract_line_keys(docs, min_chars))
    return index._with_lines(lines), lines


def _extract_line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the `document`, `number` and `line_key` of each line whose key meets `min_chars`."""

    def hash_lines(chunk: pa.RecordBatch) -> list:
        lines = pc.split_pattern(pc.ascii_lower(chunk["text"]), "\n")
        keys = pc.ascii_trim_whitespace(lines.flatten())
        eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        row_indices = pc.list_parent_indices(lines).to_numpy()[eligible_indices]
        return [
            chunk["document"].take(row_indices),
            eligible_indices - lines.offsets.to_numpy()[row_indices],
            [
                sha256(key).digest()[:KEY_BYTES]
                for key in to_utf8_bytes(keys.take(eligible_indices))
            ],
        ]

    schema = f"{DOCUMENT_KEY_SCHEMA}, number int, line_key binary"
    return map_chunks(docs.select(document_key(), sanitize_text()), hash_lines, schema)


def _drop_lines(lines: Column, line_numbers: Column) -> Column:
    retained_lines = F.transform(
        F.array_except(index_range(F.size(lines)), line_numbers), lambda n: lines[n]
    )
    dropped_lines = F.transform(
        line_numbers, lambda n: F.struct(n.alias("number"), lines[n].alias("line"))
    )
    return F.struct(
        F.array_join(retained_lines, "\n").alias("text"),
        F.size(lines).cast("bigint").alias("n_lines"),
        dropped_lines.alias("dropped"),
    )


def _count_references(references: DataFrame) -> DataFrame:
    """Return the reference `count` and `largest` document id for each `line_key`."""
    aggregations = F.count("*").alias("count"), F.max("doc_id").alias("largest")
    return references.groupBy("line_key").agg(*aggregations)


def _assign_shards(
    keys: DataFrame, shards: int, *extra_cols: str | Column
) -> DataFrame:
    """Select each key's `shard` and cuckoo filter `hash`, followed by `extra_cols`."""
    shard = F.pmod(F.hash("line_key"), F.lit(shards))
    return keys.select(
        shard.alias("shard"), F.xxhash64("line_key").alias("hash"), *extra_cols
    )


def _update_filters(
    filters: ShardedTable, crossings: DataFrame, members: DataFrame
) -> ShardedTable:
    """Insert or delete keys that crossed the threshold. Rebuild overflowing filters from `members`."""
    updated = materialize(
        crossings.groupBy("shard")
        .cogroup(filters.matching(crossings).groupBy("shard"))
        .applyInArrow(_update_shard_filter, _FILTERS_SCHEMA)
    )
    filters = filters.without(updated, "shard").plus(
        updated.filter(F.col("slots").isNotNull())
    )
    overflowing = updated.filter(F.col("slots").isNull())
    if overflowing.isEmpty():
        return filters
    rebuild_keys = members.join(materialize(overflowing), "shard", "left_semi")
    return filters.plus(_build_filters(rebuild_keys))


def _make_filter_row(keys: pa.Table, slots: bytes | None) -> pa.Table:
    return pa.table(
        {"shard": keys["shard"][:1], "slots": pa.array([slots], pa.binary())}
    )


def _build_filters(members: DataFrame) -> DataFrame:
    return materialize(
        members.groupBy("shard").applyInArrow(_build_shard_filter, _FILTERS_SCHEMA)
    )


def _build_shard_filter(members: pa.Table) -> pa.Table:
    return _make_filter_row(
        members, CuckooFilter.holding(members["hash"].to_numpy()).to_bytes()
    )


def _update_shard_filter(crossings: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply key deletes and inserts to one shard's filter. Return null `slots` on overflow."""
    if not stored.num_rows:
        return _build_shard_filter(crossings)
    shard_filter = CuckooFilter(stored["slots"][0].as_py())
    hashes = crossings["hash"].to_numpy()
    is_insert = crossings["enters"].to_numpy()
    shard_filter.delete(hashes[~is_insert])
    return _make_filter_row(
        crossings,
        shard_filter.to_bytes() if shard_filter.insert(hashes[is_insert]) else None,
    )


def _probe_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    loaded_shard, shard_filter = None, None
    for shard, batch in iter_key_runs(batches, "shard"):
        if batch["slots"][0].is_valid:
            loaded_shard = shard
            shard_filter = CuckooFilter(batch["slots"][0].as_py())
            batch = batch.slice(1)
        if shard == loaded_shard:
            is_candidate = shard_filter.contains(batch["hash"].to_numpy())
            yield batch.drop_columns(["shard", "slots", "hash"]).filter(
                is_candidate
            ).columns
