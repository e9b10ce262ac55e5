"""Versioned Parquet tables with atomic multi-table commits that write only affected buckets."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.functions.periods import coarse_day_filter
from ratebook.session import run_concurrently
from ratebook.sources.schemas import TableSchema
from ratebook.storage.files import StoragePath
from ratebook.storage.versions import Version, VersionedFolder

BUCKETS_CONF_KEY = "spark.ratebook.store.buckets"
DEFAULT_BUCKETS = 8

# After this many appends, a bucket's newer layers are compacted to limit its file count.
MAX_APPENDS = 32

# Writer name recorded for all non-streaming commits.
BATCH_JOB = "a batch job"

# Maps each bucket of a table to the version folders (layers) that hold its rows, oldest first.
Layout = dict[str, list[str]]


@dataclass(frozen=True)
class Change:
    """The changes in a single commit, keyed by table name.

    DataFrames in `replace` overwrite `buckets`, or their entire tables if `buckets` is None.
    DataFrames in `append` are appended to their tables. A full overwrite of every table may
    request a new `bucket_count`.
    """

    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    append: Mapping[str, DataFrame] = field(default_factory=dict)
    buckets: Collection[str] | None = None
    bucket_count: int | None = None


class TableStore:
    """A group of tables bucketed identically on one column.

    `cluster_by` should be a column that localizes changes: a batch of facts touches few process
    dates, and an edit touches few requests. Dates are bucketed by year. Other values are hashed,
    with the bucket count set by `spark.ratebook.store.buckets` at the first commit. A commit writes
    only its own rows and reuses the remaining files from the previous version.

    Tables with an entry in `folds` are merge-on-read: updates are appended, and the merge function
    is applied on read or compaction. It must reduce a key's rows to its current rows regardless of
    order or grouping. Rows within a single commit must already be merged.

    Rows are sorted by `cluster_by`, then by any `sort_by` columns present in the table. Pass
    `version` to time travel to an earlier version of the store.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Iterable[TableSchema],
        cluster_by: str,
        sort_by: Sequence[str] = (),
        version: int | None = None,
        folds: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
    ):
        self.spark = spark
        self._tables = {table.name: table for table in tables}
        self._cluster_by = cluster_by
        self._is_dated = any(
            table.columns[cluster_by] == "date" for table in self._tables.values()
        )
        self._sort_by = sort_by
        self._folds = folds or {}
        self._versions = VersionedFolder(spark, root)
        self._version = (
            self._versions.version(version) if version else self._versions.latest()
        )

    @property
    def root(self) -> str:
        """The store's root directory."""
        return self._versions.root

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._version.number if self._version else 0

    @property
    def writers(self) -> set[str]:
        """The writers that contributed to the current version's data."""
        return (
            set(self._detail("writers", ["an unnamed job"])) if self._version else set()
        )

    def last_batch(self, writer: str) -> int | None:
        """Return the ID of the last micro-batch committed by a streaming writer."""
        return self._detail("batches", {}).get(writer)

    def read(self, name: str, buckets: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of a table or selected buckets. Later commits do not affect it."""
        layout = self._layout(name, buckets)
        unmerged = {
            bucket: folders for bucket, folders in layout.items() if len(folders) > 1
        }
        if name not in self._folds or not unmerged:
            return self._scan(name, layout)
        merged_df = self._scan(
            name, self._layout(name, layout.keys() - unmerged.keys())
        )
        return merged_df.unionByName(self._folds[name](self._scan(name, unmerged)))

    def read_around(self, name: str, rows: DataFrame) -> DataFrame:
        """Read the unmerged rows for the dates in `rows` from a date-clustered store.

        The filter is coarse, so the result may include rows from other dates.
        """
        if not self._version:
            return self.read(name)
        date_col = self._cluster_by
        epoch_day = F.unix_date(F.col(date_col).cast("date"))
        year_by_day = dict(
            rows.select(epoch_day, F.year(date_col)).distinct().collect()
        )
        stored_df = self._scan(
            name, self._layout(name, set(map(str, year_by_day.values())))
        )
        return stored_df.filter(
            coarse_day_filter(date_col, year_by_day.keys() - {None})
        )

    def buckets_of(self, rows: DataFrame) -> set[str] | None:
        """Return the buckets that `rows` map to, or None (all buckets) for an empty store."""
        if not self._version:
            return None
        buckets_df = rows.select(self._bucket(self._detail("bucket_count"))).distinct()
        return {str(row.bucket) for row in buckets_df.collect()}

    def commit(
        self, change: Change, writer: str = BATCH_JOB, batch_id: int | None = None
    ) -> None:
        """Atomically apply a change set to its tables, recording the writer and batch ID."""
        draft = self._versions.draft(self._version)
        dfs = {**change.replace, **change.append}
        replaces_all = (
            change.buckets is None and change.replace.keys() == self._tables.keys()
        )
        base_metadata = (
            {} if replaces_all or not self._version else self._version.details
        )
        types = dict(base_metadata.get("types", {}))
        for name, df in dfs.items():
            # A table's first write determines whether its date columns are dates or timestamps.
            table = replace(
                self._tables[name], columns=types.get(name, self._tables[name].columns)
            )
            validated_df = table.check(df, timed_dates=name not in types)
            types[name] = {
                column: dict(validated_df.dtypes)[column] for column in table.columns
            }
        requested_count = (
            self.spark.conf.get(BUCKETS_CONF_KEY, None) or change.bucket_count
        )
        bucket_count = base_metadata.get("bucket_count") or int(
            requested_count or DEFAULT_BUCKETS
        )
        apply_fn = partial(self._apply, change, draft, self._bucket(bucket_count))
        layouts = {
            **base_metadata.get("tables", {}),
            **run_concurrently(self.spark, dfs, apply_fn),
        }
        folders = {
            folder
            for t in layouts.values()
            for layers in t.values()
            for folder in layers
        }
        self._version = self._versions.publish(
            draft,
            builds_on=folders - {draft.folder},
            bucket_count=bucket_count,
            writers=[writer] if replaces_all else sorted({*self.writers, writer}),
            batches={**self._detail("batches", {}), writer: batch_id},
            types=types,
            tables=layouts,
        )

    def _apply(
        self, change: Change, draft: Version, bucket_col: Column, name: str
    ) -> Layout:
        """Write the changes for one table and return its new layout."""
        layout = self._layout(name)
        if name in change.replace:
            superseded, df = self._layout(name, change.buckets), change.replace[name]
        else:
            buckets_to_compact = [
                bucket for bucket in layout if len(layout[bucket]) >= MAX_APPENDS
            ]
            superseded = {
                bucket: self._newer_layers(name, bucket)
                for bucket in buckets_to_compact
            }
            df = change.append[name]
            if superseded:
                df = df.unionByName(self._scan(name, superseded))
                df = self._folds[name](df) if name in self._folds else df
        new_layout = {
            bucket: [
                folder for folder in folders if folder not in superseded.get(bucket, ())
            ]
            for bucket, folders in layout.items()
        }
        for bucket in self._write(
            name, df, bucket_col, f"{self._versions.path(draft)}/{name}"
        ):
            new_layout[bucket] = [*new_layout.get(bucket, ()), draft.folder]
        return {bucket: folders for bucket, folders in new_layout.items() if folders}

    def _newer_layers(self, name: str, bucket: str) -> list[str]:
        """Select layers to compact, skipping old ones larger than all later layers combined."""
        folders = self._layout(name)[bucket]
        sizes = [
            StoragePath(self.spark, self._path(name, bucket, f)).size() for f in folders
        ]
        start = 0
        while start < len(folders) // 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        return folders[start:]

    def _write(
        self, name: str, rows: DataFrame, bucket_col: Column, path: str
    ) -> list[str]:
        """Write rows partitioned by bucket and return the buckets written.

        Skewed buckets are split across multiple files.
        """
        table = self._tables[name]
        sort_cols = [column for column in self._sort_by if column in table.columns]
        (
            rows.selectExpr(*table.columns)
            .select("*", bucket_col)
            .hint("rebalance", self._cluster_by if self._is_dated else "bucket")
            .sortWithinPartitions("bucket", self._cluster_by, *sort_cols)
            .write.partitionBy("bucket")
            .parquet(path)
        )
        entries = StoragePath(self.spark, path).children()
        return [
            entry.removeprefix("bucket=")
            for entry in entries
            if entry.startswith("bucket=")
        ]

    def _scan(self, name: str, layout: Layout) -> DataFrame:
        columns = self._detail("types", {}).get(name, self._tables[name].columns)
        paths = [
            self._path(name, bucket, folder)
            for bucket in layout
            for folder in layout[bucket]
        ]
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {column}"
                for column, dtype in columns.items()
            )
            return self.spark.range(0).selectExpr(*null_exprs).filter(F.lit(False))
        return self.spark.read.schema(TableSchema(name, columns).ddl).parquet(*paths)

    def _bucket(self, bucket_count: int) -> Column:
        if self._is_dated:
            return F.coalesce(F.year(self._cluster_by), F.lit(0)).alias("bucket")
        return F.pmod(F.xxhash64(self._cluster_by), F.lit(bucket_count)).alias("bucket")

    def _path(self, name: str, bucket: str, folder: str) -> str:
        return f"{self.root}/{folder}/{name}/bucket={bucket}"

    def _layout(self, name: str, buckets: Collection[str] | None = None) -> Layout:
        layout = self._detail("tables", {}).get(name, {})
        return {
            bucket: layout[bucket]
            for bucket in layout
            if buckets is None or bucket in buckets
        }

    def _detail(self, key: str, default: Any = None) -> Any:
        return self._version.details.get(key, default) if self._version else default
