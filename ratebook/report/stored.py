"""Persisted report storage, with full rebuilds, refreshes and per-request upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.catalog import job
from ratebook.functions.numbers import sum_or_zero
from ratebook.operators.joins import salted_join, union_all
from ratebook.plans.requests import REJECTED_REQUESTS, STATUS_VALID, with_status
from ratebook.report.blocks import BLOCKS, build_blocks
from ratebook.sources.schemas import REQUESTS
from ratebook.sources.tables import Source, InputTables, open_tables
from ratebook.storage.scratch import materialize, new_scratch_path
from ratebook.storage.store import DEFAULT_BUCKETS, Change, TableStore

# Resubmitting a request rewrites its bucket, so rebuilds scale the bucket count with request rows.
REQUEST_ROWS_PER_BUCKET = 50_000
MAX_BUCKETS = 4096


class Report:
    """Store for the seven report blocks and the valid and rejected requests.

    All nine tables are committed atomically. Readers never see a mix of blocks from different
    runs, and an interrupted run leaves the report unchanged.
    """

    def __init__(self, spark: SparkSession, location: str, version: int | None = None):
        schemas = [*BLOCKS.values(), REQUESTS, REJECTED_REQUESTS]
        self.store = TableStore(
            spark,
            location,
            schemas,
            "request_id",
            sort_by=("slot", "agent_name"),
            version=version,
        )

    def read(self, name: str) -> DataFrame:
        """Read a block, the valid `requests`, or the `rejected_requests` with their status."""
        return self.store.read(name)

    def read_request(self, name: str, request_id: int) -> DataFrame:
        """Read one request's rows from a table, scanning only the bucket that contains them."""
        key_df = self.store.spark.sql("SELECT bigint(?) AS request_id", [request_id])
        df = self.store.read(name, self.store.buckets_of(key_df))
        return df.filter(F.col("request_id") == request_id)

    def rebuild(self, tables: InputTables) -> None:
        """Replace the entire report with the results for the requests in `tables`."""
        results = _build_report_tables(tables)
        num_buckets = (
            DEFAULT_BUCKETS + results[REQUESTS.name].count() // REQUEST_ROWS_PER_BUCKET
        )
        self.store.commit(
            Change(replace=results, bucket_count=min(num_buckets, MAX_BUCKETS))
        )

    def resubmit(self, tables: InputTables) -> None:
        """Upsert the requests in `tables`, leaving all other requests unchanged.

        A request's old rows are all removed, even if its new result is empty or it is now rejected.
        """
        ids_df = _request_ids(tables["requests"])
        buckets = self.store.buckets_of(ids_df)
        replacements = {}
        for name, updates_df in _build_report_tables(tables).items():
            existing_df = self.store.read(name, buckets)
            unchanged_df = salted_join(existing_df, ids_df, ["request_id"], "left_anti")
            replacements[name] = unchanged_df.unionByName(updates_df)
        self.store.commit(Change(replace=replacements, buckets=buckets))

    def control_totals(self) -> DataFrame:
        """Return `row_count` and `value_sum` per request and block, including empty blocks."""
        block_dfs = [
            self.read(name).select(
                "request_id",
                F.lit(name).alias("block"),
                F.lit(True).alias("is_row"),
                block.control_value().alias("value"),
            )
            for name, block in BLOCKS.items()
        ]
        return (
            union_all([*block_dfs, self._request_blocks()])
            .groupBy("request_id", "block")
            .agg(
                F.count("is_row").alias("row_count"), F.sum("value").alias("value_sum")
            )
        )

    def changes_since(self, baseline: Report) -> DataFrame:
        """Return the before, after, added and removed row counts per request and block.

        Rows are compared on all columns, counting duplicates, so a modified row counts as both
        added and removed.
        """
        count_dfs = [
            _compare_row_counts(baseline.read(name), self.read(name)).select(
                "request_id", F.lit(name).alias("block"), "before", "after"
            )
            for name in BLOCKS
        ]
        delta = F.col("after") - F.col("before")
        return (
            union_all([*count_dfs, self._request_blocks()])
            .groupBy("request_id", "block")
            .agg(
                sum_or_zero("before").alias("rows_before"),
                sum_or_zero("after").alias("rows_after"),
                sum_or_zero(F.when(delta > 0, delta)).alias("rows_added"),
                sum_or_zero(F.when(delta < 0, -delta)).alias("rows_removed"),
            )
        )

    def _request_blocks(self) -> DataFrame:
        """Return the cross product of valid requests and block names."""
        block_names = F.explode(F.lit(list(BLOCKS)))
        return self.read(REQUESTS.name).select("request_id", block_names.alias("block"))


@job
def consolidated_report(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Validate the requests, run the seven extracts and store them as one report.

    Any existing report at `target` is fully replaced. Invalid requests are quarantined with their
    rejection reason. Returns control totals per valid request and block, from the stored data.
    """
    report = Report(spark, target or new_scratch_path(spark, "report"))
    report.rebuild(open_tables(spark, source))
    return report.control_totals()


@job
def refresh_report(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Rebuild a stored report from its sources and count the changed rows in each block.

    An interrupted refresh leaves the report unchanged and is safe to retry.
    """
    baseline = Report(spark, target)
    report = Report(spark, target)
    report.rebuild(open_tables(spark, source))
    return report.changes_since(baseline)


@job
def resubmit_requests(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Rerun only the source's requests and upsert their results into a stored report.

    Returns control totals for the entire report, flagging the `resubmitted` requests.
    """
    tables = open_tables(spark, source)
    report = Report(spark, target)
    report.resubmit(tables)
    ids_df = _request_ids(tables["requests"]).withColumn("resubmitted", F.lit(True))
    return (
        report.control_totals()
        .join(ids_df, "request_id", "left")
        .fillna({"resubmitted": False})
    )


def _build_report_tables(tables: InputTables) -> dict[str, DataFrame]:
    """Build every report table for the requests in `tables`, keyed by table name."""
    requests_df = materialize(with_status(tables.checked()["requests"]))
    is_valid = F.col("status") == STATUS_VALID
    valid_df = requests_df.filter(is_valid).drop("status")
    return {
        **build_blocks(tables.replacing(requests=valid_df)),
        REQUESTS.name: valid_df,
        REJECTED_REQUESTS.name: requests_df.filter(~is_valid),
    }


def _request_ids(requests_df: DataFrame) -> DataFrame:
    return requests_df.select("request_id").distinct()


def _compare_row_counts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each distinct row of either DataFrame with its `before` and `after` counts."""
    tagged_dfs = [
        old_df.withColumn("before", F.lit(True)),
        new_df.withColumn("after", F.lit(True)),
    ]
    return (
        union_all(tagged_dfs)
        .groupBy(*old_df.columns)
        .agg(F.count("before").alias("before"), F.count("after").alias("after"))
    )
