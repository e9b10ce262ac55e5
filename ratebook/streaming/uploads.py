"""Streaming aggregations over the upload log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.catalog import job
from ratebook.functions.logic import all_not_null
from ratebook.functions.tariffs import is_eligible_upload, is_late
from ratebook.operators.sessions import merge_sessions, session_time_bucket
from ratebook.plans.uploads import (
    eligible_uploads,
    last_upload,
    filter_timestamped_rows,
)
from ratebook.sources.schemas import PROCESS_KEYS, PROCESS_COLUMNS, UPLOADS, TableSchema
from ratebook.sources.tables import Source, open_tables
from ratebook.storage.scratch import materialize, new_scratch_path
from ratebook.storage.store import Change, TableStore
from ratebook.streaming.runner import run_stream

UPLOAD_BOARD = TableSchema(
    "upload_board",
    {
        **PROCESS_COLUMNS,
        "registered_at": "timestamp_ntz",
        "version": "int",
        "upload_count": "bigint",
    },
)
SEEN_UPLOADS = TableSchema("seen_uploads", {**UPLOADS.columns, "upload_date": "date"})
UPLOAD_ACTIVITY = TableSchema(
    "upload_activity",
    {
        "upload_date": "date",
        "upload_count": "bigint",
        "eligible_count": "bigint",
        "overdue_count": "bigint",
    },
)
UPLOAD_SESSIONS = TableSchema(
    "upload_sessions",
    {
        **PROCESS_COLUMNS,
        "first_at": "timestamp_ntz",
        "last_at": "timestamp_ntz",
        "upload_count": "bigint",
        "top_version": "int",
    },
)


@job
def stream_latest_uploads(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track the latest eligible upload and the eligible upload count for each process.

    An older upload that arrives late is counted but does not overwrite a newer one.
    """
    location = target or new_scratch_path(spark, "board")
    store = TableStore(
        spark,
        location,
        [UPLOAD_BOARD],
        "process_date",
        folds={UPLOAD_BOARD.name: _aggregate_board_entries},
    )

    def build_changes(batch_df: DataFrame) -> Change:
        return Change(
            append={
                UPLOAD_BOARD.name: _aggregate_board_entries(
                    batch_df.withColumn("upload_count", F.lit(1))
                )
            }
        )

    uploads = open_tables(spark, source).stream("uploads", files_per_batch)
    run_stream(
        "stream_latest_uploads",
        eligible_uploads(uploads),
        store,
        build_changes,
        interval,
    )
    return store.read(UPLOAD_BOARD.name)


@job
def stream_upload_activity(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count total, eligible and overdue (registered after the process date) uploads per day.

    Redelivered uploads are deduplicated, no matter how late they arrive.
    """
    location = target or new_scratch_path(spark, "activity")
    store = TableStore(spark, location, [SEEN_UPLOADS, UPLOAD_ACTIVITY], "upload_date")
    conditions = {
        "upload_count": F.lit(True),
        "eligible_count": is_eligible_upload(),
        "overdue_count": is_late(),
    }

    def build_changes(batch_df: DataFrame) -> Change:
        new_uploads = materialize(
            batch_df.distinct().subtract(store.read_around(SEEN_UPLOADS.name, batch_df))
        )
        buckets = store.buckets_of(new_uploads)
        counts = (
            F.when(condition, 1).otherwise(0).alias(name)
            for name, condition in conditions.items()
        )
        activity = (
            new_uploads.select("upload_date", *counts)
            .unionByName(store.read(UPLOAD_ACTIVITY.name, buckets))
            .groupBy("upload_date")
            .agg(*(F.sum(name).alias(name) for name in conditions))
        )
        return Change(
            replace={UPLOAD_ACTIVITY.name: activity},
            append={SEEN_UPLOADS.name: new_uploads},
            buckets=buckets,
        )

    uploads = open_tables(spark, source).stream("uploads", files_per_batch)
    upload_date = F.col("registered_at").cast("date")
    dated_uploads = uploads.filter(all_not_null("registered_at")).withColumn(
        "upload_date", upload_date
    )
    run_stream("stream_upload_activity", dated_uploads, store, build_changes, interval)
    return store.read(UPLOAD_ACTIVITY.name)


@job
def stream_upload_sessions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    gap_minutes: int = 60,
) -> DataFrame:
    """Sessionize each process's uploads so that each round of rework is reviewed once.

    A gap of more than `gap_minutes` ends a session. A late-arriving upload may merge two sessions.
    """

    def merge_upload_sessions(sessions: DataFrame) -> DataFrame:
        upload_count = F.sum("upload_count").alias("upload_count")
        return merge_sessions(
            sessions,
            PROCESS_KEYS,
            gap_minutes,
            upload_count,
            F.max("top_version").alias("top_version"),
        )

    def build_changes(batch_df: DataFrame) -> Change:
        partial_sessions = batch_df.groupBy(
            *PROCESS_KEYS, session_time_bucket("registered_at", gap_minutes)
        ).agg(
            F.min("registered_at").alias("first_at"),
            F.max("registered_at").alias("last_at"),
            F.count("*").alias("upload_count"),
            F.max(F.when(is_eligible_upload(), F.col("version"))).alias("top_version"),
        )
        return Change(
            append={
                UPLOAD_SESSIONS.name: merge_upload_sessions(
                    partial_sessions.select(*UPLOAD_SESSIONS.columns)
                )
            }
        )

    location = target or new_scratch_path(spark, "sessions")
    store = TableStore(
        spark,
        location,
        [UPLOAD_SESSIONS],
        "process_date",
        folds={UPLOAD_SESSIONS.name: merge_upload_sessions},
    )
    uploads = open_tables(spark, source).stream("uploads", files_per_batch)
    run_stream(
        "stream_upload_sessions",
        filter_timestamped_rows(uploads),
        store,
        build_changes,
        interval,
    )
    return store.read(UPLOAD_SESSIONS.name)


def _aggregate_board_entries(entries: DataFrame) -> DataFrame:
    """Reduce uploads or partial aggregates to the latest upload and upload count per process."""
    return (
        entries.groupBy(*PROCESS_KEYS)
        .agg(last_upload().alias("last"), F.sum("upload_count").alias("upload_count"))
        .select(*PROCESS_KEYS, "last.*", "upload_count")
    )
