"""Streaming jobs that update the stored report as facts or requests arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook import rules
from ratebook.catalog import job
from ratebook.operators.joins import skew_join
from ratebook.plans.extracts import build_process_facts
from ratebook.plans.requests import SLOT_KEYS
from ratebook.report.blocks import PROCESS_FACTS, build_blocks
from ratebook.report.stored import Report
from ratebook.sources.schemas import REQUESTS
from ratebook.sources.tables import Source, open_tables
from ratebook.storage.scratch import materialize, new_scratch_path
from ratebook.storage.store import BATCH_JOB, Change
from ratebook.streaming.runner import run_stream


@job
def stream_process_facts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append incoming facts to the `process_facts` block for the existing requests.

    The final block matches the batch extract regardless of micro-batch boundaries. Facts have no
    unique key to deduplicate against stored rows, so the job rejects a target that another job has
    written to.
    """
    tables = open_tables(spark, source)
    report = Report(spark, target or new_scratch_path(spark, "report"))

    def build_changes(batch_df: DataFrame) -> Change:
        return Change(
            append={
                PROCESS_FACTS.name: build_process_facts(batch_df, tables["requests"])
            }
        )

    facts = tables.stream("facts", files_per_batch).filter(
        tables.profiles.passes(rules.GENERAL)
    )
    run_stream("stream_process_facts", facts, report.store, build_changes, interval)
    return report.read(PROCESS_FACTS.name)


@job
def stream_request_reports(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Build the seven blocks for incoming request rows and append them to the stored report.

    A request may span micro-batches and is never known to be complete, so none is rejected. Its B1
    list is written once, with its first row. Slots already in the report are skipped, so the job
    can extend a report that was built or rebuilt by a batch job. Returns the row counts of the
    non-empty blocks.
    """
    tables = open_tables(spark, source).checked()
    report = Report(spark, target or new_scratch_path(spark, "report"))

    def build_changes(batch_df: DataFrame) -> Change:
        stored_requests = report.store.read(
            REQUESTS.name, report.store.buckets_of(batch_df)
        )
        request_ids = batch_df.select("request_id").distinct()
        processed_requests = skew_join(
            stored_requests, request_ids, ["request_id"], "left_semi"
        )
        new_requests = materialize(
            batch_df.join(processed_requests, list(SLOT_KEYS), "left_anti")
        )
        blocks = build_blocks(
            tables.replacing(requests=new_requests), processed_requests
        )
        return Change(append={**blocks, REQUESTS.name: new_requests})

    requests = tables.stream("requests", files_per_batch)
    run_stream(
        "stream_request_reports",
        requests,
        report.store,
        build_changes,
        interval,
        [BATCH_JOB],
    )
    return report.control_totals().filter(F.col("row_count") > 0).drop("value_sum")
