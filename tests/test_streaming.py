import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from ratebook.definitions import load_sql_definition
from ratebook.report.blocks import BLOCKS
from ratebook.report.stored import Report, consolidated_report
from ratebook.sources.schemas import UPLOADS
from ratebook.storage.store import Change, TableStore
from ratebook.storage.versions import VersionedFolder
from ratebook.streaming.facts import stream_b1_publications, stream_financial_totals
from ratebook.streaming.reports import stream_process_facts, stream_request_reports
from ratebook.streaming.runner import ForeignRowsError
from ratebook.streaming.uploads import (
    UPLOAD_BOARD,
    stream_latest_uploads,
    stream_upload_sessions,
)
from tests.builders import (
    make_act,
    add_file,
    at,
    make_b1_fact,
    make_fact,
    make_financial_fact,
    make_request,
    upload,
)
from tests.compare import to_multiset

STREAMED_TABLES = {
    "stream_latest_uploads": ["uploads"],
    "stream_upload_activity": ["uploads"],
    "stream_upload_sessions": ["uploads"],
    "stream_financial_totals": ["facts"],
    "stream_b1_publications": ["facts", "acts"],
    "stream_process_facts": ["facts"],
    "stream_request_reports": ["requests"],
}


def run_until_interrupted(monkeypatch, run_job, fail_after_commit: bool) -> None:
    """Run a job and inject a failure just before or just after its next micro-batch commits."""
    original_publish = VersionedFolder.publish

    def failing_publish(*args, **kwargs):
        if fail_after_commit:
            original_publish(*args, **kwargs)
        raise InterruptedError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(VersionedFolder, "publish", failing_publish)
        run_job()


def test_late_upload_merges_two_sessions(spark, source_of, target):
    source = source_of(
        uploads=[upload(1, at(8)), upload(100, at(10)), upload(3, at(11, 0, 1))]
    )
    assert stream_upload_sessions(spark, source, target).count() == 3
    add_file(source, "uploads", [upload(2, at(9))])
    sessions = stream_upload_sessions(spark, source, target).drop(
        "agent_id", "process_date"
    )
    assert to_multiset(sessions) == {
        (at(8), at(10), 3, 2): 1,
        (at(11, 0, 1), at(11, 0, 1), 1, 3): 1,
    }


def test_file_with_old_modification_time_is_not_skipped(spark, source_of, target):
    source = source_of(uploads=[upload(2, at(11))])
    stream_latest_uploads(spark, source, target)
    add_file(source, "uploads", [upload(1)])
    old_mtime = time.time() - 400 * 24 * 3600
    os.utime(source / "uploads.parquet" / "part-1.parquet", (old_mtime, old_mtime))
    latest_uploads = stream_latest_uploads(spark, source, target)
    assert to_multiset(latest_uploads, "version", "upload_count") == {(2, 2): 1}


def test_financial_totals_upsert_newer_revisions_and_ignore_older_ones(
    spark, source_of, target
):
    source = source_of(facts=[make_financial_fact(10), make_financial_fact(5, det3=2)])
    assert stream_financial_totals(spark, source, target).first().net_total == 15
    newer = make_financial_fact(1, registered_at=at(11))
    older = make_financial_fact(99, det3=2, registered_at=at(9))
    add_file(source, "facts", [newer, older])
    totals = stream_financial_totals(spark, source, target)
    assert to_multiset(totals, "line_count", "net_total", "updated_at") == {
        (2, 6, at(11)): 1
    }


def test_publication_is_emitted_only_after_fact_and_act_both_arrive(
    spark, source_of, target
):
    source = source_of(facts=[make_b1_fact()], acts=[make_act(agent_id=8)])
    assert stream_b1_publications(spark, source, target).isEmpty()
    add_file(source, "facts", [make_b1_fact(), make_b1_fact(agent_id=8)])
    add_file(source, "acts", [make_act(), make_act(act_type=None)])
    assert to_multiset(stream_b1_publications(spark, source, target), "agent_id") == {
        (7,): 1,
        (8,): 1,
    }


def test_request_year_added_in_later_batch_does_not_duplicate_b1_rows(
    spark, source_of, target
):
    first_slot, second_slot = make_request(7, 7, year=2021)
    source = source_of(requests=[first_slot], acts=[make_act()], facts=[make_b1_fact()])
    add_file(source, "requests", [{**second_slot, "req_year": 2020}])
    counts = stream_request_reports(spark, source, target, files_per_batch=1)
    assert to_multiset(counts) == {
        (1, "b1_resolutions", 1): 1,
        (1, "process_facts", 1): 1,
    }


def test_job_with_trigger_interval_processes_input_stream_until_stopped(
    spark, source_of, target
):
    source = source_of(uploads=[upload(1)])
    uploads = spark.readStream.schema(UPLOADS.ddl).parquet(
        str(source / "uploads.parquet")
    )

    def wait_for_version(version: int) -> None:
        deadline = time.monotonic() + 120
        while (
            TableStore(spark, target, [UPLOAD_BOARD], "process_date").version < version
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_latest_uploads,
            spark,
            {"uploads": uploads},
            target,
            interval="200 milliseconds",
        )
        try:
            wait_for_version(1)
            new_uploads = spark.read.parquet(
                str(source_of(uploads=[upload(2)]) / "uploads.parquet")
            )
            new_uploads.write.parquet(str(source / "uploads.parquet"), mode="append")
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert to_multiset(future.result(), "version", "upload_count") == {(2, 2): 1}


def test_store_with_missing_checkpoint_is_rejected(spark, source_of, target):
    store = TableStore(spark, target, [UPLOAD_BOARD], "process_date")
    store.commit(Change(), "stream_latest_uploads", batch_id=4)
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        stream_latest_uploads(spark, source_of(uploads=[upload()]), target)


def test_fact_stream_cannot_resume_after_batch_rebuild(spark, source_of, target):
    source = source_of(requests=make_request(7), facts=[make_fact(1)])
    stream_process_facts(spark, source, target)
    add_file(source, "facts", [make_fact(2)])
    consolidated_report(spark, source, target)
    with pytest.raises(ForeignRowsError, match="a batch job"):
        stream_process_facts(spark, source, target)
    assert to_multiset(Report(spark, target).read("process_facts"), "amount") == {
        (1,): 1,
        (2,): 1,
    }


@pytest.mark.parametrize("step", [1, -1])
def test_report_stream_rejects_target_written_by_another_stream(
    spark, source_of, target, step
):
    first_job, second_job = [stream_process_facts, stream_request_reports][::step]
    source = source_of(requests=make_request(7), facts=[make_fact()])
    first_job(spark, source, target)
    with pytest.raises(ForeignRowsError, match=first_job.__name__):
        second_job(spark, source, target)
    assert Report(spark, target).store.version == 1


def test_latest_uploads_preserve_process_date_time_component(
    spark, source_of, tmp_path, target
):
    uploads = spark.read.parquet(
        str(source_of(uploads=[upload(1), upload(2)]) / "uploads.parquet")
    )
    process_timestamp = F.expr(
        "process_date::timestamp_ntz + make_dt_interval(0, version)"
    )
    for _ in range(2):
        uploads.withColumn("process_date", process_timestamp).write.parquet(
            f"{tmp_path}/uploads.parquet", "append"
        )
        latest_uploads = stream_latest_uploads(spark, tmp_path, target)
    assert to_multiset(
        latest_uploads.selectExpr("hour(process_date)", "upload_count")
    ) == {(1, 2): 1, (2, 2): 1}
