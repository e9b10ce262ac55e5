"""Measure read and shuffle costs of a small update to a large line index via Spark's event log."""

import json
import multiprocessing
from collections import Counter
from pathlib import Path

from ratebook.llm.line_dedup import LineIndex
from ratebook.session import build_session
from tests.compare import to_multiset

ROWS = 90_000


def change_ten_documents(folder: Path) -> None:
    """Insert and delete ten documents. Run in a subprocess: event logging needs a new session."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.autoBroadcastJoinThreshold": "64k",
        "spark.checkpoint.dir": str(folder / "scratch"),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    spark = build_session("local[4]", settings)

    def run_tagged_step(step, action, *args):
        spark.sparkContext.setLocalProperty("step", step)
        result = action(*args)
        spark.sparkContext.setLocalProperty("step", None)
        return result

    # A third of all documents share one line. The delta includes the document that retains it.
    text_expr = "md5(string(IF(id % 3 = 0, 0, id))) AS text"
    id_ranges = (0, ROWS), (0, ROWS - 10), (ROWS - 10, ROWS)
    docs_df, base_df, delta_df = (
        spark.range(*bounds).selectExpr("id AS doc_id", text_expr)
        for bounds in id_ranges
    )
    LineIndex.empty(spark).insert(base_df).save(f"{folder}/without")
    base_index = LineIndex.load(spark, f"{folder}/without")
    after_insert = run_tagged_step("insert", base_index.insert, delta_df)
    run_tagged_step("save", after_insert.save, f"{folder}/with")
    after_delete = run_tagged_step(
        "delete", LineIndex.load(spark, f"{folder}/with").delete, delta_df
    )
    for actual, expected in (
        (after_insert, LineIndex.empty(spark).insert(docs_df)),
        (after_delete, base_index),
    ):
        assert actual.n_references == expected.n_references
        assert to_multiset(actual.counts) == to_multiset(expected.counts)
    spark.stop()


def test_incremental_update_shuffles_under_one_percent_of_index(tmp_path):
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        pool.apply(change_ten_documents, [tmp_path])
    step_by_stage = {}
    records_read = Counter()
    records_shuffled = Counter()
    (log_path,) = tmp_path.glob("local-*")
    for event in map(json.loads, log_path.read_text().splitlines()):
        if event["Event"] == "SparkListenerStageSubmitted":
            step_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                "step"
            )
        elif metrics := event.get("Task Metrics"):
            step = step_by_stage[event["Stage ID"]]
            records_read[step] += metrics["Input Metrics"]["Records Read"]
            records_shuffled[step] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
    assert all(
        0 < records_shuffled[step] < 0.01 * ROWS
        for step in ("insert", "save", "delete")
    ), records_shuffled
    assert records_read["insert"] < ROWS / 2, records_read
