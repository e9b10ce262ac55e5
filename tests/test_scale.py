"""Tests for query plans: scan counts, predicate pushdown, column pruning and data skew handling."""

import datetime as dt
import re
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ratebook.catalog import all_jobs
from ratebook.loading.current_facts import upsert_current_facts
from ratebook.operators import ordered
from ratebook.operators.joins import salted_join, skew_join, colocate_by_key
from ratebook.operators.latest import latest_per_group
from ratebook.operators.ordered import with_exclusive_prefix_sum
from ratebook.plans import extracts, progress
from ratebook.plans.requests import join_to_request_slots
from ratebook.plans.uploads import facts_with_versions
from ratebook.report.stored import consolidated_report
from ratebook.session import fits_broadcast_threshold
from ratebook.sources.schemas import TableSchema
from ratebook.sources.tables import open_tables
from ratebook.storage.store import Change, TableStore
from ratebook.storage.versions import VersionedFolder
from tests.builders import make_act, at, make_b1_fact, make_fact, make_request, upload
from tests.compare import to_multiset
from tests.plan_text import get_formatted_plan

ROWS = 240_000
PLANS = [
    name
    for name, job in all_jobs().items()
    if job.__module__.startswith("ratebook.plans")
]


@pytest.fixture(scope="module")
def small_tables(spark, small_source):
    return open_tables(spark, small_source)


@pytest.fixture
def hot_rows(spark, configure):
    """Return a skewed DataFrame (a third of rows have key 0) and scale size thresholds down to match."""
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(ROWS, numPartitions=16)
    return df.selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS key", "id", "xxhash64(id) AS payload"
    )


def largest_task_share(df) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def get_fact_scan_nodes(df) -> list[str]:
    return [
        node for node in get_formatted_plan(df).split("\n\n") if "facts.parquet" in node
    ]


@pytest.fixture
def fact_passes(spark, monkeypatch) -> list[str]:
    """Return a list that records each fact table scan in any plan that is written or collected."""
    scans = []
    original_write = DataFrameWriter.parquet
    original_collect = type(spark.range(0)).collect

    def write_spy(writer, *args, **kwargs):
        scans.extend(get_fact_scan_nodes(writer._df))
        original_write(writer, *args, **kwargs)

    def collect_spy(df):
        scans.extend(get_fact_scan_nodes(df))
        return original_collect(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    monkeypatch.setattr(type(spark.range(0)), "collect", collect_spy)
    return scans


@pytest.mark.parametrize("name", PLANS)
def test_plan_has_no_cross_join_and_no_python_stage(spark, small_tables, name):
    plan = get_formatted_plan(all_jobs()[name](spark, small_tables))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|ExistingRDD", plan
    )


def test_period_and_allow_list_filters_are_pushed_down_to_single_scan(spark, source_of):
    requests = [
        row
        for request_id in range(50)
        for row in make_request(*range(30), request_id=request_id)
    ]
    df = extracts.process_facts(
        spark, source_of(requests=requests, facts=[make_fact()])
    )
    (scan,) = get_fact_scan_nodes(df)
    assert "GreaterThanOrEqual(process_date,2020-04-01)" in scan
    assert "LessThan(process_date,2020-05-01)" in scan
    assert "In(nature, [1,2,7])" in scan


def test_many_invalid_periods_do_not_affect_date_filter(spark, source_of):
    invalid_requests = [
        make_request(7, request_id=n, year=2000 + 2 * n, month=13 + n)[0]
        for n in range(2, 302)
    ]
    df = extracts.process_facts(
        spark,
        source_of(requests=make_request(7) + invalid_requests, facts=[make_fact()]),
    )
    (scan,) = get_fact_scan_nodes(df)
    assert set(re.findall(r"Than\w*\(process_date,([\d-]+)", scan)) == {
        "2020-04-01",
        "2020-05-01",
    }


def test_date_filter_is_pushed_down_with_many_valid_periods(spark, source_of):
    requests = [
        make_request(7, request_id=year, year=year)[0] for year in range(1721, 2021)
    ]
    facts = [make_fact(1), make_fact(2, process_date=dt.date(2021, 4, 22))]
    df = open_tables(
        spark, source_of(requests=requests, facts=facts)
    ).in_requested_months("facts")
    assert "LessThan(process_date,2020-05-01)" in get_fact_scan_nodes(df)[0]
    assert to_multiset(df, "amount") == {(1,): 1}


def test_report_scans_large_fact_table_once(
    spark, small_source, configure, fact_passes
):
    half_file_size = (small_source / "facts.parquet").stat().st_size // 2
    configure({"spark.sql.autoBroadcastJoinThreshold": str(half_file_size)})
    consolidated_report(spark, small_source).collect()
    assert len(fact_passes) == 1


def test_report_scans_small_fact_table_once(spark, small_source, fact_passes):
    consolidated_report(spark, small_source).collect()
    assert len(fact_passes) == 1


def test_shared_scan_codegen_stays_below_jit_method_size_limit(
    spark, small_tables, configure, capsys
):
    configure({"spark.sql.adaptive.enabled": "false"})
    extracts.scan_report_facts(small_tables).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_facts_with_versions_scans_skewed_facts_twice(
    spark, source_of, hot_rows, fact_passes
):
    facts = [make_fact(registered_at=at(10, 0, max(n, 10_000))) for n in range(30_000)]
    df = facts_with_versions(
        spark, source_of(facts=facts, uploads=[upload(1), upload(2, at(10, 0, 20_000))])
    )
    assert Counter(row.version for row in df.collect()) == {1: 20_000, 2: 10_000}
    assert len(fact_passes) == 2


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_b1_resolutions_are_evenly_partitioned_and_sorted_per_request(
    spark, source_of, configure, broadcast_threshold
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": broadcast_threshold,
        }
    )
    dates = {agent: dt.date(2019 + agent % 2, 4, 22) for agent in range(20)}
    source = source_of(
        requests=[
            make_request(7, request_id=request_id)[0] for request_id in range(3000)
        ],
        facts=[
            make_b1_fact(agent_id=n, agent_name=f"{n:02}", process_date=day)
            for n, day in dates.items()
        ],
        acts=[
            make_act(agent_id=agent, effective_date=day) for agent, day in dates.items()
        ],
    )
    df = extracts.b1_resolutions(spark, source)
    assert largest_task_share(df) < 0.06
    assert "rangepartitioning" not in get_formatted_plan(df)
    by_request = groupby(df.toArrow().to_pylist(), lambda row: row["request_id"])
    names = [[row["agent_name"] for row in group] for _, group in by_request]
    assert names == [[f"{agent:02}" for agent in dates]] * 3000


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("upsert_current_facts", "facts"),
        ("stream_financial_totals", "facts"),
        ("stream_latest_uploads", "uploads"),
        ("stream_upload_sessions", "uploads"),
    ],
)
def test_incremental_merge_writes_small_fraction_of_table(
    spark, sample_source, tmp_path, name, table
):
    df = open_tables(spark, sample_source)[table]
    target = str(tmp_path / "target")
    written_counts = []
    in_week = (
        F.col("registered_at").between("2023-06-05", "2023-06-12").eqNullSafe(True)
    )
    profiles = open_tables(spark, sample_source)["code_profiles"]
    for batch_df in (df.where(~in_week), df.where(in_week)):
        batch_df.write.parquet(str(tmp_path / f"{table}.parquet"), mode="append")
        source_tables = open_tables(spark, tmp_path).replacing(code_profiles=profiles)
        is_upsert = all_jobs()[name] is upsert_current_facts
        all_jobs()[name](
            spark, {table: batch_df} if is_upsert else source_tables, target
        )
        version_path = VersionedFolder(spark, target).current_path()
        written_counts.append(
            spark.read.parquet(version_path, recursiveFileLookup=True).count()
        )
    assert 0 < written_counts[1] < 0.05 * written_counts[0]


def test_requests_are_broadcast_only_below_threshold(spark, small_tables, configure):
    assert "hashpartitioning" not in get_formatted_plan(
        extracts.process_facts(spark, small_tables)
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    assert "Broadcast" not in get_formatted_plan(
        extracts.process_facts(spark, small_tables)
    )


def test_process_register_prunes_fact_scan_to_key_columns(spark, small_tables):
    (scan,) = get_fact_scan_nodes(progress.process_register(spark, small_tables))
    assert "ReadSchema: struct<process_date:date,agent_id:bigint>" in scan


def test_skew_join_splits_hot_key_unlike_plain_join(hot_rows):
    counts = hot_rows.groupBy("key").count()
    assert largest_task_share(hot_rows.join(counts, "key", "left")) > 0.33
    assert largest_task_share(skew_join(hot_rows, counts, ["key"], "left")) < 0.1


def test_salted_join_distributes_duplicate_rows_without_aqe(spark, hot_rows, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    duplicates = hot_rows.select("key")
    lookup = spark.range(5000).toDF("key")
    assert largest_task_share(skew_join(duplicates, lookup, ["key"])) > 0.33
    assert largest_task_share(salted_join(duplicates, lookup, ["key"])) < 0.15


def test_salted_join_splits_hot_key_from_single_input_partition(spark, hot_rows):
    lookup = spark.range(5000).toDF("key")
    assert largest_task_share(salted_join(hot_rows.coalesce(1), lookup, ["key"])) < 0.15


def test_salted_join_balances_partitions_with_one_shuffle_per_side(spark, hot_rows):
    joined_df = salted_join(hot_rows, spark.range(5000).toDF("key"), ["key"])
    assert largest_task_share(joined_df) < 1.15 / 16
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange", get_formatted_plan(joined_df), re.MULTILINE
            )
        )
        == 2
    )


def test_salted_join_splits_many_hot_keys_at_high_partition_count(
    spark, hot_rows, configure
):
    configure({"spark.sql.shuffle.partitions": "400"})
    df = hot_rows.selectExpr("id % 300 AS key", "id")
    lookup = spark.range(300).toDF("key")
    joined_df = salted_join(
        df, lookup, ["key"], "left", key_counts=df.groupBy("key").count()
    )
    assert largest_task_share(joined_df) < 1.3 / 400


def test_salted_join_splits_hot_key_on_lookup_side(spark, hot_rows):
    ids = spark.range(ROWS, numPartitions=16)
    lookup = ids.selectExpr("IF(id % 3 = 1, -1, id) AS key", "id AS partner")
    df = hot_rows.select("key").unionByName(spark.range(-1, 0).toDF("key"))
    assert largest_task_share(salted_join(df, lookup, ["key"])) < 0.08


def test_colocate_by_key_sorts_lookup_row_first_in_every_partition(spark, hot_rows):
    lookup = spark.range(5000).selectExpr("id AS key", "-id AS held")
    colocated_df = colocate_by_key(hot_rows, lookup, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    rows = colocated_df.toArrow().to_pylist()
    for (_, key), group in groupby(rows, lambda row: (row["task"], row["key"])):
        first, *rest = (row["held"] for row in group)
        assert first == -key and set(rest) <= {None}
    assert sorted(row["id"] for row in rows if row["held"] is None) == list(range(ROWS))
    assert max(Counter(row["task"] for row in rows).values()) < 1.15 * len(rows) / 16


@pytest.mark.parametrize(
    ("threshold", "expected"),
    [("-1", False), ("7k", False), ("8KB", True), ("1g", True)],
)
def test_size_estimate_is_compared_to_broadcast_threshold(
    spark, configure, threshold, expected
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    assert fits_broadcast_threshold(spark.range(1000)) is expected
    large_df = spark.range(10**15)
    assert not fits_broadcast_threshold(
        large_df.join(large_df.toDF("other"), F.expr("id = other"))
    )


def test_join_to_request_slots_splits_hot_agent_key(spark, hot_rows):
    agent_df = hot_rows.selectExpr(
        "key AS listed_agent", "int(2020 + key % 2) AS req_year", "*"
    )
    requests = spark.range(5000).selectExpr(
        "id AS request_id",
        "int(2020 + id % 2) AS req_year",
        "4 AS req_month",
        "0 AS slot",
        "double(id) AS agent_raw",
    )
    assert largest_task_share(join_to_request_slots(agent_df, requests)) < 0.1


def test_latest_per_group_distributes_ties_across_partitions(hot_rows):
    tied_df = hot_rows.withColumn("time", F.hash("key"))
    assert largest_task_share(latest_per_group(tied_df, ["key"], "time")) < 0.1


def test_prefix_sum_distributes_skewed_group_across_partitions(hot_rows):
    indexed_df = with_exclusive_prefix_sum(hot_rows, ["key"], ["id"], F.lit(1), "index")
    assert largest_task_share(indexed_df) < 0.15


def test_prefix_sum_is_correct_with_max_cut_points(spark, monkeypatch):
    monkeypatch.setattr(ordered, "CUTS_PER_PARTITION", ordered.MAX_CUT_POINTS)
    monkeypatch.setattr(ordered, "CANDIDATE_THINNING", 1)
    indexed_df = with_exclusive_prefix_sum(
        spark.range(600_000), [], ["id"], F.lit(1), "index"
    )
    assert (
        indexed_df.agg(F.count_if(F.col("index") == F.col("id"))).first()[0] == 600_000
    )


def test_cut_points_for_wide_rows_respect_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_CUT_BYTES", 10_000)
    sort_keys = spark.range(500).selectExpr(
        "0 AS _group", "struct(repeat('x', 990), id) AS _position"
    )
    assert (
        len(ordered._compute_cut_points(sort_keys, 100, one_in=2).first()["_cuts"]) == 9
    )


def test_skewed_bucket_is_written_by_many_tasks(spark, hot_rows, target):
    schema = TableSchema("rows", dict.fromkeys(hot_rows.columns, "bigint"))
    store = TableStore(spark, target, [schema], "key")
    store.commit(Change(replace={"rows": hot_rows}))
    rows_per_file = store.read("rows").groupBy(F.col("_metadata.file_path")).count()
    assert rows_per_file.agg(F.max("count")).first()[0] < 0.1 * ROWS
