import csv
import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ratebook.definitions import load_sql_definition
from ratebook.plans.requests import request_validation
from ratebook.report.blocks import BLOCKS
from ratebook.report.export import ReportExport, export_report
from ratebook.report.note import technical_note_dataset
from ratebook.report.paste import ordered_report_export
from ratebook.report.sheet import report_sheet, sorted_block
from ratebook.report.stored import (
    Report,
    consolidated_report,
    refresh_report,
    resubmit_requests,
)
from ratebook.sources.schemas import SchemaError
from ratebook.sources.tables import open_tables
from ratebook.storage.versions import VersionedFolder
from tests.builders import (
    PROCESS_DATE,
    make_act,
    make_applied_tariff,
    at,
    make_b1_fact,
    make_fact,
    make_financial_fact,
    make_network_tariff,
    petition,
    make_request,
    upload,
)
from tests.compare import to_multiset


def test_rerun_overwrites_previous_report(spark, source_of, target):
    consolidated_report(
        spark, source_of(requests=make_request(7), facts=[make_fact()] * 3), target
    )
    totals = consolidated_report(
        spark, source_of(requests=make_request(7, request_id=2)), target
    )
    assert to_multiset(totals) == {(2, name, 0, None): 1 for name in BLOCKS}
    block = Report(spark, target).read("process_facts")
    assert (dict(block.dtypes), block.count()) == (BLOCKS["process_facts"].columns, 0)


def test_invalid_schema_fails_report_before_commit(spark, source_of, target):
    source = source_of(requests=make_request(7))
    spark.range(1).write.parquet(str(source / "petitions.parquet"), mode="overwrite")
    with pytest.raises(SchemaError, match="petitions"):
        consolidated_report(spark, source, target)
    assert Report(spark, target).store.version == 0


def test_rejected_rows_are_quarantined_with_their_status(spark, source_of, target):
    source = source_of(
        requests=make_request(7) + make_request(7, None, request_id=2, month=13)
    )
    request_validation(spark, source, target)
    rejected_df = spark.read.parquet(
        f"{VersionedFolder(spark, target).current_path()}/rejected_requests"
    )
    assert to_multiset(rejected_df) == {
        (2, 2020, 13, 0, 7, "bad_month"): 1,
        (2, 2020, 13, 1, None, "bad_month"): 1,
    }


def test_failed_refresh_recovers_on_rerun(spark, source_of, target):
    old_source = source_of(
        requests=make_request(7),
        facts=[make_fact(1), make_fact(2)],
        uploads=[upload(1)],
    )
    new_source = source_of(
        requests=make_request(7),
        facts=[make_fact(1)] * 3,
        uploads=[upload(1), upload(2, at(11))],
    )
    totals_before = to_multiset(consolidated_report(spark, old_source, target))

    tables = open_tables(spark, new_source)
    failing_df = tables["uploads"].filter(F.raise_error("executor lost").isNull())
    with pytest.raises(Exception, match="executor lost"):
        refresh_report(spark, tables.replacing(uploads=failing_df), target)
    assert to_multiset(Report(spark, target).control_totals()) == totals_before

    changes = (
        refresh_report(spark, new_source, target)
        .filter("rows_after > 0")
        .drop("request_id")
    )
    assert to_multiset(changes) == {
        ("process_facts", 2, 3, 2, 1): 1,
        ("latest_uploads", 1, 1, 1, 1): 1,
    }
    rerun_changes = refresh_report(spark, new_source, target)
    assert to_multiset(rerun_changes, "rows_added", "rows_removed") == {
        (0, 0): len(BLOCKS)
    }


def test_resubmission_replaces_only_the_edited_requests(spark, source_of, target):
    data = {
        "facts": [make_b1_fact(), make_fact(agent_id=8)],
        "acts": [make_act()],
        "petitions": [petition()],
    }
    unchanged = [
        row
        for request_id in range(10, 20)
        for row in make_request(7, 8, request_id=request_id)
    ]
    originals = (
        make_request(7, 8)
        + make_request(7, request_id=2)
        + make_request(7, request_id=3, month=0)
    )
    # Request 1 has its agent list cleared, 2 becomes invalid, 3 is corrected and 4 is new.
    edits = make_request(None) + make_request(7, request_id=2, month=0)
    edits += make_request(7, request_id=3) + make_request(8, request_id=4)

    consolidated_report(
        spark, source_of(requests=unchanged + originals, **data), target
    )
    expected = to_multiset(
        consolidated_report(spark, source_of(requests=unchanged + edits, **data))
    )
    for _ in range(2):
        totals = resubmit_requests(spark, source_of(requests=edits, **data), target)
        assert to_multiset(totals.drop("resubmitted")) == expected
    assert set(to_multiset(totals.filter("resubmitted"), "request_id")) == {
        (1,),
        (3,),
        (4,),
    }
    assert to_multiset(
        Report(spark, target).read("rejected_requests"), "request_id"
    ) == {(2,): 1}


def test_dates_with_time_component_match_on_full_timestamp(spark, source_of):
    last_day = dt.date(2020, 12, 31)
    source = source_of(
        requests=make_request(7, month=12),
        facts=[make_b1_fact(process_date=last_day)],
        uploads=[
            upload(version, at(version), process_date=last_day) for version in (1, 2)
        ],
        acts=[
            make_act(act_number=number, effective_date=last_day) for number in (1, 2)
        ],
    )
    tables = open_tables(spark, source)

    def with_timestamp(table_name: str, date_col: str, is_day_end: str):
        timestamp_sql = f"{date_col}::timestamp_ntz + int({is_day_end}) * INTERVAL '23:59:59.999999' HOUR TO SECOND"
        return tables[table_name].withColumn(date_col, F.expr(timestamp_sql))

    totals = consolidated_report(
        spark,
        tables.replacing(
            facts=with_timestamp("facts", "process_date", "true"),
            uploads=with_timestamp("uploads", "process_date", "version = 1"),
            acts=with_timestamp("acts", "effective_date", "act_number = 1"),
        ),
    )
    assert to_multiset(totals.filter("row_count > 0"), "block", "row_count") == {
        ("process_facts", 1): 1,
        ("latest_uploads", 2): 1,
        ("b1_resolutions", 1): 1,
    }


def test_stored_b1_resolutions_are_sorted_by_agent_name(spark, source_of, target):
    facts = [make_b1_fact(agent_name=name) for name in ("GAMA", None, "ALFA", "BETA")]
    consolidated_report(
        spark,
        source_of(requests=make_request(7), facts=facts, acts=[make_act()]),
        target,
    )
    rows = Report(spark, target).read_request("b1_resolutions", 1).collect()
    assert [row.agent_name for row in rows] == [None, "ALFA", "BETA", "GAMA"]


def test_request_result_is_independent_of_other_requests(spark, awkward_source):
    tables = open_tables(spark, awkward_source)
    single_request_tables = tables.replacing(
        requests=tables["requests"].filter("request_id = 5")
    )
    expected_df = consolidated_report(spark, tables).filter("request_id = 5")
    assert to_multiset(
        consolidated_report(spark, single_request_tables)
    ) == to_multiset(expected_df)


def test_unknown_export_format_is_rejected(spark, target):
    with pytest.raises(ValueError, match="format"):
        ReportExport(spark, target, "xlsx")


def test_sorted_block_preserves_requested_agent_order(spark, source_of):
    source = source_of(
        requests=make_request(9, 3, 9), uploads=[upload(agent_id=3), upload(agent_id=9)]
    )
    rows = sorted_block(spark, source).collect()
    assert [(row.row_index, row.agent_id) for row in rows] == [(0, 9), (1, 3), (2, 9)]


def test_technical_note_has_every_section_once_per_agent(spark, source_of):
    last_year = dt.date(2019, 4, 22)
    next_year = dt.date(2021, 4, 22)
    source = source_of(
        requests=make_request(7, 7) + make_request(7, request_id=2, month=13),
        facts=[
            make_b1_fact(400, process_date=last_year),
            make_b1_fact(450, registered_at=at(9)),
            make_b1_fact(500),
            make_b1_fact(600, process_date=next_year),
            make_b1_fact(1500, agent_id=8),
            make_financial_fact(-30, tariff_group=2),
        ],
        uploads=[upload(1, at(9)), upload(2)],
        acts=[make_act(), make_act(agent_id=8)],
        applied_tariffs=[make_applied_tariff()],
        petitions=[petition()] * 2,
        network_tariffs=[make_network_tariff()],
    )
    note_rows = technical_note_dataset(spark, source).collect()
    assert {row.request_id for row in note_rows} == {1}
    assert {row.section for row in note_rows if row.agent_id != 7} == {
        "financial_by_tariff_group"
    }
    actual = Counter(
        (row.section, *(value for value in row[4:] if value is not None))
        for row in note_rows
    )
    assert actual == Counter(
        [
            ("petitions", "Reajuste", "L-1"),
            ("calculation_version", "2", at(10).date()),
            ("b1_headline", 500, 400, 25.0),
            ("b1_ranking", 500, 50.0, "2 of 2"),
            ("b1_history", last_year, 400),
            ("b1_history", PROCESS_DATE, 500, 400, 25.0),
            (
                "component_variation",
                "nature 7, detail 1, unit 1",
                PROCESS_DATE,
                500,
                400,
                25.0,
            ),
            ("component_variation", "nature 2, detail 1, unit 1", PROCESS_DATE, -30),
            ("top_financial_components", "component 1", PROCESS_DATE, -30, 100.0, "1"),
            ("financial_by_tariff_group", "component 1, group_2", -30),
            ("financial_by_tariff_group", "component 1, total", -30),
            ("network_tariffs", "owner 8, subgroup 3, band 1", 9, "2020"),
        ]
    )


def test_technical_note_uses_most_frequent_label_per_code(spark, source_of):
    label_rows = [
        ("nature", 2, label)
        for label in ("FINANCE", "Finance", "Finance\t", None, None, None)
    ]
    label_rows += [
        ("det3", 1, "Losses"),
        ("det3", 1, "Charges"),
        ("unit", 1, " "),
        ("det2", 1, "Other"),
    ]
    labels = [dict(zip(("dimension", "code", "label"), row)) for row in label_rows]
    source = source_of(
        requests=make_request(7), facts=[make_financial_fact()], code_labels=labels
    )
    assert to_multiset(
        technical_note_dataset(spark, source).dropna(subset="label"), "section", "label"
    ) == {
        ("component_variation", "Finance / det1 1 / unit 1"): 1,
        ("top_financial_components", "Charges"): 1,
        ("financial_by_tariff_group", "Charges"): 2,
    }


def test_technical_note_handles_edge_case_data(spark, awkward_source):
    sections = {
        row.section for row in technical_note_dataset(spark, awkward_source).collect()
    }
    assert len(sections) == 9
