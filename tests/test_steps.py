"""Test each report step in isolation against hand-computed results for a small shared dataset."""

import datetime as dt
from collections import Counter

import pytest

from ratebook.catalog import all_jobs
from ratebook.plans import steps
from ratebook.sources.tables import open_tables
from tests.builders import (
    make_act,
    make_applied_tariff,
    at,
    make_b1_fact,
    make_fact,
    make_network_tariff,
    petition,
    make_request,
    upload,
    write_tables,
)
from tests.compare import to_multiset

INPUT_TABLES = {
    "facts": [
        make_fact(1, agent_alt_id=199, consumer_unit=396),
        make_fact(
            2,
            agent_alt_id=200,
            consumer_unit=1000042,
            process_date=dt.date(2023, 12, 31),
        ),
        make_fact(
            3, agent_alt_id=None, consumer_unit=None, process_date=dt.date(2024, 1, 1)
        ),
        make_b1_fact(4, agent_alt_id=220),
        make_b1_fact(4, agent_alt_id=221),
    ],
    "uploads": [
        upload(1, at(9)),
        upload(99),
        upload(None),
        upload(100, at(11)),
        upload(2, agent_id=None),
    ],
    "acts": [
        make_act(act_number=1, act_type="ORDINÁRIO "),
        make_act(act_number=None, act_type=None, act_ref="19"),
        make_act(
            act_number=3,
            act_type="Ordinario",
            act_ref=None,
            effective_date=dt.date(2019, 1, 1),
        ),
        make_act(
            act_number=4, act_type="x", agent_id=8, effective_date=dt.date(2018, 1, 1)
        ),
    ],
    "applied_tariffs": [
        make_applied_tariff(agent_id=1, subgroup_name="B1 "),
        make_applied_tariff(agent_id=2, event_code=1),
        make_applied_tariff(agent_id=3, event_code=None, detail="nao se aplica"),
    ],
    "petitions": [
        petition(str(day), process_date=dt.date(2023, 1, 1) + dt.timedelta(day))
        for day in (-1, 0, 364, 365)
    ],
    "network_tariffs": [
        make_network_tariff(ref_year=2021, tariff_code="050100101"),
        make_network_tariff(ref_year=2022, tariff_code="50100101"),
        make_network_tariff(ref_year=2023, tariff_code=None),
        make_network_tariff(ref_year=2024),
    ],
    "requests": make_request(7.9, None, float("nan"), -0.5)
    + make_request(1e30, request_id=2, year=None),
}

# Maps each job name to the columns to check (space-separated) and their expected values.
EXPECTED_OUTPUTS = {
    "checked_table": ("amount", [1, 2, 3, 4, 4]),
    "table_with_database_names": ("IdAgente", [1, 2, 3]),
    "filled_request_cells": ("agent_raw", [7.9, -0.5, 1e30]),
    "request_cell_ids": ("agent_id", [7, None, None, 0, None]),
    "request_comparison_years": ("request_id prior_year", [(1, 2019), (2, None)]),
    "facts_of_period": ("amount", [2]),
    "facts_in_profile": ("amount", [1, 4, 4]),
    "recoded_facts": ("consumer_unit", [1000042, 1000042, None, 1, 1]),
    "facts_of_b1_list_agents": ("agent_alt_id", [199, 220]),
    "distinct_b1_amounts": ("amount", [4]),
    "b1_facts_with_acts": ("resolution", ["REH 1/2020", "REH /19"] * 2),
    "calculation_years": ("year fact_rows", [(2020, 3), (2023, 1), (2024, 1)]),
    "calculation_months": ("month fact_rows", [(4, 3), (12, 1), (1, 1)]),
    "requested_uploads": ("slot version", [(0, 1), (0, 99), (0, None), (0, 100)]),
    "last_upload_times": ("agent_id registered_at", [(7, at(10))]),
    "final_uploads": ("version", [99, None]),
    "ordinary_acts": ("act_number", [1, None]),
    "act_labels": ("resolution", ["REH 1/2020", "REH /19", "REH 3/", "REH 4/2020"]),
    "act_label_years": (
        "year_text is_effective_year",
        [("2020", True), ("19", False), (None, None), ("2020", False)],
    ),
    "newest_acts": ("act_number", [1, None, 4]),
    "acts_for_requested_years": ("req_year act_number", [(2020, 1), (2020, None)]),
    "petitions_between": ("letter", ["0", "364"]),
    "ordinary_applied_tariffs": ("agent_id", [1]),
    "residential_applied_tariffs": ("agent_id", [1, 2]),
    "network_tariffs_of_code_family": ("ref_year", [2021, 2024]),
    "recent_network_tariffs": ("ref_year", [2022, 2023]),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return open_tables(
        spark, write_tables(tmp_path_factory.mktemp("steps"), **INPUT_TABLES)
    )


@pytest.mark.parametrize(
    "name",
    [name for name, job in all_jobs().items() if job.__module__ == steps.__name__],
)
def test_step_returns_expected_rows(spark, tables, name):
    columns, rows = EXPECTED_OUTPUTS[name]
    expected = Counter(row if isinstance(row, tuple) else (row,) for row in rows)
    assert (
        to_multiset(getattr(steps, name)(spark, tables), *columns.split()) == expected
    )


def test_invalid_month_is_rejected(spark, tables):
    with pytest.raises(ValueError, match="month"):
        steps.facts_of_period(spark, tables, 2023, 13)


def test_date_range_includes_entire_end_date(spark):
    petitions = spark.sql(
        """SELECT 7L AS agent_id, moment AS process_date, letter, '' AS process_type
        FROM VALUES
            (TIMESTAMP_NTZ '2022-12-31 23:59:59.999999', 'before'),
            (TIMESTAMP_NTZ '2023-01-01 00:00:00', 'first'),
            (TIMESTAMP_NTZ '2023-12-31 23:59:59.999999', 'last'),
            (TIMESTAMP_NTZ '2024-01-01 00:00:00', 'after') AS rows(moment, letter)"""
    )
    result_df = steps.petitions_between(spark, {"petitions": petitions})
    assert to_multiset(result_df, "letter") == {("first",): 1, ("last",): 1}
