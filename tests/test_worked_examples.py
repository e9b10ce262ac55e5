"""Small test cases with hand-computed results, covering each status, tie-break and null rule."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from ratebook.plans.acts import facts_with_resolutions, resolution_periods
from ratebook.plans.allow_lists import frequent_excluded_lines, recode_audit
from ratebook.plans.financial import financial_rollup
from ratebook.plans.network import network_tariff_changes
from ratebook.plans.profiling import source_column_profile
from ratebook.plans.progress import network_tariff_fallbacks, unrequested_processes
from ratebook.plans.published import tariff_class_statistics
from ratebook.plans.requests import request_agents
from ratebook.plans.residential import b1_reconciliation
from ratebook.plans.revisions import fact_conflicts
from ratebook.plans.uploads import upload_reconciliation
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

JUNE = dt.date(2020, 6, 1)
NEXT_APRIL = dt.date(2021, 4, 22)


def test_request_agents_reindexes_and_flags_duplicate_and_unknown_agents(
    spark, source_of
):
    requests = make_request(7.9, None, -7.9, float("nan"), 7.0, 1e30) + make_request(
        7, request_id=2, month=13
    )
    assert to_multiset(
        request_agents(spark, source_of(requests=requests, facts=[make_fact()] * 2))
    ) == {
        (1, 0, 7, 0, False, True): 1,
        (1, 2, -7, 1, False, False): 1,
        (1, 4, 7, 2, True, True): 1,
        (2, 0, 7, 0, False, True): 1,
    }


def test_fact_conflicts_compares_amounts_and_counts_null_as_a_value(spark, source_of):
    amounts_by_det3 = {
        1: (5, 5),
        2: (5, 6, 6),
        3: (5, None),
        4: (None, None),
        None: (1, 2),
        5: (9,),
    }
    facts = [
        make_fact(amount, det3=det3)
        for det3, amounts in amounts_by_det3.items()
        for amount in amounts
    ]
    facts += [
        make_fact(5, agent_name="BETA"),
        make_fact(8, det3=5, registered_at=at(11)),
    ]
    facts += [make_fact(registered_at=None), make_fact(agent_id=None)] * 2
    result_df = fact_conflicts(spark, source_of(facts=facts))
    assert to_multiset(
        result_df,
        "det3",
        "row_count",
        "amount_count",
        "min_amount",
        "max_amount",
        "kind",
    ) == {
        (1, 3, 1, 5, 5, "repeat"): 1,
        (2, 3, 2, 5, 6, "conflict"): 1,
        (3, 2, 2, 5, 5, "conflict"): 1,
        (4, 2, 1, None, None, "repeat"): 1,
        (None, 2, 2, 1, 2, "conflict"): 1,
    }


def test_upload_reconciliation_assigns_each_status(spark, source_of):
    just_after_upload = at(10, 0, 1)
    uploads = [upload(agent_id=agent_id) for agent_id in (1, 2, 3, 4)]
    uploads += [
        upload(100, at(12), agent_id=1),
        upload(None, agent_id=5),
        upload(1, None, agent_id=6),
    ]
    facts = [make_fact(agent_id=agent_id, nature=55) for agent_id in (1, 1, 3, 5)]
    facts += [
        make_fact(agent_id=2, registered_at=at(9)),
        make_fact(agent_id=3, registered_at=just_after_upload),
    ]
    facts += [make_fact(agent_id=4, registered_at=None)]
    result_df = upload_reconciliation(spark, source_of(uploads=uploads, facts=facts))
    assert to_multiset(result_df.drop("process_date")) == {
        (1, at(10), at(10), "in_step", 2): 1,
        (2, at(10), at(9), "facts_behind", 0): 1,
        (3, at(10), just_after_upload, "facts_ahead", 1): 1,
        (4, at(10), None, "no_facts", 0): 1,
        (5, None, at(10), "no_upload", 0): 1,
    }


def test_facts_join_acts_many_to_many_on_agent_and_date(spark, source_of):
    facts = [
        make_fact(1),
        make_fact(1),
        make_fact(2, process_date=JUNE),
        make_fact(3, agent_id=None),
    ]
    acts = [
        make_act(),
        make_act(),
        make_act(act_type="Prorrogação ", act_number=None, act_ref="20 "),
    ]
    acts += [make_act(agent_id=None), make_act(agent_id=8)]
    result_df = facts_with_resolutions(spark, source_of(facts=facts, acts=acts))
    assert to_multiset(result_df, "amount", "act_type", "resolution") == {
        (1, "Ordinário", "REH 12/2020"): 4,
        (1, "Prorrogação ", "REH /20 "): 2,
    }


def test_resolution_periods_are_contiguous(spark, source_of):
    acts = [
        make_act(act_type="ORDINÁRIO "),
        make_act(act_type="x"),
        make_act(act_number=9, act_type="x"),
    ]
    acts += [make_act(effective_date=JUNE, act_type="Ordinario", act_ref=None)]
    acts += [
        make_act(agent_id=8, act_type=None),
        make_act(agent_id=None),
        make_act(effective_date=None),
    ]
    assert to_multiset(resolution_periods(spark, source_of(acts=acts))) == {
        (7, PROCESS_DATE, JUNE, "REH 12/2020; REH 9/2020", True): 1,
        (7, JUNE, None, "REH 12/", False): 1,
        (8, PROCESS_DATE, None, "REH 12/2020", True): 1,
    }


def test_frequent_excluded_lines_one_percent_threshold_is_inclusive(spark, source_of):
    counts_by_nature = {55: 296, None: 3, 56: 1, 1: 500}
    facts = [
        make_fact(nature=nature)
        for nature, count in counts_by_nature.items()
        for _ in range(count)
    ]
    result_df = frequent_excluded_lines(spark, source_of(facts=facts))
    assert to_multiset(result_df, "nature", "approx_rows", "excluded_rows") == {
        (55, 296, 300): 1,
        (None, 3, 300): 1,
    }


def test_recode_audit_counts_both_codes_and_overlapping_lines(spark, source_of):
    lines = [
        (396, 1),
        (396, 1),
        (1000042, 1),
        (1000042, 2),
        (69, 1),
        (1000040, 1),
        (391, 1),
    ]
    facts = [
        make_fact(consumer_unit=unit, det3=det3)
        for unit, det3 in lines + [(396, 55), (396, None)]
    ]
    result_df = recode_audit(
        spark, source_of(facts=facts + [make_fact(consumer_unit=69, agent_id=None)])
    )
    assert to_multiset(result_df.drop("agent_id", "process_date")) == {
        (396, 1000042, 2, 2, 1): 1,
        (69, 1000041, 1, 0, 0): 1,
        (5216, 1000040, 0, 1, 0): 1,
    }


def test_column_profile_compares_strings_exactly_and_includes_empty_tables(
    spark, source_of
):
    letters = ["é", "é", "É", "é ", "e\N{COMBINING ACUTE ACCENT}", "", None]
    rows = source_column_profile(
        spark, source_of(petitions=list(map(petition, letters)))
    ).collect()
    profile = {(table, column): tuple(counts) for table, column, *counts in rows}
    assert len(rows) == 18 + 4 + 5 + 11 + 4 + 11
    assert profile["petitions", "letter"] == (7, 1, 5)
    assert profile["petitions", "agent_id"] == (7, 0, 1)
    assert profile["facts", "amount"] == (0, 0, 0)


def test_process_listed_only_in_rejected_request_is_unrequested(spark, source_of):
    rejected_request = make_request(2, 3, request_id=2) + [
        {**make_request(9, request_id=2, month=5)[0], "slot": 2}
    ]
    facts = [make_fact(agent_id=agent_id) for agent_id in (1, 2, 3, 4, 4)]
    facts += [
        make_fact(agent_id=1, process_date=JUNE),
        make_fact(agent_id=5, nature=55),
    ]
    result_df = unrequested_processes(
        spark, source_of(requests=make_request(1, 2) + rejected_request, facts=facts)
    )
    assert to_multiset(result_df.drop("updated_at")) == {
        (1, JUNE, 1, "not_requested"): 1,
        (3, PROCESS_DATE, 1, "request_rejected"): 1,
        (4, PROCESS_DATE, 2, "not_requested"): 1,
    }


def test_network_tariff_fallbacks_assigns_each_status(spark, source_of):
    agent_years = [
        (1, 2020),
        (1, 2020),
        (1, 2019),
        (2, 2019),
        (2, 2021),
        (3, 2019),
        (4, 2018),
    ]
    tariffs = [
        make_network_tariff(tariff_agent_id=agent_id, ref_year=year)
        for agent_id, year in agent_years
    ]
    tariffs.append(make_network_tariff(tariff_agent_id=3, base_code=4))
    requests = make_request(1, 2, 3, 4, None, month=13) + make_request(
        1, request_id=2, year=None
    )
    result_df = network_tariff_fallbacks(
        spark, source_of(requests=requests, network_tariffs=tariffs)
    )
    assert to_multiset(result_df) == {
        (1, 0, 1, 2020, 2, "current"): 1,
        (1, 1, 2, 2019, 1, "fallback"): 1,
        (1, 2, 3, 2020, 0, "filtered_out"): 1,
        (1, 3, 4, None, 0, "no_rows"): 1,
        (2, 0, 1, None, 0, "no_rows"): 1,
    }


def test_financial_rollup_sums_current_amounts_at_four_levels(spark, source_of):
    facts = [
        make_financial_fact(1000, registered_at=None),
        make_financial_fact(8),
        make_financial_fact(10),
        make_financial_fact(-4, det3=2),
        make_financial_fact(None, det3=2, registered_at=at(11)),
        make_financial_fact(0, agent_id=8),
        make_financial_fact(-1, process_date=JUNE),
        make_financial_fact(3, process_date=NEXT_APRIL),
        make_financial_fact(99, agent_id=None),
        make_fact(99),
    ]
    assert to_multiset(financial_rollup(spark, source_of(facts=facts))) == Counter(
        [
            ("agent", 2020, 4, 7, 2, 10, -4, 6),
            ("agent", 2020, 4, 8, 1, 0, 0, 0),
            ("agent", 2020, 6, 7, 1, 0, -1, -1),
            ("agent", 2021, 4, 7, 1, 3, 0, 3),
            ("month", 2020, 4, None, 3, 10, -4, 6),
            ("month", 2020, 6, None, 1, 0, -1, -1),
            ("month", 2021, 4, None, 1, 3, 0, 3),
            ("year", 2020, None, None, 4, 10, -5, 5),
            ("year", 2021, None, None, 1, 3, 0, 3),
            ("all", None, None, None, 5, 13, -5, 8),
        ]
    )


def test_b1_reconciliation_selects_value_closest_to_published_tariff(spark, source_of):
    # Agents 1, 2 and 4 have a published tariff of 400. Agents 1-3 each have April and June processes.
    amounts_by_agent = {1: (400, 450), 2: (410, 390), 3: (700, 600)}
    facts = [
        make_b1_fact(amount, agent_id=agent_id, process_date=process_date)
        for agent_id, amounts in amounts_by_agent.items()
        for amount, process_date in zip(amounts, (PROCESS_DATE, JUNE))
    ]
    facts.append(make_b1_fact(400, agent_id=2, registered_at=at(9)))
    tariffs = [make_applied_tariff(agent_id=agent_id) for agent_id in (1, 2, 4)]
    tariffs += [
        make_applied_tariff(agent_id=1, te=Decimal(1)),
        make_applied_tariff(agent_id=3, te=None),
    ]
    tariffs += [make_applied_tariff(agent_id=5, event_code=1)]
    source = source_of(
        facts=facts, applied_tariffs=[{**row, "ref_year": 2020} for row in tariffs]
    )
    assert to_multiset(b1_reconciliation(spark, source).drop("year")) == {
        (1, 400, 400, 0, "match"): 1,
        (2, 390, 400, -10, "differs"): 1,
        (3, 600, None, None, "unpublished"): 1,
        (4, None, 400, None, "uncalculated"): 1,
    }


def test_tariff_class_statistics_deduplicates_and_ignores_case_but_not_accents(
    spark, source_of
):
    def make_tariff(tusd, **overrides):
        return make_applied_tariff(
            **{"tusd": Decimal(tusd), "te": Decimal(10), **overrides}
        )

    tariffs = [
        make_tariff(10),
        make_tariff(10),
        make_tariff(20, modality="CONVENCIONAL "),
        make_tariff(50, agent_id=8),
    ]
    tariffs += [make_tariff(120), make_tariff(5, tariff_base="Tarifa de Aplicacao")]
    tariffs += [
        make_tariff(99, event_code=1),
        make_tariff(99, te=None),
        make_tariff(99, agent_id=None),
    ]
    assert to_multiset(
        tariff_class_statistics(spark, source_of(applied_tariffs=tariffs))
    ) == {
        (
            2019,
            "tarifa de aplicação",
            "b1",
            "convencional",
            4,
            2,
            50,
            10,
            20,
            45,
            130,
        ): 1,
        (2019, "tarifa de aplicacao", "b1", "convencional", 1, 1, 5, 10, 15, 15, 15): 1,
    }


def test_network_tariff_changes_compares_only_consecutive_years(spark, source_of):
    yearly_amounts = [
        (2017, 0),
        (2018, 8),
        (2018, 4),
        (2019, 10),
        (2019, 10),
        (2021, 5),
    ]
    tariffs = [
        make_network_tariff(ref_year=year, tariff=Decimal(amount))
        for year, amount in yearly_amounts
    ]
    tariffs += [make_network_tariff(time_band=3), make_network_tariff(tariff=None)]
    result_df = network_tariff_changes(spark, source_of(network_tariffs=tariffs))
    assert to_multiset(
        result_df, "ref_year", "tariff", "prior_tariff", "change_pct"
    ) == {
        (2017, 0, None, None): 1,
        (2018, 8, 0, None): 1,
        (2019, 10, 8, 25): 1,
        (2021, 5, None, None): 1,
    }
