"""Example-based tests for boundary conditions in the monitoring and analysis jobs."""

import datetime as dt
from decimal import Decimal

from ratebook.plans import (
    financial,
    near_misses,
    plausibility,
    profiling,
    progress,
    residential,
    revisions,
    uploads,
)
from tests.builders import (
    PROCESS_DATE,
    make_act,
    at,
    make_b1_fact,
    make_fact,
    make_financial_fact,
    petition,
    make_request,
    upload,
)
from tests.compare import to_multiset


def april_date(year: int) -> dt.date:
    return dt.date(year, 4, 22)


def test_fact_gets_highest_eligible_version_as_of_registration(spark, source_of):
    source = source_of(
        uploads=[upload(1, at(9)), upload(3), upload(2), upload(100, at(11))],
        facts=[make_fact(hour, registered_at=at(hour)) for hour in (8, 9, 10, 12)],
    )
    actual = to_multiset(
        uploads.facts_with_versions(spark, source), "amount", "version", "uploaded_at"
    )
    assert actual == {
        (8, None, None): 1,
        (9, 1, at(9)): 1,
        (10, 3, at(10)): 1,
        (12, 3, at(10)): 1,
    }


def test_version_snapshot_includes_unrevised_lines(spark, source_of):
    facts = [make_fact(hour, registered_at=at(hour)) for hour in (1, 2, 3)]
    facts += [
        make_fact(10, det3=2, registered_at=at(1)),
        make_fact(30, det3=3, registered_at=at(3)),
    ]
    source = source_of(
        facts=facts, uploads=[upload(version, at(version)) for version in (1, 2, 3)]
    )
    assert to_multiset(uploads.lines_at_version(spark, source, 2), "amount") == {
        (2,): 1,
        (10,): 1,
    }


def test_classifies_version_faults(spark, source_of):
    upload_log = [
        upload(version, at(hour)) for hour, version in enumerate((5, 6, 6, 100, 9, 1))
    ]
    faults_df = uploads.upload_version_faults(spark, source_of(uploads=upload_log * 2))
    assert to_multiset(faults_df, "version", "fault") == {
        (6, "repeat"): 1,
        (9, "gap"): 1,
        (1, "backward"): 1,
    }


def test_revision_change_references_previous_registration(spark, source_of):
    facts = [
        make_fact(amount, registered_at=at(hour))
        for hour, amount in enumerate((5, 5, 7))
    ]
    changes_df = revisions.fact_revision_changes(spark, source_of(facts=facts))
    assert to_multiset(changes_df, "registered_at", "previous_at", "difference") == {
        (at(2), at(1), 2): 1
    }


def test_total_history_replaces_revised_lines(spark, source_of):
    facts = [
        make_financial_fact(10),
        make_financial_fact(5, det3=2),
        make_financial_fact(3, registered_at=at(11)),
    ]
    history_df = financial.financial_total_history(spark, source_of(facts=facts))
    actual = to_multiset(history_df.drop("agent_id", "process_date"))
    assert actual == {(at(10), 2, 0, 15, 15): 1, (at(11), 0, 1, -7, 8): 1}


def test_late_revisions_start_next_day_and_preserve_decimal_precision(spark, source_of):
    midnight = dt.datetime(2020, 4, 23)
    facts = [
        make_financial_fact(
            "100000000000.0000000001", registered_at=midnight - dt.timedelta.resolution
        ),
        make_financial_fact("100000000000.0000000004", registered_at=midnight),
    ]
    impact_df = financial.late_revision_impact(spark, source_of(facts=facts))
    assert to_multiset(impact_df, "late_lines", "difference") == {
        (1, Decimal("0.0000000003")): 1
    }


def test_component_variation_uses_only_final_process_of_prior_year(spark, source_of):
    december = dt.date(2019, 12, 1)
    facts = [make_fact(-50), make_fact(-100, process_date=december)]
    facts += [make_fact(8, det1=2), make_fact(4, det1=2, process_date=april_date(2019))]
    df = financial.component_variation(spark, source_of(facts=facts)).dropna(
        subset="prior_date"
    )
    actual = to_multiset(df, "det1", "prior_date", "prior_total", "change_pct")
    assert actual == {(1, december, -100, 50.0): 1, (2, december, None, None): 1}


def test_outlier_threshold_is_inclusive_at_twenty_times_lower_median(spark, source_of):
    amounts = (5, 6, 100, 150, 1999, -2000, 0)
    facts = [
        make_fact(amount, process_date=april_date(2010 + n))
        for n, amount in enumerate(amounts)
    ]
    df = plausibility.amount_outliers(spark, source_of(facts=facts))
    actual = to_multiset(df, "amount", "typical_amount", "direction")
    assert actual == {(5, 100, "low"): 1, (-2000, 100, "high"): 1}


def test_line_missing_from_previous_process_counts_as_new(spark, source_of):
    facts = [
        make_fact(process_date=april_date(2018)),
        make_fact(det3=2, process_date=april_date(2019)),
        make_fact(),
    ]
    df = plausibility.process_line_turnover(spark, source_of(facts=facts))
    assert to_multiset(df, "new_lines", "dropped_lines", "unchanged_lines") == {
        (1, 1, 0): 2
    }


def test_reverted_agent_name_starts_new_validity_period(spark, source_of):
    names = ["ALFA", "alfa ", "Beta", "Alfa"]
    facts = [
        make_fact(agent_name=name, process_date=april_date(2017 + n))
        for n, name in enumerate(names)
    ]
    df = profiling.agent_name_history(spark, source_of(facts=facts)).drop("agent_id")
    assert to_multiset(df) == {
        (april_date(2017), april_date(2019), "alfa", 2): 1,
        (april_date(2019), april_date(2020), "beta", 1): 1,
        (april_date(2020), None, "alfa", 1): 1,
    }


def test_tariff_is_effective_until_next_process_or_end_of_next_year(spark, source_of):
    facts = [make_b1_fact(400), make_b1_fact(500, process_date=dt.date(2020, 7, 1))]
    df = residential.monthly_b1_in_force(spark, source_of(facts=facts))
    assert to_multiset(df, "amount") == {(400,): 2, (500,): 18}


def test_b1_gaps_report_first_matching_reason(spark, source_of):
    source = source_of(
        requests=make_request(None),
        acts=[
            make_act(),
            make_act(agent_id=2, act_type="Retificação"),
            make_act(agent_id=3),
            make_act(agent_id=4),
        ],
        facts=[
            make_b1_fact(),
            make_fact(agent_id=1),
            make_b1_fact(agent_id=4, agent_alt_id=None),
        ],
    )
    reasons = dict(
        progress.b1_gaps(spark, source).select("agent_id", "reason").collect()
    )
    assert reasons == {
        1: "no_act",
        2: "not_ordinary",
        3: "no_b1_fact",
        4: "alt_id_excluded",
    }


def test_misdated_documents_suggest_nearest_process_date(spark, source_of):
    later_date = dt.date(2020, 4, 28)
    source = source_of(
        facts=[make_fact(), make_fact(process_date=later_date)],
        acts=[
            make_act(),
            make_act(effective_date=dt.date(2020, 4, 25)),
            make_act(effective_date=april_date(2021)),
        ],
        petitions=[petition(process_date=dt.date(2020, 4, 27))],
    )
    actual = to_multiset(
        near_misses.misdated_documents(spark, source), "suggested_date", "days_off"
    )
    assert actual == {(PROCESS_DATE, 3): 1, (later_date, -1): 1}


def test_only_fuzzy_matches_count_as_misspelled(spark, source_of):
    act_types = [
        "ORDINÁRIO ",
        "Ordinario",
        "Ordinario",
        "Ordinário\t",
        "Extraordinário",
        None,
    ]
    df = near_misses.misspelled_texts(
        spark, source_of(acts=[make_act(act_type=t) for t in act_types])
    )
    assert to_multiset(df, "spelling", "row_count") == {
        ("Ordinario", 2): 1,
        ("Ordinário\t", 1): 1,
    }
