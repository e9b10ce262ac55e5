import datetime as dt

import pytest

from ratebook.plans import extracts
from tests.builders import (
    PROFILE_ROWS,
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

LAST_YEAR = dt.date(2019, 4, 22)
DECEMBER = dt.date(2020, 12, 1)


def test_agent_requested_twice_appears_in_both_slots(spark, source_of):
    source = source_of(
        requests=make_request(7, 3, 7), facts=[make_fact(), make_fact(agent_id=3)]
    )
    df = extracts.process_facts(spark, source)
    assert to_multiset(df, "slot", "agent_id") == {(0, 7): 1, (1, 3): 1, (2, 7): 1}


def test_requested_agent_ids_are_truncated_and_invalid_ids_do_not_match(
    spark, source_of
):
    agent_ids = (7, -7, 0, 2**63 - 1)
    source = source_of(
        requests=make_request(7.9, -7.9, None, float("nan"), 2.0**63),
        facts=[make_fact(agent_id=agent_id) for agent_id in agent_ids],
    )
    assert to_multiset(extracts.process_facts(spark, source), "agent_id") == {
        (7,): 1,
        (-7,): 1,
    }


def test_only_the_requested_month_is_extracted(spark, source_of):
    days = [
        dt.date(2020, 3, 31),
        dt.date(2020, 4, 1),
        dt.date(2020, 4, 30),
        dt.date(2020, 5, 1),
    ]
    facts = [
        make_fact(amount, process_date=day)
        for amount, day in enumerate([*days, LAST_YEAR])
    ]
    source = source_of(requests=make_request(7), facts=facts)
    assert to_multiset(extracts.process_facts(spark, source), "amount") == {
        (1,): 1,
        (2,): 1,
    }
    assert to_multiset(extracts.period_extract(spark, source, 2020, 4), "amount") == {
        (1,): 1,
        (2,): 1,
    }


def test_units_are_recoded_after_allowlist_filter(spark, source_of):
    units = (396, 69, 5216, 391, 1000042, None)
    source = source_of(
        requests=make_request(7),
        facts=[make_fact(consumer_unit=unit) for unit in units],
    )
    recoded = to_multiset(extracts.process_facts(spark, source), "consumer_unit")
    assert recoded == {(1000042,): 1, (1000041,): 1, (1000040,): 1, (391,): 1}


def test_custom_recodes_do_not_chain(spark, source_of):
    source = source_of(
        requests=make_request(7),
        facts=[make_fact(consumer_unit=69), make_fact(consumer_unit=396)],
    )
    df = extracts.process_facts(spark, source, recodes={69: 396, 396: 5})
    assert to_multiset(df, "consumer_unit") == {(396,): 1, (5,): 1}


def test_financial_components_keep_duplicates_and_revisions(spark, source_of):
    facts = [
        make_financial_fact(1),
        make_financial_fact(1),
        make_financial_fact(2, registered_at=at(11)),
        make_fact(3),
    ]
    df = extracts.financial_components(
        spark, source_of(requests=make_request(7), facts=facts)
    )
    assert to_multiset(df, "amount") == {(1,): 2, (2,): 1}


def test_empty_dimension_allowlist_filters_out_all_rows(spark, source_of):
    profiles = [row for row in PROFILE_ROWS if row["dimension"] != "unit"]
    source = source_of(
        requests=make_request(7), facts=[make_fact()], code_profiles=profiles
    )
    assert extracts.process_facts(spark, source).isEmpty()


@pytest.mark.parametrize("month", [0, 13, "4 OR 1=1"])
def test_period_extract_rejects_invalid_month(spark, empty_source, month):
    with pytest.raises(ValueError, match="month"):
        extracts.period_extract(spark, empty_source, 2020, month)


def test_trial_uploads_are_excluded_from_max_timestamp_but_kept_on_ties(
    spark, source_of
):
    uploads = [
        upload(98, at(9)),
        upload(99),
        upload(100),
        upload(None),
        upload(101, at(11)),
    ]
    uploads.append(upload(1, None, agent_id=8))
    df = extracts.latest_uploads(
        spark, source_of(requests=make_request(7, 8), uploads=uploads)
    )
    assert to_multiset(df, "version") == {(99,): 1, (100,): 1, (None,): 1}


def test_uploads_and_petitions_ignore_the_month(spark, source_of):
    source = source_of(
        requests=make_request(7, month=None),
        uploads=[
            upload(),
            upload(process_date=DECEMBER),
            upload(process_date=LAST_YEAR),
        ],
        petitions=[
            petition(),
            petition(process_date=DECEMBER),
            petition(process_date=LAST_YEAR),
        ],
    )
    assert extracts.latest_uploads(spark, source).count() == 2
    assert extracts.agent_petitions(spark, source).count() == 2


def test_b1_resolutions_do_not_fall_back_when_latest_act_is_extraordinary(
    spark, source_of
):
    source = source_of(
        requests=make_request(7),
        acts=[make_act(effective_date=LAST_YEAR), make_act(act_type="Extraordinário")],
        facts=[make_b1_fact(process_date=LAST_YEAR), make_b1_fact()],
    )
    assert extracts.b1_resolutions(spark, source).isEmpty()


def test_b1_resolutions_include_unrequested_agents_and_later_months(spark, source_of):
    source = source_of(
        requests=make_request(None),
        acts=[
            make_act(agent_id=9, effective_date=DECEMBER),
            make_act(effective_date=LAST_YEAR),
        ],
        facts=[
            make_b1_fact(agent_id=9, process_date=DECEMBER),
            make_b1_fact(process_date=LAST_YEAR),
        ],
    )
    df = extracts.b1_resolutions(spark, source)
    assert to_multiset(df, "agent_id", "year") == {(9, 2020): 1, (7, 2019): 1}


def test_b1_resolutions_are_deduplicated_across_request_years(spark, source_of):
    request_rows = make_request(7, 7)
    request_rows[1]["req_year"] = 2021
    source = source_of(
        requests=request_rows,
        acts=[make_act(), make_act()],
        facts=[make_b1_fact(), make_b1_fact()],
    )
    assert extracts.b1_resolutions(spark, source).count() == 1


def test_labels_leave_missing_parts_empty(spark, source_of):
    acts = [
        make_act(),
        make_act(act_number=None),
        make_act(act_ref=None, act_type=None),
        make_act(act_ref="20"),
    ]
    source = source_of(requests=make_request(7), acts=acts, facts=[make_b1_fact()])
    labels = {
        row.resolution for row in extracts.b1_resolutions(spark, source).collect()
    }
    assert labels == {"REH 12/2020", "REH /2020", "REH 12/", "REH 12/20"}


def test_b1_resolutions_are_sorted_by_agent_name_within_request(spark, small_source):
    rows = extracts.b1_resolutions(spark, small_source).collect()
    sort_keys = [(row.request_id, row.agent_name or "") for row in rows]
    request_ids = list(dict.fromkeys(request_id for request_id, _ in sort_keys))
    assert sort_keys and sort_keys == sorted(
        sort_keys, key=lambda row: (request_ids.index(row[0]), row[1])
    )


def test_tariff_class_matching_ignores_only_case_and_trailing_spaces(spark, source_of):
    tariffs = [
        make_applied_tariff(subgroup_name=name)
        for name in ("b1", "B1", "b1 ", " b1", "b1\t")
    ]
    tariffs += [
        make_applied_tariff(detail="nao se aplica"),
        make_applied_tariff(ref_year=2018),
    ]
    source = source_of(requests=make_request(7), applied_tariffs=tariffs)
    normalized_matches = to_multiset(
        extracts.prior_b1_tariffs(spark, source), "subgroup_name"
    )
    exact_matches = to_multiset(
        extracts.prior_b1_tariffs(spark, source, exact_text=True), "subgroup_name"
    )
    assert normalized_matches == {("b1",): 1, ("B1",): 1, ("b1 ",): 1}
    assert exact_matches == {("b1",): 1}


def test_network_tariff_year_is_selected_before_filtering(spark, source_of):
    tariffs = [
        make_network_tariff(ref_year=2019),
        make_network_tariff(base_code=4),
        make_network_tariff(tariff_agent_id=3, ref_year=2019),
        make_network_tariff(tariff_agent_id=4, ref_year=2018),
    ]
    source = source_of(requests=make_request(7, 3, 4, 8), network_tariffs=tariffs)
    df = extracts.current_network_tariffs(spark, source)
    assert to_multiset(df, "tariff_agent_id", "ref_year") == {(3, 2019): 1}
