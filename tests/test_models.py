"""Tests for the ML jobs: accuracy on held-out years, robustness and data leakage."""

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratebook.models.forecast import b1_forecast
from ratebook.models.peers import agent_peer_groups
from ratebook.models.process_types import process_type_prediction
from ratebook.models.suspects import suspect_process_scores
from ratebook.sources.tables import open_tables
from tests.builders import (
    at,
    make_b1_fact,
    make_fact,
    make_financial_fact,
    petition,
    upload,
)
from tests.compare import to_multiset

MODELS = [
    b1_forecast,
    agent_peer_groups,
    process_type_prediction,
    suspect_process_scores,
]


def april_date(year: int) -> dt.date:
    return dt.date(year, 4, 22)


@pytest.mark.parametrize("model", MODELS)
def test_model_handles_edge_case_and_empty_tables(
    spark, awkward_source, empty_source, model
):
    edge_case_df = model(spark, awkward_source)
    empty_df = model(spark, empty_source)
    assert edge_case_df.collect() and not empty_df.collect()
    assert edge_case_df.dtypes == empty_df.dtypes


def test_forecast_beats_naive_baseline(spark, sample_source):
    pdf = b1_forecast(spark, sample_source).toPandas().astype(float)

    def median_relative_error(forecast):
        return ((forecast - pdf.actual_amount).abs() / pdf.actual_amount).median()

    assert (
        len(pdf) >= 100 and pdf.predicted_amount.between(0, math.inf, "neither").all()
    )
    assert median_relative_error(pdf.predicted_amount) <= 0.7 * median_relative_error(
        pdf.prior_amount
    )


def test_forecast_ignores_holdout_year_and_duplicates(spark, sample_source):
    tables = open_tables(spark, sample_source)
    amount = F.when(F.year("process_date") >= 2024, F.col("amount") * 3).otherwise(
        F.col("amount")
    )
    perturbed_df = tables["facts"].withColumn("amount", amount.cast("decimal(28,10)"))
    original, perturbed = (
        to_multiset(b1_forecast(spark, source), "agent_id", "predicted_amount")
        for source in (tables, tables.replacing(facts=perturbed_df.union(perturbed_df)))
    )
    assert original == perturbed


def test_forecast_extrapolates_constant_growth_per_agent(spark, source_of):
    tariffs = {
        7: (1000, 1100, 1210, 1331, 1),
        8: (1000, 1200, 1440, 1728, 1),
        9: (1, 0, 1, 0, 1),
    }
    facts = [
        make_b1_fact(amount, agent_id=agent_id, process_date=april_date(year))
        for agent_id, amounts in tariffs.items()
        for year, amount in enumerate(amounts, start=2020)
    ]
    df = b1_forecast(spark, source_of(facts=facts)).select(
        "agent_id", "predicted_amount"
    )
    assert dict(df.collect()) == pytest.approx({7: 1464.1, 8: 2073.6})


def test_forecast_tracks_high_market_growth_despite_unit_error(spark, source_of):
    tariffs = {agent_id: [100, 300, 900, 2700, 1] for agent_id in range(5)}
    tariffs[0][0] *= 1000
    facts = [
        make_b1_fact(amount, agent_id=agent_id, process_date=april_date(year))
        for agent_id, amounts in tariffs.items()
        for year, amount in enumerate(amounts, start=2020)
    ]
    rows = b1_forecast(spark, source_of(facts=facts)).collect()
    assert [row.predicted_amount for row in rows] == pytest.approx([8100] * 5)


def test_forecast_without_history_falls_back_to_prior_year(spark, source_of):
    facts = [
        make_b1_fact(500, process_date=april_date(2023)),
        make_b1_fact(600, process_date=april_date(2024)),
    ]
    assert to_multiset(b1_forecast(spark, source_of(facts=facts))) == {
        (7, 500, 600, 500.0): 1
    }


def test_peer_groups_reduce_within_cluster_variance(spark, sample_source):
    pdf = agent_peer_groups(spark, sample_source).toPandas()
    shares = pdf.filter(like="share_")
    within_cluster_sse = (
        ((shares - shares.groupby(pdf.peer_group).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(pdf.peer_group) == {0, 1, 2, 3}
    assert within_cluster_sse <= 0.6 * ((shares - shares.mean()) ** 2).to_numpy().sum()


def test_shares_use_absolute_current_amounts(spark, source_of):
    facts = [
        make_financial_fact(1000, registered_at=at(9)),
        make_financial_fact(-30),
        make_financial_fact(10, tariff_group=99),
        make_financial_fact(3, agent_id=8),
        make_financial_fact(1, agent_id=8, tariff_group=99),
        make_financial_fact(0, agent_id=9),
    ]
    df = agent_peer_groups(spark, source_of(facts=facts))
    assert to_multiset(df) == {
        (agent_id, 0.75, 0, 0, 0, 0.25, 0): 1 for agent_id in (7, 8)
    }


def test_type_prediction_beats_majority_baseline_without_label_leakage(
    spark, sample_source
):
    tables = open_tables(spark, sample_source)
    predictions_df = process_type_prediction(spark, tables)
    labeled_rows = predictions_df.dropna().collect()
    error_count = sum(row.predicted_type != row.stated_type for row in labeled_rows)
    majority_count = max(Counter(row.stated_type for row in labeled_rows).values())
    assert len(labeled_rows) >= 100 and error_count <= 0.75 * (
        len(labeled_rows) - majority_count
    )

    train_petitions_df = tables["petitions"].where("year(process_date) < 2024")
    unlabeled_df = process_type_prediction(
        spark, tables.replacing(petitions=train_petitions_df)
    )
    assert to_multiset(unlabeled_df.drop("stated_type")) == to_multiset(
        predictions_df.drop("stated_type")
    )


def test_type_prediction_handles_rare_and_high_cardinality_labels(spark, source_of):
    # A process of type n has n + 1 facts and n + 1 uploads. Under 1% of processes have the last type.
    train_labels = [0] * 600 + [*range(1, 39)] * 8 + [39] * 6
    examples = [(2023, label) for label in train_labels] + [
        (2024, label) for label in range(40)
    ]
    facts, uploads, petitions = [], [], []
    for agent_id, (year, label) in enumerate(examples):
        process_key = {"agent_id": agent_id, "process_date": april_date(year)}
        timestamp = dt.datetime(year, 4, 1)
        facts += [make_fact(registered_at=timestamp, **process_key)] * (label + 1)
        uploads += [upload(1, timestamp, **process_key)] * (label + 1)
        petitions.append(petition(process_type=f"type {label}", **process_key))
    df = process_type_prediction(
        spark, source_of(facts=facts, uploads=uploads, petitions=petitions)
    )
    assert to_multiset(df, "stated_type", "predicted_type") == {
        (f"type {n}",) * 2: 1 for n in range(40)
    }


def test_stated_type_is_null_unless_petitions_agree(spark, source_of):
    facts = [
        make_fact(),
        *(
            make_fact(agent_id=agent_id, process_date=april_date(2024))
            for agent_id in (1, 2, 3)
        ),
    ]
    process_types = [
        (1, "Revisão"),
        (1, "REVISÃO "),
        (1, None),
        (2, "Revisão"),
        (2, "Reajuste"),
    ]
    holdout_petitions = [
        petition(agent_id=agent_id, process_date=april_date(2024), process_type=name)
        for agent_id, name in process_types
    ]
    for train_petitions, expected_type in (([], None), ([petition()], "reajuste")):
        df = process_type_prediction(
            spark, source_of(facts=facts, petitions=holdout_petitions + train_petitions)
        )
        assert to_multiset(df.drop("process_date")) == Counter(
            [
                (1, "revisão", expected_type),
                (2, None, expected_type),
                (3, None, expected_type),
            ]
        )


def test_injected_anomalies_rank_highest_with_expected_signals(spark, source_of):
    rng, facts, uploads = random.Random(1), {}, []
    for agent_id in range(20):
        for year in range(2018, 2024):
            process_key = {"agent_id": agent_id, "process_date": april_date(year)}
            timestamp = dt.datetime(year, 4, 1)
            uploads.append(upload(1, timestamp, **process_key))
            for det3 in range(1, 6):
                amount = rng.randint(10**6, 2 * 10**6)
                facts[agent_id, year, det3] = make_fact(
                    amount, det3=det3, registered_at=timestamp, **process_key
                )
    facts[3, 2020, 1]["amount"] *= 1000
    for det3 in range(1, 6):
        facts[4, 2023, det3]["amount"] = facts[4, 2022, det3]["amount"]

    source = source_of(facts=list(facts.values()), uploads=uploads)
    scores_df = suspect_process_scores(spark, source)
    top_ranked = to_multiset(
        scores_df.where("suspect_rank <= 2"), "agent_id", "process_date", "main_signal"
    )
    assert top_ranked == {
        (3, april_date(2020), "out_of_scale"): 1,
        (4, april_date(2023), "copied"): 1,
    }
    assert to_multiset(scores_df.where("suspect_rank > 2"), "score", "main_signal") == {
        (0, None): 118
    }
