"""Tests that compare the approximate aggregation jobs with exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from ratebook.plans.profiling import (
    PLAUSIBILITY_QUANTILES,
    approx_amount_quantiles,
    approx_distinct_series,
)
from ratebook.sources.schemas import CODE_KEYS
from ratebook.sources.tables import open_tables
from tests.builders import make_fact
from tests.compare import to_multiset, connect_duckdb


@pytest.fixture
def crowded_source(source_of):
    """Build a source with amounts that differ only beyond double precision, at three magnitudes."""
    step = Decimal("0.0000000001")
    bases = [
        Decimal("-99999999999999999"),
        Decimal("123456789012.5"),
        Decimal(10**18 - 1),
    ]
    return source_of(
        facts=[
            make_fact(base + n * step, unit=unit)
            for unit, base in enumerate(bases)
            for n in range(900)
        ]
    )


@pytest.mark.parametrize(
    "source", ["sample_source", "awkward_source", "crowded_source"]
)
def test_quantile_rank_error_is_within_one_percent(spark, request, source):
    source_dir = request.getfixturevalue(source)
    cursor = connect_duckdb(source_dir).execute(
        """SELECT year(process_date), nature, unit, list(amount ORDER BY amount) FROM facts
        WHERE COLUMNS(['process_date', 'nature', 'unit', 'amount']) IS NOT NULL GROUP BY ALL"""
    )
    amounts_by_key = {tuple(key): amounts for *key, amounts in cursor.fetchall()}
    rows = approx_amount_quantiles(spark, source_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(amounts_by_key)
    for row in rows:
        amounts = amounts_by_key[row[:3]]
        assert row.row_count == len(amounts)
        assert row.p05 <= row.p50 <= row.p95
        for name, probability in PLAUSIBILITY_QUANTILES.items():
            assert bisect_left(amounts, row[name]) <= (probability + 0.01) * len(
                amounts
            )
            assert bisect_right(amounts, row[name]) >= (probability - 0.01) * len(
                amounts
            )


@pytest.mark.parametrize("source", ["sample_source", "awkward_source", "empty_source"])
def test_distinct_counts_are_within_five_percent(spark, request, source):
    source_dir = request.getfixturevalue(source)
    code_columns = ", ".join(CODE_KEYS)
    cursor = connect_duckdb(source_dir).execute(
        f"""SELECT coalesce(year(process_date)::VARCHAR, 'all'), count(*), count(DISTINCT agent_id),
            count(DISTINCT [{code_columns}]), count(DISTINCT [agent_id, {code_columns}])
        FROM facts WHERE agent_id IS NOT NULL AND process_date IS NOT NULL
        GROUP BY ROLLUP (year(process_date)) HAVING count(*) > 0 ORDER BY 1"""
    )
    estimates = sorted(approx_distinct_series(spark, source_dir).collect())
    for actual, expected in zip(estimates, cursor.fetchall(), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_nulls_in_different_code_columns_count_as_distinct_combinations(
    spark, source_of
):
    source = source_of(facts=[make_fact(**{code: None}) for code in CODE_KEYS])
    assert approx_distinct_series(spark, source).first().approx_combinations == len(
        CODE_KEYS
    )


def test_distinct_estimates_ignore_duplicates_and_row_order(spark, sample_source):
    facts_df = open_tables(spark, sample_source)["facts"]
    baseline, with_duplicates = (
        to_multiset(approx_distinct_series(spark, {"facts": df}).drop("row_count"))
        for df in (facts_df, facts_df.union(facts_df).repartition(5))
    )
    assert baseline == with_duplicates
