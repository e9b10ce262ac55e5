"""Residential (B1) tariff forecasting.

The model decomposes an agent's yearly log growth into market growth, a persistent per-agent drift
and noise. The observed drift is weighted by the length of the agent's history, with the amount of
shrinkage estimated from the data (Buhlmann credibility).

Data entry errors produce extreme growth rates, so the model uses robust estimators. Market growth
is a median, and excess growth is winsorized at a multiple of its median absolute value when
estimating drift. Outliers are capped, never dropped.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratebook import rules
from ratebook.catalog import job
from ratebook.functions.numbers import ratio
from ratebook.operators.joins import skew_join
from ratebook.operators.ranking import exact_median
from ratebook.plans.residential import closing_amount
from ratebook.plans.revisions import filter_valid_facts
from ratebook.sources.tables import Source, open_tables
from ratebook.storage.scratch import materialize

# Growth relative to the market is winsorized at this multiple of the median absolute deviation
# (MAD), which is about three standard deviations for normally distributed noise.
WINSOR_LIMIT = 4.5


@job
def b1_forecast(spark: SparkSession, source: Source, year: int = 2024) -> DataFrame:
    """Forecast each agent's B1 tariff for `year` and return it alongside the actual tariff.

    The forecast is a baseline for the team's calculated result, so it covers agents with a positive
    tariff in both `year` and the prior year. The model is fitted only on data before `year`.
    """
    yearly_tariffs = materialize(
        _get_yearly_tariffs(open_tables(spark, source).facts_passing(rules.B1))
    )
    log_growth = F.log(ratio("amount", "prior_amount"))
    history = yearly_tariffs.filter(F.col("year") < year).withColumn(
        "growth", log_growth
    )
    market_growth = materialize(exact_median(history, ["year"], "growth", "market"))
    latest_market_growth = market_growth.agg(F.max_by("market", "year")).scalar()
    predicted_growth = F.coalesce(latest_market_growth, F.lit(0)) + F.coalesce(
        "drift", F.lit(0)
    )
    return (
        yearly_tariffs.filter(F.col("year") == year)
        .join(_estimate_shrunk_drifts(history, market_growth), "agent_id", "left")
        .select(
            "agent_id",
            "prior_amount",
            F.col("amount").alias("actual_amount"),
            # Round to nine decimal places because floating-point sums vary with row order.
            (F.col("prior_amount") * F.exp(F.round(predicted_growth, 9))).alias(
                "predicted_amount"
            ),
        )
    )


def _get_yearly_tariffs(b1_facts: DataFrame) -> DataFrame:
    """Return each agent's yearly closing tariff with the prior year's, where both are positive."""
    agent_window = Window.partitionBy("agent_id").orderBy("year")
    is_consecutive_year = F.lag("year").over(agent_window) == F.col("year") - 1
    return (
        filter_valid_facts(b1_facts)
        .groupBy("agent_id", F.year("process_date").alias("year"))
        .agg(closing_amount().alias("amount"))
        .withColumn(
            "prior_amount",
            F.when(is_consecutive_year, F.lag("amount").over(agent_window)),
        )
        .filter((F.col("amount") > 0) & (F.col("prior_amount") > 0))
    )


def _estimate_shrunk_drifts(history: DataFrame, market_growth: DataFrame) -> DataFrame:
    """Estimate each agent's mean excess growth, shrinking noisier estimates further toward 0."""
    excess_growth = F.col("growth") - F.col("market")
    growth_rates = skew_join(history, market_growth, ["year"])
    abs_deviations = growth_rates.select(
        F.lit("all").alias("scope"), F.abs(excess_growth).alias("size")
    )
    mad_row = exact_median(abs_deviations, ["scope"], "size", "median").first()
    limit = F.lit(WINSOR_LIMIT * mad_row.median if mad_row else 0.0)
    winsorized_excess = F.greatest(-limit, F.least(excess_growth, limit))
    agent_stats = materialize(
        growth_rates.groupBy("agent_id").agg(
            F.count("*").alias("years"),
            F.avg(winsorized_excess).alias("mean"),
            F.var_pop(winsorized_excess).alias("variance"),
        )
    )
    n_years, mean = F.col("years"), F.col("mean")
    noise_variance = F.try_divide(
        F.sum(n_years * F.col("variance")), F.sum(n_years - 1)
    )
    variances = agent_stats.agg(
        noise_variance.alias("noise"),
        (F.avg(mean * mean) - noise_variance * F.avg(1 / n_years)).alias("signal"),
    ).first()
    if variances.signal is None or variances.signal <= 0:
        return agent_stats.select("agent_id", F.lit(0.0).alias("drift"))
    credibility = n_years / (n_years + variances.noise / variances.signal)
    return agent_stats.select("agent_id", (credibility * mean).alias("drift"))
