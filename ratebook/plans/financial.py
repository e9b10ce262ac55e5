"""Aggregations of the calculated amounts.

Totals are exact and count each line once, at its current amount. Summing the raw facts would also
include superseded revisions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratebook import rules
from ratebook.catalog import job
from ratebook.functions.numbers import (
    exact_difference,
    exact_sum,
    percent_change,
    ratio,
    sum_or_zero,
)
from ratebook.functions.tariffs import is_late
from ratebook.operators.joins import skew_join
from ratebook.operators.ordered import with_exclusive_prefix_sum
from ratebook.plans.extracts import process_month_keys
from ratebook.plans.requests import AGENT_MONTH_KEYS, get_populated_slots
from ratebook.plans.revisions import (
    current_amounts,
    build_revision_history,
    revision_order,
    filter_valid_facts,
)
from ratebook.sources.schemas import LINE_KEYS, PROCESS_KEYS
from ratebook.sources.tables import Source, open_tables
from ratebook.storage.scratch import materialize

# Tariff groups that are pivoted into separate columns.
TARIFF_GROUPS = (1, 2, 3, 4, 99)

# Key columns of a technical note's variation table.
ITEM_KEYS = ("nature", "det1", "unit")

TOP_COMPONENTS = 5


def get_financial_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current amount of each line that matches the financial profile."""
    return current_amounts(open_tables(spark, source).facts_passing(rules.FINANCIAL))


@job
def financial_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the financial components by agent and month, with monthly, yearly and grand totals."""
    amount = F.col("amount")
    year = F.year("process_date").alias("year")
    month = F.month("process_date").alias("month")
    # Pre-aggregate at the finest grain, since rollup replicates each input row once per level.
    agent_totals = (
        get_financial_lines(spark, source)
        .groupBy(year, month, "agent_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.when(amount > 0, amount)).alias("positive"),
            F.sum(F.when(amount < 0, amount)).alias("negative"),
            F.sum(amount).alias("net"),
        )
    )
    level = F.get(
        F.lit(["agent", "month", "year", "all"]), F.bit_count(F.grouping_id())
    )
    totals = agent_totals.rollup("year", "month", "agent_id").agg(
        F.sum("lines").alias("line_count"),
        sum_or_zero("positive").alias("positive_total"),
        sum_or_zero("negative").alias("negative_total"),
        F.sum("net").alias("net_total"),
        level.alias("level"),
    )
    return totals.select("level", *totals.columns[:-1])


@job
def financial_by_tariff_group(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot each request's financial components (`det3`) by tariff group.

    Amounts are summed over the request's distinct agents, so an agent listed twice counts once.
    """
    tables = open_tables(spark, source)
    facts = tables.in_requested_months("facts").filter(
        tables.profiles.passes(rules.FINANCIAL)
    )
    return pivot_by_tariff_group(current_amounts(facts), tables["requests"])


def pivot_by_tariff_group(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute `financial_by_tariff_group` from the given current lines."""
    tariff_group = F.col("tariff_group")
    amount = F.col("amount")
    pivot_exprs = {
        f"group_{code}": F.when(tariff_group == code, amount) for code in TARIFF_GROUPS
    }
    pivot_exprs["total"] = amount
    agent_totals = lines.groupBy(*process_month_keys(), "det3").agg(
        *(F.sum(expr).alias(name) for name, expr in pivot_exprs.items())
    )
    listed_agents = (
        get_populated_slots(requests).select("request_id", *AGENT_MONTH_KEYS).distinct()
    )
    return (
        agent_totals.join(listed_agents, list(AGENT_MONTH_KEYS))
        .groupBy("request_id", "det3")
        .agg(
            *(F.sum(name).alias(name) for name in pivot_exprs),
            F.count_distinct("listed_agent").alias("agent_count"),
        )
    )


@job
def top_financial_components(
    spark: SparkSession, source: Source, count: int = TOP_COMPONENTS
) -> DataFrame:
    """Return the top `count` financial components (`det3`) of each process, with their shares.

    Ranking uses the absolute total, since a large credit matters as much as a large charge.
    """
    return rank_top_components(get_financial_lines(spark, source), count)


def rank_top_components(lines: DataFrame, count: int = TOP_COMPONENTS) -> DataFrame:
    """Compute `top_financial_components` from the given current lines."""
    components = lines.groupBy(*PROCESS_KEYS, "det3").agg(
        F.sum("amount").alias("total")
    )
    # Window partition size is bounded by the number of components in the profile.
    process_window = Window.partitionBy(*PROCESS_KEYS)
    abs_total = F.abs("total")
    return components.select(
        *PROCESS_KEYS,
        F.row_number()
        .over(process_window.orderBy(abs_total.desc(), "det3"))
        .alias("position"),
        "det3",
        "total",
        ratio(abs_total, F.sum(abs_total).over(process_window)).alias("share"),
    ).filter(F.col("position") <= count)


@job
def late_revision_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how facts registered after the process date changed a process's financial total.

    `timely_total` is the total excluding late facts. Processes without late facts are omitted.
    """
    lines = (
        filter_valid_facts(open_tables(spark, source).facts_passing(rules.FINANCIAL))
        .groupBy(*LINE_KEYS)
        .agg(
            F.bool_or(is_late()).alias("has_late_fact"),
            F.max(F.when(~is_late(), revision_order()))["amount"].alias("timely"),
            F.max(revision_order())["amount"].alias("final"),
        )
    )
    return (
        lines.groupBy(*PROCESS_KEYS)
        .agg(
            F.count_if("has_late_fact").alias("late_lines"),
            sum_or_zero("timely").alias("timely_total"),
            F.sum("final").alias("final_total"),
        )
        .filter(F.col("late_lines") > 0)
        .withColumn("difference", exact_difference("final_total", "timely_total"))
    )


@job
def financial_total_history(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each process's running financial total at every registration timestamp.

    Large recent changes indicate that the calculation is not yet stable. Facts without a timestamp
    cannot be ordered and are excluded.
    """
    facts = open_tables(spark, source).facts_passing(rules.FINANCIAL)
    previous_amount = F.coalesce("previous.amount", F.lit(0))
    deltas = materialize(
        build_revision_history(facts)
        .groupBy(*PROCESS_KEYS, "registered_at")
        .agg(
            F.count_if(F.isnull("previous")).alias("new_lines"),
            F.count_if(F.col("amount") != F.col("previous.amount")).alias(
                "changed_lines"
            ),
            F.sum(F.col("amount") - previous_amount).alias("movement"),
        )
    )
    totals = with_exclusive_prefix_sum(
        deltas, PROCESS_KEYS, ["registered_at"], F.col("movement"), "before"
    )
    return totals.select(
        *deltas.columns, exact_sum("before", "movement").alias("net_total")
    )


@job
def component_variation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each item of a process with the agent's last process of the previous year.

    An item is the sum of the reported lines for one nature, `det1` and unit. The change is
    relative to the absolute prior total, so a shrinking credit shows as an increase.
    """
    return compute_item_variation(
        current_amounts(open_tables(spark, source).facts_passing(rules.GENERAL))
    )


def compute_item_variation(lines: DataFrame) -> DataFrame:
    """Compute `component_variation` from the given current lines, scanning them once."""
    totals = materialize(
        lines.groupBy(*PROCESS_KEYS, *ITEM_KEYS).agg(F.sum("amount").alias("total"))
    )
    year = F.year("process_date")
    prior_dates = totals.groupBy("agent_id", (year + 1).alias("year")).agg(
        F.max("process_date").alias("prior_date")
    )
    # Window partitions stay small because each has at most one row per date.
    prior_year_window = (
        Window.partitionBy("agent_id", *ITEM_KEYS).orderBy("year").rangeBetween(-1, -1)
    )
    items = totals.withColumn("year", year).withColumn(
        "last_seen", F.max(F.struct("process_date", "total")).over(prior_year_window)
    )
    matches_prior_date = F.col("last_seen.process_date") == F.col("prior_date")
    return (
        skew_join(items, prior_dates, ["agent_id", "year"], "left")
        .withColumn("prior_total", F.when(matches_prior_date, F.col("last_seen.total")))
        .select(*PROCESS_KEYS, *ITEM_KEYS, "total", "prior_date", "prior_total")
        .withColumn(
            "change_pct", percent_change("total", "prior_total", F.abs("prior_total"))
        )
    )
