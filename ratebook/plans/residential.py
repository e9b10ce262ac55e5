"""Analyses of the residential (B1) tariff, the main metric of a process.

Windows partitioned by agent have one row per process date, so their partitions stay small.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratebook import rules
from ratebook.catalog import job
from ratebook.functions import tariffs
from ratebook.functions.logic import all_not_null
from ratebook.functions.numbers import exact_difference, percent_change, ratio
from ratebook.functions.periods import month_number, month_start
from ratebook.operators.joins import skew_join
from ratebook.operators.ranking import with_descending_rank
from ratebook.plans import extracts
from ratebook.plans.requests import (
    AGENT_MONTH_KEYS,
    AGENT_YEAR_KEYS,
    SLOT_KEYS,
    get_populated_slots,
    get_requested_years,
)
from ratebook.plans.revisions import current_amounts, revision_order, filter_valid_facts
from ratebook.sources.schemas import PROCESS_KEYS
from ratebook.sources.tables import Source, open_tables
from ratebook.storage.scratch import materialize


def get_current_b1_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current B1 `amount` of each process that has one."""
    facts = open_tables(spark, source).facts_passing(rules.B1)
    return current_amounts(facts, PROCESS_KEYS).drop("registered_at")


def closing_amount() -> Column:
    """Return an aggregate for the latest process's current amount. Expects non-null amounts."""
    return F.max_by("amount", F.struct("process_date", revision_order()))


@job
def b1_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each agent's B1 tariff history, with one row per process.

    `change_pct` is relative to the previous process, and `tariff_index` to the first (base 100).
    """
    agent_window = Window.partitionBy("agent_id").orderBy("process_date")
    return (
        get_current_b1_amounts(spark, source)
        .withColumn("previous_amount", F.lag("amount").over(agent_window))
        .withColumn("change_pct", percent_change("amount", "previous_amount"))
        .withColumn(
            "tariff_index", 100 * ratio("amount", F.first("amount").over(agent_window))
        )
    )


@job
def monthly_b1_in_force(spark: SparkSession, source: Source) -> DataFrame:
    """Return the B1 tariff in effect on the first of each month, so agents can be compared.

    A tariff is forward-filled until the agent's next process or the end of the following year,
    whichever comes first.
    """
    agent_window = Window.partitionBy("agent_id").orderBy("process_date")
    first_month = month_number(F.date_sub("process_date", 1)) + 1
    december_next_year = 12 * (F.year("process_date") + 1) + 11
    last_month = F.least(F.lead(first_month).over(agent_window) - 1, december_next_year)
    return (
        get_current_b1_amounts(spark, source)
        .withColumns({"first_month": first_month, "last_month": last_month})
        .filter(F.col("first_month") <= F.col("last_month"))
        .withColumn("month", F.explode(F.sequence("first_month", "last_month")))
        .withColumn("month_start", month_start(F.col("month")))
        .select("agent_id", "month_start", "process_date", "amount")
    )


@job
def b1_tariff_change(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each requested agent's newly calculated B1 tariff with its prior-year applied tariff.

    Every listed agent gets a row, with nulls for values that are not yet available.
    """
    tables = open_tables(spark, source)
    new_tariffs = (
        filter_valid_facts(tables.in_requested_months("facts"))
        .filter(tables.profiles.passes(rules.B1))
        .groupBy(*extracts.process_month_keys())
        .agg(closing_amount().alias("new_tariff"))
    )
    prior_tariffs = (
        extracts.build_prior_tariff_lookup(tables)
        .groupBy(*AGENT_YEAR_KEYS)
        .agg(F.max(tariffs.full_tariff()).alias("prior_tariff"))
    )
    return (
        get_populated_slots(tables["requests"])
        .transform(skew_join, new_tariffs, AGENT_MONTH_KEYS, "left")
        .transform(skew_join, prior_tariffs, AGENT_YEAR_KEYS, "left")
        .select(
            *SLOT_KEYS,
            F.col("listed_agent").alias("agent_id"),
            "new_tariff",
            "prior_tariff"
        )
        .withColumn("change_pct", percent_change("new_tariff", "prior_tariff"))
    )


@job
def b1_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the agents on each requested year's B1 resolution list, highest tariff first.

    Each agent counts once, at its current amount. Equal tariffs share a rank.
    """
    tables = open_tables(spark, source)
    published_processes = (
        extracts.get_latest_acts(tables)
        .filter(tariffs.is_ordinary_act())
        .select(*PROCESS_KEYS, "req_year")
        .distinct()
        .transform(skew_join, get_requested_years(tables["requests"]), ["req_year"])
    )
    facts = extracts.get_recent_b1_facts(tables).filter(tariffs.is_on_b1_list())
    amounts = published_processes.join(
        current_amounts(facts, PROCESS_KEYS), list(PROCESS_KEYS)
    )
    agent_tariffs = materialize(amounts.select("req_year", "agent_id", "amount"))
    yearly_stats = agent_tariffs.groupBy("req_year").agg(
        F.count("*").alias("agent_count"),
        ratio(F.sum("amount"), F.count("*")).alias("mean"),
    )
    ranked = with_descending_rank(agent_tariffs, ["req_year"], "amount", "tariff_rank")
    return skew_join(ranked, yearly_stats, ["req_year"]).select(
        *ranked.columns, "agent_count", ratio("amount", "mean").alias("ratio_to_mean")
    )


@job
def b1_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each agent's calculated B1 tariff with the TUSD plus TE published for that year.

    If a year has several processes, the amount closest to the published tariff is used.
    """
    tables = open_tables(spark, source)
    published_tariffs = (
        tables["applied_tariffs"]
        .filter(all_not_null("agent_id", "ref_year", "tusd", "te"))
        .filter(tariffs.is_ordinary_event() & tariffs.is_residential_class())
        .groupBy("agent_id", F.col("ref_year").alias("year"))
        .agg(F.max(tariffs.full_tariff()).alias("published"))
    )
    negative_abs_diff = -F.abs(exact_difference("amount", "published"))
    status = (
        F.when(F.isnull("published"), "unpublished")
        .when(F.isnull("calculated"), "uncalculated")
        .when(F.col("difference") == 0, "match")
        .otherwise("differs")
    )
    return (
        get_current_b1_amounts(spark, tables)
        .withColumn("year", F.year("process_date"))
        .join(published_tariffs, ["agent_id", "year"], "full")
        .groupBy("agent_id", "year")
        .agg(
            F.max_by("amount", F.struct(negative_abs_diff, "process_date")).alias(
                "calculated"
            ),
            F.max("published").alias("published"),
        )
        .withColumn("difference", exact_difference("calculated", "published"))
        .withColumn("status", status)
    )
