"""Jobs that resolve and audit line revisions. The fact table stores the full revision history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.catalog import job
from ratebook.functions.logic import all_not_null
from ratebook.functions.numbers import exact_difference
from ratebook.operators.latest import latest_per_group
from ratebook.operators.ordered import with_previous_value
from ratebook.sources.schemas import LINE_KEYS, PROCESS_KEYS
from ratebook.sources.tables import Source, open_tables


def revision_order() -> Column:
    """Return the sort key for a line's revisions: `registered_at` (nulls first), then `amount`."""
    return F.struct("registered_at", "amount")


def filter_valid_facts(facts: DataFrame) -> DataFrame:
    """Return facts with non-null process keys and amount."""
    return facts.filter(all_not_null(*PROCESS_KEYS, "amount"))


def current_amounts(facts: DataFrame, keys: Sequence[str] = LINE_KEYS) -> DataFrame:
    """Return the latest `amount` and `registered_at` per key, according to `revision_order`.

    Using `max` allows partial aggregation, which reduces hot keys before the shuffle. It also works
    incrementally: applying it to a previous result plus new facts equals a full recomputation.
    """
    current = (
        filter_valid_facts(facts)
        .groupBy(*keys)
        .agg(F.max(revision_order()).alias("current"))
    )
    return current.selectExpr(*keys, "current.amount", "current.registered_at")


def build_revision_history(facts: DataFrame) -> DataFrame:
    """Return the maximum amount per line and timestamp, with the prior revision as `previous`."""
    amounts = (
        filter_valid_facts(facts)
        .filter(all_not_null("registered_at"))
        .groupBy(*LINE_KEYS, "registered_at")
        .agg(F.max("amount").alias("amount"))
    )
    return with_previous_value(
        amounts, LINE_KEYS, ["registered_at"], revision_order(), "previous"
    )


@job
def latest_fact_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most recently registered facts for each line, including ties and duplicates.

    Facts with a null process key, code or registration time are excluded.
    """
    return latest_per_group(
        open_tables(spark, source)["facts"], LINE_KEYS, "registered_at"
    )


@job
def fact_revision_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Build an audit trail of amount changes between consecutive revisions of each line.

    If several amounts share a timestamp, the maximum is used.
    """
    return (
        build_revision_history(open_tables(spark, source)["facts"])
        .filter(F.col("amount") != F.col("previous.amount"))
        .select(
            *LINE_KEYS,
            "registered_at",
            "amount",
            F.col("previous.registered_at").alias("previous_at"),
            F.col("previous.amount").alias("previous_amount"),
            exact_difference("amount", "previous.amount").alias("difference"),
        )
    )


@job
def fact_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find facts that share a line and timestamp, and classify them as repeats or conflicts.

    A conflict has more than one distinct amount, counting null as a distinct value.
    """
    revision_keys = [*LINE_KEYS, "registered_at"]
    return (
        open_tables(spark, source)["facts"]
        .filter(all_not_null(*PROCESS_KEYS, "registered_at"))
        .groupBy(*revision_keys, "amount")
        .agg(F.count("*").alias("copies"))
        .groupBy(*revision_keys)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("amount_count"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        .filter(F.col("row_count") > 1)
        .withColumn(
            "kind", F.when(F.col("amount_count") > 1, "conflict").otherwise("repeat")
        )
    )
