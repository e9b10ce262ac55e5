"""Plausibility checks that compare a calculation with the same agent's other calculations.

Window functions here run over current lines. A series has one current line per process date, so
partition size is bounded by the number of dates, regardless of how many facts an agent has.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratebook import rules
from ratebook.catalog import job
from ratebook.functions.logic import all_not_null
from ratebook.plans.revisions import current_amounts
from ratebook.sources.schemas import LINE_KEYS, PROCESS_KEYS, SERIES_KEYS
from ratebook.sources.tables import Source, open_tables

OUTLIER_FACTOR = 20
MIN_SERIES_LINES = 4


def with_outlier_direction(
    lines: DataFrame, factor: int = OUTLIER_FACTOR, min_lines: int = MIN_SERIES_LINES
) -> DataFrame:
    """Add `typical_amount`, and a `direction` for lines at least `factor` times larger or smaller.

    The typical amount is the lower median of the series' absolute amounts. Zeros have no order of
    magnitude, so they are ignored and never flagged.
    """
    abs_amount = F.when(F.col("amount") != 0, F.abs("amount"))
    rank_window = Window.partitionBy(*SERIES_KEYS).orderBy(abs_amount.asc_nulls_last())
    series_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_median = F.col("_place") == F.ceil(F.col("_lines") / 2)
    median = F.max(F.when(is_median & (F.col("_lines") >= min_lines), abs_amount)).over(
        series_window
    )
    direction = F.when(abs_amount >= F.col("typical_amount") * factor, "high").when(
        abs_amount * factor <= F.col("typical_amount"), "low"
    )
    return (
        lines.withColumns(
            {
                "_place": F.row_number().over(rank_window),
                "_lines": F.count(abs_amount).over(series_window),
            }
        )
        .withColumn("typical_amount", median)
        .withColumn("direction", direction)
        .drop("_place", "_lines")
    )


def with_previous_line(lines: DataFrame) -> DataFrame:
    """Add the series' previous process date as `seen_on`, and flag amounts `unchanged` since then."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("process_date")
    return lines.withColumns(
        {
            "seen_on": F.lag("process_date").over(series_window),
            "unchanged": F.col("amount") == F.lag("amount").over(series_window),
        }
    )


@job
def amount_outliers(
    spark: SparkSession,
    source: Source,
    factor: int = OUTLIER_FACTOR,
    min_lines: int = MIN_SERIES_LINES,
) -> DataFrame:
    """Flag current amounts that are outliers relative to the agent's other processes.

    These are mostly unit errors, such as a value entered in thousands.
    """
    return find_outlier_lines(
        current_amounts(open_tables(spark, source)["facts"]), factor, min_lines
    )


def find_outlier_lines(
    lines: DataFrame, factor: int = OUTLIER_FACTOR, min_lines: int = MIN_SERIES_LINES
) -> DataFrame:
    """Compute `amount_outliers` from the given current lines."""
    return (
        with_outlier_direction(lines, factor, min_lines)
        .filter(all_not_null("direction"))
        .select(*LINE_KEYS, "amount", "typical_amount", "direction")
    )


@job
def process_line_turnover(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the reported lines of each calculation with those of the agent's previous one.

    Many dropped lines suggest an omission, and many unchanged lines suggest that amounts were
    copied over.
    """
    return compute_line_turnover(
        current_amounts(open_tables(spark, source).facts_passing(rules.GENERAL))
    )


def compute_line_turnover(lines: DataFrame) -> DataFrame:
    """Compute `process_line_turnover` from the given current lines."""
    # A line is in the previous process if and only if `seen_on` equals that process's date. Since
    # `seen_on` cannot be later than that, only the latest `seen_on` group needs separate counts.
    processes = (
        with_previous_line(lines)
        .groupBy(*PROCESS_KEYS, "seen_on")
        .agg(F.count("*").alias("lines"), F.count_if("unchanged").alias("unchanged"))
        .groupBy(*PROCESS_KEYS)
        .agg(
            F.sum("lines").alias("line_count"),
            F.max(F.struct("seen_on", "lines", "unchanged")).alias("latest"),
        )
    )
    agent_window = Window.partitionBy("agent_id").orderBy("process_date")
    matches_previous_date = F.col("latest.seen_on") == F.col("previous_date")
    shared_count = F.when(matches_previous_date, F.col("latest.lines")).otherwise(0)
    unchanged_count = F.when(
        matches_previous_date, F.col("latest.unchanged")
    ).otherwise(0)
    return (
        processes.withColumn("previous_date", F.lag("process_date").over(agent_window))
        .withColumn("previous_count", F.lag("line_count").over(agent_window))
        .filter(all_not_null("previous_date"))
        .select(
            *PROCESS_KEYS,
            "previous_date",
            (F.col("line_count") - shared_count).alias("new_lines"),
            (F.col("previous_count") - shared_count).alias("dropped_lines"),
            unchanged_count.alias("unchanged_lines"),
            (shared_count - unchanged_count).alias("changed_lines"),
        )
    )
