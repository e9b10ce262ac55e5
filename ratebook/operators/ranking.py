"""Row numbers, ranks and exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.logic import all_not_null
from ratebook.operators.joins import skew_join
from ratebook.operators.ordered import with_exclusive_prefix_sum
from ratebook.storage.scratch import materialize


def with_row_index(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str = "row_index",
) -> DataFrame:
    """Add a zero-based row number within each group, in ascending order with nulls first.

    Tied rows get consecutive numbers. Ties are broken by a generated ID, which is materialized
    first so that it is stable when a stage is recomputed.
    """
    with_ids = materialize(df.withColumn("_row_id", F.monotonically_increasing_id()))
    return with_exclusive_prefix_sum(
        with_ids, keys, [*order, "_row_id"], F.lit(1), output_col
    ).drop("_row_id")


def with_descending_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the descending rank: 1 plus the number of rows in the group with a greater value.

    Keys and values must not be null. `df` is read several times, so it should be materialized or
    cheap to compute.
    """
    histogram = _build_histogram(df, keys, value_col)
    ranks = with_exclusive_prefix_sum(
        histogram, keys, [-F.col(value_col)], F.col("_count"), "_above"
    ).select(*keys, value_col, (F.col("_above") + 1).alias(output_col))
    return skew_join(df, ranks, [*keys, value_col]).select(*df.columns, output_col)


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's exact median as a double, ignoring rows with a null key or value.

    Spark's built-in `median` collects all distinct values of a group in a single task. This uses a
    cumulative count to locate the middle positions instead.
    """
    histogram = materialize(
        _build_histogram(df.filter(all_not_null(*keys, value_col)), keys, value_col)
    )
    group_sizes = histogram.groupBy(*keys).agg(F.sum("_count").alias("_size"))
    cumulative_counts = with_exclusive_prefix_sum(
        histogram, keys, [value_col], F.col("_count"), "_below"
    )
    count_below = F.col("_below")
    count_at_or_below = F.col("_below") + F.col("_count")
    return (
        skew_join(cumulative_counts, group_sizes, keys)
        .filter(F.col("_size").between(2 * count_below, 2 * count_at_or_below))
        .groupBy(*keys)
        .agg((F.sum(value_col).cast("double") / F.count("*")).alias(output_col))
    )


def _build_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    return df.groupBy(*keys, value_col).agg(F.count("*").alias("_count"))
