"""Gap-based sessionization of events.

Events are first aggregated by `session_time_bucket`, and the resulting intervals are then merged by
`merge_sessions`. A key has at most one interval per bucket, so the size of the merge window is
bounded by the time range regardless of event volume. Timestamps are timezone-naive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def session_time_bucket(timestamp_col: str, gap_minutes: int) -> Column:
    """Return the index of a time bucket `gap_minutes` wide, whose events all share a session."""
    if gap_minutes < 1:
        raise ValueError(f"the gap must be at least one minute, not {gap_minutes!r}")
    epoch_days = F.unix_date(F.col(timestamp_col).cast("date")).cast("bigint")
    return F.floor(
        ((24 * epoch_days + F.hour(timestamp_col)) * 60 + F.minute(timestamp_col))
        / gap_minutes
    )


def merge_sessions(
    intervals: DataFrame, keys: Sequence[str], gap_minutes: int, *aggregates: Column
) -> DataFrame:
    """Merge intervals (`first_at` to `last_at`) that overlap or are at most `gap_minutes` apart.

    The output rows are also intervals, so they can be merged incrementally with later ones.
    """
    window = Window.partitionBy(*keys).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    return (
        intervals.withColumn("_after_pause", F.col("first_at") > max_previous_end + gap)
        .withColumn("_session", F.count_if("_after_pause").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *aggregates,
        )
        .drop("_session")
    )
