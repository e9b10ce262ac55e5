"""As-of (point-in-time) joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.logic import all_not_null
from ratebook.operators.joins import salted_join, union_all
from ratebook.operators.ordered import with_previous_value
from ratebook.storage.scratch import materialize


def asof_join(
    df: DataFrame, history: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Left-join each row to the latest matching `history` record at or before its timestamp.

    Timestamp ties resolve to the greatest record, comparing value columns from left to right. Rows
    with no match, or with a null key or timestamp, get nulls.

    Matches are resolved on a materialized timeline of the distinct timestamps from both sides, then
    equi-joined back to `df`. As a result, `df` is read twice and no row is ever joined to more than
    one record.
    """
    join_keys = [*keys, time_col]
    value_cols = [name for name in history.columns if name not in join_keys]
    history_records = history.select(*join_keys, F.struct(*value_cols).alias("_entry"))
    timeline = materialize(
        union_all([df.select(*join_keys).groupBy(*join_keys).count(), history_records])
        .groupBy(*join_keys)
        .agg(F.max("_entry").alias("_entry"), F.sum("count").alias("count"))
    )
    valid_timeline = timeline.filter(all_not_null(*join_keys)).drop("count")
    forward_filled_df = with_previous_value(
        valid_timeline, keys, [time_col], F.col("_entry"), "_earlier"
    ).select(*join_keys, F.coalesce("_entry", "_earlier").alias("_entry"))
    joined_df = salted_join(
        df, forward_filled_df, join_keys, "left", key_counts=timeline
    )
    return joined_df.select(*df.columns, "_entry.*")
