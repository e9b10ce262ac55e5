"""Select the latest rows per group, including ties.

Both operators aggregate and join back instead of using a window. Partial aggregation shrinks a
skewed group before the shuffle and the join can be split, whereas a window would sort the whole
group in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.logic import all_not_null
from ratebook.operators.joins import salted_join


def group_max(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the maximum `order` per group, ignoring rows with a null key or `order`."""
    return (
        df.filter(all_not_null(*keys, order))
        .groupBy(*keys)
        .agg(F.max(order).alias(order))
    )


def latest_per_group(
    df: DataFrame, keys: Sequence[str], order: str, is_eligible: Column | None = None
) -> DataFrame:
    """Return all rows with their group's maximum `order`, dropping rows with a null key or `order`.

    The maximum is computed only over rows matching `is_eligible`, but any row with that value is
    returned.
    """
    max_per_group = group_max(
        df if is_eligible is None else df.filter(is_eligible), keys, order
    )
    return salted_join(df, max_per_group, [*keys, order], "left_semi").select(
        *df.columns
    )


def latest_in_lookback(
    df: DataFrame, keys: Sequence[str], order: str, year: Column, years_back: int = 1
) -> DataFrame:
    """Return each group's latest rows per `req_year`, from that year or the prior `years_back`.

    A row is returned once for each `req_year` in which it is the latest.
    """
    covered_years = F.array(
        *(F.try_add(year, F.lit(offset)) for offset in range(years_back + 1))
    )
    candidates = df.select(*keys, order, F.explode(covered_years).alias("req_year"))
    return salted_join(
        df, group_max(candidates, [*keys, "req_year"], order), [*keys, order]
    )
