"""Arithmetic that preserves the decimal scale of amounts and tolerates edge-case input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(28,10)"
TOTAL_TYPE = "decimal(38,10)"

_BIGINT_LIMIT = 2.0**63


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def truncate_to_bigint(value: Column | str) -> Column:
    """Truncate a double toward zero, returning null for null, NaN or values that overflow bigint."""
    value = as_column(value)
    return F.when(
        (value >= -_BIGINT_LIMIT) & (value < _BIGINT_LIMIT), value.cast("bigint")
    )


def sum_or_zero(amount: Column | str) -> Column:
    """Aggregate to the exact sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def exact_sum(left: Column | str, right: Column | str) -> Column:
    """Add two amounts or totals."""
    return _reduce_precision(left) + _reduce_precision(right)


def exact_difference(left: Column | str, right: Column | str) -> Column:
    """Subtract one amount or total from another."""
    return _reduce_precision(left) - _reduce_precision(right)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is null or 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent_change(
    new: Column | str, old: Column | str, base: Column | None = None
) -> Column:
    """Return the change from `old` to `new` as a percentage of `base`, which defaults to `old`."""
    return 100 * ratio(exact_difference(new, old), old if base is None else base)


def _reduce_precision(value: Column | str) -> Column:
    """Reduce precision by one digit so that Spark preserves the scale when adding two totals."""
    return as_column(value).cast("decimal(37,10)")
