"""Helpers for combining boolean conditions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*col_names: str) -> Column:
    """Match rows where all given columns are non-null. Unlike `dropna`, this is pushed down."""
    return all_of(F.isnotnull(col_name) for col_name in col_names)


def is_not_true(condition: Column) -> Column:
    """Match rows where the condition is false or null."""
    return ~F.coalesce(condition, F.lit(False))
