"""Date predicates and calendar arithmetic.

The range predicates compare the raw date column with literals so they can be pushed down to
Parquet and JDBC scans. A predicate on `year(date)` would require a full scan.
"""

import datetime as dt
from collections.abc import Iterable
from itertools import groupby, pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratebook.functions.logic import any_of

MONTHS = range(1, 13)

# The `coarse_*_filter` functions merge the closest ranges until at most this many remain.
MAX_RANGES = 64


def in_months(date: str, months: Iterable[tuple[int, int]]) -> Column:
    """Match dates in any of the `(year, month)` pairs. Invalid pairs match nothing."""
    return _in_month_ranges(date, _find_consecutive_ranges(_to_month_numbers(months)))


def in_month_set(date: str, months: Iterable[tuple[int, int]]) -> Column:
    """Express `in_months` as a single IN predicate, for use where pushdown would skip no data.

    Dozens of ranges make Spark's generated code too large for the JVM to compile.
    """
    in_list = ", ".join(map(str, sorted(_to_month_numbers(months)))) or "-1"
    return F.expr(f"12 * year({date}) + month({date}) - 1 IN ({in_list})")


def in_years(date: str, years: Iterable[int]) -> Column:
    """Match dates in any of the given years."""
    return in_months(date, expand_years_to_months(years))


def coarse_month_filter(date: str, months: Iterable[tuple[int, int]]) -> Column:
    """Build a bounded-size predicate that matches a superset of `in_months`."""
    return _in_month_ranges(
        date, _coalesce_ranges(_find_consecutive_ranges(_to_month_numbers(months)))
    )


def coarse_day_filter(date: str, days: Iterable[int]) -> Column:
    """Build a bounded-size predicate that matches a superset of the given Unix epoch days."""
    return any_of(
        (F.col(date) >= F.date_from_unix_date(F.lit(first)))
        & (F.col(date) < F.date_from_unix_date(F.lit(last + 1)))
        for first, last in _coalesce_ranges(_find_consecutive_ranges(set(days)))
    )


def coarse_year_filter(year: str, years: Iterable[int]) -> Column:
    """Build a bounded-size predicate on a year column that matches a superset of `years`.

    A range that reaches `dt.MINYEAR` or `dt.MAXYEAR` is unbounded on that side.
    """
    return any_of(
        ((F.col(year) >= first) | (first <= dt.MINYEAR))
        & ((F.col(year) <= last) | (last >= dt.MAXYEAR))
        for first, last in _coalesce_ranges(_find_consecutive_ranges(set(years)))
    )


def expand_years_to_months(years: Iterable[int]) -> Iterable[tuple[int, int]]:
    """Generate every `(year, month)` pair for the given years."""
    return ((year, month) for year in years for month in MONTHS)


def validate_month(month: int) -> int:
    """Return `month`, or raise ValueError if it is not between 1 and 12."""
    if month not in MONTHS:
        raise ValueError(f"month must be from 1 to 12, not {month!r}")
    return month


def previous_year(year: Column | str) -> Column:
    """Return the previous year, or null on integer overflow."""
    return F.try_subtract(year, F.lit(1))


def month_number(date: Column | str) -> Column:
    """Return the months since January of year 0, so that consecutive months differ by one."""
    return 12 * F.year(date) + F.month(date) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month with the given `month_number`."""
    return F.make_date(F.floor(month_index / 12), F.pmod(month_index, 12) + 1, F.lit(1))


def _to_month_numbers(months: Iterable[tuple[int, int]]) -> set[int]:
    return {
        12 * year + month - 1
        for year, month in months
        if month in MONTHS and dt.MINYEAR <= year <= dt.MAXYEAR
    }


def _in_month_ranges(date: str, ranges: Iterable[tuple[int, int]]) -> Column:
    column = F.col(date)
    return any_of(
        (column >= _format_month_start(first))
        & (column < _format_month_start(last + 1))
        for first, last in ranges
    )


def _coalesce_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge the input into at most `MAX_RANGES` covering ranges, preserving the widest gaps."""
    ranges = list(ranges)
    if not ranges:
        return []
    gaps = [(last, first) for (_, last), (first, _) in pairwise(ranges)]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    bounds = [
        ranges[0][0],
        *(bound for gap in widest_gaps for bound in gap),
        ranges[-1][1],
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def _find_consecutive_ranges(numbers: Iterable[int]) -> Iterable[tuple[int, int]]:
    """Yield the inclusive bounds of each run of consecutive integers."""
    for _, group in groupby(
        enumerate(sorted(numbers)), key=lambda pair: pair[1] - pair[0]
    ):
        run = [number for _, number in group]
        yield run[0], run[-1]


def _format_month_start(month_index: int) -> str:
    # Use a string because a Python date with a year as small as 23 cannot be passed to the JVM.
    return f"{month_index // 12:04d}-{month_index % 12 + 1:02d}-01"
