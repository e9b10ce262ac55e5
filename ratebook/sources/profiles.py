"""Filter predicates built from allow-lists of fact codes."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.logic import all_of
from ratebook.sources.schemas import CODE_KEYS

log = logging.getLogger(__name__)

MAX_INLINE_ENTRIES = 50_000


class CodeProfiles:
    """Allow-list profiles loaded from a `code_profiles` table.

    This config table typically has a few hundred rows. Up to `max_inline` entries are inlined as
    literal IN lists, which avoid a join and are pushed down to the scan. Larger tables fall back
    to equivalent subqueries.
    """

    def __init__(self, entries_df: DataFrame, max_inline: int = MAX_INLINE_ENTRIES):
        self._entries = entries_df
        rows = entries_df.select("profile", "dimension", "code").take(max_inline + 1)
        self._inline = len(rows) <= max_inline
        self._codes: dict[tuple[str, str], set[int]] = defaultdict(set)
        for profile, dimension, code in rows:
            if None not in (profile, code):
                self._codes[profile, dimension].add(code)

    def names(self) -> list[str]:
        """Return all profile names, sorted."""
        if self._inline:
            return sorted({profile for profile, _ in self._codes})
        names_df = self._entries.select("profile").dropna().distinct()
        return sorted(row.profile for row in names_df.collect())

    def allows(self, profile: str, dimension: str) -> Column:
        """Return a predicate for codes the profile allows in one dimension. Nulls never match."""
        return self._is_listed([profile], dimension)

    def passes(self, profile: str, dimensions: Iterable[str] = CODE_KEYS) -> Column:
        """Return a predicate for facts that the profile allows in all of `dimensions`."""
        return all_of(self.allows(profile, dimension) for dimension in dimensions)

    def may_pass(self, *profiles: str) -> Column:
        """Return a pre-filter for facts that match any of the profiles.

        It costs the same as checking a single profile, but may include false positives.
        """
        return all_of(self._is_listed(profiles, dimension) for dimension in CODE_KEYS)

    def _is_listed(self, profiles: Sequence[str], dimension: str) -> Column:
        if not self._inline:
            entry_filter = F.col("profile").isin(*profiles) & (
                F.col("dimension") == dimension
            )
            return F.col(dimension).isin(
                self._entries.filter(entry_filter).select("code")
            )
        codes = sorted(
            {
                code
                for name in profiles
                for code in self._codes.get((name, dimension), ())
            }
        )
        if not codes:
            log.warning(
                "profile %r lists no %s, so no fact passes it",
                "/".join(profiles),
                dimension,
            )
            return F.lit(False)
        # A single SQL expression avoids the JVM call that `isin` makes for every value.
        return F.expr(f"{dimension} IN ({', '.join(f'{code:d}' for code in codes)})")
