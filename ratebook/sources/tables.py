"""Schema-validated access to the input tables from any source."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Collection, Iterable, Mapping
from functools import cached_property, partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.functions.logic import all_not_null
from ratebook.functions.periods import (
    in_month_set,
    coarse_month_filter,
    coarse_year_filter,
    in_months,
    expand_years_to_months,
)
from ratebook.session import run_concurrently
from ratebook.sources.profiles import CodeProfiles
from ratebook.sources.schemas import INPUT_TABLES, REPORT_INPUTS, YEAR_PARTITION_COLUMN
from ratebook.storage.files import StoragePath
from ratebook.storage.versions import VersionedFolder


class InputTables:
    """A job's input tables, loaded lazily and validated against their schemas.

    DataFrames in `frames` take precedence. Other tables are read from `<folder>/<name>.parquet`,
    which may be a single file or a directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self._folder = folder
        self._given = {
            name: INPUT_TABLES[name].check(df) for name, df in (frames or {}).items()
        }
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name).selectExpr(*INPUT_TABLES[name].columns)

    def __contains__(self, name: str) -> bool:
        if name in self._given:
            return True
        return (
            self._folder is not None
            and StoragePath(self.spark, self._path(name)).exists()
        )

    def replacing(self, **frames: DataFrame) -> InputTables:
        """Return a copy with the given tables overridden."""
        clone = InputTables(self.spark, self._folder, {**self._given, **frames})
        clone._opened = self._opened
        for attr, table in (
            ("profiles", "code_profiles"),
            ("_requested_periods", "requests"),
        ):
            if attr in vars(self) and table not in frames:
                setattr(clone, attr, getattr(self, attr))
        return clone

    def checked(self, names: Iterable[str] = REPORT_INPUTS) -> InputTables:
        """Validate schemas eagerly, so a mismatch fails the job before it writes anything."""
        run_concurrently(
            self.spark, set(names).difference(self._given, self._opened), self._open
        )
        return self

    def with_filters_loaded(self) -> InputTables:
        """Preload the allow-lists and requested periods before multiple threads access them."""
        run_concurrently(
            self.spark, ["profiles", "_requested_periods"], partial(getattr, self)
        )
        return self

    @cached_property
    def profiles(self) -> CodeProfiles:
        """The allow-lists from the `code_profiles` table."""
        return CodeProfiles(self["code_profiles"])

    def facts_passing(self, profile: str) -> DataFrame:
        """Return the facts whose twelve codes are all allowed by the profile."""
        return self["facts"].filter(self.profiles.passes(profile))

    def in_years(self, name: str, years: Collection[int]) -> DataFrame:
        """Filter a table to the given years, pruning partitions if it is partitioned by year."""
        schema = INPUT_TABLES[name]
        df = self._open(name).filter(schema.in_years(years))
        if YEAR_PARTITION_COLUMN in df.columns:
            df = df.filter(F.col(YEAR_PARTITION_COLUMN).isin(*years))
        return df.selectExpr(*schema.columns)

    def in_months(self, name: str, months: Collection[tuple[int, int]]) -> DataFrame:
        """Filter a table to the given `(year, month)` pairs."""
        df = self.in_years(name, {year for year, _ in months})
        return df.filter(in_months(INPUT_TABLES[name].period, months))

    def in_requested_years(
        self, name: str, offsets: Collection[int] = (0,)
    ) -> DataFrame:
        """Pre-filter a table to the requested years plus each offset. Extra rows may remain."""
        schema = INPUT_TABLES[name]
        years = {
            year + offset for year, _ in self._requested_periods for offset in offsets
        }
        df = self._year_folders(name, years)
        if schema.is_dated:
            return df.filter(
                coarse_month_filter(schema.period, expand_years_to_months(years))
            )
        return df.filter(coarse_year_filter(schema.period, years))

    def in_requested_months(self, name: str) -> DataFrame:
        """Pre-filter a table to the requested months. Extra rows may remain."""
        years = {year for year, month in self._requested_periods if month}
        month_filter = coarse_month_filter(
            INPUT_TABLES[name].period, self._requested_periods
        )
        return self._year_folders(name, years).filter(month_filter)

    def is_requested(self, name: str) -> Column:
        """Return a predicate matching a table's rows in the requested months."""
        return in_month_set(INPUT_TABLES[name].period, self._requested_periods)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Return the provided streaming DataFrame, or a file stream over the table's path."""
        schema = INPUT_TABLES[name]
        if self._open(name).isStreaming:
            return self[name]
        if name in self._given:
            raise TypeError(
                f"table {name} was given as a batch frame, but a stream is needed"
            )
        path = self._path(name)
        if StoragePath(self.spark, path).is_file():
            # File streams require a directory or a glob, so match a single file with a glob.
            path = f"{self._folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(self[name].schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default, Spark skips files more than a week older than the latest file it has seen.
        return (
            reader.option("maxFileAge", "36500d")
            .parquet(path)
            .selectExpr(*schema.columns)
        )

    @cached_property
    def _requested_periods(self) -> list[tuple[int, int | None]]:
        """The distinct requested `(year, month)` pairs.

        Invalid months become None and out-of-range years are clamped to just outside the supported
        date range, which bounds the number of rows collected.
        """
        year = F.least(
            F.greatest("req_year", F.lit(dt.MINYEAR - 1)), F.lit(dt.MAXYEAR + 1)
        )
        month = F.when(F.col("req_month").between(1, 12), F.col("req_month"))
        requests_df = self["requests"].filter(all_not_null("req_year"))
        return [
            tuple(row) for row in requests_df.select(year, month).distinct().collect()
        ]

    def _year_folders(self, name: str, years: Collection[int]) -> DataFrame:
        """Read a table, using `years` for partition pruning if it is partitioned by year."""
        df = self._open(name)
        if YEAR_PARTITION_COLUMN in df.columns:
            df = df.filter(coarse_year_filter(YEAR_PARTITION_COLUMN, years))
        return df.selectExpr(*INPUT_TABLES[name].columns)

    def _path(self, name: str) -> str:
        if self._folder is None:
            raise KeyError(f"table {name} was not given")
        return f"{self._folder}/{name}.parquet"

    def _open(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if name not in self._opened:
            self._opened[name] = INPUT_TABLES[name].check(self._read(name))
        return self._opened[name]

    def _read(self, name: str) -> DataFrame:
        """Read with schema inference, since an explicit schema would hide missing columns."""
        try:
            return self.spark.read.parquet(self._path(name))
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            # The directory exists but contains no files yet.
            return self.spark.read.schema(INPUT_TABLES[name].ddl).parquet(
                self._path(name)
            )


# Input accepted by every job: a directory of Parquet tables, or DataFrames keyed by table name.
Source = str | os.PathLike | Mapping[str, DataFrame] | InputTables


def open_tables(spark: SparkSession, source: Source) -> InputTables:
    """Open a source's tables. A snapshot's target directory resolves to its latest version."""
    if isinstance(source, InputTables):
        return source
    if isinstance(source, Mapping):
        return InputTables(spark, frames=source)
    folder = VersionedFolder(spark, os.fspath(source))
    snapshot = folder.latest()
    return InputTables(spark, folder.path(snapshot) if snapshot else folder.root)
