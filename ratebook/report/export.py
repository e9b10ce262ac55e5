"""Parquet and CSV exports of the report blocks, for consumers that do not use this library."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.catalog import job
from ratebook.operators.joins import union_all
from ratebook.report.blocks import (
    AGENT_PETITIONS,
    B1_RESOLUTIONS,
    BLOCKS,
    build_blocks,
    get_block_sort_column,
)
from ratebook.session import run_concurrently
from ratebook.sources.tables import Source, open_tables
from ratebook.storage.csv_files import read_csv, write_csv
from ratebook.storage.scratch import new_scratch_path
from ratebook.storage.versions import VersionedFolder

FORMATS = ("parquet", "csv")


class ReportExport:
    """A versioned export with one folder per block. Each export fully replaces the previous one.

    Rows in each file are sorted by request, then by slot (agent name for the B1 list). A very large
    request is split across several files.
    """

    def __init__(self, spark: SparkSession, location: str, file_format: str):
        if file_format not in FORMATS:
            raise ValueError(f"format must be one of {FORMATS}, not {file_format!r}")
        self._spark = spark
        self._is_csv = file_format == "csv"
        self.versions = VersionedFolder(spark, location)

    def write(self, source: Source) -> None:
        """Export the blocks for all requests in `source`, including invalid requests."""
        blocks = build_blocks(open_tables(self._spark, source))
        with self.versions.next_version() as folder:
            run_concurrently(
                self._spark, blocks, lambda name: self._save(name, blocks[name], folder)
            )

    def read(self, name: str) -> DataFrame:
        """Read a block from the latest export using its declared schema."""
        path = f"{self.versions.current_path()}/{name}"
        schema = BLOCKS[name].ddl
        if self._is_csv:
            return read_csv(self._spark, path, schema)
        return self._spark.read.schema(schema).parquet(path)

    def _save(self, name: str, df: DataFrame, folder: str) -> None:
        # The B1 list is already partitioned by request, so it needs no extra shuffle.
        partitioned_df = (
            df if name == B1_RESOLUTIONS.name else df.hint("rebalance", "request_id")
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            "request_id", get_block_sort_column(name)
        )
        if self._is_csv:
            write_csv(sorted_df, f"{folder}/{name}")
        else:
            sorted_df.write.parquet(f"{folder}/{name}")


@job
def export_report(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export the seven blocks as Parquet or CSV, and return each block's control totals."""
    export = ReportExport(
        spark, target or new_scratch_path(spark, "export"), file_format
    )
    export.write(source)
    return union_all(
        export.read(name).select(
            F.lit(name).alias("block"),
            F.count("*").alias("row_count"),
            F.sum(block.control_value()).alias("value_sum"),
        )
        for name, block in BLOCKS.items()
    )


@job
def report_csv_export(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    block: str = AGENT_PETITIONS.name,
) -> DataFrame:
    """Export the seven blocks as CSV for spreadsheet users, then read back and return one block.

    Defaults to petitions, whose free text is the most likely to be corrupted in a CSV round trip.
    """
    export = ReportExport(spark, target or new_scratch_path(spark, "export"), "csv")
    export.write(source)
    return export.read(block)
