"""Sorted CSV exports of the report blocks, ready to paste into each request's worksheet."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratebook.catalog import job
from ratebook.operators.joins import union_all
from ratebook.report import blocks
from ratebook.session import run_concurrently
from ratebook.sources.tables import Source, open_tables
from ratebook.storage.csv_files import read_csv, write_csv
from ratebook.storage.scratch import new_scratch_path
from ratebook.storage.versions import VersionedFolder

# The worksheet looks up rows in these blocks by row index.
NUMBERED_BLOCKS = (blocks.PROCESS_FACTS.name, blocks.LATEST_UPLOADS.name)


@job
def ordered_report_export(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export the seven blocks as CSV ready to paste, and return a table of contents.

    In each block, a request's records are contiguous in one file and sorted by slot (agent name for
    the B1 list). The first two blocks start with a `row_index` column. A single task writes each
    request's file, so use `report_csv_export` for requests much larger than a worksheet.

    The result is computed from the written files. For each slot, or each name in the B1 list, it
    gives the `first_row` offset within the request's records and the `row_count`.
    """
    block_dfs = blocks.build_blocks(open_tables(spark, source))
    exports = VersionedFolder(spark, target or new_scratch_path(spark, "export"))
    with exports.next_version() as folder:

        def write_block(name: str) -> None:
            write_csv(
                _sort_for_paste(name, block_dfs[name]),
                f"{folder}/{name}",
                rows_per_file=0,
            )

        run_concurrently(spark, block_dfs, write_block)
    runs = union_all(
        _find_run_offsets(name, read_pasted_block(spark, folder, name))
        for name in block_dfs
    )
    window = Window.partitionBy("file", "request_id").orderBy("start")
    first_row = (F.sum("row_count").over(window) - F.col("row_count")).alias(
        "first_row"
    )
    return runs.select(
        "request_id", "block", first_row, "slot", "agent_name", "row_count"
    )


def read_pasted_block(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a block from an ordered export folder using its declared schema."""
    index_ddl = "row_index bigint, " if name in NUMBERED_BLOCKS else ""
    return read_csv(spark, f"{folder}/{name}", index_ddl + blocks.BLOCKS[name].ddl)


def _sort_for_paste(name: str, df: DataFrame) -> DataFrame:
    sort_col = blocks.get_block_sort_column(name)
    if name in NUMBERED_BLOCKS:
        row_number = F.row_number().over(
            Window.partitionBy("request_id").orderBy(sort_col)
        )
        indexed_df = df.select((row_number - 1).alias("row_index"), "*")
        return indexed_df.sortWithinPartitions("request_id", "row_index")
    # The B1 list is already partitioned by request, so it needs no extra shuffle.
    partitioned_df = (
        df if name == blocks.B1_RESOLUTIONS.name else df.repartition("request_id")
    )
    return partitioned_df.sortWithinPartitions("request_id", sort_col)


def _find_run_offsets(name: str, df: DataFrame) -> DataFrame:
    """Return the start position and row count per slot or name. Fails on non-contiguous rows."""
    # A single task reads each file from the start, so these IDs follow the file's record order.
    position = F.monotonically_increasing_id().alias("place")
    indexed_df = df.select("*", F.col("_metadata.file_path").alias("file"), position)
    row_count = F.count("*")
    order_error = F.raise_error(f"the records of block {name} are out of order")
    validated_count = F.when(
        F.max("place") - F.min("place") + 1 == row_count, row_count
    ).otherwise(order_error)
    return indexed_df.groupBy(
        "file", "request_id", blocks.get_block_sort_column(name)
    ).agg(
        F.lit(name).alias("block"),
        F.min("place").alias("start"),
        validated_count.alias("row_count"),
    )
