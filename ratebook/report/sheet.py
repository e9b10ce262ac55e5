"""Worksheet layout for the report, with deterministic row order and blocks side by side."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratebook.catalog import job
from ratebook.operators.layout import align_blocks
from ratebook.operators.ranking import with_row_index
from ratebook.report import blocks
from ratebook.session import run_concurrently
from ratebook.sources.tables import Source, open_tables

SHEET_ROW_KEYS = ("request_id", "row_index")


def number_block_rows(name: str, block: DataFrame) -> DataFrame:
    """Add a zero-based `row_index` within each request.

    Rows are sorted by all columns from left to right. This follows the agent list order (agent name
    for the B1 list) and is deterministic regardless of partitioning.
    """
    sort_cols = block.drop("request_id").columns
    if name == blocks.B1_RESOLUTIONS.name:
        # All requests for a year get the same list, so there is no skew and one shuffle is enough.
        row_number = F.row_number().over(
            Window.partitionBy("request_id").orderBy(*sort_cols)
        )
        return block.select(
            "request_id", (row_number - 1).cast("bigint").alias("row_index"), *sort_cols
        )
    return with_row_index(block, ["request_id"], sort_cols).selectExpr(
        *SHEET_ROW_KEYS, *sort_cols
    )


@job
def numbered_block(
    spark: SparkSession, source: Source, block: str = blocks.PROCESS_FACTS.name
) -> DataFrame:
    """Return one block with each row's index in its request's worksheet."""
    return number_block_rows(
        block, blocks.build_block(open_tables(spark, source), block)
    )


@job
def sorted_block(
    spark: SparkSession, source: Source, block: str = blocks.LATEST_UPLOADS.name
) -> DataFrame:
    """Return one indexed block in worksheet order, with agents in list order rather than by ID."""
    return numbered_block(spark, source, block).orderBy(*SHEET_ROW_KEYS)


@job
def sorted_b1_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return each request's B1 list, indexed and sorted by agent name with nulls first."""
    b1_list = numbered_block(spark, source, blocks.B1_RESOLUTIONS.name)
    return b1_list.sortWithinPartitions(*SHEET_ROW_KEYS)


@job
def report_sheet(spark: SparkSession, source: Source) -> DataFrame:
    """Combine each request's seven blocks side by side into one wide table.

    Blocks are aligned by row index only. Each worksheet has as many rows as its longest block.
    """
    block_dfs = blocks.build_blocks(open_tables(spark, source))
    indexed_blocks = run_concurrently(
        spark, block_dfs, lambda name: number_block_rows(name, block_dfs[name])
    )
    return align_blocks(indexed_blocks, SHEET_ROW_KEYS)
