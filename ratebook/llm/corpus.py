"""Helpers for reading corpus tables and joining results back to their rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.storage.scratch import materialize

# The Bloom filter of document keys is a broadcast table of 64-bit cells. At this load factor its
# false positive rate is 1%. Once it reaches MAX_CELLS, additional keys only raise that rate.
KEYS_PER_CELL, BITS_PER_KEY = 5, 4
MAX_CELLS = 1 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from a corpus directory."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit(""))).alias(column)


def doc_id() -> Column:
    """Cast the `doc_id` column from any integer type to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def document_key() -> Column:
    """Build a non-null join key, `document`, that distinguishes texts with the same id."""
    return F.struct(doc_id(), F.xxhash64("text").alias("text_hash")).alias("document")


DOCUMENT_KEY_SCHEMA = "document struct<doc_id: bigint, text_hash: bigint>"


def with_join_hint(results: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a narrow table before joining it to the documents.

    The table covers a fixed fraction of the corpus and grows with it, so it should not be
    broadcast. Using it as the build side lets the texts be streamed, whereas a sort-merge join
    would sort and spill them.
    """
    return results.hint("shuffle_hash")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows of `docs` whose key is in `excluded.document`, preserving all columns.

    Rows that miss a Bloom filter of the excluded keys are kept without a shuffle. A second scan
    finds the candidate matches, and only those are shuffled for an exact join.
    """
    key_col = unique_column_name(docs, "document")
    match_col = unique_column_name(docs, "found")
    keys = materialize(excluded.select("document").distinct())
    unmatched, candidates = _split_by_bloom_filter(docs, keys)
    flagged_keys = keys.select(
        F.col("document").alias(key_col), F.lit(True).alias(match_col)
    )
    # Use a left join because the optimizer would push an anti join below the Bloom filter.
    joined = candidates.withColumn(key_col, document_key()).join(
        with_join_hint(flagged_keys), key_col, "left"
    )
    return unmatched.union(
        joined.filter(F.col(match_col).isNull()).drop(key_col, match_col)
    )


def unique_column_name(rows: DataFrame, col_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while col_name in existing_names:
        col_name = f"_{col_name}"
    return col_name


def _split_by_bloom_filter(
    docs: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into definite non-matches and candidate matches against `keys.document`."""
    n_cells = min(keys.count() // KEYS_PER_CELL + 1, MAX_CELLS)
    cell_col = unique_column_name(docs, "cell")
    bits_col = unique_column_name(docs, "bits")

    def get_cell_and_mask(key: Column) -> tuple[Column, Column]:
        key_hash = F.xxhash64(key)
        one = F.lit(1).cast("bigint")
        shifts = (
            F.shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(BITS_PER_KEY)
        )
        bits = (
            F.call_function("shiftleft", one, shift.cast("int")) for shift in shifts
        )
        return F.shiftrightunsigned(key_hash, 32) % n_cells, reduce(
            lambda a, b: a.bitwiseOR(b), bits
        )

    cell_index, mask = get_cell_and_mask(F.col("document"))
    cells = keys.groupBy(cell_index.alias(cell_col)).agg(F.bit_or(mask).alias(bits_col))
    cell_index, mask = get_cell_and_mask(document_key())
    mask_col = unique_column_name(docs, "pattern")
    probed = docs.withColumns({cell_col: cell_index, mask_col: mask}).join(
        F.broadcast(cells), cell_col, "left"
    )
    is_candidate = (
        F.col(bits_col).bitwiseAND(F.col(mask_col)).eqNullSafe(F.col(mask_col))
    )
    return tuple(
        probed.filter(condition).drop(cell_col, mask_col, bits_col)
        for condition in (~is_candidate, is_candidate)
    )
