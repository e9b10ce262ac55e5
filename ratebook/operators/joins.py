"""Skew-aware join and union helpers."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.session import get_shuffle_partitions, fits_broadcast_threshold

# Hot keys are detected from a sample, which affects only partitioning, not results. The minimum
# sample count guards against sampling noise.
HOT_KEY_SAMPLE = 0.001
MIN_HOT_KEY_SAMPLES = 10

# Number of splits in a balanced partition. A key is hot if it is larger than one split, so there
# are fewer hot keys per partition than this and none ever has to be skipped.
SPLITS_PER_PARTITION = 4


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys in `rows`.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream relies on its partitioning. A `lookup` that was just aggregated by the join keys
    breaks the first condition, and a downstream aggregation by those keys breaks the second. An
    extra join key, derived from the others, forces dedicated shuffles for the join. Spark can still
    broadcast a side that is below the broadcast threshold.
    """
    key_hash = F.xxhash64(*keys)
    hashed_rows = rows.withColumn("_route", key_hash)
    return hashed_rows.join(
        lookup.withColumn("_route", key_hash), ["_route", *keys], how
    ).drop("_route")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join like `skew_join`, but salt hot keys to handle skew caused by duplicate rows.

    Spark detects skew by compressed size, and duplicates compress to almost nothing. Unless
    `lookup` is small enough to broadcast, hot keys are therefore detected by row count. They are
    split into salt buckets, which are assigned to partitions round-robin, and the key's `lookup`
    rows are replicated to each bucket. An inner join then also salts the hot keys of `lookup`.
    Unmatched `lookup` rows are dropped. If `rows` has already been counted by `keys`, pass each
    key's `count` in `key_counts` to save a scan.
    """
    if fits_broadcast_threshold(lookup):
        return rows.join(lookup, list(keys), how)
    row_splits = _estimate_hot_key_splits(rows, keys, key_counts)
    if not row_splits:
        return skew_join(rows, lookup, keys, how)
    lookup_splits = _estimate_hot_key_splits(lookup, keys) if how == "inner" else {}
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    rows, lookup = (
        side.repartitionById(num_partitions, "_part")
        for side in _salt_join_sides(rows, lookup, keys, row_splits, lookup_splits)
    )
    return rows.join(lookup, ["_part", "_piece", *keys], how).drop("_part", "_piece")


def colocate_by_key(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Union and co-locate both inputs so a task can buffer a key's `lookup` and stream its `rows`.

    Within a partition, a key's `lookup` rows are sorted directly before its `rows`. Hot keys are
    salted as in `salted_join`, so their `lookup` rows appear once in each of several partitions.
    """
    rows, lookup = _salt_join_sides(
        rows, lookup, keys, _estimate_hot_key_splits(rows, keys, key_counts), {}
    )
    return (
        union_all([lookup, rows.withColumn("_follows", F.lit(True))])
        .repartitionById(get_shuffle_partitions(rows.sparkSession), "_part")
        .sortWithinPartitions(*keys, "_follows")
        .drop("_part", "_piece", "_follows")
    )


def fan_out_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], owner: str
) -> DataFrame:
    """Inner-join on low-cardinality keys when the output is far larger than either input.

    Spark sizes tasks by their input, so it would run such a join in a single task. Instead, `rows`
    is hash-partitioned by `owner` and `lookup` is replicated to every partition. No broadcast is
    needed, and all output rows with the same `owner` value end up in one partition.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    partitioned = rows.withColumn("_part", F.pmod(F.hash(owner), F.lit(num_partitions)))
    replicated = lookup.repartition(num_partitions, *lookup.columns).withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
    )
    partitioned, replicated = (
        side.repartitionById(num_partitions, "_part")
        for side in (partitioned, replicated)
    )
    return partitioned.join(replicated.hint("merge"), ["_part", *keys]).drop("_part")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _estimate_hot_key_splits(
    rows: DataFrame, keys: Sequence[str], key_counts: DataFrame | None = None
) -> dict[int, int]:
    """Map each hot key's hash to the number of salt buckets it should be split into."""
    if key_counts is None:
        key_counts = rows.select(*keys, F.lit(1).alias("count")).sample(
            HOT_KEY_SAMPLE, seed=1
        )
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    counts = key_counts.groupBy(F.xxhash64(*keys).alias("hash")).agg(
        F.sum("count").alias("count")
    )
    row_fraction = F.col("count") / counts.agg(F.sum("count")).scalar()
    hot_keys = (
        counts.filter(F.col("count") >= MIN_HOT_KEY_SAMPLES)
        .select(
            "hash",
            (row_fraction * num_partitions * SPLITS_PER_PARTITION).alias("pieces"),
        )
        .filter(F.col("pieces") > 1)
    )
    return {
        key_hash: min(math.ceil(splits), num_partitions)
        for key_hash, splits in hot_keys.collect()
    }


def _salt_join_sides(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_splits: Mapping[int, int],
    right_splits: Mapping[int, int],
) -> tuple[DataFrame, DataFrame]:
    """Add a salt bucket (`_piece`) and its partition ID (`_part`) to both sides of a join.

    A key's buckets form a grid. Each left record is replicated across one grid row and each right
    record across one grid column, so every matching pair shares exactly one bucket. A key that is
    not hot has a single bucket.
    """
    spark = left.sparkSession
    grids = []
    bucket_offset = 0
    for key_hash in sorted({*left_splits, *right_splits}):
        grid_rows = left_splits.get(key_hash, 1)
        grid_cols = right_splits.get(key_hash, 1)
        grids.append(
            {
                "_hash": key_hash,
                "_first": bucket_offset,
                "_lines": grid_rows,
                "_columns": grid_cols,
            }
        )
        bucket_offset += grid_rows * grid_cols
    grid_schema = (
        "array<struct<_hash: bigint, _first: bigint, _lines: bigint, _columns: bigint>>"
    )
    hot_keys = spark.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(grids)), grid_schema))
    )

    def add_salt(side: DataFrame, salt_axis: str, replica_axis: str) -> DataFrame:
        # The content hash spreads distinct rows and the partition ID spreads duplicates. Unlike a
        # random salt, both are stable across task retries.
        hashable_cols = [name for name, dtype in side.dtypes if "map<" not in dtype]
        salt_hash = F.hash(*hashable_cols).cast("bigint") + F.spark_partition_id()
        num_salts, num_replicas = (
            F.coalesce(f"{axis}s", F.lit(1)) for axis in (salt_axis, replica_axis)
        )
        bucket = F.col("_line") * F.coalesce("_columns", F.lit(1)) + F.col("_column")
        partition_offset = F.coalesce("_first", F.shiftrightunsigned("_hash", 1))
        partition_id = (
            (partition_offset + bucket) % get_shuffle_partitions(spark)
        ).cast("int")
        return (
            side.withColumn("_hash", F.xxhash64(*keys))
            .join(F.broadcast(hot_keys), "_hash", "left")
            .withColumn(
                salt_axis,
                F.when(num_salts > 1, F.pmod(salt_hash, num_salts)).otherwise(0),
            )
            .withColumn(replica_axis, F.explode(F.sequence(F.lit(0), num_replicas - 1)))
            .select(*side.columns, bucket.alias("_piece"), partition_id.alias("_part"))
        )

    return add_salt(left, "_line", "_column"), add_salt(right, "_column", "_line")
