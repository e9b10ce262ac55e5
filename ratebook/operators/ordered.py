"""Prefix scans over ordered groups of any size.

A window sorts each group in a single task, which does not scale when one group holds a large
fraction of the table. These operators range-partition such groups into segments:

1. Sample a bounded number of rows uniformly from the table as cut points. A group gets cut points
   in proportion to its size, so typical groups get none.
2. Apply the window within each segment.
3. Aggregate each segment of a split group to one value and carry it into the following segments.

Cut points affect only partitioning, never the result. They are sampled by row hash, so they are
stable when a stage is recomputed.

For all operators, `keys` and `order` together must uniquely identify a row. The sort order is
ascending with nulls first, and null keys form a regular group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratebook.functions.numbers import TOTAL_TYPE, exact_sum
from ratebook.session import get_shuffle_partitions

CUTS_PER_PARTITION = 8
MAX_CUT_POINTS = 65_535
MAX_CUT_BYTES = 16 << 20
TREE_FAN_OUT = 64

# Groups with fewer cut points than this are not split.
MIN_CUT_POINTS_PER_GROUP = 4

# Cut point candidates are processed in a single task. They are downsampled so that this task gets
# this many times fewer rows than an average shuffle partition of the table.
CANDIDATE_THINNING = 128


def with_exclusive_prefix_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    weight: Column,
    name: str,
) -> DataFrame:
    """Add the sum of `weight` over the group's preceding rows, or 0 for its first row."""
    scanned = _scan(
        rows, keys, order, weight, reduce_segment=F.sum("_value"), running=F.sum
    )
    local_sum = F.coalesce("_inside", F.lit(0))
    carry_sum = F.coalesce("_carried", F.lit(0))
    is_money = dict(scanned.dtypes)["_inside"] == TOTAL_TYPE
    total = exact_sum(local_sum, carry_sum) if is_money else local_sum + carry_sum
    return scanned.select(*rows.columns, total.alias(name))


def with_previous_value(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the last non-null `value` from the group's preceding rows."""
    scanned = _scan(
        rows,
        keys,
        order,
        value,
        reduce_segment=F.max_by(
            "_value", F.when(F.isnotnull("_value"), F.col("_position"))
        ),
        running=lambda column: F.last(column, ignorenulls=True),
    )
    return scanned.select(*rows.columns, F.coalesce("_inside", "_carried").alias(name))


def _scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: Column,
    reduce_segment: Column,
    running: Callable[[str], Column],
) -> DataFrame:
    """Apply `running` over the segment's prior rows (`_inside`) and prior segments (`_carried`).

    Only cut points are broadcast, and both their count and their size in bytes are bounded.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    cut_count = min(CUTS_PER_PARTITION * num_partitions - 1, MAX_CUT_POINTS)
    group_key = F.struct(*keys) if keys else F.lit(0)
    keyed_rows = rows.withColumns(
        {"_group": group_key, "_position": F.struct(*order), "_value": value}
    )
    cuts = _compute_cut_points(
        keyed_rows, cut_count, one_in=CANDIDATE_THINNING * num_partitions
    )

    segment_prefixes = (
        keyed_rows.join(F.broadcast(cuts), "_group", "left_semi")
        .transform(_with_segment, cuts, cut_count)
        .groupBy("_group", "_segment")
        .agg(reduce_segment.alias("_value"))
        .withColumn(
            "_carried", running("_value").over(_earlier(["_group"], ["_segment"]))
        )
        .drop("_value")
    )
    # The window and the join share one shuffle and one sort. A leading numeric key sorts faster.
    segment_keys = ["_route", "_group", "_segment"]
    segment_hash = F.xxhash64("_group", "_segment")
    return (
        _with_segment(keyed_rows, cuts, cut_count)
        .drop("_position")
        .withColumn("_route", segment_hash)
        .withColumn("_inside", running("_value").over(_earlier(segment_keys, order)))
        .join(segment_prefixes.withColumn("_route", segment_hash), segment_keys, "left")
    )


def _compute_cut_points(
    keyed_rows: DataFrame, cut_count: int, one_in: int
) -> DataFrame:
    """Return sorted cut points per large group, up to `cut_count` and `MAX_CUT_BYTES` in total."""
    size_bytes = F.octet_length(F.struct("_group", "_position").cast("string"))
    # The constant partition key marks the single-partition window over these few rows as intended.
    cumulative_bytes = F.sum(size_bytes).over(
        Window.partitionBy(F.col("_hash") * 0).orderBy("_hash")
    )
    hash_threshold = -(2**63) + 2**64 // one_in
    return (
        keyed_rows.select(
            F.xxhash64("_group", "_position").alias("_hash"), "_group", "_position"
        )
        .filter(F.col("_hash") < hash_threshold)
        .orderBy("_hash", "_group", "_position")
        .limit(cut_count)
        .withColumn("_bytes", cumulative_bytes)
        .filter(F.col("_bytes") <= MAX_CUT_BYTES)
        # Exchange reuse computes this shuffle once, however many parts of the plan read it.
        .repartition("_group")
        .groupBy("_group")
        .agg(F.sort_array(F.collect_list("_position")).alias("_cuts"))
        .filter(F.size("_cuts") >= MIN_CUT_POINTS_PER_GROUP)
    )


def _with_segment(rows: DataFrame, cuts: DataFrame, cut_count: int) -> DataFrame:
    """Add `_segment`, the number of the group's cut points at or before each row.

    Traverses a search tree with one join per level, so a row is only joined to one node's cut
    points at a time.
    """
    strides = [1]
    while strides[-1] * TREE_FAN_OUT <= cut_count:
        strides.append(strides[-1] * TREE_FAN_OUT)
    rows = rows.withColumn("_segment", F.lit(0))
    for stride in reversed(strides):
        rows = (
            rows.join(
                F.broadcast(_build_tree_level(cuts, stride)),
                ["_group", "_segment"],
                "left",
            )
            .withColumn("_segment", F.col("_segment") + stride * _binary_search_node())
            .drop("_node")
        )
    return rows


def _binary_search_node() -> Column:
    """Count the cut points in `_node` at or before the row's position, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.try_element_at("_node", index + step) <= F.col("_position")
        return F.when(can_advance, index + step).otherwise(index)

    step_sizes = F.lit(
        [TREE_FAN_OUT >> shift for shift in range(1, TREE_FAN_OUT.bit_length())]
    )
    return F.when(F.isnull("_node"), 0).otherwise(
        F.aggregate(step_sizes, F.lit(0), advance)
    )


def _build_tree_level(cuts: DataFrame, stride: int) -> DataFrame:
    """Build a tree level in which `_node` holds the cut points after `_segment`, `stride` apart."""

    def build_node(start: Column) -> Column:
        indices = F.sequence(
            start + stride, start + stride * (TREE_FAN_OUT - 1), F.lit(stride)
        )
        cut_points = F.transform(
            indices, lambda index: F.try_element_at("_cuts", index)
        )
        return F.struct(
            start.alias("_segment"), F.array_compact(cut_points).alias("_node")
        )

    start_offsets = F.sequence(F.lit(0), F.size("_cuts"), F.lit(stride * TREE_FAN_OUT))
    return cuts.select("_group", F.inline(F.transform(start_offsets, build_node)))


def _earlier(keys: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
