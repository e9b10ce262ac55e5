"""Merkle forests stored as DataFrames, with leaf-to-root inclusion proofs.

Nodes have no parent pointers. Each is labelled with its `level` and the interval [`lo`, `hi`) of
leaf ranks that it covers, so its ancestors are the nodes whose intervals contain its own. All nodes
in a level except the last have the same width. Dividing a rank by that width gives a bucket with
exactly one candidate, which turns the range join into an equi-join. The siblings at each level are
the ancestor's children before and after the child on the path.

Levels are processed in groups (bands), and each band is split into subtrees (tiles) of at most
`TILE_NODES` base nodes. Only a tile's root is joined with the band above, and the result is
propagated down. This limits each node's join fan-out to the tile size, regardless of tree size, and
takes one pass per band.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.llm.expressions import let, integer_divide
from ratebook.operators.joins import skew_join, union_all
from ratebook.session import get_shuffle_partitions
from ratebook.storage.scratch import materialize

TILE_NODES = 256

# One entry per level: the concatenated digests of the left siblings and of the right siblings.
PROOF_SCHEMA = "array<struct<before: string, after: string>>"

_LABEL_COLUMNS = ("lo", "hi", "digest")
_CHILDREN_SCHEMA = "array<struct<lo: bigint, hi: bigint, digest: string>>"


def compute_digest(*parts: Column) -> Column:
    """Return the lowercase hex SHA-256 of the concatenated strings and string arrays."""
    return F.sha2(F.concat_ws("", *parts), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: compute_digest(step["before"], acc, step["after"]),
    )


def rank_leaves(rows: DataFrame, group: Column, order: Sequence[str]) -> DataFrame:
    """Add each row's `tree` ID, the tree's `size`, and the row's zero-based rank `lo` within it.

    There is one tree per value of `group`, including null, and tree IDs follow the order of those
    values. Rows are range-partitioned and sorted so that a large group spans many tasks. Only the
    per-partition row counts of each group are then brought together. `rows` is read twice.
    """
    sort_keys = ["_group", *order, "_place"]
    # `_place` first breaks ties so that duplicates can span partitions, then records the sort order.
    sorted_rows = materialize(
        rows.withColumns(
            {"_group": F.struct(group), "_place": F.monotonically_increasing_id()}
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_run": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy("_group")
    n_preceding = F.sum("count").over(group_window.orderBy("_run")) - F.col("count")
    partition_offsets = (
        sorted_rows.groupBy("_group", "_run")
        .agg(F.min("_place").alias("first"), F.count("*").alias("count"))
        .select(
            "_group",
            "_run",
            F.min("first").over(group_window).alias("tree"),
            F.sum("count").over(group_window).alias("size"),
            (n_preceding - F.col("first")).alias("shift"),
        )
    )
    rank = (F.col("_place") + F.col("shift")).alias("lo")
    ranked = skew_join(sorted_rows, materialize(partition_offsets), ["_group", "_run"])
    return materialize(ranked.select(*rows.columns, "tree", "size", rank))


@dataclass(frozen=True)
class Forest:
    """Merkle trees: `leaves` from `rank_leaves`, each with a `digest`, and the internal `nodes`.

    Every `fan_out` consecutive nodes in a level share a parent, until a single root remains. The
    last parent may have fewer children, or just one. A single-leaf tree has no internal nodes.
    """

    leaves: DataFrame
    nodes: DataFrame
    fan_out: int
    n_leaves: int
    bands: int

    @classmethod
    def grow(cls, leaves: DataFrame, fan_out: int) -> "Forest":
        """Build the forest from its leaves, with one shuffle per band."""
        if not 2 <= fan_out <= TILE_NODES:
            raise ValueError(f"fan_out must be between 2 and {TILE_NODES}")
        n_leaves, max_tree_size = leaves.agg(F.count("*"), F.max("size")).first()
        height, bands = _band_height(fan_out), []
        base_nodes = leaves.withColumn("hi", F.col("lo") + 1)
        while not bands or fan_out ** (height * len(bands)) < (max_tree_size or 0):
            bands.append(
                materialize(_build_band(base_nodes, fan_out, height * len(bands)))
            )
            base_nodes = bands[-1].filter(F.col("level") == height * len(bands))
        return cls(leaves, union_all(bands), fan_out, n_leaves, len(bands))

    def tops(self) -> DataFrame:
        """Return the `size` and root `digest` of each `tree`."""
        roots = self.leaves.filter(F.col("size") == 1), self.nodes.filter(_is_root())
        return union_all(df.select("tree", "size", "digest") for df in roots)

    def paths(self, leaves: DataFrame, root_context: DataFrame) -> DataFrame:
        """Add the inclusion `proof` and the `crown` column to a subset of this forest's `leaves`.

        `root_context` has one row per `tree`, with its `size`, the `proof` steps to append above
        its root, and a `crown` payload that is propagated to its leaves unchanged.
        """
        height = _band_height(self.fan_out)
        upper_proofs = []
        root_context = root_context.withColumns(
            {"lo": F.lit(0).cast("bigint"), "hi": F.col("size")}
        )
        for base_level in reversed(range(0, height * self.bands, height)):
            root_in_band = F.col("hi") <= self.fan_out ** (base_level + height)
            base_nodes = leaves
            if base_level:
                root_in_band &= F.col("hi") > self.fan_out**base_level
                base_nodes = self.nodes.filter(
                    (F.col("level") == base_level) & ~_is_root()
                )
                base_nodes = base_nodes.select("tree", "lo", "hi")
            root_proofs = root_context.filter(root_in_band).select(
                "tree", "lo", "hi", "proof", "crown"
            )
            upper_proofs = [
                self._through_band(
                    base_nodes, base_level, union_all([root_proofs, *upper_proofs])
                )
            ]
        return upper_proofs[0]

    def _through_band(
        self, base_nodes: DataFrame, base_level: int, upper_proofs: DataFrame
    ) -> DataFrame:
        """Build proofs by joining `base_nodes` to their ancestors in the band and `upper_proofs`."""
        top_level = base_level + _band_height(self.fan_out)
        level, rank = F.col("level"), F.col("rank")
        widths = F.lit([self.fan_out**n for n in range(top_level + 2)]).cast(
            "array<bigint>"
        )
        n_tiles = math.ceil(self.n_leaves / self.fan_out**top_level)
        n_partitions = max(
            min(get_shuffle_partitions(base_nodes.sparkSession), n_tiles), 1
        )
        tile_id = F.shiftrightunsigned(F.xxhash64("tree"), 2) + integer_divide(
            F.col("lo"), widths[top_level]
        )

        def partition_by_tile(df: DataFrame) -> DataFrame:
            with_partition_id = df.withColumn(
                "part", (tile_id % n_partitions).cast("int")
            )
            return with_partition_id.repartitionById(n_partitions, "part")

        # Proofs from above the band are joined in as one extra level.
        band_nodes = self.nodes.filter(level.between(base_level + 1, top_level)).drop(
            "size", "digest"
        )
        ancestors = partition_by_tile(
            union_all(
                [band_nodes, upper_proofs.withColumn("level", F.lit(top_level + 1))]
            )
        )
        # Co-partition both sides by tile before exploding to one row per level.
        probes = (
            partition_by_tile(
                base_nodes.select("tree", "lo", F.struct("*").alias("start"))
            )
            .withColumnRenamed("lo", "rank")
            .withColumn(
                "level",
                F.explode(F.sequence(F.lit(base_level + 1), F.lit(top_level + 1))),
            )
        )
        left_siblings = F.filter("children", lambda child: child["hi"] <= rank)
        right_siblings = F.filter("children", lambda child: child["lo"] > rank)
        siblings = F.struct(
            F.concat_ws("", left_siblings["digest"]).alias("before"),
            F.concat_ws("", right_siblings["digest"]).alias("after"),
        )
        steps = F.struct(level, F.coalesce("proof", F.array(siblings)).alias("steps"))
        return (
            probes.withColumn("bucket", integer_divide(rank, widths[level]))
            .join(
                ancestors.withColumn(
                    "bucket", integer_divide(F.col("lo"), widths[level])
                ),
                ["part", "tree", "level", "bucket"],
            )
            .filter((F.col("lo") <= rank) & (rank < F.col("hi")))
            .groupBy("part", "tree", "rank")
            .agg(
                F.first("start").alias("start"),
                F.flatten(F.sort_array(F.collect_list(steps))["steps"]).alias("proof"),
                F.first("crown", ignorenulls=True).alias("crown"),
            )
            .select("start.*", "proof", "crown")
        )


def _band_height(fan_out: int) -> int:
    return max(
        height for height in range(1, TILE_NODES) if fan_out**height <= TILE_NODES
    )


def _is_root() -> Column:
    return F.col("hi") - F.col("lo") == F.col("size")


def _build_band(base_nodes: DataFrame, fan_out: int, base_level: int) -> DataFrame:
    """Build the band of nodes above `base_nodes`, each with the labels of its `children`."""

    def build_parent(children: Column) -> Column:
        labels = F.transform(
            children,
            lambda child: F.struct(*(child[n].alias(n) for n in _LABEL_COLUMNS)),
        )
        return F.struct(
            children[0]["lo"].alias("lo"),
            F.element_at(children, -1)["hi"].alias("hi"),
            compute_digest(children["digest"]).alias("digest"),
            labels.alias("children"),
        )

    def add_level(levels: Column, _: Column) -> Column:
        last_level = F.element_at(levels, -1)
        starts = F.sequence(F.lit(1), F.size(last_level), F.lit(fan_out))
        parents = F.transform(
            starts, lambda start: let(F.slice(last_level, start, fan_out), build_parent)
        )
        return F.array_append(levels, parents)

    height = _band_height(fan_out)
    base_node = F.struct(
        *_LABEL_COLUMNS, F.lit(None).cast(_CHILDREN_SCHEMA).alias("children")
    )
    levels = F.aggregate(
        F.sequence(F.lit(1), F.lit(height)), F.array("base"), add_level
    )
    first_child = F.col("children")[0]
    return (
        base_nodes.filter(~_is_root())
        .groupBy(
            "tree",
            "size",
            integer_divide(F.col("lo"), fan_out ** (base_level + height)),
        )
        .agg(F.sort_array(F.collect_list(base_node)).alias("base"))
        .select("tree", "size", F.posexplode(F.slice(levels, 2, height)))
        .select(
            "tree",
            "size",
            (F.col("pos") + base_level + 1).alias("level"),
            F.inline("col"),
        )
        # A tree's root may fall inside the band, so drop any nodes generated above it.
        .filter(first_child["hi"] - first_child["lo"] < F.col("size"))
    )
