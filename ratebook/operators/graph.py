"""Graph algorithms over an edge DataFrame with the columns `source` and `target`.

Both algorithms need a number of iterations that is logarithmic in the length of the longest chain.
Each iteration is materialized to shared storage, so losing an executor costs at most part of one
iteration. Neighbours are only aggregated or joined, never collected into a list, so there is no
limit on node degree.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.logic import all_not_null
from ratebook.operators.joins import skew_join
from ratebook.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` ID (the smallest member) and the component's `size`.

    Edges are treated as undirected. Uses randomised contraction (Bögeholz, Brand and Todor, 2020):
    each node is relabelled to the node with the lowest hash among itself and its neighbours. Each
    iteration merges a constant fraction of the nodes, until every component has a single label.
    """
    edges = edges.filter(all_not_null("source", "target"))
    label_maps = []
    active_edges = materialize(_to_undirected_edges(edges))
    while not active_edges.isEmpty():
        # Use each seed twice: a hub first takes the label of its min-hash leaf, then propagates it.
        label_map = materialize(
            _find_min_hash_neighbours(active_edges, seed=len(label_maps) // 2)
        )
        label_maps.append(label_map)
        active_edges = materialize(
            _to_undirected_edges(
                _relabel_nodes(
                    _relabel_nodes(active_edges, "source", label_map),
                    "target",
                    label_map,
                )
            )
        )

    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    # Compose the label maps in reverse order so that the smallest ones are joined first.
    labels, *earlier_maps = [
        *reversed(label_maps),
        nodes.withColumn("name", F.col("node")),
    ]
    for label_map in earlier_maps:
        labels = _relabel_nodes(label_map, "name", labels)
    labels = materialize(labels)
    components = labels.groupBy("name").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_join(labels, components, ["name"]).drop("name")


def shortest_hops(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the minimum number of `hops` from each `source` to every other reachable `target`.

    Each value of `keys` defines a separate graph. Uses path doubling: each iteration starts with
    all distances up to `max_hops` and doubles that bound, since a longer shortest path consists of
    a path of exactly `max_hops` hops followed by a known path.
    """
    path_keys = [*keys, "source", "target"]
    is_not_self_loop = F.col("source") != F.col("target")
    valid_edges = (
        edges.filter(all_not_null(*path_keys) & is_not_self_loop)
        .select(*path_keys)
        .distinct()
    )
    known_paths = frontier = materialize(valid_edges.withColumn("hops", F.lit(1)))
    max_hops = 1
    while not frontier.isEmpty():
        prefixes = frontier.select(*keys, "source", F.col("target").alias("via"))
        suffixes = known_paths.withColumnRenamed("source", "via")
        new_paths = materialize(
            prefixes.join(suffixes, [*keys, "via"])
            .filter(is_not_self_loop)
            .groupBy(*path_keys)
            .agg((F.min("hops") + max_hops).alias("hops"))
            .join(known_paths, path_keys, "left_anti")
        )
        known_paths = known_paths.unionByName(new_paths)
        max_hops *= 2
        frontier = new_paths.filter(F.col("hops") == max_hops)
    return known_paths


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, normalize edge direction and deduplicate."""
    endpoints = ("source", "target")
    return (
        edges.filter(F.col("source") != F.col("target"))
        .select(
            F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
        )
        .distinct()
    )


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to the node (`name`) with the lowest hash among itself and its neighbours."""
    source_hash, target_hash = (
        F.xxhash64(F.lit(seed), endpoint) for endpoint in ("source", "target")
    )
    min_hash_node = F.when(source_hash <= target_hash, F.col("source")).otherwise(
        F.col("target")
    )
    candidates = edges.select(
        F.explode(F.array("source", "target")).alias("node"),
        min_hash_node.alias("name"),
        F.least(source_hash, target_hash).alias("hash"),
    )
    return candidates.groupBy("node").agg(F.min_by("name", "hash").alias("name"))


def _relabel_nodes(df: DataFrame, column: str, label_map: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their new labels, leaving unmapped nodes unchanged."""
    lookup = label_map.select(F.col("node").alias(column), F.col("name").alias("_new"))
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_new")
