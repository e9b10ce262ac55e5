"""Tests that compare the operators with Spark window functions or brute-force Python."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ratebook.operators import joins, ordered
from ratebook.operators.asof import asof_join
from ratebook.operators.graph import connected_components, shortest_hops
from ratebook.operators.latest import latest_in_lookback, latest_per_group
from ratebook.operators.layout import align_blocks
from ratebook.operators.ranking import (
    exact_median,
    with_descending_rank,
    with_row_index,
)
from tests.compare import to_multiset

small = st.none() | st.integers(0, 3)
triples = st.lists(st.tuples(small, small, small), min_size=5, max_size=40)
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


@pytest.fixture
def lopsided(spark, monkeypatch):
    """Build a skewed DataFrame (one-third hot key, one-third null key) and force short segments."""
    monkeypatch.setattr(ordered, "CANDIDATE_THINNING", 1)
    return spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key",
        "nullif(hash(id) % 50, 0) AS time",
        "id",
        "IF(id % 211 < 2, id, NULL) AS rare",
    )


def preceding_rows_window():
    window = Window.partitionBy("key").orderBy("time", "id")
    return window.rowsBetween(Window.unboundedPreceding, -1)


@few_examples
@given(triples)
def test_latest_per_group_keeps_ties_at_max_eligible_time(spark, rows):
    latest_by_key = {}
    for key, time, version in rows:
        if None not in (key, time, version) and version < 2:
            latest_by_key[key] = max(time, latest_by_key.get(key, time))
    df = spark.createDataFrame(rows, "key int, time int, version int")
    actual_df = latest_per_group(df, ["key"], "time", F.col("version") < 2)
    assert to_multiset(actual_df) == Counter(
        row for row in rows if row[:2] in latest_by_key.items()
    )


@few_examples
@given(triples, triples)
def test_asof_join_matches_latest_entry_at_or_before_row_time(spark, rows, history):
    history = [entry for entry in history if entry[2] is not None]

    def get_version_as_of(key, time):
        if None in (key, time):
            return None
        entries = [
            (t, v) for k, t, v in history if k == key and t is not None and t <= time
        ]
        return max(entries)[1] if entries else None

    left_df = spark.createDataFrame(rows, "key int, time int, payload int")
    right_df = spark.createDataFrame(history, "key int, time int, version int")
    expected = Counter((*row, get_version_as_of(*row[:2])) for row in rows)
    assert to_multiset(asof_join(left_df, right_df, ["key"], "time")) == expected


def test_lookback_respects_years_back(spark):
    df = spark.createDataFrame(
        [(1, 2010), (1, 2011), (None, 2011)], "key int, year int"
    )
    actual_df = latest_in_lookback(df, ["key"], "year", F.col("year"), years_back=2)
    matched_years = {row.req_year: row.year for row in actual_df.collect()}
    assert matched_years == {2010: 2010, 2011: 2011, 2012: 2011, 2013: 2011}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [joins.skew_join, joins.salted_join])
def test_skew_aware_join_matches_plain_join(
    lopsided, configure, monkeypatch, join, how
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 0.5)
    lookup_df = lopsided.filter("id < 12").selectExpr("key", "id AS partner")
    assert to_multiset(join(lopsided, lookup_df, ["key"], how)) == to_multiset(
        lopsided.join(lookup_df, "key", how)
    )


def test_salted_join_handles_two_sided_skew_and_map_columns(
    lopsided, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
    df = lopsided.filter("id < 200").selectExpr("key", "id", "map(1, id) AS own")
    lookup_df = df.toDF("key", "partner", "other")
    actual_df = joins.salted_join(df, lookup_df, ["key"])
    assert to_multiset(actual_df, "id", "partner") == to_multiset(
        df.join(lookup_df, "key"), "id", "partner"
    )


def test_exclusive_prefix_sum_matches_window_sum(lopsided):
    actual_df = ordered.with_exclusive_prefix_sum(
        lopsided, ["key"], ["time", "id"], F.col("rare"), "total"
    )
    total = F.coalesce(F.sum("rare").over(preceding_rows_window()), F.lit(0))
    assert to_multiset(actual_df) == to_multiset(lopsided.withColumn("total", total))


@pytest.mark.parametrize("value", ["id", "rare"])
def test_previous_value_is_carried_across_segments(lopsided, value):
    actual_df = ordered.with_previous_value(
        lopsided, ["key"], ["time", "id"], F.col(value), "previous"
    )
    previous = F.last(value, ignorenulls=True).over(preceding_rows_window())
    assert to_multiset(actual_df) == to_multiset(
        lopsided.withColumn("previous", previous)
    )


def test_row_index_numbers_duplicates_consecutively(lopsided):
    df = lopsided.select("key", "time")
    index = F.row_number().over(Window.partitionBy("key").orderBy("time")) - 1
    for num_partitions in (1, 7):
        actual_df = with_row_index(df.repartition(num_partitions), ["key"], ["time"])
        assert to_multiset(actual_df) == to_multiset(df.withColumn("row_index", index))


def test_equal_values_share_a_rank(lopsided):
    df = lopsided.dropna(subset=["key", "time"])
    rank = F.rank().over(Window.partitionBy("key").orderBy(F.desc("time")))
    actual_df = with_descending_rank(df, ["key"], "time", "rank")
    assert to_multiset(actual_df) == to_multiset(df.withColumn("rank", rank))


@pytest.mark.parametrize("value", ["id", "time"])
def test_median_is_exact(lopsided, value):
    groups = defaultdict(list)
    for key, number in lopsided.select("key", value).dropna().collect():
        groups[key].append(number)
    actual = dict(exact_median(lopsided, ["key"], value, "median").collect())
    assert actual == {
        key: statistics.median(numbers) for key, numbers in groups.items()
    }


def test_align_blocks_pads_shorter_block_with_nulls(spark):
    long_df = spark.createDataFrame(
        [(0, "a"), (1, None), (2, "c")], "place int, text string"
    )
    short_df = spark.createDataFrame([(0, "x")], "place int, text string")
    aligned_df = align_blocks({"long": long_df, "short": short_df}, ["place"])
    assert aligned_df.columns == ["place", "long__text", "short__text"]
    assert to_multiset(aligned_df) == {
        (0, "a", "x"): 1,
        (1, None, None): 1,
        (2, "c", None): 1,
    }


def make_mixed_graph_edges() -> list[tuple[int, int]]:
    """Build edges for a long shuffled path, a star, a cycle, a self-loop and a sparse random graph."""
    rng = random.Random(3)
    path_nodes = rng.sample(range(-40, 40), 70)
    return [
        *zip(path_nodes, path_nodes[1:]),
        *((leaf, 150) for leaf in range(100, 200)),
        *[(201, 202), (202, 203), (203, 201), (201, 202), (300, 300)],
        *((rng.randrange(400, 460), rng.randrange(400, 460)) for _ in range(70)),
    ]


def distances_from(start: int, edges: list[tuple[int, int]]) -> dict[int, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in {b for a, b in edges if a == node} - distances.keys():
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances


def test_connected_components_match_breadth_first_search(spark):
    edges = make_mixed_graph_edges()
    undirected_edges = edges + [(b, a) for a, b in edges]
    reachable = {
        node: distances_from(node, undirected_edges) for node in dict(undirected_edges)
    }
    edges_df = spark.createDataFrame(
        [*edges, (None, 1), (999, None)], "source long, target long"
    )
    actual = to_multiset(connected_components(edges_df), "node", "component", "size")
    assert actual == Counter(
        (node, min(component), len(component)) for node, component in reachable.items()
    )


def test_shortest_hops_match_breadth_first_search(spark):
    graphs = {1: make_mixed_graph_edges(), 2: make_mixed_graph_edges()[::2]}
    expected = Counter(
        (graph_id, start, node, hops)
        for graph_id, edges in graphs.items()
        for start in dict(edges)
        for node, hops in distances_from(start, edges).items()
        if node != start
    )
    rows = [(graph_id, *edge) for graph_id, edges in graphs.items() for edge in edges]
    edges_df = spark.createDataFrame(rows, "graph int, source long, target long")
    assert to_multiset(shortest_hops(edges_df, ["graph"])) == expected
