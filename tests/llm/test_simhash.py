import random
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from ratebook.llm import simhash
from ratebook.llm.queries import simhash_groups
from ratebook.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.compare import to_multiset
from tests.llm.texts import EDGE_CASE_ROWS, ascii_lower, documents, prose, words_of

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text, shingle_size=3) -> int:
    words = words_of(ascii_lower(text))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_by_hamming_distance(fingerprints, max_distance=3) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return reference_components(
        fingerprints,
        (
            (a, b)
            for a, b in pairs
            if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
        ),
    )


def expected_groups(rows) -> Counter:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = group_by_hamming_distance([fp for _, fp in fingerprints])

    def get_min_doc_id(fp):
        ids = (
            i
            for i, other_fp in fingerprints
            if other_fp in groups[fp] and i is not None
        )
        return min(ids, default=None)

    return Counter((doc_id, fp, get_min_doc_id(fp)) for doc_id, fp in fingerprints)


def make_near_duplicates(seed: int, count: int) -> list[str]:
    words = prose(seed, 400).split()
    return [" ".join(words[:i] + words[i + 1 :]) for i in range(0, 9 * count, 9)]


def test_groups_match_reference_for_near_duplicates_and_edge_cases(spark):
    texts = (
        make_near_duplicates(1, 30)
        + make_near_duplicates(2, 10)
        + ["One  TWO", "one\ntwo", "one"]
    )
    rows = list(enumerate(texts)) + EDGE_CASE_ROWS
    groups = near_duplicate_groups(documents(spark, rows)).collect()
    expected = expected_groups(rows)
    assert Counter((i, fp & UINT64_MASK, group) for i, fp, group in groups) == expected
    assert len({fp for _, fp, group in expected if group == 0}) > 5


@pytest.mark.parametrize(
    ("max_distance", "block_size"), [(0, 384), (1, 384), (3, 384), (3, 7), (6, 50)]
)
def test_fingerprint_edges_yield_same_components_as_brute_force(
    spark, max_distance, block_size
):
    rng, fingerprints = random.Random(max_distance), set()
    for distance in [max_distance, max_distance + 1] * 150:
        base_fp = rng.getrandbits(64) - 2**63
        flip_mask = sum(
            1 << (8 * byte + rng.randrange(7))
            for byte in rng.sample(range(8), distance)
        )
        fingerprints |= {base_fp, base_fp ^ flip_mask}
    fingerprints |= {rng.getrandbits(22) for _ in range(200)}
    df = spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint bigint")
    edges = build_fingerprint_edges(df, max_distance, block_size).collect()
    assert reference_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, max_distance
    )


def test_dense_group_has_bounded_tile_size_and_edge_count(spark):
    dense_df = spark.range(2048).toDF("fingerprint")
    assert (
        simhash._build_tiles(dense_df, 3, 256).agg(F.max(F.size("members"))).first()[0]
        < 600
    )
    edges = build_fingerprint_edges(dense_df, 3, 256).distinct().collect()
    assert len(edges) < 2048 * 231 / 2 / 4
    assert len(reference_components(range(2048), edges)[0]) == 2048


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    rows = (
        list(enumerate(make_near_duplicates(3, 12)))
        + EDGE_CASE_ROWS
        + [(None, prose(907))]
    )
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    retained = [
        (row.doc_id, reference_fingerprint(row.text)) for row in deduped_df.collect()
    ]
    groups = group_by_hamming_distance(
        [reference_fingerprint(text) for _, text in rows]
    )
    assert sorted(min(groups[fp]) for _, fp in retained) == sorted(
        set(map(min, groups.values()))
    )
    assert {(doc_id, fp, doc_id) for doc_id, fp in retained} <= set(
        expected_groups(rows)
    )


def test_handles_empty_input_and_rejects_invalid_max_distance(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        near_duplicate_groups(documents(spark, []), max_distance=7)


def test_sample_matches_brute_force(spark, sample_source):
    table = pq.read_table(sample_source / "documents.parquet")
    expected = expected_groups(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    )
    expected_hex = Counter(
        (doc_id, f"{fp:016x}", group) for doc_id, fp, group in expected
    )
    assert to_multiset(simhash_groups(spark, sample_source)) == expected_hex
