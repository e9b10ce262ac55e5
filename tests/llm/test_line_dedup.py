import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from ratebook.llm.cuckoo import CuckooFilter
from ratebook.llm.definitions import load_sql_definition
from ratebook.llm.line_dedup import LineIndex, deduplicate_lines, restore_lines
from ratebook.llm.queries import line_dedup
from tests.compare import to_multiset
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    connect_duckdb,
    prose,
)

FOOTER = "Subscribe to our letter"


def expected_texts(indexed_rows, rows) -> Counter:
    def normalize(line):
        return ascii_lower(line).strip(" \t\n\x0b\x0c\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in indexed_rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        return len(doc_ids_by_line[normalize(line)]) < 3 or doc_id == max(
            doc_ids_by_line[normalize(line)]
        )

    return Counter(
        (
            doc_id,
            "\n".join(
                line for line in (text or "").split("\n") if should_keep(doc_id, line)
            ),
        )
        for doc_id, text in rows
    )


def random_hashes(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(-(2**63), 2**63 - 1, count)


def test_filter_has_no_false_negatives_and_few_false_positives():
    members = random_hashes(1, 50_000)
    deserialized = CuckooFilter(CuckooFilter.holding(members).to_bytes())
    assert deserialized.contains(members).all()
    assert deserialized.contains(random_hashes(2, 400_000)).mean() < 1 / 8000


def test_filter_reaches_90_percent_load_and_reports_overflow():
    members = random_hashes(3, 3700)
    cuckoo = CuckooFilter(bytes(2 * 4096))
    assert cuckoo.insert(members) and cuckoo.contains(members).all()
    assert not cuckoo.insert(random_hashes(4, 400))


def test_filter_deletes_only_requested_members_despite_fingerprint_collisions():
    members = np.concatenate([random_hashes(5, 3000), 7 + (np.arange(8) << 30)])
    cuckoo = CuckooFilter.holding(members)
    cuckoo.delete(members[::2])
    assert cuckoo.contains(members[1::2]).all()
    assert cuckoo.contains(members[:3000:2]).sum() <= 2
    cuckoo.delete(members[1::2])
    assert not any(cuckoo.to_bytes())


def test_dedup_applies_thresholds_normalizes_lines_and_keeps_highest_doc_id(spark):
    short_line = "é" * 19
    min_length_line = "é" * 20
    uppercase_footer = f"\t{FOOTER.upper()} \r"
    rows = [
        (
            1,
            f"{FOOTER}\n{short_line}\n{min_length_line}\nonly in two documents\n{FOOTER}",
        ),
        (
            2,
            f"{uppercase_footer}\n{short_line}\n{min_length_line}\nonly in two documents\n{min_length_line.upper()}",
        ),
        (3, f"{FOOTER}\n{short_line}\n{FOOTER}\n"),
        (-4, min_length_line),
    ]
    assert to_multiset(
        deduplicate_lines(documents(spark, rows)), "doc_id", "text", "n_lines"
    ) == {
        (1, f"{short_line}\nonly in two documents", 5): 1,
        (
            2,
            f"{short_line}\n{min_length_line}\nonly in two documents\n{min_length_line.upper()}",
            5,
        ): 1,
        (3, f"{FOOTER}\n{short_line}\n{FOOTER}\n", 4): 1,
        (-4, "", 1): 1,
    }


def test_edge_case_rows_are_deduplicated_and_restored(spark):
    rows = (
        EDGE_CASE_ROWS
        + [(doc_id, f"{FOOTER}\n{text}") for doc_id, text in EDGE_CASE_ROWS]
        + [(1, FOOTER)]
    )
    docs_df = documents(spark, rows)
    index = LineIndex.empty(spark, shards=2).insert(docs_df)
    deduplicated_df = index.deduplicate(docs_df)
    assert to_multiset(deduplicated_df, "doc_id", "text") == expected_texts(rows, rows)
    assert to_multiset(restore_lines(deduplicated_df)) == Counter(
        (i, text or "") for i, text in rows
    )
    filtered_df = index.filter(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.drop("text")) == to_multiset(docs_df.drop("text"))


def test_handles_empty_input_and_empty_index(spark):
    assert deduplicate_lines(documents(spark, [])).count() == 0
    docs_df = documents(spark, [(1, FOOTER)])
    unchanged_df = LineIndex.empty(spark).delete(docs_df).deduplicate(docs_df)
    assert to_multiset(unchanged_df, "text") == {(FOOTER,): 1}


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    rng = random.Random(1)
    lines = [prose(seed, 8) for seed in range(120)]
    rows = [(doc_id, "\n".join(rng.choices(lines, k=10))) for doc_id in range(40)]
    docs_df = documents(spark, rows)

    def save_and_reload(index, name):
        index.save(str(tmp_path / name))
        return LineIndex.load(spark, str(tmp_path / name))

    def assert_index_matches(index, indexed_rows):
        assert to_multiset(
            index.deduplicate(docs_df), "doc_id", "text"
        ) == expected_texts(indexed_rows, rows)
        n_fingerprints = sum(
            np.count_nonzero(np.frombuffer(row.slots, "<u2"))
            for row in index.filters.collect()
        )
        assert n_fingerprints == index.counts.filter("documents >= 3").count()

    small_index = save_and_reload(
        LineIndex.empty(spark, shards=2).insert(documents(spark, rows[:10])), "small"
    )
    # The second batch re-inserts five documents and exceeds the capacity of the existing filters.
    large_index = small_index.insert(documents(spark, rows[5:]))
    assert_index_matches(large_index, rows)
    after_delete = save_and_reload(large_index, "large").delete(
        documents(spark, rows[10:] + [(None, ""), (777, "")])
    )
    assert_index_matches(after_delete, rows[:10])
    assert to_multiset(after_delete.counts) == to_multiset(small_index.counts)


def test_index_reshards_when_shard_capacity_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr("ratebook.llm.line_dedup.REFERENCES_PER_SHARD", 10)
    rows = [(doc_id, prose(doc_id // 3, 8)) for doc_id in range(60)]
    small_index = LineIndex.empty(spark, shards=1).insert(documents(spark, rows[:10]))
    large_index = small_index.insert(documents(spark, rows[10:]))
    assert (small_index.shards, large_index.shards) == (1, 12)
    deduplicated_df = large_index.deduplicate(documents(spark, rows))
    assert to_multiset(deduplicated_df, "doc_id", "text") == expected_texts(rows, rows)


def test_exact_counts_reject_filter_false_positives(spark, monkeypatch):
    monkeypatch.setattr(LineIndex, "_probe", lambda _, keys: keys)
    rows = [(1, FOOTER), (2, FOOTER)]
    assert to_multiset(
        deduplicate_lines(documents(spark, rows)), "doc_id", "text"
    ) == Counter(rows)


def test_rejects_invalid_min_documents(spark):
    with pytest.raises(ValueError):
        LineIndex.empty(spark, min_documents=0)


def test_sample_matches_sql(spark, sample_source):
    expected = (
        connect_duckdb(sample_source).sql(load_sql_definition("line_dedup")).fetchall()
    )
    assert to_multiset(line_dedup(spark, sample_source)) == Counter(expected)
