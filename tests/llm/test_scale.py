"""Tests that the corpus operators handle data skew and avoid unnecessary shuffles."""

import re

import pytest
from pyspark.sql import functions as F

from ratebook.llm import corpus, decontamination, line_dedup
from ratebook.llm.decontamination import Decontaminator
from ratebook.llm.frequencies import collect_most_common, sum_common_items
from ratebook.llm.line_dedup import LineIndex
from ratebook.llm.quality_rules import QualityRules
from ratebook.llm.simhash import drop_near_duplicates, near_duplicate_groups
from ratebook.llm.unigram import _iter_tokens
from tests.compare import to_multiset
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_text_df, prose
from tests.plan_text import get_formatted_plan

ROWS = 90_000
DUPLICATE_TEXT = prose(1, 12)


@pytest.fixture
def docs(spark, configure):
    """Disable automatic broadcast joins and return documents of which a third share one text."""
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    text = F.when(F.col("id") % 3 == 0, DUPLICATE_TEXT).otherwise(
        F.md5(F.col("id").cast("string"))
    )
    return spark.range(ROWS, numPartitions=4).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )


def test_skewed_duplicate_group_is_distributed_across_partitions(docs):
    groups = (
        near_duplicate_groups(docs)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert (groups.component_id == 0).sum() == ROWS / 3
    assert groups.task.value_counts().max() < 0.12 * ROWS


def test_drop_near_duplicates_shuffles_text_once_without_sorting(docs):
    nodes = get_formatted_plan(drop_near_duplicates(docs.where("doc_id < 30"))).split(
        "\n\n"
    )
    matches = [
        re.match(r"\(\d+\) (Exchange|Sort)", node) for node in nodes if "text#" in node
    ]
    assert [match[1] for match in matches if match] == ["Exchange"]


def test_exclude_documents_shuffles_only_bloom_filter_candidates(docs):
    excluded_keys = docs.where("doc_id % 10 = 0").select(corpus.document_key())
    _, candidates = corpus._split_by_bloom_filter(docs, excluded_keys)
    assert 0.1 * ROWS <= candidates.count() < 0.12 * ROWS
    filtered = corpus.exclude_documents(docs, excluded_keys)
    assert filtered.count() == 0.9 * ROWS
    plan_tree = get_formatted_plan(filtered).split("\n\n")[0]
    assert re.search(
        r"ShuffledHashJoin.*Exchange.*BroadcastHashJoin", plan_tree, re.DOTALL
    )


@pytest.mark.parametrize("max_cells", [1, corpus.MAX_CELLS])
def test_exclusion_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, max_cells
):
    monkeypatch.setattr(corpus, "MAX_CELLS", max_cells)
    rows = EDGE_CASE_ROWS + [(n, f"text {n}") for n in range(400)]
    extra_columns = dict.fromkeys(["cell", "bits", "pattern", "found"], F.lit("extra"))
    docs = documents(spark, rows).withColumns(extra_columns)
    filtered = corpus.exclude_documents(
        docs, make_text_df(spark, rows[::2]).select(corpus.document_key())
    )
    assert filtered.dtypes == docs.dtypes
    assert to_multiset(filtered, "doc_id", "text") == {
        row: 1 for row in rows if row not in rows[::2]
    }


def test_quality_rules_filter_without_shuffling_text(spark):
    docs = make_text_df(spark, ((n, prose(n)) for n in range(100))).withColumn(
        "lang", F.lit("en")
    )
    filtered = QualityRules().filter(docs, docs.selectExpr("doc_id", "1 AS quality"))
    assert not re.search(r"\(\d+\) (Exchange|Sort)", get_formatted_plan(filtered))
    assert to_multiset(filtered) == to_multiset(docs)


def test_prefilters_prune_unique_lines_before_exact_lookup(spark, docs):
    index = LineIndex.empty(spark).insert(docs)
    assert to_multiset(index.counts.where("documents > 1"), "documents", "keeper") == {
        (ROWS / 3, ROWS - 3): 1
    }
    assert 1 <= index._probe(index.counts).count() < 10


def test_exact_join_receives_only_prefiltered_lines(docs, monkeypatch):
    join_inputs = []
    original_join = line_dedup.salted_join

    def spy_join(df, *args, **kwargs):
        join_inputs.append(df)
        return original_join(df, *args, **kwargs)

    monkeypatch.setattr(line_dedup, "salted_join", spy_join)
    assert line_dedup.deduplicate_lines(docs).where("text = ''").count() == ROWS / 3 - 1
    (lines,) = join_inputs
    assert ROWS / 3 <= lines.count() < ROWS / 3 + 10


def test_shared_benchmark_instruction_is_joined_once_per_document(spark, monkeypatch):
    instruction = prose(3, 23)
    join_results = {}
    original_join = decontamination.salted_join

    def spy_join(df, lookup, keys, **kwargs):
        join_results[keys[0]] = original_join(df, lookup, keys, **kwargs)
        return join_results[keys[0]]

    monkeypatch.setattr(decontamination, "salted_join", spy_join)
    items = make_text_df(
        spark, ((n, f"{instruction} q{n}") for n in range(2000)), id_name="item_id"
    )
    docs = make_text_df(spark, ((n, f"{instruction} d{n} " * 5) for n in range(100)))
    report = Decontaminator(items, containment=1.0, verbatim=True).report(docs)
    assert to_multiset(report.selectExpr("size(hit_words)", "size(item_ids)")) == {
        (5 * 23, 2000): 100
    }
    assert join_results["owners"].count() == 100 * 2000


def test_rare_words_are_preaggregated_per_document(spark):
    empty_vocab = collect_most_common(
        spark.sql("SELECT '' AS item, 1 AS count, 0.0D AS value"), 0
    )
    sums = sum_common_items(
        make_text_df(spark, [(1, "rare " * 1000)]), _iter_tokens, "string", empty_vocab
    )
    assert to_multiset(sums.rare(), "item", "occurrences") == {
        ("rare", 1000): 1,
        ("", 1): 1,
    }


def test_scan_filters_out_non_benchmark_shingles(spark, docs):
    decontaminator = Decontaminator(
        make_text_df(spark, [(1, prose(2, 40))], id_name="item_id")
    )
    assert decontaminator._scan(docs, decontaminator._windows()).count() == ROWS


def test_duplicated_contaminated_text_is_verified_once(spark, docs, monkeypatch):
    candidates, verify = [], Decontaminator._verified
    monkeypatch.setattr(
        Decontaminator,
        "_verified",
        lambda self, df: candidates.append(df) or verify(self, df),
    )
    decontaminator = Decontaminator(
        make_text_df(spark, [(1, DUPLICATE_TEXT)], id_name="item_id"), containment=1.0
    )
    assert decontaminator.filter(docs).count() == ROWS * 2 / 3
    # Twelve words produce three windows, each with a one-shingle prefix.
    assert [df.count() for df in candidates] == [3]


def test_reports_every_word_of_long_fully_contaminated_text(spark):
    decontaminator = Decontaminator(
        make_text_df(spark, [(1, "0 " * 30)], id_name="item_id")
    )
    report = decontaminator.report(make_text_df(spark, [(1, "0 " * 300_000)])).first()
    assert report.hit_words == list(range(300_000))


def test_line_keys_are_computed_once_for_indexing_and_deduplication(docs, monkeypatch):
    original_map = line_dedup.map_chunks
    rows_read = docs.sparkSession.sparkContext.accumulator(0)

    def spy_map_chunks(df, func, schema):
        return original_map(
            df, lambda chunk: rows_read.add(len(chunk)) or func(chunk), schema
        )

    monkeypatch.setattr(line_dedup, "map_chunks", spy_map_chunks)
    deduplicated = line_dedup.remove_duplicate_lines(docs.where("doc_id < 300"))
    assert deduplicated.where("text = ''").count() == 99
    assert rows_read.value == 300


def test_broadcast_vocabulary_respects_size_limit(spark):
    counts = spark.range(1, 100).selectExpr(
        "id AS item", "id AS count", "0.0D AS value"
    )
    assert [
        len(collect_most_common(counts, limit)) for limit in (35, 36, 70, 1000)
    ] == [0, 36, 68, 99]
