import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from ratebook.llm.quality_classifier import FtrlParams, QualityClassifier
from ratebook.llm.queries import quality_scores
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose


def make_labels_df(spark, rows):
    labels = spark.createDataFrame(list(rows), "doc_id bigint, quality int")
    return labels.selectExpr("*", "'' AS text")


def make_word_order_text(doc_id: int) -> str:
    """Generate text whose class depends on word order, so only bigrams can predict it."""
    pairs = random.Random(doc_id).choices(
        [("red", "fox"), ("old", "oak"), ("wet", "sand")], k=12
    )
    return " ".join(
        word for pair in pairs for word in (pair if doc_id % 2 else pair[::-1])
    )


def reference_features(text: str | None) -> dict[int, float]:
    buckets = Counter()
    word = "0-9A-Za-z\x80-\U0010ffff"
    for pattern, repeat_token in (
        (f"[{word}]+", "same word"),
        (f"[^{word} \t-\r]+", "same punctuation"),
    ):
        pairs = pairwise([None, *re.findall(pattern, text or "")])
        hashes = [
            xxhash.xxh3_64_intdigest(repeat_token if prev == curr else curr)
            for prev, curr in pairs
        ]
        bigrams = [
            (left * 0x9E3779B97F4A7C15 + right) % 2**64
            for left, right in pairwise(hashes)
        ]
        buckets.update(max(value >> 46, 1) for value in hashes + bigrams)
    total = buckets.total() + 1
    return {0: 1.0} | {
        bucket: math.sqrt(count / total) for bucket, count in buckets.items()
    }


def test_ftrl_updates_match_published_algorithm():
    ftrl = FtrlParams(alpha=0.5, beta=1.0, l1=0.3, l2=0.2)
    rng = random.Random(1)
    state = np.zeros((6, 2))
    z = [0.0] * 6
    n = [0.0] * 6

    def weight(i):
        if abs(z[i]) <= 0.3:
            return 0.0
        return -(z[i] - math.copysign(0.3, z[i])) / (
            (1.0 + math.sqrt(n[i])) / 0.5 + 0.2
        )

    for _ in range(50):
        example = {i: rng.random() for i in rng.sample(range(5), 3)}
        label = int(0 in example)
        error = (
            1 / (1 + math.exp(-sum(weight(i) * x for i, x in example.items()))) - label
        )
        for i, x in example.items():
            sigma = (math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])) / 0.5
            z[i], n[i] = z[i] + error * x - sigma * weight(i), n[i] + (error * x) ** 2
        ftrl.learn(
            state, np.array(list(example)), np.array(list(example.values())), label
        )
    assert ftrl.weights(state) == pytest.approx([weight(i) for i in range(6)])


def test_model_learns_word_order_across_shards_and_can_be_reloaded(spark, target):
    docs = documents(
        spark, [(doc_id, make_word_order_text(doc_id)) for doc_id in range(300)]
    )
    labels = make_labels_df(spark, ((doc_id, doc_id % 2) for doc_id in range(200)))
    QualityClassifier.train(docs, labels, shard_rows=50).save(spark, target)
    scores = (
        QualityClassifier.load(spark, target)
        .score(docs.filter("doc_id >= 200"))
        .collect()
    )
    assert len(scores) == 100 and all(
        (score > 0.5) == doc_id % 2 for doc_id, score in scores
    )


def test_detects_repetition_of_unseen_word(spark):
    rows = [(n, prose(n) if n % 8 else f"word{n} " * 80) for n in range(80)]
    labels = make_labels_df(spark, ((n, int(n % 8 > 0)) for n in range(72)))
    docs = documents(spark, rows)
    scores = dict(QualityClassifier.train(docs, labels).score(docs).collect())
    assert scores[72] < 0.1 and scores[73] > 0.9


def test_model_is_invariant_to_partitioning_duplicates_and_invalid_labels(spark):
    rows = [(doc_id, prose(doc_id, 20)) for doc_id in range(40)]
    labels = [(doc_id, doc_id % 2) for doc_id in range(30)]
    noise = [(None, 1), (35, None), (36, 7), (999, 1), (1, 0), (2, 0)]
    options = {"max_training_rows": 20, "shard_rows": 8, "epochs": 1}
    baseline = QualityClassifier.train(
        documents(spark, rows), make_labels_df(spark, labels), **options
    )
    noisy_docs = documents(spark, rows[::-1] + rows[:9]).repartition(3)
    model = QualityClassifier.train(
        noisy_docs, make_labels_df(spark, labels + noise), **options
    )
    assert baseline.weights.any() and np.allclose(baseline.weights, model.weights)


def test_edge_case_scores_match_per_document_reference(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    labels = [(doc_id, i % 2) for i, (doc_id, _) in enumerate(EDGE_CASE_ROWS)]
    model = QualityClassifier.train(docs, make_labels_df(spark, labels), epochs=1)

    def reference_score(text):
        margin = sum(
            model.weights[bucket] * value
            for bucket, value in reference_features(text).items()
        )
        return 1 / (1 + math.exp(-margin))

    scores = model.score(docs).collect()
    assert scores == [
        (doc_id, pytest.approx(reference_score(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]


def test_score_is_one_half_without_training_labels(spark):
    model = QualityClassifier.train(
        documents(spark, []), make_labels_df(spark, []), epochs=1
    )
    assert model.score(documents(spark, [(1, "a b")])).collect() == [(1, 0.5)]
    assert model.score(documents(spark, [])).count() == 0


def test_held_out_sample_meets_minimum_recall_per_class(spark, sample_source):
    labels = pq.read_table(sample_source / "labels.parquet").to_pydict()
    quality = dict(zip(labels["doc_id"], labels["quality"]))
    held_out = quality_scores(spark, sample_source).filter("held_out").collect()
    for label, min_recall in ((1, 0.98), (0, 0.8)):
        hits = [
            row.predicted == label
            for row in held_out
            if quality.get(row.doc_id) == label
        ]
        assert np.mean(hits) >= min_recall
