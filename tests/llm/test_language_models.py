import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from ratebook.llm import frequencies
from ratebook.llm.definitions import load_sql_definition
from ratebook.llm.ppm import PpmModel
from ratebook.llm.queries import language_model_scores
from ratebook.llm.unigram import UnigramModel
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    connect_duckdb,
    prose,
    words_of,
)

END = 255
TRAINING_ROWS = (
    [(n, prose(n, 30)) for n in range(8)] + [(8, None)] + [(9, "École ÉCOLE")] * 2
)
SCORING_ROWS = TRAINING_ROWS[:3] + [
    (20, prose(20, 30)),
    (21, "Qq 7 \U0001f4a1 THE the"),
    (22, ""),
    (23, None),
]


class ReferencePpm:
    """Reference PPM model that backs off from the longest context with symbol exclusion."""

    def __init__(self, texts, order, method):
        self.order = order
        self.method = method
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.steps(text):
                for depth in range(order + 1):
                    self.followers[context[order - depth :]][symbol] += 1

    def steps(self, text):
        data = bytes([END] * self.order) + ascii_lower(text).encode() + bytes([END])
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def probability(self, context, symbol):
        excluded, probability = set(), 1.0
        for start in range(self.order + 1):
            counts = self.followers.get(context[start:])
            if not counts:
                continue
            discount = 0.5 if self.method == "D" else 0
            escape = {"A": 1, "C": len(counts), "D": len(counts) / 2}[self.method]
            weights = {s: n - discount for s, n in counts.items() if s not in excluded}
            total = sum(weights.values()) + escape
            if symbol in weights:
                return probability * weights[symbol] / total
            probability *= escape / total
            excluded |= counts.keys()
        return probability / (256 - len(excluded))

    def score(self, text):
        ngram_counts = Counter(self.steps(text))
        return sum(
            n * math.log10(self.probability(*ngram))
            for ngram, n in ngram_counts.items()
        )


def sort_by_doc_id(rows):
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1:]))


def assert_scores(scored_df, expected, *columns):
    actual = sort_by_doc_id(
        map(tuple, scored_df.select("doc_id", *columns, "log10_probability").collect())
    )
    assert actual == [
        (*row, pytest.approx(score, rel=1e-9))
        for *row, score in sort_by_doc_id(expected)
    ]


def test_reference_ppm_probabilities_sum_to_one():
    model = ReferencePpm([text for _, text in TRAINING_ROWS], 3, "D")
    for context in (b"the", b"zzz", b"a k"):
        assert sum(
            model.probability(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "method", "broadcast_grams"),
    [(4, "D", 10**6), (2, "C", 40), (6, "A", 0), (0, "D", 5)],
)
def test_ppm_scores_match_reference(spark, order, method, broadcast_grams):
    reference = ReferencePpm([text for _, text in TRAINING_ROWS], order, method)
    model = PpmModel.train(documents(spark, TRAINING_ROWS), order, method)
    scored_df = model.score(documents(spark, SCORING_ROWS), broadcast_grams)
    assert_scores(
        scored_df, [(doc_id, reference.score(text)) for doc_id, text in SCORING_ROWS]
    )


def test_ppm_scores_all_edge_case_rows(spark):
    reference = ReferencePpm(
        [text for _, text in EDGE_CASE_ROWS[:4] + TRAINING_ROWS], 4, "D"
    )
    model = PpmModel.train(documents(spark, EDGE_CASE_ROWS[:4] + TRAINING_ROWS))
    expected = [
        (i, len((text or "").encode()) + 1, reference.score(text))
        for i, text in EDGE_CASE_ROWS
    ]
    assert_scores(model.score(documents(spark, EDGE_CASE_ROWS)), expected, "n_symbols")


def test_untrained_ppm_uses_eight_bits_per_byte(spark):
    model = PpmModel.train(documents(spark, []))
    assert model.score(
        documents(spark, [(1, "né")])
    ).first().code_bits == pytest.approx(32)
    assert model.score(documents(spark, [])).count() == 0


def test_reloaded_trie_scores_unseen_prose_as_more_likely_than_shuffled_text(
    spark, target
):
    text = prose(1000)
    shuffled = "".join(random.Random(1).sample(text, len(text)))
    PpmModel.train(
        documents(spark, [(n, prose(n)) for n in range(60)])
    ).trie.write.parquet(target)
    scored_df = PpmModel(spark.read.parquet(target), 4).score(
        documents(spark, [(0, text), (1, shuffled)])
    )
    bits = dict(scored_df.select("doc_id", "bits_per_symbol").collect())
    assert bits[0] < 2.6 and bits[1] > 2 * bits[0]


@pytest.mark.parametrize("broadcast_words", [0, 12, 10**6])
def test_unigram_scores_match_reference(spark, monkeypatch, broadcast_words):
    monkeypatch.setattr(frequencies, "PENDING_COUNTS", 10)

    def tokenize(text):
        return [*words_of(ascii_lower(text)), None]

    counts = Counter(token for _, text in TRAINING_ROWS for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            sum(math.log10((counts[token] + 1) / total) for token in tokenize(text)),
        )
        for doc_id, text in SCORING_ROWS + EDGE_CASE_ROWS
    ]
    model = UnigramModel.train(documents(spark, TRAINING_ROWS))
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    scored_df = model.score(
        documents(spark, SCORING_ROWS + EDGE_CASE_ROWS), broadcast_words
    )
    assert_scores(scored_df, expected, "n_tokens", "n_known")


def test_untrained_unigram_model_treats_all_tokens_as_unknown(spark):
    scored_df = UnigramModel.train(documents(spark, [])).score(
        documents(spark, [(1, "a b")])
    )
    assert_scores(scored_df, [(1, 3, 0, 0.0)], "n_tokens", "n_known")


@pytest.mark.parametrize("rows", [TRAINING_ROWS + EDGE_CASE_ROWS, []])
def test_report_has_both_scores_for_all_edge_case_rows(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    training_texts = [
        text for i, text in rows if i is None or zlib.crc32(str(i).encode()) % 7 != 2
    ]
    reference = ReferencePpm(training_texts, 4, "D")
    expected = [(i, len(words_of(text)) + 1, reference.score(text)) for i, text in rows]
    report_df = language_model_scores(spark, tmp_path).withColumnRenamed(
        "score", "log10_probability"
    )
    assert_scores(report_df, expected, "n_tokens")


def test_sample_scores_match_sql_and_training_excludes_held_out_documents(
    spark, sample_source
):
    table = pq.read_table(sample_source / "documents.parquet")
    training_mask = [
        zlib.crc32(str(doc_id).encode()) % 7 != 2
        for doc_id in table["doc_id"].to_pylist()
    ]
    connection = connect_duckdb(sample_source)
    connection.register("training", table.filter(training_mask))
    expected = sorted(
        connection.sql(load_sql_definition("word_frequency_scores")).fetchall()
    )

    rows = sorted(language_model_scores(spark, sample_source).collect())
    actual = [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows]
    assert actual == [pytest.approx(row, rel=1e-9) for row in expected]
    assert sum(not row.held_out for row in rows) == sum(training_mask)
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert all(-math.inf < row.score < 0 for row in rows)
