import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ratebook.llm import quality_rules
from ratebook.llm.definitions import load_sql_definition
from ratebook.llm.quality_rules import METRIC_COLUMNS, QualityRules, Rule, binomial_cdf
from ratebook.llm.queries import quality_verdicts
from tests.compare import to_multiset
from tests.llm.texts import EDGE_CASE_ROWS, documents, connect_duckdb, prose, words_of
from tests.plan_text import get_formatted_plan

SINGLE_SIGNAL_RULES = (Rule("signal", "signal", 1.0),)


def reference_metrics(text) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    duplicates = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines),
        duplicates,
        len(repeated),
        failed,
    )


def make_english_docs(spark, rows):
    return documents(spark, rows).withColumn("lang", F.lit("en"))


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, quality int")


def run_calibration(spark, rows, **settings) -> dict:
    """Calibrate on `(stratum, signal, quality)` rows and return the results by stratum."""
    df = spark.createDataFrame(
        [(doc_id, *row, False) for doc_id, row in enumerate(rows)],
        "doc_id bigint, stratum string, signal double, quality int, base_failed boolean",
    )
    calibration = QualityRules(rules=SINGLE_SIGNAL_RULES, **settings).calibrate(
        df.drop("quality"), df
    )
    return {row.stratum: row for row in calibration.collect()}


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "A", "b", "é#", " ", " ", " ", "\n", "\r", "<|>"]
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(fragments, k=2 * n))) for n in range(150)
    ]
    distinct = [f"w{n}" for n in range(50)]
    boundary_cases = (
        distinct,
        distinct[1:],
        distinct[25:] + ["a"] * 25,
        distinct[26:] + ["a"] * 26,
    )
    rows += [(200 + n, " ".join(words)) for n, words in enumerate(boundary_cases)]
    metrics = QualityRules().measure(make_english_docs(spark, rows))
    expected = Counter((doc_id, *reference_metrics(text)) for doc_id, text in rows)
    assert to_multiset(metrics, "doc_id", *METRIC_COLUMNS, "base_failed") == expected
    assert not re.search("Python|Pandas|InArrow", get_formatted_plan(metrics))


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "_POSITION_BITS", 62)
    text = f"a b c {prose(1)} a b c"
    metrics = QualityRules().measure(make_english_docs(spark, [(1, text)]))
    assert metrics.first().n_repeat_words == reference_metrics(text)[5] == 6


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (0, 88), (3, 200), (200, 200), (900, 20_000)]
    df = spark.createDataFrame(cases, "successes bigint, trials bigint")
    actual = df.select(
        binomial_cdf(F.col("successes"), F.col("trials"), 0.05)
    ).collect()
    expected = [
        Fraction(sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n)
        for k, n in cases
    ]
    assert [value for (value,) in actual] == pytest.approx(
        list(map(float, expected)), rel=1e-9
    )


def test_required_labels_per_stratum_increase_with_stratum_count(spark):
    # 0.95 ** n falls below 0.05 at n = 59, and below 0.05 / 2 at n = 72.
    assert run_calibration(spark, [("en", 0.1, 1)] * 58) == {}
    assert run_calibration(spark, [("en", 0.1, 1)] * 59).keys() == {"en"}
    assert run_calibration(
        spark, [("en", 0.1, 1)] * 71 + [(None, 0.1, 1)] * 72
    ).keys() == {None}


def test_false_rejection_bound_holds_when_bad_documents_lower_cutoff(spark):
    rng, rows = random.Random(2), []
    for stratum in range(40):
        rows += [(str(stratum), rng.expovariate(1), 1) for _ in range(150)]
        rows += [(str(stratum), rng.uniform(0, 5), 0) for _ in range(450)]
    calibration = run_calibration(
        spark, rows, max_false_rejection=0.2, error_probability=0.1
    )
    true_risks = [math.exp(-row.cutoffs["signal"]) for row in calibration.values()]
    assert len(true_risks) == 40 and 0.1 < max(true_risks) <= 0.2
    assert all(
        row.p_value <= row.test_level == 0.1 / 40 for row in calibration.values()
    )


def test_cutoffs_are_calibrated_per_stratum(spark):
    def make_symbol_text(seed, interval):
        return " ".join(
            w + "#" * (i % interval == 0) for i, w in enumerate(prose(seed).split())
        )

    # Symbols indicate low quality in the null stratum but are normal in the "code" stratum.
    rows = [(n, prose(n)) for n in range(80)] + [
        (n, make_symbol_text(n, 2)) for n in range(80, 200)
    ]
    docs = documents(spark, rows).withColumn(
        "lang", F.when(F.col("doc_id") >= 100, "code")
    )
    labels = [(n, int(not 80 <= n < 100)) for n in range(200) if n % 20 != 19]
    verdicts = QualityRules().judge(
        docs, make_labels_df(spark, labels + [(None, 1), (19, None), (0, 0)])
    )
    rejected = {
        row.doc_id: row.failed_rules for row in verdicts.collect() if not row.kept
    }
    assert rejected == {doc_id: ["symbols"] for doc_id in range(80, 100)}


def test_cutoffs_and_verdicts_match_brute_force(spark):
    rng = random.Random(3)
    limits = (0.1, 10.0, 1 / 3, 0.3, 0.3)
    quality = {n: int(n % 5 > 0) for n in range(330)}
    langs = {n: "few" if n % 11 == 0 else "ab"[n % 2] for n in range(400)}

    def make_noisy_text(n):
        symbol_rate = rng.expovariate(12 if quality.get(n, n % 5) else 4)
        words = prose(n, 45 + n % 40).split()
        return " ".join(word + "#" * (rng.random() < symbol_rate) for word in words)

    def is_rejected(n, step):
        words, chars, symbols, lines, duplicates, repeats, _ = metrics[n]
        signals = (
            symbols / words,
            chars / words,
            words / chars,
            duplicates / lines,
            repeats / words,
        )
        return any(
            signal > limit * 2 ** (step / 8) for signal, limit in zip(signals, limits)
        )

    def select_step(lang):
        labelled = [n for n in quality if langs[n] == lang and not metrics[n][-1]]
        positives = [n for n in labelled if quality[n]]
        error_counts = {}
        for step in range(64, -17, -1):
            rejections, trials = sum(is_rejected(n, step) for n in positives), len(
                positives
            )
            p_value = sum(
                math.comb(trials, k) * 0.2**k * 0.8 ** (trials - k)
                for k in range(rejections + 1)
            )
            if p_value > 0.005 / 3:
                break
            error_counts[step] = sum(
                is_rejected(n, step) == quality[n] for n in labelled
            )
        best = sorted(
            step
            for step in error_counts
            if error_counts[step] == min(error_counts.values())
        )
        return best[(len(best) - 1) // 2] if best else None

    rows = [(n, make_noisy_text(n), lang) for n, lang in langs.items()]
    metrics = {n: reference_metrics(text) for n, text, _ in rows}
    steps = {
        lang: step
        for lang in ("a", "b", "few")
        if (step := select_step(lang)) is not None
    }
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    rules = QualityRules("lang", 0.2, 0.005)
    labels = make_labels_df(spark, quality.items())
    cutoffs = rules.calibrate(rules.measure(docs), labels).select(
        "stratum", "cutoffs.symbols"
    )
    assert steps.keys() == {"a", "b"}
    expected = {lang: 0.1 * 2 ** (step / 8) for lang, step in steps.items()}
    assert dict(cutoffs.collect()) == pytest.approx(expected)
    assert dict(rules.judge(docs, labels).select("doc_id", "kept").collect()) == {
        n: not (metrics[n][-1] or lang in steps and is_rejected(n, steps[lang]))
        for n, lang in langs.items()
    }


def test_only_base_rules_filter_edge_case_rows_without_labels(spark):
    docs = make_english_docs(spark, EDGE_CASE_ROWS + [(908, "short under a shared id")])
    filtered = QualityRules().filter(docs, make_labels_df(spark, []))
    assert filtered.columns == docs.columns
    assert to_multiset(filtered, "doc_id", "text") == Counter(
        r for r in EDGE_CASE_ROWS if not reference_metrics(r[1])[-1]
    )


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert (
        QualityRules()
        .judge(make_english_docs(spark, []), make_labels_df(spark, [(1, 1)]))
        .count()
        == 0
    )
    with pytest.raises(ValueError):
        QualityRules(max_false_rejection=0)


def test_sample_matches_sql_and_retains_high_quality_documents(spark, sample_source):
    verdicts = quality_verdicts(spark, sample_source)
    expected = connect_duckdb(sample_source).sql(load_sql_definition("text_measures"))
    assert to_multiset(verdicts, *expected.columns) == Counter(expected.fetchall())
    labelled = verdicts.join(
        spark.read.parquet(f"{sample_source}/labels.parquet"), "doc_id"
    )
    outcomes = to_multiset(labelled.where("NOT base_failed"), "quality", "kept")
    assert (
        outcomes[1, False] <= 0.01 * outcomes[1, True]
        and outcomes[0, False] > outcomes[0, True]
    )
