"""Rule-based quality filtering with a statistical bound on the false rejection rate.

Two fixed base rules reject very short or highly repetitive texts. Each remaining rule compares a
signal with a cutoff, and the cutoffs are calibrated per stratum using Learn then Test
(Angelopoulos et al., 2021). Each candidate has the null hypothesis "these cutoffs reject more than
the allowed fraction of good documents", which is evaluated on labelled documents with an exact
binomial test. Rejecting it is equivalent to the Clopper-Pearson upper bound being within that
fraction.

Two multiple-testing corrections keep the family-wise error rate within `error_probability`:
Bonferroni correction across strata, and fixed-sequence testing within each stratum, from the most
lenient candidate to the strictest.

The implementation uses only Spark built-in functions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.llm.corpus import doc_id, document_key, sanitize_text
from ratebook.llm.expressions import index_range, let
from ratebook.operators.joins import salted_join
from ratebook.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# The candidate at step n scales every rule's `usual_limit` by 2 ** (n / STEPS_PER_DOUBLING).
STEPS_PER_DOUBLING = 8
STRICTEST_STEP, MOST_LENIENT_STEP = -16, 64

_POSITION_BITS = 32
_TERMS_PER_BLOCK = 512


@dataclass(frozen=True)
class Rule:
    """Rejects a text whose `signal`, a SQL expression over `METRIC_COLUMNS`, exceeds a cutoff.

    `usual_limit` is the baseline cutoff, which sets the rule's scale relative to the other rules.
    It must not be fitted to the calibration labels, so that they remain a holdout set.
    """

    name: str
    signal: str
    usual_limit: float


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.1),
    Rule("long_words", "try_divide(word_chars, n_words)", 10.0),
    Rule("short_words", "try_divide(n_words, word_chars)", 1 / 3),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.3),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.3),
)


@dataclass(frozen=True)
class QualityRules:
    """Calibrates and applies quality rules per stratum.

    With probability 1 - `error_probability`, the calibrated rules reject at most
    `max_false_rejection` of the good documents that pass the base rules, in all strata at once.

    Strata are the values of the `stratum` column, including null. A stratum with too few good
    labels to certify any candidate uses only the base rules. Labels have columns `doc_id` and
    `quality` (1 for good, 0 for bad). Null ids and labels are ignored, and a document with
    conflicting labels is treated as good.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    error_probability: float = 0.05
    rules: Sequence[Rule] = RULES

    def __post_init__(self):
        if not (0 < self.max_false_rejection < 1 and 0 < self.error_probability < 0.5):
            raise ValueError(
                "max_false_rejection must be in (0, 1), error_probability in (0, 0.5)"
            )

    def judge(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return `doc_id`, `stratum`, metrics, `base_failed`, `failed_rules` and `kept` per row.

        A null or empty text has no words and fails the base rules. A signal equal to its cutoff
        passes. Duplicate rows are all returned but count once during calibration. Metrics cover the
        full text regardless of length, and empty input returns an empty result.
        """
        return self._verdicts(self.measure(docs), labels).drop("document")

    def filter(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the rows of `docs` that `judge` marks as `kept`, with all their columns.

        Rows that pass the base rules are materialized with their metrics. Calibration reads only
        the metrics and its small cutoff table is joined back, so the texts need no shuffle.
        """
        metrics_df = self.measure(docs, F.struct("*").alias("row")).filter(
            ~F.col("base_failed")
        )
        return self._verdicts(metrics_df, labels).filter("kept").select("row.*")

    def measure(self, docs: DataFrame, *extra_cols: Column) -> DataFrame:
        """Compute the quality metrics for each row.

        Returns `document`, `doc_id`, `stratum`, `extra_cols`, `METRIC_COLUMNS` and `base_failed`.
        """
        metrics = F.inline(F.array(let(sanitize_text(), _compute_metrics)))
        metrics_df = docs.select(
            document_key(), doc_id(), self._stratum(), *extra_cols, metrics
        )
        is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
            "n_words"
        )
        return metrics_df.withColumn(
            "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
        )

    def calibrate(self, metrics_df: DataFrame, labels: DataFrame) -> DataFrame:
        """Return `cutoffs`, keyed by rule name, for each `stratum` with a certified candidate.

        Selects the certified candidate that misclassifies the fewest labelled documents, breaking
        ties by taking the middle one. The result also includes the supporting statistics: `n_good`,
        `good_rejected`, `bad_rejected`, `p_value` and the corrected `test_level`.
        """
        counts = materialize(self._candidate_tallies(metrics_df, labels))
        n_strata = counts.filter(F.col("step") == STRICTEST_STEP).count()
        test_level = self.error_probability / max(n_strata, 1)
        rejected = F.col("good_rejected")
        trials = F.col("n_good")
        risk = self.max_false_rejection
        # At or above the mean, the binomial CDF is at least 0.5, so the test cannot be significant.
        p_value = F.when(rejected < trials * risk, binomial_cdf(rejected, trials, risk))
        stratum_window = Window.partitionBy("stratum")
        certified = (
            counts.withColumn("p_value", F.coalesce(p_value, F.lit(1.0)))
            .withColumn(
                "worst", F.max("p_value").over(stratum_window.orderBy(F.desc("step")))
            )
            .filter(F.col("worst") <= test_level)
        )
        best = certified.withColumn(
            "place",
            F.rank().over(stratum_window.orderBy(rejected - F.col("bad_rejected"))),
        ).filter(F.col("place") == 1)
        median_row = F.ceil(F.count("*").over(stratum_window) / 2)
        cutoffs = [
            (F.lit(rule.name), _cutoff(rule, F.col("step"))) for rule in self.rules
        ]
        return (
            best.withColumn(
                "chosen",
                F.row_number().over(stratum_window.orderBy("step")) == median_row,
            )
            .filter("chosen")
            .select(
                "stratum",
                F.create_map(*(part for entry in cutoffs for part in entry)).alias(
                    "cutoffs"
                ),
                "n_good",
                "good_rejected",
                "bad_rejected",
                "p_value",
                F.lit(test_level).alias("test_level"),
            )
        )

    def apply(self, metrics_df: DataFrame, calibration: DataFrame) -> DataFrame:
        """Add `failed_rules` and `kept` to `metrics_df`, which may come from a different corpus."""
        # Wrap the key in a struct for a null-safe join: structs containing null compare equal.
        join_key = F.struct("stratum").alias("stratum_key")
        cutoffs = calibration.select(join_key, "cutoffs")
        joined = salted_join(
            metrics_df.select("*", join_key), cutoffs, ["stratum_key"], "left"
        )
        rule_failures = (
            F.when(F.expr(rule.signal) > F.col("cutoffs")[rule.name], rule.name)
            for rule in self.rules
        )
        return (
            joined.withColumn("failed_rules", F.array_compact(F.array(*rule_failures)))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
            .drop("stratum_key", "cutoffs")
        )

    def _stratum(self) -> Column:
        return F.col(self.stratum).alias("stratum")

    def _verdicts(self, metrics_df: DataFrame, labels: DataFrame) -> DataFrame:
        metrics_df = materialize(metrics_df)
        return self.apply(metrics_df, materialize(self.calibrate(metrics_df, labels)))

    def _candidate_tallies(self, metrics_df: DataFrame, labels: DataFrame) -> DataFrame:
        """Count the good and bad documents that each candidate `step` rejects in each stratum."""
        doc_labels = (
            labels.filter(F.col("quality").isin(0, 1))
            .groupBy(doc_id())
            .agg((F.max("quality") == 1).alias("good"))
        )
        steps = F.sequence(F.lit(STRICTEST_STEP), F.lit(MOST_LENIENT_STEP))

        def is_rejected_at(step: Column) -> Column:
            conditions = (
                F.expr(rule.signal) > _cutoff(rule, step) for rule in self.rules
            )
            return F.array_contains(F.array(*conditions), True)

        # Candidates are nested, so a document's first passing step determines all its outcomes.
        first_passing_step = STRICTEST_STEP + F.size(F.filter(steps, is_rejected_at))
        histogram = (
            metrics_df.filter(~F.col("base_failed"))
            .join(doc_labels, "doc_id")
            .groupBy("doc_id", "stratum", "good")
            .agg(F.max(first_passing_step).alias("passes_from"))
            .groupBy("stratum", "passes_from")
            .agg(
                F.count_if("good").alias("good"),
                F.count_if(~F.col("good")).alias("bad"),
            )
        )
        is_rejected = (F.col("passes_from") > F.col("step")).cast("int")
        return (
            histogram.withColumn("step", F.explode(steps))
            .groupBy("stratum", "step")
            .agg(
                F.sum("good").alias("n_good"),
                F.sum(F.col("good") * is_rejected).alias("good_rejected"),
                F.sum(F.col("bad") * is_rejected).alias("bad_rejected"),
            )
        )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial CDF at `successes`, summing in log space to avoid underflow."""
    odds = probability / (1 - probability)

    def add_term(acc: Column, count: Column) -> Column:
        term = acc["term"] + F.log((trials - count) / (count + 1) * odds)
        total = F.greatest(term, acc["total"]) + F.log1p(
            F.exp(-F.abs(term - acc["total"]))
        )
        return F.struct(term.alias("term"), total.alias("total"))

    def add_block(acc: Column, block: Column) -> Column:
        first = block * _TERMS_PER_BLOCK
        last = F.least(first + _TERMS_PER_BLOCK, successes) - 1
        return F.aggregate(F.sequence(first, last), acc, add_term)

    log_prob_zero = trials * F.log1p(F.lit(-probability))
    initial = F.struct(log_prob_zero.alias("term"), log_prob_zero.alias("total"))
    blocks = index_range(F.ceil(successes / _TERMS_PER_BLOCK))
    return F.exp(F.aggregate(blocks, initial, add_block)["total"])


def _cutoff(rule: Rule, step: Column) -> Column:
    return rule.usual_limit * F.pow(2.0, step / STEPS_PER_DOUBLING)


def _compute_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            F.size(lines),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated_words(words),
        )
        return F.struct(
            *(
                value.cast("bigint").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            )
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        all_words,
        lambda words: let(nonblank_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by any n-gram of `REPEAT_WINDOW` words that occurs more than once.

    Sorting integers is much cheaper than sorting strings, so n-grams are first sorted as integers
    with a hash in the high bits and the position in the low bits. Only n-grams that share a hash
    are then compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def pack_entry(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), _POSITION_BITS).bitwiseOR(
            start
        )

    def unpack_entry(entry: Column) -> Column:
        start = entry.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: F.get(starts, i + 1) - start)
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(REPEAT_WINDOW))
        )

    hashed = F.transform(index_range(F.size(words) - REPEAT_WINDOW + 1), pack_entry)
    candidates = _keep_duplicate_entries(
        hashed, lambda entry: F.shiftright(entry, _POSITION_BITS)
    )
    duplicates = _keep_duplicate_entries(
        F.transform(candidates, unpack_entry), lambda entry: entry["words"]
    )
    return let(F.sort_array(duplicates["start"]), count_covered_words)


def _keep_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries with a duplicate `key`, which must be a prefix of their sort key."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i - 1)))
            | (key(entry) == key(F.get(sorted_entries, i + 1))),
        )

    return let(F.sort_array(entries), keep_adjacent_duplicates)
