"""Anomaly scoring and ranking of process calculations.

Each process is measured on several anomaly signals, all fractions from 0 to 1. The baseline is each
signal's empirical distribution over all processes. A signal contributes its surprisal: the negative
log of the fraction of processes with an equal or higher value. Common issues therefore add little
to the score and rare ones add a lot (based on ECOD; Li et al., 2022).
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratebook import rules
from ratebook.catalog import job
from ratebook.functions.logic import is_not_true, all_not_null
from ratebook.functions.numbers import ratio
from ratebook.functions.tariffs import is_late
from ratebook.models.features import build_upload_features
from ratebook.operators.ranking import with_descending_rank
from ratebook.plans.plausibility import with_previous_line, with_outlier_direction
from ratebook.plans.revisions import revision_order, filter_valid_facts
from ratebook.sources.schemas import LINE_KEYS, PROCESS_KEYS
from ratebook.sources.tables import Source, InputTables, open_tables
from ratebook.storage.scratch import materialize

# Number of histogram bins per signal, which keeps the model size fixed.
SIGNAL_BINS = 100


@job
def suspect_process_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all processes by descending anomaly score for the team lead to review.

    `main_signal` is the largest contributor to `score`. The individual signals are also returned:

    out_of_scale   lines that are outliers relative to the agent's usual amounts
    copied         lines with the same amount as in their previous process
    conflicting    lines with different amounts at their latest registration time
    late           lines last registered after the process date
    excluded       lines filtered out of the report by the general profile
    reworked       facts that were superseded or duplicated
    missing_lines  the shortfall against the agent's average line count
    trial_uploads  uploads that were trials or had no version
    out_of_step    1 if the latest facts are not from the latest upload
    """
    signals = materialize(_compute_signals(open_tables(spark, source)))
    signal_names = signals.drop(*PROCESS_KEYS).columns
    surprisals = _fit_surprisal_scores(signals, signal_names)
    top_signal = F.greatest(
        *(
            F.struct(surprisals[name].alias("surprise"), F.lit(name).alias("name"))
            for name in signal_names
        )
    )
    scored_df = materialize(
        signals.withColumn("score", F.round(sum(surprisals.values()), 6)).withColumn(
            "main_signal", F.when(F.col("score") > 0, top_signal["name"])
        )
    )
    ranked_df = with_descending_rank(scored_df, [], "score", "suspect_rank")
    return ranked_df.select(
        *PROCESS_KEYS, "suspect_rank", "score", "main_signal", *signal_names
    )


def _compute_signals(tables: InputTables) -> DataFrame:
    min_latest_amount = -F.max(
        F.struct("registered_at", (-F.col("amount")).alias("low"))
    )["low"]
    lines = (
        filter_valid_facts(tables["facts"])
        .groupBy(*LINE_KEYS)
        .agg(
            F.count("*").alias("facts"),
            F.max(revision_order()).alias("current"),
            min_latest_amount.alias("lowest"),
        )
        .selectExpr(*LINE_KEYS, "facts", "current.*", "lowest")
    )
    line_checks = {
        "out_of_scale": all_not_null("direction"),
        "copied": F.col("unchanged"),
        "conflicting": F.col("lowest") != F.col("amount"),
        "late": is_late(),
        "excluded": is_not_true(tables.profiles.passes(rules.GENERAL)),
    }
    processes = (
        with_previous_line(with_outlier_direction(lines))
        .groupBy(*PROCESS_KEYS)
        .agg(
            *(
                (F.count_if(condition) / F.count("*")).alias(name)
                for name, condition in line_checks.items()
            ),
            F.count("*").alias("lines"),
            F.sum("facts").alias("facts"),
            F.max("registered_at").alias("facts_at"),
        )
        .join(build_upload_features(tables["uploads"]), list(PROCESS_KEYS), "left")
    )
    avg_line_count = F.avg("lines").over(Window.partitionBy("agent_id"))
    return processes.select(
        *PROCESS_KEYS,
        *line_checks,
        (1 - ratio("lines", "facts")).alias("reworked"),
        F.greatest(1 - ratio("lines", avg_line_count), F.lit(0.0)).alias(
            "missing_lines"
        ),
        F.coalesce(ratio("trial_uploads", "uploads"), F.lit(0.0)).alias(
            "trial_uploads"
        ),
        is_not_true(F.col("facts_at") == F.col("upload_at"))
        .cast("double")
        .alias("out_of_step"),
    )


def _fit_surprisal_scores(
    signals: DataFrame, signal_names: list[str]
) -> dict[str, Column]:
    """Build a histogram per signal and return expressions that map its values to surprisals."""
    unpivoted_df = signals.unpivot([], signal_names, "signal", "share")
    histograms = {name: [0] * (SIGNAL_BINS + 1) for name in signal_names}
    for name, bin_idx, count in (
        unpivoted_df.groupBy("signal", _bin_share("share")).count().collect()
    ):
        histograms[name][bin_idx] = count

    def build_surprisal_lookup(histogram: list[int]) -> Column:
        tail_counts = (sum(histogram[bin_idx:]) for bin_idx in range(SIGNAL_BINS + 1))
        surprisals = (
            math.log((1 + sum(histogram)) / (1 + count)) for count in tail_counts
        )
        return F.expr(
            f"array({', '.join(f'{surprisal}D' for surprisal in surprisals)})"
        )

    return {
        name: F.get(build_surprisal_lookup(histograms[name]), _bin_share(name))
        for name in signal_names
    }


def _bin_share(share_col: str) -> Column:
    """Return a share's bin index, rounding up so even a single bad line falls above bin 0."""
    return F.ceil(F.col(share_col) * SIGNAL_BINS).cast("int")
