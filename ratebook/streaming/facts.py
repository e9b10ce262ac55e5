"""Streaming jobs over the facts table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook import rules
from ratebook.catalog import job
from ratebook.functions.logic import all_not_null
from ratebook.functions.numbers import AMOUNT_TYPE, TOTAL_TYPE
from ratebook.functions.tariffs import is_ordinary_act
from ratebook.loading.current_facts import CURRENT_FACTS, merge_batch_lines
from ratebook.operators.joins import skew_join, union_all
from ratebook.plans.acts import label_acts
from ratebook.plans.revisions import current_amounts
from ratebook.sources.schemas import PROCESS_KEYS, PROCESS_COLUMNS, TableSchema
from ratebook.sources.tables import Source, open_tables
from ratebook.storage.scratch import materialize, new_scratch_path
from ratebook.storage.store import Change, TableStore
from ratebook.streaming.runner import run_stream

FINANCIAL_TOTALS = TableSchema(
    "financial_totals",
    {
        **PROCESS_COLUMNS,
        "line_count": "bigint",
        "net_total": TOTAL_TYPE,
        "updated_at": "timestamp_ntz",
        "store_version": "int",
    },
)
B1_PUBLICATIONS = TableSchema(
    "b1_publications",
    {**PROCESS_COLUMNS, "amount": AMOUNT_TYPE, "resolution": "string"},
)
# Join state: the distinct B1 amounts and ordinary acts seen so far. Only acts have a resolution.
B1_ARRIVALS = TableSchema("b1_arrivals", B1_PUBLICATIONS.columns)


@job
def stream_financial_totals(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each process's financial total as line revisions arrive.

    A revision replaces its line's amount, so the current lines are stored alongside the totals.
    """
    tables = open_tables(spark, source)
    location = target or new_scratch_path(spark, "totals")
    reducers = {
        CURRENT_FACTS.name: current_amounts,
        FINANCIAL_TOTALS.name: _get_latest_totals,
    }
    store = TableStore(
        spark,
        location,
        [CURRENT_FACTS, FINANCIAL_TOTALS],
        "process_date",
        folds=reducers,
    )

    def build_changes(batch_df: DataFrame) -> Change:
        lines = merge_batch_lines(store, batch_df)
        totals = lines.groupBy(*PROCESS_KEYS).agg(
            F.count("*").alias("line_count"),
            F.sum("amount").alias("net_total"),
            F.max("registered_at").alias("updated_at"),
            F.lit(store.version).alias("store_version"),
        )
        changed_lines = lines.filter("changed").drop("changed")
        return Change(
            append={CURRENT_FACTS.name: changed_lines, FINANCIAL_TOTALS.name: totals}
        )

    facts = tables.stream("facts", files_per_batch).filter(
        tables.profiles.passes(rules.FINANCIAL)
    )
    revisions = facts.selectExpr(*CURRENT_FACTS.columns)
    run_stream("stream_financial_totals", revisions, store, build_changes, interval)
    return store.read(FINANCIAL_TOTALS.name).drop("store_version")


@job
def stream_b1_publications(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Emit each B1 amount once both the fact and an ordinary act for its process have arrived.

    They may arrive in either order, with any delay. Each output row is written once and never
    updated.
    """
    tables = open_tables(spark, source)
    location = target or new_scratch_path(spark, "publications")
    store = TableStore(spark, location, [B1_ARRIVALS, B1_PUBLICATIONS], "process_date")

    def build_changes(batch_df: DataFrame) -> Change:
        seen_rows = store.read_around(B1_ARRIVALS.name, batch_df)
        new_rows = materialize(batch_df.distinct().subtract(seen_rows))
        publications = _join_amounts_with_acts(
            new_rows, seen_rows.union(new_rows)
        ).union(_join_amounts_with_acts(seen_rows, new_rows))
        return Change(
            append={B1_ARRIVALS.name: new_rows, B1_PUBLICATIONS.name: publications}
        )

    facts = tables.stream("facts", files_per_batch).filter(
        tables.profiles.passes(rules.B1)
    )
    acts = label_acts(tables.stream("acts", files_per_batch).filter(is_ordinary_act()))
    events = union_all([facts.filter(all_not_null(*PROCESS_KEYS)), acts]).select(
        *B1_ARRIVALS.columns
    )
    run_stream("stream_b1_publications", events, store, build_changes, interval)
    return store.read(B1_PUBLICATIONS.name)


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    versioned_totals = F.struct(
        "store_version", "line_count", "net_total", "updated_at"
    )
    return (
        totals.groupBy(*PROCESS_KEYS)
        .agg(F.max(versioned_totals).alias("newest"))
        .select(*PROCESS_KEYS, "newest.*")
    )


def _join_amounts_with_acts(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join the amount rows of `left_df` to the act rows of `right_df` on the process keys."""
    amounts = left_df.filter(F.isnull("resolution")).drop("resolution")
    return skew_join(
        amounts,
        right_df.filter(all_not_null("resolution")).drop("amount"),
        PROCESS_KEYS,
    )
