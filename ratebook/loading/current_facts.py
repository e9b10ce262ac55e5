"""Table of each line's current amount, updated incrementally from batches of facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.catalog import job
from ratebook.functions.numbers import AMOUNT_TYPE
from ratebook.operators.joins import skew_join
from ratebook.plans.revisions import current_amounts, filter_valid_facts
from ratebook.sources.schemas import (
    CODE_COLUMNS,
    LINE_KEYS,
    PROCESS_KEYS,
    PROCESS_COLUMNS,
    TableSchema,
)
from ratebook.sources.tables import Source, open_tables
from ratebook.storage.scratch import materialize
from ratebook.storage.store import Change, TableStore

CURRENT_FACTS = TableSchema(
    "current_facts",
    {
        **PROCESS_COLUMNS,
        **CODE_COLUMNS,
        "amount": AMOUNT_TYPE,
        "registered_at": "timestamp_ntz",
    },
)


def current_facts_store(spark: SparkSession, target: str) -> TableStore:
    """Return the table store maintained by `upsert_current_facts`."""
    merge_functions = {CURRENT_FACTS.name: current_amounts}
    return TableStore(
        spark,
        target,
        [CURRENT_FACTS],
        "process_date",
        ["agent_id"],
        folds=merge_functions,
    )


def merge_batch_lines(store: TableStore, facts: DataFrame) -> DataFrame:
    """Merge a batch with the stored lines of its processes, adding a `changed` flag per line."""
    batch = filter_valid_facts(facts).selectExpr(*CURRENT_FACTS.columns)
    if not store.version:
        return current_amounts(batch).withColumn("changed", F.lit(True))
    affected_processes = materialize(batch.select(*PROCESS_KEYS).distinct())
    stored_lines = skew_join(
        store.read_around(CURRENT_FACTS.name, affected_processes),
        affected_processes,
        PROCESS_KEYS,
        "left_semi",
    )
    # Prefer the stored revision on ties, so replaying a batch is a no-op.
    return (
        batch.withColumn("is_stored", F.lit(False))
        .unionByName(stored_lines.withColumn("is_stored", F.lit(True)))
        .groupBy(*LINE_KEYS)
        .agg(F.max(F.struct("registered_at", "amount", "is_stored")).alias("top"))
        .selectExpr(
            *LINE_KEYS,
            "top.amount",
            "top.registered_at",
            "NOT top.is_stored AS changed"
        )
    )


@job
def upsert_current_facts(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Upsert a batch of new, revised or replayed facts into the stored current amounts.

    New lines are inserted, and existing lines are updated only by a newer revision. The job is
    therefore idempotent, and batches may arrive out of order. Only changed lines are written.
    Returns the stored table.
    """
    store = current_facts_store(spark, target)
    merged_lines = merge_batch_lines(store, open_tables(spark, source)["facts"])
    store.commit(
        Change(
            append={CURRENT_FACTS.name: merged_lines.filter("changed").drop("changed")}
        )
    )
    return store.read(CURRENT_FACTS.name)
