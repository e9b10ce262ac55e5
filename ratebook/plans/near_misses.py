"""Checks for data entry errors that cause rows to fail the report's strict date and text matching."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratebook import rules
from ratebook.catalog import job
from ratebook.functions.text import normalize_text
from ratebook.operators.joins import union_all
from ratebook.plans.progress import process_register
from ratebook.sources.schemas import PROCESS_KEYS
from ratebook.sources.tables import Source, open_tables

# String values that the extracts filter on, by table and column.
EXPECTED_TEXTS = {
    "acts": {"act_type": rules.ORDINARY_ACT_TYPE},
    "applied_tariffs": rules.RESIDENTIAL_CLASS,
}


@job
def misdated_documents(
    spark: SparkSession, source: Source, max_days: int = 14
) -> DataFrame:
    """Find unmatched petitions and acts dated within `max_days` of a calculation for their agent.

    A misdated act excludes its agent from the B1 list. `suggested_date` is the nearest date with
    facts, with ties going to the earlier date.
    """
    # Window partitions stay small because the register has one row per agent and date.
    agent_window = Window.partitionBy("agent_id")
    calculation_date = F.when(F.col("fact_rows") > 0, F.col("process_date"))
    adjacent_dates = {
        "earlier": F.max(calculation_date).over(agent_window.orderBy("process_date")),
        "later": F.min(calculation_date).over(
            agent_window.orderBy(F.desc("process_date"))
        ),
    }
    later_is_nearer = F.datediff("later", "process_date") < F.datediff(
        "process_date", "earlier"
    )
    nearest_date = F.when(later_is_nearer, F.col("later")).otherwise(
        F.coalesce("earlier", "later")
    )
    return (
        process_register(spark, source)
        .withColumns(adjacent_dates)
        .filter(
            (F.col("fact_rows") == 0) & (F.col("petition_rows") + F.col("act_rows") > 0)
        )
        .select(
            *PROCESS_KEYS,
            "petition_rows",
            "act_rows",
            nearest_date.alias("suggested_date")
        )
        .withColumn("days_off", F.datediff("process_date", "suggested_date"))
        .filter(F.abs("days_off") <= max_days)
    )


@job
def misspelled_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the spellings that fail a report text filter only because of accents or whitespace."""
    tables = open_tables(spark, source)
    spellings = union_all(
        tables[table].select(
            F.lit(table).alias("table_name"),
            F.inline(
                F.array(
                    *(
                        _spelling_struct(column, text)
                        for column, text in columns.items()
                    )
                )
            ),
        )
        for table, columns in EXPECTED_TEXTS.items()
    )
    return (
        spellings.filter(normalize_text("spelling") != normalize_text("expected"))
        .filter(_normalize_text("spelling") == _normalize_text("expected"))
        .groupBy(*spellings.columns)
        .agg(F.count("*").alias("row_count"))
    )


def _spelling_struct(column: str, expected: str) -> Column:
    return F.struct(
        F.lit(column).alias("column_name"),
        F.lit(expected).alias("expected"),
        F.col(column).alias("spelling"),
    )


def _normalize_text(column: str) -> Column:
    """Remove all whitespace and apply a case- and accent-insensitive collation."""
    return F.collate(F.regexp_replace(column, r"[\s\p{Z}]", ""), "UNICODE_CI_AI")
