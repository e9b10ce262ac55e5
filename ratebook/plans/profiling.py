"""Data profiling for a source database that declares no constraints and has no agent table."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratebook.catalog import job
from ratebook.functions.logic import all_not_null
from ratebook.functions.numbers import sum_or_zero
from ratebook.functions.text import normalize_text
from ratebook.operators.joins import union_all
from ratebook.operators.sketches import (
    decimal_quantiles,
    estimate_distinct_count,
    build_distinct_sketches,
)
from ratebook.sources.schemas import CODE_KEYS, PROCESS_KEYS, SERIES_KEYS, SOURCE_TABLES
from ratebook.sources.tables import Source, InputTables, open_tables

PLAUSIBILITY_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# Every source column as (table, column, type). Shuffles identify a column by its index in this list.
_COLUMNS = [
    (table.name, *column)
    for table in SOURCE_TABLES.values()
    for column in table.columns.items()
]


@job
def source_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows, nulls and exact distinct values of every column of the six source tables."""
    tables = open_tables(spark, source).checked(SOURCE_TABLES)
    # Seed one row per declared column so that columns of empty tables still appear in the profile.
    seed_rows = spark.range(len(_COLUMNS), numPartitions=1).selectExpr(
        "int(id) AS place"
    )
    data_types = dict.fromkeys(data_type for _, _, data_type in _COLUMNS)
    table_names, column_names, _ = map(list, zip(*_COLUMNS))
    return (
        union_all(
            [seed_rows, *(_value_counts(tables, data_type) for data_type in data_types)]
        )
        .groupBy("place")
        .agg(
            F.get(F.lit(table_names), "place").alias("table_name"),
            F.get(F.lit(column_names), "place").alias("column_name"),
            sum_or_zero("copies").alias("row_count"),
            sum_or_zero(F.when(~F.col("has_value"), F.col("copies"))).alias(
                "null_count"
            ),
            F.count_if("has_value").alias("distinct_count"),
        )
        .drop("place")
    )


@job
def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate amount quantiles by year, nature and unit, for use as a plausibility range."""
    facts = (
        open_tables(spark, source)["facts"]
        .filter(all_not_null("process_date", "nature", "unit", "amount"))
        .select(F.year("process_date").alias("year"), "nature", "unit", "amount")
    )
    return decimal_quantiles(
        facts, ["year", "nature", "unit"], "amount", PLAUSIBILITY_QUANTILES
    )


@job
def approx_distinct_series(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct counts of agents, code combinations and series, per year and overall.

    A series is one agent's amounts for one code combination. The overall row comes from merging
    the yearly sketches, so the facts are scanned once.
    """
    keys_by_metric = {
        "approx_agents": ["agent_id"],
        "approx_combinations": CODE_KEYS,
        "approx_series": SERIES_KEYS,
    }
    facts = open_tables(spark, source)["facts"].filter(all_not_null(*PROCESS_KEYS))
    sketches = build_distinct_sketches(
        facts.withColumn("year", F.year("process_date")), ["year"], keys_by_metric
    )
    return (
        sketches.withColumn(
            "period", F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
        )
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                estimate_distinct_count(F.hll_union_agg(name)).alias(name)
                for name in keys_by_metric
            ),
        )
    )


@job
def agent_name_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of agent names.

    Names are entered manually with every upload, so each process uses the most frequent name in
    its facts, ignoring case and trailing spaces. Consecutive processes with the same name form one
    validity period, which ends when the next begins.
    """
    process_names = (
        open_tables(spark, source)["facts"]
        .filter(all_not_null(*PROCESS_KEYS, "agent_name"))
        .groupBy(*PROCESS_KEYS, normalize_text("agent_name").alias("name"))
        .agg(F.count("*").alias("votes"))
        .groupBy(*PROCESS_KEYS)
        .agg(F.min(F.struct(-F.col("votes"), "name"))["name"].alias("agent_name"))
    )
    # Window partitions stay small because each has at most one row per date.
    agent_window = Window.partitionBy("agent_id").orderBy("process_date")
    is_renamed = ~F.col("agent_name").eqNullSafe(F.lag("agent_name").over(agent_window))
    return (
        process_names.withColumns(
            {
                "renamed": is_renamed,
                "next_date": F.lead("process_date").over(agent_window),
            }
        )
        .withColumn("period", F.count_if("renamed").over(agent_window))
        .groupBy("agent_id", "period", "agent_name")
        .agg(
            F.min("process_date").alias("valid_from"),
            F.max_by("next_date", "process_date").alias("valid_until"),
            F.count("*").alias("process_count"),
        )
        .select("agent_id", "valid_from", "valid_until", "agent_name", "process_count")
    )


def _value_counts(tables: InputTables, data_type: str) -> DataFrame:
    """Count the occurrences of each distinct value in every column of the given data type.

    Unpivoting one type at a time keeps rows to two narrow fields and still reads each column once.
    """
    stack_args = defaultdict(list)
    for column_index, (table, column, column_type) in enumerate(_COLUMNS):
        if column_type == data_type:
            stack_args[table].append(f"{column_index}, {column}")
    unpivoted = union_all(
        tables[table].selectExpr(
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (place, value)"
        )
        for table, pairs in stack_args.items()
    )
    counts = unpivoted.groupBy("place", "value").agg(F.count("*").alias("copies"))
    return counts.select("place", "copies", all_not_null("value").alias("has_value"))
