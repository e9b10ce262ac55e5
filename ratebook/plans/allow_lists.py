"""Coverage and rejection reports for allow-list maintainers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook import rules
from ratebook.catalog import job
from ratebook.functions.logic import is_not_true, all_not_null
from ratebook.functions.numbers import ratio
from ratebook.functions.tariffs import recode
from ratebook.sources.schemas import CODE_KEYS, PROCESS_KEYS
from ratebook.sources.tables import Source, InputTables, open_tables


@job
def profile_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the facts and agents that pass each profile, by year."""
    tables = open_tables(spark, source)
    profile_names = tables.profiles.names()
    pass_counts = F.array(
        *(F.count_if(tables.profiles.passes(name)) for name in profile_names)
    )
    agent_counts = (
        tables["facts"]
        .filter(all_not_null("process_date"))
        .groupBy(F.year("process_date").alias("year"), "agent_id")
        .agg(
            F.count("*").alias("facts"),
            pass_counts.cast("array<bigint>").alias("passed"),
        )
    )
    profile_counts = F.explode(
        F.map_from_arrays(F.lit(profile_names).cast("array<string>"), "passed")
    )
    return (
        agent_counts.select(
            "year", "agent_id", "facts", profile_counts.alias("profile", "passed")
        )
        .groupBy("profile", "year")
        .agg(
            F.sum("facts").alias("fact_rows"),
            F.sum("passed").alias("passed_rows"),
            F.count_if(all_not_null("agent_id") & (F.col("passed") > 0)).alias(
                "passed_agents"
            ),
        )
        .withColumn("passed_share", ratio("passed_rows", "fact_rows"))
    )


@job
def profile_rejections(
    spark: SparkSession, source: Source, profile: str = rules.GENERAL
) -> DataFrame:
    """Count the facts rejected by a profile, by failing dimension and code.

    `sole_cause_rows` counts the facts that fail only on this code and would pass if it were
    allow-listed. Null codes are reported like any other code.
    """
    tables = open_tables(spark, source)
    failure_exprs = [
        F.when(
            is_not_true(tables.profiles.allows(profile, dimension)),
            F.struct(
                F.lit(dimension).alias("dimension"), F.col(dimension).alias("code")
            ),
        )
        for dimension in CODE_KEYS
    ]
    return (
        _get_excluded_facts(tables, profile)
        .select(F.array_compact(F.array(*failure_exprs)).alias("failures"))
        .select(F.inline("failures"), (F.size("failures") == 1).alias("is_sole_cause"))
        .groupBy("dimension", "code")
        .agg(
            F.count("*").alias("failed_rows"),
            F.count_if("is_sole_cause").alias("sole_cause_rows"),
        )
    )


@job
def frequent_excluded_lines(
    spark: SparkSession,
    source: Source,
    profile: str = rules.GENERAL,
    min_percent: float = 1.0,
) -> DataFrame:
    """Find the code combinations that make up at least `min_percent` of the excluded facts.

    These are candidates for adding to the profile. The counts are exact: combinations repeat
    across agents and years, so partial aggregation leaves little data to shuffle.
    """
    excluded = _get_excluded_facts(open_tables(spark, source), profile)
    counts = excluded.groupBy(*CODE_KEYS).agg(F.count("*").alias("approx_rows"))
    return counts.withColumn(
        "excluded_rows", counts.agg(F.sum("approx_rows")).scalar()
    ).filter(100 * F.col("approx_rows") >= min_percent * F.col("excluded_rows"))


@job
def recode_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the facts stored under the old and new codes of each recoded unit, per process.

    The general profile allows only the old codes, so the report drops facts with a new code.
    `shared_lines` counts the lines stored under both codes.
    """
    tables = open_tables(spark, source)
    old_to_new = rules.CONSUMER_UNIT_RECODES
    new_to_old = {new: old for old, new in old_to_new.items()}
    other_code_keys = [key for key in CODE_KEYS if key != "consumer_unit"]
    consumer_unit = F.col("consumer_unit")
    line_counts = (
        tables["facts"]
        .filter(
            all_not_null(*PROCESS_KEYS) & consumer_unit.isin(*old_to_new, *new_to_old)
        )
        .filter(tables.profiles.passes(rules.GENERAL, other_code_keys))
        .groupBy(
            *PROCESS_KEYS,
            recode("consumer_unit", new_to_old).alias("old_code"),
            *other_code_keys
        )
        .agg(
            F.count_if(consumer_unit.isin(*old_to_new)).alias("old_rows"),
            F.count_if(consumer_unit.isin(*new_to_old)).alias("new_rows"),
        )
    )
    return line_counts.groupBy(
        *PROCESS_KEYS, "old_code", recode("old_code", old_to_new).alias("new_code")
    ).agg(
        F.sum("old_rows").alias("old_rows"),
        F.sum("new_rows").alias("new_rows"),
        F.count_if((line_counts.old_rows > 0) & (line_counts.new_rows > 0)).alias(
            "shared_lines"
        ),
    )


def _get_excluded_facts(tables: InputTables, profile: str) -> DataFrame:
    return tables["facts"].filter(is_not_true(tables.profiles.passes(profile)))
