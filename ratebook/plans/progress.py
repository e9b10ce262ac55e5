"""Data completeness monitoring for a tariff period: which data has arrived and why some is missing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook import rules
from ratebook.catalog import job
from ratebook.functions import tariffs
from ratebook.functions.logic import all_of, is_not_true, all_not_null
from ratebook.operators.joins import skew_join, union_all
from ratebook.plans import extracts
from ratebook.plans.requests import (
    AGENT_MONTH_KEYS,
    AGENT_YEAR_KEYS,
    SLOT_KEYS,
    STATUS_VALID,
    get_populated_slots,
    get_requested_years,
    validate_requests,
)
from ratebook.plans.uploads import filter_timestamped_rows
from ratebook.sources.schemas import PROCESS_KEYS, SOURCE_TABLES
from ratebook.sources.tables import Source, InputTables, open_tables

# Process stages in order, each mapped to its (source table, row count column).
STAGES = {
    "petitioned": ("petitions", "petition_rows"),
    "uploaded": ("uploads", "upload_rows"),
    "calculated": ("facts", "fact_rows"),
    "published": ("acts", "act_rows"),
}

READINESS_COUNTS = (
    "fact_rows",
    "upload_rows",
    "financial_rows",
    "prior_tariff_rows",
    "petition_rows",
    "network_rows",
)


@job
def request_readiness(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that each listed agent would get in the six per-agent blocks of its report.

    An agent is `ready` when no block is empty. Counts are aggregated by agent and period before
    the join to the requests, so the report itself is never built.
    """
    tables = open_tables(spark, source)
    is_general, is_financial = (
        tables.profiles.passes(name) for name in (rules.GENERAL, rules.FINANCIAL)
    )
    monthly_counts = (
        tables.in_requested_months("facts")
        .groupBy(*extracts.process_month_keys())
        .agg(
            F.count_if(is_general).alias("fact_rows"),
            F.count_if(is_financial).alias("financial_rows"),
        )
    )
    one = F.lit(1)
    yearly_count_specs = {
        "upload_rows": (_count_latest_uploads(tables), F.col("tied_rows")),
        "prior_tariff_rows": (extracts.build_prior_tariff_lookup(tables), one),
        "petition_rows": (extracts.build_petition_lookup(tables), one),
        "network_rows": (_network_tariff_years(tables), F.col("kept_rows")),
    }
    yearly_counts = (
        union_all(
            df.select(*AGENT_YEAR_KEYS, count_expr.alias(name))
            for name, (df, count_expr) in yearly_count_specs.items()
        )
        .groupBy(*AGENT_YEAR_KEYS)
        .agg(*(F.sum(name).alias(name) for name in yearly_count_specs))
    )
    return (
        get_populated_slots(tables["requests"])
        .transform(skew_join, monthly_counts, AGENT_MONTH_KEYS, "left")
        .transform(skew_join, yearly_counts, AGENT_YEAR_KEYS, "left")
        .select(*SLOT_KEYS, F.col("listed_agent").alias("agent_id"), *READINESS_COUNTS)
        .fillna(0, READINESS_COUNTS)
        .withColumn("ready", all_of(F.col(column) > 0 for column in READINESS_COUNTS))
    )


@job
def process_traces(spark: SparkSession, source: Source) -> DataFrame:
    """Return the process keys and stage of every petition, upload, fact and act."""
    tables = open_tables(spark, source).checked(name for name, _ in STAGES.values())
    return union_all(
        tables[name].select(
            "agent_id",
            F.col(SOURCE_TABLES[name].period).alias("process_date"),
            F.lit(stage).alias("stage"),
        )
        for stage, (name, _) in STAGES.items()
    ).filter(all_not_null(*PROCESS_KEYS))


@job
def process_register(spark: SparkSession, source: Source) -> DataFrame:
    """List every process found in any table, with its row counts and furthest stage reached."""
    count_columns = {stage: column for stage, (_, column) in STAGES.items()}
    reached_stages = [
        F.when(F.col(column) > 0, stage)
        for stage, column in reversed(count_columns.items())
    ]
    return (
        process_traces(spark, source)
        .groupBy(*PROCESS_KEYS)
        .agg(
            *(
                F.count_if(F.col("stage") == stage).alias(column)
                for stage, column in count_columns.items()
            )
        )
        .withColumn("stage", F.coalesce(*reached_stages))
    )


@job
def unrequested_processes(spark: SparkSession, source: Source) -> DataFrame:
    """Find calculations that do not appear in any stored report, with the reason.

    The `reason` is `not_requested` if no request lists their agent and month, and
    `request_rejected` if only invalid ones do.
    """
    tables = open_tables(spark, source)
    calculations = (
        tables.facts_passing(rules.GENERAL)
        .filter(all_not_null(*PROCESS_KEYS))
        .groupBy(*PROCESS_KEYS)
        .agg(
            F.count("*").alias("fact_rows"), F.max("registered_at").alias("updated_at")
        )
    )
    statuses = validate_requests(tables["requests"]).select("request_id", "status")
    requested_agent_months = (
        skew_join(get_populated_slots(tables["requests"]), statuses, ["request_id"])
        .groupBy(*AGENT_MONTH_KEYS)
        .agg(F.bool_or(F.col("status") == STATUS_VALID).alias("is_served"))
    )
    reason = F.when(F.isnull("is_served"), "not_requested").otherwise(
        "request_rejected"
    )
    return (
        calculations.select("*", *extracts.process_month_keys())
        .join(requested_agent_months, list(AGENT_MONTH_KEYS), "left")
        .filter(is_not_true(F.col("is_served")))
        .select(*calculations.columns, reason.alias("reason"))
    )


@job
def b1_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """List the agents missing from each requested year's B1 resolution list, with the reason.

    The reason is the first check that the agent fails: it has no act in that year or the previous
    one, its latest act is not ordinary, that process has no B1 fact, or the fact's register code
    is not on the list.
    """
    tables = open_tables(spark, source)
    acts = (
        extracts.get_latest_acts(tables)
        .groupBy(*PROCESS_KEYS, "req_year")
        .agg(F.bool_or(tariffs.is_ordinary_act()).alias("ordinary"))
    )
    b1_processes = (
        extracts.get_recent_b1_facts(tables)
        .groupBy(*PROCESS_KEYS)
        .agg(is_not_true(F.bool_or(tariffs.is_on_b1_list())).alias("off_list"))
    )
    latest_processes = skew_join(acts, b1_processes, PROCESS_KEYS, "left")
    reason = (
        F.when(F.isnull("process_date"), "no_act")
        .when(~F.col("ordinary"), "not_ordinary")
        .when(F.isnull("off_list"), "no_b1_fact")
        .when(F.col("off_list"), "alt_id_excluded")
    )
    return (
        _agents_by_requested_year(tables)
        .join(latest_processes, ["req_year", "agent_id"], "left")
        .withColumn("reason", reason)
        .selectExpr("req_year", "agent_id", "process_date AS act_date", "reason")
        .filter(all_not_null("reason"))
    )


@job
def network_tariff_fallbacks(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each listed agent gets current-year, prior-year or no network tariffs.

    `no_rows` means that neither year has any rows, and `filtered_out` means that the report
    excludes all of the selected year's tariffs.
    """
    tables = open_tables(spark, source)
    tariff_years = _network_tariff_years(tables)
    status = (
        F.when(F.isnull("used_year"), "no_rows")
        .when(F.col("kept_rows") == 0, "filtered_out")
        .when(F.col("used_year") == F.col("req_year"), "current")
        .otherwise("fallback")
    )
    return skew_join(
        get_populated_slots(tables["requests"]), tariff_years, AGENT_YEAR_KEYS, "left"
    ).select(
        *SLOT_KEYS,
        F.col("listed_agent").alias("tariff_agent_id"),
        "used_year",
        F.coalesce("kept_rows", F.lit(0)).alias("kept_rows"),
        status.alias("status"),
    )


def _count_latest_uploads(tables: InputTables) -> DataFrame:
    """Count each process's uploads at its latest eligible timestamp, keyed by agent and period."""
    return (
        filter_timestamped_rows(tables.in_requested_years("uploads"))
        .groupBy(*PROCESS_KEYS, "registered_at")
        .agg(
            F.count("*").alias("rows"),
            F.bool_or(tariffs.is_eligible_upload()).alias("eligible"),
        )
        .filter("eligible")
        .groupBy(*PROCESS_KEYS)
        .agg(F.max_by("rows", "registered_at").alias("tied_rows"))
        .select(*extracts.process_month_keys(), "tied_rows")
    )


def _network_tariff_years(tables: InputTables) -> DataFrame:
    """Return the selected tariff year and its reported row count per agent and requested year."""
    return (
        tables.in_requested_years("network_tariffs", extracts.RECENT_YEAR_OFFSETS)
        .groupBy(F.col("tariff_agent_id").alias("listed_agent"), "ref_year")
        .agg(F.count_if(tariffs.is_reported_network_tariff()).alias("kept_rows"))
        .withColumn(
            "req_year", F.explode(F.array("ref_year", F.try_add("ref_year", F.lit(1))))
        )
        .groupBy(*AGENT_YEAR_KEYS)
        .agg(
            F.max("ref_year").alias("used_year"),
            F.max_by("kept_rows", "ref_year").alias("kept_rows"),
        )
    )


def _agents_by_requested_year(tables: InputTables) -> DataFrame:
    """Return the cross product of the requested years and all agents with a fact or an act.

    A scalar subquery collects the years into one array. It stays small, since its length is just
    the number of output rows per agent.
    """
    years = (
        get_requested_years(tables["requests"]).agg(F.collect_list("req_year")).scalar()
    )
    agents = union_all(tables[name].select("agent_id") for name in ("facts", "acts"))
    return (
        agents.filter(all_not_null("agent_id"))
        .distinct()
        .withColumn("years", years)
        .select(F.explode("years").alias("req_year"), "agent_id")
    )
