"""Review checklist and supporting data quality findings for the lead of a tariff period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook import rules
from ratebook.catalog import job
from ratebook.operators.joins import salted_join, skew_join, union_all
from ratebook.plans import financial, plausibility, progress, revisions, uploads
from ratebook.plans.extracts import process_month_keys
from ratebook.plans.requests import (
    AGENT_MONTH_KEYS,
    STATUS_VALID,
    get_populated_slots,
    with_status,
)
from ratebook.session import run_concurrently
from ratebook.sources.schemas import PROCESS_KEYS
from ratebook.sources.tables import Source, InputTables, open_tables
from ratebook.storage.scratch import materialize, new_scratch_path
from ratebook.storage.versions import VersionedFolder

CHECKLIST = "checklist"

# Maps each checklist count column to (check name, SQL expression summed over its findings).
FINDING_COUNTS = {
    "conflicts": ("fact_conflicts", "1"),
    "outliers": ("amount_outliers", "1"),
    "version_faults": ("upload_version_faults", "1"),
    "dropped_lines": ("process_line_turnover", "dropped_lines"),
    "late_lines": ("late_revision_impact", "late_lines"),
}


@job
def request_review(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Run data quality checks on each valid request's processes and write a review checklist.

    A process is `clear` if its facts match its latest upload and all finding counts are zero. An
    agent with no process in the requested month gets one row with stage `missing`. Each check's
    findings are written alongside the checklist, under the check's name and with their
    `request_id`. Each review fully replaces the previous one. Returns the stored checklist.
    """
    tables = open_tables(spark, source)
    valid_requests = with_status(tables["requests"]).filter(
        F.col("status") == STATUS_VALID
    )
    request_agents = materialize(
        get_populated_slots(valid_requests)
        .select("request_id", *AGENT_MONTH_KEYS)
        .distinct()
    )
    filtered_tables = _filter_to_requested_months(tables, request_agents)
    checks = _build_checks(tables, filtered_tables, request_agents)

    with VersionedFolder(
        spark, target or new_scratch_path(spark, "review")
    ).next_version() as folder:

        def write_and_reload(name: str, df: DataFrame) -> DataFrame:
            partitioned_df = df.hint("rebalance", "request_id")
            partitioned_df.sortWithinPartitions(
                "request_id", *PROCESS_KEYS
            ).write.parquet(f"{folder}/{name}")
            return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

        def write_findings(name: str) -> DataFrame:
            check_results = checks[name].select("*", *process_month_keys())
            request_findings = skew_join(
                check_results, request_agents, AGENT_MONTH_KEYS
            )
            return write_and_reload(
                name, request_findings.select("request_id", *checks[name].columns)
            )

        findings = run_concurrently(spark, checks, write_findings)
        register = progress.process_register(spark, filtered_tables)
        return write_and_reload(
            CHECKLIST, _build_checklist(request_agents, register, findings)
        )


def _filter_to_requested_months(
    tables: InputTables, request_agents: DataFrame
) -> InputTables:
    """Return the tables with facts and uploads filtered to the requested agents and months."""

    def filter_table(name: str) -> DataFrame:
        df = tables.in_requested_months(name).select("*", *process_month_keys())
        return materialize(
            salted_join(df, request_agents, AGENT_MONTH_KEYS, "left_semi").drop(
                *AGENT_MONTH_KEYS
            )
        )

    tables.with_filters_loaded()
    return tables.replacing(
        **run_concurrently(tables.spark, ["facts", "uploads"], filter_table)
    )


def _build_checks(
    tables: InputTables, filtered_tables: InputTables, request_agents: DataFrame
) -> dict[str, DataFrame]:
    """Build the checks by name. Only outlier and turnover checks need an agent's full history."""
    spark = tables.spark
    agents = request_agents.select(F.col("listed_agent").alias("agent_id")).distinct()
    lines = revisions.current_amounts(tables["facts"])
    lines = materialize(skew_join(lines, agents, ["agent_id"], "left_semi"))
    report_lines = lines.filter(tables.profiles.passes(rules.GENERAL))
    return {
        "fact_conflicts": revisions.fact_conflicts(spark, filtered_tables).filter(
            "kind = 'conflict'"
        ),
        "amount_outliers": plausibility.find_outlier_lines(lines),
        "upload_version_faults": uploads.upload_version_faults(spark, filtered_tables),
        "process_line_turnover": plausibility.compute_line_turnover(report_lines),
        "late_revision_impact": financial.late_revision_impact(spark, filtered_tables),
        "upload_reconciliation": uploads.upload_reconciliation(spark, filtered_tables),
    }


def _build_checklist(
    request_agents: DataFrame, register: DataFrame, findings: dict[str, DataFrame]
) -> DataFrame:
    keys = ["request_id", *PROCESS_KEYS]
    statuses = findings["upload_reconciliation"].selectExpr(
        *keys, "status AS upload_status"
    )
    count_dfs = [
        findings[check].selectExpr(*keys, f"bigint({count_expr}) AS {count_col}")
        for count_col, (check, count_expr) in FINDING_COUNTS.items()
    ]
    sums = (F.sum(count_col).alias(count_col) for count_col in FINDING_COUNTS)
    status = F.max("upload_status").alias("upload_status")
    summary = union_all([statuses, *count_dfs]).groupBy(*keys).agg(*sums, status)
    processes = register.select(*process_month_keys(), "process_date", "stage")
    is_clear = F.col("upload_status").eqNullSafe("in_step") & (
        F.greatest(*FINDING_COUNTS) == 0
    )
    return (
        skew_join(request_agents, processes, AGENT_MONTH_KEYS, "left")
        .withColumnRenamed("listed_agent", "agent_id")
        .join(summary, keys, "left")
        .fillna({"stage": "missing", **dict.fromkeys(FINDING_COUNTS, 0)})
        .select(
            *keys, "stage", *FINDING_COUNTS, "upload_status", is_clear.alias("clear")
        )
    )
