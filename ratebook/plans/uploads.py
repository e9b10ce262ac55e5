"""Jobs that audit the calculation upload log and reconcile it with the fact table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.catalog import job
from ratebook.functions.logic import is_not_true, all_not_null
from ratebook.functions.tariffs import days_until_process_date, is_eligible_upload
from ratebook.operators.asof import asof_join
from ratebook.operators.joins import salted_join, union_all
from ratebook.operators.ordered import with_previous_value
from ratebook.plans.revisions import current_amounts, filter_valid_facts
from ratebook.sources.schemas import LINE_KEYS, PROCESS_KEYS
from ratebook.sources.tables import Source, open_tables

UPLOAD_ORDER = ("registered_at", "version")


def filter_timestamped_rows(df: DataFrame) -> DataFrame:
    """Return uploads or facts with non-null process keys and registration time."""
    return df.filter(all_not_null(*PROCESS_KEYS, "registered_at"))


def eligible_uploads(uploads: DataFrame) -> DataFrame:
    """Return non-trial uploads with non-null process keys and registration time."""
    return filter_timestamped_rows(uploads).filter(is_eligible_upload())


def last_upload() -> Column:
    """Return an aggregate for the `registered_at` and `version` of the latest eligible upload."""
    return F.max(F.when(is_eligible_upload(), F.struct(*UPLOAD_ORDER)))


@job
def upload_history(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise upload counts and the final upload's lead time in days for each process.

    Duplicate log entries count once. Timestamps and versions cover eligible uploads only.
    """
    is_eligible = is_eligible_upload()
    return (
        filter_timestamped_rows(open_tables(spark, source)["uploads"])
        .distinct()
        .groupBy(*PROCESS_KEYS)
        .agg(
            F.count_if(is_eligible).alias("eligible_uploads"),
            F.count_if(is_not_true(is_eligible)).alias("other_uploads"),
            F.min(F.when(is_eligible, F.col("registered_at"))).alias("first_at"),
            last_upload()["registered_at"].alias("last_at"),
            last_upload()["version"].alias("last_version"),
        )
        .withColumn("lead_days", days_until_process_date("last_at"))
    )


@job
def upload_version_faults(spark: SparkSession, source: Source) -> DataFrame:
    """Find uploads whose version repeats, decreases or skips ahead from the previous upload."""
    uploads = eligible_uploads(open_tables(spark, source)["uploads"]).distinct()
    version = F.col("version")
    previous = F.col("previous_version")
    fault = F.when(version == previous, "repeat").when(version < previous, "backward")
    return (
        with_previous_value(
            uploads, PROCESS_KEYS, UPLOAD_ORDER, version, "previous_version"
        )
        .filter(version != previous + 1)
        .select(
            *PROCESS_KEYS,
            *UPLOAD_ORDER,
            previous,
            fault.otherwise("gap").alias("fault")
        )
    )


@job
def upload_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each process's latest fact timestamp with that of its latest eligible upload."""
    tables = open_tables(spark, source)
    event_keys = [*PROCESS_KEYS, "registered_at"]
    uploads = eligible_uploads(tables["uploads"]).select(
        *event_keys, F.lit(True).alias("is_upload")
    )
    facts = filter_timestamped_rows(tables["facts"]).select(
        *event_keys, F.lit(False).alias("is_upload")
    )
    events = (
        union_all([uploads, facts])
        .groupBy(*event_keys)
        .agg(
            F.bool_or("is_upload").alias("uploaded"),
            F.count_if(~F.col("is_upload")).alias("facts"),
        )
    )
    upload_time = F.when(F.col("uploaded"), F.col("registered_at"))
    processes = events.groupBy(*PROCESS_KEYS).agg(
        F.max(upload_time).alias("upload_at"),
        F.max(F.when(F.col("facts") > 0, F.col("registered_at"))).alias("facts_at"),
        F.coalesce(F.max_by("facts", upload_time), F.lit(0)).alias("matching_facts"),
    )
    status = (
        F.when(F.isnull("facts_at"), "no_facts")
        .when(F.isnull("upload_at"), "no_upload")
        .when(F.col("facts_at") == F.col("upload_at"), "in_step")
        .when(F.col("facts_at") < F.col("upload_at"), "facts_behind")
        .otherwise("facts_ahead")
    )
    return processes.select(
        *PROCESS_KEYS, "upload_at", "facts_at", status.alias("status"), "matching_facts"
    )


@job
def facts_with_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Join each fact to its process's latest eligible upload as of the fact's registration time.

    Facts have no version column, so this allows filtering them by version. Facts that predate all
    eligible uploads are retained with a null `version` and `uploaded_at`.
    """
    tables = open_tables(spark, source)
    facts = tables["facts"].select(*LINE_KEYS, "amount", "registered_at")
    uploads = eligible_uploads(tables["uploads"]).withColumn(
        "uploaded_at", F.col("registered_at")
    )
    return asof_join(facts, uploads, PROCESS_KEYS, "registered_at")


@job
def lines_at_version(
    spark: SparkSession, source: Source, version: int = 2
) -> DataFrame:
    """Reconstruct a snapshot of each calculation just before its first upload above `version`.

    Uploads contain only revised lines, so each line uses its latest amount before the cutoff.
    Processes with no higher version return their current amounts.
    """
    tables = open_tables(spark, source)
    cutoffs = (
        eligible_uploads(tables["uploads"])
        .filter(F.col("version") > version)
        .groupBy(*PROCESS_KEYS)
        .agg(F.min("registered_at").alias("superseded_at"))
    )
    facts = salted_join(
        filter_valid_facts(tables["facts"]), cutoffs, PROCESS_KEYS, "left"
    )
    return current_amounts(
        facts.filter(is_not_true(F.col("registered_at") >= F.col("superseded_at")))
    )
