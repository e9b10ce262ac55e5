"""Report requests: period validation, agent lists and joins to request slots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.catalog import job
from ratebook.functions.logic import all_not_null
from ratebook.functions.numbers import truncate_to_bigint
from ratebook.operators.joins import salted_join, skew_join
from ratebook.operators.ordered import with_exclusive_prefix_sum
from ratebook.sources.schemas import REQUESTS, TableSchema
from ratebook.sources.tables import Source, open_tables
from ratebook.storage.scratch import new_scratch_path
from ratebook.storage.versions import VersionedFolder

STATUS_VALID = "valid"
SLOT_KEYS = ("request_id", "slot")

# Join keys for matching data to a slot.
AGENT_YEAR_KEYS = ("listed_agent", "req_year")
AGENT_MONTH_KEYS = (*AGENT_YEAR_KEYS, "req_month")

REJECTED_REQUESTS = TableSchema(
    "rejected_requests", {**REQUESTS.columns, "status": "string"}
)


def get_populated_slots(requests: DataFrame) -> DataFrame:
    """Return the slots that contain an agent id, with that id as `listed_agent`.

    Ids come from spreadsheet cells, so they are doubles and may be blank. Fractions are truncated.
    """
    listed_agent = truncate_to_bigint("agent_raw").alias("listed_agent")
    slots = requests.select(*SLOT_KEYS, "req_year", "req_month", listed_agent)
    return slots.filter(all_not_null("listed_agent"))


def get_requested_years(requests: DataFrame) -> DataFrame:
    """Return the distinct non-null values of `req_year`."""
    return requests.filter(all_not_null("req_year")).select("req_year").distinct()


def join_to_request_slots(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each row to every matching request slot, adding `request_id` and `slot`.

    `df` must contain `AGENT_YEAR_KEYS` or `AGENT_MONTH_KEYS`, which are dropped from the result.
    A single join covers all requests. The requests table grows with the data, so it is broadcast
    only if Spark considers it small enough.
    """
    join_keys = [key for key in AGENT_MONTH_KEYS if key in df.columns]
    value_columns = [column for column in df.columns if column not in join_keys]
    return salted_join(df, get_populated_slots(requests), join_keys).selectExpr(
        *SLOT_KEYS, *value_columns
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request with its `status`, period (if valid), and slot and agent counts."""
    agent_id = truncate_to_bigint("agent_raw")
    has_mixed_period = (F.min("req_year") != F.max("req_year")) | (
        F.min("req_month") != F.max("req_month")
    )
    status = (
        F.when(~F.bool_and(all_not_null("req_year", "req_month")), "missing_period")
        .when(has_mixed_period, "mixed_period")
        .when(~F.min("req_month").between(1, 12), "bad_month")
        .otherwise(STATUS_VALID)
    )
    return requests.groupBy("request_id").agg(
        status.alias("status"),
        F.when(status == STATUS_VALID, F.min("req_year")).alias("req_year"),
        F.when(status == STATUS_VALID, F.min("req_month")).alias("req_month"),
        F.count("*").alias("slot_count"),
        F.count(agent_id).alias("listed_agents"),
        F.count_distinct(agent_id).alias("distinct_agents"),
    )


def with_status(requests: DataFrame) -> DataFrame:
    """Add each request's validation `status` to all of its rows."""
    return skew_join(
        requests,
        validate_requests(requests).select("request_id", "status"),
        ["request_id"],
    )


@job
def request_validation(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Validate report requests and quarantine the invalid ones.

    A valid request has the same period on all rows, with a month from 1 to 12. Its agent list may
    be any length, including empty. Rejected rows are written to `rejected_requests` under `target`.
    """
    requests = open_tables(spark, source)["requests"]
    quarantine = VersionedFolder(spark, target or new_scratch_path(spark, "quarantine"))
    with quarantine.next_version() as folder:
        rejected = with_status(requests).filter(F.col("status") != STATUS_VALID)
        rejected.write.parquet(f"{folder}/{REJECTED_REQUESTS.name}")
    return validate_requests(requests)


@job
def request_periods(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct periods of each request, without validating them."""
    requests = open_tables(spark, source)["requests"]
    return requests.select("request_id", "req_year", "req_month").distinct()


@job
def request_agents(spark: SparkSession, source: Source) -> DataFrame:
    """Index each request's agents in slot order, flagging duplicates and agents without facts."""
    tables = open_tables(spark, source)
    slots = get_populated_slots(tables["requests"]).select(
        *SLOT_KEYS, F.col("listed_agent").alias("agent_id")
    )
    known_agents = (
        tables["facts"]
        .select("agent_id")
        .distinct()
        .withColumn("has_facts", F.lit(True))
    )
    first_occurrences = (
        slots.groupBy("request_id", "agent_id")
        .agg(F.min("slot").alias("first_slot"))
        .transform(skew_join, known_agents, ["agent_id"], "left")
    )
    indexed_slots = with_exclusive_prefix_sum(
        slots, ["request_id"], ["slot"], F.lit(1), "list_index"
    )
    return skew_join(
        indexed_slots, first_occurrences, ["request_id", "agent_id"]
    ).select(
        *SLOT_KEYS,
        "agent_id",
        F.col("list_index").cast("int"),
        (F.col("slot") > F.col("first_slot")).alias("is_repeat"),
        F.isnotnull("has_facts").alias("is_known"),
    )
