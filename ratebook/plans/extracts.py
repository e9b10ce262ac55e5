"""The seven extracts that make up a report.

Each extract handles all requests in one query plan, so the number of scans is independent of the
number of requested agents or periods. The `build_*_lookup` functions return an extract's rows once,
keyed by agent and period; the jobs then join them to each matching request slot.

The extracts reflect the source tables as is. Duplicate rows and superseded revisions are retained,
and an agent that is listed twice gets its rows twice.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook import rules
from ratebook.catalog import job
from ratebook.functions import tariffs
from ratebook.functions.logic import is_not_true, all_not_null
from ratebook.functions.periods import validate_month, previous_year
from ratebook.operators.joins import fan_out_join, salted_join
from ratebook.operators.latest import latest_in_lookback, latest_per_group
from ratebook.plans.requests import (
    AGENT_MONTH_KEYS,
    join_to_request_slots,
    get_populated_slots,
)
from ratebook.sources.schemas import CODE_KEYS, PROCESS_KEYS
from ratebook.sources.tables import Source, InputTables, open_tables

RECENT_YEAR_OFFSETS = (0, -1)


@job
def process_facts(
    spark: SparkSession,
    source: Source,
    recodes: Mapping[int, int] = rules.CONSUMER_UNIT_RECODES,
) -> DataFrame:
    """Extract the calculation facts for each requested agent and month.

    Facts must pass the general profile. Consumer units are recoded after filtering, because the
    allow-list contains only the old codes.
    """
    tables = open_tables(spark, source)
    facts = tables.in_requested_months("facts").filter(
        tables.profiles.passes(rules.GENERAL)
    )
    return build_process_facts(facts, tables["requests"], recodes)


@job
def latest_uploads(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the latest uploads per process for each requested agent and year.

    Trial uploads are ignored when finding the latest timestamp, but are included if they match it.
    """
    tables = open_tables(spark, source)
    return join_to_request_slots(build_upload_lookup(tables), tables["requests"])


@job
def financial_components(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the facts that pass the financial profile for each requested agent and month."""
    tables = open_tables(spark, source)
    facts = tables.in_requested_months("facts").filter(
        tables.profiles.passes(rules.FINANCIAL)
    )
    return join_to_request_slots(build_fact_lookup(facts), tables["requests"])


@job
def b1_resolutions(
    spark: SparkSession, source: Source, exact_text: bool = False
) -> DataFrame:
    """List every agent's residential (B1) tariff with the resolution that set it.

    All requests for a year get the same list, regardless of the agents they specify. It uses each
    agent's latest act from that year or the previous one, and excludes the agent if that is not an
    ordinary act. Each request's rows are deduplicated and sorted by agent name.
    """
    b1_list = build_b1_list_by_request(open_tables(spark, source), exact_text)
    return b1_list.sortWithinPartitions("request_id", "agent_name")


@job
def prior_b1_tariffs(
    spark: SparkSession, source: Source, exact_text: bool = False
) -> DataFrame:
    """Extract the residential network (TUSD) and energy (TE) tariffs applied in the prior year."""
    tables = open_tables(spark, source)
    return join_to_request_slots(
        build_prior_tariff_lookup(tables, exact_text), tables["requests"]
    )


@job
def agent_petitions(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the petition letters and process types for each requested agent and year."""
    tables = open_tables(spark, source)
    return join_to_request_slots(build_petition_lookup(tables), tables["requests"])


@job
def current_network_tariffs(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each requested agent's network tariffs, falling back to the prior year.

    The fallback applies only if the agent has no rows in the requested year. The year is chosen
    before filtering by tariff type, so an agent with only other types that year gets no rows.
    """
    tables = open_tables(spark, source)
    return join_to_request_slots(
        build_network_tariff_lookup(tables), tables["requests"]
    )


@job
def period_extract(
    spark: SparkSession, source: Source, year: int = 2023, month: int = 7
) -> DataFrame:
    """Extract one month's facts as `process_facts` does, but for all agents."""
    period = (year, validate_month(month))
    tables = open_tables(spark, source)
    facts = tables.in_months("facts", [period]).filter(
        tables.profiles.passes(rules.GENERAL)
    )
    return with_recoded_units(facts).select(*_fact_columns())


def scan_report_facts(tables: InputTables) -> DataFrame:
    """Read a superset of the facts needed by both fact blocks and the B1 list in a single scan."""
    facts = (
        tables.in_requested_years("facts", RECENT_YEAR_OFFSETS)
        .filter(tables.is_requested("facts") | tariffs.is_on_b1_list())
        .filter(tables.profiles.may_pass(rules.GENERAL, rules.FINANCIAL, rules.B1))
    )
    # Two code columns are nearly as selective as twelve and keep this stage within codegen limits.
    is_b1_candidate = tariffs.is_on_b1_list() & tables.profiles.passes(
        rules.B1, ("nature", "det1")
    )
    requested_keys = get_populated_slots(tables["requests"]).select(
        *AGENT_MONTH_KEYS, F.lit(True).alias("is_listed")
    )
    joined = salted_join(
        facts.select("*", *process_month_keys()),
        requested_keys.distinct(),
        AGENT_MONTH_KEYS,
        "left",
    )
    return joined.filter(F.col("is_listed") | is_b1_candidate).select(*facts.columns)


def build_process_facts(
    facts: DataFrame,
    requests: DataFrame,
    recodes: Mapping[int, int] = rules.CONSUMER_UNIT_RECODES,
) -> DataFrame:
    """Build the `process_facts` output from facts already filtered by the general profile."""
    return join_to_request_slots(
        build_fact_lookup(with_recoded_units(facts, recodes)), requests
    )


def with_recoded_units(
    facts: DataFrame, recodes: Mapping[int, int] = rules.CONSUMER_UNIT_RECODES
) -> DataFrame:
    """Map `consumer_unit` to the codes used in the report."""
    return facts.withColumn("consumer_unit", tariffs.recode("consumer_unit", recodes))


def process_month_keys() -> list[Column]:
    """Return the `AGENT_MONTH_KEYS` columns used to join a process to requests."""
    return [
        *_year_keys(F.year("process_date")),
        F.month("process_date").alias("req_month"),
    ]


def build_fact_lookup(facts: DataFrame) -> DataFrame:
    """Project facts to the report schema, keyed by agent and month."""
    return facts.select(*process_month_keys(), *_fact_columns())


def build_upload_lookup(tables: InputTables) -> DataFrame:
    """Return the latest uploads per process, keyed by agent and year."""
    uploads = tables.in_requested_years("uploads")
    latest = latest_per_group(
        uploads, PROCESS_KEYS, "registered_at", tariffs.is_eligible_upload()
    )
    join_keys = _year_keys(F.year("process_date"))
    return latest.select(*join_keys, "agent_id", "version", "registered_at")


def build_prior_tariff_lookup(
    tables: InputTables, exact_text: bool = False
) -> DataFrame:
    """Return applied residential tariffs, keyed by agent and the year after `ref_year`."""
    applied_tariffs = tables.in_requested_years("applied_tariffs", offsets=(-1,))
    join_keys = _year_keys(F.try_add("ref_year", F.lit(1)))
    return applied_tariffs.filter(
        tariffs.is_ordinary_event() & tariffs.is_residential_class(exact_text)
    ).select(
        *join_keys, "agent_id", "ref_year", "tariff_base", "subgroup_name", "tusd", "te"
    )


def build_petition_lookup(tables: InputTables) -> DataFrame:
    """Return petitions, keyed by agent and year."""
    year = F.year("process_date")
    return tables.in_requested_years("petitions").select(
        *_year_keys(year), year.alias("year"), "agent_id", "letter", "process_type"
    )


def build_network_tariff_lookup(tables: InputTables) -> DataFrame:
    """Return reported network tariffs, keyed by paying agent and each request year they cover."""
    recent = tables.in_requested_years("network_tariffs", RECENT_YEAR_OFFSETS)
    latest = latest_in_lookback(
        recent, ["tariff_agent_id"], "ref_year", F.col("ref_year")
    )
    join_keys = _year_keys(F.col("req_year"), agent="tariff_agent_id")
    return latest.filter(tariffs.is_reported_network_tariff()).select(
        *join_keys,
        "tariff_agent_id",
        "time_band",
        "subgroup",
        "ref_year",
        "agent_id",
        "tariff"
    )


def get_latest_acts(tables: InputTables) -> DataFrame:
    """Return each agent's latest acts per `req_year`, from that year or the previous one.

    `effective_date` is renamed to `process_date`, since an act closes the process with that date.
    """
    acts = tables.in_requested_years("acts", RECENT_YEAR_OFFSETS)
    latest = latest_in_lookback(
        acts, ["agent_id"], "effective_date", F.year("effective_date")
    )
    return latest.withColumnRenamed("effective_date", "process_date")


def get_recent_b1_facts(tables: InputTables) -> DataFrame:
    """Return the B1 facts that may match an act from `get_latest_acts`."""
    facts = tables.in_requested_years("facts", RECENT_YEAR_OFFSETS)
    return facts.filter(tables.profiles.passes(rules.B1))


def build_b1_list_by_request(
    tables: InputTables, exact_text: bool = False, served: DataFrame | None = None
) -> DataFrame:
    """Build unsorted `b1_resolutions` rows, excluding any already emitted for `served` requests.

    The output grows as requests times agents, so the list is deduplicated before the fan-out. A
    request that specifies two years could still match the same row through both. To prevent this,
    requests are joined once per process year, using the earliest requested year that covers it. All
    rows for a request end up in the same partition.
    """
    requested_years = _get_process_years(tables["requests"], "wanted_from")
    should_emit = F.col("wanted_from") <= F.col("serves_until")
    if served is not None:
        requested_years = requested_years.join(
            _get_process_years(served, "served_from"), ["request_id", "year"], "left"
        )
        should_emit &= is_not_true(F.col("served_from") <= F.col("serves_until"))
    b1_list = _build_b1_list(tables, exact_text)
    joined = fan_out_join(requested_years, b1_list, ["year"], owner="request_id")
    return joined.filter(should_emit).select(
        "request_id", *b1_list.drop("serves_until").columns
    )


def _build_b1_list(tables: InputTables, exact_text: bool) -> DataFrame:
    """Return the distinct B1 list rows for all years, each with the last request year it covers."""
    resolutions = (
        get_latest_acts(tables)
        .filter(tariffs.is_ordinary_act(exact_text))
        .groupBy(*PROCESS_KEYS, tariffs.resolution_label().alias("resolution"))
        .agg(F.max("req_year").alias("serves_until"))
    )
    year = F.year("process_date").alias("year")
    return (
        get_recent_b1_facts(tables)
        .filter(tariffs.is_on_b1_list())
        .select(*PROCESS_KEYS, "agent_name", "agent_alt_id", "amount")
        .distinct()
        .join(resolutions, list(PROCESS_KEYS))
        .select(
            "agent_name",
            year,
            "agent_id",
            "agent_alt_id",
            "amount",
            "resolution",
            "serves_until",
        )
    )


def _get_process_years(requests: DataFrame, output_col: str) -> DataFrame:
    """Return each process `year` a request covers, with its earliest `req_year` that covers it."""
    return (
        requests.filter(all_not_null("req_year"))
        .withColumn("year", F.explode(F.array("req_year", previous_year("req_year"))))
        .groupBy("request_id", "year")
        .agg(F.min("req_year").alias(output_col))
    )


def _year_keys(year: Column, agent: str = "agent_id") -> list[Column]:
    return [F.col(agent).alias("listed_agent"), year.alias("req_year")]


def _fact_columns() -> list[Column | str]:
    year = F.year("process_date").alias("year")
    return [
        "agent_name",
        year,
        "agent_id",
        "agent_alt_id",
        *CODE_KEYS,
        "amount",
        "registered_at",
    ]
