"""Diagnostic jobs that apply each report rule in isolation to a full table.

When a row is unexpectedly included in or excluded from a block, these jobs show which rule is
responsible. They use the same expressions and operators as the extracts, without filtering by the
request's agent list.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook import rules
from ratebook.catalog import job
from ratebook.functions import tariffs
from ratebook.functions.numbers import truncate_to_bigint
from ratebook.functions.periods import validate_month, previous_year
from ratebook.operators.joins import salted_join, skew_join
from ratebook.operators.latest import group_max, latest_per_group
from ratebook.plans import extracts
from ratebook.plans.acts import label_acts
from ratebook.plans.requests import (
    SLOT_KEYS,
    join_to_request_slots,
    get_requested_years,
)
from ratebook.sources.database import DATABASE_COLUMNS
from ratebook.sources.schemas import PROCESS_KEYS
from ratebook.sources.tables import Source, open_tables


@job
def checked_table(
    spark: SparkSession, source: Source, table: str = "facts"
) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    return open_tables(spark, source)[table]


@job
def table_with_database_names(
    spark: SparkSession, source: Source, table: str = "applied_tariffs"
) -> DataFrame:
    """Return a source table with its database column names, for workbooks that reference them."""
    return open_tables(spark, source)[table].withColumnsRenamed(DATABASE_COLUMNS[table])


@job
def filled_request_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Return request rows whose agent cell is not blank."""
    return open_tables(spark, source)["requests"].dropna(subset=["agent_raw"])


@job
def request_cell_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each request cell into an agent ID, or null if it does not contain one."""
    requests = open_tables(spark, source)["requests"]
    return requests.select(
        *SLOT_KEYS, truncate_to_bigint("agent_raw").alias("agent_id")
    )


@job
def request_comparison_years(spark: SparkSession, source: Source) -> DataFrame:
    """Return each request's prior year, used for comparison and as a fallback."""
    years = (
        open_tables(spark, source)["requests"]
        .select("request_id", "req_year")
        .distinct()
    )
    return years.withColumn("prior_year", previous_year("req_year"))


@job
def facts_of_period(
    spark: SparkSession, source: Source, year: int = 2023, month: int | None = None
) -> DataFrame:
    """Return facts for the given year or month, before any allow-list is applied."""
    tables = open_tables(spark, source)
    if month is None:
        return tables.in_years("facts", [year])
    return tables.in_months("facts", [(year, validate_month(month))])


@job
def facts_in_profile(
    spark: SparkSession, source: Source, profile: str = rules.GENERAL
) -> DataFrame:
    """Return facts that match a filter profile."""
    return open_tables(spark, source).facts_passing(profile)


@job
def recoded_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Return all facts with consumer units mapped to the report's codes."""
    return extracts.with_recoded_units(open_tables(spark, source)["facts"])


@job
def facts_of_b1_list_agents(spark: SparkSession, source: Source) -> DataFrame:
    """Return facts whose register code qualifies for the B1 resolution list."""
    return open_tables(spark, source)["facts"].filter(tariffs.is_on_b1_list())


@job
def distinct_b1_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct B1 amounts for each process."""
    return (
        open_tables(spark, source)
        .facts_passing(rules.B1)
        .select(*PROCESS_KEYS, "amount")
        .distinct()
    )


@job
def b1_facts_with_acts(spark: SparkSession, source: Source) -> DataFrame:
    """Join each B1 fact to all acts for its process, before the latest act is selected."""
    tables = open_tables(spark, source)
    facts = tables.facts_passing(rules.B1).select(
        *PROCESS_KEYS, "agent_alt_id", "amount"
    )
    return salted_join(facts, label_acts(tables["acts"]), PROCESS_KEYS)


@job
def calculation_years(spark: SparkSession, source: Source) -> DataFrame:
    """Count facts by agent and year to show which years have data to request."""
    facts = open_tables(spark, source)["facts"]
    year = F.year("process_date").alias("year")
    return facts.groupBy("agent_id", year).agg(F.count("*").alias("fact_rows"))


@job
def calculation_months(spark: SparkSession, source: Source) -> DataFrame:
    """Count facts by agent and month of year to show when each agent's process is due."""
    facts = open_tables(spark, source)["facts"]
    month = F.month("process_date").alias("month")
    return facts.groupBy("agent_id", month).agg(F.count("*").alias("fact_rows"))


@job
def requested_uploads(spark: SparkSession, source: Source) -> DataFrame:
    """Return all uploads per requested agent and month, including superseded and trial uploads."""
    tables = open_tables(spark, source)
    uploads = tables.in_requested_months("uploads").select(
        *extracts.process_month_keys(), "*"
    )
    return join_to_request_slots(uploads, tables["requests"])


@job
def last_upload_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return the timestamp of each process's latest eligible upload."""
    uploads = open_tables(spark, source)["uploads"]
    return group_max(
        uploads.filter(tariffs.is_eligible_upload()), PROCESS_KEYS, "registered_at"
    )


@job
def final_uploads(spark: SparkSession, source: Source) -> DataFrame:
    """Return all uploads that share the timestamp of their process's latest eligible upload."""
    uploads = open_tables(spark, source)["uploads"]
    return latest_per_group(
        uploads, PROCESS_KEYS, "registered_at", tariffs.is_eligible_upload()
    )


@job
def ordinary_acts(
    spark: SparkSession, source: Source, exact_text: bool = False
) -> DataFrame:
    """Return acts classified as ordinary."""
    return open_tables(spark, source)["acts"].filter(
        tariffs.is_ordinary_act(exact_text)
    )


@job
def act_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Add the resolution label to each act."""
    return open_tables(spark, source)["acts"].withColumn(
        "resolution", tariffs.resolution_label()
    )


@job
def act_label_years(spark: SparkSession, source: Source) -> DataFrame:
    """Add the year text used in each act's label and flag whether it matches the effective year."""
    acts = open_tables(spark, source)["acts"].withColumn(
        "year_text", tariffs.act_year_text()
    )
    year = F.year("effective_date").cast("string")
    return acts.withColumn("is_effective_year", F.col("year_text") == year)


@job
def newest_acts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the acts with the latest effective date for each agent."""
    return latest_per_group(
        open_tables(spark, source)["acts"], ["agent_id"], "effective_date"
    )


@job
def acts_for_requested_years(spark: SparkSession, source: Source) -> DataFrame:
    """Return the candidate acts, of any type, for each requested year's B1 resolution list."""
    tables = open_tables(spark, source)
    years = get_requested_years(tables["requests"])
    return skew_join(extracts.get_latest_acts(tables), years, ["req_year"])


@job
def petitions_between(
    spark: SparkSession,
    source: Source,
    first_day: dt.date = dt.date(2023, 1, 1),
    last_day: dt.date = dt.date(2023, 12, 31),
) -> DataFrame:
    """Return petitions with a process date in the given range, using a parameterised query.

    The range includes all of `last_day`, regardless of the time component of `process_date`.
    """
    return spark.sql(
        """SELECT * FROM {petitions}
        WHERE process_date >= :first_day AND process_date < date_add(:last_day, 1)""",
        args={"first_day": first_day, "last_day": last_day},
        petitions=open_tables(spark, source)["petitions"],
    )


@job
def ordinary_applied_tariffs(spark: SparkSession, source: Source) -> DataFrame:
    """Return applied tariffs set by a regular annual process."""
    return open_tables(spark, source)["applied_tariffs"].filter(
        tariffs.is_ordinary_event()
    )


@job
def residential_applied_tariffs(
    spark: SparkSession, source: Source, exact_text: bool = False
) -> DataFrame:
    """Return applied tariffs for the standard residential class."""
    applied_tariffs = open_tables(spark, source)["applied_tariffs"]
    return applied_tariffs.filter(tariffs.is_residential_class(exact_text))


@job
def network_tariffs_of_code_family(spark: SparkSession, source: Source) -> DataFrame:
    """Return network tariffs in the code family covered by the report."""
    return open_tables(spark, source)["network_tariffs"].filter(
        tariffs.has_network_tariff_code()
    )


@job
def recent_network_tariffs(
    spark: SparkSession, source: Source, year: int = 2023
) -> DataFrame:
    """Return the candidate network tariffs for the requested `year`."""
    years = [year + offset for offset in extracts.RECENT_YEAR_OFFSETS]
    return open_tables(spark, source).in_years("network_tariffs", years)
