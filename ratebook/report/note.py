"""Table and chart data for each request's draft technical note."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook import rules
from ratebook.catalog import job
from ratebook.functions.numbers import TOTAL_TYPE, as_column
from ratebook.functions.periods import month_number
from ratebook.operators.joins import skew_join, union_all
from ratebook.plans import extracts, financial, residential
from ratebook.plans.requests import (
    AGENT_MONTH_KEYS,
    STATUS_VALID,
    get_populated_slots,
    with_status,
)
from ratebook.plans.revisions import current_amounts
from ratebook.sources.labels import CodeLabels
from ratebook.sources.tables import Source, InputTables, open_tables
from ratebook.storage.scratch import materialize

# Schema shared by all sections. Columns that a section does not use are null.
CELL_COLUMNS = {
    "item": "string",
    "period": "date",
    "value": TOTAL_TYPE,
    "prior_value": TOTAL_TYPE,
    "percent": "double",
    "remark": "string",
    "label": "string",
}
CHART_SECTIONS = ("b1_history", "top_financial_components")


@job
def technical_note_dataset(spark: SparkSession, source: Source) -> DataFrame:
    """Build all tables and chart series for each valid request's technical note.

    The result is a long-format table that a document template filters by `request_id` and
    `section`. Agents are deduplicated within each request. The sections are:

    petitions                  the year's letters (remark), by process type (item)
    calculation_version        the latest upload's version (item) and date
    b1_headline                the new B1 tariff, prior-year tariff and percentage change
    b1_ranking                 the tariff, its rank (remark) and its percentage of the mean
    b1_history                 chart: the tariff of each process up to the requested month
    component_variation        each item's total, prior-year total and percentage change
    top_financial_components   chart: the largest components and their percentage shares
    financial_by_tariff_group  totals across all requested agents (agent_id is null)
    network_tariffs            the tariffs paid to other agents, with their year (remark)

    If the source has a `code_labels` table, `label` contains descriptions of the item's codes.
    """
    tables = open_tables(spark, source).checked()
    valid_requests = (
        with_status(tables["requests"])
        .filter(F.col("status") == STATUS_VALID)
        .drop("status")
    )
    tables = tables.replacing(requests=materialize(valid_requests))
    request_agents = (
        get_populated_slots(tables["requests"])
        .select("request_id", *AGENT_MONTH_KEYS)
        .distinct()
    )
    request_agents = request_agents.withColumnRenamed("listed_agent", "agent_id")
    # Scan the fact table only twice; all sections reuse these two much smaller results.
    lines = materialize(_get_recent_lines(tables, request_agents))
    b1_tables = tables.replacing(facts=materialize(tables.facts_passing(rules.B1)))
    report_lines = lines.filter(tables.profiles.passes(rules.GENERAL))
    components = lines.filter(tables.profiles.passes(rules.FINANCIAL))
    labels = CodeLabels(tables)

    process_sections = _build_process_sections(report_lines, components, labels)
    sections = [
        _build_yearly_sections(b1_tables).join(
            request_agents, ["agent_id", "req_year"]
        ),
        process_sections.join(request_agents, ["agent_id", "req_year", "req_month"]),
        _build_history_section(b1_tables, request_agents),
        _build_headline_section(b1_tables),
        _build_tariff_group_section(components, tables["requests"], labels),
    ]
    kind = F.when(F.col("section").isin(*CHART_SECTIONS), "chart").otherwise("table")
    note = union_all(sections).withColumn("kind", kind)
    return note.select("request_id", "section", "kind", "agent_id", *CELL_COLUMNS)


def _get_recent_lines(tables: InputTables, request_agents: DataFrame) -> DataFrame:
    """Return the requested agents' general and financial lines for requested and prior years."""
    is_reported, is_financial = map(
        tables.profiles.passes, (rules.GENERAL, rules.FINANCIAL)
    )
    recent_facts = tables.in_requested_years("facts", extracts.RECENT_YEAR_OFFSETS)
    lines = current_amounts(recent_facts.filter(is_reported | is_financial))
    return skew_join(
        lines, request_agents.select("agent_id").distinct(), ["agent_id"], "left_semi"
    )


def _section_columns(section: str, **columns: Column | str) -> list[Column]:
    """Build a section's select list, casting each column to its type in `CELL_COLUMNS`."""
    typed_columns = (
        as_column(value).cast(CELL_COLUMNS[name]).alias(name)
        for name, value in columns.items()
    )
    return [F.lit(section).alias("section"), *typed_columns]


def _build_yearly_sections(tables: InputTables) -> DataFrame:
    """Build the sections keyed by agent and requested year."""
    keys = [F.col("listed_agent").alias("agent_id"), "req_year"]
    petition_cols = _section_columns("petitions", item="process_type", remark="letter")
    version_cols = _section_columns(
        "calculation_version", item="version", period="registered_at"
    )
    network_cols = _section_columns(
        "network_tariffs",
        item=F.format_string(
            "owner %s, subgroup %s, band %s", "agent_id", "subgroup", "time_band"
        ),
        value="tariff",
        remark="ref_year",
    )
    ranking_cols = _section_columns(
        "b1_ranking",
        value="amount",
        percent=100 * F.col("ratio_to_mean"),
        remark=F.format_string("%d of %d", "tariff_rank", "agent_count"),
    )
    return union_all(
        [
            extracts.build_petition_lookup(tables).select(*keys, *petition_cols),
            extracts.build_upload_lookup(tables).select(*keys, *version_cols),
            extracts.build_network_tariff_lookup(tables).select(*keys, *network_cols),
            residential.b1_ranking(tables.spark, tables).select(
                "agent_id", "req_year", *ranking_cols
            ),
        ]
    ).distinct()


def _build_process_sections(
    report_lines: DataFrame, components: DataFrame, labels: CodeLabels
) -> DataFrame:
    """Build the process-level sections from the general and financial lines."""
    keys = ["agent_id", *extracts.process_month_keys()]
    variation_cols = _section_columns(
        "component_variation",
        item=F.format_string("nature %d, detail %d, unit %d", *financial.ITEM_KEYS),
        period="process_date",
        value="total",
        prior_value="prior_total",
        percent="change_pct",
    )
    top_cols = _section_columns(
        "top_financial_components",
        item=F.format_string("component %d", "det3"),
        period="process_date",
        value="total",
        percent=100 * F.col("share"),
        remark="position",
    )
    items = labels.describe(
        financial.compute_item_variation(report_lines), financial.ITEM_KEYS
    )
    top_components = labels.describe(
        financial.rank_top_components(components), ["det3"]
    )
    return union_all(
        [
            items.select(*keys, *variation_cols, "label"),
            top_components.select(*keys, *top_cols, "label"),
        ]
    )


def _build_history_section(tables: InputTables, request_agents: DataFrame) -> DataFrame:
    columns = _section_columns(
        "b1_history",
        period="process_date",
        value="amount",
        prior_value="previous_amount",
        percent="change_pct",
    )
    requested_month = 12 * F.col("req_year").cast("bigint") + F.col("req_month") - 1
    return (
        skew_join(
            request_agents, residential.b1_history(tables.spark, tables), ["agent_id"]
        )
        .filter(month_number("process_date") <= requested_month)
        .select("request_id", "agent_id", *columns)
    )


def _build_headline_section(tables: InputTables) -> DataFrame:
    columns = _section_columns(
        "b1_headline",
        value="new_tariff",
        prior_value="prior_tariff",
        percent="change_pct",
    )
    changes = residential.b1_tariff_change(tables.spark, tables)
    return changes.select("request_id", "agent_id", *columns).distinct()


def _build_tariff_group_section(
    components: DataFrame, requests: DataFrame, labels: CodeLabels
) -> DataFrame:
    crosstab = financial.pivot_by_tariff_group(components, requests).drop("agent_count")
    totals = crosstab.unpivot(
        ["request_id", "det3"], None, "heading", "amount"
    ).dropna()
    item = F.format_string("component %d, %s", "det3", "heading")
    return labels.describe(totals, ["det3"]).select(
        "request_id",
        *_section_columns("financial_by_tariff_group", item=item, value="amount"),
        "label"
    )
