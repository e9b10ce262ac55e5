"""Network tariffs and the agent dependency graph derived from them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratebook.catalog import job
from ratebook.functions.logic import all_not_null
from ratebook.functions.numbers import percent_change
from ratebook.functions.periods import previous_year
from ratebook.functions.tariffs import is_reported_network_tariff
from ratebook.operators.graph import connected_components, shortest_hops
from ratebook.sources.tables import Source, open_tables

# Key columns of a tariff that one agent pays to use another agent's network.
CONNECTION_KEYS = ("tariff_agent_id", "agent_id", "subgroup", "time_band")


@job
def network_tariff_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the year-over-year change of each reported network tariff.

    If a year has both an original row and a correction, the higher tariff is used.
    """
    yearly_tariffs = (
        open_tables(spark, source)["network_tariffs"]
        .filter(
            all_not_null(*CONNECTION_KEYS, "ref_year", "tariff")
            & is_reported_network_tariff()
        )
        .groupBy(*CONNECTION_KEYS, "ref_year")
        .agg(F.max("tariff").alias("tariff"))
    )
    connection_window = Window.partitionBy(*CONNECTION_KEYS).orderBy("ref_year")
    is_consecutive_year = F.lag("ref_year").over(connection_window) == previous_year(
        "ref_year"
    )
    return yearly_tariffs.withColumn(
        "prior_tariff",
        F.when(is_consecutive_year, F.lag("tariff").over(connection_window)),
    ).withColumn("change_pct", percent_change("tariff", "prior_tariff"))


@job
def supply_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group agents into connected components of the tariff graph, ignoring year and direction.

    Processes within a group affect each other. The group id is the group's smallest agent id.
    """
    components = connected_components(_build_network_edges(spark, source))
    return components.selectExpr(
        "node AS agent_id", "component AS group_id", "size AS group_size"
    )


@job
def upstream_networks(spark: SparkSession, source: Source) -> DataFrame:
    """Find all upstream network owners per agent and year, with the minimum hop count to each."""
    paths = shortest_hops(_build_network_edges(spark, source), ["ref_year"])
    return paths.withColumnsRenamed(
        {"source": "tariff_agent_id", "target": "upstream_id"}
    )


def _build_network_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Build directed edges from each network user to the network's owner."""
    tariffs = open_tables(spark, source)["network_tariffs"]
    return tariffs.selectExpr(
        "ref_year", "tariff_agent_id AS source", "agent_id AS target"
    )
