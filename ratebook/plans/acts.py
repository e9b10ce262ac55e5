"""Jobs for the resolutions that put tariffs into effect."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratebook.catalog import job
from ratebook.functions.logic import all_not_null
from ratebook.functions.tariffs import is_ordinary_act, resolution_label
from ratebook.operators.joins import salted_join
from ratebook.sources.schemas import LINE_KEYS, PROCESS_KEYS
from ratebook.sources.tables import Source, open_tables


def label_acts(acts: DataFrame) -> DataFrame:
    """Return each act's type and `resolution` label, keyed by the process that it closes."""
    return acts.select(
        "agent_id",
        F.col("effective_date").alias("process_date"),
        "act_type",
        resolution_label().alias("resolution"),
    ).filter(all_not_null(*PROCESS_KEYS))


@job
def facts_with_resolutions(spark: SparkSession, source: Source) -> DataFrame:
    """Join each fact to every act that took effect for its agent on its process date."""
    tables = open_tables(spark, source)
    facts = tables["facts"].select(*LINE_KEYS, "amount")
    return salted_join(facts, label_acts(tables["acts"]), PROCESS_KEYS)


@job
def resolution_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Build contiguous validity periods from each agent's acts.

    A period runs from one effective date (inclusive) to the agent's next one (exclusive). It lists
    the distinct labels of its acts and flags whether any of them is an ordinary act.
    """
    acts_by_date = (
        label_acts(open_tables(spark, source)["acts"])
        .groupBy("agent_id", F.col("process_date").alias("valid_from"))
        .agg(
            F.array_join(F.sort_array(F.collect_set("resolution")), "; ").alias(
                "resolutions"
            ),
            F.bool_or(is_ordinary_act()).alias("ordinary"),
        )
    )
    # Each agent has one row per date, so the date range bounds the window partition size.
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("agent_id").orderBy("valid_from")
    )
    return acts_by_date.select(
        "agent_id",
        "valid_from",
        next_valid_from.alias("valid_until"),
        "resolutions",
        "ordinary",
    )
