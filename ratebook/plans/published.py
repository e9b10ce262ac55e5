"""Benchmarks of the published tariffs across agents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.catalog import job
from ratebook.functions.logic import all_not_null
from ratebook.functions.numbers import ratio
from ratebook.functions.tariffs import full_tariff, is_ordinary_event
from ratebook.functions.text import normalize_text
from ratebook.operators.ranking import exact_median
from ratebook.sources.tables import Source, open_tables

CLASS_TEXT_COLUMNS = ("tariff_base", "subgroup_name", "modality")
TARIFF_CLASS_KEYS = ("ref_year", *CLASS_TEXT_COLUMNS)


@job
def tariff_class_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the ordinary published tariffs by year, tariff base, subgroup and modality.

    Exact duplicate rows are dropped, and grouping ignores case and trailing spaces. Each total is
    TUSD plus TE, and the median total is exact.
    """
    tariffs = (
        open_tables(spark, source)["applied_tariffs"]
        .filter(
            is_ordinary_event()
            & all_not_null("agent_id", *TARIFF_CLASS_KEYS, "tusd", "te")
        )
        .distinct()
        .withColumns(
            {
                **{name: normalize_text(name) for name in CLASS_TEXT_COLUMNS},
                "total": full_tariff(),
            }
        )
    )
    class_stats = tariffs.groupBy(*TARIFF_CLASS_KEYS).agg(
        F.count("*").alias("tariff_count"),
        F.count_distinct("agent_id").alias("agent_count"),
        ratio(F.sum("tusd"), F.count("*")).alias("mean_tusd"),
        ratio(F.sum("te"), F.count("*")).alias("mean_te"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
    )
    medians = exact_median(tariffs, TARIFF_CLASS_KEYS, "total", "median_total")
    return class_stats.join(medians, list(TARIFF_CLASS_KEYS)).select(
        *class_stats.drop("max_total").columns, "median_total", "max_total"
    )
