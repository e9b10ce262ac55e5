"""Feature engineering and training data preparation shared across models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.logic import is_not_true, all_not_null
from ratebook.functions.tariffs import days_until_process_date, is_eligible_upload
from ratebook.sources.schemas import PROCESS_KEYS


def build_upload_features(uploads: DataFrame) -> DataFrame:
    """Aggregate upload counts, lead times and the max eligible version and timestamp per process."""
    is_eligible = is_eligible_upload()
    return (
        uploads.filter(all_not_null(*PROCESS_KEYS))
        .groupBy(*PROCESS_KEYS)
        .agg(
            F.count("*").alias("uploads"),
            F.count_if(is_not_true(is_eligible)).alias("trial_uploads"),
            F.max(F.when(is_eligible, F.col("version"))).alias("top_version"),
            F.max(days_until_process_date()).alias("first_upload_lead"),
            F.min(days_until_process_date()).alias("last_upload_lead"),
            F.max(F.when(is_eligible, F.col("registered_at"))).alias("upload_at"),
        )
    )


def repartition_deterministically(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by unique keys to the default parallelism and sort within each partition.

    Estimators sample by row position, so a seed only reproduces a model if the rows arrive in the
    same order regardless of the upstream query plan.
    """
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
