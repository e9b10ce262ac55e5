"""Clustering of agents into peer groups by the composition of their financial components."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.catalog import job
from ratebook.functions.numbers import ratio, sum_or_zero
from ratebook.models.features import repartition_deterministically
from ratebook.plans.financial import get_financial_lines
from ratebook.sources.tables import Source
from ratebook.storage.scratch import materialize

# Tariff groups with their own share column. All others are combined in `share_other`.
MAIN_TARIFF_GROUPS = (1, 2, 3, 4)


@job
def agent_peer_groups(
    spark: SparkSession, source: Source, groups: int = 4
) -> DataFrame:
    """Cluster agents by the distribution of their financial components across tariff groups.

    Shares are computed from absolute current amounts over all years, so they are independent of
    agent size. The k-means clusters are numbered from 0 in the sort order of their centroids.
    """
    shares = materialize(
        _compute_tariff_group_shares(get_financial_lines(spark, source))
    )
    if len(shares.drop("agent_id").distinct().take(2)) < 2:
        # There is nothing to cluster, and k-means fails on a single point.
        return shares.withColumn("peer_group", F.lit(0))
    features = array_to_vector(F.array(*shares.drop("agent_id").columns))
    features_df = shares.withColumn("features", features)
    model = KMeans(k=groups, seed=1, tol=1e-3).fit(
        repartition_deterministically(features_df, ["agent_id"])
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    group_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    peer_group = F.get(group_ids, "prediction").alias("peer_group")
    return model.transform(features_df).select(*shares.columns, peer_group)


def _compute_tariff_group_shares(lines: DataFrame) -> DataFrame:
    tariff_group = F.col("tariff_group")
    abs_amount = F.abs("amount")
    group_conditions = {
        f"share_{code}": tariff_group == code for code in MAIN_TARIFF_GROUPS
    }
    group_conditions["share_other"] = ~tariff_group.isin(*MAIN_TARIFF_GROUPS)
    share_cols = (
        ratio(sum_or_zero(F.when(in_group, abs_amount)), F.sum(abs_amount)).alias(name)
        for name, in_group in group_conditions.items()
    )
    return lines.filter(abs_amount > 0).groupBy("agent_id").agg(*share_cols)
