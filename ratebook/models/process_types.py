"""Process type classification based on calculation activity."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratebook.catalog import job
from ratebook.functions.logic import all_not_null
from ratebook.functions.numbers import ratio
from ratebook.functions.tariffs import days_until_process_date
from ratebook.functions.text import normalize_text
from ratebook.models.features import (
    repartition_deterministically,
    build_upload_features,
)
from ratebook.operators.joins import salted_join, skew_join
from ratebook.sources.schemas import CODE_KEYS, PROCESS_KEYS
from ratebook.sources.tables import Source, open_tables
from ratebook.storage.scratch import materialize

# Types are free text with unbounded cardinality, but a random forest supports few classes. The most
# frequent types each get a dedicated class, and the rest are hashed into as many extra classes.
# Classes only guide the tree splits; the leaves vote on the original types.
MAX_DEDICATED_CLASSES = 32

# Effort features, which are also included as a ratio to the agent's average.
EFFORT_FEATURES = (
    "facts",
    "lines",
    "most_revisions",
    "first_fact_lead",
    "uploads",
    "first_upload_lead",
)

# With many classes, entropy gives balanced splits whereas Gini separates one class at a time. A
# high bin count lets a split isolate a rare class.
RANDOM_FOREST_PARAMS = {
    "numTrees": 20,
    "maxDepth": 9,
    "maxBins": 128,
    "minInstancesPerNode": 3,
    "impurity": "entropy",
    "featureSubsetStrategy": "0.5",
}
LEAF_KEYS = ("tree", "leaf")


@job
def process_type_prediction(
    spark: SparkSession, source: Source, year: int = 2024
) -> DataFrame:
    """Predict the type of each process from `year` onward, alongside the type in its petitions.

    Use this to impute missing types and spot mislabelled ones. A random forest is trained on all
    earlier processes whose petitions agree on a type, including rare types. Features come only from
    facts and uploads: a full review has more uploads over a longer period, while an extraordinary
    review is small and outside the agent's usual schedule. Each leaf that a process reaches votes
    with the type distribution of its training examples.
    """
    tables = open_tables(spark, source)
    features_df = _with_features(
        _summarize_processes(tables["facts"], tables["uploads"])
    )
    labelled_df = features_df.join(
        _get_unambiguous_types(tables["petitions"]), list(PROCESS_KEYS), "left"
    )
    processes = materialize(labelled_df).withColumn(
        "features", array_to_vector("features")
    )
    in_training_period = F.year("process_date") < year
    training_df = processes.filter(in_training_period)
    scoring_df = processes.filter(~in_training_period)

    examples, classes = _encode_class_labels(
        training_df.filter(all_not_null("stated_type"))
    )
    if not classes:
        return scoring_df.select(
            *PROCESS_KEYS,
            "stated_type",
            F.lit(None).cast("string").alias("predicted_type")
        )
    classifier = RandomForestClassifier(
        **RANDOM_FOREST_PARAMS, leafCol="leaves", seed=1
    )
    model = classifier.fit(repartition_deterministically(examples, PROCESS_KEYS))

    def assign_leaves(df: DataFrame) -> DataFrame:
        leaves = F.posexplode(vector_to_array("leaves")).alias(*LEAF_KEYS)
        return model.transform(df).select(*PROCESS_KEYS, "stated_type", leaves)

    type_counts = (
        assign_leaves(examples)
        .groupBy(*LEAF_KEYS, F.col("stated_type").alias("type"))
        .count()
    )
    type_counts = materialize(type_counts)
    leaf_sizes = type_counts.groupBy(*LEAF_KEYS).agg(F.sum("count").alias("size"))
    # Cast votes to decimal so their sum does not depend on row order.
    vote_weight = (F.col("count") / F.col("size")).cast("decimal(13,12)")
    votes = materialize(
        skew_join(type_counts, leaf_sizes, LEAF_KEYS).select(
            *LEAF_KEYS, "type", vote_weight.alias("vote")
        )
    )
    return (
        salted_join(assign_leaves(scoring_df), votes, LEAF_KEYS)
        .groupBy(*PROCESS_KEYS, "stated_type", "type")
        .agg(F.sum("vote").alias("votes"))
        .groupBy(*PROCESS_KEYS, "stated_type")
        .agg(F.max(F.struct("votes", "type"))["type"].alias("predicted_type"))
    )


def _get_unambiguous_types(petitions: DataFrame) -> DataFrame:
    """Return each process's stated type, or null if its petitions disagree."""
    normalized_type = normalize_text("process_type")
    unambiguous_type = F.when(
        F.min(normalized_type) == F.max(normalized_type), F.min(normalized_type)
    )
    return petitions.groupBy(*PROCESS_KEYS).agg(unambiguous_type.alias("stated_type"))


def _encode_class_labels(examples: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the examples with a class index in `label`, and the types with a dedicated class."""
    type_counts = (
        examples.groupBy("stated_type").count().orderBy(F.desc("count"), "stated_type")
    )
    top_types = [row.stated_type for row in type_counts.take(MAX_DEDICATED_CLASSES)]
    dedicated_label = (
        F.array_position(F.lit(top_types).cast("array<string>"), F.col("stated_type"))
        - 1
    )
    hashed_label = MAX_DEDICATED_CLASSES + F.pmod(
        F.xxhash64("stated_type"), F.lit(MAX_DEDICATED_CLASSES)
    )
    return (
        examples.withColumn(
            "label",
            F.when(dedicated_label >= 0, dedicated_label).otherwise(hashed_label),
        ),
        top_types,
    )


def _summarize_processes(facts: DataFrame, uploads: DataFrame) -> DataFrame:
    """Aggregate size and timing metrics per process."""
    return (
        facts.filter(all_not_null(*PROCESS_KEYS))
        .groupBy(*PROCESS_KEYS, F.xxhash64(*CODE_KEYS))
        .agg(
            F.count("*").alias("revisions"),
            F.max(days_until_process_date()).alias("lead"),
        )
        .groupBy(*PROCESS_KEYS)
        .agg(
            F.sum("revisions").alias("facts"),
            F.count("*").alias("lines"),
            F.max("revisions").alias("most_revisions"),
            F.avg("revisions").alias("mean_revisions"),
            F.max("lead").alias("first_fact_lead"),
        )
        .join(
            build_upload_features(uploads).drop("upload_at"), list(PROCESS_KEYS), "left"
        )
    )


def _with_features(processes: DataFrame) -> DataFrame:
    """Build a `features` array per process. Window partitions hold only one row per date."""
    agent_window = Window.partitionBy("agent_id")
    agent_month_window = Window.partitionBy("agent_id", F.month("process_date"))
    previous_date = F.lag("process_date").over(agent_window.orderBy("process_date"))
    features = [
        *map(F.col, processes.drop(*PROCESS_KEYS).columns),
        *(ratio(name, F.avg(name).over(agent_window)) for name in EFFORT_FEATURES),
        ratio(F.count("*").over(agent_month_window), F.count("*").over(agent_window)),
        F.datediff("process_date", previous_date),
    ]
    imputed_features = (
        F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features
    )
    return processes.select(*PROCESS_KEYS, F.array(*imputed_features).alias("features"))
