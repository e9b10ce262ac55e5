"""Label lookups for the twelve code dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.operators.joins import skew_join
from ratebook.sources.schemas import CODE_LABELS
from ratebook.sources.tables import InputTables

_PADDING = " \t\N{NO-BREAK SPACE}"


class CodeLabels:
    """Label lookup backed by the optional `code_labels` table.

    If a code has several labels, the most frequent non-blank one is used. Ties are broken by
    ascending code point order.
    """

    def __init__(self, tables: InputTables):
        self._words = None
        if CODE_LABELS.name in tables:
            self._words = (
                tables[CODE_LABELS.name]
                .groupBy(
                    "dimension", "code", F.btrim("label", F.lit(_PADDING)).alias("word")
                )
                .count()
                .filter(F.col("word") != "")
                .groupBy("dimension", "code")
                .agg(F.min(F.struct(-F.col("count"), "word"))["word"].alias("word"))
            )

    def describe(self, df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
        """Add a `label` column describing each row's codes, or null if none of them has a label."""
        if self._words is None:
            return df.withColumn("label", F.lit(None).cast("string"))
        labeled_df, parts = df, []
        for dimension in dimensions:
            lookup_df = self._words.filter(F.col("dimension") == dimension).select(
                F.col("code").alias(dimension), F.col("word").alias(f"_{dimension}")
            )
            labeled_df = skew_join(labeled_df, lookup_df, [dimension], "left")
            parts.append(
                F.coalesce(
                    f"_{dimension}", F.format_string(f"{dimension} %d", dimension)
                )
            )
        has_label = F.coalesce(
            *(f"_{dimension}" for dimension in dimensions)
        ).isNotNull()
        label = F.when(has_label, F.concat_ws(" / ", *parts))
        return labeled_df.select(*df.columns, label.alias("label"))
