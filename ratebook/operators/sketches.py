"""Approximate aggregates with bounded memory usage.

Spark evaluates sketch arguments row by row in interpreted mode, so they are precomputed in a
projection.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.operators.joins import salted_join
from ratebook.storage.scratch import materialize

# 2**14 registers give distinct counts a standard error of 0.8 percent.
HLL_BITS = 14

# Quantile sketches have a relative rank error of at most 1/2000.
QUANTILE_ACCURACY = 2000
_TIE_STEPS = 200


def build_distinct_sketches(
    df: DataFrame, keys: Sequence[str], sketch_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each group's `row_count` and a mergeable HLL sketch per named set of columns.

    Null counts as a value. `xxhash64` skips nulls, so each column's null flag is hashed as well.
    """
    hash_exprs = (
        f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in columns)}) AS {name}"
        for name, columns in sketch_columns.items()
    )
    sketches = (F.hll_sketch_agg(name, HLL_BITS).alias(name) for name in sketch_columns)
    hashed = df.selectExpr(*keys, *hash_exprs)
    return hashed.groupBy(*keys).agg(F.count("*").alias("row_count"), *sketches)


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count from an HLL sketch.

    The estimate of an unmerged sketch depends on insertion order. Merging the sketch with itself
    keeps only the registers, so the estimate depends only on the set of values.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def decimal_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's `row_count` and approximate quantiles, drawn from its actual values.

    Spark's sketch uses doubles, which lose digits of high-precision decimals. The first scan
    therefore only estimates each quantile as a double. The second takes the decimals that cast to
    this double and sketches their small offsets from it, which doubles hold without losing digits.
    The relative rank error is below 0.5 percent. Keys and values must not be null.
    """
    value_type = df.schema[value_col].dataType
    wide_type = f"decimal(37,{value_type.scale})"
    offset_type = f"decimal({value_type.scale + 5},{value_type.scale})"
    df = df.withColumn("_double", F.col(value_col).cast("double"))
    as_double = F.col("_double")
    sketch = F.percentile_approx(
        as_double, list(probabilities.values()), QUANTILE_ACCURACY
    )
    # Materialize so the size is known when the join is planned, which avoids shuffling `df`.
    coarse_quantiles = materialize(df.groupBy(*keys).agg(sketch.alias("_coarse")))
    probability_grid = F.expr(
        f"array({', '.join(f'{i / _TIE_STEPS}D' for i in range(_TIE_STEPS + 1))})"
    )

    aggregates, quantiles = [], []
    for index, (name, probability) in enumerate(probabilities.items()):
        estimate = F.col("_coarse")[index]
        offset = F.when(
            as_double == estimate, F.col(value_col) - estimate.cast(wide_type)
        ).cast("double")
        aggregates.append(
            F.struct(
                F.max(estimate).cast(wide_type).alias("base"),
                F.count_if(as_double < estimate).alias("below"),
                F.count_if(as_double == estimate).alias("tied"),
                F.percentile_approx(offset, probability_grid, QUANTILE_ACCURACY).alias(
                    "offsets"
                ),
            ).alias(name)
        )
        stats = F.col(name)
        tie_fraction = (probability * F.col("row_count") - stats.below) / stats.tied
        grid_index = F.round(
            F.greatest(F.least(tie_fraction, F.lit(1)), F.lit(0)) * _TIE_STEPS
        )
        refined_quantile = stats.base + F.get(
            stats.offsets, grid_index.cast("int")
        ).cast(offset_type)
        quantiles.append(refined_quantile.cast(value_type).alias(name))

    return (
        salted_join(df, coarse_quantiles, keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"), *aggregates)
        .select(*keys, "row_count", *quantiles)
    )
