"""Align unrelated tables side by side in a worksheet layout."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.operators.joins import union_all


def align_blocks(blocks: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Align blocks on `keys`, which must be unique within each block.

    Non-key columns are renamed to `<block>__<column>` and are null where the block has no matching
    row. The result is equivalent to a chain of full outer joins but needs only one shuffle.
    """
    value_cols = {
        name: [column for column in block.columns if column not in keys]
        for name, block in blocks.items()
    }
    unioned = union_all(
        block.select(*keys, F.struct(*value_cols[name]).alias(name))
        for name, block in blocks.items()
    )
    aligned = unioned.groupBy(*keys).agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in blocks)
    )
    return aligned.selectExpr(
        *keys,
        *(
            f"{name}.{column} AS {name}__{column}"
            for name in value_cols
            for column in value_cols[name]
        ),
    )
