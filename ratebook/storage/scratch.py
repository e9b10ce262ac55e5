"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

SCRATCH_DIR_CONF_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under the shared folder that the session names in `spark.checkpoint.dir`.

    Only a session that runs on a single machine may leave the setting out.
    """
    root = (
        spark.conf.get(SCRATCH_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {SCRATCH_DIR_CONF_KEY} to a folder that all executors share"
            )
        root = _get_local_scratch_root()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage like a checkpoint. It also gives the optimizer accurate size
    statistics, whereas a checkpoint inherits estimates that multiply with every join in a loop.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="ratebook-")
