"""Helpers to create a Spark session, inspect its sizing and run actions concurrently."""

import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

DEFAULT_SPARK_CONF = {
    # Joins and writes rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A report generates more classes than the default codegen cache holds, and streams reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Several off-heap copies of an Arrow batch are held while it is sent to a Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.ui.enabled": "false",
}

_SIZE_PATTERN = re.compile(r"(-?[\d.]+(?:E\+\d+)?) *([KMGTPE]?)", re.IGNORECASE)
_SIZE_PREFIXES = ("", "K", "M", "G", "T", "P", "E")


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and sizing come from spark-submit unless specified."""
    builder = SparkSession.builder.appName("ratebook").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast threshold."""
    spark = df.sparkSession
    ((plan,),) = spark.sql("EXPLAIN COST SELECT * FROM {rows}", rows=df).collect()
    estimate = re.search(r"Statistics\(sizeInBytes=(.*)", plan)[1]
    return _parse_size_bytes(estimate) <= _parse_size_bytes(
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )


def run_concurrently(
    spark: SparkSession, names: Iterable[str], action: Callable[[str], T]
) -> dict[str, T]:
    """Run one Spark action per name concurrently, so small tables don't wait for large ones.

    Actions inherit the caller's job group. Any failure is raised after all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}


def _parse_size_bytes(size: str) -> float:
    """Parse a size from a Spark config or query plan, such as `10m` or `1.5 GiB`, into bytes."""
    number, prefix = _SIZE_PATTERN.search(size).groups()
    return float(number) * 1024 ** _SIZE_PREFIXES.index(prefix.upper())
