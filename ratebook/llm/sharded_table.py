"""A table hash-partitioned on one column for efficient lookups of small key sets."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.operators.joins import salted_join


@dataclass(frozen=True)
class ShardedTable:
    """A table of `stored` rows, sharded into `folder` partitions by `key` hash, plus `recent` rows.

    Updates return a new table without writing anything. Input DataFrames should be materialized so
    that Spark has accurate size statistics and broadcasts small ones instead of shuffling this table.
    """

    key: str
    stored: DataFrame
    recent: DataFrame
    folders: int = 0

    @classmethod
    def empty(cls, spark: SparkSession, key: str, schema: str) -> "ShardedTable":
        """Create an empty table."""
        empty_df = spark.createDataFrame([], schema).limit(0)
        return cls(key, empty_df.withColumn("folder", F.lit(0)), empty_df)

    def load(self, path: str, n_shards: int) -> "ShardedTable":
        """Load a table with this key and schema. `n_shards` must match the value used in `save`."""
        stored = self.stored.sparkSession.read.schema(self.stored.schema).parquet(path)
        return ShardedTable(self.key, stored, self.recent.limit(0), n_shards)

    def save(self, path: str, n_shards: int) -> None:
        """Write all rows to a new path. Stored rows are shuffled only if `n_shards` changes."""
        same_layout = n_shards == self.folders
        df = (self.recent if same_layout else self.rows).withColumn(
            "folder", self._folder(n_shards)
        )
        df = df.hint("rebalance", "folder")
        if same_layout:
            df = df.unionByName(self.stored)
        df.write.partitionBy("folder").parquet(path)

    @property
    def rows(self) -> DataFrame:
        """The union of the stored and recent rows."""
        return self.stored.drop("folder").unionByName(self.recent)

    def near(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the rows matching `keys`, pruning unrelated partitions."""
        if not self.folders:
            return self.rows
        shards = keys.select(self._folder(self.folders)).distinct().collect()
        in_list = ", ".join(str(shard) for (shard,) in shards) or "NULL"
        return replace(self, stored=self.stored.filter(f"folder IN ({in_list})")).rows

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return exactly the rows whose key appears in `keys`."""
        distinct_keys = keys.select(self.key).distinct()
        return salted_join(self.near(keys), distinct_keys, [self.key], "left_semi")

    def plus(self, df: DataFrame) -> "ShardedTable":
        """Return a new table with the rows of `df` appended."""
        return replace(self, recent=self.recent.unionByName(df))

    def without(self, keys: DataFrame, join_key: str) -> "ShardedTable":
        """Return a new table excluding the rows that match `keys` on `join_key`."""
        stored, recent = (
            df.join(keys.select(join_key), join_key, "left_anti").select(df.columns)
            for df in (self.stored, self.recent)
        )
        return replace(self, stored=stored, recent=recent)

    def _folder(self, n_shards: int) -> Column:
        return F.pmod(F.hash(self.key), F.lit(n_shards))
