"""Parquet tables bucketed and sorted by a join key to avoid shuffles."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class BucketedTable:
    """An external table registered as ``name``, since Spark bucketing requires the catalog."""

    name: str
    folder: str
    schema: StructType
    key: str
    buckets: int
    partition_by: tuple[str, ...] = ()

    def write(self, df: DataFrame) -> None:
        """Write the table and register it in the catalog."""
        # Rebalancing produces roughly one file per bucket, but splits oversized buckets.
        writer = df.hint("rebalance", self.buckets, self.key).write
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer = writer.bucketBy(self.buckets, self.key).sortBy(self.key)
        writer.saveAsTable(self.name, format="parquet", path=self.folder)

    def read_buckets(self, spark: SparkSession) -> DataFrame:
        """Read the table with one task per bucket, registering it in the catalog if needed."""
        if not spark.catalog.tableExists(self.name):
            partition_cols = ", ".join(self.partition_by)
            location = self.folder.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(
                f"CREATE TABLE {self.name} ({self.schema.toDDL()}) USING parquet"
                + (f" PARTITIONED BY ({partition_cols})" if partition_cols else "")
                + f" CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS"
                + f" LOCATION '{location}'"
            )
            if partition_cols:
                spark.catalog.recoverPartitions(self.name)
        return spark.table(self.name).select(*self.schema.names)

    def read_files(self, spark: SparkSession) -> DataFrame:
        """Read the table as plain Parquet, split by size regardless of bucket skew."""
        return (
            spark.read.schema(self.schema)
            .parquet(self.folder)
            .select(*self.schema.names)
        )

    def unregister(self, spark: SparkSession) -> None:
        """Drop the table from the catalog without deleting its data files."""
        spark.sql(f"DROP TABLE IF EXISTS {self.name}")
