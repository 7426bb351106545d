"""Tables that a job writes in the cluster's shared folder while it runs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyline.config import bounded_batches, work_folder

class Scratch:
    """Intermediate tables of one run.

    Written tables cut the lineage: after the loss of an executor only the
    tasks that it ran are repeated. ``clear`` removes what ``save`` and
    ``save_grouped`` wrote; tables from ``keep`` stay, for the caller to read.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.purpose = purpose
        self.folders: list[str] = []
        self.tables: list[str] = []
        bounded_batches(spark)

    def keep(self, df: DataFrame) -> DataFrame:
        """Writes a table that outlives the run."""
        path = work_folder(self.spark, self.purpose)
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def save(self, df: DataFrame) -> DataFrame:
        """Writes an intermediate table."""
        path = work_folder(self.spark, self.purpose)
        self.folders.append(path)
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def save_grouped(self, df: DataFrame, key: str) -> DataFrame:
        """Writes an intermediate table in buckets of ``key``, so that grouping by it moves no rows again."""
        path = work_folder(self.spark, self.purpose)
        name = f"{self.purpose}_{uuid.uuid4().hex}"
        self.folders.append(path)
        self.tables.append(name)
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        (df.write.format("parquet").option("path", path).option("compression", "zstd")
           .bucketBy(buckets, key).sortBy(key).saveAsTable(name))
        return self.spark.table(name)

    def clear(self) -> None:
        for name in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        for folder in self.folders:
            path = hadoop.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self.folders, self.tables = [], []
