"""Intermediate tables in the session's shared folder.

A table written there cuts the lineage of an iterative job and survives lost
executors, because every executor and the driver can reach the folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from spendlens.sources.store import shared_folder


class Scratch:
    """One run's own folder of tables; it removes only tables that it wrote itself."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{shared_folder(spark)}/llm-{job}-{uuid.uuid4().hex}"
        self._written: list[str] = []

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write df as Parquet and return the stored table."""
        path = f"{self.root}/{name}-{len(self._written)}"
        df.write.parquet(path)
        self._written.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_tables(self) -> None:
        """Remove the tables written so far; call it once nothing reads them any more."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        while self._written:
            path = jvm.org.apache.hadoop.fs.Path(self._written.pop())
            path.getFileSystem(conf).delete(path, True)
