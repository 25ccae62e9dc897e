"""Intermediate tables of one job, kept in the shared folder so that they outlive executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import work_dir


class Store:
    """Writes tables into a fresh folder and reads them back, which also cuts lineage."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = work_dir(spark, job)
        self.written: set[str] = set()

    def save(self, name: str, df: DataFrame, by: str | None = None) -> DataFrame:
        """Write ``df``, in a folder for each value of the last column if ``by`` names it, and read it back."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path, partitionBy=by)
        self.written.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this store wrote and nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        for path in (f"{self.folder}/{name}" for name in names):
            if path in self.written:
                where = jvm.org.apache.hadoop.fs.Path(path)
                where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)
                self.written.remove(path)
