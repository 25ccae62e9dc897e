"""Table access for the jobs: declared schemas, Parquet by default, CSV on request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.tables import read_table


def load(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, data_dir, name, fmt)
