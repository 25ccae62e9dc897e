"""Table scans and sinks.

Scans take a declared schema so that Parquet files are read with the expected
types and CSV files are never sampled for inference.  Column pruning and filter
pushdown are left to Catalyst: callers select what they need after the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.schemas import SCHEMAS

#: CSV dialect that round-trips arbitrary text: RFC 4180 quoting with doubled
#: quotes, blanks preserved, embedded newlines allowed, null written as an empty
#: field and the empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "nullValue": "",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    suffix = "csv" if fmt == "csv" else "parquet"
    return f"{folder.rstrip('/')}/{name}.{suffix}"


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet",
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``folder`` as Parquet, or as CSV with a header row."""
    schema = schema or SCHEMAS.get(name)
    path = table_path(folder, name, fmt)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    reader = spark.read
    df = reader.parquet(path)
    if schema is None:
        return df
    # Parquet carries its own types; align to the declared ones by name so a file
    # written with narrower integers still yields the declared schema.
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


#: Placeholder the reader gives a quoted empty field, so that it is not confused
#: with the unquoted empty field that stands for null; mapped back to "".
EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None, unreadable: str | None = None,
             line_ends: bool = True) -> DataFrame:
    """CSV with a header row.  A record that doesn't fit ``schema`` stops the job, or goes whole into the
    column named ``unreadable``, which is null for all others.

    Without ``line_ends`` no field may hold a line end; a large file is then read by many tasks, where
    otherwise each file is one task."""
    reader = spark.read.options(**CSV_OPTIONS).option("emptyValue", EMPTY_MARK).option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS][.SSS]").option("multiLine", line_ends)
    if unreadable:
        schema = T.StructType([*schema.fields, T.StructField(unreadable, T.StringType())])
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", unreadable)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return df.select([
        F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header, replacing earlier output."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite") -> None:
    # a full write also replaces partitions that the new rows no longer reach
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line, sharded by partition, replacing earlier output."""
    df.write.mode("overwrite").json(path)


def write_single_text(df: DataFrame, path: str) -> None:
    """Write a one-column result of bounded size as a single text file.

    Only for aggregates (a handful of rows): the rows pass through one task."""
    df.coalesce(1).write.mode("overwrite").text(path)
