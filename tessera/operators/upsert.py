"""Latest-value upserts keyed by a composite key, for current-state tables.

The winner of a key is decided by a total order, so the result does not depend
on row order, batching or repeats, and merging the same rows again is a no-op."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def newest_first(ts: str = "rated_at", value: str = "rating") -> F.Column:
    """Ordering key: later ``ts`` wins and a null ``ts`` is older than any time;
    at equal times the larger ``value`` wins and a null value loses."""
    return F.struct(F.col(ts).isNotNull().alias("has_ts"), F.col(ts).alias("ts"),
                    F.col(value).isNotNull().alias("has_v"), F.col(value).alias("v"))


def latest_per_key(df: DataFrame, keys: list[str], ts: str = "rated_at", value: str = "rating") -> DataFrame:
    """One row per key: the newest by :func:`newest_first`.  ``max_by`` is a
    partial aggregate, so a key with many rows is reduced map-side."""
    rest = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*rest), newest_first(ts, value)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])


def bucket_of(key: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _folder(spark: SparkSession, path: str):
    """A path and its file system, wherever that is."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def publish(spark: SparkSession, merged: str, table: str) -> None:
    """Replace the buckets of ``table`` that the rows at ``merged`` cover.  Doing it again changes nothing."""
    (spark.read.parquet(merged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(table))


def finish_stopped_merges(spark: SparkSession, table: str) -> None:
    """Publish again what a stopped job had merged but may not have published in full."""
    log, fs = _folder(spark, f"{table}_merges")
    for entry in (fs.listStatus(log) if fs.exists(log) else ()):
        merged = entry.getPath().toString()
        done, _ = _folder(spark, f"{merged}/_published")
        if fs.exists(_folder(spark, f"{merged}/_SUCCESS")[0]) and not fs.exists(done):
            publish(spark, merged, table)
            fs.create(done).close()


def current_rows(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows at ``table``.  One that has got none yet, and so holds no file to tell its columns, has those of ``schema``."""
    where, fs = _folder(spark, table)
    filled = fs.exists(where) and any(x.isDirectory() for x in fs.listStatus(where))
    return spark.read.parquet(table) if filled else spark.createDataFrame([], schema)


def merge_latest(spark: SparkSession, rows: DataFrame, table: str, keys: list[str],
                 bucket_key: str, buckets: int = 64, ts: str = "rated_at", value: str = "rating") -> DataFrame:
    """Upsert ``rows`` into the table at ``table`` (created when absent).

    The table is partitioned by a hash bucket of ``bucket_key``; only the buckets
    the rows touch are read, merged and rewritten.  Give a large table many
    ``buckets``, and always the same number.  Merged buckets are first written in
    full beside the table, in ``<table>_merges``, so a job stopped while it replaces
    them loses nothing: the next merge finishes its work.  One merge may run at a time."""
    columns = rows.columns
    finish_stopped_merges(spark, table)
    rows = rows.withColumn("bucket", bucket_of(bucket_key, buckets))
    combined = latest_per_key(rows, keys + ["bucket"], ts, value)
    where, fs = _folder(spark, table)
    if fs.exists(where):
        # a list of literals lets the scan skip the other buckets' folders
        touched = [r.bucket for r in rows.select("bucket").distinct().collect()]
        current = current_rows(spark, table, rows.schema).where(F.col("bucket").isin(touched)).select(*columns, "bucket")
        combined = latest_per_key(current.unionByName(combined), keys + ["bucket"], ts, value)
    merged = f"{table}_merges/{uuid.uuid4().hex}"
    combined.select(*columns, "bucket").write.parquet(merged)
    publish(spark, merged, table)
    fs.delete(_folder(spark, merged)[0], True)
    return current_rows(spark, table, rows.schema).select(*columns)
