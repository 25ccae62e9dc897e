"""Chart-event ingestion: typed scan, validation with quarantine, de-duplication
by ``row_id`` and a clean Parquet table partitioned by chart date.

The clean table itself is the de-duplication state: a merge inserts only
``row_id`` values it does not hold yet.  Repeats of a row keep their chart date,
so the anti-join is on ``(chart_date, row_id)`` and only reads the partitions of
the delivered dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.schemas import CHART_EVENTS, CLEAN_CHART_EVENTS
from tessera.sources.tables import read_csv

REQUIRED = ("row_id", "subject_id", "hadm_id", "item_id", "chart_time")
CLEAN_COLUMNS = [f.name for f in CLEAN_CHART_EVENTS.fields]
#: Declared, because a table that has got no valid row yet holds no file to tell its columns.
CLEAN_TABLE = T.StructType([*CLEAN_CHART_EVENTS.fields, T.StructField("chart_date", T.DateType())])


#: Holds a CSV record as it was written if it couldn't be read, else null.
UNREADABLE = "unreadable"


def read_chart_events(spark: SparkSession, path: str, fmt: str = "parquet", line_ends: bool = True) -> DataFrame:
    """Event files with the declared fifteen-column schema, Parquet or headed CSV.
    CSV records that don't fit it stand in a further column, for the quarantine."""
    if fmt == "csv":
        return read_csv(spark, path, CHART_EVENTS, UNREADABLE, line_ends)
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in CHART_EVENTS.fields])


def is_valid(raw: DataFrame) -> F.Column:
    cond = F.col(UNREADABLE).isNull() if UNREADABLE in raw.columns else F.lit(True)
    for c in REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond


def clean_columns(df: DataFrame) -> DataFrame:
    """Source columns as they are, flags turned into booleans (false when null)."""
    flags = {"is_warning": F.coalesce(F.col("warning") == 1, F.lit(False)),
             "is_error": F.coalesce(F.col("error") == 1, F.lit(False))}
    return df.select([flags[c].alias(c) if c in flags else F.col(c) for c in CLEAN_COLUMNS])


def clean_events(raw: DataFrame) -> DataFrame:
    """Valid rows, each ``row_id`` once, with the clean columns and ``chart_date``."""
    valid = raw.where(is_valid(raw)).dropDuplicates(["row_id"])
    return clean_columns(valid).withColumn("chart_date", F.to_date("chart_time"))


def for_dates(df: DataFrame) -> DataFrame:
    """Group rows of a date into few tasks before a partitioned write, so each
    date gets few files; adaptive execution splits a date that is too large."""
    return df.hint("rebalance", "chart_date")


def quarantined(raw: DataFrame) -> DataFrame:
    return raw.where(~is_valid(raw))


def ingest(spark: SparkSession, raw: DataFrame, table: str, quarantine: str | None) -> DataFrame:
    """Full load: replace the clean table and the quarantine with this input.
    Re-running on the same input gives the same table.  Input that was checked before needs no quarantine."""
    if quarantine:
        quarantined(raw).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(quarantine)
    for_dates(clean_events(raw)).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("chart_date").parquet(table)
    return read_clean(spark, table)


def read_clean(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(CLEAN_TABLE).parquet(table).select(*CLEAN_COLUMNS)


def merge(spark: SparkSession, delivery: DataFrame, table: str, quarantine: str,
          delivery_id: str = "latest") -> DataFrame:
    """Insert the delivery's valid rows whose ``row_id`` the table lacks; present
    rows stay unchanged.  Invalid rows replace the quarantine partition of this
    delivery, so merging the same delivery again changes nothing."""
    bad = quarantined(delivery).withColumn("delivery", F.lit(delivery_id))
    (bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("delivery").parquet(quarantine))
    incoming = clean_events(delivery)
    try:
        # as many literals as the delivery has days, which lets the scan skip all other folders
        dates = [r[0] for r in delivery.where(is_valid(delivery)).select(F.to_date("chart_time")).distinct().collect()]
        present = spark.read.schema(CLEAN_TABLE).parquet(table).where(F.col("chart_date").isin(dates)).select("chart_date", "row_id")
        fresh = incoming.join(present, ["chart_date", "row_id"], "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        fresh = incoming
    for_dates(fresh).write.mode("append").partitionBy("chart_date").parquet(table)
    return read_clean(spark, table)
