"""Stateless streaming scorer: finished feature rows in, JSON-lines predictions out.

The file sink records every committed batch in its metadata log, so after a
restart readers see each prediction exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import models as mx

FEATURE_SCHEMA = T.StructType([
    T.StructField("hadm_id", T.LongType()),
    T.StructField("scaled_features", T.ArrayType(T.DoubleType())),
    T.StructField("coverage", T.IntegerType()),
    T.StructField("los_hours", T.DoubleType()),
])

PREDICTION_SCHEMA = T.StructType([
    T.StructField("hadm_id", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("predictions", T.ArrayType(T.DoubleType())),
])


def start_scoring(spark: SparkSession, model, source: str, sink: str, checkpoint: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(FEATURE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source)
    scored = mx.score(model, rows).select(
        "hadm_id", F.col("los_hours").alias("value"), F.array(F.col("prediction")).alias("predictions"))
    writer = (scored.writeStream.format("json").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_scoring(spark: SparkSession, model, source: str, sink: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    query = start_scoring(spark, model, source, sink, checkpoint, True, max_files_per_trigger)
    query.awaitTermination()
    return read_predictions(spark, sink)


def read_predictions(spark: SparkSession, sink: str) -> DataFrame:
    """Committed predictions only: reading the sink folder goes through its log."""
    return spark.read.schema(PREDICTION_SCHEMA).json(sink)
