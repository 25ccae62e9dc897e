"""Current-ratings table maintained from a stream of rating events.

Each micro-batch is upserted by (user_id, movie_id) with a latest-wins total
order, so late rows replace the current one only when newer, and a replayed
batch is a no-op."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.upsert import current_rows, merge_latest
from tessera.sources.schemas import RATINGS


def start_upsert(spark: SparkSession, source: str, table: str, checkpoint: str, buckets: int = 64,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(RATINGS).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch.sparkSession, batch, table, ["user_id", "movie_id"], "user_id", buckets)

    writer = stream.writeStream.foreachBatch(upsert_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_upsert(spark: SparkSession, source: str, table: str, checkpoint: str, buckets: int = 64,
               max_files_per_trigger: int | None = None) -> DataFrame:
    query = start_upsert(spark, source, table, checkpoint, buckets, True, max_files_per_trigger)
    query.awaitTermination()
    return current_rows(spark, table, RATINGS).select(*RATINGS.fieldNames())
