"""Continuous chart-event ingestion.

Every micro-batch quarantines its invalid rows under its batch id and merges its
valid rows into the clean table by ``row_id``.  Both writes are idempotent, so a
batch replayed after a failure changes nothing; the clean table doubles as the
de-duplication state, which therefore needs no streaming state store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.sources import ingest as ing
from tessera.sources.schemas import CHART_EVENTS


def start_ingest(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(CHART_EVENTS).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        ing.merge(batch.sparkSession, batch, table, quarantine, delivery_id=f"batch-{batch_id}")

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_ingest(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything that has arrived, then return the clean table."""
    query = start_ingest(spark, source, table, quarantine, checkpoint, True, max_files_per_trigger)
    query.awaitTermination()
    return ing.read_clean(spark, table)
