"""Streams whose first files hold no rows, as writers leave behind when their first task has none."""

from tessera.sources.schemas import CHART_EVENTS, RATINGS
from tessera.streaming.ingest import run_ingest
from tessera.streaming.ratings import run_upsert


def test_event_stream_starts_with_an_empty_file(spark, work):
    row = "1L row_id, 2L subject_id, 3L hadm_id, 4L item_id, timestamp_ntz'2020-01-01 08:00:00' chart_time"
    some = spark.createDataFrame([], CHART_EVENTS).unionByName(spark.sql(f"select {row}"), allowMissingColumns=True)
    args = f"{work}/in", f"{work}/clean", f"{work}/bad", f"{work}/progress"
    some.limit(0).write.parquet(f"{work}/in/1.parquet")
    assert run_ingest(spark, *args).count() == 0
    some.write.parquet(f"{work}/in/2.parquet")
    assert [r.row_id for r in run_ingest(spark, *args).collect()] == [1]


def test_rating_stream_starts_with_an_empty_file(spark, work):
    some = spark.sql("select 1L user_id, 2L movie_id, 3.5D rating, timestamp_ntz'2020-01-01 08:00:00' rated_at")
    args = f"{work}/in", f"{work}/current", f"{work}/progress"
    spark.createDataFrame([], RATINGS).write.parquet(f"{work}/in/1.parquet")
    assert run_upsert(spark, *args).count() == 0
    some.write.parquet(f"{work}/in/2.parquet")
    assert [tuple(r)[:3] for r in run_upsert(spark, *args).collect()] == [(1, 2, 3.5)]
