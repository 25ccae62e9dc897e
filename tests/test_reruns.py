"""Second runs, foreign CSV files and other time zones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import features, models
from tessera.plans import catalog
from tessera.plans.tables import load
from tessera.sources.ingest import ingest
from tessera.sources.schemas import SCHEMAS
from tessera.sources.tables import read_table, write_parquet


def test_partitioned_rewrite_replaces_all_partitions(spark, work):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    both = spark.createDataFrame([(1, "eval"), (2, "train")], "id int, split string")
    write_parquet(both, f"{work}/sets", partition_by=["split"])
    write_parquet(both.where("id = 2"), f"{work}/sets", partition_by=["split"])
    assert [r.id for r in spark.read.parquet(f"{work}/sets").collect()] == [2]


def test_second_full_load_holds_only_its_own_rows(spark, small_dir, work):
    raw = load(spark, small_dir, "chart_events")
    ingest(spark, raw, f"{work}/clean", f"{work}/bad")
    part = raw.where("subject_id % 2 = 0")
    got = ingest(spark, part, f"{work}/clean", f"{work}/bad").select("row_id").distinct().count()
    valid = part.where("chart_time is not null").select("row_id").distinct().count()
    assert 0 < got <= valid < raw.select("row_id").distinct().count()


def test_csv_times_without_fraction_load(spark, work):
    # a tag made up for the test, as another tool would write it
    spark.createDataFrame([("user_id,movie_id,tag,tagged_at",), ("1,2,dark,2020-01-01 08:00:00",)], "value string").coalesce(
        1).write.text(f"{work}/movie_tags.csv")
    row = read_table(spark, work, "movie_tags", "csv", SCHEMAS["movie_tags"]).first()
    assert row.tagged_at == dt.datetime(2020, 1, 1, 8)


def test_window_end_ignores_the_session_zone(spark):
    times = spark.sql("select timestamp_ntz'2020-03-08 01:30:00' t union all select timestamp_ntz'2020-03-08 02:00:00'")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = {r[0] for r in times.select(features._ceil_hour(F.col("t"))).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {dt.datetime(2020, 3, 8, 2)}


def test_only_a_missing_model_counts_as_missing(spark, work):
    with pytest.raises(FileNotFoundError):
        models.load_latest(spark, f"{work}/none")


def test_small_audiences_are_counted_exactly(spark, small_dir):
    exact = {r[0]: r[1] for r in load(spark, small_dir, "ratings").groupBy("movie_id").agg(F.count_distinct("user_id")).collect()}
    got = {r.movie_id: r.raters_est for r in catalog.distinct_raters_approx(spark, small_dir).collect()}
    assert all(got[k] == n for k, n in exact.items() if n <= 100) and got.keys() == exact.keys()
