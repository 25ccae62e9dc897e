"""Round trips, ingestion, merges and upserts."""

import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tessera.operators import upsert
from tessera.operators.upsert import merge_latest
from tessera.plans import io
from tessera.sources import ingest as ing
from tessera.sources.schemas import MOVIE_TAGS, RATINGS
from tessera.sources.tables import read_csv, write_csv


def test_csv_round_trip_keeps_awkward_text(spark, work):
    # Made-up tags with quotes, separators, blanks, newlines and an empty string.
    rows = [(1, 2, 'say "hi", ok', None), (1, 3, "  padded\t", None), (2, 2, "two\nlines", None),
            (3, 4, "", None), (3, 5, None, None), (4, 6, "ünïcödé 😂 漢字", None), (5, 7, "back\\slash", None)]
    df = spark.createDataFrame(rows, MOVIE_TAGS)
    path = f"{work}/tags.csv"
    write_csv(df, path)
    write_csv(df, path)
    assert Counter(read_csv(spark, path, MOVIE_TAGS).collect()) == Counter(df.collect())


def test_csv_round_trip_of_tables(spark, odd_dir, work):
    back = io.csv_round_trip(spark, odd_dir, work=work)
    src = spark.read.parquet(f"{odd_dir}/movie_tags.parquet")
    assert Counter(back.collect()) == Counter(src.select(*back.columns).collect())


def test_merge_equals_full_ingest_and_is_idempotent(spark, odd_dir, work):
    raw = ing.read_chart_events(spark, f"{odd_dir}/chart_events.parquet")
    full = Counter(ing.ingest(spark, raw, f"{work}/full", f"{work}/q0").collect())
    early = raw.where(F.col("store_time") < F.lit("2020-07-01").cast("timestamp_ntz"))
    ing.ingest(spark, early, f"{work}/t", f"{work}/q1")
    once = Counter(ing.merge(spark, raw, f"{work}/t", f"{work}/q2").collect())
    twice = Counter(ing.merge(spark, raw, f"{work}/t", f"{work}/q2").collect())
    assert once == full == twice


def test_rating_upsert_ignores_batching_and_repeats(spark, odd_dir, work):
    ratings = spark.read.parquet(f"{odd_dir}/ratings.parquet").select(*RATINGS.fieldNames())
    whole = Counter(merge_latest(spark, ratings, f"{work}/a", ["user_id", "movie_id"], "user_id", 8).collect())
    parts = ratings.randomSplit([0.3, 0.3, 0.4], seed=3)
    for part in parts + parts[:1]:
        last = merge_latest(spark, part, f"{work}/b", ["user_id", "movie_id"], "user_id", 8)
    assert Counter(last.collect()) == whole


def test_merge_stopped_while_publishing_loses_nothing(spark, odd_dir, work, monkeypatch):
    ratings = spark.read.parquet(f"{odd_dir}/ratings.parquet").select(*RATINGS.fieldNames())
    early, late = ratings.where("user_id % 3 > 0"), ratings.where("user_id % 3 = 0")
    merge = lambda rows, name: merge_latest(spark, rows, f"{work}/{name}", ["user_id", "movie_id"], "user_id", 4)
    merge(early, "stopped")

    def stopped(spark, merged, table):
        shutil.rmtree(next(Path(table).glob("bucket=*")))  # as a job leaves it that ends between delete and move
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(upsert, "publish", stopped)
        merge(late, "stopped")
    again = Counter(merge(late.limit(1), "stopped").collect())
    assert again == Counter(merge(ratings, "whole").collect())


def test_merge_reads_only_touched_buckets(spark, work):
    rows = spark.range(100).selectExpr("id user_id", "id movie_id", "1.0D rating", "timestamp_ntz'2020-01-01 00:00:00' rated_at")
    merge_latest(spark, rows, f"{work}/t", ["user_id", "movie_id"], "user_id", 8)
    before = {p: p.stat().st_mtime_ns for p in Path(f"{work}/t").glob("bucket=*/*.parquet")}
    merge_latest(spark, rows.where("user_id = 5"), f"{work}/t", ["user_id", "movie_id"], "user_id", 8)
    kept = [p for p, at in before.items() if p.exists() and p.stat().st_mtime_ns == at]
    assert len({p.parent for p in kept}) == 7
