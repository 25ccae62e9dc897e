"""Source and sink jobs: round trips, event ingestion and merges, rating upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.upsert import merge_latest
from tessera.plans.tables import load
from tessera.session import work_dir
from tessera.sources import ingest as ing
from tessera.sources.event_log import load_log
from tessera.sources.schemas import MOVIE_TAGS
from tessera.sources.tables import read_csv, table_path, write_csv, write_parquet


def csv_round_trip(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Write movie tags as headed CSV (overwriting) and read them back with the
    declared schema; quotes, blanks, newlines, Unicode and null-versus-empty survive."""
    path = f"{work_dir(spark, 'csv_round_trip', work)}/movie_tags.csv"
    write_csv(load(spark, data_dir, "movie_tags"), path)
    return read_csv(spark, path, MOVIE_TAGS)


def parquet_round_trip(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Write chart events as Parquet (overwriting) and read them back unchanged."""
    path = f"{work_dir(spark, 'parquet_round_trip', work)}/chart_events.parquet"
    write_parquet(load(spark, data_dir, "chart_events"), path)
    return spark.read.parquet(path)


def ingest_chart_events(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                        work: str | None = None, line_ends: bool = True) -> DataFrame:
    """Typed, validated, de-duplicated chart-event table partitioned by chart date,
    with invalid rows and unreadable CSV records quarantined.  CSV files without
    ``line_ends`` inside fields are split among tasks."""
    work = work_dir(spark, "ingest_chart_events", work)
    raw = ing.read_chart_events(spark, table_path(data_dir, "chart_events", fmt), fmt, line_ends)
    return ing.ingest(spark, raw, f"{work}/chart_events", f"{work}/quarantine")


def event_log_rejects(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Load the text log of chart events; the lines that can't be loaded, with the reason, so that
    the source can send them again."""
    work = work_dir(spark, "event_log", work)
    return load_log(spark, spark.read.parquet(table_path(data_dir, "event_log")), f"{work}/chart_events", f"{work}/quarantine")


def merge_ratings(spark: SparkSession, data_dir: str, work: str | None = None, buckets: int = 64) -> DataFrame:
    """Upsert rating events into the current-ratings table (latest per user and movie)."""
    table = f"{work_dir(spark, 'merge_ratings', work)}/current_ratings"
    return merge_latest(spark, load(spark, data_dir, "ratings"), table, ["user_id", "movie_id"],
                        "user_id", buckets)
