"""Catalog jobs over ``movie_catalog``, ``ratings`` and ``movie_tags``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import catalog as ops
from tessera.operators.ranking import top_k
from tessera.plans.tables import load


def tag_counts(spark: SparkSession, data_dir: str, ordered: bool = True) -> DataFrame:
    """How often each raw tag string is used, listed case-insensitively."""
    return ops.tag_usage(load(spark, data_dir, "movie_tags"), ordered=ordered)


def tag_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each raw tag string, the sorted set of movies carrying it."""
    return ops.tag_movie_sets(load(spark, data_dir, "movie_tags"))


def tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uses, movie set and latest use time of each raw tag, in one pass."""
    return ops.tag_profile(load(spark, data_dir, "movie_tags"))


def top_rated(spark: SparkSession, data_dir: str, min_num: int = 10, n: int = 20) -> DataFrame:
    """Highest mean-rated catalogued movies with more than ``min_num`` ratings."""
    return ops.top_rated(load(spark, data_dir, "ratings"), load(spark, data_dir, "movie_catalog"),
                         min_num=min_num, n=n)


def search_by_title(spark: SparkSession, data_dir: str, word: str = "Night", min_num: int = 1,
                    n: int = 20) -> DataFrame:
    """Top-rated movies among those whose title contains ``word``."""
    catalog = ops.titles_containing(load(spark, data_dir, "movie_catalog"), word)
    ratings = load(spark, data_dir, "ratings").join(catalog.select("movie_id"), "movie_id", "left_semi")
    return ops.top_rated(ratings, catalog, min_num=min_num, n=n)


def search_by_tag(spark: SparkSession, data_dir: str,
                  spellings: tuple[str, ...] = ("Funny", "funny"), exact: bool = False) -> DataFrame:
    """Catalog movies carrying a raw tag that contains (or equals) any of ``spellings``."""
    tagged = ops.items_with_tag_containing(load(spark, data_dir, "movie_tags"), list(spellings), exact=exact)
    return load(spark, data_dir, "movie_catalog").join(tagged, "movie_id", "left_semi")


def search_by_title_or_tag(spark: SparkSession, data_dir: str, word: str = "Night",
                           spellings: tuple[str, ...] = ("Night", "night")) -> DataFrame:
    """Catalog movies whose title contains ``word`` or that carry a matching tag, once each."""
    catalog = load(spark, data_dir, "movie_catalog")
    by_title = ops.titles_containing(catalog, word).select("movie_id")
    by_tag = ops.items_with_tag_containing(load(spark, data_dir, "movie_tags"), list(spellings))
    hits = by_title.unionByName(by_tag)
    return catalog.join(hits, "movie_id", "left_semi")


def rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, minimum and maximum rating of every rated movie."""
    return ops.rating_stats(load(spark, data_dir, "ratings"))


def distinct_raters_approx(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct raters per movie from mergeable HLL sketches.

    Each task builds one sketch per movie and only sketches are shuffled, so a
    movie with a huge audience costs one sketch per task.  With ``lg_k = 14`` the
    relative standard error is about 0.8%.  Movies that the sketch puts at about a
    hundred raters or fewer are counted exactly."""
    ratings = load(spark, data_dir, "ratings")
    est = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k))
    sketched = ratings.groupBy("movie_id").agg(est.cast("bigint").alias("raters_est"))
    few = sketched.where("raters_est <= 120").select("movie_id")
    exact = ratings.join(few, "movie_id", "left_semi").groupBy("movie_id").agg(F.count_distinct("user_id").alias("raters"))
    return sketched.join(exact, "movie_id", "left").select("movie_id", F.coalesce("raters", "raters_est").alias("raters_est"))


def top_taggers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The accounts writing most tags, and the share of all tags that each writes.

    It shows how unevenly tag jobs are loaded, so repeated rows and blank tags count."""
    counts = load(spark, data_dir, "movie_tags").where("tag is not null").groupBy("user_id").agg(F.count("*").alias("tags"))
    shares = counts.withColumn("share", F.col("tags") / counts.agg(F.sum("tags")).scalar())
    ranked = top_k(shares, [F.desc("tags"), F.asc("user_id")], n)
    return ranked.select("user_id", "tags", "share", F.col("rank").cast("int").alias("rank"))


def rating_activity_by_month(spark: SparkSession, data_dir: str, late_after: str = "1 hour") -> DataFrame:
    """Deliveries of ratings per month and movie, and the share that arrived late.

    The month is that of the rating itself; ratings without a time have none and are left out."""
    late = F.col("received_at") > F.col("rated_at") + F.expr(f"interval {late_after}")
    made = load(spark, data_dir, "rating_deliveries").where("rated_at is not null")
    return made.groupBy(F.trunc(F.to_date("rated_at"), "month").alias("month"), "movie_id").agg(
        F.count("*").alias("ratings"), F.count_if(late).alias("late_ratings")).withColumn(
        "late_share", F.col("late_ratings") / F.col("ratings"))
