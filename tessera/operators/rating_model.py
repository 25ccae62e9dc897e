"""Predicting ratings from how far movies and users deviate from the mean rating.

A movie's offset is the mean of its ratings over the global mean, a user's offset what is
left on average of their ratings after that.  Both are drawn towards zero, as if
``PULL`` more ratings without deviation were known, so rare movies and new users stay
near the mean.  Fitting takes two grouped aggregates, whatever the number of ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import top_k_per_group

PULL = 5.0
LOWEST, HIGHEST = 0.5, 5.0


def fit_offsets(train: DataFrame) -> dict[str, DataFrame]:
    """The model as tables: ``mean`` (mean), ``movies`` (movie_id, movie_offset), ``users`` (user_id, user_offset)."""
    mean = train.agg(F.avg("rating").alias("mean"))
    offset = lambda rest: F.sum(rest) / (F.count(F.lit(1)) + PULL)
    above = train.withColumn("rest", F.col("rating") - mean.scalar())
    movies = above.groupBy("movie_id").agg(offset("rest").alias("movie_offset"))
    users = above.join(movies, "movie_id").groupBy("user_id").agg(
        offset(F.col("rest") - F.col("movie_offset")).alias("user_offset"))
    return {"mean": mean, "movies": movies, "users": users}


def _prediction(model: dict[str, DataFrame]) -> F.Column:
    total = model["mean"].scalar() + F.coalesce("movie_offset", F.lit(0.0)) + F.coalesce("user_offset", F.lit(0.0))
    return F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), total)).alias("prediction")


def predict_ratings(model: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """``rows`` (user_id, movie_id, ...) with ``prediction``; unknown users and movies count as average."""
    return (rows.join(model["movies"], "movie_id", "left").join(model["users"], "user_id", "left")
            .select(*rows.columns, _prediction(model)))


def best_unrated(model: dict[str, DataFrame], rated: DataFrame, k: int = 10) -> DataFrame:
    """``(user_id, movie_id, prediction, rank)``: the ``k`` highest predictions of each user among movies not in ``rated``.

    Movies come in the same order for every user, so a user with *n* rated movies only
    needs the first *n + k*; they are looked up by rank.  That order is one window
    over the movies, not over ratings."""
    own = rated.select("user_id", "movie_id").distinct()
    movies = own.select("movie_id").distinct().join(model["movies"], "movie_id", "left").fillna(0.0, ["movie_offset"])
    order = movies.withColumn("place", F.row_number().over(Window.orderBy(F.desc("movie_offset"), "movie_id")))
    wanted = own.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).select(
        "user_id", F.explode(F.sequence(F.lit(1), (F.col("n") + k).cast("int"))).alias("place"))
    open_ = wanted.join(order, "place").join(own, ["user_id", "movie_id"], "left_anti")
    best = top_k_per_group(open_, ["user_id"], [F.col("place").asc()], k)
    return best.join(model["users"], "user_id", "left").select(
        "user_id", "movie_id", _prediction(model), F.col("rank").cast("int").alias("rank"))
