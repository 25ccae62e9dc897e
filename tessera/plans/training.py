"""Jobs that fit a model, test it on held-out rows and write what it predicts."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import models as mx
from tessera.operators.features import apply_min_max, fit_min_max, split_label
from tessera.operators.rating_model import best_unrated, fit_offsets, predict_ratings
from tessera.plans.io import merge_ratings
from tessera.session import work_dir
from tessera.sources.tables import write_json_lines, write_parquet


def _saved(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_parquet(df, path)
    return spark.read.parquet(path)


def rating_model_run(spark: SparkSession, data_dir: str, k: int = 10, work: str | None = None) -> DataFrame:
    """Fit a rating model on four fifths of the current ratings and return the others with their predictions.

    Writes under ``work``: ``model`` (its three tables), ``metrics``, ``predictions`` and
    ``recommendations``, the ``k`` unrated movies with the highest prediction of every user."""
    work = work_dir(spark, "rating_model_run", work)
    key = F.concat_ws(":", "user_id", "movie_id")
    current = merge_ratings(spark, data_dir, work)
    rows = _saved(spark, current.where("rating is not null").select("user_id", "movie_id", "rating", split_label(key).alias("split")), f"{work}/sets")
    fitted = fit_offsets(rows.where("split = 'train'"))
    model = {name: _saved(spark, table, f"{work}/model/{name}") for name, table in fitted.items()}
    held_out = rows.where("split = 'eval'").drop("split")
    predictions = _saved(spark, predict_ratings(model, held_out), f"{work}/predictions")
    write_parquet(mx.regression_metrics(predictions, "rating"), f"{work}/metrics")
    # a movie whose score was lost is rated all the same
    write_parquet(best_unrated(model, current, k), f"{work}/recommendations")
    return predictions


def energy_model_run(spark: SparkSession, molecules: DataFrame, work: str | None = None) -> DataFrame:
    """Predict the energy of ``molecules`` (molecule_id, c, h, o, n, energy) from their atom counts.

    Returns (molecule_id, split, energy, predictions).  Writes under ``work``: ``sets`` by split,
    the model with its scaling state under ``models``, ``metrics`` of the evaluation set, and all
    predictions as JSON lines."""
    work = work_dir(spark, "energy_model_run", work)
    counts = F.array(*[F.col(c).cast("double") for c in ("c", "h", "o", "n")])
    write_parquet(molecules.select("molecule_id", "energy", counts.alias("features"), split_label("molecule_id").alias("split")),
                  f"{work}/sets", partition_by=["split"])
    sets = spark.read.parquet(f"{work}/sets")
    train = sets.where("split = 'train'")
    vector = array_to_vector("scaled_features").alias("x")
    scaler = _saved(spark, fit_min_max(train), f"{work}/scaler")
    fitted = LinearRegression(featuresCol="x", labelCol="energy").fit(apply_min_max(train, scaler).select(vector, "energy"))
    mx.save_bundle(spark, f"{work}/models", fitted, {"scaler": scaler})
    model, state, _ = mx.load_latest(spark, f"{work}/models", ("scaler",))
    scored = model.transform(apply_min_max(sets, state["scaler"]).select("molecule_id", "split", "energy", vector))
    write_parquet(mx.regression_metrics(scored.where("split = 'eval'"), "energy"), f"{work}/metrics")
    out = scored.select("molecule_id", "split", "energy", F.array("prediction").alias("predictions"))
    write_json_lines(out, f"{work}/predictions")
    return out
