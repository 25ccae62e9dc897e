"""Length-of-stay jobs: feature extraction, preprocessing, training, evaluation
and batch scoring, each readable on its own and composed by :func:`los_run`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import features as fx
from tessera.operators import models as mx
from tessera.plans.tables import load
from tessera.session import checkpoint_root, work_dir
from tessera.sources.tables import write_json_lines, write_parquet, write_single_text

STATE_NAMES = ("vocabulary", "means", "scaler")
PREDICTION_SCHEMA = T.StructType([
    T.StructField("hadm_id", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("predictions", T.ArrayType(T.DoubleType())),
])


def _window(spark: SparkSession, data_dir: str, window_hours: int = 1440) -> DataFrame:
    return fx.observation_window(load(spark, data_dir, "chart_events"), window_hours)


def observation_window(spark: SparkSession, data_dir: str, window_hours: int = 1440) -> DataFrame:
    """Each patient's events within ``window_hours`` of their first charted event."""
    return _window(spark, data_dir, window_hours)


def _saved(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_parquet(df, path)
    return spark.read.parquet(path)


def item_vocabulary(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The ordered item vocabulary that fixes the feature width, saved as state."""
    vocab = fx.item_vocabulary(_window(spark, data_dir))
    return _saved(spark, vocab, f"{work_dir(spark, 'item_vocabulary', work)}/state/vocabulary")


def item_count_extract(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Number of distinct windowed items, written as a one-line text file."""
    path = f"{work_dir(spark, 'item_count_extract', work)}/items_count"
    count = _window(spark, data_dir).agg(F.count_distinct("item_id").alias("items"))
    write_single_text(count.select(F.col("items").cast("string").alias("value")), path)
    return spark.read.text(path).select(F.col("value").cast("bigint").alias("items"))


def item_means(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Mean numeric value of each windowed item, saved as state."""
    means = fx.item_means(_window(spark, data_dir))
    return _saved(spark, means, f"{work_dir(spark, 'item_means', work)}/state/means")


def caregiver_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every windowed event of an admission names a caregiver."""
    return fx.caregiver_coverage(_window(spark, data_dir))


def admission_features(spark: SparkSession, data_dir: str, window_hours: int = 1440) -> DataFrame:
    """One feature row per admission, vocabulary and means fitted on all window rows."""
    window = _window(spark, data_dir, window_hours)
    return fx.admission_features(window, fx.item_vocabulary(window), fx.item_means(window))


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the feature specification, one row per (admission, problem)."""
    window = _window(spark, data_dir)
    vocab = fx.item_vocabulary(window)
    feats = fx.admission_features(window, vocab, fx.item_means(window))
    return fx.feature_violations(feats, vocab.select(F.count(F.lit(1))).scalar())


def min_max_scale(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Admission features scaled to [0, 1]; the bounds are saved as state."""
    work = work_dir(spark, "min_max_scale", work)
    feats = _saved(spark, admission_features(spark, data_dir), f"{work}/features")
    scaler = _saved(spark, fx.fit_min_max(feats), f"{work}/state/scaler")
    return fx.apply_min_max(feats, scaler).select("hadm_id", "scaled_features", "coverage", "los_hours")


def _admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _window(spark, data_dir).select("hadm_id").distinct()


def train_eval_split(spark: SparkSession, data_dir: str, eval_percent: float = 20.0, seed: int = 42) -> DataFrame:
    """Deterministic split of admissions into 'train' and 'eval'."""
    return _admissions(spark, data_dir).select("hadm_id", fx.split_label("hadm_id", eval_percent, seed).alias("split"))


def kfold_assign(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Deterministic assignment of admissions to ``k`` folds."""
    return _admissions(spark, data_dir).select("hadm_id", fx.fold_of("hadm_id", k, seed).alias("fold"))


def category_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carbon, hydrogen, oxygen and nitrogen atoms per molecule."""
    return fx.category_counts(load(spark, data_dir, "atoms"), "molecule_id", "element", ["C", "H", "O", "N"])


# ---------------------------------------------------------------------------
# Pipeline stages
# ---------------------------------------------------------------------------

def preprocess(spark: SparkSession, events: DataFrame, work: str, window_hours: int = 1440,
               eval_percent: float = 20.0, seed: int = 42) -> DataFrame:
    """Fit vocabulary, means and scaler on the training admissions only, build
    features for every admission, validate them, and write both sets as Parquet
    partitioned by split.  Returns the written sets."""
    # Written once: vocabulary, means, features and scaler all read it.
    window = _saved(spark, fx.observation_window(events, window_hours), f"{work}/window")
    splits = window.select("hadm_id").distinct().select(
        "hadm_id", fx.split_label("hadm_id", eval_percent, seed).alias("split"))
    train_window = window.join(splits.where(F.col("split") == "train"), "hadm_id", "left_semi")
    vocab = _saved(spark, fx.item_vocabulary(train_window), f"{work}/state/vocabulary")
    means = _saved(spark, fx.item_means(train_window), f"{work}/state/means")
    feats = fx.admission_features(window, vocab, means)
    feats = _saved(spark, feats.join(splits, "hadm_id"), f"{work}/features")
    fx.require_valid(feats, vocab.count())
    scaler = _saved(spark, fx.fit_min_max(feats.where(F.col("split") == "train")), f"{work}/state/scaler")
    sets = fx.apply_min_max(feats, scaler).select("hadm_id", "split", "scaled_features", "coverage", "los_hours")
    write_parquet(sets, f"{work}/sets", partition_by=["split"])
    return spark.read.parquet(f"{work}/sets").select("hadm_id", "split", "scaled_features", "coverage", "los_hours")


def state_tables(spark: SparkSession, work: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{work}/state/{name}") for name in STATE_NAMES}


def los_preprocess(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Scaled, split training and evaluation sets with state fitted on training only."""
    return preprocess(spark, load(spark, data_dir, "chart_events"), work_dir(spark, "los_preprocess", work))


def train(spark: SparkSession, sets: DataFrame, work: str, kind: str = "linear", **params):
    """Fit on the training split, save the model with the fitted state, and
    return ``(model, eval predictions)``."""
    training = sets.where(F.col("split") == "train")
    if kind == "mlp":
        model = mx.train_mlp(training, **params)
    else:
        model = mx.fit_regressor(training, kind, **params)
    mx.save_bundle(spark, f"{work}/models", model, state_tables(spark, work), kind)
    scored = mx.score(model, sets.where(F.col("split") == "eval"))
    return model, scored.select("hadm_id", "los_hours", "prediction")


def train_regressor(spark: SparkSession, data_dir: str, work: str | None = None, kind: str = "linear") -> DataFrame:
    """Train the default regressor and predict the evaluation admissions."""
    work = work_dir(spark, "train_regressor", work)
    sets = preprocess(spark, load(spark, data_dir, "chart_events"), work)
    return train(spark, sets, work, kind)[1]


def train_mlp_regressor(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Train the 128-64 ReLU network (dropout 0.5, Adagrad, batches of 64,
    1000 steps) and predict the evaluation admissions."""
    work = work_dir(spark, "train_mlp_regressor", work)
    sets = preprocess(spark, load(spark, data_dir, "chart_events"), work)
    return train(spark, sets, work, "mlp")[1]


def cross_validate(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42, kind: str = "linear") -> DataFrame:
    """``k``-fold cross-validation: scaler and regressor fitted on the other folds.

    The linear regressor's strength of regularisation is also chosen on the other folds, so that few
    admissions with many features don't lead to worse predictions than their mean."""
    feats = admission_features(spark, data_dir).withColumn("fold", fx.fold_of("hadm_id", k, seed))
    checkpoint_root(spark)
    feats = feats.checkpoint(eager=True)
    # a linear model does not depend on the scale of its features, so the choice needs no scaler
    strengths = mx.strengths_by_fold(feats.withColumnRenamed("features", "scaled_features"), k) if kind == "linear" else {}
    results = []
    for f in range(k):
        rest = feats.where(F.col("fold") != f)
        scaler = fx.fit_min_max(rest)
        fit_on = fx.apply_min_max(rest, scaler)
        held = fx.apply_min_max(feats.where(F.col("fold") == f), scaler)
        model = mx.fit_regressor(fit_on, kind, **({"reg_param": strengths[f]} if strengths else {}))
        metrics = mx.regression_metrics(mx.predict(model, held))
        results.append(metrics.select(F.lit(f).cast("int").alias("fold"), "*").first())
    schema = "fold int, rows bigint, rmse double, mae double, mcd double"
    return spark.createDataFrame([tuple(r) for r in results], schema)


def score_events(spark: SparkSession, events: DataFrame, model, state: dict[str, DataFrame],
                 window_hours: int = 1440) -> DataFrame:
    """``(hadm_id, value, predictions)`` for every admission with window rows, with
    features built from saved state only (never refitted)."""
    window = fx.observation_window(events, window_hours)
    feats = fx.admission_features(window, state["vocabulary"], state["means"])
    scaled = fx.apply_min_max(feats, state["scaler"])
    scored = mx.score(model, scaled)
    return scored.select("hadm_id", F.col("los_hours").alias("value"),
                         F.array(F.col("prediction")).alias("predictions"))


def write_predictions(spark: SparkSession, predictions: DataFrame, path: str) -> DataFrame:
    write_json_lines(predictions, path)
    return spark.read.schema(PREDICTION_SCHEMA).json(path)


def predict_batch(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Score every admission with the newest saved model and state, as JSON lines.
    A work folder without a model is first filled by preprocessing and training."""
    work = work_dir(spark, "predict_batch", work)
    events = load(spark, data_dir, "chart_events")
    try:
        model, state, _ = mx.load_latest(spark, f"{work}/models")
    except FileNotFoundError:
        train(spark, preprocess(spark, events, work), work)
        model, state, _ = mx.load_latest(spark, f"{work}/models")
    return write_predictions(spark, score_events(spark, events, model, state), f"{work}/predictions")


def model_save_load(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Train, score, save, reload the newest version in a new session and score again."""
    work = work_dir(spark, "model_save_load", work)
    sets = preprocess(spark, load(spark, data_dir, "chart_events"), work)
    _, saved = train(spark, sets, work)
    saved = _saved(spark, saved, f"{work}/prediction_saved")
    fresh = spark.newSession()
    model, state, _ = mx.load_latest(fresh, f"{work}/models")
    loaded = score_events(fresh, load(fresh, data_dir, "chart_events"), model, state).select(
        "hadm_id", F.col("predictions")[0].alias("prediction_loaded"))
    loaded = _saved(fresh, loaded, f"{work}/prediction_loaded")
    return (saved.select("hadm_id", F.col("prediction").alias("prediction_saved"))
            .join(spark.read.parquet(f"{work}/prediction_loaded"), "hadm_id"))


def los_run(spark: SparkSession, data_dir: str, work: str | None = None, kind: str = "linear") -> DataFrame:
    """End to end in one work folder: item count, preprocessing, training,
    evaluation metrics, and JSON-lines predictions for every admission."""
    work = work_dir(spark, "los_run", work)
    events = load(spark, data_dir, "chart_events")
    count = fx.observation_window(events).agg(F.count_distinct("item_id").cast("string").alias("value"))
    write_single_text(count, f"{work}/items_count")
    sets = preprocess(spark, events, work)
    _, evals = train(spark, sets, work, kind)
    write_parquet(mx.regression_metrics(evals), f"{work}/metrics")
    model, state, _ = mx.load_latest(spark, f"{work}/models")
    return write_predictions(spark, score_events(spark, events, model, state), f"{work}/predictions")
