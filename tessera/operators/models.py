"""Length-of-stay regressors, evaluation metrics and a versioned model store.

The default regressor is MLlib's (distributed) linear regression with elastic-net
regularisation.  The neural regressor is a feed-forward network trained data-
parallel: each round broadcasts the weights, every partition runs Adagrad
mini-batches over its own rows in NumPy inside ``mapInPandas``, and the driver
averages the returned weights by row count.  Only weights travel to the driver.
"""

from __future__ import annotations

import io
import sys
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MODEL_KINDS = {"linear": LinearRegressionModel, "gbt": GBTRegressionModel}

# The network code runs inside Python tasks and needs only NumPy and pandas; it is
# shipped with each task by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_vector(df: DataFrame, features: str = "scaled_features", coverage: str = "coverage",
                out: str = "x") -> DataFrame:
    """Model input: the scaled features followed by the coverage flag, as a vector."""
    arr = F.concat(F.col(features), F.array(F.col(coverage).cast("double")))
    return df.withColumn(out, array_to_vector(arr))


def fit_regressor(train: DataFrame, kind: str = "linear", label: str = "los_hours", **params):
    """Fit an MLlib regressor of ``label`` on the vector built by :func:`with_vector`."""
    data = with_vector(train)
    if kind == "linear":
        est = LinearRegression(featuresCol="x", labelCol=label, predictionCol="prediction",
                               regParam=params.get("reg_param", 1.0),
                               elasticNetParam=params.get("elastic_net", 0.5),
                               maxIter=params.get("max_iter", 100))
    elif kind == "gbt":
        est = GBTRegressor(featuresCol="x", labelCol=label, predictionCol="prediction",
                           maxIter=params.get("max_iter", 50), maxDepth=params.get("max_depth", 3),
                           stepSize=params.get("step_size", 0.1), seed=params.get("seed", 42))
    else:
        raise ValueError(f"unknown regressor kind {kind!r}")
    return est.fit(data)


def predict(model, df: DataFrame) -> DataFrame:
    """Add ``prediction``.  Works on batch and streaming DataFrames alike."""
    return model.transform(with_vector(df)).drop("x")


#: Regularisation strengths to choose from, as shares of the label's standard deviation.
#: The last leaves no feature in a linear model, which then predicts the mean.
STRENGTHS = (0.01, 0.1, 0.5, 10.0)
#: With fewer rows, errors on held-out folds are too uncertain to tell one strength from another.
LEAST_ROWS = 30


def strengths_by_fold(df: DataFrame, k: int, label: str = "los_hours", fits_at_once: int = 4) -> dict[int, float]:
    """For each fold of ``df``, the strength of a linear regressor that suits the other folds, found
    without looking at the fold itself.

    A model fitted without two folds tells the error on each of them; that on the one counts for the
    choice of the other, so all choices take ``k (k - 1) / 2`` fits for each strength.  The strongest
    regularisation within one standard error of the lowest error is chosen, and the strongest of all
    where the other folds hold fewer than ``LEAST_ROWS`` rows.
    """
    rows, spread = df.agg(F.count("*"), F.stddev_pop(label)).first()
    spread, own = spread or 1.0, dict(df.groupBy("fold").count().collect())

    def errors(task: tuple[int, int, float]) -> list[tuple[int, float, float]]:
        a, b, strength = task
        if rows - max(own.get(a, 0), own.get(b, 0)) < LEAST_ROWS:
            return []
        model = fit_regressor(df.where(~F.col("fold").isin(a, b)), "linear", label, reg_param=strength * spread)
        held = predict(model, df.where(F.col("fold").isin(a, b))).groupBy("fold").agg(F.avg((F.col(label) - F.col("prediction")) ** 2))
        return [(b if fold == a else a, strength, error) for fold, error in held.collect()]

    with ThreadPoolExecutor(fits_at_once) as pool:
        found = list(pool.map(errors, [(a, b, s) for b in range(k) for a in range(b) for s in STRENGTHS]))
    table = pd.DataFrame([row for rows in found for row in rows], columns=["fold", "strength", "error"])
    chosen = {}
    for fold in range(k):
        by = table[table["fold"] == fold].groupby("strength")["error"].agg(["mean", "sem"]).fillna(0.0)
        if rows - own.get(fold, 0) < LEAST_ROWS:
            by = by[:0]
        limit = by.loc[by["mean"].idxmin()].sum() if len(by) else 0.0
        chosen[fold] = spread * max(by.index[by["mean"] <= limit], default=STRENGTHS[-1])
    return chosen


def regression_metrics(df: DataFrame, y: str = "los_hours", p: str = "prediction") -> DataFrame:
    """``(rows, rmse, mae, mcd)`` in one aggregation; ``mcd = 1 - sum(y p) /
    (|y| |p|)`` taken once over the whole set."""
    agg = df.agg(F.count(F.lit(1)).alias("rows"),
                 F.avg((F.col(y) - F.col(p)) ** 2).alias("mse"),
                 F.avg(F.abs(F.col(y) - F.col(p))).alias("mae"),
                 F.sum(F.col(y) * F.col(p)).alias("yp"),
                 F.sum(F.col(y) ** 2).alias("yy"), F.sum(F.col(p) ** 2).alias("pp"))
    return agg.select("rows", F.sqrt("mse").alias("rmse"), "mae",
                      (F.lit(1.0) - F.col("yp") / (F.sqrt("yy") * F.sqrt("pp"))).alias("mcd"))


# ---------------------------------------------------------------------------
# Neural regressor
# ---------------------------------------------------------------------------

@dataclass
class MLPState:
    """Weights of a ReLU network, the target standardisation, and Adagrad sums."""
    weights: list[np.ndarray]
    biases: list[np.ndarray]
    y_mean: float = 0.0
    y_std: float = 1.0
    acc_w: list[np.ndarray] = field(default_factory=list)
    acc_b: list[np.ndarray] = field(default_factory=list)

    def to_bytes(self) -> bytes:
        buf = io.BytesIO()
        arrays = {"y": np.array([self.y_mean, self.y_std])}
        for i, (w, b) in enumerate(zip(self.weights, self.biases)):
            arrays[f"w{i}"], arrays[f"b{i}"] = w, b
        for i, (w, b) in enumerate(zip(self.acc_w, self.acc_b)):
            arrays[f"aw{i}"], arrays[f"ab{i}"] = w, b
        np.savez(buf, **arrays)
        return buf.getvalue()

    @staticmethod
    def from_bytes(data: bytes) -> "MLPState":
        arrays = np.load(io.BytesIO(data))
        layers = len([k for k in arrays.files if k.startswith("w")])
        acc = len([k for k in arrays.files if k.startswith("aw")])
        return MLPState([arrays[f"w{i}"] for i in range(layers)], [arrays[f"b{i}"] for i in range(layers)],
                        float(arrays["y"][0]), float(arrays["y"][1]),
                        [arrays[f"aw{i}"] for i in range(acc)], [arrays[f"ab{i}"] for i in range(acc)])


def init_mlp(n_in: int, hidden: tuple[int, ...], seed: int, y_mean: float, y_std: float) -> MLPState:
    rng = np.random.default_rng(seed)
    sizes = [n_in, *hidden, 1]
    weights, biases = [], []
    for a, b in zip(sizes[:-1], sizes[1:]):
        limit = np.sqrt(6.0 / (a + b))
        weights.append(rng.uniform(-limit, limit, size=(a, b)))
        biases.append(np.zeros(b))
    acc_w = [np.full_like(w, 0.1) for w in weights]
    acc_b = [np.full_like(b, 0.1) for b in biases]
    return MLPState(weights, biases, y_mean, y_std, acc_w, acc_b)


def mlp_forward(state: MLPState, x: np.ndarray) -> np.ndarray:
    """Predictions in label units (no dropout)."""
    h = x
    for w, b in zip(state.weights[:-1], state.biases[:-1]):
        h = np.maximum(h @ w + b, 0.0)
    out = h @ state.weights[-1] + state.biases[-1]
    return out[:, 0] * state.y_std + state.y_mean


def mlp_steps(state: MLPState, x: np.ndarray, y: np.ndarray, steps: int, batch: int, lr: float,
              dropout: float, rng: np.random.Generator) -> MLPState:
    """Adagrad on squared loss over shuffled mini-batches, with inverted dropout
    on the hidden layers."""
    ys = (y - state.y_mean) / state.y_std
    order = rng.permutation(len(x))
    pos = 0
    for _ in range(steps):
        if pos + batch > len(order):
            order, pos = rng.permutation(len(x)), 0
        idx = order[pos:pos + batch]
        pos += batch
        acts, masks = [x[idx]], []
        h = x[idx]
        for w, b in zip(state.weights[:-1], state.biases[:-1]):
            h = np.maximum(h @ w + b, 0.0)
            mask = (rng.random(h.shape) >= dropout) / (1.0 - dropout)
            h = h * mask
            masks.append(mask)
            acts.append(h)
        out = (h @ state.weights[-1] + state.biases[-1])[:, 0]
        grad = (2.0 / len(idx)) * (out - ys[idx])[:, None]
        for layer in range(len(state.weights) - 1, -1, -1):
            gw = acts[layer].T @ grad
            gb = grad.sum(axis=0)
            if layer > 0:
                grad = (grad @ state.weights[layer].T) * masks[layer - 1] * (acts[layer] > 0)
            state.acc_w[layer] += gw * gw
            state.acc_b[layer] += gb * gb
            state.weights[layer] -= lr * gw / np.sqrt(state.acc_w[layer])
            state.biases[layer] -= lr * gb / np.sqrt(state.acc_b[layer])
    return state


def _average(states: list[tuple[MLPState, int]]) -> MLPState:
    total = sum(n for _, n in states)
    first = states[0][0]

    def avg(get):
        return [sum(get(s)[i] * n for s, n in states) / total for i in range(len(get(first)))]

    return MLPState(avg(lambda s: s.weights), avg(lambda s: s.biases), first.y_mean, first.y_std,
                    avg(lambda s: s.acc_w), avg(lambda s: s.acc_b))


def train_mlp(train: DataFrame, hidden: tuple[int, ...] = (128, 64), dropout: float = 0.5,
              steps: int = 1000, batch: int = 64, learning_rate: float = 0.05, rounds: int = 10,
              seed: int = 42, label: str = "los_hours") -> MLPState:
    """Train the network data-parallel; every partition makes ``steps`` Adagrad
    steps in total, synchronised by weight averaging after each of ``rounds``."""
    spark = train.sparkSession
    data = train.select(F.concat(F.col("scaled_features"), F.array(F.col("coverage").cast("double"))).alias("x"),
                        F.col(label).alias("y"))
    stats = data.agg(F.avg("y").alias("m"), F.stddev_pop("y").alias("s"), F.max(F.size("x")).alias("d")).first()
    if stats["d"] is None:
        raise ValueError("no training rows")
    y_std = float(stats["s"]) if stats["s"] else 1.0
    state = init_mlp(int(stats["d"]), hidden, seed, float(stats["m"]), y_std or 1.0)
    per_round = max(1, steps // rounds)
    schema = T.StructType([T.StructField("state", T.BinaryType()), T.StructField("n", T.LongType())])
    for r in range(rounds):
        shared = spark.sparkContext.broadcast(state.to_bytes())

        def fit_partition(batches, shared=shared, r=r):
            frames = [b for b in batches if len(b)]
            if not frames:
                return
            pdf = pd.concat(frames)
            x = np.stack(pdf["x"].to_numpy()).astype(np.float64)
            y = pdf["y"].to_numpy(dtype=np.float64)
            local = MLPState.from_bytes(shared.value)
            rng = np.random.default_rng([seed, r, int(abs(hash(float(y.sum()))) % (2 ** 31))])
            local = mlp_steps(local, x, y, per_round, batch, learning_rate, dropout, rng)
            yield pd.DataFrame({"state": [local.to_bytes()], "n": [len(x)]})

        parts = data.mapInPandas(fit_partition, schema).collect()
        state = _average([(MLPState.from_bytes(p["state"]), p["n"]) for p in parts])
        shared.unpersist()
    return state


def mlp_predict(state: MLPState, df: DataFrame, out: str = "prediction") -> DataFrame:
    """Score with a vectorised pandas UDF; the weights are broadcast once."""
    shared = df.sparkSession.sparkContext.broadcast(state.to_bytes())

    @F.pandas_udf(T.DoubleType())
    def score(x: pd.Series) -> pd.Series:
        local = MLPState.from_bytes(shared.value)
        return pd.Series(mlp_forward(local, np.stack(x.to_numpy()).astype(np.float64)))

    vec = F.concat(F.col("scaled_features"), F.array(F.col("coverage").cast("double")))
    return df.withColumn(out, score(vec))


# ---------------------------------------------------------------------------
# Versioned store
# ---------------------------------------------------------------------------

def new_version() -> str:
    return time.strftime("%Y%m%dT%H%M%S") + f"{int(time.time() * 1e6) % 1_000_000:06d}-" + uuid.uuid4().hex[:6]


def save_bundle(spark: SparkSession, root: str, model, state: dict[str, DataFrame], kind: str = "linear") -> str:
    """Save a model and its fitted state tables under ``root/<version>`` and record
    the version in ``root/_versions``.  Returns the version folder."""
    version = new_version()
    folder = f"{root.rstrip('/')}/{version}"
    if isinstance(model, MLPState):
        spark.createDataFrame([(bytearray(model.to_bytes()),)], "state binary").write.parquet(f"{folder}/model")
    else:
        model.write().overwrite().save(f"{folder}/model")
    for name, table in state.items():
        table.write.mode("overwrite").parquet(f"{folder}/{name}")
    entry = spark.createDataFrame([(version, kind, time.time())], "version string, kind string, saved_at double")
    entry.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_versions")
    return folder


def load_latest(spark: SparkSession, root: str, state_names: tuple[str, ...] = ("vocabulary", "means", "scaler")):
    """``(model, state, folder)`` of the newest saved version under ``root``."""
    try:
        versions = spark.read.parquet(f"{root.rstrip('/')}/_versions")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no saved model under {root}") from err
    newest = versions.orderBy(F.col("saved_at").desc(), F.col("version").desc()).first()
    if newest is None:
        raise FileNotFoundError(f"no saved model under {root}")
    folder = f"{root.rstrip('/')}/{newest['version']}"
    if newest["kind"] == "mlp":
        model = MLPState.from_bytes(bytes(spark.read.parquet(f"{folder}/model").first()["state"]))
    else:
        model = MODEL_KINDS[newest["kind"]].load(f"{folder}/model")
    state = {name: spark.read.parquet(f"{folder}/{name}") for name in state_names}
    return model, state, folder


def score(model, df: DataFrame) -> DataFrame:
    """Predictions from either model family."""
    if isinstance(model, MLPState):
        return mlp_predict(model, df)
    return predict(model, df)
