"""Length-of-stay features: observation window, vocabulary, imputation, scaling,
validation and deterministic splits.

Fitted state (vocabulary, item means, scaler bounds) is kept as small tables so it
can be saved with the model and reused, never refitted, at scoring time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import hours_between, md5_fraction_key
from tessera.operators.events import distinct_events

WINDOW_COLUMNS = ["row_id", "subject_id", "hadm_id", "item_id", "chart_time", "cg_id", "value_num",
                  "has_caregiver"]


def _ceil_hour(ts: F.Column) -> F.Column:
    """Round a zoneless timestamp up to a whole hour (unchanged when whole)."""
    past = F.make_dt_interval(mins=F.minute(ts), secs=F.extract(F.lit("SECOND"), ts))
    floor = ts - past
    return F.when(floor == ts, ts).otherwise(F.timestamp_add("HOUR", F.lit(1), floor))


def observation_window(events: DataFrame, window_hours: int = 1440) -> DataFrame:
    """Each subject's events charted before ``T = ceil_hour(t0 + window_hours)``,
    ``t0`` being the subject's first chart time; the first event is always kept.
    ``has_caregiver`` flags a non-null caregiver and does not filter."""
    # filter first, so that it reaches the scan; repeats cannot change the first chart time
    charted = events.where(F.col("chart_time").isNotNull())
    ev = distinct_events(charted)
    starts = charted.groupBy("subject_id").agg(F.min("chart_time").alias("t0"))
    ends = starts.select("subject_id", "t0",
                         _ceil_hour(F.timestamp_add("HOUR", F.lit(window_hours), F.col("t0"))).alias("t_end"))
    kept = ev.join(ends, "subject_id").where(
        (F.col("chart_time") < F.col("t_end")) | (F.col("chart_time") == F.col("t0")))
    return kept.select(*WINDOW_COLUMNS[:-1], F.col("cg_id").isNotNull().alias("has_caregiver"))


def item_vocabulary(window: DataFrame) -> DataFrame:
    """``(item_id, idx)``: distinct items, sorted, numbered from 0.  The vocabulary
    is the feature width (hundreds of items), so numbering it in one ordered
    window is bounded by the number of distinct items, not by the events."""
    items = window.select("item_id").distinct()
    return items.select("item_id", (F.row_number().over(Window.orderBy("item_id")) - 1).cast("int").alias("idx"))


def item_means(window: DataFrame) -> DataFrame:
    """``(item_id, mean_value)`` over non-null values; null for text-valued items."""
    return window.groupBy("item_id").agg(F.avg("value_num").alias("mean_value"))


def caregiver_coverage(window: DataFrame) -> DataFrame:
    """``(hadm_id, coverage)``: 1 when every windowed event names a caregiver."""
    return window.groupBy("hadm_id").agg(F.min(F.col("has_caregiver").cast("int")).cast("int").alias("coverage"))


def _one_row(df: DataFrame) -> DataFrame:
    """Tag a one-row table for a broadcast equi-join on a constant key."""
    return F.broadcast(df.withColumn("_one", F.lit(1)))


def mean_vector(vocab: DataFrame, means: DataFrame) -> DataFrame:
    """One row holding the vocabulary-ordered item means (0.0 where an item has
    none) and the width ``V``."""
    ordered = (vocab.join(means, "item_id", "left")
               .select("idx", F.coalesce(F.col("mean_value"), F.lit(0.0)).alias("m")))
    return ordered.agg(F.transform(F.sort_array(F.collect_list(F.struct("idx", "m"))), lambda s: s["m"]).alias("means"),
                       F.count(F.lit(1)).cast("int").alias("width"))


def admission_features(window: DataFrame, vocab: DataFrame, means: DataFrame) -> DataFrame:
    """One row per admission with window rows: ``(hadm_id, subject_id, features,
    coverage, los_hours)``.

    Feature ``j`` is the first non-null value (by chart time, then row id) of
    vocabulary item ``j`` in the admission, else the item's mean, else 0.0.  Items
    outside the vocabulary are ignored.  Each admission collects only its own
    sparse (idx, value) entries, at most ``V``; the dense array is built last."""
    firsts = (window.where(F.col("value_num").isNotNull())
              .groupBy("hadm_id", "item_id")
              .agg(F.min_by("value_num", F.struct("chart_time", "row_id")).alias("v")))
    sparse = (firsts.join(vocab, "item_id")
              .groupBy("hadm_id").agg(F.map_from_entries(F.collect_list(F.struct("idx", "v"))).alias("sparse")))
    stays = window.groupBy("hadm_id").agg(
        F.min("subject_id").alias("subject_id"),
        F.min(F.col("has_caregiver").cast("int")).cast("int").alias("coverage"),
        hours_between(F.min("chart_time"), F.max("chart_time")).alias("los_hours"))
    dense = (stays.join(sparse, "hadm_id", "left")
             .withColumn("_one", F.lit(1)).join(_one_row(mean_vector(vocab, means)), "_one"))
    features = F.transform(F.sequence(F.lit(0), F.col("width") - 1),
                           lambda j: F.coalesce(F.element_at(F.col("sparse"), j),
                                                F.element_at(F.col("means"), j + 1)))
    features = F.when(F.col("width") > 0, features).otherwise(F.array().cast("array<double>"))
    return dense.select("hadm_id", "subject_id", features.alias("features"), "coverage", "los_hours")


def feature_violations(features: DataFrame, width: int | F.Column, feature_col: str = "features") -> DataFrame:
    """``(hadm_id, problem)`` for every way a row breaks the feature specification:
    missing_features, wrong_width, null_feature, missing_coverage, missing_label."""
    width = F.lit(width) if isinstance(width, int) else width
    arr = F.col(feature_col)
    checks = [
        ("missing_features", arr.isNull()),
        ("wrong_width", arr.isNotNull() & (F.size(arr) != width)),
        ("null_feature", arr.isNotNull() & F.exists(arr, lambda x: x.isNull())),
        ("missing_coverage", F.col("coverage").isNull()),
        ("missing_label", F.col("los_hours").isNull()),
    ]
    problems = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return features.select("hadm_id", F.explode(problems).alias("problem"))


def require_valid(features: DataFrame, width, feature_col: str = "features") -> None:
    """Stop the job when any feature row violates the specification."""
    bad = feature_violations(features, width, feature_col).limit(20).collect()
    if bad:
        listed = ", ".join(f"{r.hadm_id}:{r.problem}" for r in bad)
        raise ValueError(f"feature rows violate the specification: {listed}")


def fit_min_max(features: DataFrame, feature_col: str = "features") -> DataFrame:
    """Scaler state ``(pos, lo, hi)`` per feature position.  A positional explode
    and a partial aggregate: each task ships one (lo, hi) per position."""
    return (features.select(F.posexplode(feature_col).alias("pos", "x"))
            .groupBy("pos").agg(F.min("x").alias("lo"), F.max("x").alias("hi")))


def apply_min_max(features: DataFrame, scaler: DataFrame, feature_col: str = "features",
                  out: str = "scaled_features") -> DataFrame:
    """``(v - lo) / (hi - lo)`` per position, 0.5 where ``hi == lo``.  The bounds
    (one entry per feature) are gathered into one broadcast row."""
    bounds = scaler.agg(F.sort_array(F.collect_list(F.struct("pos", "lo", "hi"))).alias("_b"))
    scaled = F.transform(F.col(feature_col), lambda x, i: F.when(
        F.col("_b")[i]["hi"] == F.col("_b")[i]["lo"], F.lit(0.5)).otherwise(
        (x - F.col("_b")[i]["lo"]) / (F.col("_b")[i]["hi"] - F.col("_b")[i]["lo"])))
    joined = features.withColumn("_one", F.lit(1)).join(_one_row(bounds), "_one")
    rest = [c for c in features.columns if c != feature_col]
    return joined.select(*rest, scaled.alias(out))


def split_label(key: str = "hadm_id", eval_percent: float = 20.0, seed: int = 42) -> F.Column:
    """'eval' when ``100 x < eval_percent * 2^32`` for ``x = md5_fraction_key``, else 'train'."""
    if not 0 < eval_percent < 100:
        raise ValueError("eval_percent must lie strictly between 0 and 100")
    x = md5_fraction_key(key, seed)
    return F.when(F.lit(100).cast("double") * x < F.lit(eval_percent * 2.0 ** 32),
                  F.lit("eval")).otherwise(F.lit("train"))


def fold_of(key: str = "hadm_id", k: int = 5, seed: int = 42) -> F.Column:
    """Fold ``x mod k`` for ``x = md5_fraction_key``."""
    return F.pmod(md5_fraction_key(key, seed), F.lit(k)).cast("int")


def category_counts(rows: DataFrame, entity: str, category: str, categories: list[str],
                    names: list[str] | None = None) -> DataFrame:
    """Per entity, the number of rows of each listed category: categories are
    trimmed and compared case-insensitively; nulls count for nothing."""
    names = names or [c.lower() for c in categories]
    norm = F.upper(F.trim(F.col(category)))
    aggs = [F.sum(F.when(norm == c.upper(), 1).otherwise(0)).cast("bigint").alias(n)
            for c, n in zip(categories, names)]
    return rows.groupBy(entity).agg(*aggs)
