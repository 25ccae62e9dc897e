"""Length-of-stay features, scaling, splits and models on a six-row event table
and on the small tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import events as ev
from tessera.operators import features as fx
from tessera.operators import models as mx
from tessera.plans import los
from tessera.sources.schemas import CHART_EVENTS


def ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M")


# Made-up events: two subjects, three admissions, two items.
SIX = [
    (1, 1, 10, None, 100, ts("2020-01-01 08:00"), ts("2020-01-01 08:10"), 5, "1", 1.0, "u", 0, 0, None, None),
    (2, 1, 10, None, 100, ts("2020-01-01 09:30"), ts("2020-01-01 09:40"), 5, "3", 3.0, "u", 1, 0, None, None),
    (3, 1, 10, None, 200, ts("2020-01-02 14:00"), ts("2020-01-02 14:10"), None, "10", 10.0, "u", 1, 1, None, None),
    (4, 1, 11, None, 200, ts("2020-04-01 00:15"), ts("2020-04-01 00:20"), 6, "99", 99.0, "u", 0, 0, None, None),
    (5, 2, 20, None, 100, ts("2020-01-05 23:45"), ts("2020-01-05 23:50"), 6, "8", 8.0, "u", 0, 0, None, None),
    (6, 2, 20, None, 100, ts("2020-01-06 01:45"), ts("2020-01-06 01:50"), 6, None, None, None, 0, 0, None, None),
]


@pytest.fixture()
def six(spark):
    rows = SIX + [SIX[1]]  # one repeated delivery
    return spark.createDataFrame(rows, CHART_EVENTS)


def test_worked_events(six):
    status = [r.status for r in ev.value_timeline(six).where("subject_id = 1").collect()]
    assert status == ["Normal", "Warning", "Error", "Normal"]
    stays = {r.hadm_id: r.los_hours for r in ev.length_of_stay(six).collect()}
    assert stays == {10: 30.0, 11: 0.0, 20: 2.0}
    q = {r.row_id: r.quantity for r in ev.caregiver_item_quantity(six).where("subject_id = 1").collect()}
    assert q == {1: 0, 2: 0, 3: 16, 4: 96}


def test_worked_features(six):
    window = fx.observation_window(six)
    assert sorted(r.row_id for r in window.collect()) == [1, 2, 3, 5, 6]
    vocab, means = fx.item_vocabulary(window), fx.item_means(window)
    assert {r.item_id: r.mean_value for r in means.collect()} == {100: 4.0, 200: 10.0}
    feats = {r.hadm_id: (r.features, r.coverage, r.los_hours)
             for r in fx.admission_features(window, vocab, means).collect()}
    assert feats == {10: ([1.0, 10.0], 0, 30.0), 20: ([8.0, 10.0], 1, 2.0)}
    scaled_in = fx.admission_features(window, vocab, means)
    scaled = {r.hadm_id: r.scaled_features for r in
              fx.apply_min_max(scaled_in, fx.fit_min_max(scaled_in)).collect()}
    assert scaled == {10: [0.0, 0.5], 20: [1.0, 0.5]}


def test_short_window_keeps_first_event(six):
    kept = sorted(r.row_id for r in fx.observation_window(six, window_hours=24).collect())
    assert kept == [1, 2, 5, 6]


def test_violations_are_listed_and_stop_training(spark):
    # Made-up feature rows breaking the specification in every listed way.
    bad = spark.createDataFrame(
        [(1, [1.0, 2.0], 1, 3.0), (2, [1.0], 1, 3.0), (3, [None, 1.0], None, None), (4, None, 0, 1.0)],
        "hadm_id long, features array<double>, coverage int, los_hours double")
    problems = {(r.hadm_id, r.problem) for r in fx.feature_violations(bad, 2).collect()}
    assert problems == {(2, "wrong_width"), (3, "null_feature"), (3, "missing_coverage"),
                        (3, "missing_label"), (4, "missing_features")}
    with pytest.raises(ValueError):
        fx.require_valid(bad, 2)


def test_split_and_folds_ignore_partitioning(spark, small_dir):
    a = {(r.hadm_id, r.split) for r in los.train_eval_split(spark, small_dir).collect()}
    b = {(r.hadm_id, r.split) for r in los.train_eval_split(spark, small_dir).repartition(7).collect()}
    assert a == b
    folds = {r.hadm_id: r.fold for r in los.kfold_assign(spark, small_dir).collect()}
    assert set(folds.values()) <= set(range(5)) and len(folds) == len(a)


def test_scaled_features_in_unit_interval(spark, odd_dir, work):
    out = los.min_max_scale(spark, odd_dir, work=work)
    assert out.where(F.exists("scaled_features", lambda x: (x < 0) | (x > 1))).count() == 0


@pytest.mark.parametrize("kind", ["linear", "mlp"])
def test_regressors_beat_the_mean(spark, work, kind):
    import os
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    sets = los.preprocess(spark, los.load(spark, data, "chart_events"), work)
    mean = sets.where("split = 'train'").agg(F.avg("los_hours")).first()[0]
    _, preds = los.train(spark, sets, work, kind)
    model_rmse = mx.regression_metrics(preds).first().rmse
    base_rmse = mx.regression_metrics(preds.withColumn("prediction", F.lit(mean))).first().rmse
    limit = 0.95 if kind == "linear" else 1.0
    assert preds.where(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0
    assert model_rmse <= limit * base_rmse


def test_saved_model_scores_identically(spark, small_dir, work):
    out = los.model_save_load(spark, small_dir, work=work).collect()
    assert out and all(r.prediction_saved == r.prediction_loaded for r in out)


def test_metrics_worked_values(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 2.0)], "los_hours double, prediction double")
    m = mx.regression_metrics(df).first()
    assert (m.rows, m.rmse, m.mae) == (2, 1.0, 1.0)
    assert m.mcd == pytest.approx(1 - 8 / ((10 ** 0.5) * (8 ** 0.5)))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_no_fold_is_predicted_worse_than_by_the_mean_of_the_others(spark, folder, request):
    data = request.getfixturevalue(folder)
    got = {r.fold: r for r in los.cross_validate(spark, data).collect()}
    rows = fx.observation_window(spark.read.parquet(f"{data}/chart_events.parquet"))
    hours = los.admission_features(spark, data).select(fx.fold_of().alias("fold"), "los_hours").toPandas()
    assert rows.select("hadm_id").distinct().count() == sum(r.rows for r in got.values())
    for fold, r in got.items():
        own, rest = hours[hours["fold"] == fold]["los_hours"], hours[hours["fold"] != fold]["los_hours"]
        assert r.rows == len(own)
        assert r.rmse <= ((own - rest.mean()) ** 2).mean() ** 0.5 * (1 + 1e-9)


def test_all_steps_of_a_run_agree(spark, small_dir, work):
    """The end-to-end job writes the item count, metrics and predictions that its parts give alone."""
    run = {r.hadm_id: r for r in los.los_run(spark, small_dir, work).collect()}
    again = {r.hadm_id: r for r in los.predict_batch(spark, small_dir, work).collect()}
    assert run == again and all(len(r.predictions) == 1 for r in run.values())
    events = spark.read.parquet(f"{small_dir}/chart_events.parquet")
    assert set(run) == {r[0] for r in fx.observation_window(events).select("hadm_id").distinct().collect()}
    items = fx.observation_window(events).select("item_id").distinct().count()
    assert [r[0] for r in spark.read.text(f"{work}/items_count").collect()] == [str(items)]
    sets = spark.read.parquet(f"{work}/sets").where("split = 'eval'").select("hadm_id", "los_hours").collect()
    worst = sum((run[i].predictions[0] - y) ** 2 for i, y in sets) / len(sets)
    assert spark.read.parquet(f"{work}/metrics").first().rmse == pytest.approx(worst ** 0.5)
