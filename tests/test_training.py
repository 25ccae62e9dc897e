"""The rating and energy models: held-out quality, outputs on disk, and top lists against plain Python."""

import math
import statistics

from tessera.operators.rating_model import best_unrated, fit_offsets, predict_ratings
from tessera.plans import los
from tessera.plans.training import energy_model_run, rating_model_run
from tests.brute import table


def rmse(pairs):
    return math.sqrt(statistics.fmean((a - b) ** 2 for a, b in pairs))


def test_ratings_are_predicted_better_than_by_their_mean(spark, odd_dir, work):
    rows = rating_model_run(spark, odd_dir, work=work).collect()
    assert len({(r.user_id, r.movie_id) for r in rows}) == len(rows)
    train = [r.rating for r in spark.read.parquet(f"{work}/sets").where("split = 'train'").collect()]
    error = rmse((r.rating, r.prediction) for r in rows)
    assert error <= 0.95 * rmse((r.rating, statistics.fmean(train)) for r in rows)
    assert math.isclose(spark.read.parquet(f"{work}/metrics").first().rmse, error)
    rated = {(r.user_id, r.movie_id) for r in table(odd_dir, "ratings").itertuples()}
    picks = [(r.user_id, r.movie_id) for r in spark.read.parquet(f"{work}/recommendations").collect()]
    assert picks and not rated & set(picks)


def test_best_unrated_equals_ranking_all_movies(spark):
    rows = [(u, m, float((u * m) % 5 + 1)) for u in range(6) for m in range(12) if (u + m) % 3 or u == 5]
    rated = spark.createDataFrame([*rows, rows[0]], "user_id long, movie_id long, rating double")
    model = fit_offsets(rated.where("movie_id != 7"))
    offset = {r.movie_id: r.movie_offset for r in model["movies"].collect()}
    want = set()
    for u in range(6):
        free = sorted(set(range(12)) - {m for v, m, _ in rows if v == u}, key=lambda m: (-offset.get(m, 0.0), m))
        want |= {(u, m, i + 1) for i, m in enumerate(free[:3])}
    assert {(r.user_id, r.movie_id, r["rank"]) for r in best_unrated(model, rated, 3).collect()} == want


def test_unknown_users_and_movies_get_the_mean(spark):
    train = spark.createDataFrame([(1, 1, 4.0), (1, 2, 2.0)], "user_id long, movie_id long, rating double")
    new = spark.createDataFrame([(9, 9), (None, None)], "user_id long, movie_id long")
    assert [r.prediction for r in predict_ratings(fit_offsets(train), new).collect()] == [3.0, 3.0]


def test_energies_follow_from_atom_counts(spark, odd_dir, work):
    # energies made up for the test
    molecules = los.category_count_features(spark, odd_dir).selectExpr("*", "cast(3 * c + h + 2 * n as double) as energy")
    rows = energy_model_run(spark, molecules, work).collect()
    assert len(rows) == molecules.count() and {r.split for r in rows} == {"train", "eval"}
    assert all(abs(r.energy - r.predictions[0]) < 0.01 for r in rows)
    assert spark.read.json(f"{work}/predictions").count() == len(rows)
