"""Follow-graph recommenders against plain-Python versions, on the worked
five-account graph and on generated tables."""

import pytest
from pyspark.sql import Row

from tessera.operators import graph as ops
from tessera.operators.jaccard import jaccard_pairs
from tests.brute import jac, sets, sig9, table

# Follows: 1 -> {2,3,4}, 2 -> {1,3,4,5}, 3 -> {4,5}, 4 -> {2,3,5}, 5 -> {4}.
MOCK = [(1, 2), (1, 3), (1, 4), (2, 1), (2, 3), (2, 4), (2, 5), (3, 4), (3, 5), (4, 2), (4, 3), (4, 5), (5, 4)]


def mock_edges(spark):
    return spark.createDataFrame([Row(user_id=a, follows_id=b) for a, b in MOCK])


def test_mock_graph_jaccard_both_directions(spark):
    edges = mock_edges(spark)
    out = {(r.user_id_1, r.user_id_2): (r.i, r.u) for r in
           jaccard_pairs(edges, "user_id", "follows_id", 0, names=("user_id_1", "user_id_2")).collect()}
    assert out[(1, 2)] == (2, 5) and out[(3, 5)] == (1, 2) and (4, 5) not in out
    back = {(r.user_id_1, r.user_id_2): (r.i, r.u) for r in
            jaccard_pairs(edges, "follows_id", "user_id", 0, names=("user_id_1", "user_id_2")).collect()}
    assert back[(2, 3)] == (2, 3) and (1, 2) not in back and back[(4, 5)] == (2, 5)


def test_mock_graph_who_to_follow(spark):
    edges = mock_edges(spark)
    recs = {(r.user_id, r.recommended_id): r.via_id for r in ops.recommend_follows(edges, 0).collect()}
    assert recs[(1, 5)] == 4
    by_followers = {r.user_id: (r.via_id, r.recommended_id) for r in ops.recommend_by_followers(edges, 0).collect()}
    assert by_followers[1] == (4, 5)


def brute_recommend_follows(edges, min_follows):
    f = sets(edges)
    q = {a for a, s in f.items() if len(s) >= min_follows}
    out = set()
    for a in q:
        cands = [v for v in f[a] if v != a and v in q]
        if not cands:
            continue
        v = min(cands, key=lambda v: (-sig9(jac(f[a], f[v])), v))
        for x in f[v]:
            if x != a and x not in f[a]:
                out.add((a, v, x, round(jac(f[a], f[v]), 9)))
    return out


def brute_recommend_by_followers(edges, min_followers):
    f = sets(edges)
    fol = sets((b, a) for a, b in edges)
    out = set()
    for a, follows in f.items():
        cands = [w for w in follows if w != a]
        if not cands:
            continue
        w = min(cands, key=lambda w: (-len(fol.get(w, ())), w))
        if len(fol.get(w, ())) < min_followers:
            continue
        best = None
        for x, s in fol.items():
            if x in (a, w) or x in follows or len(s) < min_followers:
                continue
            j = jac(fol[w], s)
            if j <= 0:
                continue
            key = (-sig9(j), x)
            if best is None or key < best[0]:
                best = (key, x, j)
        if best:
            out.add((a, w, best[1], round(best[2], 9)))
    return out


@pytest.mark.parametrize("minimum", [2, 20])
def test_recommend_follows_matches_brute_force(spark, odd_dir, minimum):
    pdf = table(odd_dir, "follows")
    edges = list(zip(pdf.user_id, pdf.follows_id))
    got = {(r.user_id, r.via_id, r.recommended_id, round(r.jaccard, 9)) for r in
           ops.recommend_follows(spark.read.parquet(f"{odd_dir}/follows.parquet"), minimum).collect()}
    assert got == brute_recommend_follows(edges, minimum)


@pytest.mark.parametrize("minimum", [2, 20])
def test_recommend_by_followers_matches_brute_force(spark, odd_dir, minimum):
    pdf = table(odd_dir, "follows")
    edges = list(zip(pdf.user_id, pdf.follows_id))
    got = {(r.user_id, r.via_id, r.recommended_id, round(r.jaccard, 9)) for r in
           ops.recommend_by_followers(spark.read.parquet(f"{odd_dir}/follows.parquet"), minimum).collect()}
    assert got == brute_recommend_by_followers(edges, minimum)


def test_influence_solves_its_equation(spark, odd_dir, work):
    pdf = table(odd_dir, "follows")
    f = sets((a, b) for a, b in zip(pdf.user_id, pdf.follows_id) if a != b)
    got = {r.user_id: r.score for r in ops.influence(spark.read.parquet(f"{odd_dir}/follows.parquet"), work).collect()}
    assert set(got) == {int(x) for c in pdf for x in pdf[c].dropna()} and sum(got.values()) == pytest.approx(1)
    idle = sum(s for a, s in got.items() if a not in f)
    want = dict.fromkeys(got, (0.15 + 0.85 * idle) / len(got))
    for a, followees in f.items():
        for b in followees:
            want[b] += 0.85 * got[a] / len(followees)
    assert got == pytest.approx(want, rel=1e-5)


def test_influence_of_an_empty_graph_is_empty(spark, work):
    assert ops.influence(spark.createDataFrame([], "user_id long, follows_id long"), work).count() == 0
