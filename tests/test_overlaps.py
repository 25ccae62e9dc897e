"""Comparing all sets with one another in blocks, on sets built here."""

import random

import pytest
from pyspark.sql import functions as F
from tessera.operators.jaccard import closest, jaccard_pairs


def family(names, seed, members=60):
    """Sets with a few members that nearly all share, as popular movies or accounts are."""
    rng = random.Random(seed)
    return {n: {m for m in range(members) if rng.random() < (0.9 if m < 4 else 0.08)} for n in names}


def rows_of(spark, sets, kind="key long, member long"):
    return spark.createDataFrame([(k, m) for k, s in sets.items() for m in s for _ in range(1 + m % 2)], kind)


def exact(sets, least=0.0):
    keys = sorted(sets)
    pairs = {(a, b): (len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a in keys for b in keys if a < b}
    return {p: iu for p, iu in pairs.items() if iu[0] and iu[0] >= least * iu[1]}


@pytest.mark.parametrize("percent", [0, 30])
def test_all_pairs_are_counted_in_blocks(spark, percent):
    sets = family(range(-20, 30), 1)
    got = jaccard_pairs(rows_of(spark, sets), "key", "member", percent=percent).collect()
    assert {(r.key_1, r.key_2): (r.i, r.u) for r in got} == exact(sets, percent / 100)
    assert len(got) == len({(r.key_1, r.key_2) for r in got})


def test_counting_pairs_shuffles_sets_and_not_pairs(spark):
    plan = jaccard_pairs(rows_of(spark, family(range(20), 2)), "key", "member")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("MapInArrow")[0].replace("AdaptiveSparkPlan", "")


def test_text_keys_and_members(spark):
    sets = {f"é{k}" if k % 3 else f"Z{k}": {f"m{m}" for m in s} for k, s in family(range(30), 3).items()}
    rows = spark.createDataFrame([(k, m) for k, s in sets.items() for m in s], "key string, member string")
    assert {(r.key_1, r.key_2): (r.i, r.u) for r in jaccard_pairs(rows, "key", "member").collect()} == exact(sets)


def test_closest_keys_with_ties_to_the_smallest(spark):
    sets = family(range(40), 4, 12)
    rows = closest(rows_of(spark, sets), "key", "member", 3).collect()
    both = {**exact(sets), **{(b, a): v for (a, b), v in exact(sets).items()}}
    for key in sets:
        def first(pairs):
            return sorted(pairs)[:3]
        want = first((-i / u, b) for (a, b), (i, u) in both.items() if a == key)
        assert first((-r.jaccard, r.other) for r in rows if r.key == key) == want


def test_no_sets(spark):
    assert jaccard_pairs(spark.range(0).select(F.col("id").alias("key"), F.col("id").alias("member")), "key", "member").count() == 0
