"""Numbering and pair scoring that split a popular key over many tasks."""

import random

from pyspark.sql import functions as F

from tessera.operators.jaccard import member_rows, pair_overlap
from tessera.operators.ranking import number_all, top_k


def test_places_within_keys_of_any_size(spark):
    rng = random.Random(4)
    rows = [(rng.choice([1, 1, 1, 1, 2, 3]), rng.randrange(50), i) for i in range(5000)] + [(9, 0, -1)]
    df = spark.createDataFrame(rows, "k long, v long, i long").repartition(6)
    got = number_all(df, ["k"], [F.col("v").desc(), F.col("i").asc()]).collect()
    want = {}
    for k in {r[0] for r in rows}:
        for place, r in enumerate(sorted((r for r in rows if r[0] == k), key=lambda r: (-r[1], r[2])), 1):
            want[r] = place
    assert {(r.k, r.v, r.i): r["rank"] for r in got} == want and len(got) == len(rows)


def test_all_rows_are_ranked_without_one_task_for_all(spark):
    df = spark.range(3000).withColumn("v", F.col("id") % 7)
    ranked = top_k(df, [F.col("v").asc(), F.col("id").desc()], None)
    assert [r.id for r in ranked.orderBy("rank").collect()] == sorted(range(3000), key=lambda i: (i % 7, -i))
    assert ranked.agg(F.min("rank"), F.max("rank")).first() == (1, 3000)
    assert top_k(df.limit(0), [F.col("id")], None).count() == 0


def test_pairs_of_popular_keys_are_counted_in_cells(spark):
    rng = random.Random(8)
    sets = {k: {rng.randrange(60) for _ in range(rng.choice([3, 10, 80]))} for k in range(30)}
    rows = member_rows(spark.createDataFrame([(k, m) for k, s in sets.items() for m in s], "a long, b long"), "a", "b")
    pairs = spark.createDataFrame([(a, b) for a in (0, 1, 2) for b in range(35) if a != b], "x long, y long")
    got = pair_overlap(pairs, "x", "y", rows, block_size=4).collect()
    assert {(r.x, r.y): (r.i, r.s1, r.s2) for r in got} == {
        (a, b): (len(sets[a] & sets.get(b, set())), len(sets[a]), len(sets.get(b, ()))) for a in (0, 1, 2) for b in range(35) if a != b}
