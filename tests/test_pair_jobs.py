"""Jobs on pairs move the sets that they compare between tasks, never the counted pairs."""

from tessera.plans import search


def counts_in_place(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "MapInArrow" in plan and "Exchange" not in plan.split("MapInArrow")[0]


def test_matches_of_many_searches_stay_where_they_are_scored(spark):
    index = spark.sql("select m.id movie_id, t.id || '' term, 20 f_max, if(t.id = 0, 0D, (m.id % 50 + 1) / t.id) tf_idf from range(60) m, range(4) t")
    catalog = spark.sql("select id movie_id, 'title ' || (id % 2) title from range(59)")
    searches = spark.createDataFrame([("0",), ("1 2 2",), ("none",), (None,), ("0",)], "search string")
    got = search.search_many(index, searches, catalog, k=3)
    assert "FlatMapGroupsInArrow" in got._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.search, r["rank"], r.movie_id, r.score) for r in got.collect()) == [
        ("0", 1, 0, 0.0), ("0", 2, 2, 0.0), ("0", 3, 4, 0.0), ("1 2 2", 1, 49, 100.0), ("1 2 2", 2, 48, 98.0), ("1 2 2", 3, 47, 96.0)]
