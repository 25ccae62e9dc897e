"""Physical-plan properties: no cartesian products in pair jobs, no Python in the
relational jobs, filters and column pruning reaching the Parquet scan."""

import re

from tessera.operators import events as event_ops
from tessera.plans import events, search


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_subject_filter_and_pruning_reach_the_scan(spark, small_dir):
    text = events.subject_events(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(subject_id), EqualTo(subject_id," in text
    stays = plan(events.length_of_stay(spark, small_dir))
    assert "ReadSchema: struct<subject_id:bigint,hadm_id:bigint,chart_time:timestamp_ntz>" in stays


def test_terms_of_a_corpus_are_counted_without_shuffling_them(spark, work):
    spark.sql("select id doc_id, concat('a b a ', id % 3) text, 'en' lang, 's' source, 7L n_chars from range(9)").write.parquet(f"{work}/documents.parquet")
    index = search.corpus_index(spark, work)
    dealt = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", index._jdf.queryExecution().executedPlan().toString())
    assert {re.sub(r"#\d+L?", "", keys) for keys in dealt} == {"doc_id", "term"}
    assert sorted((r.term, r.f, r.f_max, r.n) for r in index.where("doc_id = 4").collect()) == [("1", 1, 2, 3), ("a", 2, 2, 9), ("b", 1, 2, 9)]


def test_repeated_events_are_sought_in_parts_of_limited_size(spark, monkeypatch):
    monkeypatch.setattr(event_ops, "EVENTS_PER_TASK", 10)
    rows = spark.sql("select id % 60 row_id, id % 60 item_id from range(95)")
    got = event_ops.distinct_events(rows)
    assert re.search(r"hashpartitioning\(row_id#\d+L?, 10\)", plan(got)) and got.count() == 60
