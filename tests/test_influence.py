"""Influence in the follow graph."""

from pyspark.sql import DataFrame

from tessera.operators import graph


def test_rounds_send_no_table_through_the_driver(spark, work, monkeypatch):
    plans = []
    write = graph.write_parquet

    def noted(df: DataFrame, path: str) -> None:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, path)

    monkeypatch.setattr(graph, "write_parquet", noted)
    edges = spark.sql("select id user_id, (id * id + 1) % 30 follows_id from range(30)")
    scores = graph.influence(edges, work).collect()
    assert abs(sum(r.score for r in scores) - 1) < 1e-6
    assert len(plans) > 3 and not any("Broadcast" in plan for plan in plans[2:])
