"""Connected components of a link table, in rounds of joins and grouped minima.

Each round first ties every larger neighbour of a node to the node's smallest
neighbour, then does the same among the smaller ones, until every component is a
star around its smallest node.  Heavy nodes only meet grouped minima, which
combine before the shuffle, and plain joins, which adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import Store


def smallest_reachable(links: DataFrame, store: Store, name: str = "links") -> DataFrame:
    """(node, component) for every node that ``links`` (a, b) tie to a smaller one.

    Direction, repeats, self-links and null ends do not matter.  A node that is
    itself the smallest of its component has no row.
    """
    edges = store.save(f"{name}0", links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state, turn = None, 0
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or now[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        upper = both.where("b > a").join(least, "a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        least = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = upper.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        state, turn = now, turn + 1
        edges = store.save(f"{name}{turn}", lower.union(least).distinct())
        store.drop(f"{name}{turn - 1}")
