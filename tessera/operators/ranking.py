"""Top-k helpers with a total order, so results do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.jaccard import materialize


def top_k(df: DataFrame, order: list[Column], k: int | None, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (all rows when ``k`` is None), numbered from 1.

    ``orderBy().limit()`` plans as a single TakeOrderedAndProject: every task keeps
    only its own best ``k`` rows, so the final ordering step sees ``k`` rows per task.
    All rows are numbered by :func:`number_all`, which no task sorts alone."""
    if k is None:
        return number_all(df, [], order, rank_col)
    return df.orderBy(*order).limit(k).withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group.  Spark inserts a partial
    WindowGroupLimit before the shuffle, so a large group ships only ``k`` rows per task."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def number_all(df: DataFrame, keys: list[str], order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Every row with its place by ``order`` among the rows of equal, non-null ``keys``.

    Rows are dealt out by ranges of (keys, order), so a key with very many rows lies in many tasks.
    Each range numbers its own rows, and what the ranges before it hold of the same key is added."""
    sort = [*[F.col(k) for k in keys], *order]
    rows = materialize(df.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn("_seq", F.monotonically_increasing_id()))
    rows = rows.withColumn("_part", F.shiftright("_seq", 33))
    spans = rows.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    # at most one row for each range, whatever a key holds
    earlier = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_part")) - F.col("_n")
    spans = spans.withColumn("_before", earlier).drop("_n")
    place = F.col("_seq") - F.col("_first") + F.col("_before") + 1
    return rows.join(spans, [*keys, "_part"]).withColumn(rank_col, place).select(*df.columns, rank_col)
