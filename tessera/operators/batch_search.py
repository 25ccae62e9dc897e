"""Many keyword searches answered at once against a TF-IDF index.

Blocks of searches meet blocks of documents, each pair of blocks in one task.  A score is
final there, so only the best documents of each search leave the task; the matches
themselves, which grow with searches times documents, are never rows of a table.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.jaccard import materialize
from tessera.operators.overlaps import best

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Searches or documents in a block, and pairs of them that are worth a task of their own.
BLOCK, TASK_PAIRS = 16384, 4_000_000
#: Scores held, and matches added up, at a time.
STRIP = 2_000_000
#: Stands for a score of zero, which a term of every document gives, as opposed to no match.
NOTHING = 1e-300


def entries(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place of the row, term, weight) of all terms of one side."""
    terms, weights = rows.column("terms").combine_chunks(), rows.column("weights").combine_chunks()
    of = np.repeat(np.arange(len(terms)), np.asarray(terms.value_lengths()))
    return of, terms.flatten().to_numpy(), weights.flatten().to_numpy()


def answered(k: int):
    """A task giving the ``k`` best documents of each search in a cell, and those that may tie with them."""
    def run(cell: pa.Table) -> pa.Table:
        is_search = np.array(cell.column("is_search"))
        searches, docs = (cell.filter(pa.array(x)).combine_chunks() for x in (is_search, ~is_search))
        found, place, n = [], docs.column("no").to_numpy(), docs.num_rows
        if n and searches.num_rows:
            doc, term, weight = entries(docs)
            order = np.argsort(term, kind="stable")
            doc, term, weight = doc[order], term[order], np.maximum(weight[order], NOTHING)
            of, wanted, times = entries(searches)
            first = np.searchsorted(term, wanted)
            size = np.searchsorted(term, wanted, "right") - first
            starts = np.searchsorted(of, np.arange(searches.num_rows + 1))
            matches = np.r_[0, np.cumsum(size)][starts]
            lo = 0
            while lo < searches.num_rows:
                hi = min(lo + max(1, STRIP // n), int(np.searchsorted(matches, matches[lo] + STRIP, "right")) - 1)
                hi = max(hi, lo + 1)
                own = slice(starts[lo], starts[hi])
                many = size[own]
                at = np.repeat(first[own] - (np.cumsum(many) - many), many) + np.arange(many.sum())
                score = np.bincount(np.repeat((of[own] - lo) * n, many) + doc[at], np.repeat(times[own], many) * weight[at], (hi - lo) * n)
                score[(score > 0) & (score < NOTHING * 1e10)] = NOTHING
                score = score.reshape(hi - lo, n)
                x, y = best(score, np.full(hi - lo, k), place)
                found.append((lo + x, place[y], score[x, y]))
                lo = hi
        x, y, score = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        return pa.table({"search": searches.column("no").to_numpy()[x], "doc": y.astype(np.int64),
                         "score": np.where(score <= NOTHING, 0.0, score)})
    return run


def best_documents(searches: DataFrame, docs: DataFrame, k: int) -> DataFrame:
    """``(search, doc, score)`` with the ``k`` best documents of every search, and some more that may tie with them.

    Both sides hold (no, term, weight) rows; a score sums the products of the weights over common terms.
    Of equal scores, those with a smaller ``no`` of the document are better."""
    codes = materialize(docs.select("term").distinct().withColumn("code", F.monotonically_increasing_id()))

    def lists(side: DataFrame) -> DataFrame:
        packed = side.join(codes, "term").groupBy("no").agg(F.collect_list(F.struct("code", F.col("weight").cast("double").alias("weight"))).alias("x"))
        return materialize(packed.select("no", F.col("x.code").alias("terms"), F.col("x.weight").alias("weights")))

    sides = [lists(searches), lists(docs)]
    sizes = [side.count() for side in sides]
    across = max(1, math.ceil(sizes[1] / BLOCK))
    tasks = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    down = max(1, math.ceil(max(sizes[0] / BLOCK, min(tasks, sizes[0] * sizes[1] / TASK_PAIRS) / across)))

    def dealt(side: DataFrame, is_search: bool) -> DataFrame:
        own, others = (down, across) if is_search else (across, down)
        side = side.withColumn("own", F.pmod(F.xxhash64("no"), F.lit(own))).withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
        row, column = ("own", "other") if is_search else ("other", "own")
        return side.select((F.col(row) * across + F.col(column)).cast("long").alias("cell"), F.lit(is_search).alias("is_search"),
                           "no", "terms", "weights")

    cells = dealt(sides[0], True).unionByName(dealt(sides[1], False)).repartition(down * across, "cell")
    return cells.groupBy("cell").applyInArrow(answered(k), "search long, doc long, score double")
