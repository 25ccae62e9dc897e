"""Near-duplicate vectors by Euclidean p-stable hashing, confirmed by their cosine.

Vectors are scaled to length one, where a cosine of 0.9 is a distance of 0.447.
A table hashes a vector by ``k`` projections on normal directions, each cut into
steps of ``STEP``.  The number of projections grows with the logarithm of the number
of vectors, which keeps unrelated vectors in a bucket few, and the number of tables
follows from the wanted recall.  Equal vectors are one class from the start.
Buckets are compared as matrix products in blocks; a large bucket is spread over
one task for each pair of its blocks.  A pair counts in the first table that it
shares, so no list of pairs has to be gathered.

Hashing may part a pair in every table.  Such pairs are found at the end, by comparing
blocks of all classes with one another.  That work grows with the square of the number of
different vectors; it is spread over tasks that hold two blocks each.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import smallest_reachable
from tessera.llm.store import Store
from tessera.llm.words import mixed, powers

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEP = 2.5
#: Share of the pairs just at the least cosine that some table should find.
RECALL = 0.995
#: Unrelated vectors that a bucket may hold on average.
CROWD = 64
BLOCK, PACK = 512, 2048
#: Numbers in the vectors of a block when all classes are compared, pairs worth a task, and those compared at a time.
BLOCK_PARTS, TASK_PAIRS, STRIP_PAIRS = 1 << 20, 1 << 25, 1 << 21
#: Near pairs whose buckets are looked up at a time.
LOOKED_UP = 1 << 16


def same_step(distance: float) -> float:
    """Chance that two points at this distance fall into one step of a projection."""
    r = STEP / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


def table_sizes(n: int, cosine: float) -> tuple[int, int]:
    """Projections per table and number of tables for ``n`` vectors."""
    near, far = same_step(math.sqrt(2 - 2 * cosine)), same_step(math.sqrt(2))
    k = max(2, math.ceil(math.log(max(1.0, n / CROWD)) / -math.log(far)))
    return k, math.ceil(math.log(1 - RECALL) / math.log(1 - near**k))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as doubles of length one."""
    rows = np.array(column.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(-1, width)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def hashed(k: int, tables: int):
    """A task that adds the bucket of each table to vectors of one length per batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.array(batch.column("width"))
            for width in np.unique(widths):
                part = pa.Table.from_batches([batch]).filter(pa.array(widths == width)).combine_chunks()
                rng = np.random.default_rng(int(width))
                lines, shift = rng.standard_normal((width, k * tables)), rng.uniform(0, STEP, k * tables)
                steps = np.floor((matrix(part.column("embedding").combine_chunks(), int(width)) @ lines + shift) / STEP)
                steps = steps.astype(np.int64).astype(np.uint64).reshape(-1, tables, k)
                keys = (steps * powers(0xC2B2AE3D27D4EB4F, k + 1)[1:]).sum(2, dtype=np.uint64)
                keys = mixed(keys + np.arange(1, tables + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15 + int(width) * 2)).astype(np.int64)
                at = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * tables)
                yield pa.RecordBatch.from_arrays(
                    [part.column("rep").combine_chunks(), pa.ListArray.from_arrays(at, pa.array(keys.ravel()))], names=["rep", "buckets"])
    return run


def tied(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors among ``n`` that have links, and the first one that each reaches over them.

    Each link comes in both directions, ordered by ``a``."""
    starts = np.flatnonzero(np.r_[True, a[1:] != a[:-1]])
    out, first = a[starts], np.arange(n)
    while True:
        low = np.minimum(first[out], np.minimum.reduceat(first[b], starts))
        if (low == first[out]).all():
            return out, low
        first[out] = low
        first = first[first]


def compared(cosine: float):
    """A task over packs of cells: per vector, its links found here first, and one tie that holds its group together."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("rep", "ascending")]).combine_chunks()
        cells, reps = table.column("cell").to_numpy(), table.column("rep").to_numpy()
        block, other, bucket = (table.column(x).to_numpy() for x in ("block", "other", "bucket"))
        copies, width = table.column("copies").to_numpy(), table.column("width").to_numpy()
        vectors, keys = table.column("embedding").combine_chunks(), table.column("buckets").combine_chunks()
        found, lo = [], 0
        for hi in [*np.flatnonzero(np.diff(cells)) + 1, len(cells)]:
            if hi - lo > 1:
                unit = matrix(vectors.slice(lo, hi - lo), int(width[lo]))
                near = unit @ unit.T >= cosine
                np.fill_diagonal(near, False)
                if near.any():
                    a, b = np.nonzero(near)
                    own = keys.slice(lo, hi - lo).flatten().to_numpy().reshape(hi - lo, -1)
                    same = own[a] == own[b]
                    here = own[a, same.argmax(1)] == bucket[lo]
                    # within one block a pair shows up again beside every other block
                    here &= (block[lo + a] != block[lo + b]) | (block[lo + a] == other[lo + a])
                    links = np.bincount(a, copies[lo + b] * here, hi - lo).astype(np.int64)
                    out, tie = tied(a, b, hi - lo)
                    found.append((reps[lo + out], reps[lo + tie], links[out]))
            lo = hi
        cols = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("a", "b", "links"), cols)))
    return run


def parted(cosine: float):
    """A task over two blocks of vectors, or one: the links and ties of near pairs that share no bucket."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        reps, copies, block = (table.column(x).to_numpy() for x in ("rep", "copies", "block"))
        width, keys = table.column("width")[0].as_py(), table.column("buckets").combine_chunks()
        unit, own = matrix(table.column("embedding").combine_chunks(), width), keys.flatten().to_numpy().reshape(len(reps), -1)
        left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        short, wide = unit.astype(np.float32), unit[right].astype(np.float32).T
        # single precision may be off by this much; doubles decide
        least, found, strip = cosine - (width + 4) * 2.0**-23, [], max(1, STRIP_PAIRS // len(right))
        for lo in range(0, len(left), strip):
            x, y = np.nonzero(short[left[lo:lo + strip]] @ wide >= least)
            a, b = left[lo + x], right[y]
            if block[left[0]] == block[right[0]]:
                a, b = a[a < b], b[a < b]
            keep = [np.zeros(0, bool)]
            for k in range(0, len(a), LOOKED_UP):
                p, q = a[k:k + LOOKED_UP], b[k:k + LOOKED_UP]
                keep.append(~(own[p] == own[q]).any(1) & ((unit[p] * unit[q]).sum(1) >= cosine))
            keep = np.concatenate(keep)
            if keep.any():
                a, b = np.r_[a[keep], b[keep]], np.r_[b[keep], a[keep]]
                order = np.argsort(a, kind="stable")
                out, tie = tied(a[order], b[order], len(reps))
                found.append((reps[out], reps[tie], np.bincount(a, copies[b], len(reps)).astype(np.int64)[out]))
        cols = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("a", "b", "links"), cols)))
    return run


def all_blocks(classes: DataFrame, n: int, parts: int) -> DataFrame:
    """``classes`` dealt to cells that each hold two blocks of vectors of one length, so that every pair meets once."""
    tasks = 2 * int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, math.ceil(max(parts / BLOCK_PARTS, min(math.sqrt(tasks), n / math.sqrt(TASK_PAIRS)))))
    return classes.withColumn("block", F.pmod(F.xxhash64("rep"), F.lit(blocks))).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("low", F.least("block", "other")).withColumn(
        "high", F.greatest("block", "other")).drop("other")


def near_vectors(vectors: DataFrame, store: Store, cosine: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other vectors at this cosine or above, ``component_id`` is the
    smallest id reachable over links and ``kept`` marks the vector that carries it.
    Null, empty and zero vectors and those with null or non-finite parts link with
    nothing, nor do vectors of different length with one another.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = F.col("vec_id").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding", F.coalesce(sound, F.lit(False)).alias("sound"))
    classes = store.save("classes", rows.where("sound").groupBy("embedding").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies")).withColumn("width", F.size("embedding")))
    n, parts = classes.agg(F.count("*"), F.coalesce(F.sum("width"), F.lit(0))).first()
    k, tables = table_sizes(n, cosine)
    keys = store.save("keys", classes.mapInArrow(hashed(k, tables), "rep long, buckets array<long>"))
    placed = keys.select("rep", F.explode("buckets").alias("bucket"))
    blocks = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select(
        "bucket", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    cells = placed.join(blocks, "bucket").withColumn("block", F.pmod(F.xxhash64("rep"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn(
        "cell", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))).drop("blocks")
    cells = store.save("cells", cells)
    packs = max(1, cells.count() // PACK)
    ties = cells.join(classes, "rep").join(keys, "rep").withColumn(
        "pack", F.pmod(F.xxhash64("cell", F.lit(1)), F.lit(packs))).groupBy("pack").applyInArrow(
        compared(cosine), "a long, b long, links long")
    rest = all_blocks(classes.join(keys, "rep"), n, parts).groupBy("width", "low", "high").applyInArrow(
        parted(cosine), "a long, b long, links long")
    ties = store.save("ties", ties.unionByName(rest))
    groups = smallest_reachable(ties, store)
    links = ties.groupBy("a").agg(F.sum("links").alias("links"))
    classes = classes.join(links, classes.rep == links.a, "left").join(groups, classes.rep == groups.node, "left").select(
        "embedding", F.coalesce("component", "rep").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.lit(True).alias("sound"))
    return rows.join(classes, ["embedding", "sound"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
