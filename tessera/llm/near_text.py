"""Near-duplicate documents by min-max hashing, confirmed on their full shingle sets.

Every permutation of a document's shingles is used twice, through its minimum and
its maximum, so a signature of 160 values takes 80 permutations.  Both ends agree
between two documents with a probability equal to their Jaccard similarity.  32
bands of five values find a pair of similarity 0.75 but for one in 6,000.

Documents that share a band form loose groups, tied together through the smallest
id of each band value rather than through all pairs.  Inside a group the full
shingle sets are compared: the texts of a group go to one task in blocks of at
most ``BLOCK`` documents, and a larger group is spread over one task for each pair
of its blocks.  Tasks return only the links that hold their groups together.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import smallest_reachable
from tessera.llm.filters import bits_for, holds, packed
from tessera.llm.store import Store
from tessera.llm.words import mixed, powers, shingles, word_pieces

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BANDS, ROWS = 32, 5
#: Documents of one group that are compared with one another in a single step.
BLOCK = 512
#: Documents that one task compares at least, so that small groups share a task.
PACK = 1024


def signatures(runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Band values of each row: minima and maxima of its shingles under fixed permutations."""
    rng = np.random.default_rng(5)
    times = rng.integers(1, 2**31, BANDS * ROWS // 2, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    plus = rng.integers(0, 2**32, BANDS * ROWS // 2, dtype=np.uint32)
    runs = (runs >> np.uint64(32)).astype(np.uint32)
    ends = np.cumsum(counts)
    out = np.zeros((len(counts), 2 * len(times)), np.uint64)
    for row in np.flatnonzero(counts):
        low, high = None, None
        for at in range(ends[row] - counts[row], ends[row], 2048):
            moved = runs[at:min(at + 2048, ends[row]), None] * times + plus
            a, b = moved.min(0), moved.max(0)
            low, high = (a, b) if low is None else (np.minimum(low, a), np.maximum(high, b))
        out[row, ::2], out[row, 1::2] = low, high
    bands = (out.reshape(len(counts), BANDS, ROWS) * powers(0xC2B2AE3D27D4EB4F, ROWS + 1)[1:]).sum(2, dtype=np.uint64)
    return mixed(bands + np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).astype(np.int64)


def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, a key that equal sets share, and the band values of each document."""
    for batch in batches:
        for lo, hi, words, counts in word_pieces(batch.column("text")):
            runs, n = shingles(words, counts)
            bands = signatures(runs, n)
            sizes, keys = np.zeros(hi - lo, np.int64), np.zeros((hi - lo, 2), np.uint64)
            for row, part in enumerate(np.split(runs, np.cumsum(n)[:-1])):
                part = np.unique(part)
                sizes[row] = len(part)
                keys[row] = part.sum(dtype=np.uint64), mixed(part ^ np.uint64(0xA0761D6478BD642F)).sum(dtype=np.uint64)
            bare = sizes == 0
            lists = pa.ListArray.from_arrays(pa.array(np.arange(hi - lo + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(lo, hi - lo), pa.array(sizes),
                 pa.array(keys[:, 0].astype(np.int64), mask=bare), pa.array(keys[:, 1].astype(np.int64), mask=bare), lists],
                names=["doc_id", "n_shingles", "key1", "key2", "bands"])


def linked(runs: list[np.ndarray], part: int, whole: int) -> np.ndarray:
    """For sets of shingles, the first set that each is tied to by links of the given similarity."""
    size = np.array([len(x) for x in runs])
    own = np.repeat(np.arange(len(runs)), size)
    _, code, often = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    shared = often[code] > 1
    own, code = own[shared], code[shared]
    common = np.zeros((len(runs), len(runs)), np.float32)
    if len(code):
        code = np.unique(code, return_inverse=True)[1]
        order = np.argsort(code, kind="stable")
        own, code = own[order], code[order]
        for low in range(0, int(code[-1]) + 1, 2048):
            a, b = np.searchsorted(code, [low, low + 2048])
            has = np.zeros((len(runs), 2048), np.float32)
            has[own[a:b], code[a:b] - low] = 1
            rows = np.unique(own[a:b])
            common[np.ix_(rows, rows)] += has[rows] @ has[rows].T
    near = whole * common >= part * (size[:, None] + size - common)
    np.fill_diagonal(near, True)
    first = np.arange(len(runs))
    while True:
        low = np.where(near, first, len(runs)).min(1)
        if (low == first).all():
            return first
        first = low


def confirmed(part: int, whole: int):
    """A task over packs of cells that returns the links holding each cell's documents together."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("doc_id", "ascending")])
        sets: list[np.ndarray] = []
        for lo, hi, words, counts in word_pieces(table.column("text")):
            runs, n = shingles(words, counts)
            sets += [np.unique(x) for x in np.split(runs, np.cumsum(n)[:-1])]
        ids, cells = table.column("doc_id").to_numpy(), table.column("cell").to_numpy()
        ends = [*np.flatnonzero(np.diff(cells)) + 1, len(cells)]
        a, b, lo = [], [], 0
        for hi in ends:
            first = linked(sets[lo:hi], part, whole)
            tied = np.flatnonzero(first != np.arange(hi - lo))
            a.append(ids[lo + tied])
            b.append(ids[lo + first[tied]])
            lo = hi
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})
    return compare


def members(shared):
    """A task that passes on the documents whose id is in the filter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            yield batch.filter(pa.array(holds(shared.value, ids.fill_null(0).to_numpy().view(np.uint64)) & ~np.array(ids.is_null())))
    return run


def near_duplicates(docs: DataFrame, store: Store, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked when 100 times the shared shingles are at least ``percent``
    times all shingles of the two.  ``component_id`` is the smallest id reachable
    over links; ``kept`` marks the document that carries it.  Null, empty and blank
    texts have no shingles and are linked with nothing.  Rows with equal sets are one
    class from the start, however many they are.  Rows sharing a ``doc_id`` count as
    one document in links; a row without an id is described but linked with nothing.
    """
    docs = docs.select("doc_id", "text")
    seen = store.save("described", docs.mapInArrow(
        described, "doc_id long, n_shingles long, key1 long, key2 long, bands array<long>"))
    firsts = seen.where("doc_id is not null and key1 is not null").groupBy("key1", "key2").agg(F.min("doc_id").alias("lowest"))
    reps = store.save("classes", firsts)
    banded = seen.join(reps, (seen.key1 == reps.key1) & (seen.key2 == reps.key2) & (seen.doc_id == reps.lowest)).select(
        "doc_id", F.explode("bands").alias("band"))
    banded = store.save("banded", banded)
    heads = banded.groupBy("band").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("tail")).where("head != tail")
    loose = smallest_reachable(
        banded.join(heads, "band").where("doc_id != head").select(F.col("doc_id").alias("a"), F.col("head").alias("b")),
        store, "loose")
    loose = store.save("groups", loose.union(loose.select("component", "component").distinct()))
    store.drop("banded")

    sizes = loose.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    member = loose.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    cells = member.select("node", "component", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "node", F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("cell"))
    cells = store.save("cells", cells)
    packs = max(1, cells.count() // PACK)
    # most documents are in no group, so they are left out before texts are shuffled
    nodes = loose.select(F.col("node").alias("code"))
    shared = store.spark.sparkContext.broadcast(packed(nodes, bits_for(loose.count())))
    docs = docs.mapInArrow(members(shared), "doc_id long, text string")
    links = cells.join(docs, cells.node == docs.doc_id).select(
        "doc_id", "cell", "text", F.pmod(F.xxhash64("cell", F.lit(1)), F.lit(packs)).alias("pack")).groupBy("pack").applyInArrow(
        confirmed(percent, 100), "a long, b long")
    groups = smallest_reachable(links, store, "links")
    reps = reps.join(groups, reps.lowest == groups.node, "left").select(
        "key1", "key2", F.coalesce("component", "lowest").alias("component_id"))
    return seen.join(reps, ["key1", "key2"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
