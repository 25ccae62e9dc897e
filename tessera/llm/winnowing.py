"""Document fingerprints by winnowing, and how alike fingerprints make documents look.

Every run of ``GRAM`` characters is hashed, and of each ``WINDOW`` successive hashes the
smallest is kept with its position, the rightmost where several are equal.  Two texts that
share a passage of ``GRAM + WINDOW - 1`` characters therefore share a hash inside it.

To learn how far a fingerprint still recognises an edited text, each document is also given
the beginning of its neighbour in id order in place of its own last third.  Neighbours meet
by ranges of ids: a range holds the documents between two split points and, after them, the
one that follows, so texts are shuffled once and read as a stream.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import PIECE, mixed, shingles

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRAM, WINDOW = 12, 39
LOW = np.uint64(0xFFFFFFFF)
HIGH = np.uint64(32)


def lowest(keys: np.ndarray, window: int) -> np.ndarray:
    """The smallest of every ``window`` successive keys."""
    span = 1
    while 2 * span <= window:
        keys, span = np.minimum(keys[:-span], keys[span:]), 2 * span
    return np.minimum(keys[:len(keys) - (window - span)], keys[window - span:])


def picked(codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kept hashes of texts given end to end as code points: hash, position in its text, and their number in each text."""
    runs, n = shingles(mixed(codes.astype(np.uint64) + np.uint64(1)), lengths, GRAM)
    begin = np.cumsum(n) - n
    keys = (runs >> HIGH << HIGH) | (LOW - np.arange(len(runs), dtype=np.uint64))
    best = [np.zeros(0, np.uint64)]
    if len(keys) >= WINDOW:
        inside = np.arange(len(keys) - WINDOW + 1) + WINDOW <= np.repeat(begin + n, n)[:len(keys) - WINDOW + 1]
        best.append(lowest(keys, WINDOW)[inside])
    short = np.flatnonzero((n > 0) & (n < WINDOW))
    if len(short):
        edges = np.stack([begin[short], begin[short] + n[short]], 1).ravel()
        best.append(np.minimum.reduceat(np.append(keys, LOW), edges)[::2])
    at = np.unique((LOW - (np.concatenate(best) & LOW)).astype(np.int64))
    row = np.searchsorted(begin + n, at, "right")
    return (runs[at] >> HIGH).astype(np.uint32), at - begin[row], np.bincount(row, minlength=len(lengths))


def fingerprints(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Kept hashes and their positions, in order, for each text.  An empty text has none; one shorter than ``GRAM`` has one."""
    out, lo = [], 0
    lengths = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(lengths)
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] - lengths[lo] + PIECE, "right")))
        codes = np.frombuffer("".join(texts[lo:hi]).encode("utf-32-le"), "<u4")
        hashes, at, n = picked(codes, lengths[lo:hi])
        cuts = np.cumsum(n)[:-1]
        out += zip(np.split(hashes, cuts), np.split(at, cuts))
        lo = hi
    return out


def written(hashes: np.ndarray, at: np.ndarray) -> str:
    """``position:hash`` of each kept hash, the hash in hexadecimal."""
    return " ".join([f"{p}:{h:08x}" for p, h in zip(at.tolist(), hashes.tolist())])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared hashes by all hashes of two fingerprints; two empty ones are alike."""
    a, b = set(a.tolist()), set(b.tolist())
    return len(a & b) / len(a | b) if a or b else 1.0


def routed(splits: np.ndarray, first: int, parts: int):
    """A task that gives each row its range of ids, and the range above each split point a copy of the row there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            bare = np.asarray(ids.is_null())
            value = ids.fill_null(0).to_numpy()
            part = np.where(bare, -1 - np.arange(len(bare)) % parts, np.searchsorted(splits, value))
            place = np.searchsorted(splits, value, "right")
            follows = np.flatnonzero(~bare & ((place > part) | (value == first)))
            rows = np.r_[np.arange(len(bare)), follows]
            part = np.r_[part, np.where(value[follows] == first, 0, place[follows])]
            guest = np.arange(len(rows)) >= len(bare)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(guest), *batch.take(pa.array(rows)).columns], names=["part", "guest", "doc_id", "text"])
    return run


def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Describe each document of sorted ranges by its own text and the row after it."""
    rest = None
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest else table
            rest = table.slice(len(table) - 1)
            yield described(table)
    if rest:
        yield described(rest, True)


def described(table: pa.Table, last: bool = False) -> pa.RecordBatch:
    """All rows but the last, which awaits its next document, or the ``last`` one, which has none."""
    part, guest, ids, texts = (table.column(k).to_pylist() for k in ("part", "guest", "doc_id", "text"))
    texts = [t or "" for t in texts]
    rows = [i for i in range(len(texts) - (not last)) if not guest[i]]
    after = {i: texts[i + 1] if part[i] >= 0 and i + 1 < len(texts) else "" for i in rows}
    own = fingerprints(texts)
    edited = []
    for i in rows:
        cut = len(texts[i]) // 3
        edited.append(texts[i][:len(texts[i]) - cut] + after[i][:cut])
    none = np.zeros(0, np.uint32)
    new = fingerprints(edited)
    return pa.RecordBatch.from_arrays([
        pa.array([ids[i] for i in rows], pa.int64()),
        pa.array([len(texts[i]) for i in rows], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        pa.array([written(*own[i]) for i in rows], pa.string()),
        pa.array([written(*p) for p in new], pa.string()),
        pa.array([likeness(own[i][0], p[0]) for i, p in zip(rows, new)], pa.float64()),
        pa.array([likeness(own[i][0], own[i + 1][0] if part[i] >= 0 and i + 1 < len(own) else none) for i in rows], pa.float64()),
    ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next) for every row of ``docs``.

    The next document is the one with the next smaller id, after the smallest the one with the
    largest; a lone document is its own.  The edited text has the last third of the characters
    replaced by as many from the beginning of the next text, or by all of it if it is shorter.
    Null texts count as empty and have empty fingerprints, which are alike.  Rows sharing an id
    follow one another in the order of their texts.  A row without an id has no next document
    and is compared with an empty text.  Texts of any length are read whole, other columns are
    ignored, and an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / parts for k in range(1, parts)] or [0.5]
    splits, first = docs.agg(F.percentile_approx("doc_id", shares, max(10_000, 100 * parts)), F.max("doc_id")).first()
    if first is None:
        splits, first = [], -1
    splits = np.setdiff1d(np.array(splits, np.int64), [first])
    return docs.mapInArrow(routed(splits, first, parts), "part long, guest boolean, doc_id long, text string").repartition(
        parts, "part").sortWithinPartitions("part", "guest", F.desc("doc_id"), "text").mapInArrow(
        compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double")
