"""Finding benchmark items inside documents, edits of single words included.

Three steps, each on whole texts:

1. An item of *n* words with at most *k* edits leaves at least *n - 2 - 3k* of its runs of
   three words intact, so only stretches of text holding that many runs of items of
   similar length can match.  One running sum over the text finds them; nothing
   that could match is lost.
2. Items are cut into pieces of at most ``PIECE_WORDS`` words, since walks over long ones seldom
   survive many edits.  Windows of that size at every word of such a stretch are embedded by random walks that
   emit the current word at each step and then advance or stay, as a hash of the word
   and the step decides.  Two sequences at a small edit distance soon walk in step
   again, so their embeddings agree in most places.  Sampling a few places gives a key,
   and ``WALKS`` independent walks each give windows and pieces a chance to meet.
3. Where a window and a piece meet, the whole item is compared with the text by exact edit distance.

Only keys and words of the benchmark are sent to the tasks; it is read in parts of
``PART_WORDS`` words, one pass over the text for each, so what a task holds is bounded.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import PIECE, mixed, word_pieces

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Edits allowed per word of an item.
EDITS = 0.2
MIN_WORDS = 8
WALKS, SAMPLES = 40, 4
#: Walks in which a window and a piece must meet for the item to be compared.
MEETINGS = 2
PIECE_WORDS = 16
#: Words of benchmark text that one pass over the documents looks for.
PART_WORDS = 4_000_000
FILTER_BITS = 24
MULTIPLY = np.uint64(0xD6E8FEB86659FD93)


def triples(words: np.ndarray) -> np.ndarray:
    """A hash of each word with the two after it."""
    return mixed((words[:-2] * MULTIPLY + words[1:-1]) * MULTIPLY + words[2:])


def walk_keys(windows: np.ndarray, steps: int) -> np.ndarray:
    """Keys of word sequences, one column for each random walk of ``steps`` steps.

    A walk advances at every other step on average; past the end of a sequence it emits zero.
    """
    rows, n = np.arange(len(windows))[:, None], windows.shape[1]
    padded = np.concatenate([windows, np.zeros((len(windows), 1), np.uint64)], 1)
    rng = np.random.default_rng(steps)
    sampled = rng.permuted(np.arange(steps)[:, None] < np.full(WALKS, SAMPLES), axis=0)
    salts = rng.integers(1, 2**63, (steps, WALKS), dtype=np.uint64)
    at, keys = np.zeros((len(windows), WALKS), np.int64), np.zeros((len(windows), WALKS), np.uint64)
    for step in range(steps):
        word = padded[rows, at]
        now = sampled[step]
        keys[:, now] = keys[:, now] * MULTIPLY + word[:, now]
        at = np.minimum(at + ((word ^ salts[step]) * MULTIPLY >> np.uint64(63)).astype(np.int64), n)
    return mixed(keys + np.arange(1, WALKS + 1, dtype=np.uint64))


def fewest_edits(item: np.ndarray, text: np.ndarray, anywhere: bool) -> tuple[int, int]:
    """Fewest edits between the item and a stretch of the text, and the stretch's end; it starts ``anywhere`` or at 0."""
    ramp = np.arange(len(text) + 1)
    row = ramp * (not anywhere)
    for i, word in enumerate(item):
        step = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(np.r_[i + 1, step] - ramp) + ramp
    end = int(row.argmin())
    return int(row[end]), end


class Items:
    """A part of the benchmark, ready to be looked for; items within a tenth of each other's length form a class."""

    def __init__(self, ids: list[int], words: list[np.ndarray]):
        self.ids, self.words = ids, words
        self.known = np.zeros(1 << FILTER_BITS, bool)
        classes: dict[int, list[int]] = {}
        for i, item in enumerate(words):
            self.known[triples(item) >> np.uint64(64 - FILTER_BITS)] = True
            classes.setdefault(int(np.log(len(item)) / np.log(1.1)), []).append(i)
        self.classes = [self.indexed(np.array(own)) for own in classes.values()]

    def indexed(self, own: np.ndarray) -> tuple[int, int, int, np.ndarray, np.ndarray, np.ndarray]:
        """Longest item of a class, fewest triples a match keeps, words of a piece, walk keys in order, piece of each, and (item, place) of pieces."""
        sizes = [len(self.words[i]) for i in own]
        least = min(n - 2 - 3 * int(EDITS * n) for n in sizes)
        size = min(*sizes, PIECE_WORDS)
        pieces = np.array([(i, at) for i, n in zip(own, sizes) for at in np.linspace(0, n - size, -(-n // size)).astype(int)])
        # walks end before a piece does, so what follows it in a text seldom matters
        keys = walk_keys(np.array([self.words[i][at:at + size] for i, at in pieces]), 8 * size // 5).ravel()
        order = np.argsort(keys, kind="stable")
        return max(sizes), least, size, keys[order], (order // WALKS).astype(np.int32), pieces

    def found(self, words: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(row, item id, first word within the row, words, edits) for each item that a row holds."""
        ends = np.cumsum(counts)
        hits = np.concatenate([[0], np.cumsum(self.known[triples(words) >> np.uint64(64 - FILTER_BITS)])]).astype(np.int32)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for high, least, size, keys, owner, pieces in self.classes:
            span = min(high + int(EDITS * high) - 2, len(hits) - 1)
            ahead = np.concatenate([hits[span:], np.full(span, hits[-1])]) - hits
            # pieces lie up to this far behind the start of their item
            reach = int(pieces[:, 1].max()) + int(EDITS * high)
            full = np.concatenate([np.zeros(reach + 1, np.int64), np.cumsum(ahead >= least)])
            starts = np.flatnonzero(full[reach + 1:] > full[:-reach - 1])
            starts = starts[starts < len(words)]
            tried = set()
            for at in range(0, len(starts), 1 << 14):
                start = starts[at:at + (1 << 14)]
                row = np.searchsorted(ends, start, "right")
                places = start[:, None] + np.arange(size)
                windows = np.where(places < ends[row, None], words[np.minimum(places, len(words) - 1)], np.uint64(0))
                own = walk_keys(windows, 8 * size // 5)
                first, last = np.searchsorted(keys, own), np.searchsorted(keys, own, "right")
                met = Counter((int(w), int(p)) for w, k in np.argwhere(last > first) for p in owner[first[w, k]:last[w, k]])
                # most walks agree where the piece really starts, so that window is compared first
                for (w, p), often in sorted(met.items(), key=lambda x: (-x[1], x[0])):
                    if often < MEETINGS:
                        break
                    r, i = int(row[w]), int(pieces[p, 0])
                    n = len(self.words[i])
                    most = int(EDITS * n)
                    # one comparison covers all starts of the item in a stretch of most + 1 words
                    part = (int(start[w]) - int(pieces[p, 1])) // (most + 1)
                    if (r, i) in best or (r, i, part) in tried:
                        continue
                    tried.add((r, i, part))
                    begin, low = int(ends[r] - counts[r]), part * (most + 1) - most
                    text = words[max(begin, low):min(low + 4 * most + n + 1, int(ends[r]))]
                    edits, end = fewest_edits(self.words[i], text, True)
                    if edits <= most:
                        length = fewest_edits(self.words[i][::-1], text[:end][::-1], False)[1]
                        best[r, i] = edits, max(begin, low) + end - length - begin, length
        for (r, i), (edits, s, length) in sorted(best.items()):
            yield r, self.ids[i], s, length, edits


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, edits): each benchmark item that a document holds.

    Words are compared with A-Z lower-cased.  An item is held if a stretch of the text
    turns into it with at most ``EDITS`` edits per word (whole words added, removed or
    changed); where it occurs more than once, one such stretch is reported.  Items of fewer than ``MIN_WORDS`` words,
    null ones included, are too short to tell from chance and are not looked for.  Null
    and empty texts hold nothing.  An empty benchmark gives an empty result.
    """
    size = F.size(F.split("text", r"[\x20\x09-\x0D]+"))
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").where(size >= MIN_WORDS)
    total = items.agg(F.sum(size)).first()[0] or 0
    parts = -(-total // PART_WORDS)
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, first_word long, n_words long, edits long"
    result = spark.createDataFrame([], schema)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        words, ids = [], []
        for lo, hi, hashes, counts in word_pieces(rows.column("text")):
            words += np.split(hashes, np.cumsum(counts)[:-1])
        ids = rows.column("item_id").to_pylist()
        usable = [i for i, w in enumerate(words) if len(w) >= MIN_WORDS]
        if usable:
            shared = spark.sparkContext.broadcast(([ids[i] for i in usable], [words[i] for i in usable]))
            result = result.unionByName(docs.select("doc_id", "text").mapInArrow(searched(shared), schema))
    return result


def searched(shared):
    """A task that reports the items of ``shared`` held by each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(*shared.value)
        for batch in batches:
            for lo, hi, words, counts in word_pieces(batch.column("text"), PIECE * 4):
                found = list(items.found(words, counts)) if len(words) > 2 else []
                if found:
                    row, *rest = (pa.array(x, pa.int64()) for x in zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(lo, hi - lo).take(row), *rest],
                        names=["doc_id", "item_id", "first_word", "n_words", "edits"])
    return run
