"""Language-model scores by context-tree weighting over bytes, and a word baseline.

Every byte is predicted as eight binary choices.  Each choice is estimated, after
Krichevsky and Trofimov, in the contexts of the last 0 to ``DEPTH`` bytes, and the
weighting mixes these estimates by how well each context, as a whole, has coded
the training text.

Both models need counts from all training documents: the baseline those of words, the tree
those of each byte after its context.  A task lists the distinct ones in a stretch of
documents, groups of them meet the lists of all other stretches, and the
answers return to their stretch.  A group of contexts shares its nearest bytes, so it holds a
whole branch of the tree; the few levels above are weighted first, from one row a branch.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import Store
from tessera.llm.words import byte_pieces, word_pieces

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of the longest context, and those that the contexts of one branch share.
DEPTH, SHARED = 5, 2
#: A byte that UTF-8 never uses ends each text, so that all texts' chances sum to one.
END = 255
#: What precedes a text: line ends.
BEFORE = 10
#: Text whose words and contexts are listed together, in bytes.
STRETCH = 8 << 20
#: Hash that stands for the end of a text among the words.
END_WORD = 7
#: Words are grouped by the first bits of their hash; their groups are numbered after the branches.
WORD_BITS, FIRST_WORDS = 10, 1 << 8 * SHARED


def cells(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Every byte and end with its context, as one number: the context's bytes, nearest first, then the byte."""
    n = len(at) - 1
    text = np.full(len(data) + n, END, np.uint8)
    starts = at[:-1] + np.arange(n)
    keep = np.ones(len(text), bool)
    keep[at[1:] + np.arange(n)] = False
    text[keep] = data
    since = np.arange(len(text)) - np.repeat(starts, np.diff(np.r_[starts, len(text)]))
    out = np.zeros(len(text), np.int64)
    for back in range(1, DEPTH + 1):
        past = np.r_[np.full(min(back, len(text)), BEFORE, np.uint8), text[:-back]]
        out = out << 8 | np.where(since >= back, past, BEFORE)
    return out << 8 | text


def word_codes(text: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, each word and end as a number, how many each row has)."""
    for lo, hi, hashes, n in word_pieces(text):
        yield lo, hi, np.insert(hashes, np.cumsum(n), END_WORD), n + 1


def byte_codes(text: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The same of each byte and end with its context."""
    for lo, hi, data, at in byte_pieces(text):
        yield lo, hi, cells(data, at), np.diff(at) + 1


def group_of(codes: np.ndarray) -> np.ndarray:
    """The group of each code; hashes of words are unsigned."""
    if codes.dtype == np.uint64:
        return FIRST_WORDS + (codes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    return codes >> 8 * (DEPTH + 1 - SHARED)


def distinct(pieces: Iterator, learnt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes in order, and how often the ``learnt`` rows hold each."""
    def joined(parts: list) -> tuple[np.ndarray, np.ndarray]:
        codes, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        return codes, np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)

    parts = []
    for lo, hi, codes, n in pieces:
        own = np.repeat(learnt[lo:hi], n)
        other = np.unique(codes[~own])
        parts += [np.unique(codes[own], return_counts=True), (other, np.zeros(len(other), np.int64))]
        if len(parts) > 8:
            parts = [joined(parts)]
    return joined(parts)


def stretched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's documents as one row per stretch."""
    number, held, size = TaskContext.get().partitionId() << 32, [], 0

    def row() -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        lists = [pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), table.column(c).combine_chunks())
                 for c in ("doc_id", "held_out", "text")]
        return pa.RecordBatch.from_arrays([pa.array([number]), *lists], names=["stretch", "ids", "held_out", "text"])

    for batch in batches:
        for lo, hi, data, _ in byte_pieces(batch.column("text"), STRETCH):
            if held and size + len(data) > STRETCH:
                yield row()
                number, held, size = number + 1, [], 0
            held.append(batch.slice(lo, hi - lo))
            size += len(data)
    if held:
        yield row()


def listed(*kinds: Callable):
    """A task giving the distinct codes of each stretch by group, and how often its training documents hold each.

    A code is written as its distance from the one before it, which packs better."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1)
                learnt = ~np.array(row.column("held_out").flatten())
                for kind in kinds:
                    codes, often = distinct(kind(row.column("text").flatten()), learnt)
                    groups, first = np.unique(group_of(codes), return_index=True)
                    cuts = pa.array(np.r_[first, len(codes)].astype(np.int32))
                    steps = np.diff(codes, prepend=codes[:1])
                    steps[first] = codes[first]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(groups), pa.array(np.full(len(groups), row.column("stretch")[0].as_py())),
                         pa.ListArray.from_arrays(cuts, pa.array(steps.view(np.int64))),
                         pa.ListArray.from_arrays(cuts, pa.array(often.astype(np.int32)))],
                        names=["group", "stretch", "steps", "often"])
    return run


LISTS = "group long, stretch long, steps array<long>, often array<int>"


def merged(lists: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct codes of a group, the count of each in all stretches, and where each listed one is among them."""
    steps = lists.column("steps").combine_chunks()
    sizes, codes = np.asarray(steps.value_lengths()), np.cumsum(steps.flatten().to_numpy())
    before = np.r_[0, codes][np.cumsum(sizes) - sizes]
    codes, place = np.unique(codes - np.repeat(before, sizes), return_inverse=True)
    return codes, np.bincount(place, lists.column("often").combine_chunks().flatten().to_numpy()), place


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function by Stirling's series, moved up to where it is exact."""
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3)) + np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def estimated(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Krichevsky-Trofimov: log chance of all outcomes seen, and the chance that the next is 1."""
    seen = log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - np.log(np.pi) - log_gamma(zeros + ones + 1)
    return seen, (ones + 0.5) / (zeros + ones + 1)


def weighted(seen: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log chance of a context mixed half and half with its longer contexts, and the share its own estimate now has."""
    both = np.logaddexp(seen, below) - np.log(2)
    return both, np.exp(seen - np.log(2) - both)


def choices(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight binary choices that make up each code's byte, as its context and the bits before, and their outcomes."""
    byte, k = codes[:, None] & 255, np.arange(8)
    return (codes[:, None] >> 8 << 8) + (1 << k) + (byte >> 8 - k), byte >> 7 - k & 1


def shorter(choice: np.ndarray) -> np.ndarray:
    """The same choices with the farthest byte of their context left out."""
    return choice >> 16 << 8 | choice & 255


def climbed(choice: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None, levels: int):
    """Weights of ``levels`` levels of the tree, from ``choice`` with its outcomes and the log chance of what is ``below`` upwards.

    Returns the choices of the last level with their outcomes and log chance, and for each level where
    the choices before it went, the share of its own estimates and these."""
    path = []
    for _ in range(levels):
        names, place = np.unique(choice, return_inverse=True)
        zeros, ones = np.bincount(place, zeros), np.bincount(place, ones)
        seen, mean = estimated(zeros, ones)
        share = np.ones(len(names))
        if below is not None:
            seen, share = weighted(seen, np.bincount(place, below))
        path.append((place, share, mean))
        below, choice = seen, shorter(names)
    return (names, zeros, ones, below), path


def descended(path: list, done: np.ndarray | float = 0.0, left: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """For each choice that the path began with, the chance of a 1 from the levels so far, and the share left to longer contexts."""
    for place, share, mean in reversed(path):
        done, left = (done + left * share * mean)[place], (left * (1 - share))[place]
    return done, left


def branch(codes: np.ndarray, count: np.ndarray):
    """:func:`climbed` from the longest contexts of a branch to the bytes that they share."""
    choice, bit = choices(codes)
    return climbed(choice.ravel(), (count[:, None] * (1 - bit)).ravel(), (count[:, None] * bit).ravel(), None, DEPTH - SHARED + 1)


def branch_top(lists: pa.Table) -> pa.Table:
    """What the levels above a branch need of it."""
    codes, count, _ = merged(lists)
    return pa.table(list(branch(codes, count)[0]), names=["choice", "zeros", "ones", "below"])


def upper_levels(tops: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The choices at the top of all branches in order, with their chance and share from :func:`descended`."""
    choice, zeros, ones, below = (tops.column(c).to_numpy() for c in ("choice", "zeros", "ones", "below"))
    order = np.argsort(choice)
    if not len(order):
        return choice, zeros, below
    path = climbed(shorter(choice[order]), zeros[order], ones[order], below[order], SHARED)[1]
    return choice[order], *descended(path)


def answered(upper):
    """A task giving each stretch the counts of its words, or the log10 chances of its bytes, in the order listed."""
    def run(lists: pa.Table) -> pa.Table:
        codes, count, place = merged(lists)
        sizes = np.asarray(lists.column("steps").combine_chunks().value_lengths())
        cuts = pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32))
        none = pa.array(np.zeros(len(cuts), np.int32))
        words, tokens = np.zeros(len(lists), np.int64), np.zeros(len(lists), np.int64)
        if lists.column("group")[0].as_py() >= FIRST_WORDS:
            counts = pa.ListArray.from_arrays(cuts, pa.array(count[place].astype(np.int64)))
            chances = pa.ListArray.from_arrays(none, pa.array([], pa.float32()))
            words[0], tokens[0] = (count > 0).sum(), count.sum()
        else:
            (top, *_), path = branch(codes, count)
            choice, done, left = upper.value
            at = np.searchsorted(choice, top)
            one = descended(path, done[at], left[at])[0].reshape(-1, 8)
            chance = np.log10(np.where(choices(codes)[1] == 1, one, 1 - one)).sum(1)
            counts = pa.ListArray.from_arrays(none, pa.array([], pa.int64()))
            chances = pa.ListArray.from_arrays(cuts, pa.array(chance[place].astype(np.float32)))
        return pa.table([lists.column("group"), lists.column("stretch"), counts, chances, pa.array(words), pa.array(tokens)],
                        names=["group", "of", "counts", "chances", "words", "tokens"])
    return run


def summed(pieces: Iterator, *values: np.ndarray) -> list[np.ndarray]:
    """For each row, the sums over its codes of ``values``, which belong to the distinct codes of all pieces in order, and their number."""
    held = []
    for _, _, codes, n in pieces:
        found, place = np.unique(codes, return_inverse=True)
        held.append((found, place.astype(np.int32), n))
    codes, out = np.unique(np.concatenate([found for found, _, _ in held])), []
    for found, place, n in held:
        at = np.searchsorted(codes, found)
        out.append([*[np.add.reduceat(v[at][place], np.cumsum(n) - n) for v in values], n])
    return [np.concatenate(x) for x in zip(*out)]


def scored(total: int, words: int):
    """A task giving the rows of a stretch from the answers to its lists."""
    def run(stretch: pa.Table, answers: pa.Table) -> pa.Table:
        ids, held_out, text = (stretch.column(c).combine_chunks().flatten() for c in ("ids", "held_out", "text"))
        answers = answers.sort_by("group")
        counts, chances = (answers.column(c).combine_chunks().flatten().to_numpy() for c in ("counts", "chances"))
        base = np.log10((counts + 0.1) / (total + 0.1 * (words + 1)))
        known, base, tokens = summed(word_codes(text), (counts > 0).astype(np.int64), base)
        score, _ = summed(byte_codes(text), chances.astype(np.float64))
        return pa.table([ids, held_out, tokens, known, np.full(len(ids), total), base, score],
                        names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return run


def score_texts(docs: DataFrame, store: Store, held_out: Column) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every row of ``docs``.

    ``held_out`` marks rows by doc_id that the models don't learn from (null counts as false).
    ``score`` is the log10 chance of the text's bytes and its end; dividing it by the
    length gives the code length per byte.  ``base_score`` sums over the words and the end
    the log10 of their smoothed share among all training tokens.  Null texts count as empty,
    which leaves the end.  With nothing to learn from, every choice of a byte is even.
    """
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    stretches = store.save("stretches", rows.mapInArrow(
        stretched, "stretch long, ids array<long>, held_out array<boolean>, text array<string>"))
    tops = stretches.mapInArrow(listed(byte_codes), LISTS).groupBy("group").applyInArrow(
        branch_top, "choice long, zeros double, ones double, below double").toArrow()
    upper = docs.sparkSession.sparkContext.broadcast(upper_levels(tops))
    answers = store.save("answers", stretches.mapInArrow(listed(word_codes, byte_codes), LISTS).groupBy("group").applyInArrow(
        answered(upper), "group long, of long, counts array<long>, chances array<float>, words long, tokens long"))
    words, total = answers.agg(F.coalesce(F.sum("words"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    return stretches.groupBy("stretch").cogroup(answers.select("group", "of", "counts", "chances").groupBy("of")).applyInArrow(
        scored(total, words),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
