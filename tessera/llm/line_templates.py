"""Removing lines and sentences whose template recurs across documents, by a log-template tree.

A unit is a sentence or a line, which may hold several.  It is filed by its number of words, then
by its leading words, then by all others; from ``MIN_WORDS`` words on also with one of
three stretches left open, so units that differ in a name, a title or another field
share a template.  Words holding a digit are variable, except in units shorter than
``MIN_WORDS`` that have fewer than two others.

Copies of a document repeat all of its sentences, yet those are its content.  So each
group of near-duplicate documents counts once, and a template recurs if at least
``MIN_DOCUMENTS`` groups hold it.  Short units of common words also recur by chance, so a
template must be in more groups: ``CHANCE`` for each unit like it that there would be if all
words were drawn at random, each as often as the texts use it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.filters import bits_for, holds, packed
from tessera.llm.near_text import near_duplicates
from tessera.llm.store import Store
from tessera.llm.words import byte_pieces, hashed_words, mixed, powers, word_spans

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEADING = 2
MIN_WORDS, OPEN_WORDS = 6, 12
MIN_DOCUMENTS = 4
CHANCE = 4
#: Words are counted in a table of fixed size; those sharing a place count as one, which only raises what chance explains.
PLACE_BITS = 22


def units(data: np.ndarray, at: np.ndarray, starts: np.ndarray, ends: np.ndarray,
          per_row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each unit, its row, and whether it begins a line."""
    row = np.repeat(np.arange(len(at) - 1), per_row)
    new_row = np.r_[True, row[1:] != row[:-1]]
    line = np.searchsorted(np.flatnonzero(data == 10), starts)
    new_line = new_row | np.r_[True, line[1:] != line[:-1]]
    stop = np.isin(data[ends - 1], [33, 46, 63])
    first = np.flatnonzero(new_line | np.r_[True, stop[:-1]])
    return first, row[first], new_line[first]


def template_keys(words: np.ndarray, logs: np.ndarray, start: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Four keys of each unit, for all its words and with each of three stretches left open, and the summed ``logs`` of the fixed words."""
    up, down = powers(0xD6E8FEB86659FD93, len(words) + 1), powers(pow(0xD6E8FEB86659FD93, -1, 2**64), len(words) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:-1], dtype=np.uint64)])
    summed = np.concatenate([[0.0], np.cumsum(logs)])
    keys = np.repeat(((total[start + counts] - total[start]) * down[start] + counts.astype(np.uint64) * np.uint64(8))[:, None], 4, 1)
    odds = np.repeat((summed[start + counts] - summed[start])[:, None], 4, 1)
    begin, rest = np.minimum(start + LEADING, len(words)), np.maximum(counts - LEADING, 0)
    for k in range(3):
        low, high = begin + rest * k // 3, begin + rest * (k + 1) // 3
        keys[:, k + 1] -= (total[high] - total[low]) * down[start] - np.uint64(k + 1)
        odds[:, k + 1] -= summed[high] - summed[low]
    return mixed(keys), odds


def places(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - PLACE_BITS)).astype(np.int64)


def filed_units(data: np.ndarray, at: np.ndarray, words: np.ndarray, logs: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                per_row: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, first sentence and number of sentences of each unit, its four keys, their summed ``logs``, and which keys count."""
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
    variable = digits[ends] > digits[starts]
    first, row, new_line = units(data, at, starts, ends, per_row)
    counts = np.diff(np.r_[first, len(words)])
    number = np.arange(len(first)) - np.searchsorted(row, row)
    head = np.flatnonzero(new_line)
    span = np.diff(np.r_[head, len(first)])
    head, wide = head[span > 1], span[span > 1]
    # lines of several sentences, after the sentences themselves
    row, number, span = np.r_[row, row[head]], np.r_[number, number[head]], np.r_[np.ones(len(first), int), wide]
    until = np.r_[first, len(words)][head + wide]
    first, counts = np.r_[first, first[head]], np.r_[counts, until - first[head]]
    keys, odds = template_keys(np.where(variable, np.uint64(1), words), np.where(variable, 0, logs), first, counts)
    fixed = counts - np.diff(np.r_[0, np.cumsum(variable)][np.c_[first, first + counts]])[:, 0]
    bare = np.flatnonzero((counts < MIN_WORDS) & (fixed < 2) & (fixed < counts))
    keys[bare], odds[bare] = template_keys(words, logs, first[bare], counts[bare])
    has = np.repeat((counts >= MIN_WORDS)[:, None], 4, 1)
    # in long units whatever recurs as a whole also does with a stretch left open
    has[:, 0] = counts < OPEN_WORDS
    return row, number, span, keys, odds, has


def tallied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many units have each template key, how often each place of the word table occurs, and the number of sentences at place -1."""
    table, sentences = np.zeros(1 << PLACE_BITS, np.int64), 0
    for batch in batches:
        for _, _, data, at in byte_pieces(batch.column("text")):
            starts, ends, per_row = word_spans(data, at)
            if len(starts):
                words = hashed_words(data, starts, ends)
                np.add.at(table, places(words), 1)
                _, _, span, keys, _, has = filed_units(data, at, words, np.zeros(len(words)), starts, ends, per_row)
                sentences += int((span == 1).sum())
                key, n = np.unique(keys[has].view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n), pa.array(np.zeros(len(key), bool))], names=["code", "n", "word"])
    used = np.flatnonzero(table)
    yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, used]), pa.array(np.r_[sentences, table[used]]), pa.array(np.ones(len(used) + 1, bool))],
                                     names=["code", "n", "word"])


def word_logs(tally: DataFrame) -> tuple[np.ndarray, int]:
    """The log of each place's share of all words, and the number of sentences."""
    rows = tally.where("word").toArrow()
    place, n = rows.column("code").to_numpy(), rows.column("n").to_numpy()
    logs = np.zeros(1 << PLACE_BITS, np.float32)
    logs[place[place >= 0]] = np.log(n[place >= 0] / max(1, n[place >= 0].sum()))
    return logs, int(n[place < 0].sum())


def filed(shared, often):
    """A task that lists each unit with template keys in the filter ``often``: its first sentence and their number,
    and those keys with the groups that each needs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, sentences = shared.value
        for batch in batches:
            for lo, hi, data, at in byte_pieces(batch.column("text")):
                starts, ends, per_row = word_spans(data, at)
                if not len(starts):
                    continue
                words = hashed_words(data, starts, ends)
                found = filed_units(data, at, words, table[places(words)].astype(float), starts, ends, per_row)
                has = found[5] & holds(often.value, found[3].ravel()).reshape(found[5].shape)
                some = has.any(1)
                has = has[some]
                row, number, span, keys, odds = (x[some] for x in found[:5])
                need = np.minimum(MIN_DOCUMENTS + CHANCE * sentences * np.exp(odds[has]), 2**31 - 1).astype(np.int32)
                at_ = np.concatenate([[0], np.cumsum(has.sum(1))]).astype(np.int32)
                pairs = pa.StructArray.from_arrays([pa.array(keys[has].view(np.int64)), pa.array(need)], names=["key", "need"])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(lo, hi - lo).take(pa.array(row)) for c in ("doc_id", "version")), pa.array(number.astype(np.int32)),
                     pa.array(span.astype(np.int32)), pa.ListArray.from_arrays(pa.array(at_), pairs)],
                    names=["doc_id", "version", "unit", "span", "keys"])
    return run


def without(data: np.ndarray, at: np.ndarray, rows: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts without their numbered units and short ones between them: bytes, row starts, and how many units each row lost."""
    starts, ends, per_row = word_spans(data, at)
    first, row, new_line = units(data, at, starts, ends, per_row) if len(starts) else (starts, starts, starts)
    low, high = np.searchsorted(row, rows), np.searchsorted(row, rows, "right")
    cut = np.zeros(len(first), bool)
    cut[(low + numbers)[low + numbers < high]] = True
    same = row[1:] == row[:-1]
    after, before = np.r_[False, cut[:-1] & same], np.r_[cut[1:] & same, False]
    cut |= (np.diff(np.r_[first, len(starts)]) < MIN_WORDS) & after[:len(cut)] & before[:len(cut)]
    linked = cut[1:] & cut[:-1] & same
    a, b = np.flatnonzero(cut & ~np.r_[False, linked][:len(cut)]), np.flatnonzero(cut & ~np.r_[linked, False][:len(cut)])
    begin, end = starts[first], ends[np.r_[first[1:], len(starts)] - 1] if len(first) else first
    # a cut from the start of a line takes the gap after it, any other the gap before it
    next_begin = np.where(np.r_[same, False][:len(cut)], np.r_[begin[1:], 0][:len(cut)], at[row + 1])
    edges = np.zeros(len(data) + 1, np.int8)
    np.add.at(edges, np.where(new_line[a], begin[a], end[a - 1]), 1)
    np.add.at(edges, np.where(new_line[a], next_begin[b], end[b]), -1)
    kept = np.cumsum(edges[:-1], dtype=np.int8) == 0
    return data[kept], np.r_[0, np.cumsum(kept)][at], np.bincount(row[cut], minlength=len(at) - 1)


def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the cuts in column ``gone`` to ``text`` and put their number in ``n_dropped``."""
    for batch in batches:
        gone, text, parts, dropped = batch.column("gone"), batch.column("text"), [pa.array([], pa.string())], []
        for lo, hi, data, at in byte_pieces(text):
            lists = gone.slice(lo, hi - lo)
            numbers = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            rows = np.repeat(np.arange(hi - lo), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            data, at, lost = without(data, at, rows, numbers)
            part = pa.Array.from_buffers(pa.string(), hi - lo, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)])
            parts.append(pc.if_else(text.slice(lo, hi - lo).is_valid(), part, None))
            dropped.append(lost)
        columns = [pa.concat_arrays(parts) if n == "text" else c for n, c in zip(batch.schema.names, batch.columns) if n != "gone"]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate([np.zeros(0, int), *dropped]).astype(np.int32))],
                                         names=[n for n in batch.schema.names if n != "gone"] + ["n_dropped"])


def drop_recurring_lines(docs: DataFrame, store: Store) -> DataFrame:
    """``docs`` with recurring lines and sentences taken out of ``text``, and ``n_dropped``, their number.

    All columns of ``docs`` stay; columns named ``n_dropped`` or ``gone`` are replaced.  Every row
    stays, with an empty text if all of it recurs.  Null texts stay null, and a row without
    ``doc_id`` keeps its text.  Rows sharing a ``doc_id`` count as one group of documents, and each
loses its own recurring units.
    """
    docs = docs.drop("n_dropped", "gone")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("version")).where("doc_id is not null")
    # what fewer rows hold than the groups that any template needs can't recur, and is never written down
    tally = store.save("tally", texts.select("text").mapInArrow(tallied, "code long, n long, word boolean").groupBy("word", "code").agg(
        F.sum("n").alias("n")).where(F.col("word") | (F.col("n") >= MIN_DOCUMENTS)))
    shared = docs.sparkSession.sparkContext.broadcast(word_logs(tally))
    often = tally.where("not word").select("code")
    often = docs.sparkSession.sparkContext.broadcast(packed(often, bits_for(often.count())))
    found = store.save("units", texts.mapInArrow(
        filed(shared, often), "doc_id long, version long, unit int, span int, keys array<struct<key:long,need:int>>"))
    copies = store.save("copies", near_duplicates(docs, store).where("component_id != doc_id").groupBy(
        F.col("doc_id").alias("copy")).agg(F.min("component_id").alias("original")))
    store.drop("described", "classes", "groups", "cells")
    held = found.join(copies, found.doc_id == copies.copy, "left").select(
        F.coalesce("original", "doc_id").alias("group"), F.inline("keys")).groupBy("key", "group").agg(F.max("need").alias("need"))
    recurring = held.groupBy("key").agg(F.count("*").alias("groups"), F.max("need").alias("need")).where("groups >= need").select("key")
    recurring = store.save("recurring", recurring)
    gone = found.select("doc_id", "version", "unit", "span", F.inline("keys")).join(recurring, "key", "left_semi").select(
        "doc_id", "version", F.explode(F.sequence("unit", F.col("unit") + F.col("span") - 1)).alias("unit")).groupBy(
        "doc_id", "version").agg(F.collect_set("unit").alias("gone"))
    gone = store.save("gone", gone)
    store.drop("tally", "units", "copies", "recurring")
    marked = docs.join(gone, (docs["doc_id"] == gone["doc_id"]) & (F.xxhash64(docs["text"]) == gone["version"]), "left").select(
        *[docs[c] for c in docs.columns], gone["gone"])
    schema = T.StructType([*docs.schema, T.StructField("n_dropped", T.IntegerType())])
    return marked.mapInArrow(shortened, schema)
