"""Phrases whose words belong together, counted by dynamic itemset counting.

The texts lie in ``SHARDS`` shards that are scanned in turn, again and again.  Phrases of all
lengths are counted in the same scans: one is taken up in the scan after both of its
subphrases, without its last and without its first word, have reached the threshold, and is
given up once it has been counted in every shard.  Scanning ends when nothing is being counted
any more.

Words are 64-bit hashes while counting, and a phrase is the array of its words.  A scan sees
which subphrases have reached the threshold in a filter of bounded size, which may let others
pass too.  That does no harm: counts are kept by shard, so each is exact however often a
phrase is counted there, and one that reaches the threshold by chance counts would have been
taken up anyway.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.filters import bits_for, holds, packed
from tessera.llm.store import Store
from tessera.llm.words import ODD, byte_pieces, hashed_words

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: More shards take phrases up earlier, but every scan rewrites the counts.
SHARDS = 2
LONGEST = 5
#: Words that a task looks at together.
CHUNK = 1 << 22
BREAKS = np.isin(np.arange(256), [*b".,;:!?\n\v\f\r"])


def extended(code: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The code of phrases with one more word."""
    return (code << np.uint64(11)) ^ (code >> np.uint64(53)) ^ words


#: The same for a whole array of words.
CODE = "aggregate(words, 0L, (code, w) -> shiftleft(code, 11) ^ shiftrightunsigned(code, 53) ^ w)"


def word_runs(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, its row, and whether it begins a piece of text."""
    stop = BREAKS[data]
    word = ~(stop | (data == 32) | (data == 9))
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1] | edge[1:-1]
    last[:-1] &= ~word[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    row = np.searchsorted(at, starts, "right") - 1
    piece = np.cumsum(stop)[starts] + row
    return starts, np.flatnonzero(last) + 1, row, np.diff(piece, prepend=-1) > 0


def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each text, with a zero before each piece; and the spelling of each word that a task meets."""
    seen = np.zeros(0, np.uint64)
    for batch in batches:
        for lo, hi, data, at in byte_pieces(batch.column("text")):
            if not len(data):
                continue
            starts, ends, row, begins = word_runs(data, at)
            words = hashed_words(data, starts, ends)
            new, some = np.unique(words, return_index=True)
            fresh = ~np.isin(new, seen, assume_unique=True)
            some, seen = some[fresh], np.concatenate([seen, new[fresh]])
            counts = np.bincount(row, minlength=hi - lo) + np.bincount(row[begins], minlength=hi - lo)
            yield table(batch.column("lang").slice(lo, hi - lo), np.insert(words, np.flatnonzero(begins), 0), counts, pa.nulls(hi - lo, pa.string()))
            small = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8).tobytes()
            yield table(pa.nulls(len(some), pa.string()), words[some], np.ones(len(some), np.int64),
                        pa.array([small[starts[k]:ends[k]] for k in some], pa.binary()).cast(pa.string()))


def table(lang: pa.Array, words: np.ndarray, counts: np.ndarray, last: pa.Array, name: str = "word") -> pa.RecordBatch:
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [lang, pa.ListArray.from_arrays(pa.array(ends), pa.array(words.astype(np.int64))), last], names=["lang", "words", name])


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Languages, and for every word of many texts its hash and the number of its language."""
    kept, size = [], 0
    for batch in batches:
        kept.append(batch)
        size += len(batch.column("words").flatten())
        if size >= CHUNK:
            yield end_to_end(kept)
            kept, size = [], 0
    if size:
        yield end_to_end(kept)


def end_to_end(batches: list[pa.RecordBatch]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    texts = pa.Table.from_batches(batches).combine_chunks()
    langs, words = texts.column("lang").combine_chunks().dictionary_encode(), texts.column("words").combine_chunks()
    return langs.dictionary, words.flatten().to_numpy().view(np.uint64), np.repeat(langs.indices.to_numpy(), words.value_lengths().to_numpy())


def counted(singles: bool, filters):
    """A task that counts phrases: single words and their total if ``singles``, and longer phrases
    if both subphrases have reached the threshold and one of them only lately."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached, lately, sizes = filters.value if filters else (None, None, ())
        for names, words, lang in chunks(batches):
            def counts(at: np.ndarray, code: np.ndarray, size: int) -> pa.RecordBatch:
                _, some, n = np.unique(code[at] ^ lang[at].astype(np.uint64) * np.uint64(ODD), return_index=True, return_counts=True)
                spot = at[some]
                runs = np.stack([words[spot + k] for k in range(size)], 1) if size else words[:0]
                return table(names.take(pa.array(lang[spot])), runs.ravel(), np.full(len(spot), size), pa.array(n), "new")

            alive = words != 0
            if singles:
                yield counts(np.flatnonzero(alive), np.zeros_like(words), 0)
                yield counts(np.flatnonzero(alive), words, 1)
            code, inside = words, alive
            for size in range(2, max(sizes, default=0) + 2):
                full = late = None
                if size - 1 in sizes:
                    full, late = inside & holds(reached, code), inside & holds(lately, code)
                code, inside = extended(code[:-1], words[size - 1:]), inside[:-1] & alive[size - 1:]
                if full is not None:
                    yield counts(np.flatnonzero(inside & full[:-1] & full[1:] & (late[:-1] | late[1:])), code, size)
    return run


def tally(docs: DataFrame, store: Store, least: int) -> tuple[DataFrame, DataFrame]:
    """(lang, words, n) of every phrase found at least ``least`` times, of single words and, under
    no words, of each language's total; and (word, spelling)."""
    size, shards = F.size("words"), [f"n{k}" for k in range(SHARDS)]
    texts = store.save("texts", docs.mapInArrow(hashed, "lang string, words array<long>, word string").withColumn(
        "shard", F.monotonically_increasing_id() % SHARDS), "shard")
    known, filters, scan = None, None, 0
    while scan < SHARDS or filters:
        own = shards[scan % SHARDS]
        found = texts.where((F.col("shard") == scan % SHARDS) & F.col("word").isNull()).select("lang", "words").mapInArrow(
            counted(scan < SHARDS, filters), "lang string, words array<long>, new long")
        rows = found if known is None else found.unionByName(known, allowMissingColumns=True)
        rows = rows.select("lang", "words", "new", *[F.col(k) if k in rows.columns else F.lit(None).cast("long").alias(k)
                                                    for k in (*shards, "latest", "reached")])
        rows = rows.groupBy("lang", "words").agg(F.sum("new").alias("new"), *[F.max(k).alias(k) for k in (*shards, "latest", "reached")])
        rows = rows.withColumn(own, F.coalesce("new", own)).withColumn(
            "latest", F.when(F.col("new").isNotNull(), scan).otherwise(F.col("latest")).cast("long")).withColumn(
            "n", sum(F.coalesce(k, F.lit(0)) for k in shards)).withColumn(
            "reached", F.coalesce("reached", F.when((size > 0) & (F.col("n") >= least), scan)).cast("long"))
        known = store.save(f"scan{scan}", rows.where(
            (size == 0) | F.col("reached").isNotNull() | (F.col("latest") > scan - SHARDS + 1)).drop("new"))
        store.drop(f"scan{scan - 1}")
        if filters:
            filters.destroy()
        scan += 1
        inner = known.where((size < LONGEST) & F.col("reached").isNotNull())
        late = F.col("reached") >= scan - SHARDS
        n, sizes = inner.agg(F.count("*"), F.collect_set(F.when(late, size))).first()
        filters = None
        if sizes:
            bits = bits_for(n)
            codes = inner.select("reached", F.expr(CODE).alias("code"))
            filters = store.spark.sparkContext.broadcast((packed(codes, bits), packed(codes.where(late), bits), sizes))
    spellings = texts.where("word is not null").select(F.get("words", F.lit(0)).alias("w"), "word").distinct()
    return known.where((size == 0) | F.col("reached").isNotNull()).select("lang", "words", "n"), spellings


def telling_phrases(docs: DataFrame, store: Store, least: int = 100, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language by how much their words belong together.

    A phrase of two to five words is found ``a`` times, at least ``least``, and never across the marks
    ``.,;:!?`` or line ends.  Cut in two, its parts are found ``l`` and ``r`` times; among the language's
    ``n`` words the score floor(1000 a n / (l r)) tells how much more often the parts meet than chance
    would have it.  The cut with the lowest score counts, the first of equals.  Phrases that occur only
    within one longer phrase are left out.  Equal scores rank by ``a``, then by the phrase.

    A-Z are lower-cased.  Rows without a language belong to ``und``; null and empty texts hold no words.
    Repeated rows count each time, texts are read whole, other columns are ignored, and an empty table
    gives an empty result.  Two words of equal 64-bit hash would count as one, at odds of about one in
    4,000 for a hundred million distinct words.
    """
    known, spellings = tally(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text"), store, least)
    size = F.size("words")
    found = known.where(size > 1).select("lang", "words", F.col("n").alias("a"))
    within = found.select("lang", "a", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("k")).where(size > F.col("k")).select(
        "lang", "a", F.explode(F.expr("transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))")).alias("words"))
    within = within.groupBy("lang", "words").agg(F.max("a").alias("longer"))
    found = found.join(within, ["lang", "words"], "left").where("longer is null or longer < a").drop("longer")

    parts = known.where(size > 0)
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).withColumn(
        "left", F.slice("words", F.lit(1), F.col("k"))).withColumn("right", F.slice("words", F.col("k") + 1, size - F.col("k")))
    cuts = cuts.join(parts.select("lang", F.col("words").alias("left"), F.col("n").alias("l")), ["lang", "left"]).join(
        parts.select("lang", F.col("words").alias("right"), F.col("n").alias("r")), ["lang", "right"]).join(
        known.where(size == 0).select("lang", "n"), "lang")
    exact = "cast({} as decimal(18, 0))"
    score = F.expr(f"1000 * {exact.format('a')} * {exact.format('n')} div ({exact.format('l')} * {exact.format('r')})")
    scored = cuts.groupBy("lang", "words", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "lang", "words", "a", "n", "cut.score", "cut.l", "cut.r")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = scored.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= top)
    spelled = best.select("*", F.posexplode("words").alias("at", "w")).join(
        spellings, "w").groupBy(
        "lang", "words", "a", "l", "r", "n", "score").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return spelled.withColumn("phrase", F.array_join("spelled.word", " ")).withColumn(
        "rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
