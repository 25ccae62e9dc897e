"""Toxic text by a subsequence string kernel and a support vector machine.

The kernel compares two words by the triples of letters that both hold in the same
order, gaps allowed: a triple that spans *s* letters counts ``DECAY**s``.  An insult
with letters or signs put in, left out or repeated stays close to the plain one.
Words are framed by edge marks, so how a word begins and ends counts too.

Only labels of whole documents are given.  Each sentence of a sample of labelled
documents takes its document's label, and each word is judged by the sentences that
hold it, counted once for each word that it follows, so that copies of a sentence
don't vote again.  Words found far more often in toxic sentences are positive
examples, words of clean ones negative.  A linear machine is trained on the
Nyström map of these words, their kernel values with a few landmark words.  As the
kernel is a sum over triples, the trained machine folds into one weight per triple,
so that judging a word takes a few look-ups.

A document is judged by its three most toxic words, calibrated on the same sample.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECAY, SPAN = 0.7, 6
#: Letters are told apart in this many classes; 0 is the edge of a word.
LETTERS = 64
#: Longest stretch judged as one word; longer ones are cut into overlapping parts.
LONGEST = 24
#: Labelled documents to learn from, and words of each label and landmarks taken from them.
SAMPLE, EXAMPLES, LANDMARKS = 12_000, 2000, 300
#: Clean words searched for those that the first machine gets wrong.
POOL = 40_000
FLOOR = -3.0
THRESHOLD = 0.7
#: Four or more single letters set apart by a blank or a sign.
SPACED = re.compile(r"(?<!\S)[^\W\d_](?:[ .*_-][^\W\d_]){3,}(?!\S)")


def tokens(text: str) -> set[str]:
    """Distinct lower-cased words of a text, with spelled-out ones joined."""
    text = text.lower()
    found = set(text.split())
    found.update(re.sub(r"\W|_", "", x) for x in SPACED.findall(text))
    return found


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word its letter triples (word number, code, weight), repeats summed, of length one per word."""
    points = np.frombuffer("\n".join([*words, ""]).encode("utf-32-le"), np.uint32)
    # a-z have classes of their own; letters beyond ASCII share the others by code point
    letter = np.where(points < 128, np.where((points >= 97) & (points <= 122), points - 96, 0), 27 + points % (LETTERS - 27))
    own = np.cumsum(points == 10) - (points == 10)
    keep = (letter > 0) & (points != 10)
    own, letter = own[keep], letter[keep].astype(np.int64)
    sizes = np.bincount(own, minlength=len(words)) + 2
    start = np.cumsum(sizes) - sizes
    framed = np.zeros(sizes.sum(), np.int64)
    framed[np.arange(len(own)) + 2 * own + 1] = letter
    owner = np.repeat(np.arange(len(words)), sizes)
    until = (start + sizes)[owner]
    at = np.arange(len(framed))
    rows, codes, weights = [], [], []
    for j in range(1, SPAN - 1):
        for k in range(j + 1, SPAN):
            ok = at + k < until
            i = at[ok]
            rows.append(owner[i])
            codes.append((framed[i] * LETTERS + framed[i + j]) * LETTERS + framed[i + k])
            weights.append(np.full(len(i), DECAY**k, np.float32))
    rows, codes, weights = np.concatenate(rows), np.concatenate(codes), np.concatenate(weights)
    both, place = np.unique(rows * LETTERS**3 + codes, return_inverse=True)
    weights = np.bincount(place, weights)
    rows = both // LETTERS**3
    return rows, both % LETTERS**3, weights / np.sqrt(np.bincount(rows, weights**2, len(words)))[rows]


def parts(word: str) -> list[str]:
    return [word] if len(word) <= LONGEST else [word[i:i + LONGEST] for i in range(0, len(word) - LONGEST // 2, LONGEST // 2)]


@dataclass
class Judge:
    """Weight of every letter triple, and the offset, of the trained machine."""

    weights: np.ndarray
    offset: float

    def words(self, words: list[str]) -> np.ndarray:
        """Margin of each word, a few thousand at a time, as the triples take a hundred times the space."""
        out = [np.zeros(0)]
        for lo in range(0, len(words), 2000):
            part = words[lo:lo + 2000]
            rows, codes, values = triples(part)
            out.append(np.bincount(rows, values * self.weights[codes], len(part)))
        return np.maximum(np.concatenate(out) + self.offset, FLOOR)


def word_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with a hash of the word before it and the label of the document, without repeats in a batch."""
    for batch in batches:
        seen = set()
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = text.lower().split()
            seen.update((word, zlib.crc32(last.encode()), toxic) for last, word in zip(["", *words], words) if len(word) <= LONGEST)
        word, last, toxic = zip(*seen) if seen else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(word, pa.string()), pa.array(last, pa.int64()), pa.array(toxic, pa.int32())],
                                         names=["word", "last", "toxic"])


def margins(judge) -> object:
    """A task that adds the margins of each document's three most toxic words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, known = Judge(*judge.value), {}
        for batch in batches:
            texts = batch.column("text")
            for lo in range(0, len(texts), 500):
                found = [tokens(x or "") for x in texts.slice(lo, 500).to_pylist()]
                new = [w for w in set().union(*found) if w not in known]
                if new:
                    cut = [parts(w) for w in new]
                    score = machine.words([p for x in cut for p in x])
                    n = np.array([len(x) for x in cut])
                    known.update(zip(new, np.maximum.reduceat(score, np.cumsum(n) - n).tolist()))
                top = np.array([(sorted((known[w] for w in x), reverse=True) + [FLOOR] * 3)[:3] for x in found])
                if len(known) > 400_000:
                    known.clear()
                yield pa.RecordBatch.from_arrays([*(c.slice(lo, 500) for c in batch.columns), *(pa.array(top[:, k]) for k in range(3))],
                                                 names=[*batch.schema.names, "top1", "top2", "top3"])
    return run


def support_vectors(x: np.ndarray, side: np.ndarray, weight: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """Plane of the support vector machine with squared hinge loss, by Newton steps."""
    plane, last = np.zeros(x.shape[1]), None
    for _ in range(50):
        inside = side * (x @ plane) < 1
        if last is not None and (inside == last).all():
            break
        a, last = x[inside] * weight[inside, None], inside
        plane = np.linalg.solve(a.T @ x[inside] + penalty * len(x) * np.eye(x.shape[1]), a.T @ side[inside])
    return plane


def train_words(telling: pd.DataFrame, often: pd.DataFrame, others: pd.DataFrame, words: int, toxic_share: float) -> Judge:
    """The machine trained on words with the number of their uses in toxic and clean documents.

    ``telling`` may hold words that are toxic by chance; a word is taken if chance would
    hardly bring up one as good among all ``words``.
    """
    n = telling.clean + telling.toxic
    share = np.clip(telling.toxic / n, 1e-9, 1 - 1e-9)
    gain = 2 * n * (share * np.log(share / toxic_share) + (1 - share) * np.log((1 - share) / (1 - toxic_share)))
    telling = telling.assign(gain=gain).sort_values(["gain", "word"], ascending=[False, True])
    sure = telling[telling.gain > 2 * np.log(max(words, 2)) + 2].head(EXAMPLES)
    telling = telling.head(10) if sure.empty else sure
    clean = pd.concat([often, others.head(EXAMPLES)]).drop_duplicates("word")
    weights = np.zeros(LETTERS**3)
    offset = 0.0
    if telling.empty or clean.empty:
        return Judge(weights, FLOOR)
    everything = clean.word.tolist()
    pool = others.word.tolist()
    for again in range(2):
        examples = telling.word.tolist() + everything
        landmarks = telling.word.tolist()[:LANDMARKS // 2]
        landmarks += everything[::max(1, len(everything) // (LANDMARKS - len(landmarks)))]
        rows, codes, values = triples(landmarks)
        used, place = np.unique(codes, return_inverse=True)
        table = np.zeros((len(used) + 1, len(landmarks)))
        table[place, rows] = values
        gram = table.T @ table
        level, axes = np.linalg.eigh(gram)
        half = axes[:, level > 1e-6] / np.sqrt(level[level > 1e-6])
        x = np.zeros((len(examples), len(landmarks)))
        for lo in range(0, len(examples), 50):
            r, c, v = triples(examples[lo:lo + 50])
            at = np.searchsorted(used, c)
            at[(at == len(used)) | (used[np.minimum(at, len(used) - 1)] != c)] = len(used)
            first = np.flatnonzero(np.r_[True, r[1:] != r[:-1]])
            x[lo + r[first]] = np.add.reduceat(v[:, None] * table[at], first)
        mapped = x @ half
        label = np.r_[np.ones(len(telling)), np.zeros(len(everything))]
        weight = np.where(label == 1, len(everything) / len(telling), 1.0)
        plane = support_vectors(np.c_[mapped, np.ones(len(mapped))], 2 * label - 1, weight)
        weights[:] = 0
        weights[used] = table[:-1] @ (half @ plane[:-1])
        offset = float(plane[-1])
        if not again and pool:
            # clean words that the first machine takes for toxic are the best examples to add
            score = Judge(weights, offset).words(pool)
            everything = list(dict.fromkeys(everything + [pool[i] for i in np.argsort(-score)[:EXAMPLES]]))
    return Judge(weights, offset)


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None) -> DataFrame:
    """``docs`` with ``score``, the chance from 0 to 1 that a text is toxic.

    ``labels`` holds doc_id and toxic (0 or 1); ``learn`` selects the labelled rows to learn
    from by doc_id, all if not given.  At most about ``SAMPLE`` of them are used, chosen by hash.
    Rows without a label, a text or an id are never learnt from.  All columns and rows
    of ``docs`` stay; ``score`` and columns ``top1`` to ``top3`` are replaced.  Null and
    empty texts hold no toxic word and score lowest.  Without labelled texts of both kinds, as in an
    empty table, every score is zero.
    """
    docs, spark = docs.drop("score", "top1", "top2", "top3"), docs.sparkSession
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    if learn is not None:
        known = known.where(learn)
    total, toxic = known.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic or toxic == total:
        return docs.withColumn("score", F.lit(0.0))
    share = min(1.0, SAMPLE / total)
    known = known.where(F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1 << 20)) < share * (1 << 20))
    # copies of one document would vote many times
    texts = docs.select("doc_id", "text").where("text is not null").join(known, "doc_id").groupBy("text").agg(
        F.max("toxic").alias("toxic"))
    texts = texts.cache()
    if texts.select("toxic").distinct().count() < 2:
        texts.unpersist()
        return docs.withColumn("score", F.lit(0.0))
    uses = texts.mapInArrow(word_uses, "word string, last long, toxic int").distinct()
    counts = uses.groupBy(F.regexp_replace("word", r"[^\p{L}]", "").alias("word")).agg(
        F.sum(1 - F.col("toxic")).alias("clean"), F.sum("toxic").alias("toxic")).where(
        "clean + toxic > 1 and length(word) > 1").cache()
    words, most = counts.count(), 2 * toxic / total
    telling = counts.where("toxic > clean").orderBy(F.desc("toxic"), "clean", "word").limit(2 * EXAMPLES)
    clean = counts.where(F.col("toxic") <= F.col("clean") * most)
    often = clean.orderBy(F.desc("clean"), "word").limit(EXAMPLES // 2)
    others = clean.orderBy(F.xxhash64("word"), "word").limit(POOL)
    judge = train_words(telling.toPandas(), often.toPandas(), others.toPandas(), words, toxic / total)
    counts.unpersist()
    shared = spark.sparkContext.broadcast((judge.weights.astype(np.float32), judge.offset))
    tops = "top1 double, top2 double, top3 double"
    seen = texts.select("text", "toxic").mapInArrow(margins(shared), f"text string, toxic int, {tops}")
    vector = array_to_vector(F.array("top1", "top2", "top3")).alias("v")
    # no weight may be negative, or texts with few words or none would count as toxic
    fit = LogisticRegression(featuresCol="v", labelCol="toxic", regParam=1e-3,
                             lowerBoundsOnCoefficients=Matrices.dense(1, 3, [0.0] * 3)).fit(seen.select(vector, "toxic").cache())
    texts.unpersist()
    raw = sum((F.col(f"top{k + 1}") * float(w) for k, w in enumerate(fit.coefficients)), F.lit(float(fit.intercept)))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(margins(shared), f"{fields}, {tops}").withColumn("score", 1 / (1 + F.exp(-raw))).drop("top1", "top2", "top3")
