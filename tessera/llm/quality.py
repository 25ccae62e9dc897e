"""Document quality: a classifier's evidence combined with what its site is known for.

A logistic regression on surface features gives each document a chance of being
good.  Each site, and each section of a site, has a rate of good documents of its
own; both are estimated by hierarchical empirical Bayes: a section's rate is drawn
towards its site's and a site's towards the global rate, the more the fewer documents
it has.  The strength of either pull is estimated from how much the rates really
differ beyond chance.  The result shifts the classifier's odds by the section's.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import byte_pieces, hashed_words, word_spans

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Documents with at least this chance of being good are kept.
KEEP = 0.5
#: Labelled documents to learn from at most.
SAMPLE = 100_000


def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Surface features of each text: shares of signs, capitals, digits and repeated words and lines, and lengths."""
    for batch in batches:
        for lo, hi, data, at in byte_pieces(batch.column("text")):
            starts, ends, words = word_spans(data, at)
            hashes = hashed_words(data, starts, ends)
            row = np.repeat(np.arange(hi - lo), words)
            distinct = np.bincount(row[firsts(row, hashes)], minlength=hi - lo)
            size = np.maximum(np.diff(at), 1)
            total = lambda has: np.diff(np.r_[0, np.cumsum(has)][at])
            sign = ((data > 32) & (data < 48) & ~np.isin(data, [39, 44, 46])) | ((data > 57) & (data < 65)) | \
                ((data > 90) & (data < 97)) | ((data > 122) & (data < 128))
            columns = [total(sign) / size, total((data > 64) & (data < 91)) / size, total((data > 47) & (data < 58)) / size,
                       1 - distinct / np.maximum(words, 1), np.log1p(words), np.log1p(total(data == 10)),
                       size / np.maximum(words, 1) > 12, words == 0]
            values = np.stack(columns, 1).astype(np.float64)
            values = np.concatenate([values, values[:, :4] > [0.02, 0.2, 0.05, 0.5], np.sqrt(values[:, :4])], 1)
            offsets = pa.array(np.arange(hi - lo + 1, dtype=np.int32) * values.shape[1])
            yield pa.RecordBatch.from_arrays([*(c.slice(lo, hi - lo) for n, c in zip(batch.schema.names, batch.columns) if n != "text"),
                                              pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))],
                                             names=[n for n in batch.schema.names if n != "text"] + ["features"])


def firsts(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places where a word occurs for the first time in its row, in some order."""
    if not len(row):
        return row
    order = np.lexsort((hashes, row))
    return order[np.r_[True, (row[order][1:] != row[order][:-1]) | (hashes[order][1:] != hashes[order][:-1])]]


def pull(rates: DataFrame, by: str, parent: str) -> float:
    """Documents' worth of the parent's rate that a group starts from, by the method of moments."""
    n, spread, noise = rates.agg(
        F.sum(by), F.sum(F.col(by) * (F.col("rate") - F.col(parent)) ** 2), F.sum(F.col(parent) * (1 - F.col(parent)))).first()
    if not n:
        return 1.0
    between = max((spread - noise) / n, 1e-6)
    return min(noise / max(rates.count(), 1) / between, 1e6)


def judge_quality(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang",
                  learn: Column | None = None) -> DataFrame:
    """(doc_id, evidence, site_rate, quality, kept) for every row of ``docs``.

    ``labels`` holds doc_id and quality (0 or 1), of which ``learn`` selects the rows to learn
    from; at most about ``SAMPLE`` train the classifier.  ``evidence`` is its chance that a text is
    good, ``site_rate`` the shrunken rate of its section and ``quality`` both together.  A null site
    or section is one of its own.  Null and empty texts are judged like any other.  Without
    labels of both kinds every document is kept with the chance of the only kind, or one half.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("double").alias("good"))
    if learn is not None:
        known = known.where(learn)
    known = known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    count, mean = known.agg(F.count("*"), F.avg("good")).first()
    rows = docs.select("doc_id", F.col(site).alias("site"), F.col(section).alias("section"), "text")
    if not count or mean in (0.0, 1.0):
        rate = F.lit(0.5 if mean is None else float(mean))
        return rows.select("doc_id", rate.alias("evidence"), rate.alias("site_rate"), rate.alias("quality"), F.lit(True).alias("kept"))
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    seen = rows.mapInArrow(shares, f"doc_id {kinds['doc_id']}, site {kinds['site']}, section {kinds['section']}, features array<double>")
    sample = known.where(F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1 << 20)) < min(1.0, SAMPLE / count) * (1 << 20))
    train = seen.join(sample, "doc_id").select(array_to_vector("features").alias("v"), "good").cache()
    model = LogisticRegression(featuresCol="v", labelCol="good", regParam=1e-3, maxIter=50).fit(train)
    train.unpersist()
    scored = model.setProbabilityCol("p").transform(seen.withColumn("v", array_to_vector("features"))).select(
        "doc_id", "site", "section", vector_to_array("p")[1].alias("evidence"))

    sections = scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("evidence").alias("good")).cache()
    world = sections.agg(F.sum("good") / F.sum("n")).first()[0]
    sites = sections.groupBy("site").agg(F.sum("n").alias("all"), F.sum("good").alias("all_good")).withColumn(
        "rate", F.col("all_good") / F.col("all")).withColumn("world", F.lit(world))
    strength = pull(sites, "all", "world")
    sites = sites.select(F.col("site").alias("at"), ((F.col("all_good") + strength * world) / (F.col("all") + strength)).alias("site_mean"))
    rates = sections.join(sites, F.col("site").eqNullSafe(F.col("at"))).withColumn("rate", F.col("good") / F.col("n"))
    strength = pull(rates, "n", "site_mean")
    rates = rates.select(F.col("site").alias("at"), F.col("section").alias("in"), (
        (F.col("good") + strength * F.col("site_mean")) / (F.col("n") + strength)).alias("site_rate"))
    odds = lambda p: F.log(F.greatest(p, F.lit(1e-6)) / F.greatest(1 - p, F.lit(1e-6)))
    shift = odds(F.col("evidence")) + odds(F.col("site_rate")) - odds(F.lit(world))
    return scored.join(rates, F.col("site").eqNullSafe(F.col("at")) & F.col("section").eqNullSafe(F.col("in")), "left").select(
        "doc_id", "evidence", "site_rate", (1 / (1 + F.exp(-shift))).alias("quality")).withColumn("kept", F.col("quality") >= KEEP)
