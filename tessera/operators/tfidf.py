"""Max-normalised TF-IDF with unsmoothed base-2 IDF.

For a corpus of (document, term) occurrences:
``f`` = occurrences of a term in a document, ``f_max`` = the largest ``f`` of the
document, ``tf = f / f_max``, ``n`` = documents containing the term, ``N`` =
documents with at least one term, ``idf = log2(N / n)`` and ``tf_idf = tf * idf``.
MLlib's HashingTF/IDF use raw counts and a smoothed natural log, so they are not used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.jaccard import materialize


def term_counts(tokens: DataFrame, doc: str, term: str) -> DataFrame:
    """``(doc, term, f)``.  A hash aggregate with a map-side partial count, so a
    document or term holding a large share of the rows is combined before the shuffle."""
    return (tokens.where(F.col(doc).isNotNull() & F.col(term).isNotNull())
            .groupBy(doc, term).agg(F.count(F.lit(1)).alias("f")))


def term_frequency(tokens: DataFrame, doc: str = "doc_id", term: str = "term") -> DataFrame:
    """``(doc, term, f, f_max, tf)``."""
    counts = term_counts(tokens, doc, term)
    f_max = F.max("f").over(Window.partitionBy(doc))
    return (counts.withColumn("f_max", f_max)
            .withColumn("tf", F.col("f") / F.col("f_max")))


def _document_count(counts: DataFrame, doc: str):
    return counts.agg(F.count_distinct(doc)).scalar()


def _total(counts: DataFrame, doc: str, n_docs) -> Column:
    """``N`` as a column: an override (a number, or a scalar column such as a
    count taken straight from the documents table), else a lazy count of the
    documents that have terms."""
    if n_docs is None:
        return _document_count(counts, doc)
    return n_docs if isinstance(n_docs, Column) else F.lit(n_docs)


def inverse_document_frequency(tokens: DataFrame, doc: str = "doc_id", term: str = "term",
                               n_docs=None) -> DataFrame:
    """``(term, n, idf)``.  ``N`` is a lazy scalar subquery over the same counts
    unless ``n_docs`` overrides it."""
    counts = term_counts(tokens, doc, term)
    total = _total(counts, doc, n_docs)
    return (counts.groupBy(term).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("idf", F.log2(total / F.col("n"))))


def tfidf(tokens: DataFrame, doc: str = "doc_id", term: str = "term", n_docs=None) -> DataFrame:
    """``(doc, term, f, f_max, tf, n, idf, tf_idf)`` for every (doc, term) that occurs.

    The per-term document counts are joined back on ``term``; adaptive execution
    broadcasts them when the vocabulary is small and splits skewed terms otherwise.
    Tokens that are already dealt out by document are counted where they are."""
    counts = term_counts(tokens, doc, term)
    total = _total(counts, doc, n_docs)
    peak = counts.withColumn("f_max", F.max("f").over(Window.partitionBy(doc)))
    df_n = counts.groupBy(term).agg(F.count(F.lit(1)).alias("n"))
    # what follows from other columns is added after the join, so that it isn't shuffled
    return (peak.join(df_n, term)
            .withColumn("tf", F.col("f") / F.col("f_max"))
            .withColumn("idf", F.log2(total / F.col("n")))
            .withColumn("tf_idf", F.col("tf") * F.col("idf"))
            .select(doc, term, "f", "f_max", "tf", "n", "idf", "tf_idf"))


def tfidf_of(tokens: DataFrame, terms: list[str], doc: str = "doc_id", term: str = "term", n_docs=None) -> DataFrame:
    """The rows of :func:`tfidf` for a few terms.

    All terms are counted, as any of them may be the most frequent of its document,
    but only the listed ones are carried on, written down and scored."""
    counts = term_counts(tokens, doc, term)
    listed = F.col(term).isin(terms)
    held = materialize(counts.groupBy(doc)
                       .agg(F.max("f").alias("f_max"), F.collect_list(F.when(listed, F.struct(term, "f"))).alias("held"))
                       .where(F.size("held") > 0).select(doc, "f_max", F.inline("held")))
    df_n = held.groupBy(term).agg(F.count(F.lit(1)).alias("n"))
    return (held.join(df_n, term)
            .withColumn("tf", F.col("f") / F.col("f_max"))
            .withColumn("idf", F.log2(_total(counts, doc, n_docs) / F.col("n")))
            .withColumn("tf_idf", F.col("tf") * F.col("idf"))
            .select(doc, term, "f", "f_max", "tf", "n", "idf", "tf_idf"))


def holding(docs: DataFrame, terms: list[str], text: str = "text") -> DataFrame:
    """Documents whose text holds any of the terms, be it inside a word.  The others can't score, so
    with this filter before the text is split, :func:`tfidf_of` counts only what may matter."""
    return docs.where(F.array_contains(F.array(*[F.contains(text, F.lit(t)) for t in terms]), True))
