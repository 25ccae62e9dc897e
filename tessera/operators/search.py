"""Tokenising tables and scoring keyword queries against a TF-IDF index."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import blank_terms, sig9, tag_tokens, title_words
from tessera.operators.ranking import top_k


def tokenize_tags(tags: DataFrame, tag: str = "tag", keep: tuple[str, ...] = (
        "movie_id", "user_id"), ts: str | None = "tagged_at", out: str = "token",
        keep_empty: bool = False) -> DataFrame:
    """One row per token occurrence of every raw tag; null, empty and
    punctuation-only tags give no rows unless ``keep_empty``."""
    cols = [F.col(c) for c in keep] + [F.explode(tag_tokens(tag, keep_empty)).alias(out)]
    if ts:
        cols.append(F.col(ts))
    return tags.select(*cols)


def tokenize_titles(catalog: DataFrame, item: str = "movie_id", title: str = "title",
                    out: str = "word", lowercase: bool = False) -> DataFrame:
    """One row per word occurrence of every title, release year removed."""
    return catalog.select(item, F.explode(title_words(title, lowercase)).alias(out))


def tokenize_text(docs: DataFrame, doc: str = "doc_id", text: str = "text",
                  out: str = "term") -> DataFrame:
    """One row per blank-separated term occurrence of every document."""
    return docs.select(doc, F.explode(blank_terms(text)).alias(out))


def query_terms(spark: SparkSession, query: str | list[str], lowercase: bool = False) -> DataFrame:
    """``(term, mult)`` of a query: pieces split on single blanks, empty pieces
    dropped, a repeated term counted with its multiplicity; lower-cased on request."""
    pieces = query.split(" ") if isinstance(query, str) else list(query)
    if lowercase:
        pieces = [p.lower() for p in pieces]
    counts = Counter(p for p in pieces if p != "")
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("mult", T.LongType())])
    return spark.createDataFrame(sorted(counts.items()), schema)


def score_query(index: DataFrame, terms: DataFrame, *, doc: str = "movie_id",
                term: str = "term", min_fmax: int | None = None) -> DataFrame:
    """``(doc, score)``: summed ``tf_idf`` of the index rows matching a query term,
    with multiplicity.  The query side is a handful of rows and is broadcast."""
    rows = index if min_fmax is None else index.where(F.col("f_max") >= min_fmax)
    matched = rows.join(F.broadcast(terms.withColumnRenamed("term", term)), term)
    return matched.groupBy(doc).agg(F.sum(F.col("tf_idf") * F.col("mult")).alias("score"))


def rank_titled(scored: DataFrame, catalog: DataFrame, score: str, k: int | None,
                item: str = "movie_id", title: str = "title") -> DataFrame:
    """Join scores to the catalog (uncatalogued items drop out) and keep the ``k``
    best by score (nine significant digits), title, then id."""
    joined = scored.join(catalog.select(item, title), item)
    ranked = top_k(joined, [sig9(score).desc(), F.col(title).asc(), F.col(item).asc()], k)
    return ranked.select(item, title, score, F.col("rank").cast("int").alias("rank"))
