"""Text relevance jobs: tokenising, TF-IDF indexes, keyword search and corpus queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import sig9
from tessera.operators import search as ops
from tessera.operators.batch_search import best_documents
from tessera.operators.jaccard import materialize
from tessera.operators.ranking import number_all, top_k, top_k_per_group
from tessera.operators.tfidf import holding, inverse_document_frequency, term_frequency, tfidf, tfidf_of
from tessera.plans.tables import load
from tessera.session import work_dir
from tessera.sources.tables import write_parquet

INDEX_COLUMNS = ["movie_id", "term", "f", "f_max", "tf", "n", "idf", "tf_idf"]


def load_movie_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The three movie tables with declared schemas, from Parquet or headed CSV."""
    return {name: load(spark, data_dir, name, fmt) for name in ("movie_catalog", "ratings", "movie_tags")}


def tokenize_tags(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Movie tags split into normalised tokens, one row per token occurrence."""
    tags = load_movie_tables(spark, data_dir, fmt)["movie_tags"]
    return ops.tokenize_tags(tags).select("movie_id", "user_id", "token", "tagged_at")


def tokenize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie titles split into words with the release year removed."""
    return ops.tokenize_titles(load(spark, data_dir, "movie_catalog"))


def _index(tokens: DataFrame, terms: list[str] | None) -> DataFrame:
    scored = tfidf(tokens, "movie_id") if terms is None else tfidf_of(tokens, terms, "movie_id")
    return scored.select(*INDEX_COLUMNS)


def tag_index(tags: DataFrame, terms: list[str] | None = None) -> DataFrame:
    """TF-IDF of tag tokens per movie (movies are documents), of all tokens or the listed ones."""
    return _index(ops.tokenize_tags(tags, keep=("movie_id",), ts=None, out="term"), terms)


def title_tag_index(catalog: DataFrame, tags: DataFrame, terms: list[str] | None = None) -> DataFrame:
    """TF-IDF over title words (case kept) stacked with tag tokens (lower-cased), of all or the listed ones."""
    words = ops.tokenize_titles(catalog, out="term")
    tokens = ops.tokenize_tags(tags, keep=("movie_id",), ts=None, out="term")
    return _index(words.unionByName(tokens), terms)


def _write_index(spark: SparkSession, index: DataFrame, job: str, work: str | None) -> DataFrame:
    path = f"{work_dir(spark, job, work)}/index"
    write_parquet(index, path)
    return spark.read.parquet(path)


def tag_tfidf_index(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Build the tag search index and write it as a Parquet table."""
    return _write_index(spark, tag_index(load(spark, data_dir, "movie_tags")), "tag_tfidf_index", work)


def title_tag_tfidf_index(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Build the combined title-and-tag index and write it as a Parquet table."""
    index = title_tag_index(load(spark, data_dir, "movie_catalog"), load(spark, data_dir, "movie_tags"))
    return _write_index(spark, index, "title_tag_tfidf_index", work)


def recommend_by_tag(spark: SparkSession, data_dir: str, tag: str = "funny", min_fmax: int = 10,
                     k: int = 10, index: DataFrame | None = None) -> DataFrame:
    """Top movies for one tag token by TF-IDF score."""
    index = index if index is not None else tag_index(load(spark, data_dir, "movie_tags"), [tag])
    hits = index.where((F.col("term") == tag) & (F.col("f_max") >= min_fmax)).select("movie_id", "tf_idf")
    return ops.rank_titled(hits, load(spark, data_dir, "movie_catalog"), "tf_idf", k)


def recommend_by_tags(spark: SparkSession, data_dir: str, query: str = "dark funny heist",
                      min_fmax: int = 10, k: int = 10, index: DataFrame | None = None) -> DataFrame:
    """Movies ranked by the summed TF-IDF of a blank-separated list of tag tokens."""
    index = index if index is not None else tag_index(load(spark, data_dir, "movie_tags"), query.split(" "))
    scored = ops.score_query(index, ops.query_terms(spark, query), min_fmax=min_fmax)
    return ops.rank_titled(scored, load(spark, data_dir, "movie_catalog"), "score", k)


def search_many(index: DataFrame, searches: DataFrame, catalog: DataFrame, min_fmax: int = 10, k: int = 10) -> DataFrame:
    """The ``k`` best movies of every row of ``searches`` (search), from a saved tag index.

    Each search is answered as :func:`recommend_by_tags` answers its text."""
    texts = materialize(searches.select("search").distinct().withColumn("no", F.monotonically_increasing_id()))
    terms = texts.select("no", F.explode(F.split("search", " ")).alias("term")).where("term != ''").groupBy(
        "no", "term").agg(F.count("*").alias("weight"))
    usable = index.where(F.col("f_max") >= min_fmax).select("movie_id", "term", F.col("tf_idf").alias("weight"))
    titles = catalog.select("movie_id", "title").join(usable.select("movie_id"), "movie_id", "left_semi")
    titles = materialize(number_all(titles, [], [F.col("title").asc(), F.col("movie_id").asc()], "doc"))
    docs = usable.join(titles, "movie_id").select(F.col("doc").alias("no"), "term", "weight")
    scored = best_documents(terms, docs, k).withColumnRenamed("search", "no")
    best = top_k_per_group(scored, ["no"], [sig9("score").desc(), F.col("doc").asc()], k).join(titles, "doc").join(texts, "no")
    return best.select("search", "movie_id", "title", "score", F.col("rank").cast("int").alias("rank"))


def search_titles_and_tags(spark: SparkSession, data_dir: str, query: str = "Night river heist",
                           min_fmax: int = 3, k: int = 10, index: DataFrame | None = None) -> DataFrame:
    """Keyword search over title words and tag tokens together."""
    catalog = load(spark, data_dir, "movie_catalog")
    index = index if index is not None else title_tag_index(
        catalog, load(spark, data_dir, "movie_tags"), query.split(" "))
    scored = ops.score_query(index, ops.query_terms(spark, query), min_fmax=min_fmax)
    return ops.rank_titled(scored, catalog, "score", k)


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.tokenize_text(load(spark, data_dir, "documents").select("doc_id", "text"))


def _corpus_size(spark: SparkSession, data_dir: str):
    """Documents with at least one term, counted on the documents table itself
    (document ids are unique), so N needs no pass over the term counts."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return docs.where(F.trim("text") != "").agg(F.count_distinct("doc_id")).scalar()


def corpus_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max-normalised term frequency of every term in every document."""
    return term_frequency(_corpus(spark, data_dir), "doc_id", "term").select("doc_id", "term", "f", "tf")


def corpus_inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsmoothed base-2 inverse document frequency of every corpus term."""
    return inverse_document_frequency(_corpus(spark, data_dir), "doc_id", "term",
                                      n_docs=_corpus_size(spark, data_dir))


def corpus_index(spark: SparkSession, data_dir: str, terms: list[str] | None = None) -> DataFrame:
    """TF-IDF of the documents, of all terms or the listed ones.

    For all terms, whole texts are dealt out by document before they are split: a text is
    smaller than its terms with their counts, and these then stay in place."""
    size = _corpus_size(spark, data_dir)
    if terms is None:
        docs = load(spark, data_dir, "documents").select("doc_id", "text")
        return tfidf(ops.tokenize_text(docs.repartition("doc_id")), n_docs=size)
    docs = holding(load(spark, data_dir, "documents").select("doc_id", "text"), terms)
    return tfidf_of(ops.tokenize_text(docs), terms, n_docs=size)


def corpus_tfidf(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Full TF-IDF table of the document corpus, written as Parquet."""
    path = f"{work_dir(spark, 'corpus_tfidf', work)}/tfidf"
    write_parquet(corpus_index(spark, data_dir), path)
    return spark.read.parquet(path)


def most_significant_doc(spark: SparkSession, data_dir: str,
                         words: tuple[str, ...] = ("the", "and", "de", "der", "zzzq"),
                         index: DataFrame | None = None) -> DataFrame:
    """For each listed word that occurs, the document where it scores highest."""
    index = index if index is not None else corpus_index(spark, data_dir, list(words))
    hits = index.where(F.col("term").isin(list(words))).select("term", "doc_id", "tf_idf")
    best = top_k_per_group(hits, ["term"], [sig9("tf_idf").desc(), F.col("doc_id").asc()], 1, "_r")
    return best.select("term", "doc_id", "tf_idf")


def most_significant_docs(spark: SparkSession, data_dir: str, words: str = "the and of",
                          max_documents: int | None = 2, index: DataFrame | None = None) -> DataFrame:
    """Documents ranked by the summed TF-IDF of the query words."""
    index = index if index is not None else corpus_index(spark, data_dir, words.split(" "))
    scored = ops.score_query(index, ops.query_terms(spark, words), doc="doc_id")
    ranked = top_k(scored, [sig9("score").desc(), F.col("doc_id").asc()], max_documents)
    return ranked.select("doc_id", "score", F.col("rank").cast("int").alias("rank"))
