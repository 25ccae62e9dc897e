"""The operators of this subpackage applied to the whole tables of a data folder.

Each job takes (spark, data_dir) and returns one row per record or finding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.code_length import score_texts
from tessera.llm.decontaminate import find_items
from tessera.llm.line_templates import drop_recurring_lines
from tessera.llm.merkle import manifest
from tessera.llm.mixing import words_taken
from tessera.llm.near_text import near_duplicates
from tessera.llm.near_vectors import near_vectors
from tessera.llm.personal_data import describe_personal_data
from tessera.llm.phrases import telling_phrases
from tessera.llm.quality import judge_quality
from tessera.llm.store import Store
from tessera.llm.toxicity import THRESHOLD, score_toxicity
from tessera.llm.url_filter import RULES, judge_urls, labelled_urls
from tessera.llm.winnowing import fingerprint_documents


def read_texts(spark: SparkSession, path: str, rows: int = 1000) -> DataFrame:
    """The table at ``path``, whose texts reach Python ``rows`` at a time.

    Spark's default of 10,000 rows suits numbers; as many documents can fill a small executor.
    The setting holds for the session.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    return spark.read.parquet(path)


def remainder(by: int):
    """crc32 of the document id, written as text, modulo ``by``."""
    return F.crc32(F.col("doc_id").cast("string")) % by


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, reads of each document."""
    return words_taken(read_texts(spark, f"{data_dir}/documents.parquet"), Store(spark, "source_mix"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a third of the labels is held out to measure accuracy."""
    docs = read_texts(spark, f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score_toxicity(docs, labels, remainder(3) != 1).select(
        "doc_id", (remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and the one to keep of each."""
    return near_duplicates(read_texts(spark, f"{data_dir}/documents.parquet"), Store(spark, "near_documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found inside documents, with their place and number of edits."""
    return find_items(read_texts(spark, f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings and the number of links of each."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), Store(spark, "near_embeddings"))


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines and sentences that recur across documents."""
    return drop_recurring_lines(read_texts(spark, f"{data_dir}/documents.parquet"), Store(spark, "recurring_lines"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in each document, by pattern and by context."""
    return describe_personal_data(read_texts(spark, f"{data_dir}/documents.parquet"), Store(spark, "personal_data"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of each document; a tenth of the documents is held out."""
    return score_texts(read_texts(spark, f"{data_dir}/documents.parquet", 5000), Store(spark, "text_scores"), remainder(10) == 0)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(list(RULES), "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules, labelled_urls(spark))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document by its text and its site, and whether to keep it."""
    return judge_quality(read_texts(spark, f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return telling_phrases(read_texts(spark, f"{data_dir}/documents.parquet"), Store(spark, "phrases"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A digest of all documents, and of each document's proof, tried out on altered copies of a third of them."""
    return manifest(spark.read.parquet(f"{data_dir}/documents.parquet"), Store(spark, "manifest"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are."""
    return fingerprint_documents(read_texts(spark, f"{data_dir}/documents.parquet"))
