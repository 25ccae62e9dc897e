"""Preparing the documents of a data folder for training, in five stages.

Toxic documents go; lines and sentences that recur across documents are cut; one
document of each group of near-duplicates stays; documents holding benchmark items go;
and each document that is left gets its place in a mix of all sources.  Each stage is written
before the next one reads it, and all columns of the documents stay to the end.

Null and empty texts pass every stage, as do rows without an id; texts of any length are read
whole.  Rows sharing an id are dropped or kept together by the stages for near-duplicates and leaks.
An empty table of documents gives an empty result, and a table without toxic labels drops nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontaminate import find_items
from tessera.llm.jobs import read_texts
from tessera.llm.line_templates import drop_recurring_lines
from tessera.llm.mixing import placed_in_mix
from tessera.llm.near_text import near_duplicates
from tessera.llm.store import Store
from tessera.llm.toxicity import THRESHOLD, score_toxicity


OWN = ("doc_id", "text", "source")


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns that no stage needs in one, so that none is taken for a stage's own."""
    return docs.select(*OWN, F.struct(F.lit(None).cast("int").alias("none"), *[c for c in docs.columns if c not in OWN]).alias("others"))


def unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[F.col(c) if c in OWN else F.col("others").getField(c).alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = read_texts(spark, f"{sf_dir}/labels.parquet")
    return unpacked(score_toxicity(packed(docs), labels).where(F.col("score") < THRESHOLD), docs.columns)


def cut_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts lose their recurring lines, and ``n_chars`` follows the new text."""
    return unpacked(drop_recurring_lines(packed(docs), Store(spark, "recurring_lines")), docs.columns).withColumn(
        "n_chars", F.length("text").cast("long"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    copies = near_duplicates(docs, Store(spark, "near_documents")).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    leaks = find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All that is left, with the slot of the training mix that first reads a document and the words read of it."""
    return placed_in_mix(docs, Store(spark, "source_mix"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_recurring_lines),
    ("near-duplicates", keep_one_of_each),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    store, docs = Store(spark, "corpus"), read_texts(spark, f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = store.save(f"stage{number}", stage(spark, docs, sf_dir))
        if number:
            store.drop(f"stage{number - 1}")
    return docs
