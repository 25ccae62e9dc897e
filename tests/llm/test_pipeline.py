"""The corpus pipeline from end to end, on documents made up for the test."""

import random

import pytest

import corpus_pipeline
from tessera.llm import mixing

#: Names that stages use for columns of their own.
CLASHING = ("score", "gone", "top1", "slot_", "n_dropped", "unit")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(900)]

    def words(k):
        return " ".join(rng.choices(vocabulary, k=k))

    notice = "Subscribe to our weekly letter for more stories like this one today."
    item, texts = words(40), {}
    for i in range(120):
        texts[i] = f"{words(60)}.\n{words(50)}."
    for i in range(0, 40):
        texts[i] += f"\n{notice}"
    texts[50] = texts[51] + " again"
    texts[60] = f"{words(30)} {item} {words(30)}"
    toxic = {i for i in range(100, 120)}
    for i in toxic:
        texts[i] = f"{words(20)} zurgblat you {words(20)} zurgblat"
    texts |= {200: None, 201: ""}
    path = tmp_path_factory.mktemp("corpus")
    docs = [(i, t, "en", f"s{i % 3}", len(t or ""), *CLASHING) for i, t in texts.items()]
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path), texts, notice


def test_the_prepared_corpus_keeps_texts_and_columns(spark, folder, monkeypatch):
    path, texts, notice = folder
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, path).collect()}
    assert set(texts) - set(got) == {51, 60, *range(100, 120)} or set(texts) - set(got) == {50, 60, *range(100, 120)}
    for i, r in got.items():
        assert r.text == (texts[i] and texts[i].replace(f"\n{notice}", "")) or notice not in r.text and i < 40
        assert [r[c] for c in CLASHING] == list(CLASHING) and r.source == f"s{i % 3}"
        assert (r.slot is None) == (r.taken == 0)
    assert len({r.slot for r in got.values()}) > 1

    def no_schedule(sources, slots):
        return sources.sparkSession.createDataFrame([], "number int, rank long, slot long")

    monkeypatch.setattr(mixing, "slot_sources", no_schedule)
    again = {r.doc_id: r.slot for r in corpus_pipeline.mix(spark, spark.read.parquet(f"{path}/documents.parquet"), path).collect()}
    assert any(again[i] != r.slot for i, r in got.items())


def test_an_empty_table_stays_empty(spark, folder, tmp_path):
    path, _, _ = folder
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(f"{path}/{name}.parquet")
        (table.limit(0) if name == "documents" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
