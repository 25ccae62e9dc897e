"""Winnowed fingerprints against a plain reading of the method, on texts made up for the tests."""

import hashlib
import random

import pytest

from tessera.llm.winnowing import GRAM, WINDOW, fingerprint_documents, fingerprints

COLUMNS = "doc_id long, text string, part int, guest string"


def texts(n=60, seed=7):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijé", k=rng.randint(1, 9))) for _ in range(500)]
    return [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(n)] + [
        None, "", "a", "ab" * 3, "\U0001F600" * 7, "z" * 900, " ".join(words) * 30]


def plain(text):
    """Positions kept by choosing the rightmost smallest hash of each window, with the hashes of the library."""
    grams = [text[i:i + GRAM] for i in range(max(1, len(text) - GRAM + 1))] if text else []
    hashes = [int(h[0]) for h, _ in fingerprints(grams)]
    kept = set()
    for i in range(max(1, len(hashes) - WINDOW + 1)) if hashes else ():
        part = hashes[i:i + WINDOW]
        kept.add(max(k for k in range(i, i + len(part)) if hashes[k] == min(part)))
    return {k: hashes[k] for k in kept}


def parsed(fingerprint):
    return {int(p): int(h, 16) for p, h in (x.split(":") for x in fingerprint.split())}


def expected(rows):
    order = sorted(rows, reverse=True)
    for k, i in enumerate(order):
        text, after = rows[i] or "", rows[order[(k + 1) % len(order)]] or ""
        cut = len(text) // 3
        yield i, text, text[:len(text) - cut] + after[:cut], after


def test_fingerprints_keep_the_rightmost_minimum_of_each_window(spark):
    rows = {7 * i - 30: t for i, t in enumerate(texts())}
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows.items()], COLUMNS).repartition(5)
    got = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    assert len(got) == len(rows)
    for i, text, edited, after in expected(rows):
        r, own, new, other = got[i], plain(text), plain(edited), plain(after)
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert parsed(r.fingerprint) == own and parsed(r.edited_fingerprint) == new
        for near, b in ((r.near_edited, new), (r.near_next, other)):
            a, b = set(own.values()), set(b.values())
            assert near == pytest.approx(len(a & b) / len(a | b) if a | b else 1)


def test_a_shared_passage_of_full_length_always_shares_a_hash():
    rng = random.Random(1)
    for _ in range(200):
        passage, a, b, c, d = ("".join(rng.choices("abcdefgh ", k=k)) for k in (GRAM + WINDOW - 1, rng.randint(0, 300), 200, 50, 90))
        one, two = fingerprints([a + passage + b, c + passage + d])
        assert set(one[0].tolist()) & set(two[0].tolist())


@pytest.mark.parametrize("rows", [[], [(5, "only one document")], [(None, "no id"), (None, None)],
                                  [(1, "same id"), (1, "same id, other text"), (2, "next"), (None, "no id")]])
def test_odd_tables(spark, rows):
    got = fingerprint_documents(spark.createDataFrame([(*r, 1, "x") for r in rows], COLUMNS)).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == sorted((i or 0, len(t or "")) for i, t in rows)
    if len(rows) == 1:
        assert got[0].near_next == 1.0
