"""Mined phrases against counting everything, on texts made up for the tests."""

import random
import re
from collections import Counter

import pytest

from tessera.llm.phrases import telling_phrases
from tessera.llm.store import Store

COLUMNS = "text string, lang string, words int, n string"


def texts(n=300, seed=5):
    rng = random.Random(seed)
    words = [*"abcdefgh", "É", "new", "york", "City"]
    fixed = ["one two three four five six", "New York city", "x y", "only here, not there"]
    for i in range(n):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.randint(0, 40))]
        text = "".join(p + rng.choice([" ", "  ", "\t", " ", " ", ". ", "\n", ","]) for p in parts)
        yield text, ["en", "de", None, "und"][i % 4 if i % 3 else 0]
    yield from [(None, "en"), ("", None), (" \n.", "xx"), ("a b " * 2000, "en"), ("lone", "yy")]


def plain(rows, least, top):
    counts = {}
    for text, lang in rows:
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", small):
            words = re.findall("[^ \t]+", piece)
            own.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, own in counts.items():
        n = sum(c for p, c in own.items() if len(p) == 1)
        found = {p: c for p, c in own.items() if len(p) > 1 and c >= least}
        inside = {p[i:i + k]: 0 for p in found for k in range(2, len(p)) for i in range(len(p) - k + 1)}
        for p, c in found.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i:i + k]] = max(inside[p[i:i + k]], c)
        out = []
        for p, a in found.items():
            if inside.get(p, 0) < a:
                cuts = [(1000 * a * n // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                out.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(out)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, n, -score


@pytest.mark.parametrize(("least", "top"), [(20, 2000), (3, 25)])
def test_phrases_equal_counting_everything(spark, least, top):
    rows = list(texts())
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], COLUMNS).repartition(6)
    got = sorted(map(tuple, telling_phrases(docs, Store(spark, "t"), least, top).collect()))
    assert got == sorted(plain(rows, least, top))
    assert len(got) > 20


def test_no_texts_give_no_phrases(spark):
    assert telling_phrases(spark.createDataFrame([], COLUMNS), Store(spark, "t")).count() == 0
    assert telling_phrases(spark.createDataFrame([("few words", None, 1, "x")], COLUMNS), Store(spark, "t")).count() == 0
