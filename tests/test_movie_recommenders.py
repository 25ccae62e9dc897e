"""Movie and tag recommenders, approximate queries and the worked corpus,
checked against plain-Python versions on the small tables."""

import math
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import Row

from tessera.operators.search import tokenize_text
from tessera.operators.tfidf import tfidf
from tessera.plans import catalog, events, search
from tessera.plans.tables import load
from tests.brute import sets, sig9, table


def _seen_and_best(ratings, tags):
    rated = sets(zip(ratings.user_id, ratings.movie_id))
    seen = sets(list(zip(ratings.user_id, ratings.movie_id)) + list(zip(tags.user_id, tags.movie_id)))
    best = defaultdict(dict)
    for u, m, r in zip(ratings.user_id, ratings.movie_id, ratings.rating):
        if not pd.isna(r):
            best[int(u)][int(m)] = max(r, best[int(u)].get(int(m), -1.0))
    return rated, seen, best


def _pick(best_v: dict, seen_u: set):
    options = [(m, r) for m, r in best_v.items() if m not in seen_u]
    return min(options, key=lambda p: (-p[1], p[0])) if options else None


def test_distinct_raters_within_bounds(spark, odd_dir):
    exact = table(odd_dir, "ratings").groupby("movie_id").user_id.nunique()
    for r in catalog.distinct_raters_approx(spark, odd_dir).collect():
        x = exact[r.movie_id]
        assert (r.raters_est == x) if x <= 100 else abs(r.raters_est - x) <= 0.05 * x


def test_los_quantiles_within_rank_bounds(spark, odd_dir):
    stays = sorted(x.los_hours for x in events.length_of_stay(spark, odd_dir).collect())
    n = len(stays)
    for r in events.los_quantiles_approx(spark, odd_dir).collect():
        lo = stays[max(1, math.floor((r.quantile - 0.01) * n)) - 1]
        hi = stays[min(n, math.ceil((r.quantile + 0.01) * n)) - 1]
        assert lo <= r.los_hours <= hi


# Four sentences, split on single blanks: 42 tokens, 34 (document, term) rows, N = 4.
CORPUS = [
    (1, "how beautiful are the sun and the moon are they not yes they are"),
    (2, "how beautiful is that bird and that rose"),
    (3, "to be or not to be that is the question"),
    (4, "to bee or not to fly that is the question"),
]


def test_worked_corpus(spark):
    docs = spark.createDataFrame([Row(doc_id=d, text=t) for d, t in CORPUS])
    rows = {(r.term, r.doc_id): r for r in tfidf(tokenize_text(docs), "doc_id", "term").collect()}
    assert len(rows) == 34
    assert rows[("are", 1)].tf_idf == pytest.approx(2.0)
    assert rows[("beautiful", 1)].tf_idf == pytest.approx(1 / 3)
    assert rows[("beautiful", 2)].tf_idf == pytest.approx(0.5)
    assert rows[("be", 3)].tf_idf == pytest.approx(2.0)
    assert rows[("the", 1)].tf_idf == pytest.approx(0.276692, abs=1e-6)
    tops = {t: max((r for (tt, _), r in rows.items() if tt == t), key=lambda r: (sig9(r.tf_idf), -r.doc_id)).doc_id
            for t in ("are", "beautiful", "bee", "be")}
    assert tops == {"are": 1, "beautiful": 2, "bee": 4, "be": 3}
    score = Counter()
    for (t, d), r in rows.items():
        if t in ("are", "beautiful", "bee"):
            score[d] += r.tf_idf
    assert score[1] == pytest.approx(2.333333, abs=1e-6) and score[4] == pytest.approx(1.0)


def test_options(spark):
    from tessera.functions import tag_tokens, title_words
    from tessera.operators.jaccard import neighbors_from_pairs
    df = spark.createDataFrame([("!Funny-Heist!", "Night Of (1999) Life")], "tag string, title string")
    r = df.select(tag_tokens("tag").alias("a"), tag_tokens("tag", keep_empty=True).alias("b"),
                  title_words("title", lowercase=True).alias("c")).first()
    assert r.a == ["funny", "heist"] and r.b == ["", "funny", "heist", ""] and r.c == ["night", "of", "life"]
    pairs = spark.createDataFrame([(1, 2, 0.5), (2, 3, 0.25), (3, 4, 1.0)], "a long, b long, jaccard double")
    got = {(x.other, x.jaccard) for x in neighbors_from_pairs(pairs, 2, "a", "b").collect()}
    assert got == {(1, 0.5), (3, 0.25)}


def test_batch_search_answers_like_single_searches(spark, small_dir):
    index = search.tag_tfidf_index(spark, small_dir)
    texts = ["dark funny heist", "funny funny", " dark", "no-such-tag"]
    searches = spark.createDataFrame([(t,) for t in texts], "search string")
    got = search.search_many(index, searches, load(spark, small_dir, "movie_catalog"), min_fmax=2).collect()
    assert got
    for text in texts:
        one = search.recommend_by_tags(spark, small_dir, text, min_fmax=2, index=index).collect()
        assert sorted((r.rank, r.movie_id) for r in got if r.search == text) == sorted((r.rank, r.movie_id) for r in one)
