"""The operators against plain-Python versions, on small tables with odd rows made up for the tests."""

import math
import random
import re
import time

import numpy as np
import pytest

from tessera.llm.code_length import score_texts
from tessera.llm.decontaminate import Items, find_items
from tessera.llm.line_templates import drop_recurring_lines
from tessera.llm.mixing import words_taken
from tessera.llm.near_text import near_duplicates
from tessera.llm.near_vectors import near_vectors, tied
from tessera.llm.personal_data import describe_personal_data
from tessera.llm.quality import judge_quality
from tessera.llm.store import Store
from tessera.llm.toxicity import score_toxicity
from tessera.llm.url_filter import RULES, judge_urls, labelled_urls

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, gone int"


def made_up(n=120, seed=3):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(20, 90))) for _ in range(n)]
    for i in range(0, n, 3):  # near copies, some above and some below the threshold
        part = texts[i].split()
        for _ in range(rng.randint(0, 3)):
            part[rng.randrange(len(part))] = "changed"
        texts.append(" ".join(part))
    return texts + [None, "", " \n\t", "One word", "one  WORD", texts[0], texts[0], "é" * 5000, "7" * 3000 + " x@y"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, None if i % 7 == 0 else f"s{i % 4}", None, 0.5, i) for i, t in enumerate(made_up())]
    return spark.createDataFrame(rows, DOCS)


def words(text):
    return (text or "").encode().lower().split()


def test_near_duplicates_equal_all_pairs(spark, docs):
    rows = docs.select("doc_id", "text").collect()
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set() for i, t in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in group):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, Store(spark, "t")).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_mix_meets_targets_and_repeats_itself(spark, docs):
    rows = words_taken(docs, Store(spark, "t")).orderBy("doc_id").collect()
    assert rows == words_taken(docs, Store(spark, "t")).orderBy("doc_id").collect()
    sizes = {r.doc_id: len(words(r.text)) for r in docs.collect()}
    assert {r.doc_id: r["size"] for r in rows} == sizes and all(r.taken <= 3 * r["size"] for r in rows)
    source = {r.doc_id: r.source for r in docs.collect()}
    for name in set(source.values()):
        own = [r for r in rows if source[r.doc_id] == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1


def test_vectors_link_like_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((60, 16))
    vectors = np.concatenate([base, base[:30] + 0.05 * rng.standard_normal((30, 16)), base[:5]]).tolist()
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0] * 3]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = ((unit @ unit.T >= 0.9).sum(1) - 1).tolist() + [0] * len(odd)
    got = {r.vec_id: r.n_links for r in near_vectors(rows, Store(spark, "t")).collect()}
    assert got == dict(enumerate(links))


def test_vectors_that_share_no_bucket_are_linked(spark):
    rng = np.random.default_rng(3)
    x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in rng.standard_normal((2, 2000, 64)))
    y -= (x * y).sum(1, keepdims=True) * x
    y = 0.901 * x + math.sqrt(1 - 0.901**2) * y / np.linalg.norm(y, axis=1, keepdims=True)
    rows = spark.createDataFrame(list(enumerate(np.concatenate([x, y]).tolist())), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(rows, Store(spark, "t")).collect()}
    assert got == {i: (1, i % 2000) for i in range(4000)}


def test_a_chain_of_vectors_stays_in_one_piece():
    # 0 - 3 - 2 - 1: the smallest neighbours alone would part 0 and 3 from 1 and 2
    out, tie = tied(np.array([0, 1, 2, 2, 3, 3]), np.array([3, 2, 1, 3, 0, 2]), 5)
    assert out.tolist() == [0, 1, 2, 3] and tie.tolist() == [0, 0, 0, 0]


def test_edited_items_are_found_and_other_texts_are_not(spark, docs):
    item = " ".join(f"item{i}" for i in range(30))
    edited = item.replace("item3 ", "").replace("item20", "other")
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(900, f"so {item} it"), (901, f"a b {edited} c")], "a long, b string"))
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (None, item)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.edits) for r in find_items(rows, bench).collect()} == {(900, 1, 0), (901, 1, 2)}


def edited(rng, item, places):
    """The item with a word changed, removed or added at each place."""
    out = [[w] for w in item]
    for k in places:
        out[k] = [[rng.getrandbits(60)], [], [item[k], rng.getrandbits(60)]][rng.randrange(3)]
    return np.array(sum(out, []), np.uint64)


def test_long_items_are_found_at_the_edit_limit():
    rng = random.Random(5)
    for size in (56, 100, 200):
        items = [[rng.getrandbits(60) for _ in range(size)] for _ in range(40)]
        rows = [edited(rng, x, rng.sample(range(size), size // 5)) for x in items]
        found = Items(list(range(40)), [np.array(x, np.uint64) for x in items]).found(np.concatenate(rows), np.array([len(x) for x in rows]))
        held = [(row, item) for row, item, _, _, edits in found if edits <= size // 5]
        assert len(held) >= 38 and all(a == b for a, b in held)


def test_items_of_one_length_class_keep_their_own_bound():
    rng = random.Random(6)
    short, long = (np.array([rng.getrandbits(60) for _ in range(n)], np.uint64) for n in (24, 25))
    text = long.copy()
    text[[3, 8, 13, 18, 21]] = 1
    assert list(Items([1, 2], [short, long]).found(text, np.array([25]))) == [(0, 2, 0, 25, 5)]


def test_recurring_lines_go_and_copies_stay(spark, docs):
    line = "This page was printed from our site on day {}."
    rows = [(i, f"{t}\n{line.format(i)}\nlast {i}", None, None, 0, 0.0, 1) for i, t in enumerate(made_up()[:20])]
    copies = [(100 + i, "A long first sentence that only copies hold here.\nAnd another one that copies hold too.", None, None, 0, 0.0, 1) for i in range(9)]
    got = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows + copies, DOCS), Store(spark, "t")).collect()}
    assert all(got[r[0]] == re.sub(r"This page.*\n", "", r[1]) for r in rows)
    assert all(got[r[0]] == r[1] for r in copies)


def test_a_line_recurs_however_often_one_document_repeats_it(spark):
    line = "Every page of this site ends with these words."
    texts = [f"{t}\n{line}" for t in made_up()[:6]]
    texts += [texts[0]] * 20 + [f"{made_up()[6]}\n" + "\n".join([line] * 30)]
    rows = [(i, t, None, None, 0, 0.0, 1) for i, t in enumerate(texts)]
    got = drop_recurring_lines(spark.createDataFrame(rows, DOCS), Store(spark, "t")).collect()
    assert {r.doc_id: r.text.strip() for r in got} == {i: t.split("\n")[0] for i, t in enumerate(texts)}


def test_rows_sharing_an_id_lose_only_their_own_recurring_lines(spark):
    line, texts = "Every page of this site ends with these words.", made_up()
    rows = [(i, f"{t}\n{line}", None, None, 0, 0.0, 1) for i, t in enumerate(texts[:6])]
    rows += [(0, f"{texts[10]}.\n{texts[11]}.", None, None, 0, 0.0, 1), (None, line, None, None, 0, 0.0, 1)]
    got = drop_recurring_lines(spark.createDataFrame(rows, DOCS), Store(spark, "t")).collect()
    assert sorted(r.text.strip() for r in got) == sorted([*texts[:6], rows[6][1], line])


def test_short_lines_recur_unless_chance_explains_them(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["red", "blue", "old", "new", "red.", "old."]) for _ in range(60)) for _ in range(40)]
    rows = [(i, f"{t}\nAll rights reserved.\nShare\n{t[::-1]}", None, None, 0, 0.0, 1) for i, t in enumerate(texts)]
    got = drop_recurring_lines(spark.createDataFrame(rows, DOCS), Store(spark, "t")).collect()
    assert not any("reserved" in r.text or "Share" in r.text for r in got)
    alone = lambda texts: sum(len(re.findall(r"\. (?:red|old)\.(?= )", t)) for t in texts)
    assert alone(r.text.split("\n")[0] for r in got) > 0.9 * alone(texts)


def test_short_templates_recur_with_any_name(spark):
    names = ["Maria", "Ahmed", "Li", "Olga", "Tom", "Ines", "Noor", "Finn"]
    texts = made_up()[:8]
    rows = [(i, f"{t}\nPosted by {names[i]} in our garden section", None, None, 0, 0.0, 1) for i, t in enumerate(texts)]
    got = drop_recurring_lines(spark.createDataFrame(rows, DOCS), Store(spark, "t")).collect()
    assert {r.doc_id: r.text.strip() for r in got} == dict(enumerate(texts))


def test_word_baseline_and_scores(spark, docs):
    rows = docs.select("doc_id", "text").collect()
    counts = {}
    for r in rows:
        for w in [*words(r.text), None] if r.doc_id % 5 else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for r in score_texts(docs, Store(spark, "t"), docs.doc_id % 5 == 0).collect():
        own = [*words(rows[r.doc_id].text), None]
        base = sum(math.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert r.base_score == pytest.approx(base) and r.n_tokens == len(own) and r.score < 0


def test_scores_weight_the_contexts_of_whole_bytes(spark):
    # made-up texts; the last one is not learnt from
    texts = ["Abcde abcdE xbcde", "abcde, abcdé\nabcde", None, "abcde ybcdE zz"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_texts(rows, Store(spark, "t"), rows.doc_id == 3).collect()}

    def steps(text):
        data = b"\n" * 5 + (text or "").encode() + b"\xff"
        for i in range(5, len(data)):
            bits = f"{data[i]:08b}"
            for k in range(8):
                yield data[i - 5:i], bits[:k], int(bits[k])

    seen = {}
    for past, before, bit in (s for text in texts[:3] for s in steps(text)):
        for depth in range(6):
            seen.setdefault((past[5 - depth:], before), [0, 0])[bit] += 1

    def own(n):
        return math.lgamma(n[0] + 0.5) + math.lgamma(n[1] + 0.5) - math.log(math.pi) - math.lgamma(sum(n) + 1)

    def chance(past, before):
        n = seen.get((past, before), [0, 0])
        if len(past) == 5:
            return math.exp(own(n))
        longer = math.prod(chance(bytes([b]) + past, before) for b in range(256) if (bytes([b]) + past, before) in seen)
        return (math.exp(own(n)) + longer) / 2

    def one(past, before, depth=0):
        context = past[5 - depth:]
        n = seen.get((context, before), [0, 0])
        mean = (n[1] + 0.5) / (sum(n) + 1)
        if depth == 5:
            return mean
        share = math.exp(own(n)) / 2 / chance(context, before)
        return share * mean + (1 - share) * one(past, before, depth + 1)

    for i, text in enumerate(texts):
        want = sum(math.log10(p if bit else 1 - p) for past, before, bit in steps(text) for p in [one(past, before)])
        assert got[i] == pytest.approx(want, rel=1e-5)


def test_personal_data_spans(spark):
    text = "é a@b.c_d@e.fr, 10.0.0.1; 999.1.1.1; 4111 1111 1111 1111; +1 (555) 010-9999"
    row = describe_personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"), Store(spark, "t")).orderBy("doc_id").collect()
    found = [x.split(":") for x in row[0].spans.split(",")]
    assert [text[int(a):int(b)] for _, a, b in found] == ["a@b.c", "_d@e.fr", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-9999"]
    assert row[1].spans == "" and row[1].n_email == 0


def test_contexts_of_known_identifiers_give_away_others(spark):
    # all numbers and addresses are made up for this test
    texts = [f"phone: +49 30 55501{i} or mail: user{i}@example.org now" for i in range(10, 30)]
    texts += ["phone: 0171 2345678 or mail: joe [at] example.org now", "part 0171 2345679 in stock"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in describe_personal_data(rows, Store(spark, "t")).collect()}
    found = [x.split(":") for x in got[20].split(",")]
    assert [(k, texts[20][int(a):int(b)]) for k, a, b in found] == [("phone", "0171 2345678"), ("email", "joe [at] example.org")]
    assert got[21] == ""


def test_contexts_find_more_unseen_than_known_identifiers_but_no_ordinary_numbers(spark):
    # all numbers are made up for this test
    texts = [f"Reach us, call +49 30 5550{i} today" for i in range(10, 35)] + [f"Reach us, call 0171 23456{i} today" for i in range(10, 50)]
    texts += [f"it took +49 30 5551{i} of them" for i in range(10, 18)] + [f"it took {i} of them" for i in range(2, 9)]
    texts += ["it took 7654321 of them", "Reach us, call 2024-03-15 today", "order 7654322 shipped", "Reach us, call 12 today"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in describe_personal_data(rows, Store(spark, "t")).collect()}
    assert all(got[i].startswith("phone:15:") for i in range(65))
    assert [i for i in range(73, len(texts)) if got[i]] == []


def test_time_of_personal_data_grows_with_the_text_only(spark):
    text = "mail a@b.org or 0171 2345678 or " * 40_000  # made up for this test
    started = time.monotonic()
    row = describe_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), Store(spark, "t")).first()
    assert row.n_email == 40_000 and time.monotonic() - started < 60


def test_rules_win_by_length(spark):
    urls = ["https://a.Example.org/es/1", "http://example.org/en/12", "x://b.org/?q", "no url", None, "https://c.com/de/#x", "https://org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(list(RULES), "host string, path string, verdict string")
    got = {r.page_id: r.rule for r in judge_urls(pages, rules, labelled_urls(spark)).collect()}
    assert got == {0: "example.org/es/", 1: "example.org/en/1", 2: "org/", 3: None, 4: None, 5: "com/de/", 6: None}


def test_long_and_odd_urls_are_judged(spark):
    urls = ["https://a.org/" + "casino/" * 40_000, "https://" + "a." * 50_000 + "example.org/es/7", "https://b\u0001c.com/de/\u0001"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(list(RULES), "host string, path string, verdict string")
    got = {r.page_id: (f"https://{r.host}{r.path}", r.rule) for r in judge_urls(pages, rules, labelled_urls(spark)).collect()}
    assert got == dict(enumerate(zip(urls, ["org/", "example.org/es/", "com/de/"])))


def test_toxicity_and_quality_learn_from_labels(spark, docs):
    texts = [t for t in made_up(200, 8)[:200]]
    rows = [(i, f"{t} you wretch{'' if i % 4 else ' !'}" if i % 2 else t) for i, t in enumerate(texts)]
    table = spark.createDataFrame([*rows, (900, "w.r.e.t.c.h"), (901, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in score_toxicity(table, labels).collect()}
    assert all((got[i] >= 0.7) == bool(i % 2) for i in range(150, 200)) and got[900] > got[901]
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert judge_quality(docs, none).where("kept").count() == docs.count()


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    for run in (near_duplicates, words_taken, drop_recurring_lines, describe_personal_data):
        assert run(none, Store(spark, "t")).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"), Store(spark, "t")).count() == 0
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(50)], "doc_id long, toxic int, quality int")
    assert score_toxicity(none, labels).count() == judge_quality(none, labels).count() == 0
