"""The manifest against a plain Merkle tree, on rows made up for the tests."""

import hashlib
import zlib

import pytest

from tessera.llm import merkle
from tessera.llm.store import Store

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, leaf string, at int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(i, text, lang, source, n):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n, text)])


def tree(nodes):
    """The root, and for each node all siblings on its way there."""
    spots, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for k, at in enumerate(spots):
            run = at // 8 * 8
            proofs[k].append((nodes[run:at], nodes[at + 1:run + 8]))
            spots[k] = at // 8
        nodes = [digest(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], proofs


def plain(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees, leaves = [], []
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
        trees.append(tree([leaf(*r) for r in own]))
        leaves.append(own)
    root, upper = tree([t[0] for t in trees])
    for (subroot, proofs), own, above in zip(trees, leaves, upper):
        for (i, text, *rest), proof in zip(own, proofs):
            whole, altered = proof + above, text
            if i is not None and zlib.crc32(str(i).encode()) % 3 == 0 and text:
                altered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            fold = leaf(i, altered, *rest)
            for left, right in whole:
                fold = digest(*left, fold, *right)
            yield (i, leaf(i, text, *rest), subroot, root, digest(*[x for left, right in whole for x in left + right]), fold, fold == root)


@pytest.fixture(params=[8, 4096])
def block(request, monkeypatch):
    """Small superblocks make trees of many tiers from few rows."""
    monkeypatch.setattr(merkle, "BLOCK", request.param)
    monkeypatch.setattr(merkle, "LEVELS", 1 if request.param == 8 else 4)


def test_manifest_equals_a_plain_tree(spark, block):
    langs = [None, "en", "é", "zz", "en", "en"]
    rows = [(3 * i - 50, None if i % 11 == 0 else f"Text {i} ÄÖ" * (i % 5), langs[i % 6], "S" if i % 4 else None, i if i % 3 else None)
            for i in range(400)] + [(10**12, "Alone", "a", "", 1), (None, "No id", "en", "x", 2), (7, "Same id", "en", "x", 2), (7, "Same id 2", "en", "x", 2)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], COLUMNS).repartition(7)
    got = sorted(map(tuple, merkle.manifest(docs, Store(spark, "t")).collect()), key=str)
    assert got == sorted(plain(rows), key=str)
    assert 0 < sum(not r[-1] for r in got) < len(got)


@pytest.mark.parametrize("n", [0, 1])
def test_tables_without_siblings(spark, n):
    got = merkle.manifest(spark.createDataFrame([(5, "A", None, None, 1, "x", 1)][:n], COLUMNS), Store(spark, "t")).collect()
    assert [(r.leaf, r.subroot, r.root, r.proof_sha256) for r in got] == [(leaf(5, "A", None, None, 1),) * 3 + (digest(),)] * n
