"""A Merkle manifest of a table: one digest for all of it, and a proof for every row.

Rows are leaves, in order, of one tree for each language; the trees' roots are the leaves of a
top tree.  Every ``FAN`` successive nodes have one parent.  Nodes are dealt out by superblock,
the ``BLOCK`` successive nodes under one ancestor ``LEVELS`` levels up:

* going up, each superblock is reduced to that ancestor, until one node is left;
* going down, the nodes of a superblock meet in one cogrouped task the siblings that their
  ancestor has further up, so local reduction, joining the proof and folding it are one step.

A tier holds ``BLOCK`` times fewer nodes than the one below, so a few rounds serve any size.
"""

from __future__ import annotations

import hashlib
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.store import Store

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FAN, LEVELS = 8, 4
BLOCK = FAN ** LEVELS
PASSED = "tree long, at long, node string, path array<string>, subroot string"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def leaf(*values: Column) -> Column:
    """SHA-256 of all values, each as ``-`` if null, else as its length in bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest(*nodes: str) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def tiers(nodes: list[str], whole: bool) -> list[list[str]]:
    """The nodes and all levels above them: up to one node if they are a ``whole`` tree, else ``LEVELS`` levels."""
    levels = [nodes]
    while len(levels[-1]) > 1 if whole else len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([digest(*below[k:k + FAN]) for k in range(0, len(below), FAN)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[str]:
    """Two texts for each level, from node ``at`` up: the siblings to its left and those to its right."""
    out = []
    for nodes in levels[:-1]:
        run = at // FAN * FAN
        out += ["".join(nodes[run:at]), "".join(nodes[at + 1:run + FAN])]
        at //= FAN
    return out


def folded(node: str, path: list[str]) -> str:
    """The root that a node and its siblings lead to."""
    for left, right in zip(path[::2], path[1::2]):
        node = digest(left, node, right)
    return node


def reduced(block: pd.DataFrame) -> pd.DataFrame:
    """A superblock's ancestor, as a node of the next tier."""
    block = block.sort_values("at")
    top = tiers(block["node"].tolist(), block["n"].iat[0] <= BLOCK)[-1][0]
    return pd.DataFrame({"tree": block["tree"].iloc[:1], "at": block["at"].iloc[:1] // BLOCK, "node": [top],
                         "n": -(-block["n"].iloc[:1] // BLOCK)})


def joined(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Nodes of one superblock with the siblings on their whole way to the root."""
    block = block.sort_values("at")
    levels, above = tiers(block["node"].tolist(), block["n"].iat[0] <= BLOCK), list(outer["path"].iat[0])
    return block.assign(path=[siblings(levels, k) + above for k in range(len(block))], subroot=outer["subroot"].iat[0])


def passed_down(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    return joined(block, outer)[["tree", "at", "node", "path", "subroot"]]


def proven(root: str):
    """A task over the leaves of one superblock and its outer nodes that proves each leaf and folds its possibly altered form."""
    def run(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = joined(block, outer)
        fold = [folded(node, path) for node, path in zip(block["now"], block["path"])]
        return pd.DataFrame({
            "doc_id": block["doc_id"], "leaf": block["node"], "subroot": block["subroot"], "root": root,
            "proof_sha256": [digest(*path) for path in block["path"]], "folded_root": fold, "verified": [x == root for x in fold]})
    return run


def numbered(rows: DataFrame, store: Store, name: str, *order: Column) -> DataFrame:
    """``rows`` with their place ``at`` in the given order, found without sorting all in one task."""
    part = F.shiftright("seq", 33)
    rows = store.save(name, rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "seq", F.monotonically_increasing_id())).withColumn("part", part)
    # One row for each partition, so the window is small whatever the table holds.
    before = rows.groupBy("part").agg(F.count("*").alias("rows")).select(
        "part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before"))
    return rows.join(F.broadcast(before), "part").withColumn(
        "at", F.col("before") + F.col("seq").bitwiseAND(2**33 - 1)).drop("seq", "part", "before")


def climb(tier: DataFrame, store: Store, name: str) -> list[DataFrame]:
    """All tiers from the given one up to that where each tree has one node."""
    found = [tier]
    while (found[-1].agg(F.max("n")).first()[0] or 0) > 1:
        found.append(store.save(f"{name}{len(found)}", found[-1].groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block")).applyInPandas(
            reduced, "tree long, at long, node string, n long")))
    return found


def meeting(tier: DataFrame, paths: DataFrame, task, schema: str = PASSED) -> DataFrame:
    """Apply ``task`` to each superblock of ``tier`` and the path of its ancestor."""
    return tier.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block")).cogroup(
        paths.groupBy("tree", "at")).applyInPandas(task, schema)


def manifest(docs: DataFrame, store: Store) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for every row of ``docs``.

    A leaf digests doc_id, source, lang, n_chars and text.  ``proof_sha256`` digests the siblings
    on a leaf's way to the root.  To show that the proofs tell altered rows, the text of each
    document whose id has a CRC-32 divisible by three is lower-cased (A-Z) before its proof is
    folded; ``verified`` says whether the fold still meets the root.  Nulls have their own form in
    a leaf; rows without a language are a tree of their own, before all others.  Rows sharing an
    id are all leaves, in the order of their digests, and a row without an id comes first.  Texts
    are digested whole, other columns are ignored, and an empty table gives an empty result.
    """
    fields = [F.col(k) for k in ("doc_id", "source", "lang", "n_chars")]
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select("doc_id", "lang", leaf(*fields, F.col("text")).alias("node"), F.when(
        altered & F.col("text").rlike("[A-Z]"), leaf(*fields, F.translate("text", CAPITALS, SMALL))).alias("now"))
    leaves = numbered(leaves, store, "leaves", F.col("lang"), F.col("doc_id"), F.col("node"))
    trees = leaves.groupBy("lang").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    trees = store.save("trees", numbered(trees, store, "languages", F.col("lang")).withColumnRenamed("at", "tree"))
    leaves = store.save("placed", leaves.join(trees, leaves["lang"].eqNullSafe(trees["lang"])).select(
        "tree", (F.col("at") - F.col("first")).alias("at"), "node", "n", "doc_id", F.coalesce("now", "node").alias("now")))

    below = climb(leaves, store, "tier")
    top = climb(below[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), "node",
                                 F.lit(trees.count()).alias("n")), store, "top")
    root = top[-1].first()
    paths = top[-1].select("tree", "at", "node", F.array().cast("array<string>").alias("path"), F.lit("").alias("subroot"))
    for tier in top[-2::-1]:
        paths = meeting(tier, paths, passed_down)
    paths = paths.select(F.col("at").alias("tree"), F.lit(0).cast("long").alias("at"), "path", F.col("node").alias("subroot"))
    for tier in below[-2:0:-1]:
        paths = meeting(tier, paths, passed_down)
    return meeting(leaves, paths, proven(root["node"] if root else ""), "doc_id long, leaf string, subroot string, root string, "
                   "proof_sha256 string, folded_root string, verified boolean")
