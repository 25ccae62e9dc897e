"""Follow-graph analytics: degrees, similarity-based who-to-follow and paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import sig9
from tessera.operators.jaccard import (
    anchored_overlap, jaccard_of, member_rows, pair_overlap, partitions_for, saved_sets, set_sizes,
)
from tessera.operators.overlaps import set_pairs
from tessera.operators.ranking import number_all, top_k
from tessera.sources.tables import write_parquet


def top_degree(edges: DataFrame, side: str, out: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the most edge rows on ``side`` (repeats count)."""
    degree = edges.groupBy(F.col(side).alias("user_id")).agg(F.count(F.lit(1)).alias(out))
    ranked = top_k(degree, [F.col(out).desc(), F.col("user_id").asc()], k)
    return ranked.select("user_id", out, F.col("rank").cast("int").alias("rank"))


def recommend_follows(edges: DataFrame, min_follows: int = 20) -> DataFrame:
    """For every account ``a`` with at least ``min_follows`` followees: its followee
    ``v`` (qualifying, not ``a``) with the most similar followee set, and every
    account ``v`` follows that is neither ``a`` nor followed by ``a``.

    Similarity is needed only along edges, so ``pair_overlap`` scores exactly the
    edge pairs, expanding the smaller of the two sets each time."""
    rows = member_rows(edges, "user_id", "follows_id")
    qualified = set_sizes(rows).where(F.col("size") >= min_follows).select("key")
    q_rows = rows.join(qualified, "key", "left_semi")
    pairs = (q_rows.where(F.col("key") != F.col("member"))
             .join(qualified.select(F.col("key").alias("member")), "member", "left_semi")
             .select(F.col("key").alias("user_id"), F.col("member").alias("via_id")))
    scored = pair_overlap(pairs, "user_id", "via_id", q_rows)
    _, j = jaccard_of("i", "s1", "s2")
    best = (scored.withColumn("jaccard", j).groupBy("user_id")
            .agg(F.min_by(F.struct("via_id", "jaccard"),
                          F.struct((-sig9("jaccard")).alias("s"), F.col("via_id"))).alias("b"))
            .select("user_id", "b.via_id", "b.jaccard"))
    follow = rows.select(F.col("key").alias("via_id"), F.col("member").alias("recommended_id"))
    recs = best.join(follow, "via_id").where(F.col("recommended_id") != F.col("user_id"))
    own = rows.select(F.col("key").alias("user_id"), F.col("member").alias("recommended_id"))
    return (recs.join(own, ["user_id", "recommended_id"], "left_anti")
            .select("user_id", "via_id", "recommended_id", "jaccard"))


def recommend_by_followers(edges: DataFrame, min_followers: int = 20) -> DataFrame:
    """For every account ``a``: ``w`` = the account it follows (not itself) with the
    most followers; if ``w`` has at least ``min_followers``, the qualifying account
    ``x`` (not ``a``, not ``w``, not followed by ``a``) whose follower set is most
    similar to ``w``'s (Jaccard > 0).

    Candidates are ranked once per ``w``; ``a`` needs only the first
    ``|followees(a)| + 2`` of them, since at most that many can be excluded."""
    follows = member_rows(edges, "user_id", "follows_id")
    followers = member_rows(edges, "follows_id", "user_id")
    n_followers = set_sizes(followers)
    n_follows = set_sizes(follows).select(F.col("key").alias("user_id"), F.col("size").alias("n_follows"))
    via = (follows.where(F.col("key") != F.col("member"))
           .join(n_followers.select(F.col("key").alias("member"), "size"), "member")
           .groupBy(F.col("key").alias("user_id"))
           .agg(F.min_by(F.struct(F.col("member").alias("via_id"), F.col("size").alias("w_size")),
                         F.struct((-F.col("size")).alias("s"), F.col("member"))).alias("w"))
           .select("user_id", "w.via_id", "w.w_size")
           .where(F.col("w_size") >= min_followers))
    qualified = n_followers.where(F.col("size") >= min_followers)
    q_rows = followers.join(qualified.select("key"), "key", "left_semi")
    probe = via.join(n_follows, "user_id")
    depth = probe.groupBy(F.col("via_id").alias("key")).agg((F.max("n_follows") + 2).alias("depth"))
    sized = q_rows.join(qualified, "key")
    sized = set_pairs(saved_sets(sized.join(depth, "key"), "depth"), saved_sets(sized), ranked=True).withColumnsRenamed(
        {"k1": "via_id", "k2": "recommended_id"})
    _, j = jaccard_of("i", "s1", "s2")
    ranked = number_all(sized.withColumn("jaccard", j), ["via_id"], [sig9("jaccard").desc(), F.col("recommended_id").asc()], "_r")
    cands = ranked.select(F.col("via_id").alias("_w"), "recommended_id", "jaccard", "_r")
    # Each account asks for exactly its first n_follows + 2 ranks: an equi-join on
    # (via, rank), so a popular via account is not compared with every follower.
    wanted = probe.select("user_id", "via_id",
                          F.explode(F.sequence(F.lit(1), F.col("n_follows") + 2)).alias("_want"))
    cand = (wanted.join(cands, (F.col("via_id") == F.col("_w")) & (F.col("_want") == F.col("_r")))
            .select("user_id", "via_id", "recommended_id", "jaccard", "_r"))
    own = follows.select(F.col("key").alias("user_id"), F.col("member").alias("recommended_id"))
    kept = (cand.where(F.col("recommended_id") != F.col("user_id"))
            .join(own, ["user_id", "recommended_id"], "left_anti"))
    best = kept.groupBy("user_id").agg(
        F.min_by(F.struct("via_id", "recommended_id", "jaccard"), F.col("_r")).alias("b"))
    return best.select("user_id", "b.via_id", "b.recommended_id", "b.jaccard")


def similar_user_paths(edges: DataFrame, account, account_size: int, min_follows: int = 20,
                       top: int = 100) -> DataFrame:
    """Distinct two-hop paths ``s -> m -> t`` (``t`` not the account) leaving the
    ``top`` accounts most similar to ``account`` by followee sets."""
    rows = member_rows(edges, "user_id", "follows_id")
    sizes = set_sizes(rows)
    if account is None or account_size < min_follows:
        similar = sizes.limit(0).select(F.col("key").alias("similar_id"))
    else:
        qualified = sizes.where((F.col("size") >= min_follows) & (F.col("key") != F.lit(account)))
        anchor = rows.where(F.col("key") == F.lit(account)).select("member")
        hits = anchored_overlap(rows.join(qualified.select("key"), "key", "left_semi"), anchor)
        scored = hits.join(qualified, "key").withColumn("s_a", F.lit(account_size).cast("bigint"))
        _, j = jaccard_of("i", "size", "s_a")
        best = top_k(scored.withColumn("jaccard", j), [sig9("jaccard").desc(), F.col("key").asc()], top)
        similar = best.select(F.col("key").alias("similar_id"))
    # ``similar`` has at most ``top`` rows, so broadcasting it is safe.
    first = (rows.join(F.broadcast(similar.withColumnRenamed("similar_id", "key")), "key", "left_semi")
             .select(F.col("key").alias("similar_id"), F.col("member").alias("mid_id")))
    second = rows.select(F.col("key").alias("mid_id"), F.col("member").alias("end_id"))
    # The second hop multiplies rows by the middle accounts' out-degrees; size the
    # join by that product rather than by its small inputs.
    out_degree = sizes.select(F.col("key").alias("mid_id"), F.col("size").alias("_d"))
    volume = first.join(out_degree, "mid_id").agg(F.sum("_d")).first()[0]
    n = partitions_for(edges.sparkSession, volume)
    return (first.repartition(n, "mid_id").join(second.repartition(n, "mid_id").hint("merge"), "mid_id")
            .where(F.col("end_id") != F.lit(account))
            .select("similar_id", "mid_id", "end_id").distinct())


def influence(edges: DataFrame, work: str, damping: float = 0.85, precision: float = 5e-6) -> DataFrame:
    """``(user_id, score)``: PageRank of every account that ``edges`` name, summing to one.

    Repeated edges count once and self-follows not at all.  Accounts that follow nobody
    pass their score on to all.  Each round is one join along the links and one grouped
    sum, which combines a celebrity's incoming shares before the shuffle; it is written to
    one of two folders in turn.  Rounds end when no score moves by more than ``precision`` of itself."""
    spark = edges.sparkSession
    links = edges.where("user_id != follows_id").select("user_id", "follows_id").distinct()
    degrees = links.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))
    write_parquet(links.join(degrees, "user_id").select(
        "user_id", "follows_id", (damping / F.col("degree")).alias("share")), f"{work}/links")
    links = spark.read.parquet(f"{work}/links")
    accounts = edges.select(F.explode(F.array("user_id", "follows_id")).alias("user_id")).where("user_id is not null").distinct()
    n, turn = accounts.count(), 0
    state = accounts.join(degrees, "user_id", "left").select(
        "user_id", F.col("degree").isNotNull().alias("follows"), F.lit(1 / max(n, 1)).alias("score"), F.lit(1.0).alias("moved"))
    while True:
        write_parquet(state, f"{work}/state{turn % 2}")
        state = spark.read.parquet(f"{work}/state{turn % 2}")
        passed, moved = state.agg(F.sum(F.when(F.col("follows"), F.col("score"))), F.max("moved")).first()
        if not n or moved <= precision:
            return state.select("user_id", "score")
        to_all = (1.0 - damping * (passed or 0.0)) / n
        # a broadcast would send all scores through the driver in every round
        shares = links.join(state.select("user_id", "score").hint("merge"), "user_id").select(
            F.col("follows_id").alias("user_id"), F.lit(None).cast("boolean").alias("follows"),
            F.lit(None).cast("double").alias("old"), (F.col("score") * F.col("share")).alias("got"))
        own = state.select("user_id", "follows", F.col("score").alias("old"), F.lit(0.0).alias("got"))
        state = own.unionByName(shares).groupBy("user_id").agg(
            F.max("follows").alias("follows"), F.max("old").alias("old"), (F.sum("got") + to_all).alias("score")).select(
            "user_id", "follows", "score", (F.abs(F.col("score") - F.col("old")) / F.col("score")).alias("moved"))
        turn += 1
