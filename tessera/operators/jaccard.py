"""Exact Jaccard similarity of set families stored as long (key, member) rows.

``jaccard = i / u`` with ``i`` and ``u`` the sizes of the intersection and union
of two member sets; a member repeated in the input counts once.

All pairs
    Blocks of sets are compared with one another (``tessera.operators.overlaps``).
    Each pair is counted within one task, so only the sets are shuffled and the pairs
    are not, however many there are.

Candidate pairs
    ``member_join`` is an inverted-index self-join on ``member``, for keys that seldom
    meet.  Its cost is the sum of squared member degrees.  Members whose
    degree exceeds ``block_size`` are spread over a grid: every key gets a
    block number from a hash, and the pair (key_1, key_2) is produced only in cell
    (block(key_1), block(key_2)).  Each cell joins at most about ``block_size`` rows
    per side, whatever the degree.

Anchored
    For one key (or a small key set), join only the anchor's members to the index:
    linear in the data instead of quadratic.

Given pairs
    ``pair_overlap`` scores only listed pairs (for example follow edges) and expands
    the smaller of the two sets of every pair, which bounds the work by
    ``sum(min(|A|, |B|))`` over the pairs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.overlaps import packed, set_pairs
from tessera.session import checkpoint_root

#: Largest member degree handled by a single join cell; hotter members are split.
DEFAULT_BLOCK_SIZE = 2048

#: Pair rows one task should produce; the member join gets enough partitions
#: for the expected pair volume, however small its input looks.
PAIR_ROWS_PER_TASK = 4_000_000


def member_rows(df: DataFrame, key: str, member: str) -> DataFrame:
    """Distinct ``(key, member)`` rows with nulls dropped.  The distinct is a hash
    aggregate with a partial step, so repeated rows are collapsed map-side."""
    return (df.where(F.col(key).isNotNull() & F.col(member).isNotNull())
            .select(F.col(key).alias("key"), F.col(member).alias("member"))
            .distinct())


def set_sizes(rows: DataFrame) -> DataFrame:
    """``(key, size)`` of a family of distinct ``(key, member)`` rows."""
    return rows.groupBy("key").agg(F.count(F.lit(1)).alias("size"))


def sized_rows(rows: DataFrame, min_set: int = 0) -> DataFrame:
    """``(key, member, size)``, keeping keys whose set has at least ``min_set`` members."""
    sized = rows.join(set_sizes(rows), "key")
    if min_set > 0:
        sized = sized.where(F.col("size") >= min_set)
    return sized


def partitions_for(spark, rows: int | None, per_task: int = PAIR_ROWS_PER_TASK) -> int:
    """Partitions for a join expected to produce ``rows`` rows: never fewer than
    ``spark.sql.shuffle.partitions``, more when the output is large."""
    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if not rows:
        return base
    return int(min(max(base, -(-int(rows) // per_task)), 200_000))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it
    back: it is about to be read by a sizing job and by the main job, and must not
    be computed twice.  Unlike ``checkpoint()``, which computes its input a second
    time to save it, this computes it once; the lineage is cut either way."""
    path = f"{checkpoint_root(df.sparkSession)}/tessera/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def member_join(left: DataFrame, right: DataFrame, ordered: bool = False,
                block_size: int = DEFAULT_BLOCK_SIZE, materialized: bool = False) -> DataFrame:
    """Join two ``(member, k, ...)`` tables on ``member`` and keep ``k1 < k2``
    (``k1 != k2`` when ``ordered``).

    ``left`` has columns ``member, k1, ...`` and ``right`` ``member, k2, ...``.  A
    member seen on more than ``block_size`` rows per side is split into a grid of
    cells by hashing the keys; pair (k1, k2) is produced only in cell
    (block(k1), block(k2)), so no cell holds more than about ``block_size`` rows
    per side.  The expected output, ``sum(deg^2)``, sets the partition count, and
    both sides are partitioned on the cell explicitly, so adaptive execution can
    neither broadcast a small input into one task nor coalesce the fan-out away."""
    spark = left.sparkSession
    if not materialized:
        left, right = materialize(left), materialize(right)
    both = left.select("member").unionByName(right.select("member"))
    degree = both.groupBy("member").agg(F.count(F.lit(1)).alias("_deg"))
    cells = (degree.where(F.col("_deg") > 2 * block_size)
             .select("member", F.ceil(F.col("_deg") / F.lit(2 * block_size)).cast("int").alias("_nb")))
    volume = degree.agg(F.sum((F.col("_deg") / 2.0) ** 2)).first()[0]
    n = partitions_for(spark, volume)
    blocks = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))

    def gridded(side: DataFrame, key: str, own: str, other: str) -> DataFrame:
        # ``cells`` lists only members above the block size: at most
        # rows / block_size entries, broadcast by adaptive execution when small.
        g = (side.join(cells, "member", "left").withColumn("_nb", F.coalesce(F.col("_nb"), F.lit(1)))
             .withColumn(own, F.pmod(F.xxhash64(F.col(key)), F.col("_nb").cast("long")).cast("int")))
        cols = [c for c in side.columns] + [own, blocks.alias(other)]
        return g.select(*cols).repartition(n, "member", "_a", "_b")

    lg = gridded(left, "k1", "_a", "_b")
    rg = gridded(right, "k2", "_b", "_a")
    joined = lg.join(rg.hint("merge"), ["member", "_a", "_b"])
    cond = (F.col("k1") != F.col("k2")) if ordered else (F.col("k1") < F.col("k2"))
    return joined.where(cond).drop("_a", "_b")


def overlap_counts(sized: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``(k1, k2, s1, s2, i)`` for every pair ``k1 < k2`` sharing at least one member.

    ``sized`` holds distinct ``(key, member, size)`` rows.  The set sizes are
    joined after counting, so the pair stream carries only the two keys."""
    sized = materialize(sized)
    rows = sized.select("member", "key")
    left = rows.select("member", F.col("key").alias("k1"))
    right = rows.select("member", F.col("key").alias("k2"))
    counts = (member_join(left, right, False, block_size, materialized=True)
              .groupBy("k1", "k2").agg(F.count(F.lit(1)).alias("i")))
    sizes = sized.select("key", "size").distinct()
    return (counts.join(sizes.select(F.col("key").alias("k1"), F.col("size").alias("s1")), "k1")
            .join(sizes.select(F.col("key").alias("k2"), F.col("size").alias("s2")), "k2")
            .select("k1", "k2", "s1", "s2", "i"))


def saved_sets(rows: DataFrame, bound: str = "0") -> DataFrame:
    """Sets of ``(key, member, size)`` rows as :func:`tessera.operators.overlaps.set_pairs` takes them, saved.

    ``bound`` is an SQL expression over the rows, ``layer`` a column that may be left out.
    Members other than whole numbers are replaced by numbers."""
    if "layer" not in rows.columns:
        rows = rows.withColumn("layer", F.lit(0))
    if rows.schema["member"].dataType.typeName() not in ("long", "integer", "short", "byte"):
        codes = materialize(rows.select("member").distinct().withColumn("code", F.monotonically_increasing_id()))
        rows = rows.join(codes, "member").drop("member").withColumnRenamed("code", "member")
    return materialize(packed(rows.select("key", F.col("member").cast("long"), F.col("size").cast("long"),
                                          F.expr(bound).cast("long").alias("bound"), "layer")))


def jaccard_pairs(df: DataFrame, key: str, member: str, min_set: int = 0,
                  names: tuple[str, str] | None = None, percent: int = 0) -> DataFrame:
    """All pairs of keys sharing at least one member, with exact Jaccard.

    Returns ``(names[0], names[1], i, u, jaccard)`` with ``names[0] < names[1]``.
    Keys with fewer than ``min_set`` distinct members are dropped before pairing.
    With ``percent``, only pairs whose Jaccard is at least that many hundredths leave the tasks that count them."""
    n1, n2 = names or (f"{key}_1", f"{key}_2")
    sets = saved_sets(sized_rows(member_rows(df, key, member), min_set))
    u, jaccard = jaccard_of()
    return set_pairs(sets, sets, once=True, percent=percent).select(
        F.least("k1", "k2").alias(n1), F.greatest("k1", "k2").alias(n2), "i", u, jaccard)


def closest(df: DataFrame, key: str, member: str, k: int, min_set: int = 0) -> DataFrame:
    """``(key, other, jaccard)`` with the ``k`` other keys of highest Jaccard for every key, and some more that may tie with them.

    Only keys sharing a member count, and only those with at least ``min_set`` members."""
    sets = saved_sets(sized_rows(member_rows(df, key, member), min_set), str(k))
    return set_pairs(sets, sets, ranked=True).select(F.col("k1").alias("key"), F.col("k2").alias("other"), jaccard_of()[1])


def both_directions(pairs: DataFrame, n1: str, n2: str, out_key: str, out_other: str) -> DataFrame:
    """Turn an upper-triangle pair table into one row per (key, other) in both directions."""
    rest = [c for c in pairs.columns if c not in (n1, n2)]
    one = pairs.select(F.col(n1).alias(out_key), F.col(n2).alias(out_other), *rest)
    two = pairs.select(F.col(n2).alias(out_key), F.col(n1).alias(out_other), *rest)
    return one.unionByName(two)


def neighbors_from_pairs(pairs: DataFrame, key, n1: str, n2: str, out: str = "other") -> DataFrame:
    """``(other, i, u, jaccard)`` of one key, read from either side of an
    upper-triangle pair table (a single filter, no self-join)."""
    hit = (F.col(n1) == F.lit(key)) | (F.col(n2) == F.lit(key))
    other = F.when(F.col(n1) == F.lit(key), F.col(n2)).otherwise(F.col(n1))
    rest = [c for c in pairs.columns if c not in (n1, n2)]
    return pairs.where(hit).select(other.alias(out), *rest)


def anchored_overlap(rows: DataFrame, anchor_members: DataFrame) -> DataFrame:
    """``(key, i)`` for every key sharing at least one member with the anchor set.

    ``rows`` are distinct ``(key, member)``; ``anchor_members`` distinct ``member``."""
    return (rows.join(anchor_members.select("member").distinct(), "member")
            .groupBy("key").agg(F.count(F.lit(1)).alias("i")))


def pair_overlap(pairs: DataFrame, k1: str, k2: str, left_rows: DataFrame,
                 right_rows: DataFrame | None = None, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Add ``i = |L(k1) ∩ R(k2)|``, ``s1 = |L(k1)|`` and ``s2 = |R(k2)|`` to ``pairs``.

    ``left_rows`` and ``right_rows`` are distinct ``(key, member)`` families (the same
    family when ``right_rows`` is None).  For each pair the smaller set is expanded
    and probed against the larger one on the composite key (key, member), which is
    evenly spread however skewed single keys are.  The expansion, ``sum(min(s1,
    s2))`` rows, sets the partition count.  A key with many pairs or members is
    expanded in a grid of cells of about ``block_size`` of each, so that no task
    grows with it.  Pairs sharing nothing get 0."""
    spark = pairs.sparkSession
    right_rows = left_rows if right_rows is None else right_rows
    ls = set_sizes(left_rows).select(F.col("key").alias(k1), F.col("size").alias("s1"))
    rs = set_sizes(right_rows).select(F.col("key").alias(k2), F.col("size").alias("s2"))
    base = pairs.select(k1, k2).distinct()
    sized = materialize(base.join(ls, k1, "left").join(rs, k2, "left").fillna(0, ["s1", "s2"]))
    volume = sized.agg(F.sum(F.least("s1", "s2"))).first()[0]
    n = partitions_for(spark, volume)

    def expand(side_pairs: DataFrame, key: str, size: str, rows: DataFrame, other: str, probe: DataFrame) -> DataFrame:
        shape = side_pairs.groupBy(key).agg(F.count(F.lit(1)).alias("_pairs"), F.max(size).alias("_members")).where(
            F.greatest("_pairs", "_members") > block_size).select(
            key, *[F.ceil(F.col(c) / F.lit(block_size)).cast("int").alias(c) for c in ("_pairs", "_members")])

        def gridded(side: DataFrame, of: str, own: str, across: str) -> DataFrame:
            side = side.join(shape, key, "left").fillna(1, ["_pairs", "_members"])
            cell = F.pmod(F.xxhash64(of), F.col(own).cast("long")).cast("int")
            return side.withColumn("_own", cell).withColumn("_across", F.explode(F.sequence(F.lit(0), F.col(across) - 1))).drop(
                own, across).withColumnsRenamed({"_own": own, "_across": across}).repartition(n, key, "_pairs", "_members")

        members = rows.join(side_pairs.select(F.col(key).alias("key")), "key", "left_semi").withColumnRenamed("key", key)
        grown = gridded(side_pairs.select(k1, k2), other, "_pairs", "_members").join(
            gridded(members, "member", "_members", "_pairs").hint("merge"), [key, "_pairs", "_members"])
        return grown.join(probe.select(F.col("key").alias(other), "member"), [other, "member"])

    from_left = expand(sized.where(F.col("s1") <= F.col("s2")), k1, "s1", left_rows, k2, right_rows)
    from_right = expand(sized.where(F.col("s1") > F.col("s2")), k2, "s2", right_rows, k1, left_rows)
    hits = (from_left.select(k1, k2).unionByName(from_right.select(k1, k2))
            .groupBy(k1, k2).agg(F.count(F.lit(1)).alias("i")))
    scored = sized.join(hits, [k1, k2], "left").fillna(0, ["i"])
    return pairs.join(scored, [k1, k2])


def jaccard_of(i: str = "i", s1: str = "s1", s2: str = "s2"):
    """``(u, jaccard)`` columns from intersection and set sizes; 0 for two empty sets."""
    u = F.col(s1) + F.col(s2) - F.col(i)
    return u.alias("u"), F.when(u > 0, F.col(i) / u).otherwise(F.lit(0.0)).alias("jaccard")
