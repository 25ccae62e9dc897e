"""Mixing sources of text to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of ``block_words`` words.  Slot *k* takes the *k*-th
van der Corput point and maps it through the cumulative targets to a source, so
every stretch of the schedule holds the sources in their target shares.  Each
source's documents, in hashed order, form a stream that is cut into blocks of the
same length; the *r*-th slot of a source reads its *r*-th block.  A source whose
target exceeds its size starts again from the top of its stream.

Streams and slot ranks are summed in two levels (within a part, then over the
parts of a source), so a source holding most rows is spread over many tasks.
All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.store import Store

#: Weights of the sources by name, repeated as often as needed.
WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
BLOCK_WORDS = 8192
#: Parts that the documents of a source are dealt into.
PARTS = 1024
#: Slots of a source ranked together, and cells of the table that maps points to sources.
SLOT_PART, CELLS = 1 << 16, 4096
BITS = 40


def word_count(text: Column) -> Column:
    """Runs of anything but blanks, tabs and line ends; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def running_start(df: DataFrame, key: str, part: str, order: list[str], value: str) -> DataFrame:
    """Add ``start``: the sum of ``value`` over all earlier rows of the key, parts in order first."""
    totals = df.groupBy(key, part).agg(F.sum(value).alias("part_sum"))
    before = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(key, part, F.coalesce(F.sum("part_sum").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy(key, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return df.join(totals, [key, part]).withColumn(
        "start", F.col("part_start") + F.coalesce(F.sum(value).over(inside), F.lit(0))).drop("part_start")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """One row per source: its number, size, target words and interval of the unit line.

    Sources in code-point order, null last, take ``weights`` in turn and share the
    words of all sources.  A target stops at ``max_passes`` times the source's size;
    what that leaves is shared by weight among the others, until none is above.
    The windows here run over one row per source, not over documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(w) for w in weights])
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "number", F.row_number().over(by_name) - 1).withColumn(
        "weight", F.element_at(cycle, F.col("number") % len(weights) + 1)).withColumn(
        "most", F.col("source_size") * max_passes)
    # Fill in order of the level at which a source is full; the level that still
    # has room is the highest found among sources that don't reach theirs.
    everyone = Window.partitionBy()
    earlier = Window.orderBy(F.col("most") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    room = F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(earlier), F.lit(0))
    open_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    sources = sources.withColumn("level", room / open_weight).withColumn(
        "full", F.col("most") <= F.col("level") * F.col("weight"))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everyone)
    sources = sources.withColumn("target", F.when(F.col("full"), F.col("most").cast("double")).otherwise(
        level * F.col("weight"))).withColumn("quota", F.least(F.round("target").cast("long"), "most"))
    upto = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    total = F.greatest(F.sum("quota").over(everyone), F.lit(1))
    return sources.withColumn("high", F.sum("quota").over(upto) / total).withColumn(
        "low", (F.sum("quota").over(upto) - F.col("quota")) / total).select(
        "source", "number", "source_size", "target", "quota", "low", "high")


def slot_sources(sources: DataFrame, slots: int) -> DataFrame:
    """(number, rank, slot): the source that each slot reads and the slot's rank within it."""
    point = F.conv(F.rpad(F.reverse(F.bin("slot")), BITS, "0"), 2, 10).cast("double") / float(1 << BITS)
    slots_ = sources.sparkSession.range(slots).withColumnRenamed("id", "slot").withColumn("point", point).withColumn(
        "cell", F.floor(F.col("point") * CELLS)).withColumn("slot_part", F.floor(F.col("slot") / SLOT_PART))
    cells = sources.where("quota > 0").select("number", "low", "high", F.explode(
        F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))).alias("cell"))
    owned = slots_.join(cells, "cell").where("point >= low and point < high").select(
        "number", "slot_part", "slot", F.lit(1).alias("one"))
    return running_start(owned, "number", "slot_part", ["slot"], "one").select("number", F.col("start").alias("rank"), "slot")


def mix_sources(docs: DataFrame, store: Store, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES,
                block_words: int = BLOCK_WORDS) -> DataFrame:
    """The reading order of the mix: one row for each stretch of a document read in one slot.

    Columns: doc_id, source, size, source_size, target, slot, pass (from 0), words.
    A source whose slots run out early, which the spread of the points keeps to a few
    blocks, reads its last blocks after the schedule, so that every source ends at its
    target, rounded.  Documents that the mix leaves out, and those without words,
    have one row with null slot and no words.  Null texts have no words; a null source
    is a source of its own.  Equal inputs give equal mixes.
    """
    sizes = store.save("sizes", docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sources = store.save("sources", source_targets(sizes, weights, max_passes))
    total = sources.agg(F.sum("quota")).first()[0] or 0
    order = F.xxhash64("doc_id", F.lit("mix"))
    placed = running_start(
        sizes.join(sources, sizes.source.eqNullSafe(sources.source)).select(
            "doc_id", sizes.source, "size", "number", "source_size", "target", "quota", order.alias("turn"),
            F.pmod(order, F.lit(PARTS)).alias("part")),
        "number", "part", ["turn", "doc_id", "size"], "size")
    begin = F.col("start") + F.col("pass") * F.col("source_size")
    spans = placed.withColumn("pass", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.least(
        F.lit(max_passes - 1), F.floor((F.col("quota") - F.col("start") - 1) / F.greatest("source_size", F.lit(1)))))))).withColumn(
        "begin", begin).withColumn("end", F.least(begin + F.col("size"), F.col("quota"))).drop("start", "turn", "part", "quota")
    idle = F.col("end") <= F.col("begin")
    block = F.explode(F.when(idle, F.array(F.lit(None).cast("long"))).otherwise(
        F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words))))
    reads = spans.withColumn("rank", block).withColumn("words", F.when(idle, F.lit(0)).otherwise(
        F.least("end", (F.col("rank") + 1) * block_words) - F.greatest("begin", F.col("rank") * block_words)))
    slots = -(-total // block_words)
    return reads.join(slot_sources(sources, slots), ["number", "rank"], "left").select(
        "doc_id", "source", "size", "source_size", "target",
        F.when(F.col("rank").isNotNull(), F.coalesce("slot", F.lit(slots) + F.col("rank"))).alias("slot"),
        "pass", F.col("words").cast("long").alias("words"))


def words_taken(docs: DataFrame, store: Store) -> DataFrame:
    """Per document, its size, its source's size and target, the words that the mix reads of it, and its place:
    the first slot that reads it, null if none does.

    Rows sharing a ``doc_id``, source and size are one row, with the words of all.
    """
    return mix_sources(docs, store).groupBy("doc_id", "source", "size", "source_size", "target").agg(
        F.sum("words").alias("taken"), F.min("slot").alias("slot")).select("doc_id", "size", "source_size", "target", "taken", "slot")


def placed_in_mix(docs: DataFrame, store: Store) -> DataFrame:
    """``docs`` with ``slot``, the place in the mix at which a document is first read, and ``taken``, the words read of it.

    All rows and columns of ``docs`` stay, but for columns of these two names.  Read in the order of ``slot``, the
    texts follow the mix; documents that it leaves out have no slot.  Rows sharing a ``doc_id`` share a place and
    the words of all, and rows without one have neither.
    """
    docs = docs.drop("slot", "taken")
    places = words_taken(docs, store).groupBy("doc_id").agg(F.min("slot").alias("slot"), F.sum("taken").alias("taken"))
    return docs.join(places, "doc_id", "left").select(*docs.columns, "slot", "taken")
