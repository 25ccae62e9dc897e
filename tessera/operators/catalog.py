"""Catalog rollups: tag usage, rating statistics, top-rated lists and searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import sig9
from tessera.operators.ranking import top_k


def tag_usage(tags: DataFrame, tag: str = "tag", ordered: bool = False) -> DataFrame:
    """``(tag, uses)``: rows per raw tag string, compared exactly; null tags ignored.
    With ``ordered``, sorted case-insensitively (then exactly) by a range-partitioned sort."""
    usage = (tags.where(F.col(tag).isNotNull())
             .groupBy(tag).agg(F.count(F.lit(1)).alias("uses")))
    return usage.orderBy(F.lower(F.col(tag)), F.col(tag)) if ordered else usage


def tag_movie_sets(tags: DataFrame, tag: str = "tag", item: str = "movie_id",
                   out: str = "movie_ids") -> DataFrame:
    """``(tag, movie_ids)``: the sorted distinct items carrying each raw tag.
    The set is built by a partial aggregate, so each task ships one set per tag."""
    return (tags.where(F.col(tag).isNotNull())
            .groupBy(tag).agg(F.sort_array(F.collect_set(item)).alias(out)))


def tag_profile(tags: DataFrame, tag: str = "tag", item: str = "movie_id",
                ts: str = "tagged_at") -> DataFrame:
    """Uses, item set and latest time of each raw tag, in one aggregation pass."""
    return (tags.where(F.col(tag).isNotNull())
            .groupBy(tag).agg(F.count(F.lit(1)).alias("uses"),
                              F.sort_array(F.collect_set(item)).alias("movie_ids"),
                              F.max(ts).alias("last_tagged_at")))


def rating_stats(ratings: DataFrame, item: str = "movie_id", rating: str = "rating") -> DataFrame:
    """``(item, num, avg, min_rating, max_rating)`` over non-null ratings; every
    rated item appears, with ``num = 0`` when all its ratings are null."""
    return ratings.groupBy(item).agg(
        F.count(rating).alias("num"), F.avg(rating).alias("avg"),
        F.min(rating).alias("min_rating"), F.max(rating).alias("max_rating"))


def top_rated(ratings: DataFrame, catalog: DataFrame, *, min_num: int, n: int | None,
              item: str = "movie_id", title: str = "title") -> DataFrame:
    """The ``n`` best catalogued items by mean rating among those with strictly more
    than ``min_num`` ratings: ``(item, title, num, avg, rank)``."""
    stats = (ratings.groupBy(item).agg(F.count("rating").alias("num"), F.avg("rating").alias("avg"))
             .where(F.col("num") > min_num))
    joined = stats.join(catalog.select(item, title), item)
    ranked = top_k(joined, [sig9("avg").desc(), F.col(item).asc()], n)
    return ranked.select(item, title, "num", "avg", F.col("rank").cast("int").alias("rank"))


def titles_containing(catalog: DataFrame, word: str, title: str = "title") -> DataFrame:
    """Catalog rows whose title contains ``word`` as a case-sensitive substring."""
    return catalog.where(F.col(title).contains(word))


def items_with_tag_containing(tags: DataFrame, spellings: list[str], tag: str = "tag",
                              item: str = "movie_id", exact: bool = False) -> DataFrame:
    """Distinct items with a raw tag containing any of ``spellings`` (case-sensitive),
    or equal to one of them with ``exact``."""
    if exact:
        return tags.where(F.col(tag).isin(list(spellings))).select(item).distinct()
    cond = F.lit(False)
    for s in spellings:
        cond = cond | F.col(tag).contains(s)
    return tags.where(cond).select(item).distinct()
