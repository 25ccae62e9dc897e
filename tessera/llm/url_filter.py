"""Allowing and blocking pages by URL rules, and by a classifier where no rule applies.

Rules name a host and the start of a path.  A URL is looked up under every parent
domain of its host, so the rule table can have any size.  Other URLs are judged by a
logistic regression on hashed character n-grams of host and path, trained from a small
table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (host, path, verdict)
RULES = (
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
)
#: Words that hosts to block are named after, and words of ordinary hosts, to label URLs by.
BLOCKED = ("adult", "ads", "bets", "betting", "casino", "cheap", "clicks", "free-bets", "gambling", "jackpot", "loans", "nude",
           "pills", "pharmacy", "poker", "porn", "slots", "spam", "farm", "track", "tracker", "viagra", "win", "xxx")
ALLOWED = ("archive", "art", "biology", "books", "city", "cooking", "docs", "garden", "history", "journal", "library", "maths",
           "museum", "music", "news", "nature", "physics", "school", "science", "theatre", "travel", "university", "weather", "wiki")
N_GRAMS, BUCKETS = (3, 4, 5), 1 << 16


def labelled_urls(spark: SparkSession) -> DataFrame:
    """A small table of (url, blocked), made up from the two word lists."""
    rows = []
    for words, label in ((BLOCKED, 1.0), (ALLOWED, 0.0)):
        for i, word in enumerate(words):
            rows.append((f"https://{word}.example.org/es/{i * 23}", label))
            for step, front, end in ((1, "www.", "com/en/"), (5, "blog.", "net/fr/"), (7, "", "org/de/"), (11, "m.", "com/es/")):
                rows.append((f"https://{front}{word}-{words[(i + step) % len(words)]}.example.{end}{i * 37}", label))
    syllables = ("th", "er", "on", "an", "ti", "re", "he", "in")
    ends = ("com/en/37", "net/fr/11.html", "org/es/23", "com/de/5", "org/en/81")
    rows += [(f"https://{front}{a}{b}{c}.example.{ends[(i + j) % len(ends)]}", 0.0) for i, a in enumerate(syllables)
             for j, b in enumerate(syllables) for front, c in (("www.", ""), ("", "ing"), ("blog.", "ed"))]
    return spark.createDataFrame(rows, "url string, blocked double")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty for null and for URLs without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1), F.lit(""))


def n_grams(text: Column) -> Column:
    """All runs of 3, 4 and 5 characters, or the whole of a shorter text, each length in one pass over the text."""
    return F.concat(*[F.regexp_extract_all(text, F.lit(rf"(?s)(?=(.{{{n}}}|^.{{0,{n - 1}}}\z))"), F.lit(1)) for n in N_GRAMS])


def with_features(pages: DataFrame) -> DataFrame:
    host, path = host_and_path(F.col("url"))
    named = pages.withColumn("host", host).withColumn("path", path)
    # the sign before each keeps n-grams that begin a host or a path apart from the others
    named = named.withColumn("grams", n_grams(F.concat(F.lit("|"), "host", F.lit("|"), "path")))
    return HashingTF(inputCol="grams", outputCol="v", numFeatures=BUCKETS, binary=True).transform(named).drop("grams")


def judge_urls(pages: DataFrame, rules: DataFrame, labelled: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    A rule (host, path, verdict) fits its host and all subdomains if the URL's path starts
    with the rule's; the longest wins, and of equally long ones the first by name.  Without
    a rule the verdict is the classifier's.  A null URL or one without ``://`` has an empty host
    and path, which no rule fits.  Rules with a null host, path or verdict are passed over.
    """
    model = LogisticRegression(featuresCol="v", labelCol="blocked", regParam=1e-4, maxIter=100).fit(with_features(labelled))
    judged = model.transform(with_features(pages.select("page_id", "url"))).select(
        "page_id", "host", "path", F.expr("prediction > 0.5").alias("bad"))
    rules = rules.where("host is not null and path is not null and verdict is not null")
    # no rule fits a parent of more labels than the longest rule has
    longest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    parents = F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.lit(longest)), lambda i: F.call_function("substring_index", F.col("host"), F.lit("."), -i)))
    places = judged.where("host != ''").select("host", "path").distinct().withColumn("parent", F.explode(parents))
    rules = rules.select(
        F.col("host").alias("parent"), F.col("path").alias("start"), F.col("verdict").alias("ruled"), F.concat("host", "path").alias("rule"))
    best = places.join(rules, "parent").where(F.startswith("path", "start")).groupBy("host", "path").agg(
        F.min_by(F.struct("rule", "ruled"), F.struct(-F.length("rule"), F.col("rule"))).alias("best"))
    return judged.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.ruled", F.when(F.col("bad"), "block").otherwise("allow")).alias("verdict"))
