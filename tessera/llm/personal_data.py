"""Personal data: fixed patterns, and more spans that their contexts give away.

Each text is searched for e-mail and IP addresses, card and phone numbers.  These are the
seeds.  What stands around a seed (the words before it, the word on either side, or a
label such as ``phone:``) makes a lexical pattern, kept apart for tokens with and without
letters.  Other tokens that look like identifiers are candidates, and a table ties patterns to all that
is found in them.  Known misses are there too: ordinary numbers and dates, and matches that failed
their check.  Over a few rounds a pattern is trusted for a kind by its hits among hits and misses,
however many unseen candidates it has, and a candidate by its most trusted pattern.
Candidates of highly trusted patterns become spans of that kind.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import Store

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: A match can only start where a run of digits does, which spares long runs a search from each digit.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What else may be an identifier: an address spelled out, or seven digits or more with usual signs between.
CANDIDATE = re.compile(r"[\w.%+-]+ ?[\[({]at[\])}] ?[\w.-]+|(?<!\w)[(0-9](?:[ ().-]{0,2}[0-9]){6,18}(?!\w)")
#: Numbers that are no identifiers: dates, and up to six digits standing alone.
DATE = re.compile(r"(?<!\w)(?:[0-9]{4}([-./])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-./])[0-9]{1,2}\2[0-9]{4})(?!\w)")
ORDINARY = re.compile(r"(?<!\S)[0-9]{1,6}(?=[.,;:!?)]{0,3}(?:\s|\Z))")
WORD = re.compile(r"\S+")
#: A pattern is trusted from this share of hits on, and from so many different ones.
ROUNDS, TRUST, LEAST = 3, 0.9, 5
#: Characters looked at on either side of a token.
AROUND = 60

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    total = sum(int(x) for x in digits[-1::-2]) + sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end(), "email"
            done = found.end()
        else:
            done = max(done, at + 1)
        at = text.find("@", done)


def base_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Valid spans of all kinds in order, and matches that turned out invalid."""
    good, bad = list(emails(text)) if "@" in text else [], []
    for found in IP.finditer(text):
        fits = all(len(x.lstrip("0")) < 4 and int(x[-4:]) < 256 for x in found[0].split("."))
        (good if fits else bad).append((*found.span(), "ip"))
    for found in CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19:
            (good if luhn(digits) else bad).append((*found.span(), "card"))
    for found in PHONE.finditer(text) if "+" in text else ():
        fits = 9 <= sum("0" <= x <= "9" for x in found[0]) <= 15
        (good if fits else bad).append((*found.span(), "phone"))
    return sorted(good, key=lambda s: (s[0], KINDS.index(s[2]))), bad


def apart(found: Iterator[re.Match], taken: list[Span]) -> Iterator[tuple[int, int]]:
    """Places of the matches, which come in order, that overlap none of the spans taken."""
    taken, at, reach = sorted(taken, key=lambda s: s[:2]), 0, 0
    for match in found:
        start, end = match.span()
        while at < len(taken) and taken[at][0] < end:
            reach, at = max(reach, taken[at][1]), at + 1
        if reach <= start:
            yield start, end


def contexts(text: str, start: int, end: int) -> list[str]:
    """Lexical patterns around a span: what precedes it and what encloses it, and whether the span has letters."""
    form = "a" if re.search(r"[^\W\d_]", text[start:end]) else "9"
    before = WORD.findall(text[max(0, start - AROUND):start].lower())[-2:]
    after = WORD.findall(text[end:end + AROUND].lower())[:1]
    found = [f"2 {' '.join(before)} {form}"] if len(before) == 2 else []
    found += [f"e {before[-1]} {after[0]} {form}"] if before and after else []
    return found + ([f"l {before[-1]} {form}"] if before and before[-1][-1] in ":=#" else [])


def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Base spans of each document, and seeds, candidates and known misses with their patterns.

    The kind of a candidate is null, that of a failed match ``not`` its kind, and that of an ordinary number ``none``.
    """
    token = pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string(), "value": pa.string(), "patterns": pa.list_(pa.string())})
    span = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()}))
    for batch in batches:
        spans, tokens = [], []
        for text in batch.column("text").to_pylist():
            text = text or ""
            good, bad = base_spans(text)
            found = good + [(a, b, f"not {kind}") for a, b, kind in bad]
            for form, kind in ((DATE, "none"), (CANDIDATE, None), (ORDINARY, "none")):
                found += [(a, b, kind) for a, b in apart(form.finditer(text), found)]
            spans.append([{"start": a, "end": b, "kind": k} for a, b, k in good])
            tokens.append([{"start": a, "end": b, "kind": k, "value": text[a:b], "patterns": contexts(text, a, b)} for a, b, k in found])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, span), pa.array(tokens, pa.list_(token))],
                                         names=["doc_id", "spans", "tokens"])


def trusted_patterns(known: DataFrame) -> DataFrame:
    """(pattern, kind, share) of patterns whose ``known`` members (pattern, kind, trust) are nearly all of one kind."""
    def judged(kind: str):
        harmless = [f"not {other}" for other in KINDS if other != kind]
        hits = F.sum(F.when(F.col("kind") == kind, F.col("trust")).otherwise(0.0))
        all_known = F.sum(F.when(F.col("kind").isin(harmless), 0.0).otherwise(F.col("trust")))
        return F.struct(F.when(hits >= LEAST, hits / all_known).otherwise(0.0).alias("share"), F.lit(kind).alias("kind"))
    return known.groupBy("pattern").agg(F.greatest(*[judged(kind) for kind in KINDS]).alias("best")).select(
        "pattern", "best.kind", "best.share").where(F.col("share") >= TRUST)


def discovered(tokens: DataFrame, store: Store) -> DataFrame:
    """(doc_id, start, end, kind) of candidates that trusted patterns give away."""
    ties = store.save("ties", tokens.select("value", "kind", F.explode("patterns").alias("pattern")).distinct())
    unseen = ties.where("kind is null").select("value", "pattern")
    certain = ties.where("kind is not null").select("pattern", "kind", F.lit(1.0).alias("trust"))
    patterns = store.save("patterns0", trusted_patterns(certain))
    for turn in range(1, ROUNDS):
        grown = unseen.join(patterns, "pattern").groupBy("value").agg(
            F.max_by("kind", F.struct("share", "kind")).alias("kind"), F.max("share").alias("trust"))
        patterns = store.save(f"patterns{turn}", trusted_patterns(
            certain.unionByName(unseen.join(grown, "value").select("pattern", "kind", "trust"))))
    return tokens.where("kind is null").drop("kind").withColumn("pattern", F.explode("patterns")).join(patterns, "pattern").groupBy(
        "doc_id", "start", "end").agg(F.max_by("kind", F.struct("share", "kind")).alias("kind"))


def listed(spans) -> object:
    """``kind:start:end`` of all spans by start, then kind, joined by commas."""
    rank = F.array(*[F.lit(k) for k in KINDS])
    keyed = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(keyed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, store: Store) -> DataFrame:
    """(doc_id, spans, found) for every row: arrays of (start, end, kind) by pattern, and by context.

    Places count characters from 0, the end exclusive.  Spans found by context overlap no
    match of the fixed patterns, not even one that failed its check.  Null and empty texts
    hold nothing.  Rows sharing a ``doc_id`` share what is found by context.
    """
    seen = store.save("seen", docs.select("doc_id", "text").mapInArrow(
        searched, "doc_id long, spans array<struct<start:long,end:long,kind:string>>, "
        "tokens array<struct<start:long,end:long,kind:string,value:string,patterns:array<string>>>"))
    tokens = seen.select("doc_id", F.inline("tokens"))
    more = discovered(tokens, store).groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("start", "end", "kind")).alias("found"))
    return seen.join(more, seen.doc_id == more.of, "left").select(
        "doc_id", "spans", F.coalesce("found", F.expr("filter(spans, x -> false)")).alias("found"))


def describe_personal_data(docs: DataFrame, store: Store) -> DataFrame:
    """Per document, the number of spans of each kind found by pattern, their digest, and the list of all spans."""
    found = find_personal_data(docs, store)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2(listed(F.col("spans")), 256).alias("base_sha256"),
                        listed(F.concat("spans", "found")).alias("spans"))
