"""Numeric helpers: ranking keys, rounding, deterministic hashing, time spans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sig9(c: Column | str) -> Column:
    """The value rounded to nine significant digits.

    Rankings order on this key so that scores that differ only by floating-point
    noise tie, and the tie-breakers that follow decide."""
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string("%.8e", c).try_cast("double"))


def round_half_away(c: Column | str) -> Column:
    """Round to the nearest integer, halves away from zero (Spark's ``round``)."""
    return F.round(_col(c), 0)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end`` on zoneless timestamps."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros.cast("double") / F.lit(3_600_000_000.0)


def md5_fraction_key(key: Column | str, seed: int) -> Column:
    """Integer value of the first eight hex digits of md5('<seed>:<key>').

    A deterministic, partitioning-independent pseudo-random number in [0, 2^32),
    used for train/eval splits and fold assignment."""
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
