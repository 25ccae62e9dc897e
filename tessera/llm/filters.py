"""Filters of bounded size that tell tasks which 64-bit codes are worth passing on.

A code that is in the filter is always found; some others are found too, so what passes
must still meet an exact join or count.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Sizes of a filter, as powers of two: at most 64 MB.
LEAST_BITS, MOST_BITS = 16, 29


def bits_for(codes: int) -> int:
    """Size of a filter with at least 16 places for each code, within the limits."""
    return min(MOST_BITS, max(LEAST_BITS, (16 * codes).bit_length()))


def packed(codes: DataFrame, bits: int) -> np.ndarray:
    """The filter for a column of codes, eight places a byte.  Its size bounds what reaches the driver."""
    cells = codes.withColumn("place", F.col("code").bitwiseAND(2**bits - 1)).groupBy(F.shiftright("place", 6).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("set")).toArrow()
    table = np.zeros(2**bits // 64, np.int64)
    table[cells.column("cell").to_numpy()] = cells.column("set").to_numpy()
    return table.view(np.uint8)


def holds(table: np.ndarray, code: np.ndarray) -> np.ndarray:
    at = code & np.uint64(8 * len(table) - 1)
    return (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
