"""Words and word shingles of Arrow text columns as 64-bit hashes, computed with NumPy.

A word is a maximal run of bytes other than blank, tab, line feed, vertical tab,
form feed and carriage return; A-Z are lower-cased first.  Each word gets a
polynomial hash from one running sum over the bytes, so the cost per byte does
not depend on word length.  Text is taken in pieces of about a megabyte, always
whole documents, which bounds memory however many rows a batch holds.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Piece of text hashed at once, in bytes.
PIECE = 1 << 20
SHINGLE = 5
ODD = 0x9E3779B97F4A7C15


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows end to end, and where each row starts; null counts as empty."""
    if isinstance(text, pa.ChunkedArray):
        text = text.combine_chunks()
    text = pa.concat_arrays([text.cast(pa.large_string()).fill_null("")])
    _, offsets, data = text.buffers()
    at = np.frombuffer(offsets, np.int64)[text.offset:text.offset + len(text) + 1]
    return np.frombuffer(data or b"", np.uint8), at


def byte_pieces(text: pa.Array, size: int = PIECE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, row starts within them), whole rows each time."""
    data, at = text_bytes(text)
    lo = 0
    while lo < len(at) - 1:
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + size, "right")) - 1)
        yield lo, hi, data[at[lo]:at[hi]], at[lo:hi + 1] - at[lo]
        lo = hi


def word_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words in each row."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(at) - 1, np.int64)
    word = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1] | edge[1:-1]
    last[:-1] &= ~word[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.diff(np.searchsorted(starts, at))


def hashed_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word given by its byte span."""
    rng = np.random.default_rng(11)
    letters = rng.integers(1, 2**63, 256, dtype=np.uint64)
    letters[65:91] = letters[97:123]
    base = ODD
    up, down = powers(base, len(data) + 1), powers(pow(base, -1, 2**64), len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters[data] * up[:-1], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


def word_pieces(text: pa.Array, size: int = PIECE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, hash of every word, number of words of each row)."""
    for lo, hi, data, at in byte_pieces(text, size):
        starts, ends, counts = word_spans(data, at)
        yield lo, hi, hashed_words(data, starts, ends), counts


def shingles(words: np.ndarray, counts: np.ndarray, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words inside a row, and their number in each row.

    A row with fewer words gives its whole sequence as one shingle; a row without words gives none.
    """
    factor = powers(0xD6E8FEB86659FD93, width + 1)[1:]
    ends = np.cumsum(counts)
    if len(words) >= width:
        runs = sum(words[k:len(words) - width + 1 + k] * factor[k] for k in range(width))
        whole = np.ones(len(runs), bool)
        for k in range(1, width):
            cut = ends - k
            whole[cut[(cut >= 0) & (cut < len(runs))]] = False
        runs = runs[whole]
    else:
        runs = np.zeros(0, np.uint64)
    n = np.maximum(counts - width + 1, 0)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        value = counts[short].astype(np.uint64) * np.uint64(ODD)
        for k in range(width - 1):
            has = counts[short] > k
            value[has] += words[(ends - counts)[short[has]] + k] * factor[k]
        runs = np.insert(runs, np.cumsum(n)[short], value)
        n[short] = 1
    return mixed(runs), n
