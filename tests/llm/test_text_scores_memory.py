"""Memory that one task needs to score the texts it holds at a time."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tessera.llm import code_length


def test_the_texts_scored_at_a_time_take_a_bounded_part_of_a_worker():
    # made-up texts of numbers
    part = " ".join(map(str, np.random.default_rng(3).integers(0, 300, 20_000)))
    text = pa.array([part] * (code_length.STRETCH // len(part)))
    codes, often = code_length.distinct(code_length.byte_codes(text), np.ones(len(text), bool))
    tracemalloc.start()
    total, n = code_length.summed(code_length.byte_codes(text), np.ones(len(codes)))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (total == n).all() and n.sum() == often.sum() == len(text) * (len(part) + 1)
    assert most < 100e6, most
