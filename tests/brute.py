"""Plain-Python versions of the computations over small tables, for checking jobs
whose results are not stated in SQL."""

from __future__ import annotations

import re
from collections import defaultdict
from pathlib import Path

import pandas as pd

TAG_SPLIT = re.compile(r"""[ \t\n*+&/%\-$#'()\[\],.!?;:"]+""")


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir) / f"{name}.parquet")


def sig9(x: float) -> float:
    return float(f"{x:.8e}")


def sets(pairs) -> dict:
    out = defaultdict(set)
    for k, m in pairs:
        if k is not None and m is not None and not pd.isna(k) and not pd.isna(m):
            out[int(k)].add(int(m))
    return out


def jac(a: set, b: set) -> float:
    u = len(a | b)
    return len(a & b) / u if u else 0.0


def tokens(tag) -> list[str]:
    if tag is None or (isinstance(tag, float) and pd.isna(tag)):
        return []
    return [t for t in TAG_SPLIT.split(tag.lower()) if t]
