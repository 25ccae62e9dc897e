"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("movie_catalog", "ratings", "rating_deliveries", "movie_tags", "follows", "chart_events", "atoms", "documents")
SQL_DIR = Path(__file__).resolve().parent.parent / "tessera" / "plans"


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(x) for x in row) for row in cur.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(norm(x) for x in row) for row in df.collect()]


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.6g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _tolerant_equal(s_rows, d_rows) -> bool:
    """Pair rows by a coarse key (floats to six significant digits) and compare
    floats with a relative tolerance: sums taken in a different order may differ
    in the last bit, and after rounding to nine significant digits that can show
    as one unit in the ninth digit."""
    if len(s_rows) != len(d_rows):
        return False
    key = lambda r: repr(_coarse(r))
    return all(_close(a, b) for a, b in zip(sorted(s_rows, key=key), sorted(d_rows, key=key)))


def assert_same(df, data_dir: str, sql: str, name: str = "") -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    assert s_cols == d_cols, f"{name}: columns {s_cols} != {d_cols}"
    s, d = Counter(s_rows), Counter(d_rows)
    if s != d and not _tolerant_equal(s_rows, d_rows):
        only_s = list((s - d).elements())[:5]
        only_d = list((d - s).elements())[:5]
        raise AssertionError(f"{name}: {len(s_rows)} vs {len(d_rows)} rows; spark only {only_s}; duckdb only {only_d}")
    return len(s_rows)


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
