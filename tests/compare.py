"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "letter_feed",
    "flag_feed",
    "coded_feed",
    "inline_feed",
    "local_feed",
    "practices",
    "list_sizes",
    "test_codes",
    "practice_links",
    "range_bands",
    "range_versions",
    "range_sheets",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return float(f"{float(v):.12g}")
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows, columns) -> Counter:
    return Counter(tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(columns)) for r in rows)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def _match_close(a: Counter, b: Counter) -> tuple[Counter, Counter]:
    """Pair leftover rows that differ only by floating-point noise."""
    left, right = Counter(a), Counter(b)
    if sum(left.values()) * sum(right.values()) > 4_000_000:
        return left, right
    for row in list(left.elements()):
        for other in right:
            if right[other] and _close(row, other):
                left[row] -= 1
                right[other] -= 1
                break
    return +left, +right


def compare_with_sql(df, data_dir: str, sql: str) -> tuple[Counter, Counter]:
    """Rows only in Spark's result and rows only in DuckDB's (as bags).

    Floats equal within a relative 1e-9 count as equal.
    """
    cols, rows = duckdb_rows(data_dir, sql)
    spark_rows = [r.asDict() for r in df.select(*cols).collect()]
    a = as_bag(spark_rows, cols)
    b = as_bag([dict(zip(cols, r)) for r in rows], cols)
    return _match_close(a - b, b - a)
