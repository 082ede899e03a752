"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["txn_feed", "txn_feed_text", "feed_manifest", "risk_rules"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v) or v == 0:
            return v + 0.0
        return float(f"{v:.{digits + 6}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), digits)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff(spark_rows, sql_rows, digits: int = 6) -> tuple[Counter, Counter]:
    a, b = normalise(spark_rows, digits), normalise(sql_rows, digits)
    return a - b, b - a


def _key(row) -> tuple:
    return tuple(("~" if v is None else repr(v)) for v in row if not isinstance(v, float))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return _norm(a, 12) == _norm(b, 12)


def mismatches(spark_rows, sql_rows, rel: float = 1e-9) -> list:
    """Rows that differ after pairing rows by their non-float values."""
    a = sorted(spark_rows, key=_key)
    b = sorted(sql_rows, key=_key)
    if len(a) != len(b):
        return [("row counts", len(a), len(b))]
    return [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y))]
