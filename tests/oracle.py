"""Comparing a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb
import pandas as pd

TABLES = ("raw_invoice_lines", "lake_invoice_lines", "upload_events", "dashboard_markets")


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(r) for r in df.collect()]


def _norm(value):
    if value is None:
        return ("~null",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("~nan",)
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "__float__") and not isinstance(value, (int, bool)):
        return round(float(value), 6)
    return value


def _key(row):
    return tuple((0, repr(v)) if isinstance(v, tuple) else (1, repr(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_result, duck_result, ordered: bool = False) -> None:
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s = [tuple(_norm(v) for v in r) for r in s_rows]
    d = [tuple(_norm(v) for v in r) for r in d_rows]
    assert len(s) == len(d), f"row counts differ: {len(s)} vs {len(d)}"
    if not ordered:
        s = sorted(s, key=_key)
        d = sorted(d, key=_key)
    for i, (a, b) in enumerate(zip(s, d)):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), f"row {i} differs: {a} vs {b}"
