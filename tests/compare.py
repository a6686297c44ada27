"""Order-insensitive comparison of Spark results with DuckDB expected-result SQL."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import duckdb

TABLES = [
    "time_series_data", "assets", "data_sources", "responses", "frames", "market_events", "run_log", "delete_requests",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and not isinstance(v, tuple):
            return tuple(sorted((k, _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    out = []
    for r in rows:
        out.append(tuple(r[c] for c in df.columns))
    return df.columns, out


def _coarse(v):
    if isinstance(v, float):
        return f"{v:.5e}"
    return v


def _key(row):
    return tuple((x is None, str(_coarse(x))) for x in row)


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(a, b) for a, b in zip(x, y))
    return x == y


def compare(df, folder: str, sql: str) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal as multisets)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    problems = []
    if list(s_cols) != list(d_cols):
        problems.append(f"columns differ: spark={s_cols} sql={d_cols}")
        return problems
    a = sorted((tuple(_norm(x) for x in r) for r in s_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in d_rows), key=_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark={len(a)} sql={len(b)}")
    mismatched = [(x, y) for x, y in zip(a, b) if not _same(x, y)]
    for x, y in mismatched[:3]:
        problems.append(f"spark {x}\n  sql {y}")
    if mismatched:
        problems.append(f"{len(mismatched)} differing rows")
    return problems
