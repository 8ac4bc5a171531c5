"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, bytearray):
        v = bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, sql: str, folder: str, tol: float = 1e-9) -> int:
    """The Spark DataFrame and the SQL give the same multiset of rows (columns by name)."""
    cols, expected = duck(sql, folder)
    got = df.select(*cols).collect()
    got_rows = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    exp_rows = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got_rows) == len(exp_rows), f"{len(got_rows)} rows, SQL gives {len(exp_rows)}"
    for g, e in zip(got_rows, exp_rows):
        assert _close(g, e, tol), f"row differs:\n spark {str(g)[:400]}\n sql   {str(e)[:400]}"
    return len(got_rows)
