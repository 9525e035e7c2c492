"""Shared test helpers: DuckDB execution over a table folder and order-free row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return v + 0.0
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    return v


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.5g}") + 0.0 if abs(v) > 1e-6 else 0.0
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def rows(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=lambda r: repr(_coarse(r)))


def close(a, b) -> bool:
    """Equal, with floats equal within 1e-9 relative or absolute."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def duck(sf_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(sf_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, f)}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same(df, sf_dir: str, sql: str):
    cols, expected = duck(sf_dir, sql)
    got = df.collect()
    assert list(df.columns) == cols
    a, b = rows(got), rows(expected)
    assert len(a) == len(b)
    bad = [(x, y) for x, y in zip(a, b) if not close(x, y)]
    assert not bad, bad[:3]
