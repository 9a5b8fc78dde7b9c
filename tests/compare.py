"""Helpers to compare Spark results with DuckDB reference statements."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["order_item", "products", "users", "sales_raw", "segment_score"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return (2, "nan")
        return (2, f"{round(f, 6):.6f}")
    if isinstance(v, dt.datetime):
        return (3, v.isoformat(sep=" "))
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    return (4, str(v))


def normalise(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def _value(v):
    """Sortable form keeping numbers as floats, for tolerant comparison."""
    if isinstance(v, (int, float, decimal.Decimal)) and not isinstance(v, bool):
        f = float(v)
        return (2, -math.inf if math.isnan(f) else f)
    return _norm(v)


def _same(a, b) -> bool:
    if a[0] == 2 and b[0] == 2:
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got, expected) -> None:
    """Same multiset of rows; numbers equal up to floating-point summation noise.

    Doubles summed in a different order can differ in the last bits, which
    is enough to flip a value lying on a rounding boundary, so numbers are
    compared with a relative tolerance of 1e-9 instead of after rounding.
    """
    g = sorted(tuple(_value(v) for v in r) for r in got)
    e = sorted(tuple(_value(v) for v in r) for r in expected)
    assert len(g) == len(e)
    for i, (rg, re_) in enumerate(zip(g, e)):
        assert len(rg) == len(re_) and all(_same(a, b) for a, b in zip(rg, re_)), \
            f"row {i}: {rg} != {re_}"


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list:
    return con.execute(sql).fetchall()
