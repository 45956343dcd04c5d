"""Compare a Spark result with an independent DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("store_sales", "web_clickstreams", "kv_lines", "product_dim", "store_dim", "shoppers")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            if getattr(v, "tzinfo", None) is not None:
                import datetime as _dt

                v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        except (TypeError, ValueError):
            pass
        return v.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in seq)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def assert_same(df, con, sql: str, float_tol: float = 1e-6) -> int:
    """Assert equal column names and equal multisets of rows; returns the row count."""
    cols, expected = rows_of_duck(con, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = rows_of_spark(df)
    if Counter(got) != Counter(expected):
        # tolerate float noise: compare sorted rows field by field
        def key(r):
            return tuple("" if x is None else str(x) for x in r)

        g, e = sorted(got, key=key), sorted(expected, key=key)
        assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
        for a, b in zip(g, e):
            for x, y in zip(a, b):
                if isinstance(x, float) and isinstance(y, float):
                    assert abs(x - y) <= float_tol * max(1.0, abs(y)), (a, b)
                else:
                    assert x == y, (a, b)
    return len(got)
