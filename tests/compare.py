"""Comparing a Spark result with a DuckDB result as unordered bags of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= max(1e-9 * max(1.0, abs(a), abs(b)), tol)
    return a == b


def _key(row):
    return tuple("" if v is None else (f"{v:.5f}" if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(spark_df: pd.DataFrame, duck_df: pd.DataFrame, tol: float = 0.0) -> None:
    assert list(spark_df.columns) == list(duck_df.columns), (list(spark_df.columns), list(duck_df.columns))
    assert len(spark_df) == len(duck_df), (len(spark_df), len(duck_df))
    a = sorted((tuple(_norm(v) for v in r) for r in spark_df.itertuples(index=False)), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_df.itertuples(index=False)), key=_key)
    for ra, rb in zip(a, b):
        for va, vb, col in zip(ra, rb, spark_df.columns):
            assert _close(va, vb, tol), (col, ra, rb)
