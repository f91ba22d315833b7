"""Comparison of a Spark result with a reference query run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "stores", "categories", "code_map", "products", "crm_accounts", "web_signups",
    "landing_lines", "shop_orders", "order_lines", "order_changes",
)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x) if not isinstance(x, float) else f"{x:.6e}") for x in row)


def rows_of(df_pd: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df_pd.itertuples(index=False)), key=_sort_key)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    if hasattr(a, "__float__") and hasattr(b, "__float__") and not isinstance(a, (str, bool)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def assert_same(result, con, sql: str, rel: float = 1e-9, ordered: bool = False) -> int:
    """Assert that a Spark DataFrame and a DuckDB query return the same rows."""
    got_pd = result.toPandas()
    exp_pd = con.sql(sql).df()
    assert list(got_pd.columns) == list(exp_pd.columns), (list(got_pd.columns), list(exp_pd.columns))
    got = [tuple(_norm(v) for v in r) for r in got_pd.itertuples(index=False)]
    exp = [tuple(_norm(v) for v in r) for r in exp_pd.itertuples(index=False)]
    if not ordered:
        got, exp = sorted(got, key=_sort_key), sorted(exp, key=_sort_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), f"\n got {g}\n exp {e}"
    return len(got)
