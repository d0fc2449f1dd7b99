"""Comparison helpers for query results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["price_bars", "exchange_pages", "symbol_map", "universes", "target_weights",
          "holdings", "policy_params", "reward_log"]


def duck(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (dt.date, pd.Timestamp)):
        ts = pd.Timestamp(v)
        return ts.tz_convert(None) if ts.tzinfo is not None else ts
    if hasattr(v, "item"):
        v = v.item()
    return v


def same_value(a, b, tol: float = 1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, key: list[str], tol: float = 1e-9):
    """Equal row sets (same columns, compared by key), doubles within ``tol``."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    got = got.sort_values(key, kind="mergesort").reset_index(drop=True)
    want = want.sort_values(key, kind="mergesort").reset_index(drop=True)
    for col in got.columns:
        for i, (a, b) in enumerate(zip(got[col], want[col])):
            assert same_value(a, b, tol), (col, i, a, b, got.loc[i, key].to_dict())
