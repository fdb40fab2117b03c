"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str, sql: str, tables=("loan_history", "feature_rows", "request_log",
                                          "loan_csv_lines")) -> pd.DataFrame:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        return v.date()
    if hasattr(v, "item"):
        v = v.item()
        if isinstance(v, float):
            return round(v, 6)
    return v


def rows_of(df: pd.DataFrame, cols) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in df[list(cols)].itertuples(index=False)]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in t))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, cols=None, tol=1e-6):
    cols = list(cols or expected.columns)
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    bad = 0
    first = None
    for x, y in zip(a, e):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    ok = u is None and v is None
                else:
                    ok = abs(u - v) <= tol * max(1.0, abs(u), abs(v))
            else:
                ok = u == v
            if not ok:
                bad += 1
                first = first or (x, y)
                break
    assert bad == 0, f"{bad} rows differ, first: {first}"
