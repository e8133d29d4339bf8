"""Comparison helpers: Spark results against DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "stock_prices", "secondary_prices", "supplemental_prices", "daily_feed",
    "feed_truth", "predictions", "tuned_params", "blend_weights",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).execute(sql).df()


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return v


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys, rel=1e-6, abs_=1e-9):
    """Same columns, same keys, values equal up to a tolerance (null equals null)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    keys = list(keys)
    a = actual.sort_values(keys).reset_index(drop=True) if keys else actual.sort_values(list(actual.columns)).reset_index(drop=True)
    e = expected.sort_values(keys).reset_index(drop=True) if keys else expected.sort_values(list(expected.columns)).reset_index(drop=True)
    bad = []
    for col in a.columns:
        # an integer column with nulls comes back as float NaN from one side
        integral = any(str(f[col].dtype).lower().startswith(("int", "uint")) for f in (a, e))
        for i, (x, y) in enumerate(zip(a[col].tolist(), e[col].tolist())):
            x, y = _norm(x), _norm(y)
            if integral:
                x, y = (None if v == "nan" else v for v in (x, y))
            if x is None or (isinstance(x, float) and pd.isna(x)):
                x = None
            if y is None or (isinstance(y, float) and pd.isna(y)):
                y = None
            if x is None or y is None:
                if not (x is None and y is None):
                    bad.append((col, i, x, y))
                continue
            if isinstance(x, float) or isinstance(y, float):
                if x == "nan" or y == "nan":
                    if x != y:
                        bad.append((col, i, x, y))
                    continue
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_):
                    bad.append((col, i, x, y))
            elif isinstance(x, (dt.date, dt.datetime)) and isinstance(y, (dt.date, dt.datetime)):
                if type(x) is not type(y):
                    if str(x)[:10] != str(y)[:10]:
                        bad.append((col, i, x, y))
                elif x != y:
                    bad.append((col, i, x, y))
            elif x != y:
                bad.append((col, i, x, y))
        if len(bad) > 20:
            break
    assert not bad, bad[:20]
