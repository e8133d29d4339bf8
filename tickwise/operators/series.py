"""Caller-supplied computations on each security's series.

:func:`apply_per_series` hands every security's bars, sorted by date, to a
pandas function through ``applyInPandas`` grouped by code; a group is one
security, at most one bar per trading day. :func:`rolling_apply` runs a
caller's aggregate over the full trailing windows of a security in one call.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def apply_per_series(
    df: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
    key: str = "code",
    order: str = "date",
) -> DataFrame:
    """Rows returned by ``fn`` for each ``key``'s rows in ``order``."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return fn(pdf.sort_values(order, kind="stable").reset_index(drop=True))

    return df.groupBy(key).applyInPandas(run, schema)


def rolling_apply(
    df: DataFrame, col: str, fn: Callable[[np.ndarray], np.ndarray], n: int, out: str, key: str = "code", order: str = "date"
) -> DataFrame:
    """Add ``out``: ``fn`` of the current and ``n - 1`` earlier values of each series, null until the window is full.

    ``fn`` gets all full windows of a series at once, one per row, and returns
    a value for each. Windows with a missing value have none.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        values, found = pdf[col].to_numpy(dtype=float), np.full(len(pdf), np.nan)
        if len(pdf) >= n:
            windows = np.lib.stride_tricks.sliding_window_view(values, n)
            full = ~np.isnan(windows).any(axis=1)
            found[n - 1 :][full] = fn(windows[full])
        return pdf.assign(**{out: found})

    fields = [f for f in df.schema.fields if f.name != out]
    return apply_per_series(df.select(*[f.name for f in fields]), run, T.StructType([*fields, T.StructField(out, T.DoubleType())]), key, order)


def drawdown(pdf: pd.DataFrame, col: str = "close") -> pd.DataFrame:
    """Per bar: the running peak of ``col``, the fall below it, and bars since the peak."""
    x = pdf[col].astype(float)
    peak = x.cummax()
    at_peak = (x >= peak).to_numpy()
    since = np.zeros(len(x), dtype=np.int64)
    for i in range(1, len(x)):
        since[i] = 0 if at_peak[i] else since[i - 1] + 1
    with np.errstate(divide="ignore", invalid="ignore"):
        fall = np.where(peak.to_numpy() > 0, x.to_numpy() / peak.to_numpy() - 1.0, np.nan)
    return pd.DataFrame(
        {"code": pdf["code"], "date": pdf["date"], "peak": peak, "drawdown": fall, "bars_since_peak": since}
    )


def mean_absolute_deviation(windows: np.ndarray) -> np.ndarray:
    """Of each row of ``windows``."""
    return np.abs(windows - windows.mean(axis=-1, keepdims=True)).mean(axis=-1)
