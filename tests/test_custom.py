"""Caller-supplied functions per security against pandas computed on the collected panel."""

from __future__ import annotations

import numpy as np

from helpers import assert_frames_match
from tickwise.operators import series as sr
from tickwise.plans import custom_jobs as cj


def test_rolling_custom_aggregate_matches_pandas(spark, sf0001):
    got = cj.rolling_custom_aggregate(spark, sf0001).toPandas()
    bars = spark.read.parquet(f"{sf0001}/stock_prices.parquet").select("code", "date", "close").distinct().toPandas()
    bars["close"] = bars["close"].fillna(0.0)
    bars = bars.sort_values(["code", "date"])
    bars["mad"] = bars.groupby("code")["close"].transform(
        lambda s: s.rolling(14).apply(lambda v: np.mean(np.abs(v - v.mean())), raw=True)
    )
    assert_frames_match(got, bars[["code", "date", "mad"]].reset_index(drop=True), ["code", "date"])


def test_per_series_function_is_one_row_per_bar(spark, odd):
    out = cj.per_series_function(spark, odd).toPandas()
    assert len(out) == len(out.drop_duplicates(["code", "date"]))
    assert (out["drawdown"].dropna() <= 1e-12).all()
    for _, g in out.sort_values("date").groupby("code"):
        assert (np.diff(g["peak"].to_numpy()) >= 0).all()


def test_drawdown_kernel():
    import pandas as pd

    pdf = pd.DataFrame({"code": 1, "date": range(5), "close": [10.0, 12.0, 9.0, 12.0, 6.0]})
    out = sr.drawdown(pdf)
    assert out["bars_since_peak"].tolist() == [0, 0, 1, 0, 1]
    np.testing.assert_allclose(out["drawdown"], [0, 0, -0.25, 0, -0.5])
