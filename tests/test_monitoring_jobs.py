"""Monitoring jobs without a statement: fitted weights and feature drift."""

from __future__ import annotations

from time import process_time

import numpy as np
import pandas as pd
import pytest

from tickwise.plans import monitoring_jobs as mo


def test_weights_are_the_best_without_a_negative_one():
    rng = np.random.default_rng(6)
    for _ in range(60):
        x = rng.normal(size=(50, 6)) @ rng.normal(size=(6, 6))
        x[:, 2] = 0
        y = x @ rng.normal(size=6) + rng.normal(size=50)
        w = mo.nonnegative_weights(x.T @ x, x.T @ y)
        slope = x.T @ (y - x @ w)
        # no weight can be raised, or lowered where it is above 0, with a gain
        assert (w >= 0).all() and w[2] == 0 and (slope < 1e-6).all() and np.allclose(slope[w > 0], 0, atol=1e-6)


def test_fitted_weights_are_written_as_blend_weights(spark, sf001, scratch_dir):
    found = mo.fit_blend_weights(spark, sf001, f"{scratch_dir}/weights").collect()
    written = {r.model: (r.family, r.weight) for r in spark.read.parquet(f"{scratch_dir}/weights").collect()}
    assert written == {r.model: (r.family, r.fitted) for r in found} and any(r.fitted > 0 for r in found)


def test_scores_of_a_security_with_late_bars_take_little_time():
    # made-up bars: one a day, every tenth of them delivered three days late
    days = pd.date_range("2022-01-03", periods=200)
    late = np.where(np.arange(200) % 10 == 9, 3, 0)
    received = days + pd.to_timedelta(12 + 24 * late, unit="h")
    closes = 100.0 + np.arange(200) % 7
    rows = pd.DataFrame({"code": 1, "date": days, "close": closes, "adjustment_factor": 1.0, "received": received})
    times = []
    for _ in range(3):
        start = process_time()
        found = mo.revised_scores(rows)
        times.append(process_time() - start)
    assert min(times) < 0.25
    score = lambda known: known[-1] / known[-25:].mean() - 1
    assert found["final"].to_numpy() == pytest.approx([score(closes[: i + 1]) for i in range(200)])
    known = [closes[: i + 1][np.arange(i + 1) + late[: i + 1] <= i] for i in range(200)]
    assert found["evening"].to_numpy() == pytest.approx([np.nan if late[i] else score(known[i]) for i in range(200)], nan_ok=True)
