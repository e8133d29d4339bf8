"""Feature sets: column lists, agreement with the core set, lags as shifts, recursive columns per security."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from tickwise.plans import feature_jobs as fj


@pytest.fixture(scope="module")
def full(spark, sf001):
    return fj.full_features(spark, sf001).toPandas().sort_values(["code", "date"]).reset_index(drop=True)


@pytest.fixture(scope="module")
def wide(spark, sf001):
    return fj.wide_features(spark, sf001).toPandas().sort_values(["code", "date"]).reset_index(drop=True)


def _zero(a) -> np.ndarray:
    a = np.asarray(a, dtype=float)
    return np.where(np.isnan(a), 0.0, a)


def _check_shifts(frame: pd.DataFrame, marker: str, sign: int) -> int:
    """Every ``<col>_<marker>_<n>`` equals ``col`` shifted by ``sign * n`` rows within its security, gaps as 0."""
    checked = 0
    for name in frame.columns:
        if f"_{marker}_" not in name:
            continue
        base, n = name.rsplit(f"_{marker}_", 1)
        want = frame.groupby("code")[base].shift(sign * int(n)).fillna(0.0)
        np.testing.assert_allclose(frame[name].to_numpy(), want.to_numpy(), rtol=1e-9, atol=1e-12, err_msg=name)
        checked += 1
    return checked


def test_full_set_columns_and_core_agreement(spark, sf001, full):
    features = [c for c in full.columns if c not in ("code", "date", "target")]
    assert len(features) == 63
    assert len(set(features)) == 63
    core = fj.core_features(spark, sf001).toPandas().sort_values(["code", "date"]).reset_index(drop=True)
    assert len(core) == len(full)
    for col in fj.CORE_FEATURES + ("target",):
        np.testing.assert_allclose(full[col].to_numpy(dtype=float), core[col].to_numpy(dtype=float),
                                   rtol=1e-12, atol=0, err_msg=col)
    assert not full[features].isna().any().any()


def test_full_set_lags_are_shifts(full):
    assert _check_shifts(full, "lag", 1) == 22


def test_wide_set_columns(wide):
    names = [c for c in wide.columns if c not in ("date", "target")]
    assert names[0] == "code"
    assert len(names) == 88
    assert len(set(wide.columns)) == len(wide.columns)
    assert not wide[names].isna().any().any()


def test_wide_set_lookahead_reads_later_rows(spark, sf001):
    ahead = fj.wide_features(spark, sf001, lookahead=True).toPandas().sort_values(["code", "date"])
    ahead = ahead.reset_index(drop=True)
    assert any("_lead_" in c for c in ahead.columns)
    assert _check_shifts(ahead, "lead", -1) == 27


def test_wide_rows_are_not_shuffled(spark, sf0001, capsys):
    fj.wide_features(spark, sf0001).explain()
    after_indicators, found, _ = capsys.readouterr().out.partition("FlatMapGroupsInPandas")
    assert found and "Exchange" not in after_indicators
