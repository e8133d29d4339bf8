"""Pairwise correlations and capped folds on small panels, against pandas and plain loops."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tickwise.operators import splits as sp
from tickwise.operators.pairwise import pairwise_correlation


@pytest.mark.parametrize("block_codes", [3, 512])
@pytest.mark.parametrize("complete", [False, True])
def test_correlations_equal_those_of_pandas(spark, complete, block_codes):
    rng = np.random.default_rng(4)
    wide = pd.DataFrame(rng.normal(size=(40, 9)), index=pd.date_range("2020-01-01", periods=40), columns=range(1301, 1310))
    wide = wide.mask(rng.random(wide.shape) < 0.03)
    wide[1305] = 2.5
    rows = [(int(code), day.date(), float(v)) for day, row in wide.iterrows() for code, v in row.items()]
    found = pairwise_correlation(spark.createDataFrame(rows, "code int, date date, target double"), complete=complete, block_codes=block_codes).collect()
    used = wide.dropna() if complete else wide
    assert len(found) == len({(r.code_a, r.code_b) for r in found}) == 36
    for r in found:
        both = used[[r.code_a, r.code_b]].dropna()
        assert r.code_a < r.code_b and r.n == len(both)
        assert (r.corr is None) if 1305 in (r.code_a, r.code_b) else r.corr == pytest.approx(both.corr().iloc[0, 1])


def test_capped_folds_train_on_their_latest_rows(spark):
    rng = np.random.default_rng(5)
    days = pd.date_range("2020-01-01", periods=12)
    rows = [(int(code), day.date()) for day in days for code in sorted(rng.choice(range(50), rng.integers(3, 9), replace=False))]
    panel = spark.createDataFrame(rows, "code int, date date")
    cal, n = sp.calendar_and_days(panel)
    spans = sp.group_time_spans(n, 3)
    assigned = sp.assign_day_folds(panel, cal, spans)
    found = sp.keep_last_rows(assigned, cal, spans, "train", 20).collect()
    for span in spans:
        block = [(code, day) for code, day in rows if span.lo <= (day - days[0].date()).days < span.hi]
        expected = block[-20:] if span.role == "train" else block
        assert sorted((r.code, r.date) for r in found if (r.fold, r.role) == (span.fold, span.role)) == sorted(expected)
