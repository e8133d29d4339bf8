"""Day tables as join sides: broadcast within the counted bound, a plain join beyond it."""

from __future__ import annotations

import datetime as dt

from tickwise.operators import splits as sp


def test_assigned_folds_hold_the_days_of_their_spans(spark):
    # three invented securities over ten weekdays, one of them missing a day
    dates = [dt.date(2020, 1, 6) + dt.timedelta(days=d) for d in range(14) if (d % 7) < 5]
    rows = [(c, d) for c in (1301, 1332, 1333) for d in dates if not (c == 1333 and d == dates[4])]
    panel = spark.createDataFrame(rows, "code int, date date")
    cal, days = sp.calendar_and_days(panel)
    spans = sp.walk_forward_spans(days, train=4, test=3, gap=1, min_train=2, holdout_pct=70)
    found = {(r.fold, r.role, r.date, r.code) for r in sp.assign_day_folds(panel, cal, spans).collect()}
    expected = {(s.fold, s.role, d, c) for s in spans for i, d in enumerate(dates) if s.lo <= i < s.hi for c, x in rows if x == d}
    assert found == expected and found
