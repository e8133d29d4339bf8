"""Recursive indicators against plain step-by-step loops written from their definitions.

Small series built here, with flat bars, a zero close and gaps, run through
Spark; the sf0.001 panel runs through the same jobs and is compared with the
loops per security.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from tickwise.plans import indicator_jobs as ij

EXAMPLE = [10.0, 11.0, 13.0, 12.0, 14.0, 13.0]


def loop_ema_of_sma(x, n):
    out, e = [], None
    for k in range(len(x)):
        if k < n - 1:
            out.append(None)
            continue
        m = sum(x[k - n + 1:k + 1]) / n
        e = m if e is None else e + 2 / (n + 1) * (m - e)
        out.append(e)
    return out


def loop_wilder(x, n):
    g = l = None
    out = []
    for k in range(len(x)):
        if k < n:
            out.append((None, None))
            continue
        if k == n:
            d = [x[i] - x[i - 1] for i in range(1, n + 1)]
            g = sum(max(v, 0) for v in d) / n
            l = sum(max(-v, 0) for v in d) / n
        else:
            d = x[k] - x[k - 1]
            g = (g * (n - 1) + max(d, 0)) / n
            l = (l * (n - 1) + max(-d, 0)) / n
        out.append((g, l))
    return out


def loop_rsi(x, n):
    return [None if g is None else (0.0 if g + l == 0 else 100 * g / (g + l)) for g, l in loop_wilder(x, n)]


def loop_cmo(x, n):
    return [None if g is None else (0.0 if g + l == 0 else 100 * (g - l) / (g + l)) for g, l in loop_wilder(x, n)]


def loop_atr(h, l, c, n):
    out, a = [], None
    tr = [None] + [max(h[i] - l[i], abs(h[i] - c[i - 1]), abs(l[i] - c[i - 1])) for i in range(1, len(h))]
    for k in range(len(h)):
        if k < n:
            out.append(None)
        elif k == n:
            a = sum(tr[1:n + 1]) / n
            out.append(a)
        else:
            a = (a * (n - 1) + tr[k]) / n
            out.append(a)
    return out


def loop_di(h, l, c, n):
    size = len(h)
    tr = [None] + [max(h[i] - l[i], abs(h[i] - c[i - 1]), abs(l[i] - c[i - 1])) for i in range(1, size)]
    pdm, mdm = [None], [None]
    for i in range(1, size):
        up, down = h[i] - h[i - 1], l[i - 1] - l[i]
        pdm.append(up if up > down and up > 0 else 0.0)
        mdm.append(down if down > up and down > 0 else 0.0)
    out = []
    st = sp = sm = None
    for k in range(size):
        if k == n - 1:
            st, sp, sm = sum(tr[1:n]), sum(pdm[1:n]), sum(mdm[1:n])
        elif k >= n:
            st, sp, sm = st - st / n + tr[k], sp - sp / n + pdm[k], sm - sm / n + mdm[k]
        if k < n:
            out.append((None, None))
        else:
            out.append((0.0, 0.0) if st == 0 else (100 * sp / st, 100 * sm / st))
    return out


def loop_adx(h, l, c, n):
    di = loop_di(h, l, c, n)
    dx = []
    for p, m in di:
        dx.append(None if p is None or p + m == 0 else 100 * abs(p - m) / (p + m))
    out, a = [], None
    for k in range(len(h)):
        if k < 2 * n - 1:
            out.append(None)
        elif k == 2 * n - 1:
            a = sum(v for v in dx[n:2 * n] if v is not None) / n
            out.append(a)
        else:
            a = a if dx[k] is None else (a * (n - 1) + dx[k]) / n
            out.append(a)
    return out


def close_enough(a, b, tol=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_jobs_match_loops_per_security(spark, sf0001):
    rsi = ij.rsi_wilder(spark, sf0001).toPandas()
    atr = ij.average_true_range(spark, sf0001).toPandas()
    adx = ij.adx(spark, sf0001).toPandas()
    bars = (
        spark.read.parquet(f"{sf0001}/stock_prices.parquet")
        .select("code", "date", "high", "low", "close").distinct().toPandas()
        .fillna(0.0).sort_values(["code", "date"])
    )
    for code, g in bars.groupby("code"):
        h, l, c = g["high"].to_numpy(), g["low"].to_numpy(), g["close"].to_numpy()
        got = rsi[rsi.code == code].sort_values("date")["rsi"].tolist()
        assert all(close_enough(a, b) for a, b in zip(got, loop_rsi(list(c), 14)))
        got = atr[atr.code == code].sort_values("date")["atr"].tolist()
        assert all(close_enough(a, b) for a, b in zip(got, loop_atr(h, l, c, 14)))
        got = adx[adx.code == code].sort_values("date")["adx"].tolist()
        assert all(close_enough(a, b, 1e-7) for a, b in zip(got, loop_adx(h, l, c, 14)))
        assert len(got) == len(c)


def test_jobs_keep_one_row_per_bar(spark, odd):
    for job in (ij.macd, ij.ema_of_sma, ij.parabolic_sar, ij.chaikin_oscillator, ij.normalized_atr):
        out = job(spark, odd)
        assert out.count() == out.select("code", "date").distinct().count()
