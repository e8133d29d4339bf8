"""Correlations between every pair of securities over the days both have a value.

Securities are dealt into blocks, and each two blocks meet in one task. There
the values form a matrix of securities by days (0 where missing) beside a mask
of what is present. Every sum over common days is then one matrix product. No
task lists the pairs of a day, and only the result is as large as the number of
pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import nan_to_null
from tickwise.operators.calendar import trading_calendar

BLOCK_CODES = 512
FLAT = 1e-12
SCHEMA = "code_a int, code_b int, n long, corr double"


def block_correlations(left: tuple, right: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation of each series of ``left`` with each of ``right``.

    Both sides are ``(values, mask)``. The correlation is NaN below two common
    days or where either side is constant on them.
    """
    (x, in_x), (y, in_y) = left, right
    n = in_x @ in_y.T
    days = np.maximum(n, 1)
    mean_x, mean_y = x @ in_y.T / days, in_x @ y.T / days
    square_x, square_y = (x * x) @ in_y.T / days, in_x @ (y * y).T / days
    spread_x, spread_y = square_x - mean_x**2, square_y - mean_y**2
    known = (n >= 2) & (spread_x > FLAT * square_x) & (spread_y > FLAT * square_y)
    scale = np.sqrt(np.where(known, spread_x * spread_y, 1.0))
    return n, np.where(known, np.clip((x @ y.T / days - mean_x * mean_y) / scale, -1.0, 1.0), np.nan)


def _meeting(key: tuple[int, int], blocks: pd.DataFrame) -> pd.DataFrame:
    """The pairs between two blocks, or within one that meets itself, the lower code first."""
    days = 1 + max(int(d.max()) for d in blocks["days"])
    sides = {}
    for block, rows in blocks.groupby("block"):
        values, mask = np.zeros((len(rows), days)), np.zeros((len(rows), days))
        for i, (at, v) in enumerate(zip(rows["days"], rows["series"])):
            values[i, at], mask[i, at] = v, 1.0
        sides[block] = rows["code"].to_numpy(), (values, mask)
    if not all(block in sides for block in key):
        return pd.DataFrame({"code_a": [], "code_b": [], "n": [], "corr": []})
    (codes_a, left), (codes_b, right) = (sides[block] for block in key)
    n, corr = block_correlations(left, right)
    i, j = np.nonzero(n)
    a, b = codes_a[i], codes_b[j]
    once = (a < b) if key[0] == key[1] else slice(None)
    pairs = {"code_a": np.minimum(a, b)[once], "code_b": np.maximum(a, b)[once], "n": n[i, j][once].astype(np.int64)}
    return pd.DataFrame(pairs | {"corr": pd.Series(corr[i, j][once]).astype(object).where(lambda c: c.notna(), None)})


def pairwise_correlation(panel: DataFrame, value: str = "target", complete: bool = False, block_codes: int = BLOCK_CODES) -> DataFrame:
    """``(code_a, code_b, n, corr)`` for codes a < b with at least one common day.

    ``corr`` is the Pearson correlation over the common days, null below two
    days or when either side is constant there. With ``complete``, only days
    count on which every security of the panel has a value.
    """
    vals = panel.select("code", "date", nan_to_null(value).alias("v")).where(F.col("v").isNotNull())
    codes = vals.select("code").distinct().count()
    if complete:
        full = vals.groupBy("date").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == codes)
        vals = vals.join(F.broadcast(full.select("date")), "date", "left_semi")
    blocks = max(1, -(-codes // block_codes))
    days = trading_calendar(vals, with_rows=False).select("date", "day_idx")
    # values are taken from their own mean, which keeps the sums small
    series = vals.join(days, "date").groupBy("code").agg(F.collect_list("day_idx").alias("days"), F.collect_list("v").alias("v"), F.avg("v").alias("mean"))
    own = F.pmod(F.xxhash64("code"), F.lit(blocks)).cast("int")
    series = series.select("code", own.alias("block"), "days", F.transform("v", lambda v: v - F.col("mean")).alias("series"))
    # two blocks meet in their own task; pairs within a block are found in one of their own
    meets = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: F.struct(F.least(b, "block").alias("a"), F.greatest(b, "block").alias("b")))
    return series.select("*", F.inline(meets)).groupBy("a", "b").applyInPandas(_meeting, SCHEMA)
