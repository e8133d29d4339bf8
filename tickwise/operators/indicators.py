"""Technical indicators that window frames express: native Spark, no Python.

Every function takes a panel with one row per (code, date) and adds columns.
Inputs are used as they are, so zero-fill first where a feature set asks for
it (see :func:`zero_fill_prices`). All windows share one partitioning
(``code``) and ordering (``date``), so a chain of them needs one exchange and
one sort; stacked windows with the same spec are planned on the same
partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import c, safe_div, zero_div, zero_if_missing, one_if_null
from tickwise.functions.windows import earlier, row_index, running, series, trailing


PRICES = ("open", "high", "low", "close")


def zero_fill_prices(df: DataFrame, cols: Sequence[str] = PRICES) -> DataFrame:
    """Prices null or NaN become 0, as the feature sets read them."""
    return df.withColumns({k: zero_if_missing(k) for k in cols if k in df.columns})


def adjust_prices(
    df: DataFrame, cols: Sequence[str] = PRICES, factor: str = "adjustment_factor"
) -> DataFrame:
    """Divide prices by the product of all earlier split factors of the security.

    A null factor counts as 1; the first row's product is 1. Volume is not
    adjusted. ``F.product`` over a growing frame is evaluated incrementally.
    """
    w = series()
    p = F.coalesce(F.product(one_if_null(factor)).over(earlier(w)), F.lit(1.0))
    return df.withColumn("_adj", p).withColumns(
        {k: safe_div(F.col(k), F.col("_adj")) for k in cols if k in df.columns}
    ).drop("_adj")


def _mean(x: Column, n: int) -> Column:
    return F.avg(x).over(trailing(series(), n))


def with_row_index(df: DataFrame, out: str = "_k") -> DataFrame:
    return df.withColumn(out, row_index(series()))


def moving_average(df: DataFrame, n: int = 25, col: str = "close", out: str = "ma") -> DataFrame:
    """Trailing mean over the current and up to ``n - 1`` earlier rows (partial windows)."""
    return df.withColumn(out, _mean(c(col), n))


def sma(df: DataFrame, n: int = 60, col: str = "close", out: str = "sma") -> DataFrame:
    """Trailing mean over exactly ``n`` rows; null until a full window exists."""
    w = series()
    return df.withColumn(
        out, F.when(F.row_number().over(w) >= n, _mean(c(col), n))
    )


def long_mean(df: DataFrame, n: int, col: str, out: str, full: bool) -> DataFrame:
    """Trailing mean of a wide frame from running sums: ``(S_k - S_{k-n}) / width``.

    Two stacked windows on the same spec, each O(1) per row. For means over
    hundreds of rows, where a sliding frame would be summed anew for each row.
    """
    w = series()
    staged = df.withColumns(
        {"_s": F.sum(c(col)).over(running(w)), "_k": row_index(w)}
    )
    width = F.least(F.col("_k") + 1, F.lit(n))
    mean = (F.col("_s") - F.coalesce(F.lag("_s", n).over(w), F.lit(0.0))) / width
    if full:
        mean = F.when(F.col("_k") >= n - 1, mean)
    return staged.withColumn(out, mean).drop("_s", "_k")


def volume_ratio(df: DataFrame, n: int = 15, col: str = "volume", out: str = "volume_ratio") -> DataFrame:
    """Volume over its trailing mean of up to ``n`` rows; null when the mean is 0."""
    return df.withColumn(out, safe_div(c(col), _mean(c(col), n)))


def sma_bands(
    df: DataFrame, n: int = 350, multiples: Sequence[float] = (1, 1.6, 2, 3), col: str = "close",
    names: Sequence[str] = ("band_1", "band_1_6", "band_2", "band_3"),
) -> DataFrame:
    """Multiples of one full-window mean, computed once."""
    staged = long_mean(df, n, col, "_band", full=True)
    return staged.withColumns(
        {name: F.col("_band") * F.lit(float(m)) for name, m in zip(names, multiples)}
    ).drop("_band")


def ma_spreads(df: DataFrame, fast: int = 5, slow: int = 25, col: str = "close") -> DataFrame:
    x = c(col)
    f, s = _mean(x, fast), _mean(x, slow)
    return df.withColumns(
        {"_f": f, "_s": s}
    ).withColumns(
        {
            "fast_minus_slow": F.col("_f") - F.col("_s"),
            "close_minus_fast": x - F.col("_f"),
            "close_minus_slow": x - F.col("_s"),
        }
    ).drop("_f", "_s")


def ma_cross_signal(df: DataFrame, fast: int = 5, slow: int = 25, col: str = "close", out: str = "signal") -> DataFrame:
    """+1 when the fast-slow spread turns from negative to positive, -1 for the reverse, else 0.

    The spread is rounded to 9 decimals so noise around 0 is no cross.
    """
    w = series()
    x = c(col)
    staged = df.withColumn("_sp", F.round(_mean(x, fast) - _mean(x, slow), 9))
    prev = F.lag("_sp", 1).over(w)
    sig = (
        F.when((prev < 0) & (F.col("_sp") > 0), 1)
        .when((prev > 0) & (F.col("_sp") < 0), -1)
        .otherwise(0)
        .cast("int")
    )
    return staged.withColumn(out, sig).drop("_sp")


def ma_deviation(df: DataFrame, n: int = 25, col: str = "close", out: str = "deviation") -> DataFrame:
    """``x / mean - 1``; null when the mean is 0."""
    return df.withColumn(out, safe_div(c(col), _mean(c(col), n)) - 1)


def rolling_zscore(df: DataFrame, n: int = 25, col: str = "close", out: str = "z") -> DataFrame:
    """``(x - mean) / sample deviation`` over up to ``n`` rows; null on the first row and when flat."""
    x = c(col)
    fr = trailing(series(), n)
    return df.withColumn(out, safe_div(x - F.avg(x).over(fr), F.stddev_samp(x).over(fr)))


def rsi_simple(df: DataFrame, n: int = 14, col: str = "close", out: str = "rsi") -> DataFrame:
    """Gains over absolute changes in the last ``n`` changes, 0 to 1; null before row ``n``."""
    w = series()
    x = c(col)
    staged = df.withColumns({"_d": x - F.lag(x, 1).over(w), "_k": row_index(w)})
    fr = trailing(w, n)
    gains = F.sum(F.greatest(F.col("_d"), F.lit(0.0))).over(fr)
    moves = F.sum(F.abs(F.col("_d"))).over(fr)
    return staged.withColumn(out, F.when(F.col("_k") >= n, safe_div(gains, moves))).drop("_d", "_k")


def stochastic(
    df: DataFrame, k: int = 14, n: int = 3, m: int = 3, col: str = "close",
    names: Sequence[str] = ("k_line", "d_fast", "d_slow"),
) -> DataFrame:
    """Stochastic K on close, its ``n``-mean (fast D) and that line's ``m``-mean (slow D).

    A D value needs all of its inputs, so a null K propagates.
    """
    w = series()
    x = c(col)
    fr = trailing(w, k)
    lo, hi = F.min(x).over(fr), F.max(x).over(fr)
    kl, df_, ds = names
    staged = df.withColumn(
        kl, F.when(F.row_number().over(w) >= k, safe_div(x - lo, hi - lo))
    )

    def full(src: str, width: int) -> Column:
        frw = trailing(w, width)
        return F.when(F.count(src).over(frw) == width, F.avg(src).over(frw))

    staged = staged.withColumn(df_, full(kl, n))
    return staged.withColumn(ds, full(df_, m))


def rocp(df: DataFrame, n: int = 10, col: str = "close", out: str = "rocp") -> DataFrame:
    """``(x - x[-n]) / x[-n]``, 0 when ``x[-n]`` is 0; null before row ``n``."""
    x = c(col)
    p = F.lag(x, n).over(series())
    return df.withColumn(out, zero_div(x - p, p))


def momentum(df: DataFrame, n: int = 10, col: str = "close", out: str = "momentum") -> DataFrame:
    x = c(col)
    return df.withColumn(out, x - F.lag(x, n).over(series()))


def _full_mean(x: Column, n: int) -> Column:
    w = series()
    return F.when(F.row_number().over(w) >= n, F.avg(x).over(trailing(w, n)))


def apo(df: DataFrame, fast: int = 12, slow: int = 26, col: str = "close", out: str = "apo") -> DataFrame:
    """Fast minus slow full-window simple mean."""
    x = c(col)
    return df.withColumn(out, _full_mean(x, fast) - _full_mean(x, slow))


def ppo(df: DataFrame, fast: int = 12, slow: int = 26, col: str = "close", out: str = "ppo") -> DataFrame:
    """``100 * (fast - slow) / slow`` of full-window means; 0 when the slow mean is 0."""
    x = c(col)
    staged = df.withColumns({"_f": _full_mean(x, fast), "_s": _full_mean(x, slow)})
    return staged.withColumn(out, zero_div(100 * (F.col("_f") - F.col("_s")), F.col("_s"))).drop("_f", "_s")


def rolling_variance(df: DataFrame, n: int = 14, col: str = "close", out: str = "variance") -> DataFrame:
    """Population variance over exactly ``n`` rows."""
    w = series()
    return df.withColumn(
        out, F.when(F.row_number().over(w) >= n, F.var_pop(c(col)).over(trailing(w, n)))
    )


FLAT = 1e-12


def rolling_correlation(
    df: DataFrame, a: str = "high", b: str = "low", n: int = 14, out: str = "correl"
) -> DataFrame:
    """Pearson correlation over exactly ``n`` rows; 0 when either side is flat.

    A side is flat when its variance is at most ``1e-12`` times its squared mean.
    """
    w = series()
    fr = trailing(w, n)
    xa, xb = c(a), c(b)
    va, vb = F.var_pop(xa).over(fr), F.var_pop(xb).over(fr)
    ma, mb = F.avg(xa).over(fr), F.avg(xb).over(fr)
    cov = F.covar_pop(xa, xb).over(fr)
    staged = df.withColumns({"_va": va, "_vb": vb, "_ma": ma, "_mb": mb, "_cv": cov,
                             "_k": row_index(w)})
    flat = (F.col("_va") <= FLAT * F.col("_ma") * F.col("_ma")) | (
        F.col("_vb") <= FLAT * F.col("_mb") * F.col("_mb")
    )
    corr = F.when(flat, F.lit(0.0)).otherwise(
        safe_div(F.col("_cv"), F.sqrt(F.col("_va") * F.col("_vb")))
    )
    return staged.withColumn(out, F.when(F.col("_k") >= n - 1, corr)).drop(
        "_va", "_vb", "_ma", "_mb", "_cv", "_k"
    )


def tsf(df: DataFrame, n: int = 14, col: str = "close", out: str = "tsf") -> DataFrame:
    """Least-squares line through the last ``n`` values, evaluated one row ahead."""
    w = series()
    staged = df.withColumn("_i", row_index(w).cast("double"))
    fr = trailing(w, n)
    x = c(col)
    slope = F.regr_slope(x, F.col("_i")).over(fr)
    icept = F.regr_intercept(x, F.col("_i")).over(fr)
    value = icept + slope * (F.col("_i") + 1)
    return staged.withColumn(out, F.when(F.col("_i") >= n - 1, value)).drop("_i")


def ad_line(df: DataFrame, out: str = "ad") -> DataFrame:
    """Running sum of ``((C - L) - (H - C)) / (H - L) * V``, adding 0 unless ``H > L``."""
    h, l, cl, v = F.col("high"), F.col("low"), F.col("close"), F.col("volume")
    step = F.when(h > l, ((cl - l) - (h - cl)) / (h - l) * v).otherwise(F.lit(0.0))
    return df.withColumn(out, F.sum(step).over(running(series())))


def obv(df: DataFrame, col: str = "close", out: str = "obv") -> DataFrame:
    """Running volume, signed by the direction of each change; starts at the first volume."""
    w = series()
    x = c(col)
    prev = F.lag(x, 1).over(w)
    v = F.col("volume")
    step = (
        F.when(prev.isNull(), v)
        .when(x > prev, v)
        .when(x < prev, -v)
        .otherwise(F.lit(0).cast("long"))
    )
    staged = df.withColumn("_step", step)
    return staged.withColumn(out, F.sum("_step").over(running(w)).cast("bigint")).drop("_step")


def lag_features(df: DataFrame, offsets: Mapping[str, Sequence[int]], suffix: str = "lag") -> DataFrame:
    """``<col>_lag_<n>``: the value ``n`` rows earlier in the security's series."""
    w = series()
    return df.withColumns(
        {f"{k}_{suffix}_{n}": F.lag(k, n).over(w) for k, ns in offsets.items() for n in ns}
    )


def lead_features(df: DataFrame, offsets: Mapping[str, Sequence[int]], suffix: str = "lead") -> DataFrame:
    """``<col>_lead_<n>``: the value ``n`` rows later in the security's series."""
    w = series()
    return df.withColumns(
        {f"{k}_{suffix}_{n}": F.lead(k, n).over(w) for k, ns in offsets.items() for n in ns}
    )


def candle_shadows(df: DataFrame, relative: bool = True) -> DataFrame:
    """Upper ``H - max(C, O)`` and lower ``min(C, O) - L`` shadows, optionally over close."""
    o, h, l, cl = (F.col(k) for k in PRICES)
    upper = h - F.greatest(cl, o)
    lower = F.least(cl, o) - l
    cols = {"upper": upper, "lower": lower}
    if relative:
        cols.update({"upper_rel": safe_div(upper, cl), "lower_rel": safe_div(lower, cl)})
    return df.withColumns(cols)


def candle_body(df: DataFrame, out: str = "body") -> DataFrame:
    """``(C - O) / ((C + O) / 2)``; null when ``C + O`` is 0."""
    o, cl = F.col("open"), F.col("close")
    return df.withColumn(out, safe_div(cl - o, (cl + o) / 2))


WEEKDAY_FLAGS = ("is_mon", "is_tue", "is_wed", "is_thu", "is_fri")


def weekday_features(df: DataFrame, col: str = "date") -> DataFrame:
    """Weekday with Monday = 1 up to Sunday = 7, and 0/1 flags for Monday to Friday."""
    wd = (F.weekday(F.to_date(c(col))) + 1).cast("int")
    return df.withColumn("weekday", wd).withColumns(
        {name: (F.col("weekday") == i + 1).cast("int") for i, name in enumerate(WEEKDAY_FLAGS)}
    )
