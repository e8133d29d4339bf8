"""Feature sets of the main pipeline on split-adjusted prices.

The window features share one partitioning (``code``) and ordering (``date``),
so the whole chain costs one exchange and one sort. The recursive indicators
of the full set then run in one ``applyInPandas`` pass grouped by ``code``,
which reuses that partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import nan_to_null, zero_if_missing
from tickwise.operators import indicators as ind
from tickwise.operators import recursive as rc
from tickwise.plans.common import adjusted_bars, bars

BAR_COLUMNS = ("open", "high", "low", "close", "volume", "expected_dividend")
CORE_FEATURES = BAR_COLUMNS + (
    "volume_ratio", "upper_rel", "lower_rel", "ma_60", "ma_5", "ma_25", "ma_cross",
    "ma_cross_lag_1", "ma_cross_lag_2", "diff_ma_5", "diff_ma_25", "body", "div_ma", "zscore", "rsi",
)
LAGS_1_4_7 = (1, 4, 7)
RSI_LAGS = (1, 4, 7, 10, 13, 16)
ROCP_SPANS = (10, 15, 21, 41)
WINDOW_EXTRAS = (
    ("k_line", "d_fast", "d_slow", "grm_0")
    + tuple(f"rocp_{n}" for n in ROCP_SPANS)
    + ("moment", "ppo", "apo") + tuple(f"apo_lag_{n}" for n in LAGS_1_4_7)
    + ("variance", "correl", "tsf", "tsf_lag_4", "tsf_lag_7")
)
RECURSIVE_KERNELS = {
    "rsi_14": rc.Kernel(("close",), ("rsi_14",), lambda x: rc.rsi_wilder(x, 14)),
    "rsi_24": rc.Kernel(("close",), ("rsi_24",), lambda x: rc.rsi_wilder(x, 24)),
    "cmo": rc.Kernel(("close",), ("cmo",), lambda x: rc.chande_momentum(x, 14)),
    "sar": rc.Kernel(("high", "low"), ("sar",), lambda h, l: rc.parabolic_sar(h, l, 0.0, 0.0)),
    "di": rc.Kernel(("high", "low", "close"), ("di_plus", "di_minus"),
                    lambda h, l, c: rc.directional_indicators(h, l, c, 14)),
    "adx": rc.Kernel(("high", "low", "close"), ("adx",), lambda h, l, c: rc.adx(h, l, c, 14)),
    "natr": rc.Kernel(("high", "low", "close"), ("natr",), lambda h, l, c: rc.normalized_atr(h, l, c, 14)),
}
RECURSIVE_LAGS = {"rsi_14": RSI_LAGS, "di_minus": LAGS_1_4_7, "adx": LAGS_1_4_7, "di_plus": LAGS_1_4_7}


def adjusted_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary bars, full repeats once, prices null or NaN as 0, a null factor as 1, split-adjusted."""
    cols = ("code", "date") + BAR_COLUMNS + ("adjustment_factor", "target")
    return adjusted_bars(bars(spark, data_dir, cols=cols))


def with_core_features(panel: DataFrame) -> DataFrame:
    """The 21 core columns (unfilled) on an adjusted panel."""
    x = F.col("close")
    df = ind.volume_ratio(panel, 15, out="volume_ratio")
    df = ind.candle_shadows(df, relative=True).drop("upper", "lower").withColumnsRenamed(
        {"upper_rel": "upper_rel", "lower_rel": "lower_rel"}
    )
    df = ind.moving_average(df, 60, out="ma_60")
    df = ind.moving_average(df, 5, out="ma_5")
    df = ind.moving_average(df, 25, out="ma_25")
    df = df.withColumn("ma_cross", F.col("ma_5") - F.col("ma_25"))
    df = ind.lag_features(df, {"ma_cross": (1, 2)})
    df = df.withColumns({"diff_ma_5": x - F.col("ma_5"), "diff_ma_25": x - F.col("ma_25")})
    df = ind.candle_body(df, out="body")
    df = df.withColumn("div_ma", F.try_divide(x, F.col("ma_25")) - 1)
    df = ind.rolling_zscore(df, 25, out="zscore")
    return ind.rsi_simple(df, 14, out="rsi")


def zero_filled(df: DataFrame, cols) -> DataFrame:
    return df.withColumns({k: zero_if_missing(k).cast(df.schema[k].dataType) for k in cols})


def core_features_of(panel: DataFrame) -> DataFrame:
    """Keys, the 21 core feature columns and the label of a bar panel, every gap as 0."""
    df = with_core_features(adjusted_bars(panel.select("code", "date", *BAR_COLUMNS, "adjustment_factor", "target")))
    return zero_filled(df, CORE_FEATURES + ("target",)).select("code", "date", *CORE_FEATURES, "target")


def core_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The core features and labels of the primary bars, full repeats once."""
    return core_features_of(bars(spark, data_dir, cols=("code", "date") + BAR_COLUMNS + ("adjustment_factor", "target")))


def with_window_extras(df: DataFrame) -> DataFrame:
    df = ind.stochastic(df, 14, 3, 3)
    df = ind.sma(df, 60, out="grm_0")
    for n in ROCP_SPANS:
        df = ind.rocp(df, n, out=f"rocp_{n}")
    df = ind.momentum(df, 10, out="moment")
    df = ind.ppo(df, 12, 26, out="ppo")
    df = ind.apo(df, 12, 26, out="apo")
    df = ind.rolling_variance(df, 14, out="variance")
    df = ind.rolling_correlation(df, "high", "low", 14, out="correl")
    df = ind.tsf(df, 14, out="tsf")
    return ind.lag_features(df, {"apo": LAGS_1_4_7, "tsf": (4, 7)})


def full_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The core features plus 42 indicator columns on adjusted prices, 63 features, every gap as 0."""
    windows = with_window_extras(with_core_features(adjusted_panel(spark, data_dir)))
    keep = CORE_FEATURES + WINDOW_EXTRAS + ("target",)
    full = rc.run_kernels(windows, RECURSIVE_KERNELS, keep=keep, lags=RECURSIVE_LAGS)
    recursive_cols = [o for k in RECURSIVE_KERNELS.values() for o in k.outputs]
    recursive_cols += [f"{o}_lag_{n}" for o, ns in RECURSIVE_LAGS.items() for n in ns]
    features = list(CORE_FEATURES + WINDOW_EXTRAS) + recursive_cols
    return zero_filled(full, features + ["target"]).select("code", "date", *features, "target")


# the research script's feature set: unadjusted prices, shifts read earlier rows unless lookahead is asked for
WIDE_SHIFTS = {"rsi_14": (1, 4, 7, 10, 13, 16), "macd_signal": (1, 4, 7), "macd_hist": (1, 4, 7),
               "di_minus": (1, 4, 7), "adx": (1, 4, 7), "di_plus": (1, 4, 7, 10)}
WIDE_WINDOW_SHIFTS = {"apo": (1, 4, 7), "tsf": (7, 14)}
WIDE_KERNELS = {
    "rsi_14": rc.Kernel(("close",), ("rsi_14",), lambda x: rc.rsi_wilder(x, 14)),
    "rsi_24": rc.Kernel(("close",), ("rsi_24",), lambda x: rc.rsi_wilder(x, 24)),
    "macd": rc.Kernel(("close",), ("macd_line", "macd_signal", "macd_hist"), lambda x: rc.macd(x, 12, 26, 9)),
    "macd_slow": rc.Kernel(("close",), ("macd_slow_line", "macd_slow_signal", "macd_slow_hist"),
                           lambda x: rc.macd(x, 48, 104, 36)),
    "cmo": rc.Kernel(("open",), ("cmo",), lambda x: rc.chande_momentum(x, 14)),
    "sar": rc.Kernel(("high", "low"), ("sar",), lambda h, l: rc.parabolic_sar(h, l, 0.0, 0.0)),
    "di": rc.Kernel(("high", "low", "close"), ("di_plus", "di_minus"),
                    lambda h, l, c: rc.directional_indicators(h, l, c, 14)),
    "adx": rc.Kernel(("high", "low", "close"), ("adx",), lambda h, l, c: rc.adx(h, l, c, 14)),
    "adosc": rc.Kernel(("ad",), ("adosc",), lambda a: rc.chaikin_oscillator(a, 3, 10)),
    "atr": rc.Kernel(("high", "low", "close"), ("atr",), lambda h, l, c: rc.average_true_range(h, l, c, 14)),
    "natr": rc.Kernel(("high", "low", "close"), ("natr",), lambda h, l, c: rc.normalized_atr(h, l, c, 14)),
    "ema": rc.KERNELS["ema_of_sma"],
}


def _shift_cols(df: DataFrame, shifts, lookahead: bool) -> DataFrame:
    if lookahead:
        return ind.lead_features(df, shifts)
    return ind.lag_features(df, shifts)


def wide_base(panel: DataFrame, lookahead: bool = False) -> DataFrame:
    """Every wide column except the label encodings, on zero-filled unadjusted prices."""
    df = ind.zero_fill_prices(panel)
    df = ind.candle_shadows(df, relative=False).drop("upper_rel", "lower_rel")
    df = ind.sma_bands(df, 350, names=("grm_0", "grm_1", "grm_2", "grm_3"))
    df = ind.long_mean(df, 111, "close", "pi_cycle", full=True)
    df = ind.rocp(df, 10, col="open", out="rocp")
    df = ind.momentum(df, 10, col="open", out="momentum")
    df = ind.ppo(df, 12, 26, col="open", out="ppo")
    df = ind.apo(df, 12, 26, col="open", out="apo")
    df = ind.obv(df)
    df = ind.ad_line(df)
    df = ind.rolling_variance(df, 5, out="variance")
    df = ind.rolling_correlation(df, "high", "low", 15, out="correl")
    df = ind.tsf(df, 14, out="tsf")
    df = _shift_cols(df, WIDE_WINDOW_SHIFTS, lookahead)
    df = ind.weekday_features(df)
    keep = [c for c in df.columns if c not in ("code", "date")]
    shifts = {k: tuple(-n if lookahead else n for n in v) for k, v in WIDE_SHIFTS.items()}
    shifts["adx"] = tuple(dict.fromkeys((*shifts["adx"], 1)))
    out = rc.run_kernels(df, WIDE_KERNELS, keep=keep, lags=shifts).withColumn("adx_prev_1", F.col("adx_lag_1"))
    if lookahead:
        out = out.drop("adx_lag_1")
    drop = [c for c in ("expected_dividend", "adjustment_factor", "supervision_flag", "row_id") if c in out.columns]
    return out.drop(*drop)


def label_mean(label: Column) -> Column:
    """A security's mean label, on each of its rows.

    Added before :func:`wide_base`, it needs no join and so no shuffle of the wide rows.
    """
    every_row = ind.series().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return F.avg(nan_to_null(label)).over(every_row)


def with_label_encoding(df: DataFrame, mean: str) -> DataFrame:
    """``s_avg`` (the column ``mean``) and its degree-115 Hermite value, as the last columns."""
    from tickwise.functions.hermite import hermite_function

    encoded = df.select(*[c for c in df.columns if c != mean], F.col(mean).alias("s_avg"))
    return encoded.withColumn("qhm_115v", hermite_function("s_avg", 115))


def wide_feature_names(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("code", "date", "target", "label")]


def wide_features(spark: SparkSession, data_dir: str, lookahead: bool = False) -> DataFrame:
    """The research set: 88 columns from code through the 14 smoothed means, every gap as 0, plus the label."""
    cols = ("code", "date", "open", "high", "low", "close", "volume", "target")
    panel = bars(spark, data_dir, cols=cols).withColumn("s_avg", label_mean(F.col("target")))
    full = with_label_encoding(wide_base(panel, lookahead), "s_avg")
    names = wide_feature_names(full)
    return zero_filled(full, names).select("code", "date", *names, "target")
