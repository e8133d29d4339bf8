"""One job per window indicator, on the primary price file.

Each reads only the columns it needs, counts full repeats once, and runs the
indicator over every security's whole series (one exchange on ``code``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import indicators as ind
from tickwise.plans.common import bars, table, zero_filled_bars

KEYS = ("code", "date")


def _series(spark, data_dir, cols, name="stock_prices", fill=True) -> DataFrame:
    cols = tuple(KEYS) + tuple(cols)
    if fill:
        return zero_filled_bars(spark, data_dir, name, cols)
    return bars(spark, data_dir, name, cols)


def adjust_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split-adjusted open/high/low/close; volume as traded; null prices stay null."""
    panel = _series(spark, data_dir, ("open", "high", "low", "close", "volume", "adjustment_factor"), fill=False)
    return ind.adjust_prices(panel).select("code", "date", "open", "high", "low", "close", "volume")


def volume_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _series(spark, data_dir, ("volume",), fill=False)
    return ind.volume_ratio(panel, 15, out="ratio").select("code", "date", "ratio")


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _series(spark, data_dir, ("close",))
    return ind.moving_average(panel, 25, out="ma").select("code", "date", "ma")


def sma_full_window(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _series(spark, data_dir, ("close",))
    return ind.sma(panel, 60, out="sma").select("code", "date", "sma")


def sma_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _series(spark, data_dir, ("close",))
    return ind.sma_bands(panel, 350).select("code", "date", "band_1", "band_1_6", "band_2", "band_3")


def ma_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _series(spark, data_dir, ("close",))
    return ind.ma_spreads(panel, 5, 25).select(
        "code", "date", "fast_minus_slow", "close_minus_fast", "close_minus_slow"
    )


def ma_cross_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _series(spark, data_dir, ("close",))
    return ind.ma_cross_signal(panel, 5, 25).select("code", "date", "signal")


def ma_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _series(spark, data_dir, ("close",))
    return ind.ma_deviation(panel, 25).select("code", "date", "deviation")


def rolling_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _series(spark, data_dir, ("close",))
    return ind.rolling_zscore(panel, 25).select("code", "date", "z")


def rsi_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _series(spark, data_dir, ("close",))
    return ind.rsi_simple(panel, 14).select("code", "date", "rsi")


def stochastic_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _series(spark, data_dir, ("close",))
    return ind.stochastic(panel, 14, 3, 3).select("code", "date", "k_line", "d_fast", "d_slow")


def rate_of_change(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _series(spark, data_dir, ("close",))
    return ind.rocp(panel, 10).select("code", "date", "rocp")


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _series(spark, data_dir, ("close",))
    return ind.momentum(panel, 10).select("code", "date", "momentum")


def absolute_price_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _series(spark, data_dir, ("close",))
    return ind.apo(panel, 12, 26).select("code", "date", "apo")


def percentage_price_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _series(spark, data_dir, ("close",))
    return ind.ppo(panel, 12, 26).select("code", "date", "ppo")


def rolling_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _series(spark, data_dir, ("close",))
    return ind.rolling_variance(panel, 14).select("code", "date", "variance")


def rolling_high_low_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _series(spark, data_dir, ("high", "low"))
    return ind.rolling_correlation(panel, "high", "low", 14).select("code", "date", "correl")


def time_series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _series(spark, data_dir, ("close",))
    return ind.tsf(panel, 14).select("code", "date", "tsf")


def accumulation_distribution_line(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _series(spark, data_dir, ("high", "low", "close", "volume"), name="secondary_prices")
    return ind.ad_line(panel).select("code", "date", "ad")


def on_balance_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _series(spark, data_dir, ("close", "volume"))
    return ind.obv(panel).select("code", "date", "obv")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _series(spark, data_dir, ("close",), fill=False)
    return ind.lag_features(panel, {"close": (1, 4, 7)}).select(
        "code", "date", "close_lag_1", "close_lag_4", "close_lag_7"
    )


def lead_features(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _series(spark, data_dir, ("close",), fill=False)
    return ind.lead_features(panel, {"close": (1, 4, 7)}).select(
        "code", "date", "close_lead_1", "close_lead_4", "close_lead_7"
    )


def candle_shadows(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _series(spark, data_dir, ("open", "high", "low", "close"))
    return ind.candle_shadows(panel, relative=True).select(
        "code", "date", "upper", "lower", "upper_rel", "lower_rel"
    )


def candle_body(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _series(spark, data_dir, ("open", "close"))
    return ind.candle_body(panel).select("code", "date", "body")


def weekday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday columns for each distinct bar of the daily feed.

    Should deliveries of one ``row_id`` disagree on the date, the date of its
    latest delivery counts (later dates win ties), as for the latest bars.
    """
    feed = (
        table(spark, data_dir, "daily_feed")
        .groupBy("row_id")
        .agg(F.max_by("date", F.struct("received_at", "date")).alias("date"))
    )
    return ind.weekday_features(feed).select("row_id", "date", "weekday", *ind.WEEKDAY_FLAGS)


def _recursive(spark: SparkSession, data_dir: str, kernel: str, cols, name: str = "stock_prices") -> DataFrame:
    """One recursive indicator of :mod:`tickwise.operators.recursive` on zero-filled bars."""
    from tickwise.operators import recursive as rc

    k = rc.KERNELS[kernel]
    panel = _series(spark, data_dir, cols, name=name)
    return rc.run_kernels(panel, [k]).select("code", "date", *k.outputs)


def ema_of_sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponential smoothing of the full-window mean of close for fourteen spans."""
    return _recursive(spark, data_dir, "ema_of_sma", ("close",))


def rsi_wilder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wilder relative strength index of close, 14 bars, 0 to 100."""
    return _recursive(spark, data_dir, "rsi_wilder", ("close",))


def chande_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chande momentum oscillator of close with Wilder smoothing, 14 bars."""
    return _recursive(spark, data_dir, "chande_momentum", ("close",))


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD line, signal and histogram of close, spans 12, 26 and 9."""
    return _recursive(spark, data_dir, "macd", ("close",))


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wilder average true range, 14 bars."""
    return _recursive(spark, data_dir, "average_true_range", ("high", "low", "close"))


def normalized_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average true range as a percentage of close, 14 bars."""
    return _recursive(spark, data_dir, "normalized_atr", ("high", "low", "close"))


def directional_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plus and minus directional indicators with Wilder sums, 14 bars."""
    return _recursive(spark, data_dir, "directional_indicators", ("high", "low", "close"))


def adx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average directional index, 14 bars."""
    return _recursive(spark, data_dir, "adx", ("high", "low", "close"))


def parabolic_sar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop-and-reverse series with acceleration 0 and maximum 0."""
    return _recursive(spark, data_dir, "parabolic_sar", ("high", "low"))


def chaikin_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fast (3) minus slow (10) exponential average of the accumulation/distribution line."""
    from tickwise.operators import recursive as rc

    panel = _series(spark, data_dir, ("high", "low", "close", "volume"), name="secondary_prices")
    k = rc.KERNELS["chaikin_oscillator"]
    return rc.run_kernels(ind.ad_line(panel), [k]).select("code", "date", "adosc")
