"""Jobs built on caller-supplied functions: a per-series computation and a rolling aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import series as sr
from tickwise.plans.common import zero_filled_bars
from tickwise.plans.feature_jobs import adjusted_panel

DRAWDOWN_SCHEMA = "code int, date date, peak double, drawdown double, bars_since_peak long"


def per_series_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawdown of every security's split-adjusted close from its running peak, one pandas call per security."""
    panel = adjusted_panel(spark, data_dir).select("code", "date", "close")
    return sr.apply_per_series(panel, sr.drawdown, DRAWDOWN_SCHEMA)


def rolling_custom_aggregate(spark: SparkSession, data_dir: str, n: int = 14) -> DataFrame:
    """Mean absolute deviation of close over each full 14-bar window, as a caller-supplied aggregate."""
    panel = zero_filled_bars(spark, data_dir, cols=("code", "date", "close"))
    return sr.rolling_apply(panel, "close", sr.mean_absolute_deviation, n, out="mad").select("code", "date", "mad")
