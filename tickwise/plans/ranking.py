"""Ranking jobs: securities ordered within each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.columns import safe_div
from tickwise.functions.windows import series, trailing
from tickwise.operators import ranking as rk
from tickwise.plans.common import adjusted_bars, bars


def rank_by_ma_deviation(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """Each day, rank securities by how far the split-adjusted close sits above its n-bar mean.

    score = close / mean(close over up to n rows) - 1, 0 when the mean is 0;
    rank 0 is the highest score (compared at 9 decimals), ties by lower code.
    """
    panel = adjusted_bars(bars(spark, data_dir, cols=("code", "date", "close", "adjustment_factor")))
    mean = F.avg("close").over(trailing(series(), n))
    scored = panel.select(
        "date", "code", F.coalesce(safe_div(F.col("close"), mean) - 1, F.lit(0.0)).alias("score")
    )
    return rk.daily_rank(scored, "score", decimals=9).select("date", "code", "score", "rank")
