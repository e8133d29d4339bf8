"""Shared inputs of the jobs: cleaned panels read from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import indicators as ind
from tickwise.operators.panel import distinct_rows
from tickwise.sources.prices import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def bars(
    spark: SparkSession,
    data_dir: str,
    name: str = "stock_prices",
    cols: list[str] | tuple[str, ...] | None = None,
) -> DataFrame:
    """A price file with rows repeated in full counted once.

    Rows that share a ``row_id`` are copies of each other, so distinct
    ``(row_id, cols)`` rows are exactly the distinct full rows projected on
    ``cols``; only those columns are read from the file.
    """
    df = read_table(spark, data_dir, name)
    if cols is None:
        return distinct_rows(df)
    keep = ["row_id"] + [c for c in cols if c != "row_id"]
    out = distinct_rows(df.select(*keep))
    return out if "row_id" in cols else out.drop("row_id")


def adjusted_bars(df: DataFrame) -> DataFrame:
    """Prices null or NaN as 0, a null factor as 1, then split-adjusted."""
    return ind.adjust_prices(ind.zero_fill_prices(df))


def zero_filled_bars(spark: SparkSession, data_dir: str, name: str = "stock_prices", cols=None) -> DataFrame:
    return ind.zero_fill_prices(bars(spark, data_dir, name, cols))


def latest_predictions(
    spark: SparkSession,
    data_dir: str,
    models: list[str] | None = None,
    keys: tuple[str, ...] = ("model", "date", "code"),
) -> DataFrame:
    """Stored predictions, full repeats once, latest ``scored_at`` per key.

    Rows sharing the latest ``scored_at`` are ordered by their prediction so
    the pick does not depend on row order. ``max_by`` combines map-side.
    """
    from tickwise.operators.predictions import latest_by_key

    preds = table(spark, data_dir, "predictions")
    if models is not None:
        preds = preds.where(F.col("model").isin(list(models)))
    return latest_by_key(preds, keys)
