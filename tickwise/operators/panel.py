"""Panel hygiene: dedup, source stacking, fills, filters, slices and projections."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date as Date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.columns import nan_to_null, zero_if_missing
from tickwise.operators.calendar import row_positions, trading_calendar
from tickwise.schema import PRICE_SCHEMA

NUMERIC_TYPES = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DecimalType)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows repeated in full count once.

    A plain ``distinct`` plans a partial aggregate before its shuffle, so
    even a group of copies holding a large share of the table collapses on
    the map side and never lands whole in one task.
    """
    return df.distinct()


def union_sources(frames: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Stack sources by column name, tagging each row with its source and priority (1 first)."""
    out = None
    for priority, (name, frame) in enumerate(frames, start=1):
        tagged = frame.withColumns(
            {"source": F.lit(name), "source_priority": F.lit(priority)}
        )
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no sources given")
    return out


def dedup_bars(stacked: DataFrame, keys: Sequence[str] = ("code", "date")) -> DataFrame:
    """One row per key: the whole row of the lowest source priority wins.

    Ties inside one source (copies, or the same key with two values) are
    broken by the row's own values so the result does not depend on row order.
    The choice is a ``min_by`` aggregate, which combines on the map side.
    """
    value_cols = [c for c in stacked.columns if c not in keys]
    order_key = F.struct(
        F.col("source_priority"),
        *[F.col(c) for c in value_cols if c not in ("source_priority",)],
    )
    row = F.struct(*[F.col(c) for c in value_cols])
    picked = stacked.groupBy(*keys).agg(F.min_by(row, order_key).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols])


def latest_delivery(feed: DataFrame, keys: Sequence[str] = ("code", "date")) -> DataFrame:
    """One row per bar, all of it from the delivery with the latest ``received_at``.

    Of deliveries at the same time the greater close counts, then the greater
    adjustment factor (nulls last), then the lower ``row_id``. The choice is a
    ``min_by`` aggregate, which combines on the map side.
    """
    falling = [F.struct(v.isNull(), ~F.isnan(v), -v) for v in (F.col("close"), F.col("adjustment_factor"))]
    values = [c for c in feed.columns if c not in keys]
    order = F.struct(-F.unix_micros("received_at"), *falling, *(["row_id"] if "row_id" in values else []), *values)
    picked = feed.groupBy(*keys).agg(F.min_by(F.struct(*values), order).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def append_batch(history: DataFrame, batch: DataFrame) -> DataFrame:
    """History followed by a batch of new bars; columns missing on either side become null."""
    return history.unionByName(batch, allowMissingColumns=True)


def fill_missing(df: DataFrame, value: float = 0) -> DataFrame:
    """Null and NaN numbers become ``value``; null booleans become false."""
    fills = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            fills[f.name] = F.coalesce(F.nanvl(F.col(f.name), F.lit(value).cast(f.dataType)), F.lit(value).cast(f.dataType))
        elif isinstance(f.dataType, NUMERIC_TYPES):
            fills[f.name] = F.coalesce(F.col(f.name), F.lit(value).cast(f.dataType))
        elif isinstance(f.dataType, T.BooleanType):
            fills[f.name] = F.coalesce(F.col(f.name), F.lit(False))
    return df.withColumns(fills)


def date_range(df: DataFrame, start: Date | str | None = None, end: Date | str | None = None, col: str = "date") -> DataFrame:
    """Rows with ``start <= date <= end``; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end).cast("date"))
    return df.where(cond)


def row_range(df: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Half-open slice ``[start, end)`` by position in (date, code) order, clamped."""
    positioned = row_positions(df)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("position") >= F.lit(max(int(start), 0)))
    if end is not None:
        cond = cond & (F.col("position") < F.lit(max(int(end), 0)))
    return positioned.where(cond)


def select_series(df: DataFrame, code: int) -> DataFrame:
    """One security's rows; sort by date when collecting."""
    return df.where(F.col("code") == F.lit(code))


def update_series(df: DataFrame, code: int, column: str, value) -> DataFrame:
    """Overwrite ``column`` for one security; other rows are untouched."""
    dtype = df.schema[column].dataType
    return df.withColumn(
        column,
        F.when(F.col("code") == F.lit(code), F.lit(value).cast(dtype)).otherwise(F.col(column)),
    )


def model_frame(
    df: DataFrame,
    features: Sequence[str] = ("open", "high", "low", "close", "volume", "expected_dividend"),
    label: str = "target",
) -> DataFrame:
    """Keys, gap-free features and a gap-free label; ids, factor and flag are left out."""
    cols = [F.col("code"), F.col("date")]
    for name in features:
        dtype = df.schema[name].dataType
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            cols.append(zero_if_missing(name).cast(dtype).alias(name))
        else:
            cols.append(F.coalesce(F.col(name), F.lit(0).cast(dtype)).alias(name))
    cols.append(zero_if_missing(label).alias("label"))
    return df.select(*cols)


def direction_label(df: DataFrame, target: str = "target") -> DataFrame:
    """Up/down label (1 when the target is positive) with weight ``|target|``."""
    t = F.col(target)
    return df.select(
        "code",
        "date",
        F.when(t > 0, 1).otherwise(0).cast("int").alias("label"),
        F.coalesce(F.abs(t), F.lit(0.0)).alias("weight"),
    )


def latest_cross_section(df: DataFrame) -> DataFrame:
    """Rows of the newest date.

    The newest date is a one-row aggregate, joined back with a broadcast
    semi join, so the panel is scanned twice but never shuffled.
    """
    newest = df.agg(F.max("date").alias("date"))
    return df.join(F.broadcast(newest), "date", "left_semi")


def trailing_days(df: DataFrame, n: int = 180) -> DataFrame:
    """Rows of the last ``n`` trading days.

    The calendar has one row per trading day (it grows with time, not with
    the number of securities), so its last ``n`` dates are broadcast.
    """
    cal = trading_calendar(df, with_rows=False)
    last = cal.orderBy(F.desc("date")).limit(int(n)).select("date")
    return df.join(F.broadcast(last), "date", "left_semi")


FLOAT_MAX = 3.4028235e38


def downcast_types(df: DataFrame) -> DataFrame:
    """Narrow double columns to float where the non-null min and max fit strictly inside float range.

    One aggregate pass over the table finds the ranges; the casts are then
    planned lazily. An all-null column narrows too.
    """
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    if not doubles:
        return df
    aggs = []
    for name in doubles:
        v = nan_to_null(name)
        aggs += [F.min(v).alias(f"{name}__min"), F.max(v).alias(f"{name}__max")]
    bounds = df.agg(*aggs).collect()[0]
    casts = {}
    for name in doubles:
        lo, hi = bounds[f"{name}__min"], bounds[f"{name}__max"]
        fits = lo is None or (-FLOAT_MAX < lo and hi < FLOAT_MAX)
        if fits:
            casts[name] = F.col(name).cast("float")
    return df.withColumns(casts)


def price_columns() -> list[str]:
    return [f.name for f in PRICE_SCHEMA.fields]


__all__ = [
    "distinct_rows",
    "union_sources",
    "dedup_bars",
    "latest_delivery",
    "append_batch",
    "fill_missing",
    "date_range",
    "row_range",
    "select_series",
    "update_series",
    "model_frame",
    "direction_label",
    "latest_cross_section",
    "trailing_days",
    "downcast_types",
    "Window",
]
