"""Trading calendar and row positions.

The calendar has one row per trading day. It grows with time, not with the
number of securities, so it is the one table that may pass through an
unpartitioned window and be broadcast back to the panel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trading_calendar(df: DataFrame, with_rows: bool = True) -> DataFrame:
    """Distinct dates with a zero-based ``day_idx``, the day count ``days`` and, optionally,
    ``rows`` (panel rows on the day) and ``row_offset`` (panel rows on earlier days)."""
    per_day = df.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    ordered = Window.orderBy("date")
    everything = Window.partitionBy(F.lit(0))
    cal = per_day.select(
        "date",
        (F.row_number().over(ordered) - 1).cast("int").alias("day_idx"),
        "rows",
        F.coalesce(
            F.sum("rows").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).cast("bigint").alias("row_offset"),
        F.count(F.lit(1)).over(everything).cast("int").alias("days"),
    )
    if not with_rows:
        cal = cal.drop("rows", "row_offset")
    return cal


def with_day_index(df: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Attach ``day_idx`` and ``days`` to every row (a join to the calendar)."""
    cal = calendar if calendar is not None else trading_calendar(df, with_rows=False)
    return df.join(cal.select("date", "day_idx", "days"), "date")


def cut_index(pct: float | Column, days: Column | None = None) -> Column:
    """Day index of the ``pct`` cut of a calendar of ``days`` days: ``floor(days * pct / 100)``."""
    days = F.col("days") if days is None else days
    pct = F.lit(pct) if not isinstance(pct, Column) else pct
    # integer arithmetic keeps e.g. 80% of 2499 days at exactly 1999
    return F.floor(days * (pct * 1000).cast("long") / F.lit(100_000)).cast("int")


def global_positions(df: DataFrame, order: Sequence[str | Column], out: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Zero-based position of every row in a total order, without a single-task sort.

    The rows are range-partitioned on the order (sampled bounds split any hot
    value range), sorted inside each partition and numbered there; a table of
    per-partition counts, one row per partition, turns local numbers into
    global ones. The order must be unique per row for positions to be stable.
    """
    from tickwise.operators.ranking import _range_sorted
    from tickwise.session import materialize

    sorted_rows, pid, idx = _range_sorted(df, order, partitions)
    # one materialized copy, so the counts and the rows agree on the partitioning
    tagged = materialize(sorted_rows.withColumns({"_pid": pid, "_idx": idx}))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    by_pid = Window.orderBy("_pid")
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(by_pid.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(out, (F.col("_off") + F.col("_idx")).cast("bigint"))
        .drop("_pid", "_idx", "_off")
    )


def row_positions(df: DataFrame) -> DataFrame:
    """Position of each row in (date, code) order, counting from 0."""
    return global_positions(df, ["date", "code"])
