"""Ranking within groups (securities within a day) as a distributed sort.

A per-day window would send a whole cross-section to one task, and a day's
cross-section grows with the number of securities. Instead the rows are
range-partitioned on (group, order): the sampled bounds split a large day
over many tasks. Each task numbers its rows; a small table with one row per
(partition, group) pair gives each pair's offset inside its group. That
table has at most partitions + groups rows, so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import nan_to_null, normalize_zero
from tickwise.session import materialize


def _as_col(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _range_sorted(df: DataFrame, order: Sequence[str | Column], partitions: int | None = None):
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [_as_col(o) for o in order]
    sorted_rows = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    pid = F.spark_partition_id()
    # monotonically_increasing_id is (partition << 33) + row number in the partition
    idx = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    return sorted_rows, pid, idx


def rank_within(
    df: DataFrame,
    group: str,
    order: Sequence[str | Column],
    out: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Unique 0-based rank of each row inside its ``group`` under ``order``.

    ``order`` must make rows unique within a group (end it with a key).
    """
    full_order = [F.col(group).asc()] + [_as_col(o) for o in order]
    sorted_rows, pid, idx = _range_sorted(df, full_order, partitions)
    # the sampled range bounds differ between two evaluations of the plan,
    # so both consumers below must read one materialized copy
    tagged = materialize(sorted_rows.withColumns({"_pid": pid, "_idx": idx}))
    pieces = tagged.groupBy("_pid", group).agg(
        F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    in_group = Window.partitionBy(group).orderBy("_pid")
    offsets = pieces.select(
        "_pid",
        group,
        "_first",
        F.coalesce(F.sum("_n").over(in_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    return (
        tagged.join(F.broadcast(offsets), ["_pid", group])
        .withColumn(out, (F.col("_off") + F.col("_idx") - F.col("_first")).cast("int"))
        .drop("_pid", "_idx", "_first", "_off")
    )


def daily_rank(
    df: DataFrame,
    score: str = "score",
    date: str = "date",
    code: str = "code",
    out: str = "rank",
    decimals: int | None = None,
) -> DataFrame:
    """Rank securities within each day: 0 for the highest score, NaN and null last, ties by lower code.

    ``decimals`` compares scores after rounding, so values that differ only
    by floating-point noise tie and fall back to the code order.
    """
    key = normalize_zero(nan_to_null(score))
    if decimals is not None:
        key = F.round(key, decimals)
    ranked = rank_within(
        df.withColumn("_rank_key", key),
        date,
        [F.col("_rank_key").desc_nulls_last(), F.col(code).asc()],
        out=out,
    )
    return ranked.drop("_rank_key")
