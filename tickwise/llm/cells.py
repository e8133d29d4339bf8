"""Split groups of rows that are too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.joins import id_side


def meeting_cells(rows: DataFrame, key: str, place: str, limit: int, weight: Column | None = None) -> DataFrame:
    """Add ``cell`` so that any two rows of one ``key`` share a cell, and no cell holds much more than ``limit``.

    Rows count as ``weight`` (1 by default). A key up to the limit is one cell.
    The rows of a larger one are dealt into blocks by a hash of ``place``, and
    each two blocks make a cell, so its rows are copied once per other block.
    Cells are hashes: different keys share one now and then. ``key`` is a long.
    """
    totals = rows.groupBy(key).agg(F.sum(weight if weight is not None else F.lit(1)).alias("_total")).where(F.col("_total") > limit)
    large = id_side(totals.select(key, F.ceil(2 * F.col("_total") / limit).cast("int").alias("_blocks")))
    own = F.pmod(F.xxhash64(place, F.lit("block")), F.col("_blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda b: b != own)
    cells = F.when(F.col("_blocks").isNull(), F.array(key)).otherwise(F.transform(others, lambda b: F.xxhash64(F.col(key), F.least(b, own), F.greatest(b, own))))
    return rows.join(large, key, "left").withColumn("cell", F.explode(cells)).drop("_blocks")
