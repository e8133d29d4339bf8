"""Per-series windows: one security's rows in date order, frames counted in rows."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

SERIES_KEY = "code"
SERIES_ORDER = "date"


def series(key: str = SERIES_KEY, order: str = SERIES_ORDER) -> WindowSpec:
    """All rows of one security, oldest first."""
    return Window.partitionBy(key).orderBy(order)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and up to ``n - 1`` earlier rows."""
    return w.rowsBetween(-(n - 1), 0)


def running(w: WindowSpec) -> WindowSpec:
    """All rows up to and including the current one."""
    return w.rowsBetween(Window.unboundedPreceding, 0)


def earlier(w: WindowSpec) -> WindowSpec:
    """All rows strictly before the current one."""
    return w.rowsBetween(Window.unboundedPreceding, -1)


def row_index(w: WindowSpec) -> Column:
    """Zero-based position of the row in its series."""
    return F.row_number().over(w) - 1
