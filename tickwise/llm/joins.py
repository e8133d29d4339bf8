"""Joins of large tables with id lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def id_side(ids: DataFrame) -> DataFrame:
    """``ids`` as the smaller side of a join: sent to every task up to a million rows, else left to a shuffle.

    Meant for narrow rows of fixed width, against tables whose texts are
    costly to shuffle.
    """
    return F.broadcast(ids) if ids.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS else ids
