"""Connected components of an edge table, as repeated joins and minimum aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``src``, ``dst``) with the smallest node it can reach.

    Returns ``node`` and ``component``, one row per node that has an edge to
    another node. Edges have no direction; self-loops, repeated edges and
    edges with a null end are ignored, and an empty table gives no rows.

    Each round points every neighbour of a node at the node's smallest
    neighbour, first the larger neighbours and then the smaller ones, until
    every component is a star around its smallest node. The number of rounds
    grows with the logarithm of the longest path. A round's edges go to the
    shared checkpoint folder, so a lost executor costs one round at most.
    """
    edges = edges.select("src", "dst").where("src <> dst")
    current = materialize(edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    state = _state(current)
    while state[0]:
        current = materialize(_to_smallest(_to_smallest(current, larger=True), larger=False))
        previous, state = state, _state(current)
        if state == previous:
            break
    return current.select(F.col("src").alias("node"), F.col("dst").alias("component"))


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Point the larger (or the other) neighbours of each node at the smallest of node and neighbours."""
    if larger:
        pairs = edges.union(edges.select("dst", "src"))
        smallest = pairs.groupBy("src").agg(F.min("dst").alias("low"))
        low = F.least("src", "low")
        moved = pairs.join(smallest, "src").where("dst > src").select(F.col("dst").alias("src"), low.alias("dst"))
    else:
        smallest = edges.groupBy("src").agg(F.min("dst").alias("low"))
        joined = edges.join(smallest, "src")
        moved = joined.select(F.col("dst").alias("src"), F.col("low").alias("dst")).union(smallest)
    return moved.where("src <> dst").distinct()


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free digest, equal only for equal edge sets (but for a hash collision)."""
    digest = F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), digest).first())
