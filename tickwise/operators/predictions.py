"""Stored predictions: latest version per key, blends and ensembles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import nan_to_null, safe_div


def latest_by_key(
    preds: DataFrame,
    keys: Sequence[str] = ("model", "date", "code"),
    time_col: str = "scored_at",
) -> DataFrame:
    """One row per key: the one with the latest ``time_col``.

    Ties on the time are broken by the remaining values (NaN above numbers,
    null lowest) so the pick is independent of row order. Full repeats are
    identical rows and collapse naturally. ``max_by`` is a partial
    aggregate, so hot keys combine before the shuffle.
    """
    rest = [c for c in preds.columns if c not in keys]
    order = F.struct(F.col(time_col), *[F.col(c) for c in rest if c != time_col])
    row = F.struct(*[F.col(c) for c in rest])
    picked = preds.groupBy(*keys).agg(F.max_by(row, order).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])


def weighted_blend(
    preds: DataFrame,
    weights: DataFrame,
    keys: Sequence[str] = ("date", "code"),
    out: str = "score",
) -> DataFrame:
    """``sum(w p) / sum(w)`` per key over models with a weight and a prediction.

    ``preds`` is long form (model, keys..., prediction); ``weights`` is
    (model, weight), one row per model; a null weight leaves the model out.
    The weight table has one row per model (it does not grow with the
    panel), so it is broadcast. A key survives when at least one weighted
    model has a row for it, even if all its predictions are missing; the
    score is then null, as it is when the weights sum to 0.
    """
    w = weights.where(F.col("weight").isNotNull()).select("model", "weight")
    joined = preds.join(F.broadcast(w), "model")
    p = nan_to_null("prediction")
    used = p.isNotNull()
    agg = joined.groupBy(*keys).agg(
        F.sum(F.when(used, F.col("weight") * p)).alias("_wp"),
        F.sum(F.when(used, F.col("weight"))).alias("_w"),
        F.count(F.when(used, F.lit(1))).cast("int").alias("models"),
    )
    return agg.withColumn(out, safe_div(F.col("_wp"), F.col("_w"))).drop("_wp", "_w")


def fixed_weights(spark, weights: Mapping[str, float]) -> DataFrame:
    return spark.createDataFrame([(k, float(v)) for k, v in weights.items()], "model string, weight double")


def ensemble_mean(preds: DataFrame, keys: Sequence[str] = ("date", "code")) -> DataFrame:
    """Unweighted mean of the non-missing predictions per key, with their count."""
    p = nan_to_null("prediction")
    return preds.groupBy(*keys).agg(
        F.avg(p).alias("mean"), F.count(p).cast("int").alias("models")
    )
