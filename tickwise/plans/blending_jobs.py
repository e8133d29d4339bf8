"""Blending and ranking of stored model predictions.

Predictions are long form (model, date, code, prediction); the latest score
per key is a ``max_by`` aggregate, weights are a per-model table (broadcast,
it does not grow with the panel), and daily ranks come from the distributed
sort of :func:`tickwise.operators.ranking.daily_rank`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import nan_to_null, safe_corr, safe_div, zero_if_missing
from tickwise.operators import predictions as pr
from tickwise.operators.ranking import daily_rank as rank_days
from tickwise.plans.common import latest_predictions, table
from tickwise.plans.panel_jobs import feed_truth_by_key
from tickwise.session import job_folder
from tickwise.sources.rankings import read_rankings, write_rankings

WALK_FORWARD_MODELS = [f"gbt_walk_forward_{i:02d}" for i in range(9)]
# fold models of the network family and their fold weights
FOLD_WEIGHTS = {"net_fold_00": 0.1, "net_fold_01": 0.1, "net_fold_02": 0.8}


def daily_rank(spark: SparkSession, data_dir: str, model: str = "gbt_holdout") -> DataFrame:
    """Rank securities within each day by ``model``'s latest stored score, 0 for the highest, null last."""
    preds = latest_predictions(spark, data_dir, [model], keys=("model", "date", "code"))
    scored = preds.select("date", "code", nan_to_null("prediction").alias("score"))
    return rank_days(scored, "score").select("date", "code", "score", "rank")


def blended_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``sum(w p) / sum(w)`` per (date, code) over the weighted models' latest predictions.

    Rows of models without a weight are dropped by a semi join to the weight
    table (one row per model, broadcast) before the latest-per-key aggregate,
    so they are never shuffled.
    """
    weights = table(spark, data_dir, "blend_weights").select("model", nan_to_null("weight").alias("weight"))
    weighted = weights.where(F.col("weight").isNotNull()).select("model")
    preds = table(spark, data_dir, "predictions").join(F.broadcast(weighted), "model", "left_semi")
    latest = pr.latest_by_key(preds, ("model", "date", "code")).select("model", "date", "code", "prediction")
    return pr.weighted_blend(latest, weights)


def blend_and_rank(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Blend stored predictions by weight, rank each day, and write the rankings partitioned by date."""
    ranked = rank_days(blended_scores(spark, data_dir), "score")
    out_path = out_path or job_folder(spark, "rankings")
    write_rankings(ranked, out_path)
    return read_rankings(spark, out_path, with_score=True)


def ensemble_mean(spark: SparkSession, data_dir: str, models: list[str] | None = None) -> DataFrame:
    """Unweighted mean of the latest predictions of the walk-forward models per (date, code)."""
    preds = latest_predictions(spark, data_dir, models or WALK_FORWARD_MODELS)
    return pr.ensemble_mean(preds).select("date", "code", "mean", "models")


def blend_fold_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold-weighted blend 0.1 / 0.1 / 0.8 of the three network fold models, over the weights used."""
    preds = latest_predictions(spark, data_dir, list(FOLD_WEIGHTS))
    blended = pr.weighted_blend(preds, pr.fixed_weights(spark, FOLD_WEIGHTS), out="blend")
    return blended.select("date", "code", "blend", "models")


def blend_pearson_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed day, Pearson correlation of the weighted blend with the published labels."""
    truth = feed_truth_by_key(spark, data_dir)
    feed_days = truth.select("date").distinct()
    scores = blended_scores(spark, data_dir).where(F.col("score").isNotNull())
    scores = scores.join(F.broadcast(feed_days), "date", "left_semi")
    pairs = scores.join(truth, ["date", "code"], "left").select(
        "date", "score", zero_if_missing("target").alias("target")
    )
    daily = pairs.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.when(F.count(F.lit(1)) >= 2, safe_corr(F.col("score"), F.col("target"))).alias("r"),
    )
    return daily.select("date", "rows", F.coalesce(F.col("r"), F.lit(0.0)).alias("pearson"))


def latest_scores(preds: DataFrame) -> DataFrame:
    """Each model's latest prediction per (date, code); of those made at the same time, the greatest counts."""
    p = nan_to_null("prediction")
    return preds.groupBy("model", "date", "code").agg(F.max_by(p, F.struct("scored_at", p.isNotNull(), p)).alias("prediction"))


def scores_to_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blended scores per (date, code); of a model's predictions made at the same time, the greatest counts."""
    weights = table(spark, data_dir, "blend_weights").select("model", nan_to_null("weight").alias("weight"))
    weighted = weights.where(F.col("weight").isNotNull())
    preds = table(spark, data_dir, "predictions").join(F.broadcast(weighted.select("model")), "model", "left_semi")
    return pr.weighted_blend(latest_scores(preds), weighted).where(F.col("score").isNotNull()).select("date", "code", "score")


def ranking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return of each feed day's best-ranked tenth over its worst-ranked tenth, and the Sharpe ratio so far.

    Both ends are read off one distributed ranking, and only they are joined
    with the labels. A missing label counts as no return.
    """
    truth = feed_truth_by_key(spark, data_dir)
    scores = scores_to_trade(spark, data_dir).join(F.broadcast(truth.select("date").distinct()), "date", "left_semi")
    ranked = rank_days(scores, "score")
    days = ranked.groupBy("date").agg(F.count(F.lit(1)).alias("securities"))
    tenth = F.greatest(F.lit(1), F.floor(F.col("securities") / 10))
    ends = ranked.join(F.broadcast(days), "date").select(
        "date", "code", "securities", (F.col("rank") < tenth).alias("long"), (F.col("rank") >= F.col("securities") - tenth).alias("short")
    ).where("long or short")
    gain = zero_if_missing("target")
    daily = ends.join(truth, ["date", "code"], "left").groupBy("date").agg(
        F.max("securities").alias("securities"),
        F.avg(F.when(F.col("long"), gain)).alias("long_return"),
        F.avg(F.when(F.col("short"), gain)).alias("short_return"),
    ).withColumn("spread", F.col("long_return") - F.col("short_return"))
    # one row per day: the window runs over the calendar
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    ratio = safe_div(F.avg("spread").over(so_far), F.stddev_pop("spread").over(so_far))
    return daily.withColumn("sharpe", F.coalesce(ratio, F.lit(0.0)))
