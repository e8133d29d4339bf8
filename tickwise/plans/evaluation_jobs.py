"""Evaluation of stored predictions against labels: correlations, errors and losses.

Pairs are built by joins on (date, code) and scored by grouped aggregates that
combine on the map side (see :mod:`tickwise.operators.metrics`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.columns import nan_to_null, zero_if_missing
from tickwise.operators import metrics as mt
from tickwise.operators.predictions import latest_by_key
from tickwise.plans.common import bars, table
from tickwise.plans.panel_jobs import feed_pairs


def scored_feed_pairs(spark: SparkSession, data_dir: str, models: list[str] | None = None) -> DataFrame:
    """Feed-day pairs of every (or the given) model, missing labels 0, missing predictions left out."""
    pairs = feed_pairs(spark, data_dir, models)
    return pairs.withColumn("prediction", nan_to_null("prediction")).where(F.col("prediction").isNotNull())


def label_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label per (date, code): feed_truth, else supplemental, else primary; the first non-null wins."""
    sources = [
        table(spark, data_dir, "feed_truth").select("date", "code", "target", F.lit(1).alias("_p")),
        bars(spark, data_dir, "supplemental_prices", ("date", "code", "target")).withColumn("_p", F.lit(2)),
        bars(spark, data_dir, "stock_prices", ("date", "code", "target")).withColumn("_p", F.lit(3)),
    ]
    stacked = sources[0].unionByName(sources[1]).unionByName(sources[2])
    t = nan_to_null("target")
    return stacked.groupBy("date", "code").agg(
        F.min_by(F.when(t.isNotNull(), t), F.when(t.isNotNull(), F.col("_p"))).alias("target")
    )


def pearson_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each model and fold's latest predictions with the labels, gaps as 0."""
    preds = latest_by_key(table(spark, data_dir, "predictions"), ("model", "fold", "date", "code"))
    labels = label_by_key(spark, data_dir)
    pairs = preds.join(labels, ["date", "code"], "left").select(
        "model", "fold", zero_if_missing("prediction").alias("prediction"), zero_if_missing("target").alias("target")
    )
    return mt.pearson(pairs, ["model", "fold"]).select("model", "fold", "rows", "pearson")


def regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE, MAE and MAPE of every model on the feed days."""
    out = mt.regression_errors(scored_feed_pairs(spark, data_dir), ["model"])
    return out.select("model", "rows", "mse", "rmse", "mae", "mape")


def cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of prediction and label vectors of every model on the feed days."""
    return mt.cosine_similarity(scored_feed_pairs(spark, data_dir), ["model"]).select("model", "rows", "cosine")


def sharpe_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """``exp(-mean / sd)`` of prediction times label for every model on the feed days."""
    return mt.sharpe_loss(scored_feed_pairs(spark, data_dir), ["model"]).select("model", "rows", "loss")


def correlation_loss(spark: SparkSession, data_dir: str, model: str = "gbt_holdout") -> DataFrame:
    """Per feed day, one minus the Pearson correlation of ``model``'s predictions and the labels."""
    pairs = scored_feed_pairs(spark, data_dir, [model])
    daily = pairs.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.when(F.count(F.lit(1)) >= 2, mt.safe_corr(F.col("prediction"), F.col("target"))), F.lit(0.0)).alias("r"),
    )
    return daily.select("date", "rows", (1 - F.col("r")).alias("loss"))


def daily_pearson_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the mean, spread and ratio of its daily cross-sectional Pearson correlation on labelled bars."""
    preds = latest_by_key(table(spark, data_dir, "predictions").select("model", "date", "code", "prediction", "scored_at"))
    labels = bars(spark, data_dir, "stock_prices", ("date", "code", "target"))
    pairs = preds.join(labels, ["date", "code"]).select(
        "model", "date", nan_to_null("prediction").alias("prediction"), nan_to_null("target").alias("target")
    ).where(F.col("prediction").isNotNull() & F.col("target").isNotNull())
    return mt.daily_pearson_summary(pairs).select("model", "days", "mean_r", "sd_r", "ratio")


def direction_metrics(spark: SparkSession, data_dir: str, model: str = "direction_gbt") -> DataFrame:
    """ROC AUC and label-smoothed cross-entropy of a direction score on the feed days."""
    pairs = scored_feed_pairs(spark, data_dir, [model]).select(
        "prediction", F.when(F.col("target") > 0, 1).otherwise(0).alias("y")
    ).persist()
    auc = mt.roc_auc(pairs, "prediction", "y")
    q = F.least(F.greatest(F.col("prediction"), F.lit(1e-7)), F.lit(1 - 1e-7))
    out = pairs.withColumn("q", q).agg(
        F.count(F.lit(1)).alias("rows"), mt.smoothed_logloss("q", "y").alias("logloss")
    )
    return out.select("rows", F.lit(auc).cast("double").alias("auc"), "logloss")
