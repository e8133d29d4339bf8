"""Jobs that watch production: blend weights, feature drift, revised rankings and the risk of the current book."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.columns import nan_to_null, pearson_zero, safe_corr, safe_div, zero_if_missing
from tickwise.operators import panel as pn
from tickwise.operators import splits as sp
from tickwise.operators.aggregates import order_statistics
from tickwise.operators.learners import run_concurrently
from tickwise.operators.ranking import daily_rank
from tickwise.plans.blending_jobs import latest_scores, scores_to_trade
from tickwise.plans.common import bars, table
from tickwise.plans.feature_jobs import CORE_FEATURES, core_features_of
from tickwise.plans.feed_jobs import labelled_feed_bars
from tickwise.plans.production_jobs import weighted_models
from tickwise.plans.stream_jobs import history_panel
from tickwise.session import job_folder

BOOK_SIZE = 50
MIN_RETURNS = 250
MEAN_BARS = 25
LEAST_WEIGHT = 1e-6
LEAST_SHARE = 1e-4


def book_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility and share of the book's variance of each of the newest best-ranked securities, held in equal parts.

    Securities with a short history leave the book, and only days on which all
    others have a return count. The shares add up to 1.
    """
    scores = scores_to_trade(spark, data_dir)
    newest = scores.where(F.col("date") == scores.agg(F.max("date")).first()[0])
    book = daily_rank(newest, "score").where(F.col("rank") < BOOK_SIZE).select("code", "rank")
    gains = history_panel(spark, data_dir).select("code", "date", nan_to_null("target").alias("r")).where("r is not null")
    gains = gains.join(F.broadcast(book), "code")
    known = gains.groupBy("code").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_RETURNS)
    held = gains.join(F.broadcast(known.select("code")), "code").persist()
    members = held.select("code").distinct().count()
    days = held.groupBy("date").agg(F.avg("r").alias("book"), F.count(F.lit(1)).alias("n")).where(F.col("n") == members).select("date", "book")
    found = held.select("code", "rank").distinct().join(held.drop("rank").join(F.broadcast(days), "date"), "code", "left").groupBy("code", "rank").agg(
        F.count("r").alias("days"),
        F.stddev_pop("r").alias("volatility"),
        safe_corr("r", "book").alias("correlation"),
        safe_div(F.covar_pop("r", "book"), members * F.var_pop("book")).alias("risk_share"),
    )
    return found.select("code", "rank", "days", "volatility", "correlation", "risk_share")


def nonnegative_weights(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """The least-squares weights without a negative one, from the products of all columns and with the target.

    Columns enter one by one where they lower the error most; those whose
    weight would turn negative leave again.
    """
    weights, used = np.zeros(len(moments)), np.zeros(len(moments), bool)
    usable = np.diag(gram) > 0
    slack = 1e-12 * max(1e-300, float(np.abs(moments).max(initial=0.0)))
    while True:
        slope = np.where(used | ~usable, -np.inf, moments - gram @ weights)
        if slope.max(initial=-np.inf) <= slack:
            return weights
        used[int(slope.argmax())] = True
        while used.any():
            best = np.zeros_like(weights)
            best[used] = np.linalg.lstsq(gram[np.ix_(used, used)], moments[used], rcond=None)[0]
            if best[used].min() > 0:
                weights = best
                break
            falling = used & (best <= 0)
            step = (weights[falling] / np.maximum(weights[falling] - best[falling], 1e-300)).min()
            weights = weights + step * (best - weights)
            used &= weights > 1e-15
            weights[~used] = 0.0


def fit_blend_weights(spark: SparkSession, data_dir: str, weights_path: str | None = None) -> DataFrame:
    """Fit non-negative blend weights to past labels and compare them with the current ones on the feed days.

    One aggregate sums the products of all pairs of models, so only a matrix of
    models by models reaches the driver. The weights are written as a table in
    the form of ``blend_weights``.
    """
    models = weighted_models(spark, data_dir)
    names = [f"p{i}" for i in range(len(models))]
    latest = latest_scores(table(spark, data_dir, "predictions").where(F.col("model").isin([m.model for m in models])))
    columns = [F.coalesce(F.max(F.when(F.col("model") == m.model, F.col("prediction"))), F.lit(0.0)).alias(n) for m, n in zip(models, names)]
    wide = latest.groupBy("date", "code").agg(*columns).persist()
    past = bars(spark, data_dir, cols=("date", "code", "target")).withColumn("y", nan_to_null("target")).where("y is not null")
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    sums = wide.join(past.select("date", "code", "y"), ["date", "code"]).agg(
        *[F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)) for a, b in pairs], *[F.coalesce(F.sum(F.col(a) * F.col("y")), F.lit(0.0)) for a in names]
    ).first()
    gram = np.zeros((len(names), len(names)))
    for (a, b), value in zip(pairs, sums):
        i, j = names.index(a), names.index(b)
        gram[i, j] = gram[j, i] = value
    fitted = nonnegative_weights(gram, np.array(sums[len(pairs) :], float))
    fitted = [float(w) if w >= LEAST_WEIGHT else 0.0 for w in fitted]
    blend = lambda weights: sum((F.col(n) * w for n, w in zip(names, weights)), F.lit(0.0))
    tested = wide.join(table(spark, data_dir, "feed_truth").select("date", "code", "target"), ["date", "code"])
    current, new = tested.agg(pearson_zero(blend([m.weight for m in models]), "target"), pearson_zero(blend(fitted), "target")).first()
    wide.unpersist()
    rows = [(m.model, m.family, m.weight, w, current, new) for m, w in zip(models, fitted)]
    out = spark.createDataFrame(rows, "model string, family string, weight double, fitted double, current_pearson double, fitted_pearson double")
    out.select("model", "family", F.col("fitted").alias("weight")).write.parquet(weights_path or job_folder(spark, "fitted_weights"))
    return out


def revised_scores(rows: pd.DataFrame) -> pd.DataFrame:
    """One security's score on each feed day as known that evening (NaN if its bar wasn't) and in the end.

    ``rows`` are its bars of history, without ``received``, and all deliveries.
    """
    rows = rows.assign(close=rows["close"].fillna(0.0), missing=rows["close"].isna(), factor=rows["adjustment_factor"].fillna(1.0), unset=rows["adjustment_factor"].isna())
    # of the rows of a date the last one counts: history, then the latest delivery, the greater close and factor
    rows["past"] = rows["received"].isna()
    rows = rows.sort_values(["date", "past", "received", "missing", "close", "unset", "factor"], ascending=[True, True, True, False, True, False, True], kind="stable")

    dates, received, past = rows["date"].to_numpy(), rows["received"].to_numpy(), rows["past"].to_numpy()
    closes, factors = rows["close"].to_numpy(float), rows["factor"].to_numpy(float)

    def score(known: np.ndarray) -> float:
        last = known[np.append(dates[known[1:]] != dates[known[:-1]], True)]
        scale = np.append(1.0, np.cumprod(factors[last])[:-1])[-MEAN_BARS:]
        adjusted = closes[last[-MEAN_BARS:]] / np.where(scale == 0, np.nan, scale)
        priced = adjusted[~np.isnan(adjusted)]
        mean = priced.mean() if len(priced) else 0.0
        found = adjusted[-1] / mean - 1 if mean else 0.0
        return 0.0 if np.isnan(found) else found

    days = np.unique(dates[~past])
    evening, final = [], []
    for day in days:
        start, end = np.searchsorted(dates, day), np.searchsorted(dates, day, "right")
        known = past[:end] | (received[:end] < day + np.timedelta64(1, "D"))
        evening.append(score(np.flatnonzero(known)) if (known & ~past[:end])[start:].any() else np.nan)
        final.append(score(np.arange(end)))
    return pd.DataFrame({"code": np.full(len(days), rows["code"].iloc[0]), "date": days, "evening": evening, "final": final})


def ranking_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each feed day's ranking by deviation from the mean changes after late and corrected deliveries."""
    columns = ("code", "date", "close", "adjustment_factor")
    past = pn.dedup_bars(bars(spark, data_dir, "supplemental_prices", columns).withColumn("source_priority", F.lit(1))).select(*columns, F.lit(None).cast("timestamp").alias("received"))
    feed = table(spark, data_dir, "daily_feed").select(*columns, F.col("received_at").alias("received"))

    def revise(rows: pd.DataFrame) -> pd.DataFrame:
        found = revised_scores(rows.assign(date=pd.to_datetime(rows["date"])))
        return found.assign(date=pd.to_datetime(found["date"]).dt.date)

    scores = past.unionByName(feed).groupBy("code").applyInPandas(revise, "code int, date date, evening double, final double").persist()
    before = daily_rank(scores.where("evening is not null").select("date", "code", "evening"), "evening", decimals=9)
    after = daily_rank(scores.select("date", "code", "final"), "final", decimals=9)
    both = after.join(before.select("date", "code", F.col("rank").alias("was")), ["date", "code"], "left")
    days = both.groupBy("date").agg(F.count("was").alias("known"), F.count(F.lit(1)).alias("final"))
    top = F.greatest(F.lit(1), F.floor(F.col("n") / 10))
    return both.drop("final").join(F.broadcast(days.withColumn("n", F.col("final"))), "date").groupBy("date", "known", "final").agg(
        F.coalesce(F.avg(F.abs(F.col("rank") - F.col("was"))), F.lit(0.0)).alias("rank_shift"),
        F.count(F.when((F.col("rank") < top) & (F.col("was") < top), 1)).alias("top_kept"),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of each core feature in each feed month against the model's training days."""
    history = history_panel(spark, data_dir)
    new = labelled_feed_bars(spark, data_dir).join(history.select("code", "date"), ["code", "date"], "left_anti")
    rounded = [F.round(F.col(c).cast("double"), 6).alias(c) for c in CORE_FEATURES]
    feats = core_features_of(history.unionByName(new)).select("code", "date", *rounded).persist()
    cal, days = sp.calendar_and_days(bars(spark, data_dir, cols=("code", "date")))
    training = cal.where(F.col("day_idx") <= sp.holdout_cut(days)).select("date")
    base = feats.join(training, "date", "left_semi").persist()
    live = feats.join(new.select("code", "date"), ["code", "date"], "left_semi").withColumn("month", F.trunc("date", "month")).persist()
    n = base.count()
    places = [-(-i * n // 10) - 1 for i in range(1, 10)]

    def shares(rows: DataFrame, name: str, cuts: list[float], *keys: str) -> list:
        place = sum((F.when(F.col(name) > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
        return rows.groupBy(*keys).agg(*[F.count(F.when(place == i, 1)) for i in range(10)]).collect()

    def drift(name: str):
        def run() -> list[tuple]:
            found = order_statistics(base.select(F.col(name).alias("v")), places)
            cuts = [found[p] for p in places]
            p = np.maximum(np.array(shares(base, name, cuts)[0]) / n, LEAST_SHARE)
            rows = []
            for month, *counts in shares(live, name, cuts, "month"):
                q = np.maximum(np.array(counts) / sum(counts), LEAST_SHARE)
                rows.append((name, month, sum(counts), float(((q - p) * np.log(q / p)).sum())))
            return rows
        return run

    rows = [row for part in run_concurrently(spark, [drift(name) for name in CORE_FEATURES]) for row in part] if n else []
    for frame in (feats, base, live):
        frame.unpersist()
    return spark.createDataFrame(rows, "feature string, month date, rows bigint, psi double")
