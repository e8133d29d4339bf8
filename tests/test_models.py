"""Model operators on small frames built here: closed-form checks, round trips and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickwise.operators import learners as lr
from tickwise.operators.aggregates import approx_percentiles, exact_percentiles

FEATURES = ("x1", "x2", "flat")


def _signal_frame(spark, n: int = 900, seed: int = 0):
    """Three securities, a linear label of two features plus noise, a constant feature, a role column."""
    rng = np.random.default_rng(seed)
    x1, x2 = rng.normal(size=n), rng.normal(size=n)
    pdf = pd.DataFrame(
        {
            "code": np.repeat([1301, 1332, 1333], n // 3).astype("int32"),
            "day": np.tile(np.arange(n // 3), 3).astype("int32"),
            "x1": x1,
            "x2": x2,
            "flat": np.full(n, 3.0),
            "label": 2 * x1 - x2 + 0.05 * rng.normal(size=n),
        }
    )
    pdf["role"] = np.where(pdf["day"] < (n // 3) * 0.7, "train", "test")
    return spark.createDataFrame(pdf)


def _pearson(pdf: pd.DataFrame, a: str = "prediction", b: str = "label") -> float:
    return float(np.corrcoef(pdf[a], pdf[b])[0, 1])


def test_ridge_per_series_solves_its_normal_equations(spark):
    frame = _signal_frame(spark, n=120)
    # one security with a single training row: every feature is flat there
    lone = spark.createDataFrame(
        [(2001, 0, 1.5, -0.5, 3.0, 4.0, "train")], "code int, day int, x1 double, x2 double, flat double, "
        "label double, role string"
    )
    train = frame.where(F.col("role") == "train").unionByName(lone)
    coefs = lr.fit_ridge_per_series(train, FEATURES, penalty=1.0).toPandas().set_index("code")
    rows = train.toPandas()
    assert sorted(coefs.index) == [1301, 1332, 1333, 2001]
    for code, g in rows.groupby("code"):
        c = coefs.loc[code]
        x = g[list(FEATURES)].to_numpy()
        z = (x - np.array(c["means"])) / np.array(c["scales"])
        yc = g["label"].to_numpy() - c["intercept"]
        beta = np.array(c["coefs"])
        # the gradient of |yc - z b|^2 + penalty |b|^2 vanishes at the fitted b
        grad = z.T @ (z @ beta - yc) + 1.0 * beta
        np.testing.assert_allclose(grad, 0.0, atol=1e-8)
        assert c["rows"] == len(g)
        assert c["intercept"] == pytest.approx(g["label"].mean())
        # the constant feature gets scale 1 and no weight
        assert c["scales"][2] == 1.0 and abs(c["coefs"][2]) < 1e-12
    assert np.allclose(coefs.loc[2001]["coefs"], 0.0)


def test_ridge_scoring_falls_back_to_the_lowest_code(spark):
    frame = _signal_frame(spark, n=90)
    coefs = lr.fit_ridge_per_series(frame.where(F.col("role") == "train"), FEATURES)
    # a security with no training rows is scored by the model of code 1301
    new = spark.createDataFrame([(9999, 0, 0.4, -1.2, 3.0)], "code int, day int, x1 double, x2 double, flat double")
    rows = frame.where(F.col("role") == "test").select("code", "day", *FEATURES).unionByName(new)
    got = lr.score_with_fallback(rows, coefs, FEATURES).toPandas()
    table = coefs.toPandas().set_index("code")
    for _, r in got.iterrows():
        c = table.loc[r["code"] if r["code"] in table.index else 1301]
        x = np.array([r[f] for f in FEATURES])
        want = c["intercept"] + float(((x - np.array(c["means"])) / np.array(c["scales"])) @ np.array(c["coefs"]))
        assert r["prediction"] == pytest.approx(want, rel=1e-9, abs=1e-12)
    assert len(got) == rows.count()


def test_boosted_regressor_held_out_accuracy_and_saved_round_trip(spark, scratch_dir):
    frame = _signal_frame(spark).cache()
    model = lr.boosted_regressor(FEATURES).fit(frame.where(F.col("role") == "train"))
    test = frame.where(F.col("role") == "test")
    direct = model.transform(test).select("code", "day", "label", "prediction").toPandas()
    assert _pearson(direct) > 0.9
    reloaded = lr.save_pipeline(model, f"{scratch_dir}/gbt")
    again = reloaded.transform(test).select("code", "day", "prediction").toPandas()
    merged = direct.merge(again, on=["code", "day"], suffixes=("", "_reloaded"))
    assert len(merged) == len(direct)
    np.testing.assert_array_equal(merged["prediction"], merged["prediction_reloaded"])


def test_forest_regressor_held_out_accuracy(spark):
    frame = _signal_frame(spark, seed=1)
    model = lr.forest_regressor(FEATURES).fit(frame.where(F.col("role") == "train"))
    scored = model.transform(frame.where(F.col("role") == "test")).select("label", "prediction").toPandas()
    assert _pearson(scored) > 0.85


def test_latent_components_keep_the_signal(spark):
    rng = np.random.default_rng(3)
    n = 900
    a, b = rng.normal(size=n), rng.normal(size=n)
    # two pairs of near-copies: the first two components span a and b
    pdf = pd.DataFrame(
        {
            "f1": a, "f2": a + 0.01 * rng.normal(size=n), "f3": b, "f4": b + 0.01 * rng.normal(size=n),
            "label": a + b, "role": np.where(np.arange(n) < 600, "train", "test"),
        }
    )
    frame = spark.createDataFrame(pdf)
    model = lr.latent_boosted_regressor(("f1", "f2", "f3", "f4"), k=2).fit(frame.where(F.col("role") == "train"))
    scored = model.transform(frame.where(F.col("role") == "test")).select("label", "prediction").toPandas()
    assert _pearson(scored) > 0.9


def _pairwise_auc(scores, labels) -> float:
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_percentiles_exact_and_sketched(spark):
    rng = np.random.default_rng(5)
    values = np.round(rng.lognormal(size=5000), 3)
    # missing and NaN values are skipped
    rows = [(float(v),) for v in values] + [(None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "v double")
    qs = (0.25, 0.5, 0.75)
    exact = exact_percentiles(df, "v", qs)
    np.testing.assert_allclose(exact, np.percentile(values, [25, 50, 75]), rtol=1e-12)
    approx = approx_percentiles(df, "v", qs, accuracy=1000)
    for q, a in zip(qs, approx):
        lo, hi = np.percentile(values, [100 * (q - 0.002), 100 * (q + 0.002)])
        assert lo <= a <= hi
    empty = df.where(F.col("v") < 0)
    assert exact_percentiles(empty, "v", qs) == [None, None, None]


def test_concurrent_jobs_keep_task_order_and_raise(spark):
    def count_upto(n):
        return lambda: spark.range(n).count()

    assert lr.run_concurrently(spark, [count_upto(n) for n in (5, 1, 7, 3, 0)]) == [5, 1, 7, 3, 0]
    assert lr.run_concurrently(spark, [count_upto(4)], parallelism=1) == [4]

    def broken():
        raise ValueError("task failed")

    with pytest.raises(ValueError):
        lr.run_concurrently(spark, [count_upto(2), broken])


def test_research_blend_covers_the_last_test_block(spark, sf0001):
    from tickwise.plans import model_jobs as mj

    got = mj.research_cv_blend(spark, sf0001).toPandas().set_index("fold")
    folds = sorted(f for f in got.index if f >= 0)
    assert len(folds) >= 1
    # the blend scores every bar of the last fold's test block once
    assert got.loc[-1, "rows"] == got.loc[folds[-1], "rows"]
    assert got["pearson"].between(-1.0, 1.0).all()


def test_percentiles_of_repeated_and_far_apart_values(spark):
    values = [0.0] * 500 + [1e-300, 5.0, 5.0, 1e300, -1e300, 7.25] + [float(x) for x in range(1000, 1300)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    qs = (0.0, 0.1, 0.5, 0.62, 0.63, 0.9, 1.0)
    np.testing.assert_allclose(exact_percentiles(df, "v", qs), np.percentile(values, [100 * q for q in qs]), rtol=1e-12)
