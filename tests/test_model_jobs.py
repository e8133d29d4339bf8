"""Model jobs on the smallest tables: what they report, write and save."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from tickwise.plans import model_jobs as mj
from tickwise.plans.feature_jobs import core_features
from tickwise.sources.params import read_params


@pytest.mark.parametrize("job, model, names", [
    (mj.tune_hyperparameters, "gbt_holdout", ["max_depth", "step_size", "max_iter"]),
    (mj.grid_search_tail_blocks, "gbt_tail_blocks", ["max_depth", "max_iter"]),
])
def test_grids_write_their_best_setting(spark, sf0001, job, model, names):
    rows = job(spark, sf0001).collect()
    best = [r for r in rows if r.best]
    assert len(best) == 1 and best[0].score == max(r.score for r in rows)
    assert len({tuple(r[n] for n in names) for r in rows}) == len(rows) == 2 ** len(names)
    stored = {r.param: float(r.value) for r in read_params(spark, mj.params_path(spark, model)).collect()}
    assert stored == {n: float(best[0][n]) for n in names}


def test_first_trees_predict_like_a_model_of_fewer_rounds(spark):
    rows = spark.range(500).selectExpr("id", "id % 17 / 17 as a", "id % 29 / 29 as b").withColumn("label", F.sin(9 * F.col("a")) * F.col("b"))
    rows = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows)
    long, short = (GBTRegressor(maxIter=n, maxDepth=3, stepSize=0.1, subsamplingRate=0.8, seed=7).fit(rows) for n in (6, 3))
    for model, rounds in ((short, 3), (long, 6)):
        found, expected = ([r.prediction for r in x.orderBy("id").collect()] for x in (mj.after_rounds(long, rows, rounds), model.transform(rows)))
        assert found == pytest.approx(expected)


def test_every_feature_is_screened(spark, sf0001):
    rows = mj.feature_screening(spark, sf0001).collect()
    assert [r.feature for r in rows] == mj.FEATURES
    assert all(-1 <= r[c] <= 1 for r in rows for c in ("fit_pearson", "check_pearson")) and any(r.fit_pearson > 0 for r in rows)


def test_research_folds_read_persisted_features_without_a_join(spark, sf0001, capsys, monkeypatch):
    class Stopped(Exception):
        pass

    def fit(self, rows):
        rows.explain()
        raise Stopped

    monkeypatch.setattr("pyspark.ml.regression.GBTRegressor.fit", fit)
    monkeypatch.setattr("tickwise.operators.learners.run_concurrently", lambda spark, tasks: [task() for task in tasks])
    with pytest.raises(Stopped):
        mj.research_cv_blend(spark, sf0001)
    before_features, found, _ = capsys.readouterr().out.partition("InMemoryTableScan")
    assert found and "Join" not in before_features
