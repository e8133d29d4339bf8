"""Model pipelines on MLlib, and per-security linear models fitted in grouped pandas.

MLlib fits are distributed: every boosting round or tree level is a pass
over the partitioned training rows, so the training frame is persisted
before a fit. A pipeline keeps its assembling and scaling steps with the
learner, so a saved model scores raw feature columns after a reload.

Per-security models are many small fits, one per security; each is a
closed-form ridge solve over that security's training bars, run in
``applyInPandas`` grouped by code. A group holds at most one bar per trading
day. The fitted coefficients form a table keyed by code, and scoring is a
join to that table plus a dot product in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from multiprocessing.pool import ThreadPool
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


T_ = TypeVar("T_")

# independent fits (folds, windows, settings, features) run at once from this many driver threads
FIT_PARALLELISM = 4
TASKS_PER_CORE = 4
ROWS_PER_TASK = 1_000_000


def run_concurrently(
    spark: SparkSession, tasks: Sequence[Callable[[], T_]], parallelism: int = FIT_PARALLELISM
) -> list[T_]:
    """Run independent Spark jobs from driver threads; results come back in task order.

    Every boosting round or tree level of an MLlib fit is a short Spark job,
    so on modest training frames a fit waits on job latency more than on the
    executors. Fits of separate folds or settings then share the executors
    instead of queueing, as the ``parallelism`` of MLlib's tuning estimators
    does. Each thread keeps the caller's job group and local properties.
    """
    if parallelism <= 1 or len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPool(min(parallelism, len(tasks))) as pool:
        return pool.map(inheritable_thread_target(spark)(lambda task: task()), tasks)


def in_few_partitions(frame: DataFrame, rows: int) -> DataFrame:
    """``frame``, which has about ``rows`` rows, in no more partitions than a fit can use.

    Boosting passes over its rows hundreds of times, and each pass runs a task
    for every partition and sends its result to the driver.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return frame.coalesce(max(TASKS_PER_CORE * cores, rows // ROWS_PER_TASK + 1))


def fits_at_once(rows: int) -> int:
    """How many fits on about ``rows`` rows to run at once: twice as many where they are few, as each then waits more than it works."""
    return 2 * FIT_PARALLELISM if rows < ROWS_PER_TASK else FIT_PARALLELISM


def _front(features: Sequence[str], scale: bool = True, with_mean: bool = False) -> list:
    stages = [VectorAssembler(inputCols=list(features), outputCol="_raw", handleInvalid="keep")]
    if scale:
        stages.append(StandardScaler(inputCol="_raw", outputCol="features", withMean=with_mean, withStd=True))
    return stages


def boosted_regressor(features: Sequence[str], label: str = "label", iterations: int = 30, depth: int = 5,
                      step: float = 0.1, seed: int = 7) -> Pipeline:
    """Assemble, scale, then squared-loss boosted regression trees."""
    gbt = GBTRegressor(featuresCol="features", labelCol=label, lossType="squared", maxIter=iterations,
                       maxDepth=depth, stepSize=step, subsamplingRate=0.8, seed=seed)
    return Pipeline(stages=_front(features) + [gbt])


def forest_regressor(features: Sequence[str], label: str = "label", trees: int = 30, depth: int = 6,
                     seed: int = 7) -> Pipeline:
    """Random forest with a 0.9 row sample per tree and 0.7 of the features per split."""
    rf = RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=trees, maxDepth=depth,
                               subsamplingRate=0.9, featureSubsetStrategy="0.7", seed=seed)
    return Pipeline(stages=_front(features) + [rf])


def latent_boosted_regressor(features: Sequence[str], k: int = 8, label: str = "label", iterations: int = 30,
                             depth: int = 5, seed: int = 7) -> Pipeline:
    """Standardise, project onto the first ``k`` principal components, then boosted trees."""
    stages = _front(features, with_mean=True)
    stages.append(PCA(k=k, inputCol="features", outputCol="_latent"))
    stages.append(GBTRegressor(featuresCol="_latent", labelCol=label, maxIter=iterations, maxDepth=depth,
                               subsamplingRate=0.8, seed=seed))
    return Pipeline(stages=stages)


def linear_regressor(features: Sequence[str], label: str = "label", penalty: float = 0.01) -> Pipeline:
    """Assemble, scale, then linear regression with a squared penalty."""
    return Pipeline(stages=_front(features) + [LinearRegression(featuresCol="features", labelCol=label, regParam=penalty)])


def boosted_classifier(features: Sequence[str], label: str = "label", weight: str = "weight",
                       iterations: int = 30, depth: int = 5, seed: int = 7) -> Pipeline:
    """Boosted-tree binary classifier with per-row weights."""
    gbt = GBTClassifier(featuresCol="features", labelCol=label, weightCol=weight, maxIter=iterations,
                        maxDepth=depth, subsamplingRate=0.8, seed=seed)
    return Pipeline(stages=_front(features) + [gbt])


def positive_probability(col: str = "probability") -> Column:
    """The predicted probability of the positive class."""
    return vector_to_array(F.col(col))[1]


def save_pipeline(model: PipelineModel, path: str) -> PipelineModel:
    """Save ``model`` and return the copy read back from ``path``."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


COEF_SCHEMA = T.StructType(
    [
        T.StructField("code", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("means", T.ArrayType(T.DoubleType())),
        T.StructField("scales", T.ArrayType(T.DoubleType())),
        T.StructField("coefs", T.ArrayType(T.DoubleType())),
    ]
)


def fit_ridge_per_series(train: DataFrame, features: Sequence[str], label: str = "label",
                         penalty: float = 1.0, key: str = "code") -> DataFrame:
    """One ridge regression per ``key`` on standardised features: a coefficient table keyed by ``key``.

    Each group's features are centred and scaled by their own mean and
    deviation (1 where flat), the label is centred, and
    ``(X'X + penalty * I) b = X'y`` is solved in closed form.
    """
    cols = list(features)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf[cols].to_numpy(dtype=float)
        y = pdf[label].to_numpy(dtype=float)
        mean = x.mean(axis=0)
        scale = x.std(axis=0)
        scale[~(scale > 0)] = 1.0
        z = (x - mean) / scale
        yc = y - y.mean()
        gram = z.T @ z + penalty * np.eye(len(cols))
        beta = np.linalg.solve(gram, z.T @ yc)
        return pd.DataFrame(
            {
                key: [int(pdf[key].iloc[0])],
                "rows": [len(pdf)],
                "intercept": [float(y.mean())],
                "means": [mean.tolist()],
                "scales": [scale.tolist()],
                "coefs": [beta.tolist()],
            }
        )

    return train.select(key, *cols, label).groupBy(key).applyInPandas(fit, COEF_SCHEMA)


def ridge_prediction(features: Sequence[str]) -> Column:
    """``intercept + sum_i (x_i - mean_i) / scale_i * coef_i`` from a joined coefficient row."""
    total = F.col("intercept")
    for i, name in enumerate(features):
        z = (F.col(name) - F.col("means")[i]) / F.col("scales")[i]
        total = total + z * F.col("coefs")[i]
    return total


def score_with_fallback(rows: DataFrame, coefs: DataFrame, features: Sequence[str], key: str = "code") -> DataFrame:
    """Score rows with their own key's model, else with the model of the lowest key that has one.

    Own models join on the key. The fallback model is one row of fixed size
    (one coefficient per feature), read once and inlined as literals.
    """
    first = coefs.orderBy(key).limit(1).collect()
    if not first:
        raise ValueError("no security has training rows")
    fb = first[0]

    def lit_array(values) -> Column:
        return F.array(*[F.lit(float(v)) for v in values])

    fallback = {
        "intercept": F.lit(float(fb["intercept"])),
        "means": lit_array(fb["means"]),
        "scales": lit_array(fb["scales"]),
        "coefs": lit_array(fb["coefs"]),
    }
    joined = rows.join(coefs.drop("rows"), key, "left")
    own = F.col("intercept").isNotNull()
    picked = joined.withColumns({c: F.when(own, F.col(c)).otherwise(v) for c, v in fallback.items()})
    return picked.withColumn("prediction", ridge_prediction(features)).drop(*fallback)
