"""Training and scoring jobs on the core features of the primary panel.

Every job splits by trading day (the holdout cut or walk-forward windows),
fits on the training rows, saves what it fitted below the session's shared
checkpoint folder, and reports scores computed by Spark aggregates.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tickwise.functions.columns import zero_if_missing
from tickwise.operators import learners as lr
from tickwise.operators import metrics as mt
from tickwise.operators import splits as sp
from tickwise.operators.calendar import with_day_index
from tickwise.plans.feature_jobs import CORE_FEATURES, core_features
from tickwise.session import checkpoint_root
from tickwise.sources.models import load_model, path_exists

FEATURES = list(CORE_FEATURES)
# numbers of boosted trees that the grid searches compare
TREE_COUNTS = (5, 10)


def model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the model ``name`` fitted on ``data_dir`` is stored, below the shared checkpoint folder."""
    data = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/models/{data}/{name}"


def holdout_frame(spark: SparkSession, data_dir: str, train_pct: float = 80) -> DataFrame:
    """Core features with ``label`` (target, null as 0), ``day_idx`` and role train/test, persisted."""
    feats = core_features(spark, data_dir).withColumn("label", zero_if_missing("target"))
    cal, days = sp.calendar_and_days(feats.select("code", "date"))
    cut = sp.holdout_cut(days, train_pct)
    tagged = with_day_index(feats, cal).withColumn(
        "role", F.when(F.col("day_idx") <= cut, "train").otherwise("test")
    )
    return tagged.persist(StorageLevel.MEMORY_AND_DISK)


def training_rows(frame: DataFrame) -> DataFrame:
    """The training rows of a persisted frame, ready for a fit."""
    train = frame.where(F.col("role") == "train")
    return lr.in_few_partitions(train, train.count())


def split_pearson(scored: DataFrame, split: str = "role") -> DataFrame:
    pairs = scored.select(
        F.col(split).alias("split"),
        zero_if_missing("prediction").alias("prediction"),
        zero_if_missing("label").alias("label"),
    )
    return mt.pearson(pairs, ["split"], "prediction", "label").select("split", "rows", "pearson")


def fit_holdout(spark: SparkSession, data_dir: str, name: str = "gbt_holdout") -> tuple[PipelineModel, DataFrame]:
    frame = holdout_frame(spark, data_dir)
    model = lr.boosted_regressor(FEATURES).fit(training_rows(frame))
    return lr.save_pipeline(model, model_path(spark, data_dir, name)), frame


def train_holdout_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees on the first 80% of days; Pearson on training and later days, scored after a reload."""
    reloaded, frame = fit_holdout(spark, data_dir)
    return split_pearson(reloaded.transform(frame))


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest on the first 80% of days; Pearson on training and later days."""
    frame = holdout_frame(spark, data_dir)
    model = lr.forest_regressor(FEATURES).fit(training_rows(frame))
    reloaded = lr.save_pipeline(model, model_path(spark, data_dir, "rf_holdout"))
    return split_pearson(reloaded.transform(frame))


def latent_feature_model(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Standardise, keep ``k`` principal components and fit boosted trees, all on training days; score later days."""
    frame = holdout_frame(spark, data_dir)
    model = lr.latent_boosted_regressor(FEATURES, k).fit(training_rows(frame))
    reloaded = lr.save_pipeline(model, model_path(spark, data_dir, "latent_gbt"))
    return reloaded.transform(frame.where(F.col("role") == "test")).select("code", "date", "prediction")


def train_direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree classifier of an up move weighted by its size; ROC AUC on training and later days."""
    frame = holdout_frame(spark, data_dir).withColumns(
        {
            "label": F.when(F.col("target") > 0, 1.0).otherwise(0.0),
            "weight": F.abs(zero_if_missing("target")),
        }
    )
    model = lr.boosted_classifier(FEATURES).fit(training_rows(frame))
    reloaded = lr.save_pipeline(model, model_path(spark, data_dir, "direction_gbt"))
    scored = reloaded.transform(frame).select("role", lr.positive_probability().alias("p"), "label")
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    for role in ("train", "test"):
        part = scored.where(F.col("role") == role)
        rows.append((role, part.count(), mt.roc_auc(part, "p", "label")))
    return spark.createDataFrame(rows, "split string, rows bigint, auc double")


def score_saved_model(spark: SparkSession, data_dir: str, name: str = "gbt_holdout") -> DataFrame:
    """Score every bar's core features with the saved model ``name``.

    The model is fitted first if none is stored. One that is stored but can't
    be loaded is an error.
    """
    root, _, _ = model_path(spark, data_dir, name).rpartition("/")
    if path_exists(spark, f"{root}/{name}"):
        model = load_model(root, name)
    else:
        model, frame = fit_holdout(spark, data_dir, name)
        frame.unpersist()
    feats = core_features(spark, data_dir)
    return model.transform(feats).select("code", "date", "prediction")


def train_walk_forward_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model per walk-forward window, scored on its test days; the mean of all models on the holdout."""
    feats = core_features(spark, data_dir).withColumn("label", zero_if_missing("target"))
    cal, days = sp.calendar_and_days(feats.select("code", "date"))
    spans = sp.walk_forward_spans(days)
    frame = with_day_index(feats, cal).persist(StorageLevel.MEMORY_AND_DISK)
    total = frame.count()
    by_fold: dict[int, dict[str, sp.Span]] = {}
    for s in spans:
        by_fold.setdefault(s.fold, {})[s.role] = s

    def days_of(span: sp.Span | None) -> DataFrame:
        return lr.in_few_partitions(frame.where((F.col("day_idx") >= span.lo) & (F.col("day_idx") < span.hi)), total)

    def window(fold: int):
        def fit():
            train, test = by_fold[fold]["train"], by_fold[fold]["test"]
            model = lr.boosted_regressor(FEATURES).fit(days_of(train))
            model = lr.save_pipeline(model, model_path(spark, data_dir, f"gbt_walk_forward_{fold:02d}"))
            return model, _window_row(fold, days_of(train), model.transform(days_of(test)))
        return fit

    fitted = lr.run_concurrently(spark, [window(f) for f in sorted(f for f in by_fold if f >= 0)])
    models = [m for m, _ in fitted]
    rows = [r for _, r in fitted]
    holdout = days_of(by_fold[-1]["holdout"])
    # each model scores the same holdout rows in turn: a chain of narrow
    # transforms, so the mean needs no join and no shuffle
    scored = holdout
    for i, model in enumerate(models):
        scored = model.transform(scored).withColumnRenamed("prediction", f"_p{i}").drop("_raw", "features")
    if models:
        avg = sum(F.col(f"_p{i}") for i in range(len(models))) / len(models)
    else:
        avg = F.lit(None).cast("double")
    mean = scored.withColumn("prediction", avg)
    rows.append(_window_row(-1, None, mean))
    schema = ("window int, train_first date, train_last date, test_first date, test_last date, "
              "rows bigint, pearson double")
    return spark.createDataFrame(rows, schema)


def _window_row(window: int, train: DataFrame | None, scored: DataFrame) -> tuple:
    span = None
    if train is not None:
        span = train.agg(F.min("date").alias("a"), F.max("date").alias("b")).collect()[0]
    stats = scored.agg(
        F.min("date").alias("a"),
        F.max("date").alias("b"),
        F.count(F.lit(1)).alias("n"),
        F.coalesce(mt.safe_corr(zero_if_missing("prediction"), zero_if_missing("label")), F.lit(0.0)).alias("r"),
    ).collect()[0]
    return (window, span["a"] if span else None, span["b"] if span else None,
            stats["a"], stats["b"], int(stats["n"]), float(stats["r"]))


def train_per_security_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """A ridge model per security on its own training days, stored as a table keyed by code; scores test bars."""
    frame = holdout_frame(spark, data_dir)
    coefs = lr.fit_ridge_per_series(frame.where(F.col("role") == "train"), FEATURES)
    path = model_path(spark, data_dir, "ridge_per_security")
    coefs.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    test = frame.where(F.col("role") == "test").select("code", "date", *FEATURES)
    return lr.score_with_fallback(test, stored, FEATURES).select("code", "date", "prediction")


def params_path(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/params/{name}"


def _assembled(frame: DataFrame, keep: list[str], features=FEATURES) -> tuple[DataFrame, PipelineModel]:
    """The columns ``keep`` of ``frame`` with its feature vectors, and the fitted steps that build them.

    Each row is computed once and persisted as a single unscaled vector.
    """
    assembler, scaler = lr._front(features)
    rows = assembler.transform(frame).select(*keep, "_raw").persist(StorageLevel.MEMORY_AND_DISK)
    front = PipelineModel([assembler, scaler.fit(rows)])
    return front.stages[-1].transform(lr.in_few_partitions(rows, rows.count())), front


def after_rounds(model: GBTRegressionModel, rows: DataFrame, rounds: int) -> DataFrame:
    """``rows`` with the prediction of the model's first ``rounds`` trees.

    A round of boosting depends on earlier ones only, so these are the
    predictions of a model that is fitted with so many rounds.
    """
    if rounds == len(model.treeWeights):
        return model.transform(rows)
    total, scored = F.lit(0.0), rows
    for i, (tree, weight) in enumerate(zip(model.trees[:rounds], model.treeWeights)):
        scored = tree.setPredictionCol(f"_tree{i}").transform(scored)
        total = total + F.col(f"_tree{i}") * weight
    return scored.select(*rows.columns, total.alias("prediction"))


def _pick_best(rows: list[tuple], score_at: int) -> list[tuple]:
    """Mark the highest score; ties go to the smaller settings in their column order."""
    best = max(range(len(rows)), key=lambda i: (rows[i][score_at], [-v for v in rows[i][:score_at]]))
    return [r + (i == best,) for i, r in enumerate(rows)]


def _write_best(spark: SparkSession, model: str, names: list[str], row: tuple) -> None:
    from tickwise.sources.params import params_frame, write_params

    write_params(params_frame(spark, model, dict(zip(names, row))), params_path(spark, model))


def tune_hyperparameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid of boosted-tree settings, each fitted on the training days and scored by test Pearson.

    Settings that differ only in their number of trees share one fit.
    """
    from pyspark.ml.regression import GBTRegressor
    from pyspark.ml.tuning import ParamGridBuilder

    wide = holdout_frame(spark, data_dir)
    frame, _ = _assembled(wide, ["role", "label"])
    wide.unpersist()
    train, test = frame.where(F.col("role") == "train"), frame.where(F.col("role") == "test")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=max(TREE_COUNTS), subsamplingRate=0.8, seed=7)
    grid = ParamGridBuilder().addGrid(gbt.maxDepth, [3, 5]).addGrid(gbt.stepSize, [0.05, 0.1]).build()
    # fitMultiple's iterator is thread-safe: each task fits and scores the next setting
    fits = gbt.fitMultiple(train, grid)

    def next_setting():
        i, model = next(fits)
        p = grid[i]
        scores = [(n, split_pearson(after_rounds(model, test, n)).collect()[0]["pearson"]) for n in TREE_COUNTS]
        return [(p[gbt.maxDepth], float(p[gbt.stepSize]), n, float(score)) for n, score in scores]

    found = lr.run_concurrently(spark, [next_setting] * len(grid))
    rows = _pick_best(sorted(row for rows in found for row in rows), 3)
    best = next(r for r in rows if r[-1])
    _write_best(spark, "gbt_holdout", ["max_depth", "step_size", "max_iter"], best[:3])
    schema = "max_depth int, step_size double, max_iter int, score double, best boolean"
    return spark.createDataFrame(rows, schema)


def r_squared(scored: DataFrame, pred: str = "prediction", label: str = "label") -> float:
    """``1 - SS_res / SS_tot`` about the mean label; 0 when the labels are constant."""
    row = scored.agg(
        F.sum((F.col(label) - F.col(pred)) ** 2).alias("res"),
        F.count(F.lit(1)).alias("n"), F.sum(label).alias("s"), F.sum(F.col(label) ** 2).alias("ss"),
    ).collect()[0]
    if not row["n"]:
        return 0.0
    tot = row["ss"] - row["s"] * row["s"] / row["n"]
    return float(1 - row["res"] / tot) if tot > 0 else 0.0


def grid_search_tail_blocks(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Boosted-tree grid scored by mean R-squared over the four tail blocks; the best setting is written.

    Settings that differ only in their number of trees share one fit.
    """
    from pyspark.ml.regression import GBTRegressor
    from pyspark.ml.tuning import ParamGridBuilder

    feats = core_features(spark, data_dir).withColumn("label", zero_if_missing("target"))
    positioned = sp.positions(feats)
    spans = sp.tail_block_spans(positioned.count(), k)
    folds, _ = _assembled(sp.assign_position_folds(positioned, spans), ["fold", "role", "label"])
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=max(TREE_COUNTS), subsamplingRate=0.8, seed=7)
    grid = ParamGridBuilder().addGrid(gbt.maxDepth, [3, 5]).build()

    def block(fold: int):
        def fit_grid():
            train = folds.where((F.col("fold") == fold) & (F.col("role") == "train"))
            test = folds.where((F.col("fold") == fold) & (F.col("role") == "test"))
            return [((grid[i][gbt.maxDepth], n), r_squared(after_rounds(model, test, n)))
                    for i, model in gbt.fitMultiple(train, grid) for n in TREE_COUNTS]
        return fit_grid

    scores: dict[tuple, list[float]] = {}
    for fold_scores in lr.run_concurrently(spark, [block(f) for f in range(k)]):
        for key, score in fold_scores:
            scores.setdefault(key, []).append(score)
    rows = _pick_best(sorted((d, t, sum(v) / len(v)) for (d, t), v in scores.items()), 2)
    best = next(r for r in rows if r[-1])
    _write_best(spark, "gbt_tail_blocks", ["max_depth", "max_iter"], best[:2])
    return spark.createDataFrame(rows, "max_depth int, max_iter int, score double, best boolean")


def feature_screening(spark: SparkSession, data_dir: str, fit_pct: float = 60, check_pct: float = 75) -> DataFrame:
    """A small forest on each core feature alone, fitted on the first 60% of days, scored there and on the next 15%."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    feats = core_features(spark, data_dir).withColumn("label", zero_if_missing("target"))
    cal, days = sp.calendar_and_days(feats.select("code", "date"))
    fit_end, check_end = sp.holdout_cut(days, fit_pct), sp.holdout_cut(days, check_pct)
    tagged = with_day_index(feats, cal).where(F.col("day_idx") < check_end).withColumn(
        "part", F.when(F.col("day_idx") < fit_end, "fit").otherwise("check")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    def screen(name: str):
        def fit():
            one = VectorAssembler(inputCols=[name], outputCol="features", handleInvalid="keep").transform(tagged)
            rf = RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=10, maxDepth=4,
                                       subsamplingRate=0.8, seed=7)
            model = rf.fit(one.where(F.col("part") == "fit"))
            got = {r["split"]: r["pearson"] for r in split_pearson(model.transform(one), "part").collect()}
            return (name, float(got.get("fit", 0.0)), float(got.get("check", 0.0)))
        return fit

    rows = lr.run_concurrently(spark, [screen(name) for name in FEATURES])
    return spark.createDataFrame(rows, "feature string, fit_pearson double, check_pearson double")


def train_cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boosted-tree model per purged fold, stopped early on its own test rows; test Pearson per fold."""
    from pyspark.ml.regression import GBTRegressor

    from tickwise.plans.split_jobs import purged_folds

    feats = core_features(spark, data_dir).withColumn("label", zero_if_missing("target"))
    folds, front = _assembled(purged_folds(feats), ["fold", "role", "label"])
    def fold_fit(fold: int):
        def fit():
            part = folds.where(F.col("fold") == fold).withColumn("_check", F.col("role") == "test")
            gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=30, maxDepth=5,
                               subsamplingRate=0.8, validationIndicatorCol="_check", validationTol=0.0, seed=7)
            model = gbt.fit(part)
            PipelineModel([*front.stages, model]).write().overwrite().save(model_path(spark, data_dir, f"gbt_cv_{fold:02d}"))
            test = part.where("_check")
            r = split_pearson(model.transform(test)).collect()
            return (fold, part.where(~F.col("_check")).count(), test.count(), float(r[0]["pearson"]) if r else 0.0)
        return fit

    fold_ids = sorted(r["fold"] for r in folds.select("fold").distinct().collect())
    rows = lr.run_concurrently(spark, [fold_fit(f) for f in fold_ids])
    return spark.createDataFrame(rows, "fold int, train_rows bigint, test_rows bigint, pearson double")


FOLD_BLEND = (0.1, 0.1, 0.8)


def research_cv_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide features, purged folds, one early-stopped model per fold, and the 0.1/0.1/0.8 fold blend.

    The wide features are computed and persisted once, for the bars of any
    fold. Each bar's role in every fold, and its security's label mean over
    that fold's training rows, are added before, while the rows are narrow.
    So no fold joins or shuffles wide rows.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    from tickwise.plans.common import bars
    from tickwise.plans.feature_jobs import label_mean, wide_base, wide_feature_names, with_label_encoding, zero_filled
    from tickwise.plans.split_jobs import purged_folds

    panel = bars(spark, data_dir, cols=("code", "date", "open", "high", "low", "close", "volume", "target"))
    folds = purged_folds(panel.select("code", "date")).persist(StorageLevel.MEMORY_AND_DISK)
    fold_ids = sorted(r["fold"] for r in folds.select("fold").distinct().collect())
    in_role = lambda fold, role: F.max(((F.col("fold") == fold) & (F.col("role") == role)).cast("int"))
    marks = {f"{role}_{fold}": in_role(fold, role) for fold in fold_ids for role in ("train", "test")}
    roles = folds.groupBy("code", "date").agg(F.count(F.lit(1)).alias("_folds"), *[mark.alias(name) for name, mark in marks.items()])
    means = {f"mean_{fold}": label_mean(F.when(F.col(f"train_{fold}") == 1, F.col("target"))) for fold in fold_ids}
    marked = panel.join(roles, ["code", "date"], "left").fillna(0, ["_folds", *marks]).withColumns(means)
    base = wide_base(marked).where("_folds > 0").drop("_folds").withColumn("label", zero_if_missing("target"))
    base = base.persist(StorageLevel.MEMORY_AND_DISK)

    def encoded_rows(fold: int, rows: DataFrame) -> DataFrame:
        others = [name for name in (*marks, *means) if name != f"mean_{fold}"]
        encoded = with_label_encoding(rows.drop(*others), f"mean_{fold}")
        return zero_filled(encoded, wide_feature_names(encoded))

    def fold_fit(fold: int):
        def fit():
            train, test = (encoded_rows(fold, base.where(F.col(f"{role}_{fold}") == 1)) for role in ("train", "test"))
            assembler = VectorAssembler(inputCols=wide_feature_names(train), outputCol="features", handleInvalid="keep")
            part = assembler.transform(train.withColumn("_check", F.lit(False)).unionByName(test.withColumn("_check", F.lit(True))))
            gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=30, maxDepth=5,
                               subsamplingRate=0.8, validationIndicatorCol="_check", validationTol=0.0, seed=7)
            model = gbt.fit(part)
            PipelineModel([assembler, model]).write().overwrite().save(model_path(spark, data_dir, f"research_fold_{fold:02d}"))
            scored = model.transform(assembler.transform(test)).withColumn("role", F.lit("test"))
            r = split_pearson(scored).collect()
            return (fold, model, assembler), (fold, test.count(), float(r[0]["pearson"]) if r else 0.0)
        return fit

    fitted = lr.run_concurrently(spark, [fold_fit(f) for f in fold_ids])
    models = [m for m, _ in fitted]
    rows = [r for _, r in fitted]
    # weighted fold scores of the last test block, stacked and summed per bar: one shuffle for any fold count
    parts = []
    for (fold, model, assembler), w in zip(models, FOLD_BLEND):
        last_test = base.where(F.col(f"test_{fold_ids[-1]}") == 1)
        scored = model.transform(assembler.transform(encoded_rows(fold, last_test)))
        parts.append(scored.select("code", "date", "label", (F.lit(w) * F.col("prediction")).alias("_wp")))
    if parts:
        stacked = parts[0]
        for part in parts[1:]:
            stacked = stacked.unionByName(part)
        blended = stacked.groupBy("code", "date").agg(
            F.sum("_wp").alias("_wp"), F.count(F.lit(1)).alias("_n"), F.max("label").alias("label")
        ).where(F.col("_n") == len(parts))
        total = F.col("_wp") / F.lit(sum(FOLD_BLEND[: len(models)]))
        scored = blended.select(F.lit("test").alias("role"), total.alias("prediction"), "label")
        r = split_pearson(scored).collect()
        rows.append((-1, scored.count(), float(r[0]["pearson"]) if r else 0.0))
    return spark.createDataFrame(rows, "fold int, rows bigint, pearson double")
