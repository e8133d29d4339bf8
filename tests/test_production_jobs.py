"""Production models: all or none, settings that arrive in the saved model, and a replay without a look ahead."""

from __future__ import annotations

import os
from threading import Barrier

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.operators import learners as lr
from tickwise.plans.feature_jobs import core_features_of
from tickwise.plans.panel_jobs import best_params_latest


def linked_tables(source, folder, without=()):
    """A data folder with the tables of ``source`` but some."""
    os.makedirs(folder, exist_ok=True)
    for name in os.listdir(source):
        if name.endswith(".parquet") and name.removesuffix(".parquet") not in without:
            os.symlink(f"{source}/{name}", f"{folder}/{name}")
    return folder


def test_eight_small_models_are_fitted_at_once(spark):
    together = Barrier(8, timeout=20)
    tasks = [together.wait] * 8
    assert sorted(lr.run_concurrently(spark, tasks, lr.fits_at_once(900_000))) == list(range(8))
    assert lr.fits_at_once(50_000_000) == lr.FIT_PARALLELISM


def test_core_features_of_other_panels_ignore_extra_columns(spark, sf0001):
    panel = spark.read.parquet(f"{sf0001}/stock_prices.parquet").distinct().withColumn("rsi", F.lit(5.0))
    assert core_features_of(panel).count() == panel.count()
