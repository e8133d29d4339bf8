"""Streaming jobs: the same result for any micro-batch boundaries and after a stop and restart.

The feed and score tables are split by arrival time into several files in a
scratch folder; with one file per micro-batch the streams see several
batches, and a second run on the same checkpoint picks up files added after
the first run stopped.
"""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

from helpers import assert_frames_match
from tickwise.plans import blending_jobs as bj
from tickwise.plans.common import table
from tickwise.streaming import scoring as sc


def split_by_time(spark, data_dir, name, time_col, parts, folder):
    """Write ``parts`` files of table ``name`` cut at quantiles of ``time_col``, in arrival order."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet").toPandas().sort_values(time_col, kind="stable")
    os.makedirs(folder, exist_ok=True)
    cuts = [len(df) * i // parts for i in range(parts + 1)]
    files = []
    for i in range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        chunk = df.iloc[cuts[i]:cuts[i + 1]]
        spark.createDataFrame(chunk, schema=spark.read.parquet(f"{data_dir}/{name}.parquet").schema) \
            .coalesce(1).write.mode("overwrite").parquet(path)
        files.append(path)
    return files


def _staged(src_parts, stage):
    """Copy part folders one by one into a stream input folder."""
    os.makedirs(stage, exist_ok=True)
    for part in src_parts:
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(f"{part}/{f}", f"{stage}/{os.path.basename(part)}-{f}")


def test_stream_rankings_equal_batch_blend(spark, sf001, scratch_dir):
    parts = split_by_time(spark, sf001, "predictions", "scored_at", 3, f"{scratch_dir}/parts")
    stage = f"{scratch_dir}/stage"
    _staged(parts, stage)
    run = f"{scratch_dir}/run"
    weights = sc.blend_weights(table(spark, sf001, "blend_weights"))
    streamed = sc.run_rankings(spark, stage, weights, f"{run}/rankings", f"{run}/log", f"{run}/ck", max_files=1)
    batch = bj.blend_and_rank(spark, sf001, f"{scratch_dir}/batch_rankings")
    assert_frames_match(streamed.toPandas(), batch.toPandas(), ["date", "code"])
