"""Streaming scores and rankings: a running correlation and rankings re-published per touched day.

The running Pearson correlation is a native streaming aggregation of six
sums, so its state is one row however long the stream runs. Rankings use
``foreachBatch``: each micro-batch appends its rows to a log partitioned by
date, recomputes only the dates it touched from the log (partition
pruning keeps the read to those dates), and overwrites those dates'
ranking partitions, which makes a retried batch harmless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.columns import nan_to_null, zero_if_missing
from tickwise.operators import predictions as pr
from tickwise.operators.ranking import daily_rank
from tickwise.schema import PREDICTION_SCHEMA, TRUTH_SCHEMA
from tickwise.sources.rankings import write_rankings
from tickwise.streaming.feed import append_batch_log, read_stream, run_available

SUMS = ("n", "sp", "sy", "spp", "syy", "spy")


def pearson_from_sums(prefix: str = "") -> F.Column:
    """Pearson correlation from count and sums of x, y, x^2, y^2 and xy; 0 when undefined."""
    n, sp, sy, spp, syy, spy = (F.col(f"{prefix}{s}") for s in SUMS)
    cov = n * spy - sp * sy
    var = (n * spp - sp * sp) * (n * syy - sy * sy)
    return F.when(var > 0, cov / F.sqrt(var)).otherwise(F.lit(0.0))


def running_score_stream(truth: DataFrame, preds: DataFrame) -> DataFrame:
    """Sums of the prediction-label pairs seen so far, from a stream of published labels.

    ``preds`` is static, one row per (date, code) with the prediction (gaps
    as 0). When a date first appears, every prediction of that date becomes
    a pair with label 0 (a per-date base of n, sum p, sum p^2); each arriving
    label then adds its own y, p y and y^2. The totals equal those of the
    finished pairing whatever order the labels arrive in.
    """
    base = preds.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("p").alias("sp"), F.sum(F.col("p") * F.col("p")).alias("spp")
    )
    days = truth.select("date").dropDuplicates(["date"]).join(base, "date")
    day_rows = days.select(
        "n", "sp", F.lit(0.0).alias("sy"), "spp", F.lit(0.0).alias("syy"), F.lit(0.0).alias("spy")
    )
    y = zero_if_missing("target")
    labelled = truth.join(preds, ["date", "code"]).select(
        F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("sp"), y.alias("sy"), F.lit(0.0).alias("spp"),
        (y * y).alias("syy"), (F.col("p") * y).alias("spy"),
    )
    both = day_rows.select(F.col("n").cast("long"), *SUMS[1:]).unionByName(labelled)
    return both.groupBy().agg(*[F.sum(s).alias(s) for s in SUMS])


def run_running_score(spark: SparkSession, truth_path: str, preds: DataFrame, out_path: str, checkpoint: str,
                      max_files: int | None = None) -> DataFrame:
    """Stream the labels to the end and return ``rows`` and ``pearson`` of all pairs."""
    truth = read_stream(spark, truth_path, TRUTH_SCHEMA, max_files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(out_path)

    writer = running_score_stream(truth, preds).writeStream.outputMode("complete").foreachBatch(sink)
    run_available(writer, checkpoint)
    sums = spark.read.parquet(out_path)
    return sums.select(F.col("n").cast("long").alias("rows"), pearson_from_sums().alias("pearson"))


def run_rankings(
    spark: SparkSession,
    preds_path: str,
    weights: DataFrame,
    rankings_path: str,
    log_path: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream stored scores; after each micro-batch re-blend and re-rank the dates it touched."""
    stream = read_stream(spark, preds_path, PREDICTION_SCHEMA, max_files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_batch_log(batch, batch_id, log_path)
        touched = [r["date"] for r in batch.select("date").distinct().collect()]
        if not touched:
            return
        log = spark.read.parquet(log_path).where(F.col("date").isin(touched)).drop("batch_id")
        latest = pr.latest_by_key(log.select(*[f.name for f in PREDICTION_SCHEMA.fields]))
        blended = pr.weighted_blend(latest.select("model", "date", "code", "prediction"), weights)
        write_rankings(daily_rank(blended, "score"), rankings_path)

    run_available(stream.writeStream.foreachBatch(sink), checkpoint)
    return spark.read.parquet(rankings_path).select("date", "code", "score", "rank")


def blend_weights(weights: DataFrame) -> DataFrame:
    return weights.select("model", nan_to_null("weight").alias("weight")).where(F.col("weight").isNotNull())


def foreach_touched_dates(fn: Callable[[DataFrame, list], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function calling ``fn(batch, touched dates)`` for non-empty batches."""

    def run(batch: DataFrame, batch_id: int) -> None:
        touched = [r["date"] for r in batch.select("date").distinct().collect()]
        if touched:
            fn(batch, touched)

    return run
