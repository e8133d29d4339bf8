"""Feed ingestion: the latest delivery of every bar and a flag for bars that arrive late.

Each micro-batch appends its deliveries to a log partitioned by date, then
recomputes the bars it touched from the log and upserts them into the
latest-bar table. A bar is late when a later-dated bar of the same security
was received strictly before the bar's first delivery; that is a running
maximum of the date over the security's deliveries in arrival order, a
window per security (bounded by the feed days), so the flag does not
depend on where micro-batch boundaries fall. The table is a log of upserts
read as the last version of every ``row_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.schema import FEED_SCHEMA
from tickwise.streaming.feed import append_batch_log, read_stream, run_available

TABLE_COLUMNS = ("row_id", "date", "code", "close", "volume", "received_at", "late", "deliveries")


def latest_bars(deliveries: DataFrame) -> DataFrame:
    """Per ``row_id``: latest delivery, delivery count and late flag.

    Of deliveries at the same time the greater close counts, null last, then
    the lower code. The late flag is that of the first delivery (earliest
    arrival, then the lower code, then the earlier date).
    """
    earlier = Window.partitionBy("code").orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    marked = deliveries.withColumn("_us", F.unix_micros("received_at")).withColumn(
        "_late", F.coalesce(F.max("date").over(earlier) > F.col("date"), F.lit(False))
    )
    best = F.struct("date", "code", "close", "volume", "received_at")
    order = F.struct(F.col("received_at"), F.col("close").isNotNull(), F.col("close"), -F.col("code"))
    first = F.struct(F.col("received_at"), F.col("code"), F.col("date"))
    agg = marked.groupBy("row_id").agg(
        F.max_by(best, order).alias("_b"),
        F.count(F.lit(1)).cast("int").alias("deliveries"),
        F.min_by("_late", first).alias("late"),
    )
    return agg.select(
        "row_id", "_b.date", "_b.code", "_b.close", "_b.volume", "_b.received_at", "late", "deliveries"
    )


def read_latest_table(spark: SparkSession, path: str) -> DataFrame:
    """The upserted table: per ``row_id`` the version written by its last micro-batch."""
    log = spark.read.parquet(path)
    cols = [c for c in TABLE_COLUMNS if c != "row_id"]
    picked = log.groupBy("row_id").agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
    return picked.select("row_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def ingest_feed(spark: SparkSession, feed_path: str, table_path: str, log_path: str, checkpoint: str,
                max_files: int | None = None) -> DataFrame:
    """Run the ingestion stream to the end of the available input and return the latest-bar table."""
    feed = read_stream(spark, feed_path, FEED_SCHEMA, max_files)
    cols = ["row_id", "date", "code", "close", "volume", "received_at"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_batch_log(batch.select(*cols), batch_id, log_path)
        log = spark.read.parquet(log_path).select(*cols)
        # only the touched bars, and the securities their deliveries belong to, are recomputed
        ids = batch.select("row_id").distinct()
        codes = log.join(ids, "row_id", "left_semi").select("code").distinct()
        updated = latest_bars(log.join(codes, "code", "left_semi")).join(ids, "row_id", "left_semi")
        append_batch_log(updated, batch_id, table_path)

    run_available(feed.writeStream.foreachBatch(sink), checkpoint)
    return read_latest_table(spark, table_path)
