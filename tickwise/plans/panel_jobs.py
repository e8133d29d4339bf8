"""Panel jobs: loading, calendars, filters, slices, joins, encodings and scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.hermite import hermite_function
from tickwise.operators import aggregates as agg
from tickwise.operators import panel as pn
from tickwise.operators.calendar import cut_index, trading_calendar, with_day_index
from tickwise.operators.predictions import latest_by_key
from tickwise.operators.ranking import rank_within
from tickwise.plans.common import bars, table
from tickwise.schema import PRICE_SCHEMA
from tickwise.session import job_folder
from tickwise.sources.prices import read_prices, write_panel

PRICE_FILES = (
    ("primary", "stock_prices"),
    ("secondary", "secondary_prices"),
    ("supplemental", "supplemental_prices"),
)
PANEL_COLUMNS = [f.name for f in PRICE_SCHEMA.fields]


def price_panel(spark: SparkSession, paths: list[tuple[str, str]]) -> DataFrame:
    """One row per (code, date) from files in priority order; see :func:`pn.dedup_bars`.

    ``paths`` lists ``(source name, file path)``; CSV or Parquet is chosen by
    the file name and every file is read with the declared schema.
    """
    frames = [(name, read_prices(spark, path)) for name, path in paths]
    stacked = pn.union_sources(frames)
    return pn.dedup_bars(stacked).select(*PANEL_COLUMNS, "source")


def load_price_panel(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Stack primary, secondary and supplemental files into one clean panel, written by date."""
    paths = [(name, f"{data_dir.rstrip('/')}/{t}.parquet") for name, t in PRICE_FILES]
    panel = price_panel(spark, paths)
    out_path = out_path or job_folder(spark, "price_panel")
    write_panel(panel, out_path)
    return spark.read.parquet(out_path).select(*PANEL_COLUMNS, "source")


def import_price_files(spark: SparkSession, paths: list[tuple[str, str]]) -> DataFrame:
    """Every row of the given ``(source name, path)`` price files, repeats kept, tagged with its source."""
    stacked = pn.union_sources([(name, read_prices(spark, path)) for name, path in paths])
    return stacked.select(*PANEL_COLUMNS, "source")


def security_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = [table(spark, data_dir, t).select("code", "date") for _, t in PRICE_FILES]
    stacked = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return agg.security_universe(stacked).select("code", "first_date", "last_date", "bars")


def trading_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = bars(spark, data_dir, cols=("code", "date"))
    return trading_calendar(panel).select("date", "day_idx", "rows", "row_offset")


def target_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = bars(spark, data_dir, cols=("code", "date", "target"))
    return agg.target_mean(panel).select("code", "target_mean", "labelled")


def date_range_filter(spark: SparkSession, data_dir: str, start="2018-01-01", end="2018-12-31") -> DataFrame:
    rows = table(spark, data_dir, "stock_prices").select("row_id", "date", "code", "close", "volume", "target")
    return pn.date_range(rows, start, end)


def row_range_slice(spark: SparkSession, data_dir: str, start: int = 1000, end: int = 2000) -> DataFrame:
    """Rows ``[start, end)`` of the panel in (date, code) order.

    Positions come from the calendar's per-day row offsets plus a rank by
    code inside the day, computed only for days that overlap the slice.
    """
    panel = bars(spark, data_dir, cols=("date", "code", "close"))
    cal = trading_calendar(panel).select("date", "rows", "row_offset")
    lo, hi = max(int(start), 0), max(int(end), 0)
    days = cal.where((F.col("row_offset") < hi) & (F.col("row_offset") + F.col("rows") > lo))
    touched = panel.join(F.broadcast(days), "date")
    ranked = rank_within(touched, "date", [F.col("code").asc()], out="_in_day")
    pos = (F.col("row_offset") + F.col("_in_day")).cast("bigint")
    return (
        ranked.withColumn("position", pos)
        .where((F.col("position") >= lo) & (F.col("position") < hi))
        .select("position", "date", "code", "close")
    )


def _lowest_code(spark: SparkSession, data_dir: str) -> int | None:
    row = table(spark, data_dir, "stock_prices").agg(F.min("code").alias("c")).collect()[0]
    return row["c"]


def select_series(spark: SparkSession, data_dir: str, code: int | None = None) -> DataFrame:
    code = _lowest_code(spark, data_dir) if code is None else code
    cols = ("date", "code", "open", "high", "low", "close", "volume", "target")
    rows = pn.select_series(table(spark, data_dir, "stock_prices"), code)
    return pn.distinct_rows(rows.select("row_id", *cols)).select(*cols)


def update_series(spark: SparkSession, data_dir: str, code: int | None = None) -> DataFrame:
    code = _lowest_code(spark, data_dir) if code is None else code
    rows = table(spark, data_dir, "stock_prices").select("row_id", "date", "code", "expected_dividend")
    return pn.update_series(rows, code, "expected_dividend", 0.0)


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ("code", "date", "open", "high", "low", "close", "volume", "expected_dividend", "target")
    return pn.model_frame(bars(spark, data_dir, cols=cols))


def direction_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return pn.direction_label(bars(spark, data_dir, cols=("code", "date", "target")))


def latest_cross_section(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ("date", "code", "open", "high", "low", "close", "volume")
    rows = pn.distinct_rows(table(spark, data_dir, "supplemental_prices").select(*cols))
    newest = pn.latest_cross_section(rows)
    # one bar per code even if a code carries two differing bars that day
    return pn.dedup_bars(newest.withColumn("source_priority", F.lit(1)), ("code", "date")).select(*cols)


def trailing_days(spark: SparkSession, data_dir: str, n: int = 180) -> DataFrame:
    panel = bars(spark, data_dir, cols=("date", "code", "close", "target"))
    return pn.trailing_days(panel, n).select("date", "code", "close", "target")


def downcast_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return pn.downcast_types(table(spark, data_dir, "stock_prices"))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return pn.fill_missing(table(spark, data_dir, "secondary_prices"))


def append_feed_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    history = table(spark, data_dir, "supplemental_prices")
    feed = table(spark, data_dir, "daily_feed")
    cols = PANEL_COLUMNS + ["received_at"]
    return pn.append_batch(history, feed).select(*cols)


def _model_scores(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    preds = table(spark, data_dir, "predictions").where(F.col("model") == model)
    return latest_by_key(preds.select("date", "code", "prediction", "scored_at"), ("date", "code"))


def attach_predictions(spark: SparkSession, data_dir: str, model: str = "gbt_holdout") -> DataFrame:
    """Every bar with the latest stored prediction of ``model`` for it, or nulls."""
    panel = bars(spark, data_dir, cols=("code", "date", "close", "target"))
    block = _model_scores(spark, data_dir, model)
    return panel.join(block, ["code", "date"], "left").select(
        "code", "date", "close", "target", "prediction", "scored_at"
    )


def _training_cut(panel: DataFrame, pct: float = 80) -> DataFrame:
    cal = trading_calendar(panel, with_rows=False)
    return with_day_index(panel, cal).withColumn("_train", F.col("day_idx") <= cut_index(pct))


def target_mean_encode(spark: SparkSession, data_dir: str, pct: float = 80) -> DataFrame:
    """Each bar with its security's mean label over the training days (the first ``pct`` of the calendar)."""
    panel = bars(spark, data_dir, cols=("code", "date", "target"))
    tagged = _training_cut(panel, pct)
    means = agg.target_mean(tagged.where("_train")).select("code", F.col("target_mean").alias("s_avg"))
    return tagged.select("code", "date").join(means, "code", "left").select("code", "date", "s_avg")


def feed_truth_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published labels, one per (date, code); a non-null label wins over a null one."""
    truth = table(spark, data_dir, "feed_truth")
    pick = F.struct(F.col("target").isNotNull(), F.col("row_id"))
    return truth.groupBy("date", "code").agg(F.max_by("target", pick).alias("target"))


def feed_pairs(spark: SparkSession, data_dir: str, models: list[str] | None = None,
               keys=("model", "date", "code")) -> DataFrame:
    """Latest stored predictions on feed dates, each with its published label (0 if none)."""
    truth = feed_truth_by_key(spark, data_dir)
    feed_days = truth.select("date").distinct()
    preds = table(spark, data_dir, "predictions")
    if models is not None:
        preds = preds.where(F.col("model").isin(list(models)))
    # feed days are calendar-sized, so the semi join is broadcast
    preds = preds.join(F.broadcast(feed_days), "date", "left_semi")
    latest = latest_by_key(preds, keys)
    return latest.join(truth, ["date", "code"], "left").withColumn(
        "target", F.coalesce(F.col("target"), F.lit(0.0))
    )


def align_predictions(spark: SparkSession, data_dir: str, model: str = "gbt_holdout") -> DataFrame:
    pairs = feed_pairs(spark, data_dir, [model], keys=("model", "date", "code"))
    return pairs.select("date", "code", "prediction", "target")


def hermite_encoding(spark: SparkSession, data_dir: str, n: int = 115) -> DataFrame:
    panel = bars(spark, data_dir, cols=("code", "date", "target"))
    means = agg.target_mean(panel).select("code", F.col("target_mean").alias("s_avg"))
    return means.select("code", "s_avg", hermite_function("s_avg", n).alias(f"hermite_{n}"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = bars(spark, data_dir, cols=("code", "date", "target", "close", "volume"))
    return agg.correlation_matrix(panel, ("target", "close", "volume"))


def _robust(spark: SparkSession, data_dir: str, approximate: bool) -> DataFrame:
    panel = bars(spark, data_dir, cols=("code", "date", "close", "volume"))
    tagged = _training_cut(panel).persist()
    fit = tagged.where("_train")
    scaled = agg.robust_scale(tagged, fit, ("close", "volume"), approximate=approximate)
    return scaled.select("code", "date", "close_scaled", "volume_scaled")


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median/IQR scaling of close and volume with exact percentiles fitted on training days."""
    return _robust(spark, data_dir, approximate=False)


def robust_scale_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`robust_scale`, with percentiles from a mergeable sketch."""
    return _robust(spark, data_dir, approximate=True)


def best_params_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of each tuned setting: latest ``tuned_at``, trimmed, greatest value on ties."""
    tp = table(spark, data_dir, "tuned_params")
    trimmed = F.regexp_replace(F.col("value"), r"^\s+|\s+$", "")
    latest = tp.groupBy("model", "param").agg(F.max(F.struct(F.col("tuned_at"), trimmed.alias("v"))).alias("m"))
    return latest.select("model", "param", F.col("m.v").alias("value"), F.col("m.tuned_at").alias("tuned_at"))




def cross_security_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of labels between every pair of securities over their common labelled days."""
    from tickwise.operators.pairwise import pairwise_correlation

    return pairwise_correlation(bars(spark, data_dir, cols=("code", "date", "target")))
