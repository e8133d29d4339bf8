"""Declared schemas and column names of the price panel and its side tables."""

from __future__ import annotations

from pyspark.sql import types as T

KEYS = ("code", "date")
PRICE_COLUMNS = ("open", "high", "low", "close")

PRICE_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("adjustment_factor", T.DoubleType()),
        T.StructField("expected_dividend", T.DoubleType()),
        T.StructField("supervision_flag", T.BooleanType()),
        T.StructField("target", T.DoubleType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [f for f in PRICE_SCHEMA.fields if f.name != "target"]
    + [T.StructField("received_at", T.TimestampType())]
)

TRUTH_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("target", T.DoubleType()),
    ]
)

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

TUNED_PARAMS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("param", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("tuned_at", T.TimestampType()),
    ]
)

BLEND_WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

RANKING_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "stock_prices": PRICE_SCHEMA,
    "secondary_prices": PRICE_SCHEMA,
    "supplemental_prices": PRICE_SCHEMA,
    "daily_feed": FEED_SCHEMA,
    "feed_truth": TRUTH_SCHEMA,
    "predictions": PREDICTION_SCHEMA,
    "tuned_params": TUNED_PARAMS_SCHEMA,
    "blend_weights": BLEND_WEIGHTS_SCHEMA,
}
