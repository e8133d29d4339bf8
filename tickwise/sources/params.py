"""Store of tuned settings as ``(model, param, value)`` rows in JSON."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PARAMS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("param", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def params_frame(spark: SparkSession, model: str, params: Mapping[str, object]) -> DataFrame:
    rows = [(model, str(k), str(v)) for k, v in sorted(params.items())]
    return spark.createDataFrame(rows, PARAMS_SCHEMA)


def write_params(df: DataFrame, path: str) -> None:
    df.select("model", "param", "value").coalesce(1).write.mode("overwrite").json(path)


def read_params(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PARAMS_SCHEMA).json(path)
