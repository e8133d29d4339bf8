"""CSV files read by column name, with every value checked against its column's type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def require_columns(present: list[str], schema: T.StructType, path: str) -> None:
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{path} lacks the column{'s' * (len(missing) > 1)} {', '.join(missing)}")


def checked_value(field: T.StructField, path: str) -> Column:
    """The text column as ``field``'s type; a text that doesn't fit is an error, whatever the session's ANSI mode."""
    raw = F.col(field.name)
    value = raw.try_cast(field.dataType)
    told = F.concat(F.lit(f"{path}, column {field.name}: '"), raw, F.lit(f"' is no {field.dataType.simpleString()}"))
    return F.when(raw.isNotNull() & value.isNull(), F.raise_error(told).cast(field.dataType)).otherwise(value).alias(field.name)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` from a CSV file, or a folder of files, with a header line.

    Columns are found by name, so their order is free and other columns are
    ignored. A missing column, a line with too many or too few values, a file of
    a folder whose header differs, and a value that isn't of its column's type
    are errors. An empty field is null and ``""`` an empty text. Quotes are
    doubled inside quoted text. A value can't hold a line end, so that large
    files can be split over many tasks.
    """
    # with a null value that no text equals, an empty field stays apart from ""
    reader = spark.read.option("nullValue", "\u0000").option("header", True).option("escape", '"').option("mode", "FAILFAST")
    header = reader.csv(path).columns
    require_columns(header, schema, path)
    text = T.StructType([T.StructField(name, T.StringType()) for name in header])
    rows = reader.schema(text).option("enforceSchema", False).option("columnPruning", False).csv(path)
    return rows.select(*[checked_value(f, path) for f in schema.fields])
