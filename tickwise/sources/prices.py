"""Price files in CSV or Parquet, chosen by file name, read with a declared schema."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.schema import PRICE_SCHEMA, TABLE_SCHEMAS
from tickwise.session import materialize
from tickwise.sources.csv_files import read_csv, require_columns

PARQUET_SUFFIXES = (".parquet", ".gzip")


def is_parquet_name(path: str) -> bool:
    """Names ending in .parquet or .gzip, in any case, are Parquet; others CSV."""
    return path.rstrip("/").lower().endswith(PARQUET_SUFFIXES)


def conform(df: DataFrame, schema: T.StructType, path: str) -> DataFrame:
    """The columns of the declared schema, cast to its types; a missing one is an error that names it."""
    require_columns(df.columns, schema, path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_prices(
    spark: SparkSession, paths: str | Iterable[str], schema: T.StructType = PRICE_SCHEMA
) -> DataFrame:
    """Read one or many price files into one DataFrame with the declared schema.

    Columns are matched by name, so files may order them differently. A missing
    column is an error, and so is a CSV value that doesn't fit its column's
    type (see :func:`tickwise.sources.csv_files.read_csv`).
    """
    if isinstance(paths, str):
        paths = [paths]
    paths = list(paths)
    frames = [
        conform(spark.read.parquet(path), schema, path) if is_parquet_name(path) else read_csv(spark, path, schema)
        for path in paths
    ]
    if not frames:
        raise ValueError("no price files given")
    return reduce(DataFrame.unionByName, frames)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a folder holding one ``<name>.parquet`` per table."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return read_prices(spark, path, schema)


def write_panel(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a bar panel partitioned by date, each date's file ordered by code.

    Date partitions let later jobs prune by day range; dynamic partition
    overwrite replaces only the dates present in ``df``. A range partitioning
    on (date, code) splits a day's cross-section, which grows with the number
    of securities, over several tasks instead of one task per date.
    """
    (
        df.repartitionByRange("date", "code")
        .sortWithinPartitions("date", "code")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def merge_panel(spark: SparkSession, bars: DataFrame, path: str) -> None:
    """Add the bars whose (code, date) the panel table at ``path`` lacks; its own rows stay as they are.

    Only the dates of ``bars`` are read and rewritten, so the cost follows the
    new bars and not the length of the history. Merging the same bars again
    changes nothing. The new state of those dates is staged in the shared
    checkpoint folder first, as a table can't be read while it is replaced.
    """
    dates = [r["date"] for r in bars.select("date").distinct().collect()]
    stored = spark.read.parquet(path).where(F.col("date").isin(dates))
    new = bars.join(stored.select("code", "date"), ["code", "date"], "left_anti")
    write_panel(materialize(stored.unionByName(new.select(stored.columns))), path)
