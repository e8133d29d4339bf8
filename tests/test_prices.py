"""Price files: columns go by name, and values that do not fit are an error."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from tickwise.plans.feature_jobs import wide_base
from tickwise.plans.model_jobs import model_path
from tickwise.schema import PRICE_SCHEMA
from tickwise.sources.prices import read_prices


COLUMNS = ("date", "code", "open", "close", "row_id")
SCHEMA = T.StructType([f for f in PRICE_SCHEMA.fields if f.name in COLUMNS])


def write(folder, name, text):
    with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
        f.write(text)
    return f"{folder}/{name}"


def test_csv_columns_are_matched_by_name(spark, scratch_dir):
    # invented bars
    a = write(scratch_dir, "a.csv", 'date,code,open,close,row_id\n2020-01-06,1301,10.5,NaN," A ""x"", é"\n')
    b = write(scratch_dir, "b.csv", 'close,note,row_id,date,open,code\n21.5,new,"",2020-01-06,,1332\n')
    rows = read_prices(spark, [a, b], SCHEMA).collect()
    found = sorted((r.code, r.open, str(r.close), r.row_id) for r in rows)
    assert found == [(1301, 10.5, "nan", ' A "x", é'), (1332, None, "21.5", "")]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_csv_values_are_refused(spark, scratch_dir, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        for line, told in (("2020-01-06,1301,1o.5,1,a", "open: '1o.5'"), ("2020-01-06,13.5,1,1,a", "code: '13.5'"), ("2020-01-06,1301,1", "alformed")):
            bad = write(scratch_dir, "bad.csv", f"date,code,open,close,row_id\n{line}\n")
            with pytest.raises(Exception, match=told):
                read_prices(spark, bad, SCHEMA).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_missing_columns_are_named(spark, scratch_dir):
    with pytest.raises(ValueError, match="row_id, close"):
        read_prices(spark, write(scratch_dir, "few.csv", "date,code,open\n2020-01-06,1301,1\n"), SCHEMA)
    spark.createDataFrame([(1,)], "code int").write.parquet(f"{scratch_dir}/few.parquet")
    with pytest.raises(ValueError, match="date"):
        read_prices(spark, f"{scratch_dir}/few.parquet", SCHEMA)


def test_models_are_stored_by_data_folder(spark):
    assert model_path(spark, "/a", "m") != model_path(spark, "/b", "m")
    assert model_path(spark, "/a/", "m") == model_path(spark, "/a", "m")


def test_research_features_hold_the_accumulation_line(spark):
    bars = [(1, f"2020-01-{d:02d}", 10.0, 12.0, 8.0, c, 100, 0.0) for d, c in ((6, 11.0), (7, 8.0), (8, 12.0))]
    frame = spark.createDataFrame(bars, "code int, date string, open double, high double, low double, close double, volume long, target double")
    frame = frame.withColumn("date", frame["date"].cast("date"))
    assert [r.ad for r in wide_base(frame).orderBy("date").collect()] == [50.0, -50.0, 50.0]
