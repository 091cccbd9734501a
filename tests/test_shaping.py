"""General shaping operators on small hand-built frames."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import types as T

from stockyard.operators import shaping as SH

FUND = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("beta", T.FloatType()),
                     T.StructField("employees", T.IntegerType())])


def test_conform_rejects_uncastable(spark):
    df = spark.createDataFrame([("A", "1", "10"), ("B", "n/a", "20"), ("C", "2.5", "3000000000")],
                               "ticker string, beta string, employees string")
    rows, rejects = SH.conform(df, FUND, on_error="reject")
    assert rows.schema == FUND
    assert [tuple(r) for r in rows.collect()] == [("A", 1.0, 10)]
    assert sorted((r["ticker"], r["columns"]) for r in rejects.collect()) == [
        ("B", "beta"), ("C", "employees")]


def test_conform_fails_by_default(spark):
    df = spark.createDataFrame([("B", "n/a", "20")], "ticker string, beta string, employees string")
    rows, _ = SH.conform(df, FUND)
    with pytest.raises(Exception):
        rows.collect()


def test_conform_empty_input(spark):
    rows, rejects = SH.conform(spark.createDataFrame([], "ticker string, beta string, employees string"),
                               FUND, on_error="reject")
    assert rows.count() == 0 and rows.schema == FUND and rejects.count() == 0


def test_normalize_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Total Revenue` int, `Net  Income` int, `BasicEPS` int")
    assert SH.normalize_columns(df).columns == ["total_revenue", "net_income", "basiceps"]
    clash = spark.createDataFrame([(1, 2)], "`Net Income` int, `Net_Income` int")
    with pytest.raises(ValueError, match="Net Income.*Net_Income"):
        SH.normalize_columns(clash)


def test_union_batches_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([("x", 1)], "v string, k int")
    assert SH.union_batches([a, b, a]).count() == 3


def test_prices_and_trading_date(spark):
    df = spark.createDataFrame([(1, 2, dt.datetime(2024, 10, 2, 2, 0))], "o int, v bigint, ts timestamp_ntz")
    out = SH.to_trading_date(SH.prices_to_double(df, ["o"]), "ts")
    assert dict(out.dtypes) == {"o": "double", "v": "bigint", "ts": "date"}
    assert out.first()["ts"] == dt.date(2024, 10, 1)


def test_infer_records(spark, scratch_dir):
    path = os.path.join(scratch_dir, "records.json")
    with open(path, "w") as handle:
        for row in ({"symbol": "A", "price": 1.5}, {"symbol": "B", "price": 2}):
            handle.write(json.dumps(row) + "\n")
    df = SH.infer_records(spark, path)
    assert dict(df.dtypes) == {"price": "double", "symbol": "string"}


def test_trading_date_same_in_any_session_zone(spark):
    from stockyard.functions.columns import trading_date
    rows = [(dt.datetime(2024, 3, 10, 6, 59),), (dt.datetime(2024, 3, 10, 7, 1),),
            (dt.datetime(2024, 11, 3, 4, 30),), (dt.datetime(2024, 11, 3, 5, 30),),
            (dt.datetime(2024, 10, 2, 2, 0),), (dt.datetime(2024, 3, 10, 4, 30),),
            (dt.datetime(2024, 11, 4, 4, 30),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    utc = [r[0] for r in df.select(trading_date("ts")).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = [r[0] for r in df.select(trading_date("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other == [dt.date(2024, 3, 10), dt.date(2024, 3, 10), dt.date(2024, 11, 3),
                            dt.date(2024, 11, 3), dt.date(2024, 10, 1), dt.date(2024, 3, 9),
                            dt.date(2024, 11, 3)]
