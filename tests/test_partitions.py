"""Tables replaced partition by partition, and put back to an earlier load."""

from __future__ import annotations

import pytest

from stockyard.sources import tables
from tests.compare import spark_rows


def rows_of(spark, name):
    return sorted(tuple(row) for row in spark.table(name).collect())


def test_partitions_are_replaced_alone_in_any_order(spark):
    def load(name, *days):
        rows = [(day, f"{day}-{i}") for day in days for i in range(2)]
        frame = spark.createDataFrame(rows, "day string, v string")
        tables.replace_partitions(frame, name, "day", list(days))

    load("parts.once", "mon", "tue", "wed")
    for day in ("wed", "mon", "tue", "mon"):
        load("parts.singly", day)
    assert rows_of(spark, "parts.singly") == rows_of(spark, "parts.once")

    before = tables.stored_partitions(spark, "parts.once")
    tables.replace_partitions(spark.createDataFrame([], "day string, v string"), "parts.once", "day", ["tue"])
    after = tables.stored_partitions(spark, "parts.once")
    assert after == {day: before[day] for day in ("mon", "wed")}  # the others were not written again
    assert {day for day, _ in rows_of(spark, "parts.once")} == {"mon", "wed"}
    assert tables.read_partitions(spark, "parts.once", ["mon", "tue"]).count() == 2
    with pytest.raises(ValueError, match="not to be replaced"):
        tables.replace_partitions(spark.createDataFrame([("thu", "x")], "day string, v string"), "parts.once", "day", ["fri"])
    tables.replace_partitions(spark.createDataFrame([], "day string, v string"), "parts.once", "day", ["mon", "wed"])
    assert rows_of(spark, "parts.once") == [] and spark.table("parts.once").columns == ["day", "v"]


def test_previous_load_comes_back_and_forth(spark):
    name = "parts.loads"
    good = spark.createDataFrame([(1, "it's"), (2, None)], "k int, v string")
    tables.overwrite_table(good, name)
    with pytest.raises(ValueError, match="no previous load"):
        tables.restore_previous(spark, name)
    assert spark_rows(spark.table(name)) == spark_rows(good)
    bad = spark.createDataFrame([(1,)], "k int")
    tables.overwrite_table(bad, name, partition="k")
    tables.restore_previous(spark, name)
    assert spark_rows(spark.table(name)) == spark_rows(good)
    tables.restore_previous(spark, name)
    assert spark_rows(spark.table(name)) == spark_rows(bad)


def test_split_without_rows_gives_empty_tables(spark):
    empty = spark.createDataFrame([], "k int, outcome string")
    tables.overwrite_split(empty, "outcome", {"parts.passed": ("pass", ["k"]), "parts.failed": ("fail", ["k"])})
    assert spark.table("parts.failed").columns == ["k"] and spark.table("parts.failed").count() == 0


def test_each_part_of_a_split_is_written_by_itself(spark):
    rows = spark.range(10).selectExpr("id k", "id * 2 v", "if(id < 7, 'pass', 'fail') outcome")
    written = tables.overwrite_split(rows, "outcome", {"parts.good": ("pass", ["k", "v"]), "parts.bad": ("fail", ["k"])})
    assert {name: result.rows for name, result in written.items()} == {"parts.good": 7, "parts.bad": 3}
    for name, result in written.items():
        stored = spark.read.parquet(result.location)
        assert stored.columns == spark.table(name).columns and stored.count() == result.rows
