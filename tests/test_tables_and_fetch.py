"""Safe table replacement, schema evolution, upserts and per-key fetching."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.operators import fetch as FE
from stockyard.sources import tables


def test_failed_write_keeps_previous_table(spark):
    tables.overwrite_table(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"),
                           "bronze.safe_demo")
    failing = spark.range(10).select(
        F.col("id").cast("int").alias("k"),
        F.when(F.col("id") == 7, F.raise_error(F.lit("task failed on purpose")))
        .otherwise(F.lit("x")).alias("v"))
    with pytest.raises(Exception, match="task failed on purpose"):
        tables.overwrite_table(failing, "bronze.safe_demo")
    assert sorted(r["k"] for r in spark.table("bronze.safe_demo").collect()) == [1, 2]


def test_empty_result_refused_unless_allowed(spark):
    tables.overwrite_table(spark.createDataFrame([(1,)], "k int"), "bronze.empty_demo")
    empty = spark.createDataFrame([], "k int")
    with pytest.raises(ValueError, match="empty"):
        tables.overwrite_table(empty, "bronze.empty_demo")
    assert spark.table("bronze.empty_demo").count() == 1
    tables.overwrite_table(empty, "bronze.empty_demo", allow_empty=True)
    assert spark.table("bronze.empty_demo").count() == 0


def test_schema_evolution_adds_and_keeps_columns(spark):
    tables.overwrite_table(spark.createDataFrame([(1, 10)], "a int, b int"), "bronze.evolve_demo")
    tables.overwrite_table(spark.createDataFrame([(2, 20)], "a int, c int"), "bronze.evolve_demo",
                           evolve=True)
    stored = spark.table("bronze.evolve_demo")
    assert stored.columns == ["a", "c", "b"]
    assert [tuple(r) for r in stored.collect()] == [(2, 20, None)]
    with pytest.raises(TypeError, match="a \\(int -> string\\)"):
        tables.overwrite_table(spark.createDataFrame([("x",)], "a string"), "bronze.evolve_demo",
                               evolve=True)


def test_upsert_is_idempotent(spark):
    stored = spark.createDataFrame([("A", 1, 1.0), ("A", 2, 2.0), ("B", 1, 3.0)], "s string, d int, x double")
    updates = spark.createDataFrame([("A", 2, 9.0), ("C", 1, 4.0)], "s string, d int, x double")
    once = tables.upsert(stored, updates, ["s", "d"])
    twice = tables.upsert(once, updates, ["s", "d"])
    expected = {("A", 1, 1.0), ("A", 2, 9.0), ("B", 1, 3.0), ("C", 1, 4.0)}
    assert {tuple(r) for r in once.collect()} == expected == {tuple(r) for r in twice.collect()}


SCHEMA = T.StructType([T.StructField("value", T.IntegerType())])


def provider(symbol):
    """Made-up provider: fails for one symbol."""
    if symbol == "BAD":
        raise LookupError("no data")
    return [{"value": len(symbol)}]


@pytest.fixture(scope="module")
def keys(spark):
    return spark.createDataFrame([("AA",), ("BAD",), ("CCCC",), ("AA",)], "symbol string")


def test_fetch_policies(keys):
    fetched = FE.fetch_by_key(keys, provider, SCHEMA, partitions=2).persist()
    rows, errors = FE.split_failures(fetched, "skip")
    assert {tuple(r) for r in rows.collect()} == {("AA", 2), ("CCCC", 4)}
    assert [r["symbol"] for r in errors.collect()] == ["BAD"]
    rows, errors = FE.split_failures(fetched, "null")
    assert {tuple(r) for r in rows.collect()} == {("AA", 2), ("CCCC", 4), ("BAD", None)}
    assert errors.count() == 1
    rows, _ = FE.split_failures(fetched, "fail")
    with pytest.raises(Exception, match="fetch failed for BAD"):
        rows.collect()


class MadeUpClock:
    """Time that passes only when someone sleeps; tasks see it as it was when their batch began."""

    def __init__(self):
        self.now = 1_700_000_000.0

    def __call__(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


def test_all_batches_and_restarts_share_one_budget(spark, scratch_dir):
    path, clock = os.path.join(scratch_dir, "fetch_ledger"), MadeUpClock()
    many = spark.range(25).select(F.concat(F.lit("S"), F.col("id").cast("string")).alias("symbol"), F.col("id").alias("size"))

    def only_even(symbol, size):
        """Made-up provider: it has nothing for odd numbers."""
        return [{"value": size}] if size % 2 == 0 else []

    budget = {"partitions": 3, "max_calls": 4, "per_seconds": 60, "clock": clock, "sleep": clock.sleep}
    stopped = FE.fetch_into(many, only_even, SCHEMA, path, stop_after=2, **budget)
    assert stopped.count() <= 8
    clock.sleep(1)
    rows = FE.fetch_into(many, only_even, SCHEMA, path, **budget).collect()
    FE.fetch_into(many, only_even, SCHEMA, path, **budget)
    assert sorted(row["value"] for row in rows) == list(range(0, 25, 2))
    calls = FE.read_ledger(spark, path, SCHEMA).collect()
    assert sorted(call["symbol"] for call in calls) == sorted(f"S{i}" for i in range(25))  # each once, answered or not
    times = sorted(call["called_at"] for call in calls)
    assert all((later - earlier).total_seconds() >= 60 for earlier, later in zip(times, times[4:]))


def test_batches_of_several_rounds_keep_the_budget_and_read_the_keys_once(spark, scratch_dir):
    path, clock = os.path.join(scratch_dir, "fetch_rounds"), MadeUpClock()
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    many = spark.range(0, 90, 1, 3).selectExpr("concat('S', id) symbol").mapInPandas(counted, "symbol string")
    budget = {"partitions": 3, "max_calls": 7, "per_seconds": 60, "clock": clock, "sleep": clock.sleep}
    FE.fetch_into(many.where("symbol < 'S2'"), provider, SCHEMA, path, stop_after=1, **budget)
    before = computed.value
    FE.fetch_into(many, provider, SCHEMA, path, rounds=5, **budget)
    assert computed.value - before == 90
    calls = FE.read_ledger(spark, path, SCHEMA).collect()
    assert sorted(call["symbol"] for call in calls) == sorted(f"S{i}" for i in range(90))
    times = sorted(call["called_at"] for call in calls)
    assert all((later - earlier).total_seconds() >= 60 for earlier, later in zip(times, times[7:]))
    assert len(spark.read.parquet(path).inputFiles()) <= 15  # three tasks, five batches


def test_history_merge_is_idempotent(spark):
    from stockyard.operators import bars as B
    from stockyard.operators import universe as U
    from stockyard.plans import history as PH
    from stockyard.plans.landing import Landing
    from tests.compare import spark_rows
    from tests.conftest import data_dir

    base = data_dir("sf0.01")
    merged = spark_rows(PH.merge_stock_history(spark, base, database="merge_demo"))
    land = Landing(spark, base)
    newer = B.stock_history(U.ticker_info(land.assets, land.trades),
                            land.bar_pages.where(F.col("fetched_at") >= F.lit(PH.MERGE_INITIAL_CUTOFF).cast("timestamp_ntz")))
    PH.merge_into_history(spark, newer, database="merge_demo")
    assert spark_rows(spark.table("merge_demo.stock_history")) == merged
    assert merged == spark_rows(PH.stock_history(spark, base))
