"""Fundamentals of all runs, and history joined with what was known, against plain Python."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from stockyard.operators.as_of import with_latest_before
from stockyard.plans import fundamentals as PF
from stockyard.plans import history as PH
from tests.compare import assert_same, norm, spark_rows
from tests.conftest import data_dir
from tests.test_profiles import conform, has_required, latest, parse


def expected_snapshots(spark, dataset):
    symbols = {row.symbol for row in PH.history_symbol_set(spark, data_dir(dataset)).collect()}
    runs = {}
    for row in pq.read_table(os.path.join(data_dir(dataset), "profile_runs.parquet")).to_pylist():
        if row["symbol"] in symbols:
            runs.setdefault(row["run_date"], []).append(row)
    chosen = [(run, conform(row)) for run, rows in runs.items() for row in latest(rows) if has_required(parse(row["info"]))]
    return [(run, *values) for run, (values, bad) in chosen if not bad], [(run, bad) for run, (_, bad) in chosen if bad]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_history_holds_each_run_on_its_own(spark, dataset):
    name = f"runs_{dataset.replace('.', '_')}"
    good, bad = expected_snapshots(spark, dataset)
    assert_same(spark_rows(PF.financials_history(spark, data_dir(dataset), name)), Counter(map(norm, good)))
    assert spark.table(f"{name}.financials_history_rejects").count() == len(bad)


def test_runs_loaded_one_by_one_give_the_same_table(spark):
    snapshots = PF.snapshots_of_runs(spark, data_dir("sf0.01")).persist()
    runs = sorted({str(row.run_date) for row in snapshots.select("run_date").collect()})[:4]
    PF.write_runs(snapshots.where(snapshots.run_date.isin(runs)), runs, "runs_together")
    for run in [*reversed(runs), runs[1]]:
        PF.write_runs(snapshots.where(snapshots.run_date == run), [run], "runs_singly")
    assert spark_rows(spark.table("runs_singly.financials_history")) == spark_rows(spark.table("runs_together.financials_history"))


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_bars_get_the_latest_earlier_snapshot(spark, dataset):
    by_ticker = {}
    for row in sorted(expected_snapshots(spark, dataset)[0], key=lambda r: r[0]):
        by_ticker.setdefault(row[1], []).append(row)
    expected = Counter()
    for bar in PH.stock_history(spark, data_dir(dataset)).collect():
        known = [s for s in by_ticker.get(bar.symbol, []) if s[0] < bar.time]
        expected[norm((*bar, *((known[-1][0], *known[-1][2:]) if known else [None] * 12)))] += 1
    joined = PF.history_with_fundamentals(spark, data_dir(dataset))
    assert len(joined.columns) == 19
    assert_same(spark_rows(joined), expected)


def test_snapshots_are_taken_whole_and_null_keys_match_nothing(spark):
    rows = spark.createDataFrame([("A", 1), ("A", 2), ("A", 3), ("A", None), (None, 9)], "k string, `at` int")
    snapshots = spark.createDataFrame([("A", 1, 10), ("A", 2, None), (None, 1, 7), ("A", None, 8)], "k string, taken int, row int")
    found = with_latest_before(rows, snapshots, "k", "at", "taken").collect()
    assert Counter(map(tuple, found)) == Counter(
        [("A", 1, None, None), ("A", 2, 1, 10), ("A", 3, 2, None), ("A", None, None, None), (None, 9, None, None)])
