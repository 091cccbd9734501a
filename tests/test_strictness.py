"""Profiles that are not one valid JSON object, and staged loads on days without data."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from stockyard.operators import fundamentals as Fu
from stockyard.plans import stages
from tests.conftest import data_dir

GOOD = '{"trailingEps": 1.5, "debtToEquity": 2.5, "averageVolume": 100}'
#: Deliberately broken copies of it, made up for the test.
BROKEN = [GOOD.replace('"', "'"), GOOD + " junk", GOOD + GOOD, GOOD + "}", GOOD + "]", GOOD[:-1], GOOD + ",", ""]


def test_only_whole_valid_objects_give_fundamentals(spark):
    day = dt.datetime(2024, 1, 2)
    rows = [(f"S{i}", day, info) for i, info in enumerate([GOOD, f" {GOOD}\n", *BROKEN])]
    profiles = spark.createDataFrame(rows, "symbol string, fetched_at timestamp_ntz, info string")
    found, rejects = Fu.fundamentals(profiles)
    assert found.count() == 2 and rejects.count() == 0
    assert {row.symbol for row in Fu.profile_quarantine(profiles).collect()} == {f"S{i}" for i in range(2, len(rows))}


def test_objects_that_repeat_a_key_are_valid_everywhere(spark):
    day = dt.datetime(2024, 1, 2)
    # Made up for the test: a key given twice, on top and inside a value that no column needs.
    infos = [GOOD[:-1] + ', "trailingEps": 3.5}', GOOD[:-1] + ', "officers": {"age": 1, "age": 2}}', '{"a": 1, "a": 2}']
    rows = [(f"S{i}", day, info) for i, info in enumerate([*infos, " {} ", "null", ' [{"a": 1, "a": 2}]'])]
    profiles = spark.createDataFrame(rows, "symbol string, fetched_at timestamp_ntz, info string")
    found, _ = Fu.fundamentals(profiles)
    assert {row.ticker: row.trailing_eps for row in found.collect()} == {"S0": 3.5, "S1": 1.5}
    assert {row.symbol: row.reason for row in Fu.profile_quarantine(profiles).collect()} == {
        "S3": "empty", "S4": "not_object", "S5": "not_object"}
    assert {row.symbol: row.profile_reason for row in Fu.profile_reason(profiles).collect()} == {
        "S0": None, "S1": None, "S2": "missing_key", "S3": "missing_key", "S4": "bad_json", "S5": "bad_json"}


@pytest.mark.parametrize("empty", [("trades",), ("assets", "trades", "bar_pages", "profiles", "statement_cells")])
def test_staged_load_counts_tables_on_a_day_without_data(spark, scratch_dir, empty):
    folder = os.path.join(scratch_dir, f"without_{len(empty)}")
    for table in ("assets", "trades", "bar_pages", "profiles", "statement_cells"):
        rows = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet"))
        (rows.limit(0) if table in empty else rows).write.parquet(f"{folder}/{table}.parquet")
    counts: dict[str, int] = {}
    stages.run_stages(spark, folder, database=f"quiet_{len(empty)}", counts=counts)
    assert counts["priced"] == counts["screened"] == counts["bars"] == counts["financials"] == 0
    assert (counts["eligible"] > 0) == ("assets" not in empty)
    assert spark.table(f"quiet_{len(empty)}.financials_rejects").count() == 0
