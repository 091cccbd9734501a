"""Profile jobs against a brute-force Python reading of the same JSON.

Python's json module accepts NaN, Infinity and -Infinity, like the jobs, so
it serves as an independent reference for kinds, spellings and casts.
"""

from __future__ import annotations

import json
import math
import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from stockyard.plans import fundamentals as PF
from tests.compare import assert_same, norm, spark_rows
from tests.conftest import data_dir

REQUIRED = ("trailingEps", "debtToEquity", "averageVolume")
FIELDS = [
    ("industry", "industry", "string"), ("sector", "sector", "string"),
    ("full_time_employees", "fullTimeEmployees", "int"), ("beta", "beta", "float"),
    ("market_cap", "marketCap", "bigint"), ("trailing_eps", "trailingEps", "float"),
    ("forward_eps", "forwardEps", "float"), ("first_trade_date", "firstTradeDateEpochUtc", "bigint"),
    ("earnings_per_share", "trailingEps", "float"), ("debt_to_equity", "debtToEquity", "float"),
    ("avg_volume", "averageVolume", "bigint"),
]
LIMITS = {"int": 2 ** 31, "bigint": 2 ** 63}


def load(dataset):
    return pq.read_table(os.path.join(data_dir(dataset), "profiles.parquet")).to_pylist()


def parse(info):
    if info is None:
        return None
    try:
        value = json.loads(info)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def kind(value):
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "number"
    if isinstance(value, str):
        return "string"
    return "array" if isinstance(value, list) else "object"


def cast(value, spark_type):
    """(value, wrong kind?) for one output column."""
    if value is None:
        return None, False
    if spark_type == "string":
        return (value, False) if isinstance(value, str) else (None, True)
    if spark_type == "float":
        if kind(value) in ("integer", "number") and math.isfinite(value):
            return float(np.float32(value)), False
        return None, True
    if kind(value) == "integer" and -LIMITS[spark_type] <= value < LIMITS[spark_type]:
        return value, False
    return None, True


def latest(rows):
    best = {}
    for row in rows:
        current = best.get(row["symbol"])
        if current is None or row["fetched_at"] > current["fetched_at"]:
            best[row["symbol"]] = row
    return list(best.values())


def has_required(obj):
    return obj is not None and all(obj.get(k) is not None for k in REQUIRED)


def conform(row):
    obj = parse(row["info"])
    values, bad = [row["symbol"]], []
    for column, key, spark_type in FIELDS:
        value, wrong = cast(obj.get(key), spark_type)
        values.append(value)
        if wrong:
            bad.append(column)
    return tuple(values), sorted(bad)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_require_profile_keys(spark, dataset):
    expected = Counter(norm((r["symbol"], r["fetched_at"], r["info"]))
                       for r in load(dataset) if has_required(parse(r["info"])))
    assert_same(spark_rows(PF.require_profile_keys(spark, data_dir(dataset))), expected)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_project_fundamentals(spark, dataset):
    expected = Counter()
    for row in latest(load(dataset)):
        if has_required(parse(row["info"])):
            values, bad = conform(row)
            if not bad:
                expected[norm(values)] += 1
    assert_same(spark_rows(PF.project_fundamentals(spark, data_dir(dataset))), expected)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_conform_financials_keeps_repeats(spark, dataset):
    expected = Counter()
    for row in load(dataset):
        if has_required(parse(row["info"])):
            values, bad = conform(row)
            if not bad:
                expected[norm(values)] += 1
    assert_same(spark_rows(PF.conform_financials(spark, data_dir(dataset))), expected)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_extract_profile_fields(spark, dataset):
    def text(value):
        if value is None:
            return None
        if isinstance(value, str):
            return value
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    expected = Counter()
    for row in load(dataset):
        obj = parse(row["info"]) or {}
        expected[norm((row["symbol"], row["fetched_at"],
                       *[text(obj.get(k)) for k in ("sector", "industry", "marketCap")]))] += 1
    assert_same(spark_rows(PF.extract_profile_fields(spark, data_dir(dataset))), expected)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_profile_quarantine(spark, dataset):
    expected = Counter()
    for row in load(dataset):
        info = row["info"]
        if info is None:
            reason = "null"
        else:
            try:
                value = json.loads(info)
                reason = "not_object" if not isinstance(value, dict) else ("empty" if not value else None)
            except ValueError:
                reason = "invalid_json"
        if reason:
            expected[norm((row["symbol"], row["fetched_at"], reason))] += 1
    assert_same(spark_rows(PF.profile_quarantine(spark, data_dir(dataset))), expected)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_profile_key_coverage(spark, dataset):
    present, non_null = Counter(), Counter()
    for row in latest(load(dataset)):
        obj = parse(row["info"])
        for key, value in (obj or {}).items():
            present[key] += 1
            non_null[key] += value is not None
    expected = Counter((k, present[k], non_null[k]) for k in present)
    assert_same(spark_rows(PF.profile_key_coverage(spark, data_dir(dataset))), expected)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_infer_profile_schema(spark, dataset):
    kinds, rows = {}, Counter()
    for row in load(dataset):
        for key, value in (parse(row["info"]) or {}).items():
            kinds.setdefault(key, set())
            if value is not None:
                kinds[key].add(kind(value))
                rows[key] += 1

    def widen(found):
        if not found:
            return "STRING"
        if found == {"integer"}:
            return "BIGINT"
        if found <= {"integer", "number"}:
            return "DOUBLE"
        single = {"boolean": "BOOLEAN", "array": "ARRAY", "object": "STRUCT"}
        if len(found) == 1 and next(iter(found)) in single:
            return single[next(iter(found))]
        return "STRING"
    expected = Counter((k, widen(v), rows[k]) for k, v in kinds.items())
    assert_same(spark_rows(PF.infer_profile_schema(spark, data_dir(dataset))), expected)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_read_profiles_maps(spark, dataset):
    def text(value):
        if value is None:
            return None
        if isinstance(value, str):
            return value
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    expected = Counter()
    for row in load(dataset):
        obj = parse(row["info"])
        mapped = None if obj is None else {k: text(v) for k, v in obj.items()}
        expected[norm((row["symbol"], row["fetched_at"], mapped))] += 1
    assert_same(spark_rows(PF.read_profiles(spark, data_dir(dataset))), expected)


def history_symbols(spark, dataset):
    from stockyard.plans import history as PH
    return {r["symbol"] for r in PH.stock_history(spark, data_dir(dataset)).select("symbol").collect()}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_financials_rejects_and_gap_report(spark, dataset):
    symbols = history_symbols(spark, dataset)
    chosen = {r["symbol"]: r for r in latest([r for r in load(dataset) if r["symbol"] in symbols])}
    rejects, reasons, with_financials = Counter(), {}, set()
    for symbol in symbols:
        row = chosen.get(symbol)
        if row is None:
            reasons[symbol] = "no_profile"
            continue
        obj = parse(row["info"])
        if obj is None:
            reasons[symbol] = "bad_json"
        elif not has_required(obj):
            reasons[symbol] = "missing_key"
        else:
            _, bad = conform(row)
            if bad:
                reasons[symbol] = "reject"
                rejects[norm((symbol, ",".join(bad), row["info"]))] += 1
            else:
                with_financials.add(symbol)
    assert_same(spark_rows(PF.financials_rejects(spark, data_dir(dataset))), rejects)
    cells = pq.read_table(os.path.join(data_dir(dataset), "statement_cells.parquet")).to_pylist()
    with_cells = {c["symbol"] for c in cells}
    expected = Counter()
    for symbol in symbols:
        no_fin, no_st = symbol not in with_financials, symbol not in with_cells
        if no_fin or no_st:
            expected[(symbol, no_fin, no_st, reasons.get(symbol))] += 1
    assert_same(spark_rows(PF.fundamentals_gap_report(spark, data_dir(dataset))), expected)
