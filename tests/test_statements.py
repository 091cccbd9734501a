"""Wide statement tables against a brute-force pivot of the raw cells."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Row

from stockyard.functions.columns import normalize_name
from stockyard.operators import statements as S
from stockyard.plans import history as PH
from stockyard.plans import statements as PS
from stockyard.schemas import STATEMENT_TABLES
from tests.compare import assert_same, norm, spark_rows
from tests.conftest import data_dir


def cells(dataset):
    return pq.read_table(os.path.join(data_dir(dataset), "statement_cells.parquet")).to_pylist()


def wide_reference(rows, statement, symbols=None):
    """(columns, Counter of rows) of one statement's wide table."""
    picked = [r for r in rows if r["statement"] == statement
              and (symbols is None or r["symbol"] in symbols)]
    names = sorted({normalize_name(r["item"]) for r in picked})
    table = {}
    for r in picked:
        key = (r["symbol"], r["period_end"])
        table.setdefault(key, {})
        value = r["value"]
        if value is not None and not math.isnan(value):
            table[key][normalize_name(r["item"])] = value
    out = Counter(norm((period, *[vals.get(n) for n in names], symbol))
                  for (symbol, period), vals in table.items())
    return ["index", *names, "ticker"], out


def history_symbols(spark, dataset):
    return {r["symbol"] for r in PH.stock_history(spark, data_dir(dataset)).select("symbol").collect()}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("statement", ["income", "balance", "cash_flow"])
def test_transpose_matches_brute_force(spark, dataset, statement):
    df = PS.transpose_statements(spark, data_dir(dataset), statement)
    columns, expected = wide_reference(cells(dataset), statement)
    assert df.columns == columns
    assert dict(df.dtypes)["index"] == "date"
    assert_same(spark_rows(df), expected)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_load_quarterly_tables_and_counts(spark, dataset):
    counts = {r["table_name"]: r["row_count"]
              for r in PS.load_quarterly_financials(spark, data_dir(dataset)).collect()}
    symbols = history_symbols(spark, dataset)
    for statement, table in STATEMENT_TABLES.items():
        columns, expected = wide_reference(cells(dataset), statement, symbols)
        stored = spark.table(f"bronze.{table}")
        assert_same(spark_rows(stored, columns), expected, table)
        assert counts[table] == sum(expected.values())


def test_union_and_unpivot_are_consistent(spark):
    base = data_dir("sf0.01")
    union = PS.union_aligned_statements(spark, base)
    assert union.columns[:2] == ["index", "statement"] and union.columns[-1] == "ticker"
    assert union.columns[2:-1] == sorted(union.columns[2:-1])
    wide = PS.wide_history_tables(spark, base)
    assert union.count() == sum(df.count() for df in wide.values())
    # the unpivot law: it equals the distinct non-null cells of history symbols
    symbols = history_symbols(spark, "sf0.01")
    expected = Counter()
    seen = set()
    for r in cells("sf0.01"):
        key = (r["symbol"], r["statement"], r["period_end"], r["item"])
        if r["symbol"] in symbols and key not in seen and r["value"] is not None \
                and not math.isnan(r["value"]):
            seen.add(key)
            expected[norm((r["statement"], r["symbol"], r["period_end"],
                           normalize_name(r["item"]), r["value"]))] += 1
    assert_same(spark_rows(PS.unpivot_wide_statements(spark, base)), expected)


def test_evolve_statement_schema_keeps_vanished_columns(spark):
    base = data_dir("sf0.01")
    stored = PS.evolve_statement_schema(spark, base)
    symbols = history_symbols(spark, "sf0.01")
    rows = cells("sf0.01")
    early = [r for r in rows if r["period_end"].isoformat() < "2024-07-01"]
    late = [r for r in rows if r["period_end"].isoformat() >= "2024-07-01"]
    first_cols, _ = wide_reference(early, "income", symbols)
    second_cols, expected = wide_reference(late, "income", symbols)
    union = sorted(set(first_cols[1:-1]) | set(second_cols[1:-1]))
    assert stored.columns == ["index", *union, "ticker"]
    assert_same(spark_rows(stored, second_cols), expected)
    for column in set(union) - set(second_cols):
        assert stored.where(stored[f"`{column}`"].isNotNull()).count() == 0


def test_label_collision_fails_naming_both(spark):
    # made-up cells for the test
    rows = [Row(symbol="A", statement="income", period_end=None, item="Net Income", value=1.0),
            Row(symbol="A", statement="income", period_end=None, item="Net_Income", value=2.0)]
    df = spark.createDataFrame(rows, "symbol string, statement string, period_end date, item string, value double")
    with pytest.raises(S.LabelCollisionError, match="Net Income.*Net_Income"):
        S.transpose_statements(df, "income")


def test_reserved_name_fails(spark):
    rows = [Row(symbol="A", statement="income", period_end=None, item="Ticker", value=1.0)]
    df = spark.createDataFrame(rows, "symbol string, statement string, period_end date, item string, value double")
    with pytest.raises(S.LabelCollisionError, match="ticker"):
        S.transpose_statements(df, "income")


def test_normalize_examples(spark):
    labels = ["Total Revenue", "Net  Income", "A _ B", "BasicEPS", " Lead", "R&D.Cost"]
    df = spark.createDataFrame([(x,) for x in labels], "item string")
    got = [r[0] for r in df.select(S.normalize_label("item")).collect()]
    assert got == ["total_revenue", "net_income", "a_b", "basiceps", "_lead", "r&d.cost"]


@given(st.text(alphabet=st.sampled_from("aB _.-–é"), max_size=12))
def test_normalize_is_idempotent_and_spaceless(label):
    once = normalize_name(label)
    assert normalize_name(once) == once
    assert " " not in once
    assert not re.search("__", once)
