"""Physical plans: no Python evaluation, no cartesian products, pruned and filtered scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from stockyard.operators.bars import stock_history_from_trades
from stockyard.plans import fundamentals as PF
from stockyard.plans import history as PH
from stockyard.plans import quality as PQ
from stockyard.plans import statements as PS
from stockyard.plans import universe as PU
from stockyard.plans.landing import Landing
from tests.conftest import data_dir

JOBS = {
    "latest_trade_price": PU.latest_trade_price,
    "ticker_info": PU.ticker_info,
    "ticker_info_drop_report": PU.ticker_info_drop_report,
    "daily_bars_from_trades": PH.daily_bars_from_trades,
    "stock_history": PH.stock_history,
    "history_coverage": PH.history_coverage,
    "screened_without_history": PH.screened_without_history,
    "project_fundamentals": PF.project_fundamentals,
    "financials_rejects": PF.financials_rejects,
    "fundamentals_gap_report": PF.fundamentals_gap_report,
    "statement_item_catalog": PS.statement_item_catalog,
    "statement_period_coverage": PS.statement_period_coverage,
    "duplicate_bar_report": PQ.duplicate_bar_report,
    "bar_page_chain_check": PQ.bar_page_chain_check,
    "reconcile_bars_with_trades": PQ.reconcile_bars_with_trades,
    "approx_trade_price_quantiles": PQ.approx_trade_price_quantiles,
}

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_stays_in_the_jvm_without_cartesian_joins(spark, name):
    text = plan_text(JOBS[name](spark, data_dir("sf0.001")))
    assert not [op for op in FORBIDDEN if op in text], text


def test_raw_trades_are_never_shuffled_by_symbol_alone(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    land = Landing(spark, data_dir("sf0.001"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        priced = plan_text(PU.ticker_info(spark, data_dir("sf0.001")))
        rolled = plan_text(stock_history_from_trades(PU.ticker_info(spark, data_dir("sf0.001")), land.trades))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    keys = re.compile(r"Left keys \[(\d+)\]: .*\nRight keys .*\nJoin type: LeftSemi")
    assert keys.findall(priced) == []
    assert keys.findall(rolled) == ["2"]


def read_schemas(text):
    return [line for line in text.splitlines() if line.startswith("ReadSchema")]


def test_trade_scan_reads_only_needed_columns(spark):
    schemas = read_schemas(plan_text(PU.latest_trade_price(spark, data_dir("sf0.001"))))
    assert schemas == ["ReadSchema: struct<trade_id:bigint,symbol:string,ts:timestamp_ntz,price:double>"]


def test_history_scan_skips_unused_bar_fields(spark):
    text = plan_text(PH.stock_history(spark, data_dir("sf0.001")))
    bar_scans = [s for s in read_schemas(text) if "bars:" in s]
    assert bar_scans and all("n:bigint" not in s and "vw:double" not in s for s in bar_scans)
    assert "EqualTo(status,active)" in text


def test_history_symbols_never_explode_bars(spark):
    text = plan_text(PF.project_fundamentals(spark, data_dir("sf0.001")))
    assert "Generate" not in text
    text = plan_text(PS.statements_for_history_symbols(spark, data_dir("sf0.001")))
    assert "Generate" not in text
    assert all("o:double" not in s for s in read_schemas(text))


def test_profiles_parsed_once_per_row(spark):
    text = plan_text(PF.project_fundamentals(spark, data_dir("sf0.001")))
    lines = [line for line in text.splitlines() if "from_json(" in line]
    # one operator parses, into one struct of variants and one of texts, each over all keys
    assert len(lines) == 1
    parses = [part.split("StructField(end,")[0] for part in lines[0].split("from_json(")[1:]]
    # the wrapper's one field, and the ten keys inside it
    assert len(set(parses)) == 2 and all(p.count("StructField(") == 1 + 10 for p in parses), parses


def test_statement_scan_pushes_the_statement_filter(spark):
    text = plan_text(PS.transpose_statements(spark, data_dir("sf0.001"), "balance"))
    assert "EqualTo(statement,balance)" in text
