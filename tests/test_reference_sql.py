"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from stockyard.plans import fundamentals as PF
from stockyard.plans import gold as PG
from stockyard.plans import history as PH
from stockyard.plans import quality as PQ
from stockyard.plans import statements as PS
from stockyard.plans import streams as PT
from stockyard.plans import universe as PU
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import data_dir, duck_views

CASES = {
    "latest_trade_price": (PU.latest_trade_price, PU.LATEST_TRADE_PRICE_SQL),
    "trading_date_of_trades": (PU.trading_date_of_trades, PU.TRADING_DATE_OF_TRADES_SQL),
    "read_assets": (PU.read_assets, PU.READ_ASSETS_SQL),
    "filter_tradable": (PU.filter_tradable, PU.FILTER_TRADABLE_SQL),
    "project_assets": (PU.project_assets, PU.PROJECT_ASSETS_SQL),
    "attach_latest_price": (PU.attach_latest_price, PU.ATTACH_LATEST_PRICE_SQL),
    "build_ticker_info": (PU.build_ticker_info, PU.TICKER_INFO_SQL),
    "drop_unpriced": (PU.drop_unpriced, PU.DROP_UNPRICED_SQL),
    "screen_by_price": (PU.screen_by_price, PU.SCREEN_BY_PRICE_SQL),
    "ticker_info_drop_report": (PU.ticker_info_drop_report, PU.TICKER_INFO_DROP_REPORT_SQL),
    "ticker_info_as_of": (PU.ticker_info_as_of, PU.TICKER_INFO_AS_OF_SQL),
    "universe_changes": (PU.universe_changes, PU.UNIVERSE_CHANGES_SQL),
    "flatten_bars": (PH.flatten_bars, PH.FLATTEN_BARS_SQL),
    "read_bars": (PH.read_bars, PH.READ_BARS_SQL),
    "bars_since": (PH.bars_since, PH.BARS_SINCE_SQL),
    "limit_bars_per_symbol": (PH.limit_bars_per_symbol, PH.LIMIT_BARS_PER_SYMBOL_SQL),
    "daily_bars_from_trades": (PH.daily_bars_from_trades, PH.DAILY_BARS_FROM_TRADES_SQL),
    "bars_for_screened_symbols": (PH.bars_for_screened_symbols, PH.BARS_FOR_SCREENED_SYMBOLS_SQL),
    "load_stock_history": (PH.load_stock_history, PH.STOCK_HISTORY_SQL),
    "load_stock_history_from_trades": (PH.load_stock_history_from_trades,
                                       PH.STOCK_HISTORY_FROM_TRADES_SQL),
    "read_stage_table": (PH.read_stage_table, PH.STOCK_HISTORY_SQL),
    "merge_stock_history": (PH.merge_stock_history, PH.STOCK_HISTORY_SQL),
    "distinct_history_symbols": (PH.distinct_history_symbols, PH.DISTINCT_HISTORY_SYMBOLS_SQL),
    "history_coverage": (PH.history_coverage, PH.HISTORY_COVERAGE_SQL),
    "history_gap_report": (PH.history_gap_report, PH.HISTORY_GAP_REPORT_SQL),
    "screened_without_history": (PH.screened_without_history, PH.SCREENED_WITHOUT_HISTORY_SQL),
    "fill_history_from_trades": (PH.fill_history_from_trades, PH.FILL_HISTORY_FROM_TRADES_SQL),
    "low_price_periods": (PH.low_price_periods, PH.LOW_PRICE_PERIODS_SQL),
    "backtest_low_price_screen": (PH.backtest_low_price_screen, PH.BACKTEST_LOW_PRICE_SCREEN_SQL),
    "trailing_year_results": (PG.trailing_year_results, PG.TRAILING_YEAR_RESULTS_SQL),
    "latest_profile_per_symbol": (PF.latest_profile_per_symbol, PF.LATEST_PROFILE_PER_SYMBOL_SQL),
    "profiles_for_history_symbols": (PF.profiles_for_history_symbols,
                                     PF.PROFILES_FOR_HISTORY_SYMBOLS_SQL),
    "read_statements": (PS.read_statements, PS.READ_STATEMENTS_SQL),
    "tag_ticker": (PS.tag_ticker, PS.TAG_TICKER_SQL),
    "normalize_item_labels": (PS.normalize_item_labels, PS.NORMALIZE_ITEM_LABELS_SQL),
    "item_label_collisions": (PS.item_label_collisions, PS.ITEM_LABEL_COLLISIONS_SQL),
    "statement_period_coverage": (PS.statement_period_coverage, PS.STATEMENT_PERIOD_COVERAGE_SQL),
    "statements_for_history_symbols": (PS.statements_for_history_symbols,
                                       PS.STATEMENTS_FOR_HISTORY_SYMBOLS_SQL),
    "statement_item_catalog": (PS.statement_item_catalog, PS.STATEMENT_ITEM_CATALOG_SQL),
    "bar_quality_check": (PQ.bar_quality_check, PQ.BAR_QUALITY_CHECK_SQL),
    "trade_quality_check": (PQ.trade_quality_check, PQ.TRADE_QUALITY_CHECK_SQL),
    "duplicate_bar_report": (PQ.duplicate_bar_report, PQ.DUPLICATE_BAR_REPORT_SQL),
    "duplicate_trade_report": (PQ.duplicate_trade_report, PQ.DUPLICATE_TRADE_REPORT_SQL),
    "bar_page_chain_check": (PQ.bar_page_chain_check, PQ.BAR_PAGE_CHAIN_CHECK_SQL),
    "reconcile_bars_with_trades": (PQ.reconcile_bars_with_trades, PQ.RECONCILE_BARS_WITH_TRADES_SQL),
    "stream_dedup_trades": (PT.stream_dedup_trades, PT.STREAM_DEDUP_TRADES_SQL),
    "stream_latest_prices": (PT.stream_latest_prices, PT.STREAM_LATEST_PRICES_SQL),
    "stream_daily_bars": (PT.stream_daily_bars, PT.STREAM_DAILY_BARS_SQL),
    "stream_trade_quarantine": (PT.stream_trade_quarantine, PT.STREAM_TRADE_QUARANTINE_SQL),
    "stream_ticker_info_refresh": (PT.stream_ticker_info_refresh, PT.STREAM_TICKER_INFO_REFRESH_SQL),
    "stream_price_crossings": (PT.stream_price_crossings, PT.STREAM_PRICE_CROSSINGS_SQL),
    "stream_stock_history": (PT.stream_stock_history, PT.STREAM_STOCK_HISTORY_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, dataset):
    job, sql = CASES[name]
    base = data_dir(dataset)
    df = job(spark, base)
    expected = duck_rows(duck_views(base), sql, df.columns)
    assert_same(spark_rows(df), expected, f"{name} on {dataset}")
