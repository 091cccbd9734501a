"""Declared schemas of the landed inputs and of the bronze output tables.

Every input is read with one of these schemas (never inferred), so a drifted
landing fails at the scan rather than silently changing types downstream.
"""

from pyspark.sql import types as T

ASSETS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("asset_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("tradable", T.BooleanType()),
    T.StructField("marginable", T.BooleanType()),
    T.StructField("shortable", T.BooleanType()),
    T.StructField("easy_to_borrow", T.BooleanType()),
    T.StructField("fractionable", T.BooleanType()),
])

TRADES = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("exchange_code", T.StringType()),
    T.StructField("conditions", T.ArrayType(T.StringType())),
    T.StructField("tape", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

BAR = T.StructType([
    T.StructField("t", T.TimestampNTZType()),
    T.StructField("o", T.DoubleType()),
    T.StructField("h", T.DoubleType()),
    T.StructField("l", T.DoubleType()),
    T.StructField("c", T.DoubleType()),
    T.StructField("v", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("vw", T.DoubleType()),
])

BAR_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("timeframe", T.StringType()),
    T.StructField("requested_start", T.TimestampNTZType()),
    T.StructField("page_token", T.StringType()),
    T.StructField("next_page_token", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("bars", T.ArrayType(BAR)),
])

PROFILES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("info", T.StringType()),
])

PROFILE_RUNS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("info", T.StringType()),
])

STATEMENT_CELLS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("statement", T.StringType()),
    T.StructField("period_end", T.DateType()),
    T.StructField("item", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

LANDED = {
    "assets": ASSETS,
    "trades": TRADES,
    "bar_pages": BAR_PAGES,
    "profiles": PROFILES,
    "profile_runs": PROFILE_RUNS,
    "statement_cells": STATEMENT_CELLS,
}

# The eight asset attributes the universe carries, in asset-list order.
ASSET_ATTRIBUTES = ["symbol", "name", "status", "exchange", "tradable",
                    "shortable", "marginable", "easy_to_borrow"]

# bronze.ticker_info: the attributes plus the latest price, columns sorted by name.
TICKER_INFO = T.StructType([
    T.StructField("easy_to_borrow", T.BooleanType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("marginable", T.BooleanType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("shortable", T.BooleanType()),
    T.StructField("status", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("tradable", T.BooleanType()),
])

# Flat daily bars as the provider names their fields.
BAR_ROWS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("t", T.TimestampNTZType()),
    T.StructField("o", T.DoubleType()),
    T.StructField("h", T.DoubleType()),
    T.StructField("l", T.DoubleType()),
    T.StructField("c", T.DoubleType()),
    T.StructField("v", T.LongType()),
])

STOCK_HISTORY = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("time", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

FINANCIALS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("full_time_employees", T.IntegerType()),
    T.StructField("beta", T.FloatType()),
    T.StructField("market_cap", T.LongType()),
    T.StructField("trailing_eps", T.FloatType()),
    T.StructField("forward_eps", T.FloatType()),
    T.StructField("first_trade_date", T.LongType()),
    T.StructField("earnings_per_share", T.FloatType()),
    T.StructField("debt_to_equity", T.FloatType()),
    T.StructField("avg_volume", T.LongType()),
])

STATEMENT_TYPES = ("income", "balance", "cash_flow")

# Wide statement table per statement type.
STATEMENT_TABLES = {
    "income": "quarterly_income_sheets",
    "balance": "quarterly_balance_sheets",
    "cash_flow": "quarterly_cash_flow",
}
