"""Hand-built rows exercising the boundary rules of each stage.

All symbols, prices and profiles here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.operators import bars as B
from stockyard.operators import fundamentals as Fu
from stockyard.operators import universe as U
from stockyard.sources.landed import bar_rows


def ts(text):
    return dt.datetime.fromisoformat(text)


def asset(symbol, status="active", exchange="NYSE", tradable=True):
    return (symbol, f"id-{symbol}", f"{symbol} Inc", "us_equity", exchange, status, tradable,
            True, False, False, True)


@pytest.fixture(scope="module")
def assets(spark):
    rows = [asset("AAA", exchange="NASDAQ"), asset("AAA", exchange="NASDAQ"),  # exact copy
            asset("BBB"), asset("CCC"), asset("DDD", status="inactive"),
            asset("EEE", exchange="nasdaq"), asset("FFF", tradable=None), asset("GGG"),
            asset("HHH"), asset("III"), asset("JJJ", exchange="NYSE "), asset("KKK")]
    return spark.createDataFrame(rows, schemas.ASSETS)


def trade(trade_id, symbol, when, price, size=1):
    return (trade_id, symbol, ts(when), price, size, "Q", ["@"], "C", ts(when))


@pytest.fixture(scope="module")
def trades(spark):
    rows = [
        trade(1, "AAA", "2010-01-01 02:00:00", 1.0, 5),
        trade(2, "AAA", "2024-01-02 15:00:00", 2.0, 10),
        trade(3, "AAA", "2024-01-02 16:00:00", 7.0, 20),
        trade(4, "AAA", "2024-01-03 02:00:00", 1.5, 30),   # still 2 January in New York
        trade(5, "AAA", "2024-01-03 15:00:00", 6.0, 40),
        trade(6, "AAA", "2024-01-03 15:00:00", 4.99, 50),  # same ts, higher id wins
        trade(6, "AAA", "2024-01-03 15:00:00", 4.99, 50),  # redelivered copy
        trade(7, "BBB", "2024-01-02 15:00:00", 5.0),
        trade(8, "DDD", "2024-01-02 15:00:00", 1.0),
        trade(9, "EEE", "2024-01-02 15:00:00", 1.0),
        trade(10, "FFF", "2024-01-02 15:00:00", 1.0),
        trade(11, "GGG", "2024-01-02 15:00:00", 0.0, 3_000_000_000),
        trade(12, "HHH", "2009-06-01 15:00:00", 1.0),
        trade(13, "III", "2024-01-02 15:00:00", 1.0),
        trade(14, "III", "2024-01-02 16:00:00", None),      # newest price null: no fallback
        trade(15, "JJJ", "2024-01-02 15:00:00", 1.0),
        trade(16, "KKK", "2024-01-02 15:00:00", 2.0),
    ]
    return spark.createDataFrame(rows, schemas.TRADES)


def bar(day, o, h, low, c, v):
    return (ts(f"{day} 05:00:00"), o, h, low, c, v, 1, o)


@pytest.fixture(scope="module")
def bar_pages(spark):
    rows = [
        (1, "AAA", "1Day", ts("2010-01-01 00:00:00"), None, None, ts("2024-01-02 18:00:00"),
         [bar("2024-01-02", 2.0, 3.0, 1.9, 2.5, 5)]),                           # partial, older fetch
        (2, "AAA", "1Day", ts("2010-01-01 00:00:00"), None, "p2", ts("2024-01-05 00:00:00"),
         [bar("2024-01-02", 2.0, 7.0, 1.5, 1.5, 60)]),
        (3, "AAA", "1Day", ts("2010-01-01 00:00:00"), "p2", None, ts("2024-01-05 00:00:00"),
         [bar("2024-01-03", 6.0, 6.0, 4.99, 4.99, 90), bar("2009-12-31", 1.0, 1.0, 1.0, 1.0, 5)]),
        (4, "GGG", "1Day", ts("2010-01-01 00:00:00"), None, None, ts("2024-01-05 00:00:00"),
         [bar("2024-01-02", 0.0, 0.0, 0.0, 0.0, 3_000_000_000)]),
        (5, "HHH", "1Day", ts("2008-01-01 00:00:00"), None, None, ts("2024-01-05 00:00:00"),
         [bar("2009-06-01", 1.0, 1.0, 1.0, 1.0, 1)]),
        (6, "KKK", "1Day", ts("2010-01-01 00:00:00"), None, None, ts("2024-01-05 00:00:00"), []),
        (7, "KKK", "1Day", ts("2010-01-01 00:00:00"), None, None, ts("2024-01-06 00:00:00"), None),
    ]
    return spark.createDataFrame(rows, schemas.BAR_PAGES)


def as_set(df, *columns):
    return {tuple(r[c] for c in columns) for r in df.collect()}


def test_ticker_info(assets, trades):
    info = U.ticker_info(assets, trades)
    assert info.columns == schemas.TICKER_INFO.fieldNames()
    assert as_set(info, "symbol", "price") == {("AAA", 4.99), ("BBB", 5.0), ("GGG", 0.0),
                                               ("HHH", 1.0), ("KKK", 2.0)}


def test_drop_report(assets, trades):
    report = U.ticker_info_drop_report(assets, trades)
    assert as_set(report, "symbol", "reason") == {("CCC", "no_trade"), ("III", "null_price")}


def test_latest_trade_keeps_null_price(trades):
    latest = {r["symbol"]: r for r in U.latest_trade(trades).collect()}
    assert latest["III"]["price"] is None and latest["III"]["trade_id"] == 14
    assert latest["AAA"]["trade_id"] == 6


def test_daily_bars_from_trades(trades):
    daily = B.daily_bars(trades.where(F.col("symbol") == "AAA"))
    got = as_set(daily, "day", "t", "o", "h", "l", "c", "v")
    assert got == {
        (dt.date(2009, 12, 31), ts("2009-12-31 05:00:00"), 1.0, 1.0, 1.0, 1.0, 5),
        (dt.date(2024, 1, 2), ts("2024-01-02 05:00:00"), 2.0, 7.0, 1.5, 1.5, 60),
        (dt.date(2024, 1, 3), ts("2024-01-03 05:00:00"), 6.0, 6.0, 4.99, 4.99, 90),
    }


def test_stock_history(assets, trades, bar_pages):
    history = B.stock_history(U.ticker_info(assets, trades), bar_pages)
    assert history.columns == schemas.STOCK_HISTORY.fieldNames()
    assert as_set(history, "symbol", "time", "open", "high", "low", "close", "volume") == {
        ("AAA", dt.date(2024, 1, 2), 2.0, 7.0, 1.5, 1.5, 60),       # latest fetch wins
        ("AAA", dt.date(2024, 1, 3), 6.0, 6.0, 4.99, 4.99, 90),
        ("GGG", dt.date(2024, 1, 2), 0.0, 0.0, 0.0, 0.0, 3_000_000_000),
    }


def test_stock_history_from_trades(assets, trades):
    history = B.stock_history_from_trades(U.ticker_info(assets, trades), trades)
    # HHH's only trade is before 2010, and AAA's 2009-12-31 bar is dropped too
    assert as_set(history, "symbol", "time", "volume") == {
        ("AAA", dt.date(2024, 1, 2), 60), ("AAA", dt.date(2024, 1, 3), 90),
        ("GGG", dt.date(2024, 1, 2), 3_000_000_000), ("KKK", dt.date(2024, 1, 2), 1)}


def test_screened_listed_twice_gives_each_bar_once(assets, trades, bar_pages):
    info = U.ticker_info(assets, trades)
    doubled = info.unionByName(info.where(F.col("symbol") == "AAA"))
    assert B.stock_history(doubled, bar_pages).count() == 3


def test_limit_keeps_earliest(bar_pages):
    bars = B.landed_bars(bar_pages, start="2000-01-01")
    limited = B.limit_per_symbol(bars, 1)
    assert as_set(limited.where(F.col("symbol") == "AAA"), "t") == {(ts("2009-12-31 05:00:00"),)}


def test_empty_and_null_bar_lists_give_no_rows(bar_pages):
    assert bar_rows(bar_pages.where(F.col("symbol") == "KKK")).count() == 0


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        ("AAA", ts("2024-12-01 00:00:00"),
         '{"trailingEps":-0.5,"debtToEquity":0.0,"averageVolume":0,"marketCap":3000000000,"x":[1]}'),
        ("BBB", ts("2024-12-01 00:00:00"), '{"trailingEps":1.0,"debtToEquity":1.0,"averageVolume":1}'),
        ("BBB", ts("2024-12-02 00:00:00"), '{"trailingEps":1.0,"debtToEquity":null,"averageVolume":1}'),
        ("CCC", ts("2024-12-01 00:00:00"),
         '{"trailingEps":1,"debtToEquity":2,"averageVolume":3,"beta":"n/a","fullTimeEmployees":3000000000}'),
        ("DDD", ts("2024-12-01 00:00:00"), '{"trailingEps":1.0,"debtToEquity":1.0,'),
        ("EEE", ts("2024-12-01 00:00:00"), None),
        ("FFF", ts("2024-12-01 00:00:00"),
         '{"trailingEps":1.0,"debtToEquity":1.0,"averageVolume":1,"forwardEps":Infinity,"sector":"Tech"}'),
        ("GGG", ts("2024-12-01 00:00:00"), '{"trailingEps":2,"debtToEquity":1,"averageVolume":1.5}'),
        ("HHH", ts("2024-12-01 00:00:00"), '{}'),
        ("III", ts("2024-12-01 00:00:00"), '[1, 2]'),
    ]
    return spark.createDataFrame(rows, schemas.PROFILES)


def test_fundamentals_and_rejects(profiles):
    rows, rejects = Fu.fundamentals(profiles)
    assert rows.columns == schemas.FINANCIALS.fieldNames()
    got = {r["ticker"]: r for r in rows.collect()}
    assert set(got) == {"AAA"}          # BBB's latest lacks debtToEquity: no fallback
    aaa = got["AAA"]
    assert aaa["trailing_eps"] == aaa["earnings_per_share"] == -0.5
    assert aaa["debt_to_equity"] == 0.0 and aaa["avg_volume"] == 0 and aaa["market_cap"] == 3000000000
    assert aaa["beta"] is None and aaa["sector"] is None
    assert as_set(rejects, "ticker", "columns") == {
        ("CCC", "beta,full_time_employees"), ("FFF", "forward_eps"), ("GGG", "avg_volume")}


def test_require_keys_and_quarantine(profiles):
    kept = as_set(Fu.require_keys(profiles), "symbol", "fetched_at")
    assert ("BBB", ts("2024-12-02 00:00:00")) not in kept
    assert {s for s, _ in kept} == {"AAA", "BBB", "CCC", "FFF", "GGG"}
    assert as_set(Fu.profile_quarantine(profiles), "symbol", "reason") == {
        ("DDD", "invalid_json"), ("EEE", "null"), ("HHH", "empty"), ("III", "not_object")}


def test_empty_inputs_give_typed_empty_tables(spark):
    empty = {name: spark.createDataFrame([], schema) for name, schema in schemas.LANDED.items()}
    info = U.ticker_info(empty["assets"], empty["trades"])
    history = B.stock_history(info, empty["bar_pages"])
    rows, _ = Fu.fundamentals(empty["profiles"], history.select("symbol"))
    assert info.count() == history.count() == rows.count() == 0
    assert history.schema == schemas.STOCK_HISTORY


def test_gap_report_finds_missing_market_days(spark):
    from stockyard.plans.history import gap_report
    d = dt.date
    rows = [("A", d(2024, 1, 2)), ("A", d(2024, 1, 3)), ("A", d(2024, 1, 5)),
            ("B", d(2024, 1, 2)), ("B", d(2024, 1, 4)), ("B", d(2024, 1, 5))]
    history = spark.createDataFrame([(s, t, 1.0, 1.0, 1.0, 1.0, 1) for s, t in rows],
                                    schemas.STOCK_HISTORY)
    report = {r["symbol"]: r for r in gap_report(history).collect()}
    assert set(report) == {"A", "B"}
    assert (report["A"]["missing_days"], report["A"]["first_missing"]) == (1, d(2024, 1, 4))
    assert (report["B"]["market_days"], report["B"]["days"]) == (4, 3)
