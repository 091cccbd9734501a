"""Gold tables against plain Python over the tables they are built from."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from stockyard.operators.screening import rank_peers
from stockyard.operators.statements import trailing_year
from stockyard.plans import fundamentals as PF
from stockyard.plans import gold as PG
from stockyard.plans import history as PH
from stockyard.plans import statements as PS
from stockyard.plans import universe as PU
from tests.compare import assert_same, norm, spark_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_overview_aligns_the_stage_tables(spark, dataset):
    base = data_dir(dataset)
    info = {row.symbol: row for row in PU.ticker_info(spark, base).collect()}
    money = {row.ticker: row for row in PF.financials(spark, base)[0].collect()}
    wide = {(st, row.ticker, row["index"]): row for st, df in PS.wide_history_tables(spark, base).items() for row in df.collect()}
    last = {}
    for row in PH.stock_history(spark, base).collect():
        if row.symbol not in last or row.time > last[row.symbol].time:
            last[row.symbol] = row
    expected = Counter()
    for symbol, bar in last.items():
        quarter = max((day for _, ticker, day in wide if ticker == symbol), default=None)
        values = []
        for column, statement in PG.QUARTER_VALUES.items():
            row = wide.get((statement, symbol, quarter))
            values.append(row[column] if row and column in row else None)
        fundamentals = [money[symbol][c] for c in PG.FUNDAMENTALS] if symbol in money else [None] * len(PG.FUNDAMENTALS)
        expected[norm((symbol, info[symbol].name, info[symbol].exchange, info[symbol].price, bar.time, bar.close,
                       *fundamentals, quarter, *values))] += 1
    assert_same(spark_rows(PG.build_stock_overview(spark, base, "gold_demo")), expected)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_peers_are_ranked_within_their_industry(spark, dataset):
    base = data_dir(dataset)
    prices = {row.symbol: row.price for row in PU.ticker_info(spark, base).collect()}
    stocks = []
    for row in PF.project_fundamentals(spark, base).collect():
        if row.ticker in prices:
            price = prices[row.ticker]
            ratio = price / row.trailing_eps if row.trailing_eps > 0 and math.isfinite(price) else None
            stocks.append((row.ticker, row.industry, price, ratio, row.debt_to_equity))
    industries = defaultdict(list)
    for stock in stocks:
        industries[stock[1]].append(stock)

    def rank(stock, column):
        if stock[1] is None or stock[column] is None:
            return None
        return 1 + sum(peer[column] is not None and peer[column] < stock[column] for peer in industries[stock[1]])

    expected = Counter(norm((*s, len(industries[s[1]]) if s[1] is not None else None, rank(s, 3), rank(s, 4))) for s in stocks)
    assert_same(spark_rows(PG.rank_industry_peers(spark, base, "gold_demo")), expected)


def test_equal_values_share_a_rank(spark):
    info = spark.createDataFrame([(s, 10.0) for s in "ABCD"], "symbol string, price double")
    money = spark.createDataFrame([("A", "x", 1.0, 5.0), ("B", "x", 1.0, -1.0), ("C", "x", 0.5, 5.0), ("D", None, -1.0, 5.0)],
                                  "ticker string, industry string, trailing_eps float, debt_to_equity float")
    found = {r.symbol: (r.peers, r.earnings_rank, r.debt_rank) for r in rank_peers(info, money).collect()}
    assert found == {"A": (3, 1, 2), "B": (3, 1, 1), "C": (3, 3, 2), "D": (None, None, None)}


def test_trailing_year_needs_four_calendar_quarters(spark):
    ends = ["2023-12-31", "2024-03-31", "2024-06-30", "2024-09-30", "2024-12-15", "2025-03-31"]
    quarters = spark.createDataFrame([("A", day, float(10 ** i)) for i, day in enumerate(ends)], "symbol string, day string, v double")
    found = trailing_year(quarters.selectExpr("symbol", "cast(day as date) period_end", "v"), ["v"])
    sums = {str(row.period_end): row.v for row in found.collect()}
    assert sums == {**dict.fromkeys(ends), "2024-09-30": 1111.0, "2024-12-15": 11110.0}
