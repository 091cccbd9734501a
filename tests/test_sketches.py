"""Approximate screens against exact answers computed by DuckDB."""

from __future__ import annotations

import pytest

from stockyard.plans import quality as PQ
from tests.conftest import data_dir, duck_views

EXACT_DISTINCT = """
SELECT CAST(timezone('America/New_York', timezone('UTC', ts)) AS DATE) AS d, count(DISTINCT symbol)
FROM trades WHERE price IS NOT NULL GROUP BY 1"""

# Exact quantile: the least price whose share of the symbol's trades at or below it reaches q.
EXACT_QUANTILES = """
WITH once AS (SELECT DISTINCT trade_id, symbol, price FROM trades WHERE price IS NOT NULL),
ranked AS (
    SELECT symbol, price,
           count(*) OVER (PARTITION BY symbol ORDER BY price RANGE UNBOUNDED PRECEDING) AS at_or_below,
           count(*) OVER (PARTITION BY symbol) AS n
    FROM once
)
SELECT symbol, min(price) FILTER (WHERE at_or_below >= 0.5 * n),
       min(price) FILTER (WHERE at_or_below >= 0.95 * n)
FROM ranked GROUP BY symbol"""


def close(estimate, exact, tolerance):
    if exact == 0:
        return abs(estimate) <= tolerance
    return abs(estimate - exact) <= tolerance * abs(exact)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_symbols_within_five_percent(spark, dataset):
    exact = dict(duck_views(data_dir(dataset)).execute(EXACT_DISTINCT).fetchall())
    got = {r["trading_date"]: r["symbols"]
           for r in PQ.approx_distinct_symbols_per_day(spark, data_dir(dataset)).collect()}
    assert set(got) == set(exact)
    assert all(close(got[d], exact[d], 0.05) for d in exact)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_price_quantiles_within_two_percent(spark, dataset):
    exact = {s: (p50, p95) for s, p50, p95 in
             duck_views(data_dir(dataset)).execute(EXACT_QUANTILES).fetchall()}
    got = {r["symbol"]: (r["p50"], r["p95"])
           for r in PQ.approx_trade_price_quantiles(spark, data_dir(dataset)).collect()}
    assert set(got) == set(exact)
    for symbol, (p50, p95) in exact.items():
        assert close(got[symbol][0], p50, 0.02) and close(got[symbol][1], p95, 0.02), symbol
