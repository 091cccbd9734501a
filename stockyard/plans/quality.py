"""Data-quality jobs over the landings: quarantines, duplicate and chain
reports, reconciliation, and approximate screens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators import quality as Q
from stockyard.operators import sketches as K
from stockyard.plans.history import BAR_ROWS_CTE, DAILY_BARS_CTE, LANDED_BARS_CTE
from stockyard.plans.landing import Landing
from stockyard.sources.landed import bar_rows
from stockyard.sources.tables import overwrite_split

DATABASE = "bronze"


def bar_quality_check(spark: SparkSession, base_dir: str, database: str = DATABASE,
                      write: bool = True) -> DataFrame:
    """Landed bars that break price-bar rules, with every rule they break.

    With ``write``, passing bars go to
    ``<database>.bars_checked`` and failing ones to ``<database>.bar_quarantine``.
    """
    pages = Landing(spark, base_dir).bar_pages
    if not write:
        return Q.split_bar_quality(pages)[1]
    checked = Q.bar_rules(bar_rows(pages)).withColumn(
        "outcome", F.when(F.col("rules").isNull(), F.lit("pass")).otherwise(F.lit("quarantine")))
    bar_columns = ["page_id", "fetched_at", "symbol", "t", "o", "h", "l", "c", "v", "n", "vw"]
    overwrite_split(checked, "outcome", {
        f"{database}.bars_checked": ("pass", bar_columns),
        f"{database}.bar_quarantine": ("quarantine", ["page_id", "symbol", "t", "rules"]),
    })
    return spark.table(f"{database}.bar_quarantine")


def trade_quality_check(spark: SparkSession, base_dir: str, database: str = DATABASE,
                        write: bool = True) -> DataFrame:
    """Trades that cannot price or size a bar, with the reasons.

    With ``write``, clean trades go to ``<database>.trades_clean``
    and the rest to ``<database>.trade_quarantine``.
    """
    trades = Landing(spark, base_dir).trades
    if not write:
        return Q.split_trade_quality(trades)[1]
    checked = Q.trade_rules(trades).withColumn(
        "outcome", F.when(F.col("rules").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")))
    overwrite_split(checked, "outcome", {
        f"{database}.trades_clean": ("clean", trades.columns),
        f"{database}.trade_quarantine": ("quarantine", ["trade_id", "symbol", "ts", "rules"]),
    })
    return spark.table(f"{database}.trade_quarantine")


def duplicate_bar_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbol-days landed more than once, and whether the copies disagree."""
    return Q.duplicate_bar_report(Landing(spark, base_dir).bar_pages)


def duplicate_trade_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades delivered more than once."""
    return Q.duplicate_trade_report(Landing(spark, base_dir).trades)


def bar_page_chain_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bar pages whose fetch does not chain by token."""
    return Q.bar_page_chain_check(Landing(spark, base_dir).bar_pages)


def reconcile_bars_with_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed daily bars against bars rolled up from trades, where both exist."""
    land = Landing(spark, base_dir)
    return Q.reconcile_bars_with_trades(land.bar_pages, land.trades)


def approx_distinct_symbols_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct symbols traded per New York trading day."""
    return K.approx_distinct_symbols_per_day(Landing(spark, base_dir).trades)


def approx_trade_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median and 95th-percentile trade price per symbol."""
    return K.approx_trade_price_quantiles(Landing(spark, base_dir).trades)


# Reference SQL (DuckDB dialect) for the quality jobs.

BAR_QUALITY_CHECK_SQL = "WITH" + BAR_ROWS_CTE + """,
checked AS (
    SELECT page_id, symbol, t, concat_ws(',',
        CASE WHEN o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL THEN 'null_price' END,
        CASE WHEN h < l THEN 'high_below_low' END,
        CASE WHEN o < l OR o > h THEN 'open_outside' END,
        CASE WHEN c < l OR c > h THEN 'close_outside' END,
        CASE WHEN v IS NULL OR v < 0 THEN 'bad_volume' END) AS rules
    FROM bar_rows
)
SELECT * FROM checked WHERE rules <> ''"""

TRADE_QUALITY_CHECK_SQL = """
WITH checked AS (
    SELECT trade_id, symbol, ts, concat_ws(',',
        CASE WHEN price IS NULL THEN 'null_price' END,
        CASE WHEN price <= 0 THEN 'nonpositive_price' END,
        CASE WHEN size IS NULL OR size <= 0 OR size > 1000000000 THEN 'bad_size' END,
        CASE WHEN received_at < ts THEN 'future_receipt' END) AS rules
    FROM trades
)
SELECT * FROM checked WHERE rules <> ''"""

DUPLICATE_BAR_REPORT_SQL = "WITH" + BAR_ROWS_CTE + """
SELECT symbol, t, count(*) AS copies,
       count(DISTINCT (o, h, l, c, v, n, vw)) > 1 AS conflicting
FROM bar_rows GROUP BY symbol, t HAVING count(*) >= 2"""

DUPLICATE_TRADE_REPORT_SQL = """
SELECT trade_id, any_value(symbol) AS symbol, count(*) AS copies,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM trades GROUP BY trade_id HAVING count(*) >= 2"""

BAR_PAGE_CHAIN_CHECK_SQL = """
SELECT p.page_id, p.symbol, p.fetched_at, 'dangling_next' AS problem FROM bar_pages p
WHERE p.next_page_token IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM bar_pages q WHERE q.symbol = p.symbol AND q.fetched_at = p.fetched_at
      AND q.page_token = p.next_page_token)
UNION ALL
SELECT p.page_id, p.symbol, p.fetched_at, 'orphan' FROM bar_pages p
WHERE p.page_token IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM bar_pages q WHERE q.symbol = p.symbol AND q.fetched_at = p.fetched_at
      AND q.next_page_token = p.page_token)
UNION ALL
SELECT page_id, symbol, fetched_at, 'extra_first' FROM (
    SELECT page_id, symbol, fetched_at,
           row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY page_id) AS rank
    FROM bar_pages WHERE page_token IS NULL) WHERE rank > 1"""

RECONCILE_BARS_WITH_TRADES_SQL = "WITH" + LANDED_BARS_CTE + "," + DAILY_BARS_CTE + """,
rolled AS (
    SELECT symbol, timezone('UTC', timezone('America/New_York', CAST(day AS TIMESTAMP))) AS t, c, v
    FROM daily
)
SELECT l.symbol, l.t, l.c AS landed_close, r.c AS trades_close, l.v AS landed_volume,
       r.v AS trades_volume, coalesce(l.c = r.c AND l.v = r.v, false) AS matches
FROM landed l JOIN rolled r ON r.symbol = l.symbol AND r.t = l.t"""
