"""Run the continuous trade jobs over a landing folder until it is drained.

Each run uses fresh state and sink folders under the shared checkpoint
folder, streams every available trade file (``availableNow``), waits for the
query to finish and returns the sink's current content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockyard import schemas
from stockyard.plans.history import DAILY_BARS_FROM_TRADES_SQL, STOCK_HISTORY_SQL
from stockyard.plans.landing import Landing
from stockyard.plans.quality import TRADE_QUALITY_CHECK_SQL
from stockyard.plans.universe import LATEST_TRADE_PRICE_SQL, TICKER_INFO_SQL
from stockyard.session import scratch_path
from stockyard.sources.landed import stream_trades
from stockyard.operators import bars as B
from stockyard.operators import universe as U
from stockyard.session import checkpoint_root
from stockyard.streaming import bars as SB
from stockyard.streaming import crossings as SC
from stockyard.streaming import trades as ST


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _stream(spark: SparkSession, base_dir: str) -> DataFrame:
    land = Landing(spark, base_dir)
    return stream_trades(spark, land.path("trades"), land.fmt)


def stream_stock_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """stock_history kept current from the bar-page stream, for the screened universe."""
    root = scratch_path(spark, "stream_stock_history")
    land = Landing(spark, base_dir)
    checkpoint_root(spark)
    screened = B.screened_symbols(U.ticker_info(land.assets, land.trades)).checkpoint(eager=True)
    pages = SB.stream_bar_pages(spark, land.path("bar_pages"), land.fmt)
    _drain(SB.start_history_landing(pages, screened, f"{root}/sink", f"{root}/state", once=True))
    return SB.read_history(spark, f"{root}/sink")


def stream_dedup_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trade once, streamed into folders by micro-batch and trade date."""
    root = scratch_path(spark, "stream_dedup_trades")
    _drain(ST.start_dedup_trades(_stream(spark, base_dir), f"{root}/sink", f"{root}/state", once=True))
    return ST.read_trades(spark, f"{root}/sink")


def stream_latest_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each symbol's latest trade, maintained from the stream and upserted by symbol."""
    root = scratch_path(spark, "stream_latest_prices")
    _drain(ST.start_latest_prices(_stream(spark, base_dir), f"{root}/sink", f"{root}/state", once=True))
    return ST.read_latest_prices(spark, f"{root}/sink")


def stream_daily_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily bars maintained from the stream as partial bars per landing window, merged on read."""
    root = scratch_path(spark, "stream_daily_bars")
    _drain(ST.start_daily_bars(_stream(spark, base_dir), f"{root}/sink", f"{root}/state", once=True))
    return ST.read_daily_bars(spark, f"{root}/sink")


def stream_price_crossings(spark: SparkSession, base_dir: str, bound: float = 5) -> DataFrame:
    """Trades at which a stock's price falls below ``bound`` or returns, late trades in their place."""
    root = scratch_path(spark, "stream_price_crossings")
    _drain(SC.start_price_crossings(_stream(spark, base_dir), f"{root}/sink", f"{root}/state", bound, once=True))
    return SC.read_price_crossings(spark, f"{root}/sink", bound)


def stream_trade_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine side of the streamed clean/quarantine split."""
    root = scratch_path(spark, "stream_trade_quarantine")
    _drain(ST.start_trade_quarantine(_stream(spark, base_dir), f"{root}/clean",
                                     f"{root}/quarantine", f"{root}/state", once=True))
    return ST.read_batches_union(spark, f"{root}/quarantine", ST.QUARANTINE)


def stream_ticker_info_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The priced universe maintained from the stream over a static asset list."""
    root = scratch_path(spark, "stream_ticker_info_refresh")
    land = Landing(spark, base_dir)
    _drain(ST.start_ticker_info_refresh(_stream(spark, base_dir), land.assets, f"{root}/sink",
                                        f"{root}/state", once=True))
    return ST.read_ticker_info(spark, f"{root}/sink")


# Reference SQL (DuckDB dialect): a drained stream equals its batch job.

STREAM_DEDUP_TRADES_SQL = """
SELECT * FROM trades QUALIFY row_number() OVER (PARTITION BY trade_id) = 1"""
STREAM_LATEST_PRICES_SQL = LATEST_TRADE_PRICE_SQL
STREAM_DAILY_BARS_SQL = DAILY_BARS_FROM_TRADES_SQL
STREAM_TRADE_QUARANTINE_SQL = TRADE_QUALITY_CHECK_SQL
STREAM_TICKER_INFO_REFRESH_SQL = TICKER_INFO_SQL
STREAM_STOCK_HISTORY_SQL = STOCK_HISTORY_SQL
STREAM_PRICE_CROSSINGS_SQL = """
WITH priced AS (
    SELECT * FROM trades WHERE price IS NOT NULL AND NOT isnan(price)
    QUALIFY row_number() OVER (PARTITION BY trade_id) = 1
),
ordered AS (
    SELECT trade_id, symbol, ts, price, lag(price) OVER (PARTITION BY symbol ORDER BY ts, trade_id) AS previous_price
    FROM priced
)
SELECT *, CASE WHEN price < 5 THEN 'down' ELSE 'up' END AS direction
FROM ordered WHERE (price < 5) != (previous_price < 5)"""
