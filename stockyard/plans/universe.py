"""Jobs that build and explain the priced universe (bronze.ticker_info)."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.functions.columns import trading_date, ts_literal
from stockyard.operators import universe as U
from stockyard.plans.landing import Landing
from stockyard.plans.stage_log import StageRecord, append_record
from stockyard.sources import landed
from stockyard.sources.tables import current_location, observed_count, overwrite_table, read_table

DATABASE = "bronze"
DEFAULT_AS_OF = "2024-12-01 00:00:00"


def latest_trade_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each traded symbol with the ts, trade_id and price of its newest trade."""
    return U.latest_trade(Landing(spark, base_dir).trades)


def trading_date_of_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trade with its New York trading date."""
    trades = Landing(spark, base_dir).trades
    return trades.select("trade_id", "symbol", "ts", trading_date("ts").alias("trading_date"))


def read_assets(spark: SparkSession, base_dir: str, status: str = "active") -> DataFrame:
    """The asset list for one status with its declared schema (repeats kept)."""
    land = Landing(spark, base_dir)
    return landed.read_assets(spark, land.path("assets"), land.fmt, status)


def filter_tradable(spark: SparkSession, base_dir: str,
                    exchanges=U.DEFAULT_EXCHANGES) -> DataFrame:
    """symbol and exchange of assets tradable on the listed exchanges (repeats kept)."""
    return U.filter_tradable(Landing(spark, base_dir).assets, exchanges).select("symbol", "exchange")


def project_assets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct active assets with the eight universe attributes."""
    return U.project_assets(Landing(spark, base_dir).assets)


def attach_latest_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every eligible asset with its latest trade price (null when none)."""
    land = Landing(spark, base_dir)
    return U.ticker_info_columns(U.attach_latest_price(U.eligible_assets(land.assets), land.trades))


def ticker_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """The priced universe computed from the landings (not written)."""
    land = Landing(spark, base_dir)
    return U.ticker_info(land.assets, land.trades)


def drop_unpriced(spark: SparkSession, base_dir: str) -> DataFrame:
    """symbol and price of every priced eligible asset."""
    return ticker_info(spark, base_dir).select("symbol", "price")


def screen_by_price(spark: SparkSession, base_dir: str, below: float = 5) -> DataFrame:
    """symbol and price of universe members priced strictly below ``below``."""
    return U.screen_by_price(ticker_info(spark, base_dir), below).select("symbol", "price")


def ticker_info_drop_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eligible assets missing from the universe, with the reason."""
    land = Landing(spark, base_dir)
    return U.ticker_info_drop_report(land.assets, land.trades)


def ticker_info_as_of(spark: SparkSession, base_dir: str, cutoff: str = DEFAULT_AS_OF) -> DataFrame:
    """The universe as a run at ``cutoff`` (UTC) would have built it.

    Only trades received by then exist; the asset list is taken as it is.
    """
    land = Landing(spark, base_dir)
    return U.ticker_info(land.assets, U.trades_known_at(land.trades, ts_literal(cutoff)))


def universe_changes(spark: SparkSession, base_dir: str, since: str = DEFAULT_AS_OF) -> DataFrame:
    """How the priced universe changed between a run at ``since`` (UTC) and now."""
    land = Landing(spark, base_dir)
    before = U.ticker_info(land.assets, U.trades_known_at(land.trades, ts_literal(since)))
    return U.universe_changes(before, U.ticker_info(land.assets, land.trades))


@dataclass(frozen=True)
class UniverseCounts:
    active: int
    eligible: int
    priced: int


def write_ticker_info(assets: DataFrame, trades: DataFrame, database: str = DATABASE,
                      allow_empty: bool = True) -> UniverseCounts:
    """Build the universe and replace ``<database>.ticker_info``.

    Counts of active, eligible and priced assets are observed during the one
    write, not by extra passes.
    """
    active_obs, eligible_obs = Observation("active"), Observation("eligible")
    projected = U.project_assets(assets)
    active = projected.observe(active_obs, F.count(F.lit(1)).alias("n"))
    eligible = (active.where(U.is_tradable_on())
                .observe(eligible_obs, F.count(F.lit(1)).alias("n")))
    priced = U.drop_unpriced(U.attach_latest_price(eligible, trades))
    result = overwrite_table(U.ticker_info_columns(priced), f"{database}.ticker_info",
                             allow_empty=allow_empty, evolve=True)
    return UniverseCounts(observed_count(active_obs, projected),
                          observed_count(eligible_obs, projected.where(U.is_tradable_on())), result.rows)


def build_ticker_info(spark: SparkSession, base_dir: str, database: str = DATABASE) -> DataFrame:
    """Build the priced universe, replace bronze.ticker_info and read it back.

    The numbers of active, eligible and priced assets go to the stage log.
    """
    land, name = Landing(spark, base_dir), f"{database}.ticker_info"
    found = write_ticker_info(land.assets, land.trades, database)
    append_record(spark, database, StageRecord("build_ticker_info", {"ticker_info": (
        current_location(spark, name), found.priced)}, counts=asdict(found)))
    return read_table(spark, name, schemas.TICKER_INFO)


def safe_overwrite_table(spark: SparkSession, base_dir: str, database: str = DATABASE) -> DataFrame:
    """Replace bronze.ticker_info through a new version; readers see old or new only."""
    return build_ticker_info(spark, base_dir, database)


# Reference SQL (DuckDB dialect) stating what the universe jobs return, over
# views named after the landed tables.  The tests compare the jobs with it.

ELIGIBLE_CTE = """
eligible AS (
    SELECT DISTINCT symbol, name, status, exchange, tradable, shortable, marginable, easy_to_borrow
    FROM assets
    WHERE status = 'active' AND coalesce(tradable, false) AND exchange IN ('NASDAQ', 'NYSE')
)"""

LATEST_TRADE_CTE = """
latest AS (
    SELECT symbol, ts, trade_id, price FROM trades
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, trade_id DESC) = 1
)"""

TICKER_INFO_CTES = ELIGIBLE_CTE + "," + LATEST_TRADE_CTE + """,
ticker_info AS (
    SELECT e.easy_to_borrow, e.exchange, e.marginable, e.name, l.price, e.shortable,
           e.status, e.symbol, e.tradable
    FROM eligible e JOIN latest l ON l.symbol = e.symbol
    WHERE l.price IS NOT NULL
)"""

LATEST_TRADE_PRICE_SQL = "WITH" + LATEST_TRADE_CTE + "\nSELECT symbol, ts, trade_id, price FROM latest"

NY_DATE_OF_TS = "CAST(timezone('America/New_York', timezone('UTC', ts)) AS DATE)"

TRADING_DATE_OF_TRADES_SQL = f"""
SELECT trade_id, symbol, ts, {NY_DATE_OF_TS} AS trading_date FROM trades"""

READ_ASSETS_SQL = """
SELECT symbol, name, status, exchange, tradable, shortable, marginable, easy_to_borrow
FROM assets WHERE status = 'active'"""

FILTER_TRADABLE_SQL = """
SELECT symbol, exchange FROM assets WHERE tradable AND exchange IN ('NASDAQ', 'NYSE')"""

PROJECT_ASSETS_SQL = """
SELECT DISTINCT symbol, name, status, exchange, tradable, shortable, marginable, easy_to_borrow
FROM assets WHERE status = 'active'"""

ATTACH_LATEST_PRICE_SQL = "WITH" + ELIGIBLE_CTE + "," + LATEST_TRADE_CTE + """
SELECT e.easy_to_borrow, e.exchange, e.marginable, e.name, l.price, e.shortable,
       e.status, e.symbol, e.tradable
FROM eligible e LEFT JOIN latest l ON l.symbol = e.symbol"""

TICKER_INFO_SQL = "WITH" + TICKER_INFO_CTES + "\nSELECT * FROM ticker_info"

DROP_UNPRICED_SQL = "WITH" + TICKER_INFO_CTES + "\nSELECT symbol, price FROM ticker_info"

SCREEN_BY_PRICE_SQL = "WITH" + TICKER_INFO_CTES + "\nSELECT symbol, price FROM ticker_info WHERE price < 5"

TICKER_INFO_DROP_REPORT_SQL = "WITH" + ELIGIBLE_CTE + "," + LATEST_TRADE_CTE + """
SELECT e.symbol, CASE WHEN l.symbol IS NULL THEN 'no_trade' ELSE 'null_price' END AS reason
FROM eligible e LEFT JOIN latest l ON l.symbol = e.symbol
WHERE l.price IS NULL"""

TICKER_INFO_AS_OF_SQL = ("WITH" + TICKER_INFO_CTES.replace(
    "SELECT symbol, ts, trade_id, price FROM trades",
    f"SELECT symbol, ts, trade_id, price FROM trades WHERE received_at <= TIMESTAMP '{DEFAULT_AS_OF}'")
    + "\nSELECT * FROM ticker_info")

UNIVERSE_CHANGES_SQL = ("WITH" + TICKER_INFO_CTES + ",\nbefore AS (WITH" + TICKER_INFO_CTES.replace(
    "SELECT symbol, ts, trade_id, price FROM trades",
    f"SELECT symbol, ts, trade_id, price FROM trades WHERE received_at <= TIMESTAMP '{DEFAULT_AS_OF}'")
    + """\nSELECT symbol, price FROM ticker_info)
SELECT coalesce(b.symbol, a.symbol) AS symbol,
       CASE WHEN b.symbol IS NULL THEN 'entered' WHEN a.symbol IS NULL THEN 'left' ELSE 'repriced' END AS change,
       b.price AS old_price, a.price AS new_price
FROM before b FULL OUTER JOIN ticker_info a ON a.symbol = b.symbol
WHERE b.symbol IS NULL OR a.symbol IS NULL OR b.price IS DISTINCT FROM a.price""")
