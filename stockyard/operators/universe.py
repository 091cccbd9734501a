"""The priced universe: eligible assets and the price of their latest trade.

An asset is eligible when its status is exactly ``active``, ``tradable`` is
true (null fails) and its exchange is exactly one of the listed exchanges.
A symbol's latest trade is the one with the greatest ``ts``, ties broken by
the greater ``trade_id``.  Redelivered copies of a trade are identical, so
they cannot change which trade is latest; no de-duplication pass is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard import schemas

DEFAULT_EXCHANGES = ("NASDAQ", "NYSE")
SYMBOL_PARTS = 16


def trade_order() -> Column:
    """Order of trades in time: by ts, then trade_id."""
    return F.struct(F.col("ts"), F.col("trade_id"))


def is_tradable_on(exchanges=DEFAULT_EXCHANGES) -> Column:
    """Tradable (null fails) and listed on one of ``exchanges`` (exact match)."""
    return F.coalesce(F.col("tradable"), F.lit(False)) & F.col("exchange").isin(*exchanges)


def filter_tradable(assets: DataFrame, exchanges=DEFAULT_EXCHANGES) -> DataFrame:
    """Asset rows that are tradable on the listed exchanges; status is not tested."""
    return assets.where(is_tradable_on(exchanges))


def project_assets(assets: DataFrame, status: str = "active") -> DataFrame:
    """Distinct active asset rows with the eight universe attributes."""
    return (assets.where(F.col("status") == status)
            .select(*schemas.ASSET_ATTRIBUTES).distinct())


def eligible_assets(assets: DataFrame, exchanges=DEFAULT_EXCHANGES,
                    status: str = "active") -> DataFrame:
    """One row per eligible asset (identical repeated rows once)."""
    return (assets.where((F.col("status") == status) & is_tradable_on(exchanges))
            .select(*schemas.ASSET_ATTRIBUTES).distinct())


def latest_trade(trades: DataFrame) -> DataFrame:
    """symbol, ts, trade_id and price of each symbol's newest trade (null price kept).

    A single aggregation with map-side partial aggregation, so a symbol that
    holds a large share of all trades is reduced inside every map task before
    the shuffle.
    """
    latest = F.max_by(F.struct("ts", "trade_id", "price"), trade_order())
    return (trades.groupBy("symbol").agg(latest.alias("latest"))
            .select("symbol", "latest.ts", "latest.trade_id", "latest.price"))


def trades_of(trades: DataFrame, symbols: DataFrame) -> DataFrame:
    """The trades of some symbols.

    A small symbol list is broadcast.  A larger one is shuffled together with
    the trades, so each symbol is split into SYMBOL_PARTS parts by trade id: a
    symbol that holds a large share of all trades doesn't end up in one task.
    """
    part = F.pmod(F.xxhash64("trade_id"), F.lit(SYMBOL_PARTS)).cast("int")
    parts = symbols.select("symbol", F.explode(F.sequence(F.lit(0), F.lit(SYMBOL_PARTS - 1))).alias("part"))
    return trades.withColumn("part", part).join(parts, ["symbol", "part"], "left_semi").select(trades.columns)


def attach_latest_price(eligible: DataFrame, trades: DataFrame) -> DataFrame:
    """Each eligible asset with its latest trade's price (null when none or null).

    Also carries ``has_trade`` so callers can tell the two null cases apart.
    Trades are reduced to one row per symbol before they meet the assets, so
    raw trades are never shuffled, however long the asset list is.
    """
    latest = latest_trade(trades).select(
        "symbol", "price", F.lit(True).alias("has_trade"))
    return (eligible.join(latest, "symbol", "left")
            .withColumn("has_trade", F.coalesce("has_trade", F.lit(False))))


def ticker_info_columns(df: DataFrame) -> DataFrame:
    return df.select(*schemas.TICKER_INFO.fieldNames())


def ticker_info(assets: DataFrame, trades: DataFrame,
                exchanges=DEFAULT_EXCHANGES) -> DataFrame:
    """The priced universe: eligible assets whose latest trade has a price (0 stays)."""
    priced = attach_latest_price(eligible_assets(assets, exchanges), trades)
    return ticker_info_columns(drop_unpriced(priced))


def drop_unpriced(df: DataFrame) -> DataFrame:
    """Drop rows whose price is null; zero stays (NaN is not treated as missing)."""
    return df.where(F.col("price").isNotNull())


def screen_by_price(df: DataFrame, below: float = 5) -> DataFrame:
    """Rows whose price is strictly below ``below``."""
    return df.where(F.col("price") < F.lit(below))


def ticker_info_drop_report(assets: DataFrame, trades: DataFrame,
                            exchanges=DEFAULT_EXCHANGES) -> DataFrame:
    """Why each eligible asset is missing from the universe: no_trade or null_price."""
    priced = attach_latest_price(eligible_assets(assets, exchanges), trades)
    return (priced.where(F.col("price").isNull())
            .select("symbol", F.when(F.col("has_trade"), F.lit("null_price"))
                    .otherwise(F.lit("no_trade")).alias("reason")))


def trades_known_at(trades: DataFrame, cutoff: Column) -> DataFrame:
    """Trades that had landed by ``cutoff`` (received_at at or before it)."""
    return trades.where(F.col("received_at") <= cutoff)


def universe_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Symbols entering, leaving or repriced between two universes.

    One row per changed symbol: symbol, change ('entered', 'left' or
    'repriced') and the old and new prices.  One full outer join on symbol.
    """
    old = before.select("symbol", F.col("price").alias("old_price"), F.lit(True).alias("_old"))
    new = after.select("symbol", F.col("price").alias("new_price"), F.lit(True).alias("_new"))
    both = old.join(new, "symbol", "full_outer")
    change = (F.when(F.col("_old").isNull(), F.lit("entered"))
              .when(F.col("_new").isNull(), F.lit("left"))
              .when(~F.col("old_price").eqNullSafe(F.col("new_price")), F.lit("repriced")))
    return (both.select("symbol", change.alias("change"), "old_price", "new_price")
            .where(F.col("change").isNotNull()))
