"""Daily bars: flattening response pages, choosing the latest fetch, rolling
trades up to bars, and shaping the daily history table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.columns import NEW_YORK, local_midnight_utc, trading_date, ts_literal
from stockyard.operators.universe import trade_order, trades_of
from stockyard.sources.landed import explode_bars, zipped_bars

DEFAULT_START = "2010-01-01"
DEFAULT_LIMIT = 10_000
BAR_FIELDS = ["o", "h", "l", "c", "v"]


def flatten_bars(bar_pages: DataFrame) -> DataFrame:
    """One row per bar of every page with the history column names.

    ``t o h l c v`` become ``time open high low close volume``; n and vw are
    dropped.  Bars repeated across fetches are all kept.
    """
    return (bar_pages.select("symbol", explode_bars(bar_pages, ["t"] + BAR_FIELDS))
            .select("symbol", F.col("t").alias("time"), F.col("o").alias("open"),
                    F.col("h").alias("high"), F.col("l").alias("low"),
                    F.col("c").alias("close"), F.col("v").alias("volume")))


def latest_fetch_bars(rows: DataFrame) -> DataFrame:
    """One bar per (symbol, t): the one from the latest fetch (ties: greater page_id).

    ``rows`` is the output of :func:`stockyard.sources.landed.bar_rows`.  This is
    an aggregation, not a window, so copies are reduced map-side before the
    shuffle however many fetches a symbol has.
    """
    newest = F.max_by(F.struct(*BAR_FIELDS), F.struct("fetched_at", "page_id"))
    return (rows.groupBy("symbol", "t").agg(newest.alias("bar"))
            .select("symbol", "t", *[F.col(f"bar.{f}").alias(f) for f in BAR_FIELDS]))


def landed_bars(bar_pages: DataFrame, symbols: DataFrame | None = None,
                start: str | None = None) -> DataFrame:
    """Landed daily bars, one per (symbol, t), optionally for some symbols and from a start.

    The symbol semi-join runs on the pages, before they are exploded, so only
    the pages of wanted symbols are ever flattened.
    """
    pages = bar_pages.select("page_id", "fetched_at", "symbol",
                             zipped_bars(["t"] + BAR_FIELDS).alias("_bars"))
    if symbols is not None:
        pages = pages.join(symbols.select("symbol"), "symbol", "left_semi")
    rows = pages.select("page_id", "fetched_at", "symbol", F.inline("_bars"))
    if start is not None:
        rows = rows.where(F.col("t") >= ts_literal(start))
    return latest_fetch_bars(rows)


def bars_since(bars: DataFrame, start: str = DEFAULT_START) -> DataFrame:
    """Bars at or after ``start`` (midnight UTC, inclusive); there is no end bound."""
    return bars.where(F.col("t") >= ts_literal(start))


def limit_per_symbol(bars: DataFrame, n: int = DEFAULT_LIMIT, order: str = "t") -> DataFrame:
    """Each symbol's ``n`` earliest rows by ``order``.

    After :func:`latest_fetch_bars` a symbol holds at most one daily bar per
    day, so each window partition is bounded by the length of its history.
    With ``spark.sql.optimizer.windowGroupLimitThreshold >= n`` Spark also
    applies the limit map-side before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col(order)))
    return bars.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def daily_bars(trades: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """Roll trades up to one OHLCV bar per symbol and local trading day.

    Trades with a null price are left out and each trade_id counts once.  ``t``
    is the day's local midnight in UTC; open and close are the earliest and
    latest prices by (ts, trade_id), high and low the extremes, volume the sum
    of sizes.

    Plan: the de-duplication groups by (symbol, day, trade_id), so even a
    symbol with a large share of all trades spreads over every shuffle
    partition by trade_id; the bar aggregation then runs partially on the
    de-duplicated rows, and its shuffle carries one row per group per task.
    """
    priced = (trades.where(F.col("price").isNotNull())
              .select("symbol", "trade_id", "ts", "price", "size",
                      trading_date("ts", tz).alias("day")))
    once = (priced.groupBy("symbol", "day", "trade_id")
            .agg(F.any_value("ts").alias("ts"), F.any_value("price").alias("price"),
                 F.any_value("size").alias("size")))
    bars = once.groupBy("symbol", "day").agg(
        F.min_by("price", trade_order()).alias("o"),
        F.max("price").alias("h"),
        F.min("price").alias("l"),
        F.max_by("price", trade_order()).alias("c"),
        F.sum("size").alias("v"))
    return bars.select("symbol", local_midnight_utc("day", tz).alias("t"), "day",
                       "o", "h", "l", "c", "v")


def to_history(bars: DataFrame, tz: str = NEW_YORK, time: Column | None = None) -> DataFrame:
    """Shape bars as the stock_history table: the local date plus OHLCV, renamed."""
    day = time if time is not None else trading_date("t", tz)
    return bars.select(
        F.col("symbol").cast("string").alias("symbol"),
        day.cast("date").alias("time"),
        F.col("o").cast("double").alias("open"),
        F.col("h").cast("double").alias("high"),
        F.col("l").cast("double").alias("low"),
        F.col("c").cast("double").alias("close"),
        F.col("v").cast("bigint").alias("volume"))


def screened_symbols(ticker_info: DataFrame, below: float = 5) -> DataFrame:
    """Distinct symbols of the universe whose latest price is strictly below ``below``."""
    return ticker_info.where(F.col("price") < F.lit(below)).select("symbol").distinct()


def history_symbols(ticker_info: DataFrame, bar_pages: DataFrame, below: float = 5,
                    start: str = DEFAULT_START) -> DataFrame:
    """The distinct symbols :func:`stock_history` would hold, without building it.

    A screened symbol has history exactly when one of its pages holds a bar
    at or after ``start``; that is tested per page with ``exists`` over the
    bar times only, so no bar is exploded, shuffled or ranked.
    """
    since = ts_literal(start)
    with_bars = (bar_pages.where(F.exists(F.col("bars.t"), lambda t: t >= since))
                 .select("symbol"))
    return screened_symbols(ticker_info, below).join(with_bars, "symbol", "left_semi")


def stock_history(ticker_info: DataFrame, bar_pages: DataFrame, below: float = 5,
                  start: str = DEFAULT_START, limit: int = DEFAULT_LIMIT,
                  tz: str = NEW_YORK, observations: dict | None = None) -> DataFrame:
    """Daily history of cheap stocks from landed bar pages.

    Screen the universe, keep the pages of screened symbols, choose the
    latest fetch of each bar, keep bars from ``start`` on, cap each symbol at
    its ``limit`` earliest bars and shape them as stock_history.  Each bar
    appears once even if a symbol is listed twice in the universe.

    ``observations`` may hold Observation objects under ``screened`` and
    ``history_symbols``; they are filled while the result is computed.
    """
    observations = observations or {}
    symbols = screened_symbols(ticker_info, below)
    if "screened" in observations:
        symbols = symbols.observe(observations["screened"], F.count(F.lit(1)).alias("n"))
    bars = landed_bars(bar_pages, symbols=symbols, start=start)
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("t")))
    limited = bars.withColumn("_rank", rank).where(F.col("_rank") <= limit)
    if "history_symbols" in observations:
        limited = limited.observe(observations["history_symbols"],
                                  F.count_if(F.col("_rank") == 1).alias("n"))
    return to_history(limited.drop("_rank"), tz)


def stock_history_from_trades(ticker_info: DataFrame, trades: DataFrame, below: float = 5,
                              start: str = DEFAULT_START, limit: int = DEFAULT_LIMIT,
                              tz: str = NEW_YORK) -> DataFrame:
    """Daily history of cheap stocks with bars rolled up from trades."""
    symbols = screened_symbols(ticker_info, below)
    bars = daily_bars(trades_of(trades, symbols), tz).where(F.col("day") >= F.lit(start).cast("date"))
    return to_history(limit_per_symbol(bars, limit, order="day"), tz, time=F.col("day"))
