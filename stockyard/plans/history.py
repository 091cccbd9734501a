"""Jobs that land and inspect the daily price history (bronze.stock_history)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.functions.columns import ts_literal
from stockyard.operators import bars as B
from stockyard.operators import screening as S
from stockyard.operators import universe as U
from stockyard.operators.shaping import fill_missing
from stockyard.plans.landing import Landing
from stockyard.plans.stage_log import StageRecord, append_record
from stockyard.plans.universe import TICKER_INFO_CTES
from stockyard.session import checkpoint_root
from stockyard.sources.bar_files import read_records, typed_bars
from stockyard.sources.landed import bar_rows
from stockyard.sources.tables import (WriteResult, overwrite_split, overwrite_table, read_partitions, read_table, replace_partitions,
                                      stored_partitions, upsert)

DATABASE = "bronze"
YEAR = "year(time)"
MERGE_INITIAL_CUTOFF = "2024-12-31 00:00:00"


def flatten_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed bar as a history-named row (repeats across fetches kept)."""
    return B.flatten_bars(Landing(spark, base_dir).bar_pages)


def read_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed bar with its page id and fetch time."""
    return bar_rows(Landing(spark, base_dir).bar_pages)


def bars_since(spark: SparkSession, base_dir: str, start: str = B.DEFAULT_START) -> DataFrame:
    """Landed bars (latest fetch per symbol and t) at or after ``start``."""
    return B.landed_bars(Landing(spark, base_dir).bar_pages, start=start)


def limit_bars_per_symbol(spark: SparkSession, base_dir: str, start: str = B.DEFAULT_START,
                          n: int = B.DEFAULT_LIMIT) -> DataFrame:
    """Each symbol's ``n`` earliest landed bars at or after ``start``."""
    return B.limit_per_symbol(B.landed_bars(Landing(spark, base_dir).bar_pages, start=start), n)


def daily_bars_from_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """One OHLCV bar per symbol and New York trading day, rolled up from trades."""
    return B.daily_bars(Landing(spark, base_dir).trades).drop("day")


def bars_for_screened_symbols(spark: SparkSession, base_dir: str, below: float = 5) -> DataFrame:
    """The whole landed bar history (any date) of symbols priced below ``below``."""
    land = Landing(spark, base_dir)
    symbols = B.screened_symbols(U.ticker_info(land.assets, land.trades), below)
    return B.landed_bars(land.bar_pages, symbols=symbols)


def stock_history(spark: SparkSession, base_dir: str, fetched_before: str | None = None) -> DataFrame:
    """stock_history computed from the landings (not written).

    ``fetched_before`` restricts the bar pages to fetches before that time.
    """
    land = Landing(spark, base_dir)
    pages = land.bar_pages
    if fetched_before is not None:
        pages = pages.where(F.col("fetched_at") < ts_literal(fetched_before))
    return B.stock_history(U.ticker_info(land.assets, land.trades), pages)


def write_stock_history(history: DataFrame, database: str = DATABASE,
                        allow_empty: bool = True) -> WriteResult:
    """Replace ``<database>.stock_history``, kept by year; the bar count is observed during the write."""
    return overwrite_table(history, f"{database}.stock_history", allow_empty=allow_empty, evolve=True, partition=YEAR)


def load_history(spark: SparkSession, history: DataFrame, database: str) -> DataFrame:
    """Replace stock_history, log its bar count and read it back."""
    result = write_stock_history(history, database)
    append_record(spark, database, StageRecord("load_stock_history", {"stock_history": (result.location, result.rows)},
                                               counts={"bars": result.rows}))
    return read_table(spark, result.table, schemas.STOCK_HISTORY)


def load_stock_history(spark: SparkSession, base_dir: str, database: str = DATABASE) -> DataFrame:
    """Write the daily bar history of eligible stocks last traded below 5 and read it back."""
    return load_history(spark, stock_history(spark, base_dir), database)


def load_stock_history_from_trades(spark: SparkSession, base_dir: str,
                                   database: str = DATABASE) -> DataFrame:
    """Write stock_history with daily bars rolled up from trades instead of landed bars."""
    land = Landing(spark, base_dir)
    return load_history(spark, B.stock_history_from_trades(U.ticker_info(land.assets, land.trades), land.trades), database)


def fill_history_from_trades(spark: SparkSession, base_dir: str, database: str = DATABASE) -> DataFrame:
    """Write the landed history with its missing days filled by bars rolled up from trades.

    A landed bar is always taken as it is; ``source`` tells where a row comes from.
    """
    land, name = Landing(spark, base_dir), f"{database}.stock_history_filled"
    rolled = B.stock_history_from_trades(U.ticker_info(land.assets, land.trades), land.trades)
    filled = fill_missing(stock_history(spark, base_dir).withColumn("source", F.lit("landed")),
                          rolled.withColumn("source", F.lit("trades")), ["symbol", "time"])
    overwrite_table(filled, name, allow_empty=True)
    return spark.table(name)


def import_bar_files(spark: SparkSession, batches: list[str], database: str = DATABASE) -> DataFrame:
    """Load delivered text files, a folder per batch, into ``imported_bars`` and return it.

    Unreadable records go to ``imported_bars_rejects`` with their text and what is wrong with them.
    """
    bars = typed_bars(read_records(spark, batches)).withColumn("outcome", F.expr("if(unreadable is null, 'bar', 'reject')"))
    overwrite_split(bars, "outcome", {f"{database}.imported_bars": ("bar", schemas.STOCK_HISTORY.fieldNames()),
                                      f"{database}.imported_bars_rejects": ("reject", ["record", "unreadable"])})
    return spark.table(f"{database}.imported_bars")


def low_price_periods(spark: SparkSession, base_dir: str, below: float = 5) -> DataFrame:
    """The periods in which each stock, whatever its price today, closed below ``below``."""
    return S.low_price_periods(bars_since(spark, base_dir), below)


def backtest_low_price_screen(spark: SparkSession, base_dir: str, below: float = 5) -> DataFrame:
    """How stocks that closed a month below ``below`` did in the next one, against all stocks."""
    return S.backtest_low_prices(bars_since(spark, base_dir), below)


def read_stage_table(spark: SparkSession, base_dir: str, database: str = DATABASE) -> DataFrame:
    """Write stock_history, then resolve it by name with its declared schema."""
    write_stock_history(stock_history(spark, base_dir), database)
    return read_table(spark, f"{database}.stock_history", schemas.STOCK_HISTORY)


def merge_stock_history(spark: SparkSession, base_dir: str, database: str = DATABASE,
                        initial_cutoff: str = MERGE_INITIAL_CUTOFF) -> DataFrame:
    """Load history from the pages fetched before ``initial_cutoff``, then merge the rest.

    The merge reads only the pages landed since the cutoff: their bars are
    newer than every stored bar, so a stored (symbol, time) they cover is
    replaced, new ones are inserted and the others stay.  The result equals a
    full load over all pages, and rerunning the same merge changes nothing.
    """
    land = Landing(spark, base_dir)
    universe = U.ticker_info(land.assets, land.trades)
    cutoff = ts_literal(initial_cutoff)
    write_stock_history(B.stock_history(universe, land.bar_pages.where(F.col("fetched_at") < cutoff)),
                        database)
    newer = B.stock_history(universe, land.bar_pages.where(F.col("fetched_at") >= cutoff))
    merge_into_history(spark, newer, database)
    return read_table(spark, f"{database}.stock_history", schemas.STOCK_HISTORY)


def merge_into_history(spark: SparkSession, updates: DataFrame, database: str = DATABASE,
                       limit: int = B.DEFAULT_LIMIT) -> WriteResult:
    """Upsert ``updates`` into ``<database>.stock_history`` by (symbol, time).

    Only the years that the updates touch are read and written again.  A symbol
    that now exceeds the cap is the exception: its later years have to give up
    rows, so the whole table is written.
    """
    name = f"{database}.stock_history"
    checkpoint_root(spark)
    updates = updates.select(*schemas.STOCK_HISTORY.fieldNames()).checkpoint()
    years = [str(row[0]) for row in updates.select(F.year("time")).distinct().collect()]  # a few dozen at most
    others = [year for year in stored_partitions(spark, name) if year not in years]
    merged = upsert(read_partitions(spark, name, years), updates, ["symbol", "time"])

    counts = read_partitions(spark, name, others).select("symbol").union(merged.select("symbol")).groupBy("symbol").count()
    if counts.where(F.col("count") > limit).limit(1).count():
        whole = read_partitions(spark, name, others).unionByName(merged)
        return write_stock_history(B.limit_per_symbol(whole, limit, order="time"), database)
    return replace_partitions(merged, name, YEAR, years)


def history_symbols(history: DataFrame) -> DataFrame:
    """Distinct symbols of a stock_history frame."""
    return history.select("symbol").distinct()


def history_symbol_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols with daily history, derived from the landings without building the history."""
    land = Landing(spark, base_dir)
    return B.history_symbols(U.ticker_info(land.assets, land.trades), land.bar_pages)


def distinct_history_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols with daily history and their number of history rows."""
    return (stock_history(spark, base_dir).groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("bars")))


def history_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol: first and last day, days of history, and rows with a null close."""
    return (stock_history(spark, base_dir).groupBy("symbol")
            .agg(F.min("time").alias("first_day"), F.max("time").alias("last_day"),
                 F.count(F.lit(1)).alias("days"),
                 F.count_if(F.col("close").isNull()).alias("null_closes")))


def screened_without_history(spark: SparkSession, base_dir: str, below: float = 5,
                             start: str = B.DEFAULT_START) -> DataFrame:
    """Screened symbols that get no history: no_bars, or before_start (all bars too old)."""
    land = Landing(spark, base_dir)
    info = U.ticker_info(land.assets, land.trades)
    screened = U.screen_by_price(info, below).select("symbol", "price")
    missing = screened.join(B.history_symbols(info, land.bar_pages, below, start), "symbol", "left_anti")
    with_bars = (land.bar_pages.where(F.size("bars") > 0).select("symbol").distinct()
                 .withColumn("has_bars", F.lit(True)))
    return (missing.join(with_bars, "symbol", "left")
            .select("symbol", "price",
                    F.when(F.col("has_bars"), F.lit("before_start"))
                    .otherwise(F.lit("no_bars")).alias("reason")))


def gap_report(history: DataFrame) -> DataFrame:
    """Market days missing from each symbol's history between its first and last day.

    Market days are the days on which any symbol has a history row.  Each
    symbol's span is expanded to calendar days (bounded by its history length),
    kept where the market traded and anti-joined with the symbol's own days.
    One row per symbol with a gap: first_day, last_day, market_days in the
    span, days present, missing_days and the first missing day.
    """
    days = history.select("symbol", "time").distinct()
    market = days.select(F.col("time").alias("day")).distinct()
    spans = history.groupBy("symbol").agg(F.min("time").alias("first_day"),
                                          F.max("time").alias("last_day"))
    expected = (spans.select("symbol", "first_day", "last_day",
                             F.explode(F.sequence("first_day", "last_day")).alias("day"))
                .join(market, "day", "left_semi"))
    missing = expected.join(days.withColumnRenamed("time", "day"), ["symbol", "day"], "left_anti")
    counts = expected.groupBy("symbol", "first_day", "last_day").agg(
        F.count(F.lit(1)).alias("market_days"))
    gaps = missing.groupBy("symbol").agg(F.count(F.lit(1)).alias("missing_days"),
                                         F.min("day").alias("first_missing"))
    return (counts.join(gaps, "symbol")
            .select("symbol", "first_day", "last_day", "market_days",
                    (F.col("market_days") - F.col("missing_days")).alias("days"),
                    "missing_days", "first_missing"))


def history_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market days missing from each symbol's daily history (symbols with a gap only)."""
    return gap_report(stock_history(spark, base_dir))


# Reference SQL (DuckDB dialect) for the history jobs; see plans.universe.

BAR_ROWS_CTE = """
bar_rows AS (
    SELECT page_id, fetched_at, symbol, unnest(bars, recursive := true) FROM bar_pages
)"""

LANDED_BARS_CTE = BAR_ROWS_CTE + """,
landed AS (
    SELECT symbol, t, o, h, l, c, v FROM bar_rows
    QUALIFY row_number() OVER (PARTITION BY symbol, t ORDER BY fetched_at DESC, page_id DESC) = 1
)"""

STOCK_HISTORY_CTES = TICKER_INFO_CTES + "," + LANDED_BARS_CTE + """,
screened AS (SELECT DISTINCT symbol FROM ticker_info WHERE price < 5),
history_bars AS (
    SELECT * FROM landed
    WHERE t >= TIMESTAMP '2010-01-01' AND symbol IN (SELECT symbol FROM screened)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY t) <= 10000
),
stock_history AS (
    SELECT symbol, CAST(timezone('America/New_York', timezone('UTC', t)) AS DATE) AS time,
           o AS open, h AS high, l AS low, c AS close, v AS volume
    FROM history_bars
)"""

DAILY_BARS_CTE = """
once AS (
    SELECT * FROM trades WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trade_id) = 1
),
daily AS (
    SELECT symbol, CAST(timezone('America/New_York', timezone('UTC', ts)) AS DATE) AS day,
           first(price ORDER BY ts, trade_id) AS o, max(price) AS h, min(price) AS l,
           last(price ORDER BY ts, trade_id) AS c, CAST(sum(size) AS BIGINT) AS v
    FROM once GROUP BY ALL
)"""

FLATTEN_BARS_SQL = "WITH" + BAR_ROWS_CTE + """
SELECT symbol, t AS time, o AS open, h AS high, l AS low, c AS close, v AS volume FROM bar_rows"""

READ_BARS_SQL = "WITH" + BAR_ROWS_CTE + "\nSELECT * FROM bar_rows"

BARS_SINCE_SQL = "WITH" + LANDED_BARS_CTE + "\nSELECT * FROM landed WHERE t >= TIMESTAMP '2010-01-01'"

LIMIT_BARS_PER_SYMBOL_SQL = "WITH" + LANDED_BARS_CTE + """
SELECT * FROM landed WHERE t >= TIMESTAMP '2010-01-01'
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY t) <= 10000"""

DAILY_BARS_FROM_TRADES_SQL = "WITH" + DAILY_BARS_CTE + """
SELECT symbol, timezone('UTC', timezone('America/New_York', CAST(day AS TIMESTAMP))) AS t,
       o, h, l, c, v
FROM daily"""

BARS_FOR_SCREENED_SYMBOLS_SQL = "WITH" + TICKER_INFO_CTES + "," + LANDED_BARS_CTE + """
SELECT * FROM landed WHERE symbol IN (SELECT symbol FROM ticker_info WHERE price < 5)"""

STOCK_HISTORY_SQL = "WITH" + STOCK_HISTORY_CTES + "\nSELECT * FROM stock_history"

STOCK_HISTORY_FROM_TRADES_SQL = "WITH" + TICKER_INFO_CTES + "," + DAILY_BARS_CTE + """
SELECT symbol, day AS time, o AS open, h AS high, l AS low, c AS close, v AS volume
FROM daily
WHERE symbol IN (SELECT symbol FROM ticker_info WHERE price < 5) AND day >= DATE '2010-01-01'
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY day) <= 10000"""

DISTINCT_HISTORY_SYMBOLS_SQL = "WITH" + STOCK_HISTORY_CTES + """
SELECT symbol, count(*) AS bars FROM stock_history GROUP BY symbol"""

HISTORY_COVERAGE_SQL = "WITH" + STOCK_HISTORY_CTES + """
SELECT symbol, min(time) AS first_day, max(time) AS last_day, count(*) AS days,
       count(*) FILTER (WHERE close IS NULL) AS null_closes
FROM stock_history GROUP BY symbol"""

SCREENED_WITHOUT_HISTORY_SQL = "WITH" + STOCK_HISTORY_CTES + """
SELECT t.symbol, t.price,
       CASE WHEN t.symbol IN (SELECT symbol FROM bar_rows) THEN 'before_start' ELSE 'no_bars' END AS reason
FROM ticker_info t
WHERE t.price < 5 AND t.symbol NOT IN (SELECT symbol FROM stock_history)"""

HISTORY_GAP_REPORT_SQL = "WITH" + STOCK_HISTORY_CTES + """,
market AS (SELECT DISTINCT time AS day FROM stock_history),
spans AS (SELECT symbol, min(time) AS first_day, max(time) AS last_day FROM stock_history GROUP BY symbol),
expected AS (
    SELECT s.symbol, s.first_day, s.last_day, m.day FROM spans s
    JOIN market m ON m.day BETWEEN s.first_day AND s.last_day
),
missing AS (
    SELECT symbol, day FROM expected e
    WHERE NOT EXISTS (SELECT 1 FROM stock_history h WHERE h.symbol = e.symbol AND h.time = e.day)
)
SELECT e.symbol, e.first_day, e.last_day, count(*) AS market_days,
       count(*) - (SELECT count(*) FROM missing m WHERE m.symbol = e.symbol) AS days,
       (SELECT count(*) FROM missing m WHERE m.symbol = e.symbol) AS missing_days,
       (SELECT min(day) FROM missing m WHERE m.symbol = e.symbol) AS first_missing
FROM expected e GROUP BY e.symbol, e.first_day, e.last_day
HAVING (SELECT count(*) FROM missing m WHERE m.symbol = e.symbol) > 0"""


FILL_HISTORY_FROM_TRADES_SQL = "WITH" + STOCK_HISTORY_CTES + "," + DAILY_BARS_CTE + """,
rolled AS (
    SELECT symbol, day AS time, o AS open, h AS high, l AS low, c AS close, v AS volume
    FROM daily
    WHERE symbol IN (SELECT symbol FROM screened) AND day >= DATE '2010-01-01'
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY day) <= 10000
)
SELECT *, 'landed' AS source FROM stock_history
UNION ALL
SELECT *, 'trades' AS source FROM rolled r
WHERE NOT EXISTS (SELECT 1 FROM stock_history h WHERE h.symbol = r.symbol AND h.time = r.time)"""

NEW_YORK_BARS_CTE = LANDED_BARS_CTE + """,
bars AS (
    SELECT symbol, t, c, CAST(timezone('America/New_York', timezone('UTC', t)) AS DATE) AS day
    FROM landed WHERE t >= TIMESTAMP '2010-01-01'
)"""

LOW_PRICE_PERIODS_SQL = "WITH" + NEW_YORK_BARS_CTE + """,
closes AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY t) AS place,
           row_number() OVER (PARTITION BY symbol, c < 5 ORDER BY t) AS place_on_side,
           t = max(t) OVER (PARTITION BY symbol) AS latest
    FROM bars WHERE c IS NOT NULL AND NOT isnan(c)
)
SELECT symbol, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
       min(c) AS lowest_close, bool_or(latest) AS ongoing
FROM closes WHERE c < 5 GROUP BY symbol, place - place_on_side"""

BACKTEST_LOW_PRICE_SCREEN_SQL = "WITH" + NEW_YORK_BARS_CTE + """,
closes AS (
    SELECT symbol, date_trunc('month', day) AS month, arg_max(c, t) AS close
    FROM bars WHERE c > 0 AND isfinite(c) GROUP BY ALL
),
held AS (
    SELECT a.month, a.close, b.close / a.close AS growth
    FROM closes a LEFT JOIN closes b ON b.symbol = a.symbol AND b.month = a.month + INTERVAL 1 MONTH
)
SELECT CAST(month AS DATE) AS month, count(*) FILTER (WHERE close < 5) AS held,
       count(growth) FILTER (WHERE close < 5) AS sold, avg(growth) FILTER (WHERE close < 5) AS growth,
       avg(growth) AS all_growth
FROM held GROUP BY ALL"""
