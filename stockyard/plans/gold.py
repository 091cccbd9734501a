"""Tables for choosing stocks, built over what the stages load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators import fundamentals as Fu
from stockyard.operators import screening
from stockyard.operators import universe as U
from stockyard.operators.statements import statement_values, trailing_year
from stockyard.plans.history import STOCK_HISTORY_CTES, stock_history
from stockyard.plans.landing import Landing
from stockyard.plans.statements import NAN_AS_NULL, NORMALIZED_ITEM, history_cells
from stockyard.sources.tables import overwrite_table

DATABASE = "gold"
FUNDAMENTALS = ["sector", "industry", "market_cap", "trailing_eps", "debt_to_equity", "avg_volume"]
QUARTER_VALUES = {"total_revenue": "income", "net_income": "income", "total_debt": "balance",
                  "operating_cash_flow": "cash_flow"}
YEAR_VALUES = {"total_revenue": "income", "net_income": "income", "operating_cash_flow": "cash_flow",
               "free_cash_flow": "cash_flow"}


def written(df: DataFrame, table: str, database: str) -> DataFrame:
    overwrite_table(df, f"{database}.{table}", allow_empty=True)
    return df.sparkSession.table(f"{database}.{table}")


def stock_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per stock with history: price, last close, fundamentals and its latest quarter.

    A stock's latest quarter is the latest that any of its statements covers;
    what is missing there stays null rather than come from an older quarter.
    """
    land = Landing(spark, base_dir)
    last = (stock_history(spark, base_dir).groupBy("symbol")
            .agg(F.max_by(F.struct("time", "close"), "time").alias("last"))
            .select("symbol", F.col("last.time").alias("last_day"), F.col("last.close").alias("last_close")))
    info = U.ticker_info(land.assets, land.trades).select("symbol", "name", "exchange", "price").dropDuplicates(["symbol"])
    snapshot = Fu.fundamentals(land.profiles)[0].select(F.col("ticker").alias("symbol"), *FUNDAMENTALS)
    quarters = statement_values(land.cells, QUARTER_VALUES, ("income", "balance", "cash_flow"))
    latest = (quarters.groupBy("symbol").agg(F.max_by(F.struct("period_end", *QUARTER_VALUES), "period_end").alias("q"))
              .select("symbol", F.col("q.period_end").alias("quarter"), *[f"q.{c}" for c in QUARTER_VALUES]))
    return (last.join(info, "symbol").join(snapshot, "symbol", "left").join(latest, "symbol", "left")
            .select("symbol", "name", "exchange", "price", "last_day", "last_close", *FUNDAMENTALS, "quarter", *QUARTER_VALUES))


def build_stock_overview(spark: SparkSession, base_dir: str, database: str = DATABASE) -> DataFrame:
    """Write the overview of low-priced stocks to gold.stock_overview and read it back."""
    return written(stock_overview(spark, base_dir), "stock_overview", database)


def trailing_year_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, income and cash flow of each stock's last four quarters, at every quarter."""
    quarters = statement_values(history_cells(spark, base_dir), YEAR_VALUES, ("income", "cash_flow"))
    return (trailing_year(quarters, list(YEAR_VALUES))
            .select(F.col("symbol").alias("ticker"), F.col("period_end").alias("index"), *YEAR_VALUES))


def rank_industry_peers(spark: SparkSession, base_dir: str, database: str = DATABASE) -> DataFrame:
    """Write each priced stock's place within its industry to gold.industry_peers and read it back."""
    land = Landing(spark, base_dir)
    ranked = screening.rank_peers(U.ticker_info(land.assets, land.trades), Fu.fundamentals(land.profiles)[0])
    return written(ranked, "industry_peers", database)


TRAILING_YEAR_RESULTS_SQL = "WITH" + STOCK_HISTORY_CTES + f""",
cells AS (
    SELECT symbol, period_end, {NORMALIZED_ITEM} AS name, statement, {NAN_AS_NULL} AS value
    FROM statement_cells
    WHERE statement IN ('income', 'cash_flow') AND symbol IN (SELECT symbol FROM stock_history)
),
quarters AS (
    SELECT symbol, period_end,
           max(value) FILTER (WHERE statement = 'income' AND name = 'total_revenue') AS total_revenue,
           max(value) FILTER (WHERE statement = 'income' AND name = 'net_income') AS net_income,
           max(value) FILTER (WHERE statement = 'cash_flow' AND name = 'operating_cash_flow') AS operating_cash_flow,
           max(value) FILTER (WHERE statement = 'cash_flow' AND name = 'free_cash_flow') AS free_cash_flow
    FROM cells GROUP BY ALL
)
SELECT a.symbol AS ticker, a.period_end AS index,
       a.total_revenue + b.total_revenue + c.total_revenue + d.total_revenue AS total_revenue,
       a.net_income + b.net_income + c.net_income + d.net_income AS net_income,
       a.operating_cash_flow + b.operating_cash_flow + c.operating_cash_flow + d.operating_cash_flow AS operating_cash_flow,
       a.free_cash_flow + b.free_cash_flow + c.free_cash_flow + d.free_cash_flow AS free_cash_flow
FROM quarters a
LEFT JOIN quarters b ON b.symbol = a.symbol AND b.period_end = last_day(a.period_end - INTERVAL 3 MONTH)
LEFT JOIN quarters c ON c.symbol = a.symbol AND c.period_end = last_day(a.period_end - INTERVAL 6 MONTH)
LEFT JOIN quarters d ON d.symbol = a.symbol AND d.period_end = last_day(a.period_end - INTERVAL 9 MONTH)"""
