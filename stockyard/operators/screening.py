"""Screening stocks by price: over their own past, and against their industry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.columns import trading_date

NUMBERS_ABOVE_ZERO = "c > 0 and c < double('infinity')"


def low_price_periods(bars: DataFrame, below: float = 5) -> DataFrame:
    """Periods in which each stock closed below a bound.

    ``bars`` has one row per symbol and ``t``.  Bars without a close (null or
    NaN) are passed over; days without a bar don't end a period, a close at or
    above the bound does.  ``ongoing`` marks a period that holds the symbol's last close.
    """
    in_order = Window.partitionBy("symbol").orderBy("t")
    closes = bars.where("c is not null and not isnan(c)").select("symbol", "t", "c", (F.col("c") < below).alias("low"))
    # The number of higher closes so far is the same all through a period.
    marked = closes.withColumns({"higher": F.count_if(~F.col("low")).over(in_order),
                                 "latest": F.lead("t").over(in_order).isNull()})
    return (marked.where("low").groupBy("symbol", "higher")
            .agg(F.min("t").alias("first"), F.max("t").alias("last"), F.count("*").alias("days"),
                 F.min("c").alias("lowest_close"), F.bool_or("latest").alias("ongoing"))
            .select("symbol", trading_date("first").alias("first_day"), trading_date("last").alias("last_day"),
                    "days", "lowest_close", "ongoing"))


def backtest_low_prices(bars: DataFrame, below: float = 5) -> DataFrame:
    """What buying at each month's end whatever closed below a bound, and selling a month later, would have earned.

    Prices that no one could have paid (null, NaN, infinite, zero or less) are
    passed over.  A stock without a close in the next month can't be sold and
    counts in ``held`` only; ``all_growth`` is the mean over stocks at any price.
    """
    month = F.trunc(trading_date("t"), "month")
    closes = (bars.where(NUMBERS_ABOVE_ZERO).groupBy("symbol", month.alias("month"))
              .agg(F.max_by("c", "t").alias("close")))
    in_order = Window.partitionBy("symbol").orderBy("month")
    next_close = F.when(F.lead("month").over(in_order) == F.add_months("month", 1), F.lead("close").over(in_order))
    low, growth = F.col("close") < below, F.col("next_close") / F.col("close")
    return (closes.withColumn("next_close", next_close).groupBy("month")
            .agg(F.count_if(low).alias("held"), F.count_if(low & F.col("next_close").isNotNull()).alias("sold"),
                 F.avg(F.when(low, growth)).alias("growth"), F.avg(growth).alias("all_growth")))


def rank_peers(ticker_info: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Each priced stock among all of exactly the same industry, by price to earnings and by debt.

    Rank 1 is the lowest value, and equal values share a rank.  Price to
    earnings is null for stocks without earnings, which then have no rank.
    """
    finite = ~F.isnan("price") & (F.abs("price") < float("inf"))
    ratio = F.when((F.col("trailing_eps") > 0) & finite, F.col("price") / F.col("trailing_eps").cast("double"))
    stocks = (ticker_info.select("symbol", "price").join(fundamentals.withColumnRenamed("ticker", "symbol"), "symbol")
              .select("symbol", "industry", "price", ratio.alias("price_to_earnings"), "debt_to_equity"))
    industry = Window.partitionBy("industry")

    def rank(column: str):
        place = F.rank().over(industry.orderBy(F.col(column).asc_nulls_last())).cast("long")
        return F.when(F.col("industry").isNotNull() & F.col(column).isNotNull(), place)

    return stocks.select("*", F.when(F.col("industry").isNotNull(), F.count("*").over(industry)).alias("peers"),
                         rank("price_to_earnings").alias("earnings_rank"), rank("debt_to_equity").alias("debt_rank"))
