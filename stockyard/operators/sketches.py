"""Approximate screens over trades, computed with mergeable sketches.

Both aggregates merge partial sketches map-side, so a hot symbol or day never
funnels its raw rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import NEW_YORK, trading_date

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 20_000


def approx_distinct_symbols_per_day(trades: DataFrame, tz: str = NEW_YORK,
                                    rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct symbols traded per local trading day (HyperLogLog++)."""
    return (trades.where(F.col("price").isNotNull())
            .groupBy(trading_date("ts", tz).alias("trading_date"))
            .agg(F.approx_count_distinct("symbol", rsd).cast("double").alias("symbols")))


def approx_trade_price_quantiles(trades: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median and 95th-percentile trade price per symbol.

    Each trade_id counts once: copies are collapsed by (symbol, trade_id)
    first, which spreads a hot symbol over all partitions by trade_id.
    """
    once = (trades.where(F.col("price").isNotNull())
            .groupBy("symbol", "trade_id").agg(F.any_value("price").alias("price")))
    q = F.percentile_approx("price", [0.5, 0.95], accuracy)
    return (once.groupBy("symbol").agg(q.alias("q"))
            .select("symbol", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))
