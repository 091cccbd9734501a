"""Reports of prices that fall below a bound or return, kept right as late trades come in.

Each micro-batch recomputes the days of the symbols that it touches, from the
stored trades of those days, and writes them anew: a late trade can thus add,
change or withdraw a crossing.  Whether a day's first trade crosses depends on
the last trade of an earlier day, so that is settled when the report is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockyard import schemas
from stockyard.streaming.changelog import batch_writer, current_rows
from stockyard.streaming.folds import read_stored
from stockyard.streaming.trades import land_new_trades, start_query, stored_date

TRADE = T.StructType([
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("trade_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
])
CROSSING = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("previous_price", T.DoubleType()),
])
SYMBOL_DAYS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("first", TRADE),
    T.StructField("last", TRADE),
    T.StructField("crossings", T.ArrayType(CROSSING)),
])


def crosses(price: Column, previous: Column, bound: float) -> Column:
    """The two prices lie on different sides: strictly below the bound, or at or above it."""
    return (price < bound) != (previous < bound)


def symbol_days(trades: DataFrame, bound: float) -> DataFrame:
    """First and last trade of each symbol and day, and the crossings between trades of the day.

    ``trades`` are distinct, and have a price.
    """
    previous = F.lag("price").over(Window.partitionBy("symbol", "day").orderBy("ts", "trade_id"))
    trade = F.struct("ts", "trade_id", "price")
    found = F.when(crosses(F.col("price"), F.col("previous_price"), bound), F.struct("trade_id", "ts", "price", "previous_price"))
    return (trades.withColumn("previous_price", previous).groupBy("symbol", "day")
            .agg(F.min(trade).alias("first"), F.max(trade).alias("last"), F.collect_list(found).alias("crossings")))


def start_price_crossings(trades: DataFrame, sink: str, checkpoint: str, bound: float = 5,
                          once: bool = False) -> StreamingQuery:
    """Keep the crossings of ``bound`` current in ``sink``, where :func:`read_price_crossings` finds them."""
    write = batch_writer(f"{sink}/days")

    def land(batch: DataFrame, batch_id: int) -> None:
        new = land_new_trades(batch, batch_id, f"{sink}/trades")
        touched = priced(new).select("symbol", "day").distinct()
        dates = {str(row[0]) for row in touched.select("day").distinct().collect()}
        stored = read_stored(batch.sparkSession, f"{sink}/trades", schemas.TRADES, batch_id + 1, dates)
        write(symbol_days(priced(stored).join(touched, ["symbol", "day"], "left_semi"), bound), batch_id)

    return start_query(trades.writeStream.foreachBatch(land), checkpoint, once)


def priced(trades: DataFrame) -> DataFrame:
    return (trades.where("price is not null and not isnan(price)")
            .select("symbol", stored_date().alias("day"), "ts", "trade_id", "price"))


def read_price_crossings(spark: SparkSession, sink: str, bound: float = 5) -> DataFrame:
    """The crossings as the trades so far make them, with the price before and the direction."""
    days = current_rows(spark, f"{sink}/days", SYMBOL_DAYS, ["symbol", "day"])
    before = F.lag("last.price").over(Window.partitionBy("symbol").orderBy("day"))
    opening = (days.select("symbol", "first", before.alias("previous_price"))
               .select("symbol", "first.trade_id", "first.ts", "first.price", "previous_price")
               .where(crosses(F.col("price"), F.col("previous_price"), bound)))
    within = days.select("symbol", F.inline("crossings"))
    return within.unionByName(opening).select(
        "trade_id", "symbol", "ts", "price", "previous_price",
        F.when(F.col("price") < bound, F.lit("down")).otherwise(F.lit("up")).alias("direction"))
