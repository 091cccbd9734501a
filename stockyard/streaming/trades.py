"""Continuous jobs over the trade stream.

Trades are read as a stream in landing order.  A trade may land again, and late:
de-duplication compares each micro-batch with the trades stored for the same
dates, so it needs no state and drops nothing that is new.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockyard import schemas
from stockyard.functions.columns import NEW_YORK, local_midnight_utc, trading_date
from stockyard.operators import universe as U
from stockyard.operators.quality import split_trade_quality
from stockyard.operators.universe import trade_order
from stockyard.session import checkpoint_root
from stockyard.streaming.changelog import DELETED, batch_writer, current_rows
from stockyard.streaming.folds import DATE, fold_batches, read_stored

FILE_ROWS = 2_000_000

LATEST_PRICE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("trade_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
])

ORDER_KEY = T.StructType([
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("trade_id", T.LongType()),
])

BAR_PART = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("t", T.TimestampNTZType()),
    T.StructField("o_key", ORDER_KEY),
    T.StructField("o", T.DoubleType()),
    T.StructField("h", T.DoubleType()),
    T.StructField("l", T.DoubleType()),
    T.StructField("c_key", ORDER_KEY),
    T.StructField("c", T.DoubleType()),
    T.StructField("v", T.LongType()),
])

QUARANTINE = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("rules", T.StringType()),
])

TICKER_INFO_CHANGES = T.StructType(schemas.TICKER_INFO.fields + [
    T.StructField(DELETED, T.BooleanType())])


def start_query(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stored_date() -> Column:
    """The date under which a trade is stored."""
    return F.coalesce(F.to_date("ts"), F.lit("1970-01-01").cast("date"))


def by_date(trades: DataFrame, counts: dict[dt.date, int]) -> DataFrame:
    """``trades`` with each date's rows brought together, in as many parts as its size asks for.

    The number of files then follows the data, not the number of tasks.  This
    is done by hand, as streams run without adaptive execution.
    """
    large = {date: rows // FILE_ROWS + 1 for date, rows in counts.items() if rows > FILE_ROWS}
    parts = F.lit(1)
    for date, number in large.items():
        parts = F.when(F.col(DATE) == F.lit(date), number).otherwise(parts)
    return trades.repartition(DATE, F.pmod(F.xxhash64("trade_id"), parts))


def land_new_trades(batch: DataFrame, batch_id: int, sink: str) -> DataFrame:
    """Write the batch's trades that no earlier batch landed, and read them back.

    Copies of a trade share its time, so only the stored trades of the dates in
    the batch are looked at, however late a copy comes.  The batch's own earlier
    output is left out and replaced, which makes a replay safe.  A date's trades
    are brought together before the write (:func:`by_date`).
    """
    spark = batch.sparkSession
    fresh = batch.withColumn(DATE, stored_date()).dropDuplicates([DATE, "trade_id"])
    counts = {row[0]: row[1] for row in batch.groupBy(stored_date()).count().collect()}
    if batch_id > 0:
        stored = read_stored(spark, sink, schemas.TRADES, batch_id, {str(date) for date in counts})
        fresh = fresh.join(stored.select(stored_date().alias(DATE), "trade_id"), [DATE, "trade_id"], "left_anti")
    folder = f"{sink}/batch={batch_id}"
    by_date(fresh, counts).write.mode("overwrite").partitionBy(DATE).parquet(folder)
    return spark.read.schema(schemas.TRADES).parquet(folder).select(*schemas.TRADES.fieldNames())


def start_dedup_trades(trades: DataFrame, sink: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Land each distinct trade once, in folders by micro-batch and trade date."""
    def land(batch: DataFrame, batch_id: int) -> None:
        land_new_trades(batch, batch_id, sink)

    return start_query(trades.writeStream.foreachBatch(land), checkpoint, once)


def read_trades(spark: SparkSession, sink: str) -> DataFrame:
    """The distinct trades landed so far."""
    return read_stored(spark, sink, schemas.TRADES)


def fold_trades(spark: SparkSession, sink: str) -> str | None:
    """Fold the small files of landed trades into few, while readers and the stream go on."""
    return fold_batches(spark, sink, schemas.TRADES, stored_date())


def latest_prices(trades: DataFrame) -> DataFrame:
    """Streaming aggregation: each symbol's latest trade (state: one row per symbol).

    A late trade with an older ts never wins; a redelivered copy changes nothing.
    """
    latest = F.max_by(F.struct("ts", "trade_id", "price"), trade_order())
    return (trades.groupBy("symbol").agg(latest.alias("latest"))
            .select("symbol", "latest.ts", "latest.trade_id", "latest.price"))


def start_latest_prices(trades: DataFrame, sink: str, checkpoint: str,
                        once: bool = False) -> StreamingQuery:
    """Keep each symbol's latest trade price current in an upsert-by-symbol table."""
    writer = (latest_prices(trades).writeStream.outputMode("update")
              .foreachBatch(batch_writer(sink)))
    return start_query(writer, checkpoint, once)


def daily_bar_parts(trades: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """Partial OHLCV bars per (symbol, trading day) of some distinct trades.

    Each part keeps the order keys of its first and last trade, so
    :func:`merge_bar_parts` combines the parts of several batches exactly.
    """
    parts = (trades.where(F.col("price").isNotNull())
             .groupBy("symbol", trading_date("ts", tz).alias("day"))
             .agg(F.min(trade_order()).alias("o_key"), F.min_by("price", trade_order()).alias("o"),
                  F.max("price").alias("h"), F.min("price").alias("l"),
                  F.max(trade_order()).alias("c_key"), F.max_by("price", trade_order()).alias("c"),
                  F.sum("size").alias("v")))
    return parts.select("symbol", local_midnight_utc("day", tz).alias("t"), *BAR_PART.fieldNames()[2:])


def merge_bar_parts(parts: DataFrame) -> DataFrame:
    """One bar per (symbol, t) from its parts: open and close by their order keys."""
    bars = parts.groupBy("symbol", "t").agg(
        F.min_by("o", "o_key").alias("o"), F.max("h").alias("h"), F.min("l").alias("l"),
        F.max_by("c", "c_key").alias("c"), F.sum("v").alias("v"))
    return bars.select(*schemas.BAR_ROWS.fieldNames())


def start_daily_bars(trades: DataFrame, sink: str, checkpoint: str,
                     once: bool = False) -> StreamingQuery:
    """Keep daily bars current: each batch adds partial bars of the trades it is first to land."""
    def land(batch: DataFrame, batch_id: int) -> None:
        new = land_new_trades(batch, batch_id, f"{sink}/trades")
        daily_bar_parts(new).write.mode("overwrite").parquet(f"{sink}/parts/batch={batch_id}")

    return start_query(trades.writeStream.foreachBatch(land), checkpoint, once)


def start_trade_quarantine(trades: DataFrame, clean_sink: str, quarantine_sink: str,
                           checkpoint: str, once: bool = False) -> StreamingQuery:
    """Split the stream into clean trades and a quarantine; each row reaches exactly one.

    Each micro-batch is written to both sinks under its batch id, so a replayed
    batch overwrites its own output.  It is read for each sink instead of being
    kept in memory, where trades take several times the space of their files.
    """
    clean_writer, quarantine_writer = batch_writer(clean_sink), batch_writer(quarantine_sink)

    def split(batch: DataFrame, batch_id: int) -> None:
        clean, quarantine = split_trade_quality(batch)
        clean_writer(clean, batch_id)
        quarantine_writer(quarantine, batch_id)

    return start_query(trades.writeStream.foreachBatch(split), checkpoint, once)


def start_ticker_info_refresh(trades: DataFrame, assets: DataFrame, sink: str, checkpoint: str,
                              once: bool = False) -> StreamingQuery:
    """Keep the priced universe current as trades arrive, over a static asset list.

    The eligible assets are read once and checkpointed.  Trades of other
    symbols are dropped by a stream-static semi-join before the stateful
    aggregation, so the state holds eligible symbols only; each batch of
    changed latest prices is joined to the assets and upserted by symbol.  A
    symbol whose latest trade has a null price is marked deleted.
    """
    checkpoint_root(assets.sparkSession)
    eligible = U.eligible_assets(assets).checkpoint(eager=True)
    writer = batch_writer(sink)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        joined = eligible.join(batch.select("symbol", "price"), "symbol")
        writer(joined.select(*schemas.TICKER_INFO.fieldNames(),
                             F.col("price").isNull().alias(DELETED)), batch_id)

    query = latest_prices(U.trades_of(trades, eligible)).writeStream.outputMode("update").foreachBatch(refresh)
    return start_query(query, checkpoint, once)


def read_latest_prices(spark: SparkSession, sink: str) -> DataFrame:
    return current_rows(spark, sink, LATEST_PRICE, ["symbol"])


def read_daily_bars(spark: SparkSession, sink: str) -> DataFrame:
    """Current daily bars, merged from the parts of all batches."""
    return merge_bar_parts(spark.read.schema(BAR_PART).parquet(f"{sink}/parts"))


def read_ticker_info(spark: SparkSession, sink: str) -> DataFrame:
    return current_rows(spark, sink, TICKER_INFO_CHANGES, ["symbol"])


def read_batches_union(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """Every row written to a batch-folder sink."""
    return spark.read.schema(schema).parquet(sink).select(*schema.fieldNames())
