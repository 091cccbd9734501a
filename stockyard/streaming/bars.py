"""Continuous landing of daily bars into the price history.

Bar pages stream in as the provider's responses land.  Pages of screened
symbols are flattened to bar rows that keep their page id and fetch time, and
appended to an exactly-once file sink.  The current history is derived when
read: the latest fetch per (symbol, t), bars from the start date, each
symbol's earliest ``limit`` bars, dated in New York time.  Because the choice
is by fetch time and not by arrival, a page landing late never overrides a
newer fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockyard import schemas
from stockyard.functions.columns import ts_literal
from stockyard.operators import bars as B
from stockyard.sources.landed import stream_glob, zipped_bars

LANDED_BAR = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("t", T.TimestampNTZType()),
    T.StructField("o", T.DoubleType()),
    T.StructField("h", T.DoubleType()),
    T.StructField("l", T.DoubleType()),
    T.StructField("c", T.DoubleType()),
    T.StructField("v", T.LongType()),
])


def stream_bar_pages(spark: SparkSession, path: str, fmt: str = "parquet",
                     files_per_trigger: int | None = None) -> DataFrame:
    """Bar pages as a stream, in landing order."""
    reader = spark.readStream.schema(schemas.BAR_PAGES).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.load(stream_glob(path))


def start_history_landing(pages: DataFrame, symbols: DataFrame, sink: str, checkpoint: str,
                          start: str = B.DEFAULT_START, once: bool = False) -> StreamingQuery:
    """Append the bars of ``symbols`` (a static frame) from each landed page.

    The symbol filter is a stream-static semi-join on the pages, before any
    bar is exploded; only the bar fields the history uses are kept.
    """
    fields = ["t"] + B.BAR_FIELDS
    wanted = (pages.select("page_id", "fetched_at", "symbol", zipped_bars(fields).alias("_bars"))
              .join(symbols.select("symbol"), "symbol", "left_semi"))
    rows = (wanted.select("page_id", "fetched_at", "symbol", F.inline("_bars"))
            .where(F.col("t") >= ts_literal(start)))
    writer = (rows.select(*LANDED_BAR.fieldNames()).writeStream.format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint).outputMode("append"))
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_history(spark: SparkSession, sink: str, limit: int = B.DEFAULT_LIMIT) -> DataFrame:
    """The current stock_history from the landed bar rows."""
    rows = spark.read.schema(LANDED_BAR).parquet(sink)
    return B.to_history(B.limit_per_symbol(B.latest_fetch_bars(rows), limit))
