"""Data-quality checks on the landings: rule quarantines, duplicate reports,
page-chain checks and a bars-versus-trades reconciliation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import joined_rules, qcol
from stockyard.operators.bars import BAR_FIELDS, daily_bars, latest_fetch_bars
from stockyard.operators.shaping import union_batches
from stockyard.sources.landed import bar_rows

MAX_TRADE_SIZE = 1_000_000_000


def bar_rules(df: DataFrame) -> DataFrame:
    """Adds ``rules``: the price-bar rules a bar breaks, in a fixed order.

    null_price (o, h, l or c null), high_below_low, open_outside and
    close_outside ([l, h]), bad_volume (v null or negative).  A null value
    fails only null_price.
    """
    o, h, low, c, v = (F.col(x) for x in ("o", "h", "l", "c", "v"))
    rules = [
        ("null_price", o.isNull() | h.isNull() | low.isNull() | c.isNull()),
        ("high_below_low", h < low),
        ("open_outside", (o < low) | (o > h)),
        ("close_outside", (c < low) | (c > h)),
        ("bad_volume", v.isNull() | (v < 0)),
    ]
    return df.withColumn("rules", joined_rules(rules))


def split_bar_quality(bar_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing bars, failing bars with their rules) over every landed bar."""
    checked = bar_rules(bar_rows(bar_pages))
    passing = checked.where(F.col("rules").isNull()).drop("rules")
    failing = checked.where(F.col("rules").isNotNull()).select("page_id", "symbol", "t", "rules")
    return passing, failing


def trade_rules(trades: DataFrame) -> DataFrame:
    """Adds ``rules``: null_price, nonpositive_price, bad_size, future_receipt."""
    price, size = F.col("price"), F.col("size")
    rules = [
        ("null_price", price.isNull()),
        ("nonpositive_price", price <= 0),
        ("bad_size", size.isNull() | (size <= 0) | (size > MAX_TRADE_SIZE)),
        ("future_receipt", F.col("received_at") < F.col("ts")),
    ]
    return trades.withColumn("rules", joined_rules(rules))


def split_trade_quality(trades: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean trades, quarantined trades with their rules); every row lands in exactly one."""
    checked = trade_rules(trades)
    clean = checked.where(F.col("rules").isNull()).drop("rules")
    quarantine = checked.where(F.col("rules").isNotNull()).select("trade_id", "symbol", "ts", "rules")
    return clean, quarantine


def duplicate_bar_report(bar_pages: DataFrame) -> DataFrame:
    """(symbol, t) held by two or more landed bars, and whether the copies disagree.

    Copies agree when every field is equal, two nulls counting as equal; that
    is exactly when the smallest and largest field tuples are equal.
    """
    fields = F.struct(*BAR_FIELDS, "n", "vw")
    return (bar_rows(bar_pages).groupBy("symbol", "t")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min(fields).alias("lo"), F.max(fields).alias("hi"))
            .where(F.col("copies") >= 2)
            .select("symbol", "t", "copies", (F.col("lo") != F.col("hi")).alias("conflicting")))


def duplicate_trade_report(trades: DataFrame) -> DataFrame:
    """trade_id delivered more than once, with copies and first/last receipt."""
    return (trades.groupBy("trade_id")
            .agg(F.any_value("symbol").alias("symbol"),
                 F.count(F.lit(1)).alias("copies"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"))
            .where(F.col("copies") >= 2))


def bar_page_chain_check(bar_pages: DataFrame) -> DataFrame:
    """Pages whose fetch does not chain by token.

    A fetch is the pages of one symbol with one fetched_at.  dangling_next: a
    next_page_token no page of the fetch carries as page_token; orphan: a
    page_token no page of the fetch names as next; extra_first: a null
    page_token page after the fetch's first one (by page_id).  The first page
    is found by aggregation, so a fetch with very many pages is never ranked
    in one task.
    """
    pages = bar_pages.select("page_id", "symbol", "fetched_at", "page_token", "next_page_token")
    fetch = ["symbol", "fetched_at"]
    tokens = pages.where(F.col("page_token").isNotNull()).select(
        *fetch, F.col("page_token").alias("token"))
    nexts = pages.where(F.col("next_page_token").isNotNull()).select(
        *fetch, F.col("next_page_token").alias("token"))
    dangling = (pages.where(F.col("next_page_token").isNotNull())
                .withColumn("token", F.col("next_page_token"))
                .join(tokens, fetch + ["token"], "left_anti")
                .select("page_id", *fetch, F.lit("dangling_next").alias("problem")))
    orphan = (pages.where(F.col("page_token").isNotNull())
              .withColumn("token", F.col("page_token"))
              .join(nexts, fetch + ["token"], "left_anti")
              .select("page_id", *fetch, F.lit("orphan").alias("problem")))
    firsts = pages.where(F.col("page_token").isNull())
    first_id = firsts.groupBy(*fetch).agg(F.min("page_id").alias("_first"))
    extra = (firsts.join(first_id, fetch).where(F.col("page_id") > F.col("_first"))
             .select("page_id", *fetch, F.lit("extra_first").alias("problem")))
    return dangling.unionByName(orphan).unionByName(extra)


def reconcile_bars_with_trades(bar_pages: DataFrame, trades: DataFrame) -> DataFrame:
    """Landed bars next to bars rolled up from trades, on the (symbol, t) both have."""
    landed = latest_fetch_bars(bar_rows(bar_pages, ["t"] + BAR_FIELDS)).select(
        "symbol", "t", F.col("c").alias("landed_close"), F.col("v").alias("landed_volume"))
    rolled = daily_bars(trades).select(
        "symbol", "t", F.col("c").alias("trades_close"), F.col("v").alias("trades_volume"))
    both = landed.join(rolled, ["symbol", "t"])
    matches = F.coalesce((F.col("landed_close") == F.col("trades_close"))
                         & (F.col("landed_volume") == F.col("trades_volume")), F.lit(False))
    return both.select("symbol", "t", "landed_close", "trades_close", "landed_volume",
                       "trades_volume", matches.alias("matches"))


def column_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Each column of some tables: table_name, column_name, type, the table's rows and the column's filled values."""
    reports = []
    for name, table in tables.items():
        counts = table.agg(F.count(F.lit(1)).alias("rows"), F.array(*[F.count(qcol(c)) for c in table.columns]).alias("filled"))
        columns = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString().upper()).alias("type"))
                            for f in table.schema.fields])
        entries = F.explode(F.arrays_zip(columns.alias("column"), F.col("filled")))
        reports.append(counts.select("rows", entries.alias("entry")).select(
            F.lit(name).alias("table_name"), "entry.column.column_name", "entry.column.type", "rows", "entry.filled"))
    return union_batches(reports)
