"""Quarterly statements: from long provider cells to wide tables and back.

Cells arrive long (symbol, statement, period_end, item, value).  A wide table
has one row per (symbol, period_end) and one DOUBLE column per normalised
item label.  Its columns depend on the data, so the distinct labels (a small,
bounded set) are the only thing collected to the driver; the pivot itself is
a two-phase aggregation on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import nan_to_null, normalize_label, qcol

RESERVED = ("index", "ticker")
DEFAULT_MAX_ITEMS = 10_000


class LabelCollisionError(ValueError):
    """Two raw labels normalise to one column name, or to a reserved one."""


def with_names(cells: DataFrame) -> DataFrame:
    return cells.withColumn("name", normalize_label("item"))


def tag_ticker(cells: DataFrame) -> DataFrame:
    """Stamp each cell with its ticker; NaN values become null."""
    return cells.select("statement", "period_end", "item",
                        nan_to_null("value").alias("value"), F.col("symbol").alias("ticker"))


def normalize_item_labels(cells: DataFrame) -> DataFrame:
    """Each distinct (statement, raw label) with its column name."""
    return (cells.select("statement", "item").distinct()
            .select("statement", "item", normalize_label("item").alias("name")))


def label_collisions(cells: DataFrame) -> DataFrame:
    """(statement, name) reached by two or more raw labels, or equal to a reserved name."""
    labels = normalize_item_labels(cells)
    grouped = labels.groupBy("statement", "name").agg(
        F.array_sort(F.collect_set("item")).alias("items"))
    return (grouped.where((F.size("items") >= 2) | F.col("name").isin(*RESERVED))
            .select("statement", "name", F.array_join("items", " | ").alias("labels")))


def item_names(cells: DataFrame, max_items: int = DEFAULT_MAX_ITEMS) -> list[str]:
    """Sorted column names of one statement's cells; fails on any collision.

    Collects only the distinct raw labels, bounded by ``max_items``.
    """
    labels = (cells.select("item").distinct()
              .select("item", normalize_label("item").alias("name"))
              .limit(max_items + 1).collect())
    if len(labels) > max_items:
        raise ValueError(f"more than {max_items} distinct item labels")
    by_name: dict[str, list[str]] = {}
    for row in labels:
        by_name.setdefault(row["name"], []).append(row["item"])
    problems = []
    for name, items in sorted(by_name.items()):
        if len(items) > 1:
            problems.append(f"{' and '.join(repr(i) for i in sorted(items))} both become {name!r}")
        if name in RESERVED:
            problems.append(f"{items[0]!r} becomes the reserved column {name!r}")
    if problems:
        raise LabelCollisionError("item labels collide: " + "; ".join(problems))
    return sorted(by_name)


def wide_order(columns: list[str]) -> list[str]:
    """index, item columns sorted by name, then ticker (and statement after index)."""
    head = [c for c in ("index", "statement") if c in columns]
    items = sorted(c for c in columns if c not in ("index", "statement", "ticker"))
    return head + items + ["ticker"]


def transpose_statements(cells: DataFrame, statement: str | None = None,
                         max_items: int = DEFAULT_MAX_ITEMS) -> DataFrame:
    """Long cells -> one wide row per (symbol, period_end).

    ``cells`` has symbol, period_end, item and value (and statement when
    ``statement`` selects one).  Columns: index (period_end), one DOUBLE per
    normalised label sorted by name, ticker (symbol).  Absent, null and NaN
    cells give null; all-null rows and columns stay; repeated identical cells
    count once; label collisions fail before any data is pivoted.
    """
    if statement is not None:
        cells = cells.where(F.col("statement") == statement)
    cells = cells.select("symbol", "period_end", "item", nan_to_null("value").alias("value"))
    names = item_names(cells, max_items)
    keyed = cells.select("symbol", "period_end", normalize_label("item").alias("name"), "value")
    if names:
        wide = keyed.groupBy("symbol", "period_end").pivot("name", names).agg(F.max("value"))
    else:
        wide = keyed.select("symbol", "period_end").distinct()
    return wide.select(F.col("period_end").alias("index"),
                       *[qcol(n).cast("double").alias(n) for n in names],
                       F.col("symbol").alias("ticker"))


def statement_values(cells: DataFrame, values: dict[str, str], statements) -> DataFrame:
    """One row per symbol and period of ``statements``, with a column for each of a few items.

    ``values`` maps item columns to the statement that holds them.  Values are
    those of the wide tables; an item that no cell has gives nulls.
    """
    name = normalize_label("item")
    columns = [F.max(F.when((F.col("statement") == statement) & (name == item), nan_to_null("value"))).alias(item)
               for item, statement in values.items()]
    return cells.where(F.col("statement").isin(*statements)).groupBy("symbol", "period_end").agg(*columns)


def trailing_year(quarters: DataFrame, values: list[str]) -> DataFrame:
    """Each quarter's ``values`` added to those of the three calendar quarters before it.

    ``quarters`` has one row per symbol and ``period_end``.  A sum is null when
    any of its four values is; no other quarter stands in.
    """
    back = [3, 6, 9]
    month_end = F.last_day("period_end")
    earlier = (quarters.where(F.col("period_end") == month_end)
               .select("symbol", F.explode(F.array(*map(F.lit, back))).alias("months"), "period_end", *values)
               .withColumn("quarter", F.last_day(F.add_months("period_end", F.col("months"))))
               .groupBy("symbol", "quarter")
               .agg(*[F.max(F.when(F.col("months") == m, F.col(v))).alias(f"{v}_{m}") for v in values for m in back]))
    joined = quarters.withColumn("quarter", month_end).join(earlier, ["symbol", "quarter"], "left")
    return joined.select("symbol", "period_end", *[
        (F.col(v) + F.col(f"{v}_3") + F.col(f"{v}_6") + F.col(f"{v}_9")).alias(v) for v in values])


def item_columns(wide: DataFrame) -> list[str]:
    return [c for c in wide.columns if c not in ("index", "ticker", "statement")]


def union_aligned(frames: list[DataFrame]) -> DataFrame:
    """Stack frames with different columns, matching by name and filling gaps with null."""
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame, allowMissingColumns=True)
    return result


def union_aligned_statements(wide_by_statement: dict[str, DataFrame]) -> DataFrame:
    """Stack the wide statement tables, tagging each row with its statement type."""
    tagged = [df.withColumn("statement", F.lit(st)) for st, df in wide_by_statement.items()]
    stacked = union_aligned(tagged)
    return stacked.select(*[qcol(c) for c in wide_order(stacked.columns)])


def unpivot_wide(wide: DataFrame, statement: str) -> DataFrame | None:
    """Wide rows back to (statement, ticker, index, name, value) for non-null cells."""
    items = item_columns(wide)
    if not items:
        return None
    long = wide.unpivot(["index", "ticker"], [qcol(c).alias(c) for c in items], "name", "value")
    return (long.where(F.col("value").isNotNull())
            .select(F.lit(statement).alias("statement"), "ticker", "index", "name", "value"))


def unpivot_wide_statements(wide_by_statement: dict[str, DataFrame]) -> DataFrame:
    parts = [p for st, df in wide_by_statement.items()
             if (p := unpivot_wide(df, st)) is not None]
    if not parts:
        return next(iter(wide_by_statement.values())).select(
            F.lit("").alias("statement"), "ticker", "index", F.lit("").alias("name"), F.lit(0.0).alias("value")).limit(0)
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def statement_item_catalog(cells: DataFrame) -> DataFrame:
    """Per statement and column name: distinct symbols with the label, and filled cells."""
    once = cells.dropDuplicates(["symbol", "statement", "period_end", "item"])
    value = nan_to_null("value")
    return (once.select("statement", normalize_label("item").alias("name"), "symbol",
                        value.alias("value"))
            .groupBy("statement", "name")
            .agg(F.count_distinct("symbol").alias("symbols"),
                 F.count("value").alias("filled")))


def statement_period_coverage(cells: DataFrame) -> DataFrame:
    """Per symbol and statement: periods covered, first/last, empty periods, raw labels."""
    once = cells.dropDuplicates(["symbol", "statement", "period_end", "item"]).select(
        "symbol", "statement", "period_end", "item", nan_to_null("value").alias("value"))
    periods = (once.groupBy("symbol", "statement", "period_end")
               .agg(F.count("value").alias("filled"))
               .groupBy("symbol", "statement")
               .agg(F.count(F.lit(1)).alias("periods"),
                    F.min("period_end").alias("first_period"),
                    F.max("period_end").alias("last_period"),
                    F.count_if(F.col("filled") == 0).alias("empty_periods")))
    items = (once.select("symbol", "statement", "item").distinct()
             .groupBy("symbol", "statement").agg(F.count(F.lit(1)).alias("items")))
    return (periods.join(items, ["symbol", "statement"])
            .select("symbol", "statement", "periods", "first_period", "last_period",
                    "empty_periods", "items"))
