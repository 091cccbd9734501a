"""Jobs over quarterly statement cells and the three wide statement tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators import statements as S
from stockyard.plans.history import STOCK_HISTORY_CTES, history_symbol_set
from stockyard.plans.landing import Landing
from stockyard.schemas import STATEMENT_TABLES, STATEMENT_TYPES
from stockyard.session import checkpoint_root
from stockyard.sources import landed
from stockyard.sources.tables import WriteResult, overwrite_table

DATABASE = "bronze"
EVOLVE_SPLIT_DATE = "2024-07-01"


def read_statements(spark: SparkSession, base_dir: str, statement: str = "income") -> DataFrame:
    """Cells of one statement type (NaN as null, repeats kept)."""
    land = Landing(spark, base_dir)
    return landed.select_statement(land.cells, statement)


def tag_ticker(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cell stamped with its ticker."""
    return S.tag_ticker(Landing(spark, base_dir).cells)


def normalize_item_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw label with its column name."""
    return S.normalize_item_labels(Landing(spark, base_dir).cells)


def item_label_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column names that two raw labels, or a reserved name, would share."""
    return S.label_collisions(Landing(spark, base_dir).cells)


def transpose_statements(spark: SparkSession, base_dir: str, statement: str = "income") -> DataFrame:
    """One statement type as a wide table over every symbol (no history restriction)."""
    return S.transpose_statements(Landing(spark, base_dir).cells, statement)


def history_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statement cells of symbols with daily history (profile tests play no part)."""
    land = Landing(spark, base_dir)
    return land.cells.join(history_symbol_set(spark, base_dir), "symbol", "left_semi")


def statements_for_history_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    return history_cells(spark, base_dir)


def statement_item_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item columns each wide table will have, with symbol and filled-cell counts."""
    return S.statement_item_catalog(history_cells(spark, base_dir))


def statement_period_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol and statement: periods, first/last period, empty periods, labels."""
    return S.statement_period_coverage(Landing(spark, base_dir).cells)


def wide_statements(cells: DataFrame, statements=STATEMENT_TYPES) -> dict[str, DataFrame]:
    """Wide table per statement type from one frame of cells."""
    return {st: S.transpose_statements(cells, st) for st in statements}


def write_statement_tables(cells: DataFrame, symbols: DataFrame, database: str = DATABASE,
                           statements=STATEMENT_TYPES,
                           evolve: bool = True) -> dict[str, WriteResult | Exception]:
    """Write the wide statement tables of ``symbols`` from one read of the cells.

    The cells of those symbols are checkpointed once to the shared
    checkpoint folder; each statement type then pivots from that copy.  Each
    table evolves its schema (new items added, vanished ones kept as null).
    A failure in one statement type is returned in place of its result and
    does not discard the others.
    """
    checkpoint_root(cells.sparkSession)
    selected = cells.join(symbols.select("symbol"), "symbol", "left_semi").checkpoint(eager=True)
    results: dict[str, WriteResult | Exception] = {}
    for st in statements:
        name = f"{database}.{STATEMENT_TABLES[st]}"
        try:
            wide = S.transpose_statements(selected, st)
            results[STATEMENT_TABLES[st]] = overwrite_table(
                wide, name, allow_empty=True, evolve=evolve, column_order=S.wide_order)
        except Exception as error:  # one statement's failure must not lose the others
            results[STATEMENT_TABLES[st]] = error
    return results


def _load_one(spark: SparkSession, base_dir: str, statement: str, database: str) -> DataFrame:
    land = Landing(spark, base_dir)
    result = write_statement_tables(land.cells, history_symbol_set(spark, base_dir), database,
                                    (statement,))[STATEMENT_TABLES[statement]]
    if isinstance(result, Exception):
        raise result
    return spark.table(f"{database}.{STATEMENT_TABLES[statement]}")


def load_quarterly_income_sheets(spark: SparkSession, base_dir: str, database: str = DATABASE) -> DataFrame:
    """Write the wide quarterly income statements of history symbols and read them back."""
    return _load_one(spark, base_dir, "income", database)


def load_quarterly_balance_sheets(spark: SparkSession, base_dir: str, database: str = DATABASE) -> DataFrame:
    """Write the wide quarterly balance sheets of history symbols and read them back."""
    return _load_one(spark, base_dir, "balance", database)


def load_quarterly_cash_flow(spark: SparkSession, base_dir: str, database: str = DATABASE) -> DataFrame:
    """Write the wide quarterly cash-flow statements of history symbols and read them back."""
    return _load_one(spark, base_dir, "cash_flow", database)


def load_quarterly_financials(spark: SparkSession, base_dir: str, database: str = DATABASE) -> DataFrame:
    """Write all three wide statement tables; one row per table with its row count."""
    land = Landing(spark, base_dir)
    results = write_statement_tables(land.cells, history_symbol_set(spark, base_dir), database)
    failed = {t: r for t, r in results.items() if isinstance(r, Exception)}
    if failed:
        names = ", ".join(f"{t}: {e}" for t, e in failed.items())
        raise RuntimeError(f"statement tables failed ({names}); the others were written")
    return spark.createDataFrame([(t, r.rows) for t, r in results.items()],
                                 "table_name string, row_count bigint")


def wide_history_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The three wide tables of history symbols, computed (not written) from one read of the landings."""
    checkpoint_root(spark)
    return wide_statements(history_cells(spark, base_dir).checkpoint())


def union_aligned_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three wide tables stacked into one, columns matched by name."""
    return S.union_aligned_statements(wide_history_tables(spark, base_dir))


def unpivot_wide_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three wide tables turned back into long non-null cells."""
    return S.unpivot_wide_statements(wide_history_tables(spark, base_dir))


def evolve_statement_schema(spark: SparkSession, base_dir: str, database: str = DATABASE,
                            split_date: str = EVOLVE_SPLIT_DATE) -> DataFrame:
    """Write income sheets from periods before ``split_date``, then overwrite with the later ones.

    The stored table ends with only the second build's rows and the union of
    both builds' columns; columns only in the first are null.
    """
    land = Landing(spark, base_dir)
    history = history_symbol_set(spark, base_dir)
    before = land.cells.where(F.col("period_end") < F.lit(split_date).cast("date"))
    after = land.cells.where(F.col("period_end") >= F.lit(split_date).cast("date"))
    for part, evolve in ((before, False), (after, True)):
        result = write_statement_tables(part, history, database, ("income",),
                                        evolve)["quarterly_income_sheets"]
        if isinstance(result, Exception):
            raise result
    return spark.table(f"{database}.quarterly_income_sheets")


# Reference SQL (DuckDB dialect) for the long-form statement jobs.

NORMALIZED_ITEM = "regexp_replace(lower(replace(item, ' ', '_')), '_+', '_', 'g')"
NAN_AS_NULL = "CASE WHEN isnan(value) THEN NULL ELSE value END"

READ_STATEMENTS_SQL = f"""
SELECT symbol, period_end, item, {NAN_AS_NULL} AS value
FROM statement_cells WHERE statement = 'income'"""

TAG_TICKER_SQL = f"""
SELECT statement, period_end, item, {NAN_AS_NULL} AS value, symbol AS ticker FROM statement_cells"""

NORMALIZE_ITEM_LABELS_SQL = f"""
SELECT DISTINCT statement, item, {NORMALIZED_ITEM} AS name FROM statement_cells"""

ITEM_LABEL_COLLISIONS_SQL = f"""
WITH labels AS (SELECT DISTINCT statement, item, {NORMALIZED_ITEM} AS name FROM statement_cells)
SELECT statement, name, string_agg(item, ' | ' ORDER BY item) AS labels
FROM labels GROUP BY statement, name
HAVING count(*) >= 2 OR name IN ('index', 'ticker')"""

STATEMENT_PERIOD_COVERAGE_SQL = f"""
WITH once AS (
    SELECT DISTINCT ON (symbol, statement, period_end, item)
           symbol, statement, period_end, item, {NAN_AS_NULL} AS value
    FROM statement_cells
),
periods AS (
    SELECT symbol, statement, period_end, count(value) AS filled FROM once GROUP BY ALL
)
SELECT p.symbol, p.statement, count(*) AS periods, min(period_end) AS first_period,
       max(period_end) AS last_period, count(*) FILTER (WHERE filled = 0) AS empty_periods,
       (SELECT count(DISTINCT item) FROM once o
        WHERE o.symbol = p.symbol AND o.statement = p.statement) AS items
FROM periods p GROUP BY p.symbol, p.statement"""

HISTORY_CELLS_CTES = STOCK_HISTORY_CTES + """,
history_cells AS (
    SELECT * FROM statement_cells WHERE symbol IN (SELECT symbol FROM stock_history)
)"""

STATEMENTS_FOR_HISTORY_SYMBOLS_SQL = "WITH" + HISTORY_CELLS_CTES + "\nSELECT * FROM history_cells"

STATEMENT_ITEM_CATALOG_SQL = "WITH" + HISTORY_CELLS_CTES + f""",
once AS (
    SELECT DISTINCT ON (symbol, statement, period_end, item)
           symbol, statement, {NORMALIZED_ITEM} AS name, {NAN_AS_NULL} AS value
    FROM history_cells
)
SELECT statement, name, count(DISTINCT symbol) AS symbols, count(value) AS filled
FROM once GROUP BY statement, name"""
