"""Jobs over company profiles and the fundamentals snapshot (bronze.financials)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.operators import fundamentals as Fu
from stockyard.operators.as_of import with_latest_before
from stockyard.plans.history import STOCK_HISTORY_CTES, history_symbol_set, stock_history
from stockyard.plans.landing import Landing
from stockyard.session import checkpoint_root
from stockyard.sources import landed
from stockyard.sources.tables import WriteResult, overwrite_table, read_partitions, read_table, replace_partitions

DATABASE = "bronze"


def read_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every profile response with its JSON object parsed to a key-to-text map."""
    return landed.parse_profiles(Landing(spark, base_dir).profiles)


def latest_profile_per_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each symbol's newest profile response, whatever its content."""
    return Fu.latest_profile(Landing(spark, base_dir).profiles)


def require_profile_keys(spark: SparkSession, base_dir: str, keys=Fu.REQUIRED_KEYS) -> DataFrame:
    """Profile rows whose JSON holds every required key with a non-null value."""
    return Fu.require_keys(Landing(spark, base_dir).profiles, keys)


def extract_profile_fields(spark: SparkSession, base_dir: str, keys=Fu.DEFAULT_FIELDS) -> DataFrame:
    """Chosen profile keys as text columns, one row per response."""
    return Fu.extract_fields(Landing(spark, base_dir).profiles, keys)


def project_fundamentals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed fundamentals of every profiled symbol's latest valid profile."""
    rows, _ = Fu.fundamentals(Landing(spark, base_dir).profiles)
    return rows


def conform_financials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every response with the required keys, conformed to the fundamentals schema.

    Rows with a value of the wrong kind are split off as rejects (see
    :func:`stockyard.operators.fundamentals.conform_fundamentals`).
    """
    rows, _ = Fu.conform_fundamentals(Fu.require_keys(Landing(spark, base_dir).profiles))
    return rows


def financials(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(fundamentals, rejects) for the symbols with daily history."""
    land = Landing(spark, base_dir)
    return Fu.fundamentals(land.profiles, history_symbol_set(spark, base_dir))


def financials_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest profiles of history symbols rejected for a value of the wrong type."""
    return financials(spark, base_dir)[1]


def write_financials(profiles: DataFrame, symbols: DataFrame, database: str = DATABASE,
                     allow_empty: bool = True) -> tuple[WriteResult, DataFrame]:
    """Replace ``<database>.financials`` for ``symbols``; returns the write and the rejects.

    Rejected rows are kept, with the columns that failed, in
    ``<database>.financials_rejects``.  Both come from one pass over the profiles.
    """
    checkpoint_root(profiles.sparkSession)
    rows, rejects = Fu.split_conformed(Fu.typed_snapshot(profiles, symbols).checkpoint())
    written = overwrite_table(rows, f"{database}.financials", allow_empty=allow_empty, evolve=True)
    overwrite_table(rejects, f"{database}.financials_rejects", allow_empty=True)
    return written, rejects.sparkSession.table(f"{database}.financials_rejects")


def load_financials(spark: SparkSession, base_dir: str, database: str = DATABASE) -> DataFrame:
    """Write the fundamentals snapshot of every symbol with history and read it back."""
    write_financials(Landing(spark, base_dir).profiles, history_symbol_set(spark, base_dir), database)
    return read_table(spark, f"{database}.financials", schemas.FINANCIALS)


def snapshots_of_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed fundamentals of every run's latest profiles, for symbols with daily history."""
    return Fu.typed_snapshot(Landing(spark, base_dir).profile_runs, history_symbol_set(spark, base_dir), run=("run_date",))


def write_runs(snapshots: DataFrame, runs: list[str], database: str = DATABASE) -> tuple[WriteResult, WriteResult]:
    """Put the snapshots of ``runs`` into ``<database>.financials_history``, and their rejects beside it.

    Runs that are there already are replaced; all others stay untouched.
    """
    checkpoint_root(snapshots.sparkSession)
    rows, rejects = Fu.split_conformed(snapshots.checkpoint(), keep=("run_date",))
    return (replace_partitions(rows, f"{database}.financials_history", "run_date", runs),
            replace_partitions(rejects, f"{database}.financials_history_rejects", "run_date", runs))


def financials_history(spark: SparkSession, base_dir: str, database: str = DATABASE) -> DataFrame:
    """Add the landed runs to the stored history of fundamentals, and read them back.

    A run's snapshot holds what its own responses say; nothing is filled in from other runs.
    """
    runs = [str(row[0]) for row in Landing(spark, base_dir).profile_runs.select("run_date").distinct().collect()]
    write_runs(snapshots_of_runs(spark, base_dir), runs, database)
    return read_partitions(spark, f"{database}.financials_history", runs)


def history_with_fundamentals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every daily bar with the fundamentals of the latest run before its day.

    Runs begin after the market closes, so a snapshot is unknown on its own day.
    """
    snapshots, _ = Fu.split_conformed(snapshots_of_runs(spark, base_dir), keep=("run_date",))
    return with_latest_before(stock_history(spark, base_dir), snapshots.withColumnRenamed("ticker", "symbol"),
                              key="symbol", time="time", taken="run_date")


def profiles_for_history_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile rows (repeats kept, no key test) of symbols with daily history."""
    land = Landing(spark, base_dir)
    return land.profiles.join(history_symbol_set(spark, base_dir), "symbol", "left_semi")


def profile_key_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key of the latest profiles: how many hold it, and how many non-null."""
    return Fu.profile_key_coverage(Landing(spark, base_dir).profiles)


def profile_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile responses that are null, invalid, not an object or empty."""
    return Fu.profile_quarantine(Landing(spark, base_dir).profiles)


def infer_profile_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """The widest type of each top-level profile key, with its non-null count."""
    return Fu.infer_profile_schema(Landing(spark, base_dir).profiles)


def fundamentals_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """History symbols without fundamentals or without any statement row, and why."""
    land = Landing(spark, base_dir)
    symbols = history_symbol_set(spark, base_dir)
    rows, _ = Fu.fundamentals(land.profiles, symbols)
    latest = Fu.latest_profile(land.profiles.join(symbols, "symbol", "left_semi"))
    reasons = Fu.profile_reason(latest)
    with_cells = (land.cells.where(F.col("statement").isin("income", "balance", "cash_flow"))
                  .select("symbol").distinct().withColumn("_cells", F.lit(True)))
    report = (symbols
              .join(rows.select(F.col("ticker").alias("symbol"), F.lit(True).alias("_fin")),
                    "symbol", "left")
              .join(with_cells, "symbol", "left")
              .join(reasons, "symbol", "left")
              .select("symbol",
                      F.col("_fin").isNull().alias("no_financials"),
                      F.col("_cells").isNull().alias("no_statements"),
                      F.when(F.col("_fin").isNotNull(), F.lit(None).cast("string"))
                      .otherwise(F.coalesce("profile_reason", F.lit("no_profile")))
                      .alias("profile_reason")))
    return report.where(F.col("no_financials") | F.col("no_statements"))


# Reference SQL (DuckDB dialect) for the profile jobs that need no JSON parsing.

LATEST_PROFILE_PER_SYMBOL_SQL = """
SELECT symbol, fetched_at, info FROM profiles
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC) = 1"""

PROFILES_FOR_HISTORY_SYMBOLS_SQL = "WITH" + STOCK_HISTORY_CTES + """
SELECT * FROM profiles WHERE symbol IN (SELECT symbol FROM stock_history)"""
