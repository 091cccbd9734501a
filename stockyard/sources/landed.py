"""Scans of the provider's raw landings, always with declared schemas.

Each reader takes the path of one landed table (a Parquet file or folder, or
JSON/CSV when ``fmt`` says so).  Selections and filters applied afterwards
are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.functions.columns import nan_to_null
from stockyard.functions.json import text_map


def scan(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read one landed table with its declared schema; no inference."""
    return spark.read.schema(schema).format(fmt).load(path)


def read_assets_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return scan(spark, path, schemas.ASSETS, fmt)


def read_trades(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return scan(spark, path, schemas.TRADES, fmt)


def read_bar_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return scan(spark, path, schemas.BAR_PAGES, fmt)


def read_profiles_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return scan(spark, path, schemas.PROFILES, fmt)


def read_statement_cells(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return scan(spark, path, schemas.STATEMENT_CELLS, fmt)


def select_assets(assets: DataFrame, status: str = "active") -> DataFrame:
    """Asset rows of one status (exact match), the eight universe attributes."""
    return assets.where(F.col("status") == status).select(*schemas.ASSET_ATTRIBUTES)


def read_assets(spark: SparkSession, path: str, fmt: str = "parquet",
                status: str = "active") -> DataFrame:
    """Scan the asset list for one status; repeated rows are kept."""
    return select_assets(read_assets_raw(spark, path, fmt), status)


ALL_BAR_FIELDS = tuple(schemas.BAR.fieldNames())


def zipped_bars(fields=ALL_BAR_FIELDS) -> Column:
    """The page's bars holding only ``fields``.

    Zipping the per-field arrays (``bars.t``, ``bars.o``, ...) instead of
    exploding whole structs lets the Parquet scan read only the bar fields a
    job uses.  Select it directly over the scan, before any join.
    """
    return F.arrays_zip(*[F.col(f"bars.{f}").alias(f) for f in fields])


def explode_bars(bar_pages: DataFrame, fields=ALL_BAR_FIELDS) -> Column:
    """Generator of one row per bar holding only ``fields``."""
    return F.inline(zipped_bars(fields))


def bar_rows(bar_pages: DataFrame, fields=ALL_BAR_FIELDS) -> DataFrame:
    """One row per bar of every page, with the page's id and fetch time.

    Pages with a null or empty bar list give no rows; bars repeated across
    fetches are all kept.
    """
    return bar_pages.select("page_id", "fetched_at", "symbol", explode_bars(bar_pages, fields))


def read_bars(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan landed daily-bar pages into one flat row per bar."""
    return bar_rows(read_bar_pages(spark, path, fmt))


def parse_profiles(profiles: DataFrame) -> DataFrame:
    """symbol, fetched_at and ``info_map``: each top-level key's value as JSON text."""
    return profiles.select("symbol", "fetched_at", text_map("info").alias("info_map"))


def read_profiles(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan profile responses and parse each JSON object into a key-to-text map."""
    return parse_profiles(read_profiles_raw(spark, path, fmt))


def select_statement(cells: DataFrame, statement: str) -> DataFrame:
    """Cells of one statement type; NaN values become null."""
    return (cells.where(F.col("statement") == statement)
            .select("symbol", "period_end", "item", nan_to_null("value").alias("value")))


def read_statements(spark: SparkSession, path: str, statement: str,
                    fmt: str = "parquet") -> DataFrame:
    """Scan quarterly statement cells of one statement type."""
    return select_statement(read_statement_cells(spark, path, fmt), statement)


def stream_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    File stream sources list a folder or a glob; bracketing the last character
    lets a single landed file be streamed as well.
    """
    stripped = path.rstrip("/")
    if any(ch in stripped for ch in "*?[{"):
        return stripped
    return stripped[:-1] + "[" + stripped[-1] + "]"


def stream_trades(spark: SparkSession, path: str, fmt: str = "parquet",
                  files_per_trigger: int | None = None) -> DataFrame:
    """Trades as a stream, in landing (file) order."""
    reader = spark.readStream.schema(schemas.TRADES).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.load(stream_glob(path))
