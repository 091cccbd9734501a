"""Access to one folder of landed provider tables, read with declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stockyard import schemas
from stockyard.session import landed_path
from stockyard.sources import landed


class Landing:
    """The landed tables under ``base_dir`` (Parquet by default; JSON lines also work)."""

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir
        self.fmt = fmt

    def path(self, table: str) -> str:
        return landed_path(self.base_dir, table, self.fmt)

    @cached_property
    def assets(self) -> DataFrame:
        return landed.read_assets_raw(self.spark, self.path("assets"), self.fmt)

    @cached_property
    def trades(self) -> DataFrame:
        return landed.read_trades(self.spark, self.path("trades"), self.fmt)

    @cached_property
    def bar_pages(self) -> DataFrame:
        return landed.read_bar_pages(self.spark, self.path("bar_pages"), self.fmt)

    @cached_property
    def profiles(self) -> DataFrame:
        return landed.read_profiles_raw(self.spark, self.path("profiles"), self.fmt)

    @cached_property
    def profile_runs(self) -> DataFrame:
        return landed.scan(self.spark, self.path("profile_runs"), schemas.PROFILE_RUNS, self.fmt)

    @cached_property
    def cells(self) -> DataFrame:
        return landed.read_statement_cells(self.spark, self.path("statement_cells"), self.fmt)
