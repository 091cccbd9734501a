"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stockyard.session import scratch_path

#: Folders that :func:`only_result` removes once its result is written.
passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def hadoop_folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def saved(df: DataFrame, purpose: str, *by: str, path: str | None = None, **options: str) -> DataFrame:
    """``df`` written once and read back, so that later steps don't compute it again.

    Rows that differ in the columns ``by`` lie in different files.  The table lies
    in the folder that ``spark.checkpoint.dir`` names, which every executor
    reaches, so it outlives lost executors.  The session removes it when it ends,
    or :func:`only_result` before that.  With ``path``, a new folder, it lies
    there and stays.  ``options`` are those of Spark's Parquet writer.
    """
    spark = df.sparkSession
    if path is not None:
        df.write.options(**options).partitionBy(*by).parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    path = scratch_path(spark, purpose)
    df.write.options(**options).partitionBy(*by).parquet(path)
    folder, files = hadoop_folder(spark, path)
    files.deleteOnExit(folder)
    if passing.get() is not None:
        passing.get().append(path)
    return spark.read.schema(df.schema).parquet(path)


def only_result(spark: SparkSession, make: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """The saved result of ``make``; tables that it saved on the way are removed.

    Nothing else may read those tables afterwards.
    """
    mine: list[str] = []
    outer = passing.set(mine)
    try:
        result = make()
        passing.reset(outer)
        outer = None
        return saved(result, purpose)
    finally:
        if outer is not None:
            passing.reset(outer)
        for path in mine:
            folder, files = hadoop_folder(spark, path)
            files.delete(folder, True)
        # Spark removes shuffle files once the plans that wrote them are collected as garbage.
        spark.sparkContext._jvm.System.gc()
