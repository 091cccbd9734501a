"""Stored micro-batches of a stream, and folding many small ones into few files.

A stream stores each micro-batch as a folder ``batch=<number>`` with a folder
per date in it.  A fold is a folder of the same kind that stands for all batches
up to one: it holds, for each date that they touched, every row of that date.
Readers take a date from the newest fold that has it, and add the batches after
the last fold.  A fold counts once it is complete, so readers see every row once
before, while and after it is written, and a stopped one is as good as none.

Folders that a fold replaces are left in place: readers may still be at them,
and removing them is a retention decision (:func:`replaced_folders` lists them).
"""

from __future__ import annotations

import datetime as dt
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE = "trade_date"


def children(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder; none where it doesn't exist yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in files.listStatus(path)] if files.exists(path) else []


class StoredBatches:
    """What is stored at ``sink`` now: complete batches and folds, with the folders of their dates."""

    def __init__(self, spark: SparkSession, sink: str):
        self.spark, self.sink = spark, sink
        names = children(spark, sink)
        # Names of folds sort by the batch that they reach to, then by time.
        self.folds = {name: dates for name in sorted(names) if name.startswith("fold=")
                      if (dates := self.dates_of(name)) is not None}
        self.through = max((int(re.findall(r"\d+", name)[0]) for name in self.folds), default=-1)
        self.batches = sorted(int(name[6:]) for name in names if name.startswith("batch="))

    def dates_of(self, name: str) -> list[str] | None:
        """The dates in a batch or fold, or None while it is being written."""
        inside = children(self.spark, f"{self.sink}/{name}")
        return [part.split("=", 1)[1] for part in inside if part.startswith(f"{DATE}=")] if "_SUCCESS" in inside else None

    def current_folds(self) -> dict[str, str]:
        """Date -> folder of the newest fold that has it."""
        return {date: f"{self.sink}/{name}/{DATE}={date}" for name, inside in self.folds.items() for date in inside}

    def current_batches(self, before: int | None = None) -> list[int]:
        """Batches that no fold stands for, below ``before`` if given."""
        return [number for number in self.batches if number > self.through and (before is None or number < before)
                and self.dates_of(f"batch={number}") is not None]


def read_stored(spark: SparkSession, sink: str, schema: T.StructType, before: int | None = None,
                dates: set[str] | None = None) -> DataFrame:
    """The rows stored at ``sink``, of some dates and of batches below ``before``; no other folder is read."""
    stored = StoredBatches(spark, sink)
    folds = [folder for date, folder in stored.current_folds().items() if dates is None or date in dates]
    batches = [f"{sink}/batch={number}" for number in stored.current_batches(before)]
    rows = spark.read.schema(schema).parquet(*folds) if folds else spark.createDataFrame([], schema)
    if batches:
        stored_schema = T.StructType([*schema.fields, T.StructField(DATE, T.DateType())])
        dated = spark.read.schema(stored_schema).option("basePath", sink).parquet(*batches)
        if dates is not None:
            dated = dated.where(F.col(DATE).isin([dt.date.fromisoformat(date) for date in dates]))
        rows = rows.unionByName(dated.select(*schema.fieldNames())) if folds else dated.select(*schema.fieldNames())
    return rows


def fold_batches(spark: SparkSession, sink: str, schema: T.StructType, date_of) -> str | None:
    """Fold all batches since the last fold but the newest, which the stream may have to write again.

    ``date_of`` is the column that gives a row's date.  Only the dates of those
    batches are written.  Returns the new fold's folder, or None when there was
    nothing to fold.
    """
    stored = StoredBatches(spark, sink)
    waiting = [number for number in stored.current_batches() if number < stored.batches[-1]]
    dates = {date for number in waiting for date in stored.dates_of(f"batch={number}") or ()}
    if not dates:
        return None
    rows = read_stored(spark, sink, schema, waiting[-1] + 1, dates)
    folder = f"{sink}/fold={waiting[-1]:012d}-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    rows.withColumn(DATE, date_of).hint("rebalance", DATE).write.partitionBy(DATE).parquet(folder)
    return folder


def replaced_folders(spark: SparkSession, sink: str) -> list[str]:
    """Folders that no new reader looks at any more."""
    stored = StoredBatches(spark, sink)
    wanted = set(stored.current_folds().values())
    old = [f"{sink}/{name}/{DATE}={date}" for name, dates in stored.folds.items() for date in dates]
    return ([f"{sink}/batch={number}" for number in stored.batches if number <= stored.through]
            + [folder for folder in old if folder not in wanted])
