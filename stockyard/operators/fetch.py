"""Per-key calls to a provider, made on executors within a call budget.

Enriching symbols from a remote provider is usually a loop on one machine.
Here the keys are a DataFrame: they are spread over tasks, and each task calls
the caller's function for its keys.  A call that raises yields one row carrying
the error text; :func:`split_failures` then applies a failure policy.

:func:`fetch_into` keeps a ledger: every call with its time, and what it gave.
Batches and restarts read it, so together they stay within one budget, and a
key is not asked for again, even if the provider had nothing for it.  A task
that is lost after calling, before its batch has landed, calls again.

The function runs in Python workers on the executors, so its module must be
importable there (installed, or shipped with ``spark.submit.pyFiles``), or be
registered with ``pyspark.cloudpickle.register_pickle_by_value``.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.functions.columns import ts_literal

POLICIES = ("fail", "null", "skip")
TURN = "turn to call"


def ledger_schema(schema: T.StructType, key: str = "symbol") -> T.StructType:
    """One row per call: the key, when it was called, an error or null, and the rows that came back."""
    return T.StructType([
        T.StructField(key, T.StringType()), T.StructField("called_at", T.TimestampNTZType()),
        T.StructField("error", T.StringType()), T.StructField("answer", T.ArrayType(schema))])


def call_by_key(keys: DataFrame, fn: Callable[..., Iterable[dict]], schema: T.StructType, key: str = "symbol",
                partitions: int = 8, clock: Callable[[], float] = time.time,
                sleep: Callable[[float], None] = time.sleep, lines: int | None = None,
                per_seconds: float = 0.0) -> DataFrame:
    """Call ``fn(key)`` for each row of ``keys`` and return a ledger row for each call.

    Other columns of ``keys`` are passed to ``fn`` by name.  With ``lines``,
    the keys queue in so many lines, by their number in the column TURN, and
    calls of one line are ``per_seconds`` apart.  A line is served by one task,
    so no stretch of that length holds more calls than there are lines.
    """
    fields, apart = schema.fieldNames(), round(per_seconds * 1e6)

    def call_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        latest = {}
        for batch in batches:
            calls = []
            for inputs in batch.to_dict("records"):
                value = inputs.pop(key)
                if lines:
                    line = inputs.pop(TURN) % lines
                    while line in latest and (wait := latest[line] + apart - int(clock() * 1e6)) > 0:
                        sleep(wait / 1e6)
                called_at = int(clock() * 1e6)
                if lines:
                    latest[line] = called_at
                try:
                    answer, error = [{f: row.get(f) for f in fields} for row in fn(value, **inputs)], None
                except Exception as failure:  # the provider's failure becomes an error row
                    answer, error = [], f"{type(failure).__name__}: {failure}"
                calls.append((value, pd.Timestamp(called_at, unit="us"), error, answer))
            yield pd.DataFrame(calls, columns=[key, "called_at", "error", "answer"])

    dealt = (keys.repartition(partitions, F.col(TURN) % lines).sortWithinPartitions(TURN) if lines
             else keys.repartition(partitions, key))
    return dealt.mapInPandas(call_partition, ledger_schema(schema, key))


def fetched_rows(calls: DataFrame, key: str = "symbol") -> DataFrame:
    """The rows that came back (key, fields, error); a failed call gives one row with its error."""
    failed = F.array(F.lit(None).cast(calls.schema["answer"].dataType.elementType))
    rows = F.when(F.col("error").isNotNull(), failed).otherwise(F.col("answer"))
    return calls.select(key, F.explode(rows).alias("row"), "error").select(key, "row.*", "error")


def distinct_keys(keys: DataFrame, key: str) -> DataFrame:
    return keys.withColumn(key, F.col(key).cast("string")).where(F.col(key).isNotNull()).dropDuplicates([key])


def fetch_by_key(keys: DataFrame, fn: Callable[..., Iterable[dict]], schema: T.StructType,
                 key: str = "symbol", partitions: int = 8) -> DataFrame:
    """Call ``fn(key)`` once per distinct key, without a budget or a ledger; rows carry key, fields, error.

    ``fn`` returns zero or more dicts with the fields of ``schema``.  Reading
    the result twice calls twice: land it, or use :func:`fetch_into`.
    """
    return fetched_rows(call_by_key(distinct_keys(keys, key), fn, schema, key, partitions), key)


def split_failures(fetched: DataFrame, on_error: str = "skip",
                   key: str = "symbol") -> tuple[DataFrame, DataFrame]:
    """Apply a failure policy to fetched rows; returns (rows, error rows).

    fail: reading the rows raises if any key failed.  null: a failed key keeps
    one row with null fields.  skip: failed keys give no row.
    """
    if on_error not in POLICIES:
        raise ValueError(f"on_error must be one of {POLICIES}")
    errors = fetched.where(F.col("error").isNotNull()).select(key, "error")
    if on_error == "fail":
        guard = F.when(F.col("error").isNotNull(), F.raise_error(
            F.concat(F.lit("fetch failed for "), F.col(key), F.lit(": "), F.col("error"))
        )).otherwise(F.lit(True))
        rows = fetched.where(guard.cast("boolean")).drop("error")
    elif on_error == "null":
        rows = fetched.drop("error")
    else:
        rows = fetched.where(F.col("error").isNull()).drop("error")
    return rows, errors


def read_ledger(spark: SparkSession, path: str, schema: T.StructType, key: str = "symbol") -> DataFrame:
    """Every call made so far; none where nothing has landed yet."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], ledger_schema(schema, key))
    return spark.read.schema(ledger_schema(schema, key)).parquet(path)


def free_calls(ledger: DataFrame, max_calls: int, per_seconds: float, now: float) -> tuple[int, float]:
    """How many calls may be made now, and how long to wait for the next one to come free."""
    since = dt.datetime.fromtimestamp(now - per_seconds, dt.UTC).replace(tzinfo=None)
    last = ledger.select("called_at").orderBy(F.desc("called_at")).limit(max_calls)  # older calls leave no trace in the budget
    recent = last.where(F.col("called_at") > ts_literal(since.isoformat(sep=" ")))
    calls, oldest = recent.agg(F.count("*"), F.min("called_at")).first()
    wait = oldest.replace(tzinfo=dt.UTC).timestamp() + per_seconds - now if calls else 0
    return max_calls - calls, wait


def fetch_into(keys: DataFrame, fn: Callable[..., Iterable[dict]], schema: T.StructType, path: str,
               key: str = "symbol", partitions: int = 8, max_calls: int = 200, per_seconds: float = 60.0,
               stop_after: int | None = None, clock: Callable[[], float] = time.time,
               sleep: Callable[[float], None] = time.sleep, rounds: int = 1) -> DataFrame:
    """Call ``fn`` for the keys that the ledger at ``path`` lacks, at most ``max_calls`` per ``per_seconds``.

    A batch makes as many calls as those of the last ``per_seconds`` leave room
    for, ``rounds`` times over with ``per_seconds`` between, and lands as a
    whole, so any number of tasks, batches and restarts stay within the budget
    together.  More rounds mean fewer batches, and more calls to make again
    when a batch is lost.  Machines' clocks must agree, or the budget leave
    room for their difference.  Returns all rows fetched so far.
    ``stop_after`` ends the run after that many batches (a planned stop).
    ``keys`` is computed once.
    """
    spark = keys.sparkSession
    wanted, batches = distinct_keys(keys, key).persist(), 0
    try:
        while stop_after is None or batches < stop_after:
            ledger = read_ledger(spark, path, schema, key)
            todo = wanted.join(ledger.select(key), key, "left_anti")
            if todo.isEmpty():
                break
            free, wait = free_calls(ledger, max_calls, per_seconds, clock())
            if free > 0:
                turn = F.row_number().over(Window.orderBy(key)) - 1  # over the keys of one batch
                calls = call_by_key(todo.limit(free * rounds).withColumn(TURN, turn), fn, schema, key, partitions,
                                    clock, sleep, free, per_seconds)
                calls.write.mode("append").parquet(path)
                batches += 1
            else:
                sleep(max(wait, 0.001))
    finally:
        wanted.unpersist()
    return fetched_rows(read_ledger(spark, path, schema, key), key)
