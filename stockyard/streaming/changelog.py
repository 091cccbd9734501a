"""Keyed upsert tables fed by streaming micro-batches.

Each micro-batch writes only the rows it changed, into its own folder
``batch_id=<n>`` (overwritten if the batch is replayed after a failure, so a
restart never double-writes).  The current table is the newest row per key
across batches, computed when it is read.  Writing stays proportional to
the change, not to the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELETED = "_deleted"


def batch_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """foreachBatch function appending one batch folder per micro-batch (idempotent)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.format(fmt).mode("overwrite").save(f"{path}/batch_id={batch_id}")
    return write


def read_batches(spark: SparkSession, path: str, schema: T.StructType,
                 fmt: str = "parquet") -> DataFrame:
    """Every written batch row, with its ``batch_id``."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).format(fmt).load(path)


def current_rows(spark: SparkSession, path: str, schema: T.StructType, keys: list[str],
                 fmt: str = "parquet") -> DataFrame:
    """The newest row per key; rows flagged deleted (when the schema has the flag) drop out."""
    batches = read_batches(spark, path, schema, fmt)
    values = [f.name for f in schema.fields if f.name not in keys]
    newest = F.max_by(F.struct(*values), F.col("batch_id"))
    current = batches.groupBy(*keys).agg(newest.alias("row")).select(*keys, "row.*")
    if DELETED in values:
        current = current.where(~F.col(DELETED)).drop(DELETED)
    return current.select(*[f.name for f in schema.fields if f.name != DELETED])
