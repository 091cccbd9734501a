"""Stage tables: create the layers, replace a table safely, in whole or in part, and go back to its last load.

Without a transactional table format, overwriting a Parquet table in place
leaves no table at all if the write fails half way.  So every write goes to a
new, uniquely named version folder under the table's root, and only after the
write has committed is the catalog name repointed at it with
``CREATE OR REPLACE VIEW``.  Readers resolve the name to either the old or the
new version, never to a partial one.  Earlier versions are left in place, and
the view remembers the load before its own, so that :func:`restore_previous`
can go back to it; removing old versions is a retention decision for the
table's owner.

A partitioned table is a view over one folder per partition.  Replacing some
partitions writes those only, and the view then names their new folders beside
the old ones of all others.  A table has one writer at a time.

With ``fmt="delta"`` (when Delta Lake is on the classpath) the write is a
plain transactional ``saveAsTable`` overwrite with schema merging instead.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.functions.columns import quote

LAYERS = ("bronze", "silver", "gold")
PARTITION_KEY = "partition_key"
PREVIOUS_LOAD = "previous_load"


@dataclass(frozen=True)
class WriteResult:
    """What one table write produced."""

    table: str
    location: str
    rows: int


def ensure_layers(spark: SparkSession, names=LAYERS) -> None:
    """Create the layer databases if they do not exist (idempotent)."""
    for name in names:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)}")


def split_name(name: str) -> tuple[str, str]:
    if "." not in name:
        return "default", name
    database, table = name.split(".", 1)
    return database, table


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def stored_schema(spark: SparkSession, name: str) -> T.StructType | None:
    """Schema of the table currently behind ``name`` (metadata only, no scan)."""
    if not table_exists(spark, name):
        return None
    return spark.table(name).schema


def table_root(spark: SparkSession, name: str) -> str:
    database, table = split_name(name)
    location = spark.catalog.getDatabase(database).locationUri
    return f"{location.rstrip('/')}/{table}"


def current_query(spark: SparkSession, name: str) -> str | None:
    """The query behind the catalog name, or None where there is no such view."""
    if not table_exists(spark, name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_qualified(name)}").where("col_name = 'View Text'").collect()
    return rows[0]["data_type"] if rows else None


def current_location(spark: SparkSession, name: str) -> str | None:
    """The version folder, or pattern of partition folders, that the catalog name points at, or None."""
    found = re.search(r"FROM \w+\.`([^`]+)`", current_query(spark, name) or "")
    return found and found[1]


def repoint(spark: SparkSession, name: str, query: str) -> None:
    """Make the catalog name stand for ``query``, and remember the one that it stood for."""
    before = current_query(spark, name)
    escaped = (before or "").replace("\\", "\\\\").replace("'", "\\'")
    properties = f"TBLPROPERTIES ('{PREVIOUS_LOAD}' = '{escaped}')" if before else ""
    spark.sql(f"CREATE OR REPLACE VIEW {_qualified(name)} {properties} AS {query}")


def restore_previous(spark: SparkSession, name: str) -> None:
    """Put the table back to the load before the current one; doing it again brings that one back.

    Fails, and changes nothing, when the table has had one load only.  Nothing
    is computed or copied: the rows come from the folders of the earlier load.
    """
    rows = spark.sql(f"SHOW TBLPROPERTIES {_qualified(name)}").where(F.col("key") == PREVIOUS_LOAD).collect()
    if not rows:
        raise ValueError(f"{name} has no previous load to restore")
    repoint(spark, name, rows[0]["value"])


def _qualified(name: str) -> str:
    database, table = split_name(name)
    return f"{quote(database)}.{quote(table)}"


def evolve_schema(df: DataFrame, name: str,
                  column_order: Callable[[list[str]], list[str]] | None = None) -> DataFrame:
    """Align ``df`` with the stored table before an overwrite.

    New columns are added, columns that vanished are kept as typed nulls, and a
    column whose type changed fails the write before anything is written.
    Only the stored *schema* is read, never its rows.
    """
    stored = stored_schema(df.sparkSession, name)
    if stored is not None:
        new_types = {f.name: f.dataType for f in df.schema.fields}
        changed = [(f.name, f.dataType.simpleString(), new_types[f.name].simpleString())
                   for f in stored.fields
                   if f.name in new_types and new_types[f.name] != f.dataType]
        if changed:
            detail = ", ".join(f"{c} ({old} -> {new})" for c, old, new in changed)
            raise TypeError(f"cannot overwrite {name}: column types changed: {detail}")
        kept = [F.lit(None).cast(f.dataType).alias(f.name)
                for f in stored.fields if f.name not in new_types]
        df = df.select(*[F.col(quote(c)) for c in df.columns], *kept)
    if column_order is not None:
        df = df.select(*[F.col(quote(c)) for c in column_order(df.columns)])
    return df


def observed_values(observation: Observation, df: DataFrame, *metrics: Column) -> dict[str, int]:
    """The observed metrics of ``df``, or an aggregation of it where the plan skipped them.

    Adaptive execution drops the rest of a join once one side turns out empty,
    and what was observed there never reports.
    """
    try:
        return observation.get
    except Py4JJavaError:
        return df.agg(*metrics).first().asDict()


def observed_count(observation: Observation, df: DataFrame) -> int:
    """The row count of ``df``, observed under the name ``n``."""
    return int(observed_values(observation, df, F.count(F.lit(1)).alias("n"))["n"])


def new_version(spark: SparkSession, name: str) -> str:
    return f"{table_root(spark, name)}/v-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"


def write_counted(df: DataFrame, location: str, fmt: str, partition: str | None = None) -> int:
    """Write ``df`` to a new folder and return its row count, observed during the write.

    With ``partition``, an expression, there is a folder for each of its values.
    Rows are brought together by it first, so that the number of files follows
    the size of the data.
    """
    observation = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    observed = df.observe(observation, F.count(F.lit(1)).alias("n"))
    if partition is None:
        observed.write.format(fmt).save(location)
    else:
        keyed = observed.withColumn(PARTITION_KEY, F.expr(partition).cast("string"))
        keyed.hint("rebalance", PARTITION_KEY).write.format(fmt).partitionBy(PARTITION_KEY).save(location)
    return observed_count(observation, df)


def partition_folders(spark: SparkSession, location: str) -> dict[str, str]:
    """Partition value -> folder, for the partitions written under ``location``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    entries = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [entry.getPath().getName() for entry in entries]
    return {name.split("=", 1)[1]: f"{location}/{name}" for name in names if name.startswith(f"{PARTITION_KEY}=")}


def stored_partitions(spark: SparkSession, name: str) -> dict[str, str]:
    """Partition value -> folder, for the partitions that the table holds now."""
    location = current_location(spark, name) or ""
    listed = re.fullmatch(r"(.*/)\{(.*)\}", location)
    folders = [listed[1] + part for part in listed[2].split(",")] if listed else [location]
    return {path.rsplit(f"{PARTITION_KEY}=", 1)[1]: path for path in folders if f"{PARTITION_KEY}=" in path}


def point_at_partitions(df: DataFrame, name: str, folders: dict[str, str], version: str, fmt: str) -> str:
    """Repoint the table at some partition folders; an empty one of the right schema stands in for none."""
    spark, root = df.sparkSession, table_root(df.sparkSession, name)
    if not folders:
        df.limit(0).write.format(fmt).save(f"{version}/no_partitions")
        location = f"{version}/no_partitions"
    else:
        paths = sorted(folder.removeprefix(f"{root}/") for folder in folders.values())
        location = f"{root}/{{{','.join(paths)}}}" if len(paths) > 1 else f"{root}/{paths[0]}"
    repoint(spark, name, f"SELECT * FROM {fmt}.{quote(location)}")
    return location


def overwrite_table(df: DataFrame, name: str, fmt: str = "parquet",
                    allow_empty: bool = False, evolve: bool = False,
                    column_order: Callable[[list[str]], list[str]] | None = None,
                    partition: str | None = None) -> WriteResult:
    """Create ``name`` or replace all its rows; readers never see a partial table.

    The row count is taken with an observation during the write, not by a
    second pass.  ``allow_empty=False`` refuses to replace a table with no
    rows (the old table stays).  ``evolve=True`` applies :func:`evolve_schema`.
    ``partition`` is an expression whose values :func:`replace_partitions` can
    replace one by one later.
    """
    spark = df.sparkSession
    database, _ = split_name(name)
    ensure_layers(spark, (database,))
    if evolve or column_order is not None:
        df = evolve_schema(df, name, column_order) if evolve else df.select(
            *[F.col(quote(c)) for c in column_order(df.columns)])
    if fmt == "delta":
        observation = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        (df.observe(observation, F.count(F.lit(1)).alias("n")).write.format("delta").mode("overwrite")
         .option("mergeSchema", "true").saveAsTable(name))
        return WriteResult(name, name, observed_count(observation, df))
    location = new_version(spark, name)
    rows = write_counted(df, location, fmt, partition)
    if rows == 0 and not allow_empty:
        raise ValueError(f"refusing to replace {name} with an empty result")
    if partition is None:
        repoint(spark, name, f"SELECT * FROM {fmt}.{quote(location)}")
    else:
        location = point_at_partitions(df, name, partition_folders(spark, location), location, fmt)
    return WriteResult(name, location, rows)


def replace_partitions(df: DataFrame, name: str, partition: str, replaced: list[str],
                       fmt: str = "parquet") -> WriteResult:
    """Replace the partitions ``replaced`` of ``name`` by the rows of ``df``; all others stay as they are.

    A listed partition without rows in ``df`` ends up empty.  The table is
    created if need be, so partitions may be loaded in any order, one by one or
    together, and again, with the same outcome.
    """
    spark = df.sparkSession
    ensure_layers(spark, (split_name(name)[0],))
    stored = stored_schema(spark, name)
    if stored is not None:
        if {(f.name, f.dataType) for f in stored.fields} != {(f.name, f.dataType) for f in df.schema.fields}:
            raise TypeError(f"cannot replace partitions of {name}: its columns differ from those of the new rows")
        df = df.select(*[F.col(quote(c)) for c in stored.names])
    version = new_version(spark, name)
    rows = write_counted(df, version, fmt, partition)
    new = partition_folders(spark, version)
    if unexpected := new.keys() - set(replaced):
        raise ValueError(f"rows of partitions that are not to be replaced: {sorted(unexpected)}")
    kept = {value: folder for value, folder in stored_partitions(spark, name).items() if value not in replaced}
    return WriteResult(name, point_at_partitions(df, name, kept | new, version, fmt), rows)


def read_partitions(spark: SparkSession, name: str, values: list[str], fmt: str = "parquet") -> DataFrame:
    """The rows of some partitions; no other folder is listed or read."""
    folders = [folder for value, folder in stored_partitions(spark, name).items() if value in values]
    if not folders:
        return spark.table(name).limit(0)
    return spark.read.schema(stored_schema(spark, name)).format(fmt).load(folders)


def read_table(spark: SparkSession, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stage table by catalog name, optionally conformed to a declared schema."""
    df = spark.table(name)
    if schema is None:
        return df
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{name} lacks declared columns {missing}")
    return df.select(*[F.col(quote(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def upsert(stored: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``stored`` without a newer row in ``updates``, plus all of ``updates``.

    Applying the same updates twice gives the same table.  Columns that only
    ``stored`` has are null in the updates.
    """
    kept = stored.join(updates.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(updates, allowMissingColumns=True).select(*[F.col(quote(c)) for c in stored.columns])


def overwrite_split(df: DataFrame, by: str, outputs: dict[str, tuple[str, list[str]]],
                    fmt: str = "parquet") -> dict[str, WriteResult]:
    """Write the parts of one result, told apart by ``by``, each as its own table.

    ``outputs`` maps table name -> (value of ``by``, columns).  Each part is
    written by a pass of its own, which never sorts or shuffles, so ``df`` must
    give the same rows each time.  The names are repointed only after all parts
    are written.  Row counts are observed during the writes.
    """
    spark = df.sparkSession
    names = list(outputs)
    for name in names:
        ensure_layers(spark, (split_name(name)[0],))
    root = f"{table_root(spark, names[0])}__split/v-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    results = {}
    for i, (name, (value, columns)) in enumerate(outputs.items()):
        part = df.where(F.col(by) == F.lit(value)).select(*[F.col(quote(c)) for c in columns])
        results[name] = WriteResult(name, f"{root}/{i}", write_counted(part, f"{root}/{i}", fmt))
    for name, result in results.items():
        repoint(spark, name, f"SELECT * FROM {fmt}.{quote(result.location)}")
    return results
