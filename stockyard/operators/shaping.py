"""General shaping operators: fixed schemas, renaming, unions and casts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.functions.columns import NEW_YORK, normalize_name, quote, trading_date

ON_ERROR = ("fail", "reject")


def conform(df: DataFrame, schema: T.StructType, on_error: str = "fail") -> tuple[DataFrame, DataFrame]:
    """Impose ``schema``'s column order and types.

    Values that cannot be cast fail the job (``fail``, ANSI casts) or move the
    row to the rejects (``reject``), which carry the original values plus
    ``columns``: the failing column names joined by ','.  Empty input gives
    empty typed results.  Returns (rows, rejects).
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    if on_error == "fail":
        rows = df.select(*[F.col(quote(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])
        return rows, df.limit(0).withColumn("columns", F.lit(None).cast("string"))
    casts = {f.name: F.col(quote(f.name)).try_cast(f.dataType) for f in schema.fields}
    failed = [F.when(F.col(quote(f.name)).isNotNull() & casts[f.name].isNull(), F.lit(f.name))
              for f in schema.fields]
    checked = df.withColumn("_failed", F.concat_ws(",", *failed))
    rows = (checked.where(F.col("_failed") == "")
            .select(*[F.col(quote(f.name)).try_cast(f.dataType).alias(f.name)
                      for f in schema.fields]))
    rejects = checked.where(F.col("_failed") != "").withColumnRenamed("_failed", "columns")
    return rows, rejects


def infer_records(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """A table from records with no declared schema; inference runs on executors."""
    return spark.read.format(fmt).option("inferSchema", "true").load(path)


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Concatenate results that share a schema, matching by name and keeping duplicates."""
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def fill_missing(preferred: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """All rows of ``preferred``, and those of ``other`` whose key it lacks; no row mixes the two."""
    return union_batches([preferred, other.join(preferred.select(*keys), keys, "left_anti").select(*preferred.columns)])


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by the statement-label rule; fail if two names collide."""
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.toDF(*names)


def prices_to_double(df: DataFrame, columns, unreadable: str = "fail") -> DataFrame:
    """Cast price columns to DOUBLE; other columns (such as volume) are left alone.

    Text that is no number fails the job, or becomes null with ``unreadable="null"``.
    """
    if unreadable not in ("fail", "null"):
        raise ValueError("unreadable must be 'fail' or 'null'")
    return df.withColumns({c: F.col(quote(c)).cast("double") if unreadable == "fail" else F.col(quote(c)).try_cast("double")
                           for c in columns})


def to_trading_date(df: DataFrame, column: str, tz: str = NEW_YORK) -> DataFrame:
    """Replace a UTC wall-clock timestamp column by its calendar date in ``tz``."""
    return df.withColumn(column, trading_date(F.col(quote(column)), tz))
