"""Daily bars delivered as text files, a folder for each batch (such as a year).

Records are comma-separated: symbol, t, o, h, l, c, v, without a header.  Text
may be quoted, and then hold commas, line breaks and doubled quotes; an unquoted
empty field is missing, a quoted one is empty text.  As a quoted line break may
stand anywhere, one task reads a whole file: deliveries should come in many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions.columns import trading_date
from stockyard.operators.shaping import prices_to_double, union_batches

FIELDS = ["symbol", "t", "o", "h", "l", "c", "v"]
PRICES = ["o", "h", "l", "c"]
UNSPLIT = "unsplit"  # the text of a record that has too few or too many fields
# What stands for a missing field must differ from empty text, or the two are taken for the same.
CSV_FORMAT = {"quote": '"', "escape": '"', "emptyValue": "", "nullValue": "\0", "multiLine": "true"}


def read_records(spark: SparkSession, batches: list[str]) -> DataFrame:
    """The records of all batches as text; repeats are kept."""
    schema = ", ".join(f"{name} string" for name in [*FIELDS, UNSPLIT])
    reader = spark.read.schema(schema).options(**CSV_FORMAT)
    # Fields are only counted where all of them are parsed.
    reader = reader.option("columnNameOfCorruptRecord", UNSPLIT).option("columnPruning", "false")
    return union_batches([reader.csv(path) for path in batches])


def typed_bars(records: DataFrame) -> DataFrame:
    """Each record as a history row, with ``unreadable`` (names of fields that are no number or time) and ``record``.

    ``record`` holds the text of unreadable records and is null for all others.
    """
    numbers = prices_to_double(records.withColumn("text", F.struct(*FIELDS)), PRICES, unreadable="null")
    typed = numbers.withColumns({"t": F.col("t").try_cast("timestamp_ntz"), "v": F.col("v").try_cast("bigint")})
    wrong = [F.when(F.col(f"text.{c}").isNotNull() & F.col(c).isNull(), F.lit(c)) for c in FIELDS[1:]]
    broken = F.when(F.col(UNSPLIT).isNotNull(), F.lit("fields")).otherwise(F.nullif(F.concat_ws(",", *wrong), F.lit("")))
    text = F.coalesce(UNSPLIT, F.to_csv("text", {"quote": '"', "escape": '"'}))
    return typed.withColumn("unreadable", broken).select(
        "symbol", trading_date("t").alias("time"), F.col("o").alias("open"), F.col("h").alias("high"),
        F.col("l").alias("low"), F.col("c").alias("close"), F.col("v").alias("volume"),
        "unreadable", F.when(F.col("unreadable").isNotNull(), text).alias("record"))
