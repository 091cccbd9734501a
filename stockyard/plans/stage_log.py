"""A small log of finished load stages: the tables each wrote, what it read, and its row counts."""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockyard.session import checkpoint_root

LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("finished_at", T.DoubleType()),
    T.StructField("outputs", T.StringType()),
    T.StructField("inputs", T.StringType()),
    T.StructField("counts", T.MapType(T.StringType(), T.LongType())),
])


@dataclass
class StageRecord:
    """``outputs`` and ``inputs`` map table names to versions (outputs with their row count)."""

    stage: str
    outputs: dict[str, tuple[str, int]] = field(default_factory=dict)
    inputs: dict[str, str | None] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)


def stage_log_path(spark: SparkSession, database: str) -> str:
    return f"{checkpoint_root(spark)}/stockyard/stage_log/{database}"


def append_record(spark: SparkSession, database: str, record: StageRecord, run_id: str | None = None) -> None:
    """Log a finished stage; one that was run on its own gets a run id of its own."""
    run_id = run_id or uuid.uuid4().hex
    row = (run_id, record.stage, time.time(), json.dumps({k: list(v) for k, v in record.outputs.items()}),
           json.dumps(record.inputs), record.counts)
    path = f"{stage_log_path(spark, database)}/run_id={run_id}/stage={record.stage}"
    spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def read_log(spark: SparkSession, database: str) -> DataFrame:
    """Every logged stage of every run, newest run included."""
    return spark.read.schema(LOG_SCHEMA).parquet(stage_log_path(spark, database))


def read_run(spark: SparkSession, run_id: str, database: str) -> dict[str, StageRecord]:
    """Finished stages of one run (a handful of small rows)."""
    path = f"{stage_log_path(spark, database)}/run_id={run_id}"
    try:
        rows = spark.read.schema(LOG_SCHEMA).parquet(path).collect()
    except Exception:
        return {}
    records = {}
    for row in rows:
        outputs = {k: (v[0], int(v[1])) for k, v in json.loads(row["outputs"]).items()}
        records[row["stage"]] = StageRecord(row["stage"], outputs, json.loads(row["inputs"]), row["counts"] or {})
    return records
