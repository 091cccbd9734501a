"""Session helpers shared by the command line, the tests and the benchmark.

Library functions never change session settings; they only read them.  This
module builds a session with the settings the jobs are tuned for, and finds
the shared folder that holds checkpoints and stream state.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for.  AQE re-plans joins from measured sizes,
# coalesces small shuffle partitions towards the advisory size and splits
# skewed join partitions; the window-limit threshold lets the per-symbol bar
# cap (10,000 rows) apply a partial top-n before its shuffle; RocksDB keeps
# large streaming state (daily bars, trade ids) off the JVM heap; Spark removes
# the checkpoint files of its own checkpointed data once they are unused.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "stockyard",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and scratch tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only when
    that setting is absent (a bare local session) do we fall back to a folder
    under the session's warehouse, and register it as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    fallback = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's state."""
    return f"{checkpoint_root(spark)}/stockyard/{purpose}/{uuid.uuid4().hex}"


def landed_path(base_dir: str, table: str, fmt: str = "parquet") -> str:
    """Path of one landed table under ``base_dir``: ``<table>.<format>``, a file or a folder."""
    return os.path.join(base_dir, f"{table}.{fmt}")
