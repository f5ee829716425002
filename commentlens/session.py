"""Spark session configuration and the shared working directory for intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

# Static settings that can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of each expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that the cluster configuration or the caller can override.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Join keys can be skewed: a single video or text can account for a large share of all rows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Use RocksDB because deduplication keeps state for every key seen, which outgrows the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    name: str = "commentlens",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark, DEFAULT_SETTINGS | STATE_STORE_SETTINGS)
    return spark


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting unless the cluster or the caller has already set it."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def new_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that all executors can access.

    The path is under ``spark.checkpoint.dir``. A local session without that setting falls back to
    Spark's temporary directory, which is deleted when the session ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file://{SparkFiles.getRootDirectory()}"
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared working directory as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    spark = df.sparkSession
    path = new_work_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
