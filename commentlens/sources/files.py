"""Batch and streaming readers for landed files."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

# Cap the micro-batch size so that progress is checkpointed while a backlog is processed.
MAX_BYTES_PER_BATCH = 64 << 30

# Stream options that make each micro-batch process all available files.
UNLIMITED_BATCH_OPTIONS = {"maxBytesPerTrigger": str(1 << 62)}

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    """Convert ``path`` to a Hadoop ``Path``."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def file_system(spark: SparkSession, path: str) -> JavaObject:
    """Return the Hadoop ``FileSystem`` for ``path``, using the session's configuration."""
    return hadoop_path(spark, path).getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select().to(StructType.fromDDL(schema))


def read_files(
    spark: SparkSession,
    path: str | list[str],
    schema: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a file, a directory (recursively), or a possibly empty list of such paths."""
    if path == []:
        return empty_table(spark, schema)
    reader = spark.read.format(file_format).schema(schema)
    return reader.options(recursiveFileLookup="true", **options).load(path)


def stream_with_arrival_time(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream Parquet files with ``ts`` set to the file modification time and no micro-batch size limit."""
    stream_df = stream_files(spark, path, schema, **UNLIMITED_BATCH_OPTIONS)
    return stream_df.withColumn("ts", col("_metadata.file_modification_time"))


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream the existing files under ``path``, oldest first, followed by new files as they arrive."""
    defaults = {"recursiveFileLookup": "true", "maxFileAge": _MAX_FILE_AGE}
    if "maxFilesPerTrigger" not in options:
        defaults["maxBytesPerTrigger"] = str(MAX_BYTES_PER_BATCH)
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.options(**{**defaults, **options}).load(path)
