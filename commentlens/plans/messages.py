"""Queries that read, decode, encode and validate topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from commentlens.functions.payloads import decode_record, encode_record, decode_utf8
from commentlens.operators import messages as M
from commentlens.operators.common import repartition_if_few_splits
from commentlens.plans.workspace import Workspace
from commentlens.sources import schemas
from commentlens.sources.data_folder import DataFolder
from commentlens.sources.tables import AppendTable
from commentlens.streaming.logged import LoggedTable
from commentlens.streaming.stages import start_copy

_LANDED_TEXT_SCHEMA = (
    "message_id bigint, partition_no bigint, offset_no bigint, ts timestamp, key_text string, "
    "value_text string, value_bytes int"
)


def envelope_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and value of each preprocessed message as unparsed text."""
    topic_df = DataFolder(spark, data_dir).table("enriched_messages")
    return M.as_text(topic_df).select("message_id", "key_text", "value_text")


def decode_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each raw message's comment and sentiment, reporting any parse error in ``status``."""
    topic_df = (
        DataFolder(spark, data_dir).table("raw_messages").select("message_id", "value")
    )
    return M.decode_raw(repartition_if_few_splits(topic_df)).select(
        "message_id", "status", "comment", "sentiment"
    )


def decode_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the six fields of each preprocessed message; all are null if the message is malformed."""
    topic_df = DataFolder(spark, data_dir).table("enriched_messages")
    return M.decode_enriched(topic_df).select("message_id", *M.ENRICHED_FIELDS)


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each write to the results table as JSON, both with and without null fields."""
    writes_df = DataFolder(spark, data_dir).table("stored_results")
    payload_fields = (
        "comment",
        "translated_comment",
        "language",
        "country",
        "sentiment",
    )
    return writes_df.select(
        "write_id",
        decode_utf8(encode_record(*payload_fields)).alias("with_nulls"),
        decode_utf8(encode_record(*payload_fields, keep_nulls=False)).alias(
            "without_nulls"
        ),
    )


def store_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project raw messages to the fields that would be stored: the trimmed, non-empty comment and sentiment."""
    topic_df = (
        DataFolder(spark, data_dir).table("raw_messages").select("message_id", "value")
    )
    return M.filter_accepted(
        M.decode_for_storage(repartition_if_few_splits(topic_df))
    ).select("message_id", "comment", "sentiment")


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the raw and preprocessed topics."""
    data = DataFolder(spark, data_dir)
    raw_df = data.table("raw_messages").withColumn("topic", lit("raw"))
    enriched_df = data.table("enriched_messages").withColumn("topic", lit("enriched"))
    return M.find_offset_gaps(raw_df.unionByName(enriched_df))


def topic_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the raw topic from its earliest offset into a table as text, and return that table."""
    workspace = Workspace(spark, "topic-read")
    landing_table = AppendTable(spark, workspace.path("landed"), _LANDED_TEXT_SCHEMA)
    topic_stream = DataFolder(spark, data_dir).stream("raw_messages")
    start_copy(M.as_text(topic_stream), landing_table, workspace.schedule).wait()
    return landing_table.read()


def topic_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stream of results-table writes to a topic, and return the decoded messages."""
    workspace = Workspace(spark, "topic-write")
    writes_stream = DataFolder(spark, data_dir).stream("stored_results")
    messages_stream = writes_stream.withColumn("message_id", col("write_id"))
    payload_fields = ("comment", "sentiment")
    topic = LoggedTable(spark, workspace.path("topic"))
    topic.append(M.encode(messages_stream, *payload_fields), workspace.schedule).wait()
    published_df = topic.read().withColumn(
        "record", decode_record(col("value"), payload_fields)
    )
    return published_df.select(
        "message_id",
        "comment_id",
        "video_id",
        "ts",
        "record.comment",
        "record.sentiment",
    )


def table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stream of landed comments to a table in micro-batches, and return that table."""
    workspace = Workspace(spark, "table-write")
    table = AppendTable(spark, workspace.path("comments"), schemas.VIDEO_COMMENT)
    start_copy(
        DataFolder(spark, data_dir).stream("video_comments"), table, workspace.schedule
    ).wait()
    return table.read()
