"""Factories for the common keyed table types and for the tables shared between jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, max_by, struct

from commentlens.operators.common import latest_per_key, sum_per_key
from commentlens.operators.reports import current_results
from commentlens.sources import schemas
from commentlens.sources.commits import Commit
from commentlens.sources.tables import AppendTable, KeyedTable

COMMENT_SCHEMA = "message_id bigint, comment string, sentiment string"

# A results table write plus its lineage: the source message, or the source page and position.
RESULT_SCHEMA = (
    f"{schemas.RESULT_WRITE}, message_id bigint, page_id bigint, position int"
)


def versioned_table(
    spark: SparkSession,
    path: str,
    schema: str,
    key: Sequence[str],
    *version: str,
    indexed: bool = False,
) -> KeyedTable:
    """Return a table that keeps the row with the highest ``version`` per key, regardless of arrival order."""
    return KeyedTable(
        spark,
        path,
        schema,
        key,
        lambda df: latest_per_key(df, key, struct(*version)),
        indexed,
    )


def counter_table(
    spark: SparkSession, path: str, schema: str, key: Sequence[str]
) -> KeyedTable:
    """Return a table whose non-key columns are counters that upserts increment."""
    return KeyedTable(spark, path, schema, key, partial(sum_per_key, key=key))


def snapshot_table(spark: SparkSession, path: str, schema: str) -> KeyedTable:
    """Return a small table that is always overwritten in full."""
    return KeyedTable(spark, path, schema, [], lambda df: df)


def quarantine_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of rejected messages, with their original bytes, stage and rejection reason."""
    return AppendTable(spark, path, schemas.REJECTED_MESSAGE)


def comments_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the comments table, with one row per stored message."""
    return AppendTable(spark, path, COMMENT_SCHEMA)


def comments_by_text_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table of comments deduplicated by text, keeping the latest message for each."""
    return versioned_table(spark, path, COMMENT_SCHEMA, ["comment"], "message_id")


def results_log_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the write log read by the dashboard, reports and monitors, with one row per scored message."""
    return AppendTable(spark, path, RESULT_SCHEMA)


def scored_messages_table(spark: SparkSession, path: str) -> AppendTable:
    """Return a results log that also records each message's raw topic partition and offset."""
    return AppendTable(
        spark, path, f"{RESULT_SCHEMA}, partition_no bigint, offset_no bigint"
    )


def current_results_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table with one row per ``comment_id``, taken from its latest message.

    Rows loaded without a ``message_id`` are superseded by any message. ``was_loaded`` records whether
    the comment ever had such a row.
    """

    def merge_latest(df: DataFrame) -> DataFrame:
        payload_columns = [
            name for name in df.columns if name not in ("comment_id", "was_loaded")
        ]
        merged_df = df.groupBy("comment_id").agg(
            max_by(struct(*payload_columns), struct("message_id")).alias("latest"),
            bool_or(coalesce("was_loaded", col("message_id").isNull())).alias(
                "was_loaded"
            ),
        )
        return merged_df.select("comment_id", "latest.*", "was_loaded").select(
            *df.columns
        )

    return KeyedTable(
        spark,
        path,
        f"{RESULT_SCHEMA}, was_loaded boolean",
        ["comment_id"],
        merge_latest,
    )


def load_initial_results(table: KeyedTable, writes: DataFrame) -> int:
    """Seed a ``current_results_table`` with each comment's latest write. Repeated calls are no-ops."""
    fields = (
        "video_id",
        "ts",
        "comment",
        "translated_comment",
        "language",
        "country",
        "sentiment",
    )
    return table.upsert(current_results(writes, *fields), Commit("start"))
