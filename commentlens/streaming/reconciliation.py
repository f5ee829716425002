"""Reconcile raw messages with their enrichment outcomes to detect message loss between topics.

The raw topic and the outcomes are matched with a stream-stream join. A message is finalized and evicted from state
once both watermarks pass its deadline, so state is bounded by the deadline window regardless of how long the job runs.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from commentlens.sources.commits import Commit
from commentlens.sources.files import stream_files
from commentlens.sources.tables import AppendTable
from commentlens.streaming.logged import LoggedTable
from commentlens.streaming.runner import (
    DEFAULT_WATERMARK_DELAY,
    Job,
    Schedule,
    interval,
)

PUBLISHED = "published"
QUARANTINED = "quarantined"
OVERDUE = "overdue"

DEADLINE = timedelta(minutes=90)

_REPORT_SCHEMA = "message_id bigint, partition_no bigint, offset_no bigint, status string, reason string, delay_seconds bigint"


class Reconciliation:
    """A reconciliation report stored under ``path``, with one row per raw message.

    ``status`` comes from the message's earliest outcome within ``deadline`` of its event time, or is overdue if there
    is none. ``disorder`` is the watermark delay: how far out of event-time order each stream may be. Rows that arrive
    later than that are dropped, and counted as ``too_late`` by the job and in the report's ``batches``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        deadline: timedelta = DEADLINE,
        disorder: timedelta = DEFAULT_WATERMARK_DELAY,
    ) -> None:
        self.report = LoggedTable(spark, f"{path}/report", _REPORT_SCHEMA)
        self._clock = AppendTable(
            spark, f"{path}/clock", "message_id bigint, ts timestamp, is_tick boolean"
        )
        self._deadline = deadline
        self._disorder = disorder

    def read(self) -> DataFrame:
        """Return the report rows for all finalized messages."""
        return self.report.read()

    def advance_to(self, event_time: datetime) -> None:
        """Write a heartbeat that advances both watermarks past ``event_time``.

        A watermark only advances when newer rows arrive. If a stream has ended or is idle, e.g. while enrichment
        is down, the heartbeat lets messages past their deadline be finalized anyway.
        """
        heartbeat_ts = lit(event_time + self._disorder + timedelta(seconds=1))
        self._clock.write(
            self._clock.spark.sql("SELECT 0 message_id, true is_tick").withColumn(
                "ts", heartbeat_ts
            ),
            Commit(),
        )

    def start(
        self,
        raw_df: DataFrame,
        published_df: DataFrame,
        quarantined_df: DataFrame,
        schedule: Schedule,
    ) -> Job:
        """Join the streams on ``message_id`` with ``ts`` as event time, ignoring rows where either is null."""
        outcomes_df = quarantined_df.select("message_id", "ts", "reason").unionByName(
            published_df.select("message_id", "ts"), allowMissingColumns=True
        )
        sent_df = self._timed(
            raw_df.select("message_id", "ts", "partition_no", "offset_no")
        )
        answered_df = self._timed(outcomes_df).withColumnsRenamed(
            {"message_id": "answered_id", "ts": "answered_at"}
        )

        # Clock skew can give an outcome an earlier timestamp than its message.
        deadline_interval = expr(f"INTERVAL {interval(self._deadline)}")
        within_deadline = col("answered_at").between(
            col("ts") - deadline_interval, col("ts") + deadline_interval
        )
        joined_df = sent_df.join(
            answered_df,
            (col("message_id") == col("answered_id")) & within_deadline,
            "left",
        )
        delay = expr("(unix_micros(answered_at) - unix_micros(ts)) div 1000000").alias(
            "delay_seconds"
        )
        status = when(col("answered_id").isNull(), OVERDUE).when(
            col("reason").isNull(), PUBLISHED
        )
        outcome = struct(
            delay, status.otherwise(QUARANTINED).alias("status"), "reason"
        ).alias("outcome")
        reconciled_df = (
            joined_df.select(*sent_df.columns, outcome)
            .groupBy(*sent_df.columns)
            .agg(F.min("outcome").alias("first"))
        )
        return self.report.append(
            reconciled_df.select(*sent_df.columns, "first.*"), schedule
        )

    def _timed(self, df: DataFrame) -> DataFrame:
        """Apply a watermark that is advanced by heartbeats as well as by the stream's own rows."""
        self._clock.create()
        heartbeats_df = stream_files(
            self._clock.spark, self._clock.path, self._clock.schema
        )
        combined_df = df.dropna(subset=["message_id", "ts"]).unionByName(
            heartbeats_df, allowMissingColumns=True
        )
        # The filter must reference ts, or the optimizer pushes it below the watermark and drops heartbeats too early.
        is_message = col("is_tick").isNull() | col("ts").isNull()
        return (
            combined_df.withWatermark("ts", interval(self._disorder))
            .filter(is_message)
            .drop("is_tick")
        )
