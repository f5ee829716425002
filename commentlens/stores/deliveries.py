"""A durable audit log of the messages that jobs delivered or rejected, by raw topic partition and offset."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from commentlens.sources.commits import Commit, Sink
from commentlens.sources.tables import AppendTable

DELIVERED = "delivered"

_LEDGER_SCHEMA = (
    "job string, run_no int, batch string, partition_no bigint, outcome string, n bigint, first_offset bigint, "
    "last_offset bigint"
)


class DeliveryLedger:
    """Message counts per job, batch, raw partition and outcome, stored under ``path``. Supports concurrent writers.

    A batch is recorded after its rows are written and before its job checkpoints. A crash between those steps
    therefore causes a replay, which records the batch unless it is already in the ledger.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._entries = AppendTable(spark, path, _LEDGER_SCHEMA)

    def recording(self, sink: Sink, job: str, run_no: int) -> Sink:
        """Wrap ``sink`` so its writes are recorded in the ledger. A job may wrap one output and one reject sink."""
        return _LedgerSink(sink, self, job, run_no)

    def enter(self, rows: DataFrame, job: str, run_no: int, commit: Commit) -> None:
        """Record a batch's counts idempotently. The outcome is the ``reason`` column if present, else delivered."""
        is_rejected = "reason" in rows.columns
        outcome = col("reason") if is_rejected else lit(DELIVERED)
        counts_df = rows.groupBy("partition_no", outcome.alias("outcome")).agg(
            count("*").alias("n"),
            F.min("offset_no").alias("first_offset"),
            F.max("offset_no").alias("last_offset"),
        )
        entries_df = counts_df.withColumns(
            {"job": lit(job), "run_no": lit(run_no), "batch": lit(commit.batch)}
        )
        self._entries.write(
            entries_df,
            Commit(f"{job}-{commit.name}-{'rejected' if is_rejected else DELIVERED}"),
        )

    def read(self) -> DataFrame:
        """Return the counts per job, run, partition and outcome. ``n_total`` is the running total across runs."""
        cumulative_window = Window.partitionBy(
            "job", "partition_no", "outcome"
        ).orderBy("run_no")
        by_run = self._entries.read().groupBy(
            "job", "run_no", "partition_no", "outcome"
        )
        aggs = F.sum("n"), F.min("first_offset"), F.max("last_offset")
        totals_df = by_run.agg(
            *(
                agg.alias(name)
                for agg, name in zip(aggs, ("n", "first_offset", "last_offset"))
            )
        )
        return totals_df.withColumn("n_total", F.sum("n").over(cumulative_window))


@dataclass(frozen=True)
class _LedgerSink:
    sink: Sink
    ledger: DeliveryLedger
    job: str
    run_no: int

    def write(self, rows: DataFrame, commit: Commit) -> int:
        row_count = self.sink.write(rows, commit)
        # If the batch can be read back, count the rows actually committed. This scans only three narrow columns.
        written_df = (
            self.sink.read_commit(commit)
            if isinstance(self.sink, AppendTable)
            else rows
        )
        self.ledger.enter(written_df, self.job, self.run_no, commit)
        return row_count
