"""Streaming appends through Spark's built-in file sink, with persisted per-batch delivery metrics.

The sink writes files in place and then lists them in its commit log. No data directory is renamed, which suits
object stores. Batch and streaming readers both use that log, so files from a failed batch are never visible,
and a replayed batch is not written again.
"""

from __future__ import annotations

import logging
import uuid
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)
from pyspark.sql.types import StructType

from commentlens.sources import schemas
from commentlens.sources.commits import SINK_METADATA_DIR, Commit, CommitFolder
from commentlens.sources.files import empty_table, read_files, stream_files
from commentlens.sources.tables import AppendTable
from commentlens.streaming.runner import Job, Schedule

log = logging.getLogger(__name__)

# If a batch's progress report is lost in a crash, ``delivered`` is the only metric that can be recovered.
_BATCH_PROGRESS_SCHEMA = "batch_no bigint, delivered bigint, read bigint, too_late bigint, started_at timestamp, milliseconds bigint"

# Checkpoint subdirectory holding the token that binds the checkpoint to its target table.
_TOKEN = "_table"


class LoggedTable:
    """An append-only table written by a single stream. By default it is a topic, readable as a ``FolderTopic``.

    The ``batches`` table has one row per batch across all runs, and ``delivered`` sums to this table's row count.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str = schemas.MESSAGE
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._folder = CommitFolder(spark, path)
        self.batches = AppendTable(
            spark, f"{self.path}/_progress/batches", _BATCH_PROGRESS_SCHEMA
        )

    @property
    def path(self) -> str:
        """The table's storage location."""
        return self._folder.path

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return read_files(
            self._spark,
            self.path if self._folder.exists(SINK_METADATA_DIR) else [],
            self._schema,
        )

    def stream(self) -> DataFrame:
        """Return the committed batches as a stream. The reader may start before the writer."""
        self._folder.make(SINK_METADATA_DIR)
        return stream_files(self._spark, self.path, self._schema)

    def append(self, df: DataFrame, schedule: Schedule) -> Job:
        """Start or resume appending a stream. The job reports the number of rows ``written`` since it started.

        Only the original checkpoint is accepted: Spark would treat batches from any other as replays and skip them.
        """
        if not self._folder.exists(SINK_METADATA_DIR) and self._folder.names():
            raise ValueError(f"{self.path} holds files that a commit log would hide")
        checkpoint_dir = CommitFolder(self._spark, schedule.checkpoint)
        token = next(iter(checkpoint_dir.names(_TOKEN)), uuid.uuid4().hex)
        checkpoint_dir.make(f"{_TOKEN}/{token}")
        self._folder.claim(Commit(stream=token))
        self._recover_reports()

        recorder = _ProgressRecorder(self.batches)
        observed = df.to(StructType.fromDDL(self._schema)).observe(
            recorder.name, count("*").alias("rows")
        )
        df.sparkSession.streams.addListener(recorder)
        try:
            query = (
                schedule.writer(observed)
                .queryName(recorder.name)
                .start(self.path, "parquet")
            )
        except Exception:
            df.sparkSession.streams.removeListener(recorder)
            raise
        return _ProgressTrackedJob(df.sparkSession, query, recorder)

    def _recover_reports(self) -> None:
        """Backfill missing progress from the row count. Spark reports a batch after committing, so a crash can lose it."""
        committed_batch_ids = [
            int(name.partition(".")[0])
            for name in self._folder.names(SINK_METADATA_DIR)
        ]
        missing_batch_ids = set(range(max(committed_batch_ids, default=-1) + 1)) - set(
            map(int, self.batches.commits())
        )
        if not missing_batch_ids:
            return
        unreported_count = self.read().count() - (
            self.batches.read().agg(F.sum("delivered")).first()[0] or 0
        )
        for batch_id in sorted(missing_batch_ids):
            _record(self.batches, batch_no=batch_id, delivered=unreported_count)
            unreported_count = 0


class _ProgressRecorder(StreamingQueryListener):
    """Writes the progress of the query called ``name`` to a table."""

    def __init__(self, batches: AppendTable) -> None:
        self.name = f"append_{uuid.uuid4().hex}"
        self.written = 0
        self.finished = Event()
        self._batches = batches
        self._run: uuid.UUID | None = None

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.name:
            self._run = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        # Triggers with no input also emit progress events, but without observed metrics.
        if metrics := progress.observedMetrics.get(self.name):
            is_new = _record(
                self._batches,
                batch_no=progress.batchId,
                delivered=metrics["rows"],
                read=progress.numInputRows,
                too_late=sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                ),
                started_at=progress.timestamp,
                milliseconds=progress.batchDuration,
            )
            self.written += metrics["rows"] if is_new else 0
            log.info(
                "%s, batch %d: %d rows",
                self._batches.path,
                progress.batchId,
                metrics["rows"],
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run:
            self.finished.set()


class _ProgressTrackedJob(Job):
    """A job that waits for its final progress report to be written before finishing."""

    # Bound the wait, as Spark drops listener events under load. Missing reports are backfilled on the next start.
    _PATIENCE_SECONDS = 60

    def __init__(
        self, spark: SparkSession, query: StreamingQuery, recorder: _ProgressRecorder
    ) -> None:
        super().__init__(query)
        self._spark, self._recorder = spark, recorder

    def totals(self) -> dict[str, int]:
        return super().totals() | {"written": self._recorder.written}

    def _finish(self) -> None:
        if not self.query.isActive:
            self._recorder.finished.wait(self._PATIENCE_SECONDS)
            self._spark.streams.removeListener(self._recorder)


def _record(batches: AppendTable, **values: int | str) -> bool:
    """Append a batch's progress row. Return False if the batch was already recorded."""
    column_types = dict(empty_table(batches.spark, _BATCH_PROGRESS_SCHEMA).dtypes)
    progress_df = batches.spark.range(1, numPartitions=1).select(
        *(lit(v).cast(column_types[k]).alias(k) for k, v in values.items())
    )
    return batches.write(progress_df, Commit(f"{values['batch_no']:010d}")) > 0
