"""Start streaming queries, write their micro-batches to sinks, and track row counts."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Mapping
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import timedelta
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from commentlens.session import STATE_STORE_SETTINGS, apply_defaults
from commentlens.sources.commits import Commit

log = logging.getLogger(__name__)

DEFAULT_INTERVAL = "10 seconds"

# How far out of order events may arrive in a stream that is expected to be ordered by event time.
DEFAULT_WATERMARK_DELAY = timedelta(minutes=10)

# Writes one micro-batch under the given commit id and returns counts keyed by metric name.
BatchHandler = Callable[[DataFrame, Commit], Mapping[str, int]]


def interval(duration: timedelta) -> str:
    """Format a duration as a Spark interval string."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


@dataclass(frozen=True)
class Schedule:
    """The checkpoint location, trigger interval and watermark settings of a streaming job.

    If ``interval`` is None, the job processes the available data and stops.

    By default there is no watermark: late rows are always processed and state is never evicted. ``horizon``
    sets a watermark delay, such as ``"14 days"``, that bounds the state of a stateful job. State older
    than the watermark is evicted, and rows that arrive behind it are dropped and counted as ``too_late``.
    """

    checkpoint: str
    interval: str | None = DEFAULT_INTERVAL
    horizon: str | None = None

    @classmethod
    def once(cls, checkpoint: str) -> Schedule:
        """Create a schedule that processes the available data and then stops."""
        return cls(checkpoint, None)

    def within_horizon(self, df: DataFrame, event_time_col: str = "ts") -> DataFrame:
        """Apply a watermark on ``event_time_col`` if ``horizon`` is set."""
        return df.withWatermark(event_time_col, self.horizon) if self.horizon else df

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build a stream writer for this schedule. The state store is RocksDB unless the session configures another."""
        apply_defaults(stream_df.sparkSession, STATE_STORE_SETTINGS)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream_df.writeStream.trigger(**trigger).option(
            "checkpointLocation", self.checkpoint
        )


class Job:
    """A running streaming query and the row counts it has accumulated since it started.

    The ``at_end`` callback runs once, when ``wait`` or ``stop`` finds that the query terminated without an error.
    """

    def __init__(
        self,
        query: StreamingQuery,
        at_end: Callable[[], Mapping[str, int]] | None = None,
    ) -> None:
        self.query = query
        self._at_end = at_end
        self.counts: Counter[str] = Counter()
        self._too_late = 0
        self._counted_batch = -1
        self._lock = Lock()

    def count_late(self) -> int:
        """Return the number of rows or groups dropped by the watermark so far.

        Spark only retains progress for recent batches, so this is called on every batch.
        """
        with self._lock:
            for progress in self.query.recentProgress:
                dropped_count = sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                )
                if dropped_count and progress.batchId > self._counted_batch:
                    self._too_late, self._counted_batch = (
                        self._too_late + dropped_count,
                        progress.batchId,
                    )
            return self._too_late

    def totals(self) -> dict[str, int]:
        """Return the counts, including ``too_late`` if the watermark dropped any rows."""
        late_count = self.count_late()
        return dict(self.counts) | ({"too_late": late_count} if late_count else {})

    def wait(self) -> dict[str, int]:
        """Block until the job terminates and return its counts. Raises if the query failed."""
        try:
            self.query.awaitTermination()
        finally:
            self._finish()
        return self.totals()

    def stop(self) -> dict[str, int]:
        """Stop the job and return its counts. An interrupted batch is replayed on restart."""
        self.query.stop()
        self._finish()
        return self.totals()

    def _finish(self) -> None:
        if self._at_end and not self.query.isActive and self.query.exception() is None:
            callback, self._at_end = self._at_end, None
            self.counts.update(callback())


def start(
    name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    schedule: Schedule,
    output_mode: str = "append",
    at_end: Callable[[], Mapping[str, int]] | None = None,
) -> Job:
    """Start a streaming query that calls ``handler`` on each micro-batch.

    Each micro-batch is a static DataFrame, so a single read of the source can feed multiple sinks.
    """
    job_future: Future[Job] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        job = job_future.result()
        # The query id is stored in the checkpoint, so a batch replayed after a restart gets the same commit id.
        batch_counts = handler(batch_df, Commit(f"{batch_id:010d}", job.query.id))
        job.counts.update(batch_counts)
        if schedule.horizon:
            job.count_late()
        log.info("%s, batch %d: %s", name, batch_id, dict(batch_counts))

    job_future.set_result(
        Job(
            schedule.writer(stream_df)
            .foreachBatch(process_batch)
            .outputMode(output_mode)
            .start(),
            at_end,
        )
    )
    return job_future.result()
