"""Dashboard over an unbounded stream of result writes, keeping state only for comments that can still be updated.

Spark's state store holds each recent comment's contribution to the totals. An update retracts that contribution and
adds the new one, so the cost of a batch is proportional to its size. Event-time timers evict expired state.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from itertools import batched
from operator import attrgetter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_from_unix_date,
    from_json,
    lit,
    pmod,
    struct,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from commentlens.functions.payloads import MICROSECOND_TIMESTAMP_OPTIONS
from commentlens.functions.periods import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    count_whole_periods,
)
from commentlens.functions.polarity import UNKNOWN
from commentlens.operators.common import cached, join_lookup_by_size
from commentlens.sources import schemas
from commentlens.sources.commits import Commit
from commentlens.sources.tables import AppendTable
from commentlens.stores.dashboard import DashboardTables
from commentlens.streaming.copies import deduplicate_locally
from commentlens.streaming.runner import (
    DEFAULT_WATERMARK_DELAY,
    Job,
    Schedule,
    interval,
    start,
)

HORIZON = timedelta(hours=48)

# Rejection reasons. All except MISSING_TIMESTAMP are counted as quarantined on the comment's day.
MISSING_TIMESTAMP = "no_ts"
MISSING_ID = "no_id"
BEYOND_HORIZON = "beyond_horizon"
OUT_OF_ORDER = "out_of_order"

# State expiring in the same hour is hashed into this many groups, each with one timer. Checkpoints depend on this value.
_GROUPS_PER_HOUR = 1024

_CONTRIBUTION_SCHEMA = "day int, category string, sentiment string, likes bigint"
_CHANGE_SCHEMA = f"sign int, {_CONTRIBUTION_SCHEMA}, write_id bigint, comment_id bigint, reason string, write string"


class LiveDashboard(DashboardTables):
    """Maintains the summary and views under ``path``, with comment and ``quarantined`` write counts per group.

    A comment is keyed by its id and ``ts`` and counted once, using its highest ``write_id``. Writes stored more than
    ``horizon`` after that ``ts`` are not applied and go to ``set_aside``, as do writes missing a timestamp or id.
    Duplicate writes are counted once.

    Writes must arrive in ``stored_at`` order, within the watermark delay ``disorder``. A write that arrives after
    its comment's state has expired is also rejected, and only its ids are recorded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        horizon: timedelta = HORIZON,
        disorder: timedelta = DEFAULT_WATERMARK_DELAY,
    ) -> None:
        super().__init__(spark, path, counters=("n", "likes", "quarantined"))
        self.set_aside = AppendTable(
            spark, f"{path}/set_aside", f"{schemas.RESULT_WRITE}, reason string"
        )
        self._horizon = horizon
        self._disorder = disorder

    def start(self, writes: DataFrame, videos: DataFrame, schedule: Schedule) -> Job:
        """Start a job that updates the summary and views after each micro-batch of writes."""

        def process_batch(changes: DataFrame, commit: Commit) -> dict[str, int]:
            with cached(changes):
                # The batch must be fully evaluated to advance the state, even if only timers fired.
                if not changes.count():
                    return {}
                counts = {
                    "changed": self._summary.upsert(
                        _to_counter_deltas(changes), commit
                    ),
                    "set_aside": self.set_aside.write(
                        _get_rejected_writes(changes), commit
                    ),
                }
            self.publish_views(commit)
            return counts

        grouped = self._described(writes, videos).groupBy("forget_at", "group")
        changes = grouped.transformWithState(
            _ChangelogProcessor(), _CHANGE_SCHEMA, "Append", "EventTime"
        )
        return start("live dashboard", changes, process_batch, schedule)

    def _described(self, writes: DataFrame, videos: DataFrame) -> DataFrame:
        """Return each write's contribution, with its state key (``subject``) and expiry time (``forget_at``)."""
        posted_micros = unix_micros("ts")
        stored_micros = unix_micros("stored_at")
        reason = col("reason")
        horizon_end = posted_micros + self._horizon // timedelta(microseconds=1)
        rejection_reason = (
            when(posted_micros.isNull() | stored_micros.isNull(), MISSING_TIMESTAMP)
            .when(col("write_id").isNull() | col("comment_id").isNull(), MISSING_ID)
            .when(stored_micros > horizon_end, BEYOND_HORIZON)
        )
        # Keep a comment in state until its horizon ends, and a rejected write only while duplicates can still arrive.
        state_key = when(
            reason.isNull(), concat_ws(" ", "comment_id", posted_micros)
        ).otherwise(concat_ws("", "write_id"))
        retain_until = when(reason.isNull(), horizon_end).otherwise(
            coalesce(stored_micros, lit(0))
        )
        watermarked = writes.withWatermark(
            "stored_at", interval(self._disorder)
        ).withColumn("reason", rejection_reason)
        # Omit the watermark column; otherwise Spark would silently drop late writes.
        contributions = watermarked.select(
            (
                (count_whole_periods(retain_until, MICROS_PER_HOUR) + 1)
                * (MICROS_PER_HOUR // 1000)
            ).alias("forget_at"),
            pmod(F.hash(state_key), lit(_GROUPS_PER_HOUR)).alias("group"),
            state_key.alias("subject"),
            "write_id",
            "comment_id",
            "video_id",
            count_whole_periods(posted_micros, MICROS_PER_DAY).cast("int").alias("day"),
            coalesce("sentiment", lit(UNKNOWN)).alias("sentiment"),
            coalesce("like_count", lit(0)).alias("likes"),
            "reason",
            when(
                reason.isNotNull(),
                to_json(struct(*writes.columns), MICROSECOND_TIMESTAMP_OPTIONS),
            ).alias("write"),
        )
        latest = deduplicate_locally(
            contributions, ["subject", "write"], version="write_id"
        )
        return join_lookup_by_size(
            latest,
            videos.select("video_id", "category"),
            ["video_id"],
            col("subject"),
            "left",
        )


class _ChangelogProcessor(StatefulProcessor):
    """Converts writes to a changelog: ``sign`` is 1 for a new write and -1 to retract the write it replaces."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._known = handle.getMapState(
            "known", "subject string", f"write_id bigint, {_CONTRIBUTION_SCHEMA}"
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        expires_at = key[0]
        watermark = timerValues.getCurrentWatermarkInMs()
        # The watermark is 0 until the first batch completes.
        is_expired = 0 < watermark >= expires_at
        has_state = self._known.exists()
        for chunk in batched(rows, 10_000):
            sorted_writes = sorted(
                (write for write in chunk if write.write_id is not None),
                key=attrgetter("write_id"),
            )
            latest = {write.subject: write for write in sorted_writes}.values()
            yield from (
                _make_change_row(write, write.reason)
                for write in chunk
                if write.write_id is None
            )
            if is_expired:
                yield from (
                    _make_change_row(write, write.reason or OUT_OF_ORDER)
                    for write in latest
                )
                continue
            for write in latest:
                previous = self._known.getValue((write.subject,)) if has_state else None
                if previous is None or write.write_id > previous[0]:
                    self._known.updateValue(
                        (write.subject,), (write.write_id, *_counted(write))
                    )
                    yield _make_change_row(write, write.reason)
                    if previous:
                        yield _ChangeRow(
                            -1, *previous[1:], previous[0], write.comment_id, None, None
                        )
            if not has_state:
                self._handle.registerTimer(expires_at)
                has_state = True

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        self._known.clear()
        return iter(())

    def close(self) -> None:
        """No-op: the processor holds no resources outside the state store."""


_ChangeRow = Row(*(field.split()[0] for field in _CHANGE_SCHEMA.split(", ")))
_counted = attrgetter("day", "category", "sentiment", "likes")


def _make_change_row(write: Row, reason: str | None) -> Row:
    return _ChangeRow(
        1, *_counted(write), write.write_id, write.comment_id, reason, write.write
    )


def _to_counter_deltas(changes: DataFrame) -> DataFrame:
    is_accepted = col("reason").isNull()
    count_delta = when(is_accepted, col("sign")).otherwise(0)
    deltas = {
        "n": count_delta,
        "likes": count_delta * col("likes"),
        "quarantined": (~is_accepted).cast("int"),
    }
    timestamped = changes.filter(~col("reason").eqNullSafe(MISSING_TIMESTAMP))
    return timestamped.withColumns({"day": date_from_unix_date("day"), **deltas})


def _get_rejected_writes(changes: DataFrame) -> DataFrame:
    write_json = coalesce("write", to_json(struct("write_id", "comment_id")))
    parsed_write = from_json(
        write_json, schemas.RESULT_WRITE, MICROSECOND_TIMESTAMP_OPTIONS
    ).alias("write")
    return (
        changes.filter(col("reason").isNotNull())
        .select(parsed_write, "reason")
        .select("write.*", "reason")
    )
