"""Streaming aggregations over the topics and results, each stored in tables under its own ``path``.

Comments can arrive days late and must still be counted in their window, so tables are upserted rather than
append-only. Windowed counts increase monotonically, so ``n`` serves as the version of a window's row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    octet_length,
    unix_micros,
    when,
    window,
)

from commentlens.functions.periods import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    to_utc_week_start,
    count_whole_periods,
)
from commentlens.functions.polarity import LABELS, NEGATIVE, UNKNOWN, count_label
from commentlens.operators import reports
from commentlens.operators.common import cached, repartition_if_few_splits
from commentlens.operators.dictionary import LookupTable
from commentlens.operators.messages import score_enriched
from commentlens.sources import schemas
from commentlens.sources.commits import Commit
from commentlens.sources.tables import AppendTable, KeyedTable
from commentlens.stores.tables import counter_table, versioned_table, snapshot_table
from commentlens.stores.totals import IncrementalTotals
from commentlens.streaming.copies import deduplicate_stream
from commentlens.streaming.runner import Job, Schedule, start


def _start_upsert_stream(
    name: str, counts: DataFrame, table: KeyedTable, schedule: Schedule
) -> Job:
    """Start a job that upserts the groups changed by each micro-batch."""

    def process_batch(batch: DataFrame, commit: Commit) -> dict[str, int]:
        return {"updated": table.upsert(batch, commit)}

    return start(name, counts, process_batch, schedule, "update")


class SentimentWindows:
    """Message counts per time window and sentiment.

    Each micro-batch adds its counts to the table exactly once. The stream is therefore stateless, accepts
    arbitrarily late messages, and can score with a lexicon of any size.
    """

    def __init__(self, spark: SparkSession, path: str, length: str = "1 hour") -> None:
        schema = "window_start timestamp, sentiment string, n bigint"
        self._table = counter_table(spark, path, schema, ["window_start", "sentiment"])
        self._length = length

    def start(
        self, df: DataFrame, schedule: Schedule, lexicon: LookupTable | None = None
    ) -> Job:
        """Consume a stream with ``ts`` and ``sentiment``, or score the preprocessed topic with ``lexicon``."""

        def process_batch(batch: DataFrame, commit: Commit) -> dict[str, int]:
            labelled = (
                score_enriched(repartition_if_few_splits(batch), lexicon)
                if lexicon
                else batch
            )
            increments = labelled.select(
                window("ts", self._length), "sentiment", lit(1).alias("n")
            )
            return {
                "updated": self._table.upsert(
                    increments.withColumn("window_start", col("window.start")), commit
                )
            }

        return start(
            "sentiment windows",
            df.select("ts", "value" if lexicon else "sentiment"),
            process_batch,
            schedule,
        )

    def read(self) -> DataFrame:
        """Return ``n`` per ``window_start`` and ``sentiment``."""
        return self._table.read()


class TrafficWindows:
    """Message counts and payload bytes for a topic, over sliding windows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: str = "6 hours",
        slide: str = "1 hour",
    ) -> None:
        schema = (
            "window_start timestamp, window_end timestamp, n bigint, total_bytes bigint"
        )
        self._table = versioned_table(spark, path, schema, ["window_start"], "n")
        self._length = length
        self._slide = slide

    def start(self, messages: DataFrame, schedule: Schedule) -> Job:
        """Consume a topic, measuring payload sizes without parsing the payloads."""
        sizes = messages.select(
            "ts", coalesce(octet_length("value"), lit(0)).alias("bytes")
        )
        counts = (
            schedule.within_horizon(sizes)
            .groupBy(window("ts", self._length, self._slide))
            .agg(count("*").alias("n"), F.sum("bytes").alias("total_bytes"))
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
        )
        return _start_upsert_stream("traffic windows", counts, self._table, schedule)

    def read(self) -> DataFrame:
        """Return ``n`` and ``total_bytes`` per window."""
        return self._table.read()


class NegativeAlerts:
    """Alerts for hours in which a video has at least ``min_negative`` negative results and they are the majority."""

    def __init__(self, spark: SparkSession, path: str, min_negative: int = 3) -> None:
        schema = "video_id bigint, window_start timestamp, n bigint, negative bigint"
        self._table = versioned_table(
            spark, path, schema, ["video_id", "window_start"], "n"
        )
        self._at_least = min_negative

    def start(self, writes: DataFrame, schedule: Schedule) -> Job:
        """Consume the results write log. Replayed writes are counted once."""
        valid_writes = reports.select_validated_writes(
            writes, "video_id", "ts", "sentiment"
        ).dropna(subset=["video_id", "ts"])
        # Keep upserting a window once it reaches the negative count threshold, so its alert can be cleared later.
        candidates = (
            deduplicate_stream(valid_writes, ["write_id"], schedule)
            .groupBy("video_id", window("ts", "1 hour"))
            .agg(count("*").alias("n"), count_label(NEGATIVE))
            .filter(col(NEGATIVE) >= self._at_least)
            .withColumn("window_start", col("window.start"))
        )
        return _start_upsert_stream(
            "negative alerts", candidates, self._table, schedule
        )

    def read(self) -> DataFrame:
        """Return the active alerts, at most one per video and hour."""
        active_alerts = self._table.read().filter(2 * col(NEGATIVE) > col("n"))
        return active_alerts.withColumn("negative_share", col(NEGATIVE) / col("n"))


class CommentBursts:
    """Sessionizes each video's comments into bursts with no gap longer than ``gap_minutes``.

    A session window would shuffle all of a viral video's comments to one task. Instead, the stream aggregates
    per video and fixed time slot. A slot is as long as the gap, so it never spans two bursts. Adjacent
    slots are merged at read time, and a video has at most a few dozen per day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap_minutes: int = 30,
        min_comments: int = 3,
    ) -> None:
        schema = (
            "video_id bigint, slot timestamp, first_ts timestamp, last_ts timestamp, n bigint, "
            "likes bigint"
        )
        self._slots = versioned_table(spark, path, schema, ["video_id", "slot"], "n")
        self._pause_minutes = gap_minutes
        self._at_least = min_comments

    def start(self, comments: DataFrame, schedule: Schedule) -> Job:
        """Consume the landed comments. Duplicate comments are counted once."""
        timestamped = comments.select(
            "comment_id", "video_id", "ts", "like_count"
        ).dropna(subset=["ts"])
        slots = (
            deduplicate_stream(timestamped, ["comment_id"], schedule)
            .groupBy("video_id", window("ts", f"{self._pause_minutes} minutes"))
            .agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                count("*").alias("n"),
                F.sum(coalesce("like_count", lit(0))).alias("likes"),
            )
            .withColumn("slot", col("window.start"))
        )
        return _start_upsert_stream("comment bursts", slots, self._slots, schedule)

    def read(self) -> DataFrame:
        """Return one row per burst with at least ``min_comments`` comments, including bursts that are still open."""
        slot_window = Window.partitionBy("video_id").orderBy("slot")
        gap_micros = unix_micros("first_ts") - unix_micros(
            lag("last_ts").over(slot_window)
        )
        return (
            self._slots.read()
            .withColumn(
                "follows_pause", gap_micros > self._pause_minutes * MICROS_PER_MINUTE
            )
            .withColumn("burst", count_if("follows_pause").over(slot_window))
            .groupBy("video_id", "burst")
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.sum("n").alias("n"),
                F.sum("likes").alias("likes"),
            )
            .filter(col("n") >= self._at_least)
            .drop("burst")
        )


class DailyClose:
    """On-time and late write counts per day and sentiment. A day closes ``grace_hours`` after it ends.

    Lateness is based on each write's ``stored_at``, so it does not depend on when the job runs.
    Late writes are also stored in full in ``late_writes``, and writes without a ``ts`` in ``undated``.
    """

    def __init__(self, spark: SparkSession, path: str, grace_hours: int = 24) -> None:
        schema = "day date, sentiment string, on_time bigint, late bigint"
        self._counts = counter_table(
            spark, f"{path}/counts", schema, ["day", "sentiment"]
        )
        self.late_writes = AppendTable(spark, f"{path}/late", schemas.RESULT_WRITE)
        self.undated = AppendTable(spark, f"{path}/undated", schemas.RESULT_WRITE)
        self._grace = grace_hours * MICROS_PER_HOUR

    def start(self, writes: DataFrame, schedule: Schedule) -> Job:
        """Consume the results write log. Replayed writes are counted once.

        Any watermark is applied to ``stored_at``, so it does not drop late comments.
        """
        closes_at = (
            count_whole_periods(unix_micros("ts"), MICROS_PER_DAY) + 1
        ) * MICROS_PER_DAY + self._grace
        is_late = unix_micros("stored_at") >= closes_at
        is_undated = col("ts").isNull()
        # On-time writes are only counted, so null out their text to reduce shuffle size.
        pruned = reports.select_validated_writes(writes, *writes.columns).withColumns(
            {
                name: when(is_late | is_undated, col(name))
                for name in ("comment", "translated_comment")
            }
        )

        def process_batch(batch: DataFrame, commit: Commit) -> dict[str, int]:
            with cached(batch):
                increments = reports.with_utc_day(batch).withColumns(
                    {
                        "sentiment": coalesce("sentiment", lit(UNKNOWN)),
                        "on_time": (~is_late).cast("long"),
                        "late": is_late.cast("long"),
                    }
                )
                return {
                    "updated": self._counts.upsert(increments, commit),
                    "late": self.late_writes.write(batch.filter(is_late), commit),
                    "undated": self.undated.write(batch.filter(is_undated), commit),
                }

        return start(
            "daily close",
            deduplicate_stream(pruned, ["write_id"], schedule, "stored_at"),
            process_batch,
            schedule,
        )

    def read(self) -> DataFrame:
        """Return the ``on_time`` and ``late`` counts per ``day`` and ``sentiment``."""
        return self._counts.read()


class VideoTotals:
    """Per-video comment counts by label and total likes, based on each comment's latest write."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._kinds = [*LABELS, "other"]
        schema = ", ".join(
            f"{name} bigint" for name in ("video_id", *self._kinds, "likes")
        )
        self._counters = counter_table(spark, f"{path}/totals", schema, ["video_id"])
        ledger_fields = "video_id bigint, sentiment string, like_count bigint"
        self._totals = IncrementalTotals(
            spark, f"{path}/ledger", ledger_fields, self._counters, self._tally
        )

    def start(self, writes: DataFrame, schedule: Schedule) -> Job:
        """Consume the results write log."""

        def process_batch(batch: DataFrame, commit: Commit) -> dict[str, int]:
            return {"changed": self._totals.apply(batch, commit)}

        valid_writes = reports.select_validated_writes(
            writes, "comment_id", "video_id", "sentiment", "like_count"
        )
        return start("video totals", valid_writes, process_batch, schedule)

    def read(self) -> DataFrame:
        """Return one row per video that has comments."""
        return self._counters.read().filter(greatest(*self._kinds) > 0)

    def _tally(self, changes: DataFrame) -> DataFrame:
        sign = col("sign")
        sentiment = col("sentiment")
        label = when(sentiment.isin(*LABELS), sentiment).otherwise("other")
        return changes.filter(col("video_id").isNotNull()).select(
            "video_id",
            *(
                when(label == name, sign).otherwise(0).alias(name)
                for name in self._kinds
            ),
            (sign * coalesce("like_count", lit(0))).alias("likes"),
        )


class CategoryLeaderboard:
    """Weekly top ``k`` categories, ranked separately by positive and by negative message count.

    Counts are kept in a table rather than in streaming state. This lets each batch be pre-aggregated
    per video before the join with the videos, which a streaming query could not do.
    """

    def __init__(self, spark: SparkSession, path: str, k: int = 3) -> None:
        self._group = ["week_start", "sentiment"]
        self._counts = counter_table(
            spark,
            f"{path}/counts",
            "week_start date, sentiment string, category string, n bigint",
            [*self._group, "category"],
        )
        self._leaders = snapshot_table(
            spark,
            f"{path}/leaders",
            "week_start date, sentiment string, rank int, category string, n bigint",
        )
        self._k = k

    def start(
        self,
        enriched: DataFrame,
        lexicon: LookupTable,
        videos: DataFrame,
        schedule: Schedule,
    ) -> Job:
        """Consume and score the preprocessed topic."""

        def process_batch(batch: DataFrame, commit: Commit) -> dict[str, int]:
            scored = score_enriched(
                repartition_if_few_splits(batch.filter(col("video_id").isNotNull())),
                lexicon,
            )
            opinions = scored.filter(reports.is_opinion()).withColumn(
                "week_start", to_utc_week_start(col("ts"))
            )
            increments = reports.count_per_category(opinions, videos, self._group)
            updated_count = self._counts.upsert(increments, commit)
            top_categories = reports.rank_top_categories(
                self._counts.read(as_writer=True), self._group, self._k
            )
            return {
                "updated": updated_count,
                "ranked": self._leaders.replace(top_categories, commit),
            }

        messages = enriched.select("ts", "video_id", "value")
        return start("category leaderboard", messages, process_batch, schedule)

    def read(self) -> DataFrame:
        """Return the leaderboard as of the latest batch."""
        return self._leaders.read()
