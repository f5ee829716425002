"""Ingestion jobs that publish comments to a topic from landed pages, CSV files or a table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    first,
    lit,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    unix_seconds,
    when,
    xxhash64,
)

from commentlens.functions.emoji import EmojiCatalog
from commentlens.functions.payloads import decode_record, encode_record
from commentlens.operators.common import (
    cached,
    join_lookup_by_size,
    repartition_if_few_splits,
)
from commentlens.operators.messages import (
    filter_accepted,
    encode,
    mark_rejected,
    rejected,
)
from commentlens.operators.threads import flatten_threads, build_comment_messages
from commentlens.session import materialize
from commentlens.sources.commits import Commit, Sink
from commentlens.sources.csv_files import CsvFiles
from commentlens.streaming.runner import Job, Schedule, start

log = logging.getLogger(__name__)

MAX_COMMENT_BYTES = 4_000


def pages_to_messages(pages: DataFrame, emoji: EmojiCatalog) -> DataFrame:
    """Build one raw message per thread, marking threads without text as rejected."""
    return encode(build_comment_messages(flatten_threads(pages), emoji), "comment")


def start_page_ingest(
    pages: DataFrame,
    emoji: EmojiCatalog,
    topic: Sink,
    quarantine: Sink,
    schedule: Schedule,
) -> Job:
    """Publish each thread's top-level comment, with emoji removed, as pages arrive."""

    def process_batch(batch: DataFrame, commit: Commit) -> dict[str, int]:
        with cached(
            pages_to_messages(repartition_if_few_splits(batch), emoji)
        ) as messages:
            return _publish_messages(messages, topic, quarantine, commit)

    return start("page ingest", pages, process_batch, schedule)


def start_csv_ingest(
    files: CsvFiles, topic: Sink, quarantine: Sink, schedule: Schedule
) -> Job:
    """Publish CSV records as files arrive, quarantining those that are malformed or have no comment.

    Each message contains the record's non-empty fields. Its timestamp is the file's arrival time, and
    ``source_file`` and ``record_no`` identify the source record.
    """

    def process_batch(batch: DataFrame, commit: Commit) -> dict[str, int]:
        value = coalesce(
            "malformed_record", encode_record(*files.fields, keep_nulls=False)
        )
        reason = when(col("is_malformed"), "malformed").when(
            col("comment").isNull(), "blank"
        )
        records = mark_rejected(files.records(batch), "csv", reason).withColumns(
            {"value": value, "ts": col("arrived_at")}
        )
        header_columns = {"comment_id", "source_file", "record_no", "ts"}.intersection(
            records.columns
        )
        with cached(
            records.select(*sorted(header_columns), "value", "stage", "reason")
        ) as messages:
            return _publish_messages(
                _with_message_ids(messages), topic, quarantine, commit
            )

    return start("CSV ingest", files.stream(), process_batch, schedule)


def _with_message_ids(records: DataFrame) -> DataFrame:
    """Add a ``message_id`` derived from each record's source file and record number.

    The high bits hold the file's arrival time in seconds, so later files win upserts. In the low bits, files
    from the same second get consecutive ranges, starting at an offset hashed from the first file's name.
    """
    arrival_second = unix_seconds("ts").alias("second")
    file_counts = records.groupBy("source_file", arrival_second).agg(
        F.max("record_no").alias("records")
    )
    file_window = Window.partitionBy("second").orderBy("source_file")
    hash_offset = shiftrightunsigned(
        xxhash64(first("source_file").over(file_window)), 34
    )
    base_id = (
        shiftleft("second", 31)
        + hash_offset
        + F.sum("records").over(file_window)
        - col("records")
    )
    file_base_ids = materialize(
        file_counts.select("source_file", base_id.alias("message_id")), "first-ids"
    )
    joined = join_lookup_by_size(
        records, file_base_ids, ["source_file"], col("record_no")
    )
    return joined.withColumn("message_id", col("message_id") + col("record_no"))


def publish_comments(
    comments: DataFrame,
    topic: Sink,
    quarantine: Sink,
    commit: Commit | None = None,
    max_bytes: int | None = MAX_COMMENT_BYTES,
) -> dict[str, int]:
    """Publish a table of comments as one batch and return the ``sent``, ``skipped`` and ``failed`` counts.

    Null comments are skipped, and comments larger than ``max_bytes`` in UTF-8 fail. Both are quarantined.
    """
    reason = when(col("comment").isNull(), "no_text")
    if max_bytes is not None:
        reason = reason.when(octet_length("comment") > max_bytes, "too_large")
    with_ids = comments.withColumn("message_id", col("comment_id"))
    messages = encode(mark_rejected(with_ids, "publish", reason), "comment")
    commit = commit or Commit()
    # Not cached: the table may be very large, and re-encoding is cheaper than caching it.
    sent_count = topic.write(filter_accepted(messages), commit)
    skip_observation = Observation()
    rejected_messages = rejected(messages).observe(
        skip_observation, count_if(col("reason") == "no_text").alias("n")
    )
    rejected_count = quarantine.write(rejected_messages, commit)
    skipped_count = skip_observation.get["n"] if rejected_count else 0
    counts = {
        "sent": sent_count,
        "skipped": skipped_count,
        "failed": rejected_count - skipped_count,
    }
    log.info("published comments: %s", counts)
    return counts


def build_delivery_report(delivered: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Summarize the outcome of ``publish_comments`` per video, from the topic and the quarantine table."""
    comment = decode_record(col("value"), ["comment"])["comment"]
    reason = col("reason")
    return (
        delivered.select("video_id", octet_length(comment).alias("bytes"))
        .unionByName(quarantined.select("video_id", "reason"), allowMissingColumns=True)
        .groupBy("video_id")
        .agg(
            count_if(reason == "no_text").alias("skipped"),
            count_if(reason.isNull()).alias("delivered"),
            count_if(reason == "too_large").alias("failed"),
            coalesce(F.sum("bytes"), lit(0)).alias("delivered_bytes"),
        )
    )


def _publish_messages(
    messages: DataFrame, topic: Sink, quarantine: Sink, commit: Commit
) -> dict[str, int]:
    return {
        "sent": topic.write(filter_accepted(messages), commit),
        "failed": quarantine.write(rejected(messages), commit),
    }
