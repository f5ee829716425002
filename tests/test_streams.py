"""Tests that streaming results are independent of batch boundaries, restarts and replays."""

from __future__ import annotations

import json
import random
import time
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from commentlens.examples import punctuation_scorer
from commentlens.operators import messages as M
from commentlens.operators.reports import current_results
from commentlens.operators.vocabulary import Vocabulary
from commentlens.plans import ingest_sql, messages_sql, monitors_sql, stages_sql
from commentlens.sources.commits import Commit
from commentlens.sources.data_folder import DataFolder
from commentlens.sources.files import stream_files
from commentlens.sources.schemas import TABLES
from commentlens.sources.topics import FolderTopic
from commentlens.stores import tables
from commentlens.streaming import ingest, monitors, runner, stages
from commentlens.streaming.chains import PageDashboardPipeline
from commentlens.streaming.copies import deduplicate_stream
from commentlens.streaming.runner import Job, Schedule
from tests.comparing import assert_matches_sql, to_sorted_rows, run_sql

NUM_BATCHES = 3


@pytest.fixture
def run_roughly(spark, awkward_dir, tmp_path) -> Callable[..., Counter]:
    """Feed a table to a job in shuffled batches, restarting after each and simulating a crash before the last.

    The crash falls between a batch's writes and its checkpoint commit, so Spark replays the batch.
    """

    def run(
        table_name: str, start_job: Callable[[DataFrame, Schedule], Job]
    ) -> Counter:
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        landing_dir = tmp_path / table_name
        checkpoint_dir = tmp_path / "progress"
        landing_dir.mkdir()
        shuffled_indices = random.Random(11).sample(
            range(table.num_rows), table.num_rows
        )
        counts = Counter()
        for batch_id in range(NUM_BATCHES):
            pq.write_table(
                table.take(shuffled_indices[batch_id::NUM_BATCHES]),
                landing_dir / f"{batch_id}.parquet",
            )
            if batch_id == NUM_BATCHES - 1:
                for commit_file in checkpoint_dir.glob(f"commits/*{batch_id - 1}*"):
                    commit_file.unlink()
            counts.update(
                start_job(
                    stream_files(spark, str(landing_dir), TABLES[table_name]),
                    Schedule.once(str(checkpoint_dir)),
                ).wait()
            )
        return counts

    return run


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, f"{tmp_path}/topic")


@pytest.fixture
def quarantine(spark, tmp_path):
    return tables.quarantine_table(spark, f"{tmp_path}/quarantine")


def test_enrichment_publishes_or_quarantines_every_message(
    spark, awkward_dir, vocabulary, run_roughly, topic, quarantine
):
    counts = run_roughly(
        "raw_messages",
        lambda df, s: stages.start_enrichment(df, vocabulary, topic, quarantine, s),
    )

    published_df = M.decode_enriched(topic.read()).select(
        "message_id", *M.ENRICHED_FIELDS
    )
    assert_matches_sql(published_df, stages_sql.ENRICHED_MESSAGES_SQL, awkward_dir)
    for message in topic.read().collect():
        assert (
            message.key is None
            and tuple(json.loads(message.value)) == M.ENRICHED_FIELDS
        )
    raw_df = DataFolder(spark, awkward_dir).table("raw_messages")
    unpublished_df = raw_df.join(published_df, "message_id", "left_anti")
    assert to_sorted_rows(quarantine.read(), "message_id", "value") == to_sorted_rows(
        unpublished_df, "message_id", "value"
    )
    assert counts == {
        "published": published_df.count(),
        "rejected": unpublished_df.count(),
    }


def test_scoring_output_is_unchanged_by_taps(
    spark, awkward_dir, vocabulary, run_roughly, topic, tmp_path
):
    tap = tables.comments_table(spark, f"{tmp_path}/tap")
    taps = {"scored": tap}
    run_roughly(
        "enriched_messages",
        lambda df, s: stages.start_scoring(df, vocabulary.lexicon, topic, s, taps),
    )

    published_df = M.decode_enriched(topic.read()).select(
        "message_id", *M.ENRICHED_FIELDS
    )
    expected_sql = (
        f"SELECT * EXCLUDE (member_count) FROM ({stages_sql.SCORED_MESSAGES_SQL})"
    )
    assert_matches_sql(published_df, expected_sql, awkward_dir)
    assert to_sorted_rows(tap.read(), "message_id", "sentiment") == to_sorted_rows(
        published_df, "message_id", "sentiment"
    )
    assert b'{"sentiment":"unknown"}' in {
        bytes(message.value) for message in topic.read().collect()
    }


def test_stored_comments_match_sql(
    spark, awkward_dir, run_roughly, quarantine, tmp_path
):
    table = tables.comments_table(spark, f"{tmp_path}/comments")
    run_roughly(
        "raw_messages", lambda df, s: stages.start_storing(df, table, quarantine, s)
    )
    assert_matches_sql(table.read(), messages_sql.STORED_COMMENTS_SQL, awkward_dir)


def test_comments_keyed_by_text_match_sql(
    spark, awkward_dir, run_roughly, quarantine, tmp_path
):
    table = tables.comments_by_text_table(spark, f"{tmp_path}/comments")
    run_roughly(
        "raw_messages", lambda df, s: stages.start_storing(df, table, quarantine, s)
    )
    stored_df = table.read().select(
        "comment", "sentiment", col("message_id").alias("last_message_id")
    )
    assert_matches_sql(stored_df, stages_sql.COMMENTS_BY_TEXT_SQL, awkward_dir)


def test_results_upsert_matches_sql(
    spark, awkward_dir, vocabulary, run_roughly, quarantine, tmp_path
):
    fields = ("video_id", "comment", "language", "country", "sentiment")
    table = tables.current_results_table(spark, f"{tmp_path}/results")
    table.upsert(
        current_results(
            DataFolder(spark, awkward_dir).table("stored_results"), *fields
        ),
        Commit(),
    )
    lexicon = vocabulary.lexicon
    run_roughly(
        "enriched_messages",
        lambda df, s: stages.start_results_upsert(df, lexicon, table, quarantine, s),
    )
    table.compact()

    expected_sql = f"SELECT * EXCLUDE (action), action <> 'inserted' AS was_loaded FROM ({stages_sql.UPSERTED_RESULTS_SQL})"
    assert_matches_sql(
        table.read().select("comment_id", *fields, "was_loaded"),
        expected_sql,
        awkward_dir,
    )
    assert set(to_sorted_rows(quarantine.read(), "reason")) == {
        ("no_id",),
        ("no_text",),
    }


def test_deduplication_matches_sql_and_is_idempotent(
    spark, awkward_dir, run_roughly, topic, tmp_path
):
    run_roughly("raw_messages", lambda df, s: stages.start_deduplication(df, topic, s))
    deduplicated_df = M.as_text(topic.read()).select("comment_id", "ts", "value_text")
    assert_matches_sql(
        deduplicated_df, stages_sql.DEDUPLICATED_MESSAGES_SQL, awkward_dir
    )

    rerun_topic = FolderTopic(spark, f"{tmp_path}/again")
    counts = stages.start_deduplication(
        topic.stream(), rerun_topic, Schedule.once(f"{tmp_path}/again-progress")
    ).wait()
    assert counts == {"written": deduplicated_df.count()}


def test_end_to_end_pipeline_matches_stages_connected_by_topics(
    spark, awkward_dir, vocabulary, run_roughly, quarantine, tmp_path
):
    results_table = tables.results_log_table(spark, f"{tmp_path}/results")
    counts = run_roughly(
        "thread_pages",
        lambda df, s: stages.start_end_to_end_pipeline(
            df, vocabulary, results_table, quarantine, s
        ),
    )
    columns = run_sql(ingest_sql.PAGE_RESULTS_SQL, awkward_dir).column_names
    assert_matches_sql(
        results_table.read().select(columns), ingest_sql.PAGE_RESULTS_SQL, awkward_dir
    )
    assert (
        counts["stored"] + counts["rejected"]
        == run_sql(ingest_sql.FLAT_THREADS_SQL, awkward_dir).num_rows
    )
    assert (
        counts["threads"]
        > counts["ingested"]
        > counts["cleaned"]
        >= counts["translated"]
    )

    raw_topic, enriched_topic, scored_topic = (
        FolderTopic(spark, f"{tmp_path}/{name}")
        for name in ("raw", "enriched", "scored")
    )
    quarantines = [
        tables.quarantine_table(spark, f"{tmp_path}/aside-{n}") for n in range(2)
    ]
    schedules = [Schedule.once(f"{tmp_path}/progress-{n}") for n in range(3)]
    pages_df = DataFolder(spark, awkward_dir).stream("thread_pages")
    ingest.start_page_ingest(
        pages_df, vocabulary.emoji, raw_topic, quarantines[0], schedules[0]
    ).wait()
    stages.start_enrichment(
        raw_topic.stream(), vocabulary, enriched_topic, quarantines[1], schedules[1]
    ).wait()
    stages.start_scoring(
        enriched_topic.stream(), vocabulary.lexicon, scored_topic, schedules[2]
    ).wait()
    scored_df = M.decode_enriched(scored_topic.read()).withColumnRenamed(
        "original_comment", "comment"
    )
    assert to_sorted_rows(scored_df, *columns) == to_sorted_rows(
        results_table.read(), *columns
    )


@pytest.mark.parametrize(
    ("kind", "source", "statement"),
    [
        (monitors.TrafficWindows, "raw_messages", monitors_sql.SLIDING_TRAFFIC_SQL),
        (monitors.NegativeAlerts, "stored_results", monitors_sql.NEGATIVE_ALERTS_SQL),
        (monitors.CommentBursts, "video_comments", monitors_sql.COMMENT_BURSTS_SQL),
        (monitors.VideoTotals, "stored_results", monitors_sql.VIDEO_TOTALS_SQL),
    ],
    ids=["traffic", "alerts", "bursts", "videos"],
)
def test_monitor_matches_sql(
    spark, awkward_dir, run_roughly, tmp_path, kind, source, statement
):
    monitor = kind(spark, f"{tmp_path}/tables")
    run_roughly(source, monitor.start)
    assert not monitor.read().isEmpty()
    assert_matches_sql(monitor.read(), statement, awkward_dir)


def test_daily_close_accounts_for_every_write(
    spark, awkward_dir, run_roughly, tmp_path
):
    daily_close = monitors.DailyClose(spark, f"{tmp_path}/tables")
    run_roughly("stored_results", daily_close.start)
    assert_matches_sql(daily_close.read(), monitors_sql.LATE_WRITES_SQL, awkward_dir)
    on_time_count, late_count = (
        daily_close.read().agg(F.sum("on_time"), F.sum("late")).first()
    )
    writes_df = DataFolder(spark, awkward_dir).table("stored_results").distinct()
    assert late_count == daily_close.late_writes.read().count() > 0
    assert (
        on_time_count + late_count + daily_close.undated.read().count()
        == writes_df.count()
    )


def test_sentiment_windows_match_sql(
    spark, awkward_dir, vocabulary, run_roughly, tmp_path
):
    windows = monitors.SentimentWindows(spark, f"{tmp_path}/tables")
    run_roughly(
        "enriched_messages",
        lambda df, s: windows.start(M.score_enriched(df, vocabulary.lexicon), s),
    )
    assert_matches_sql(windows.read(), monitors_sql.HOURLY_SENTIMENT_SQL, awkward_dir)


def test_sentiment_windows_with_lexicon_too_large_to_embed(
    spark, awkward_dir, run_roughly, tmp_path
):
    lexicon = Vocabulary(DataFolder(spark, awkward_dir).table, max_embedded=3).lexicon
    windows = monitors.SentimentWindows(spark, f"{tmp_path}/tables")
    run_roughly("enriched_messages", lambda df, s: windows.start(df, s, lexicon))
    assert_matches_sql(windows.read(), monitors_sql.HOURLY_SENTIMENT_SQL, awkward_dir)


def test_custom_scorer_failures_are_isolated_per_message(
    spark, awkward_dir, run_roughly, topic
):
    counts = run_roughly(
        "enriched_messages",
        lambda df, s: stages.start_custom_scoring(df, punctuation_scorer, topic, s),
    )
    results = [json.loads(message.value) for message in topic.read().collect()]
    for result in results:
        text = result.get("translated_comment", "")
        expected_status = (
            "skipped"
            if len(text.strip()) < 3
            else "failed" if "http" in text else "scored"
        )
        assert (result["status"], result["sentiment"]) == (
            expected_status,
            punctuation_scorer(text) if expected_status == "scored" else "unknown",
        )
    assert (
        len(results)
        == DataFolder(spark, awkward_dir).table("enriched_messages").count()
    )
    assert counts == Counter(result["status"] for result in results) + Counter(
        published=len(results)
    )
    assert min(counts.values()) > 0


def test_dashboard_is_independent_of_page_order(
    spark, awkward_dir, vocabulary, run_roughly, tmp_path
):
    pipeline = PageDashboardPipeline(
        spark,
        f"{tmp_path}/board",
        vocabulary,
        DataFolder(spark, awkward_dir).table("videos"),
    )
    run_roughly("thread_pages", pipeline.start)
    assert_matches_sql(
        pipeline.dashboard.all_views(), ingest_sql.PAGE_DASHBOARD_SQL, awkward_dir
    )
    log_df = pipeline.log.read()
    assert log_df.count() == log_df.select("write_id").dropna().distinct().count() > 0
    assert (
        log_df.count() + pipeline.quarantine.read().count()
        == run_sql(ingest_sql.FLAT_THREADS_SQL, awkward_dir).num_rows
    )
    assert ("no_id",) in to_sorted_rows(pipeline.quarantine.read(), "reason")


def test_leaderboard_matches_sql(spark, awkward_dir, vocabulary, run_roughly, tmp_path):
    leaderboard = monitors.CategoryLeaderboard(spark, f"{tmp_path}/tables")
    videos_df = DataFolder(spark, awkward_dir).table("videos")
    run_roughly(
        "enriched_messages",
        lambda df, s: leaderboard.start(df, vocabulary.lexicon, videos_df, s),
    )
    assert_matches_sql(leaderboard.read(), monitors_sql.WEEKLY_LEADERS_SQL, awkward_dir)


def test_alert_is_retracted_when_later_writes_lower_negative_ratio(spark, tmp_path):
    alerts = monitors.NegativeAlerts(spark, f"{tmp_path}/alerts")
    alert_snapshots = []
    for start_id, sentiment in ((0, "negative"), (3, "positive"), (6, "negative")):
        spark.range(start_id, start_id + 3).selectExpr(
            "id write_id",
            "1L video_id",
            "timestamp_seconds(id) ts",
            f"'{sentiment}' sentiment",
        ).write.parquet(f"{tmp_path}/writes/{start_id}")
        writes_df = stream_files(spark, f"{tmp_path}/writes", TABLES["stored_results"])
        alerts.start(writes_df, Schedule.once(f"{tmp_path}/progress")).wait()
        alert_snapshots.append(to_sorted_rows(alerts.read(), "n", "negative"))
    assert alert_snapshots == [[(3, 3)], [], [(9, 6)]]


@pytest.mark.parametrize(
    ("kind", "source"),
    [
        (monitors.NegativeAlerts, "stored_results"),
        (monitors.CommentBursts, "video_comments"),
    ],
)
def test_watermark_bounds_state_and_leaves_closed_windows_unchanged(
    spark, tmp_path, kind, source
):
    for batch_id, day in enumerate([1, 10, 10, 1, 9]):
        spark.range(3 * batch_id, 3 * batch_id + 3).selectExpr(
            "id write_id",
            "id comment_id",
            "1L video_id",
            f"timestamp({day * 86400}) ts",
            "'negative' sentiment",
        ).coalesce(1).write.parquet(f"{tmp_path}/rows/{batch_id}")
    stream_df = stream_files(
        spark, f"{tmp_path}/rows", TABLES[source], maxFilesPerTrigger="1"
    )
    monitor = kind(spark, f"{tmp_path}/tables")
    job = monitor.start(
        stream_df, Schedule(f"{tmp_path}/progress", None, horizon="2 days")
    )
    assert job.wait()["too_late"] == 3
    assert to_sorted_rows(monitor.read(), "n") == [(3,), (3,), (6,)]
    assert job.query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_late_row_count_survives_eviction_from_recent_progress(spark, tmp_path):
    for batch_id, day in enumerate([10, 10, 1, 2, 11, 12, 13]):
        spark.range(batch_id, batch_id + 1).selectExpr(
            "id", f"timestamp({day * 86400}) ts"
        ).write.parquet(f"{tmp_path}/in/{batch_id}")
    schedule = Schedule(f"{tmp_path}/progress", None, horizon="2 days")
    stream_df = stream_files(
        spark, f"{tmp_path}/in", "id long, ts timestamp", maxFilesPerTrigger="1"
    )
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        deduplicated_df = deduplicate_stream(stream_df, ["id"], schedule)
        job = runner.start(
            "count",
            deduplicated_df,
            lambda batch_df, _: {"rows": batch_df.count()},
            schedule,
        )
        assert job.wait() == job.totals() == {"rows": 5, "too_late": 2}
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")


def test_sentiment_windows_count_late_rows_without_streaming_state(spark, tmp_path):
    for batch_id, day in enumerate([1, 10, 10, 1]):
        batch_df = spark.range(3).selectExpr(
            f"timestamp({day * 86400}) ts", "'negative' sentiment"
        )
        batch_df.coalesce(1).write.parquet(f"{tmp_path}/rows/{batch_id}")
    stream_df = stream_files(
        spark, f"{tmp_path}/rows", TABLES["stored_results"], maxFilesPerTrigger="1"
    )
    windows = monitors.SentimentWindows(spark, f"{tmp_path}/tables")
    job = windows.start(
        stream_df, Schedule(f"{tmp_path}/progress", None, horizon="2 days")
    )
    job.wait()
    assert (
        to_sorted_rows(windows.read(), "n") == [(6,), (6,)]
        and not job.query.lastProgress.stateOperators
    )


def test_job_with_trigger_interval_runs_until_stopped(
    spark, vocabulary, topic, tmp_path
):
    source = FolderTopic(spark, f"{tmp_path}/source")
    message_df = spark.sql(
        """SELECT binary('{"translated_comment": "good"}') AS value"""
    )
    source.write(message_df, Commit())
    schedule = Schedule(f"{tmp_path}/progress", "100 milliseconds")
    job = stages.start_scoring(source.stream(), vocabulary.lexicon, topic, schedule)
    deadline = time.monotonic() + 60
    for expected_count in (1, 2):
        while job.counts["published"] < expected_count and time.monotonic() < deadline:
            time.sleep(0.1)
        if expected_count == 1:
            source.write(message_df, Commit())
    assert job.query.isActive
    assert job.stop() == {"published": 2}


def test_write_error_fails_job_and_restart_recovers(
    spark, awkward_dir, quarantine, tmp_path
):
    class FailingSink:
        def write(self, df, commit):
            raise OSError("no space left")

    table = tables.comments_table(spark, f"{tmp_path}/comments")
    data_folder = DataFolder(spark, awkward_dir)
    schedule = Schedule.once(f"{tmp_path}/progress")
    with pytest.raises(StreamingQueryException, match="no space left"):
        stages.start_storing(
            data_folder.stream("raw_messages"), table, FailingSink(), schedule
        ).wait()
    stages.start_storing(
        data_folder.stream("raw_messages"), table, quarantine, schedule
    ).wait()

    assert_matches_sql(table.read(), messages_sql.STORED_COMMENTS_SQL, awkward_dir)
    assert (
        table.read().count() + quarantine.read().count()
        == data_folder.table("raw_messages").count()
    )
    assert len(list(Path(table.path).glob("[!_.]*"))) == 1
