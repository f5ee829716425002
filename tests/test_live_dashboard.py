"""Tests for the live dashboard with updates, duplicates, late data and crashes. All writes are synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, spark_partition_id

from commentlens.operators.common import NUM_SALT_BUCKETS, join_lookup_by_size
from commentlens.sources.commits import Commit
from commentlens.sources.files import stream_files
from commentlens.sources.schemas import RESULT_WRITE
from commentlens.sources.tables import AppendTable
from commentlens.streaming.copies import deduplicate_locally
from commentlens.streaming.live_dashboard import LiveDashboard
from commentlens.streaming.runner import Schedule
from tests.building import delete_last_checkpoint_commit, settings
from tests.comparing import to_sorted_rows

POSTED_AT = datetime(2025, 3, 1, 23, 59, 59, 999_999, UTC)
POSTED_DATE = POSTED_AT.date()
WRITE_SCHEMA = "write_id long, comment_id long, sentiment string, stored_at timestamp, ts timestamp"


def write(
    write_id: int | None,
    comment_id: int,
    sentiment: str | None,
    delay_hours: float,
    ts=POSTED_AT,
) -> tuple:
    return write_id, comment_id, sentiment, POSTED_AT + timedelta(hours=delay_hours), ts


def test_updated_comments_count_once_and_state_expires_at_horizon(spark, tmp_path):
    write_log = AppendTable(spark, f"{tmp_path}/log", RESULT_WRITE)

    def run_dashboard(category: str, *writes: tuple) -> tuple[LiveDashboard, int]:
        write_log.write(
            spark.createDataFrame(writes, WRITE_SCHEMA).selectExpr(
                "*", "1L video_id", "write_id like_count"
            ),
            Commit(),
        )
        dashboard = LiveDashboard(spark, f"{tmp_path}/board")
        videos_df = spark.sql(f"SELECT 1L video_id, '{category}' category")
        job = dashboard.start(
            stream_files(spark, write_log.path, write_log.schema),
            videos_df,
            Schedule.once(f"{tmp_path}/progress"),
        )
        job.wait()
        return dashboard, job.query.lastProgress.stateOperators[0].numRowsTotal

    initial_writes = [
        write(1, 1, "positive", 0),
        write(2, 1, "neutral", 1),
        write(9, 2, None, 2),
        write(3, 3, "neutral", 3),
    ]
    duplicated_writes = [
        write(4, 4, "positive", 48, ts=None),
        write(5, 3, "negative", 48.01),
    ]
    dashboard, num_state_rows = run_dashboard(
        "Music", *initial_writes, *duplicated_writes
    )
    assert num_state_rows == 5
    assert to_sorted_rows(dashboard.view("volume_trend"), "day", "n") == [
        (POSTED_DATE, 3)
    ]

    # Comment 1 is updated exactly at its horizon, after its video has changed category. Write 7 is older than write 9.
    for _ in range(2):
        delete_last_checkpoint_commit(tmp_path / "progress")
    later_write = write(20, 1, "positive", 240, ts=POSTED_AT + timedelta(hours=240))
    _, num_state_rows = run_dashboard(
        "News",
        *duplicated_writes,
        write(6, 1, "negative", 48),
        write(7, 2, "positive", 48),
        later_write,
    )
    assert num_state_rows == 1

    dashboard, _ = run_dashboard(
        "News", write(30, 3, "positive", 5), write(None, 8, "positive", 6)
    )
    assert to_sorted_rows(dashboard.summary()) == [
        (POSTED_DATE, "Music", "negative", 0, 0, 1),
        (POSTED_DATE, "Music", "neutral", 1, 3, 0),
        (POSTED_DATE, "Music", "unknown", 1, 9, 0),
        (POSTED_DATE, "News", "negative", 1, 6, 0),
        (POSTED_DATE, "News", "positive", 0, 0, 2),
        (date(2025, 3, 11), "News", "positive", 1, 20, 0),
    ]
    assert to_sorted_rows(dashboard.set_aside.read(), "write_id", "reason", "ts") == [
        (4, "no_ts", None),
        (5, "beyond_horizon", POSTED_AT),
        (30, "out_of_order", None),
        (None, "no_id", POSTED_AT),
    ]
    top_categories = to_sorted_rows(
        dashboard.view("top_categories"), "sentiment", "category"
    )
    assert top_categories == [("negative", "News"), ("positive", "News")]


def test_deduplicates_updates_within_partitions_before_shuffle(spark):
    updates_df = spark.range(0, 9_000, 1, 2).selectExpr("id % 3 > 0 AS is_hot", "id")
    assert to_sorted_rows(deduplicate_locally(updates_df, ["is_hot"], "id")) == [
        (False, 4497),
        (False, 8997),
        (True, 4499),
        (True, 8999),
    ]


@pytest.mark.parametrize("max_bytes", [1_000, 0], ids=["broadcast", "salted"])
def test_join_spreads_hot_key_across_tasks(spark, max_bytes):
    skewed_df = spark.range(0, 4_000, 1, 8).selectExpr(
        "id", "if(id > 0, 1, NULL) AS video_id"
    )
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": NUM_SALT_BUCKETS,
        },
    ):
        videos_df = spark.sql("SELECT 1 video_id, 'News' category")
        joined_df = join_lookup_by_size(
            skewed_df, videos_df, ["video_id"], col("id"), "left", max_bytes
        )
        actual = joined_df.select(
            "category", spark_partition_id().alias("task")
        ).toPandas()
    assert (
        len(actual) == 4_000
        and actual["category"].count() == 3_999
        and actual["task"].value_counts().max() < 1_000
    )
