"""Tests for tables backed by Spark's commit log and for their per-batch metrics."""

from __future__ import annotations

import shutil

import pytest
from pyspark.errors import StreamingQueryException

from commentlens.sources.commits import Commit
from commentlens.sources.topics import FolderTopic
from commentlens.streaming.logged import LoggedTable
from commentlens.streaming.runner import Schedule
from commentlens.streaming.stages import start_copy
from tests.building import delete_last_checkpoint_commit
from tests.comparing import to_sorted_rows


@pytest.fixture
def source(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, f"{tmp_path}/source")


def send(source: FolderTopic, start_id: int, end_id: int) -> None:
    source.write(
        source.spark.range(start_id, end_id, 1, 4).toDF("message_id"), Commit()
    )


def test_failed_batch_is_invisible_to_readers_and_downstream_jobs(
    spark, tmp_path, source
):
    topic = LoggedTable(spark, f"{tmp_path}/topic")
    schedule = Schedule.once(f"{tmp_path}/writing")
    downstream_source = FolderTopic(spark, topic.path)
    downstream_sink = FolderTopic(spark, f"{tmp_path}/copies")

    def run_downstream_job() -> dict[str, int]:
        return start_copy(
            downstream_source.stream(),
            downstream_sink,
            Schedule.once(f"{tmp_path}/following"),
        ).wait()

    send(source, 0, 100)
    failing_stream = source.stream().selectExpr(
        "if(message_id < 99, message_id, raise_error('lost')) AS message_id"
    )
    with pytest.raises(StreamingQueryException, match="lost"):
        topic.append(failing_stream, schedule).wait()
    # Simulate a killed job, which cannot clean up and leaves orphan files from its completed tasks.
    shutil.copy(next(tmp_path.glob("source/*/*.parquet")), tmp_path / "topic")
    assert topic.read().isEmpty() and run_downstream_job() == {}

    assert (
        topic.append(source.stream(), schedule).wait()
        == run_downstream_job()
        == {"written": 100}
    )
    assert (
        to_sorted_rows(topic.read(), "message_id")
        == to_sorted_rows(downstream_sink.read(), "message_id")
        == [(n,) for n in range(100)]
    )
    with pytest.raises(ValueError, match="another checkpoint"):
        topic.append(source.stream(), Schedule.once(f"{tmp_path}/afresh"))
    with pytest.raises(ValueError, match="has a commit log"):
        send(downstream_source, 0, 1)
    with pytest.raises(ValueError, match="would hide"):
        LoggedTable(spark, downstream_sink.path).append(source.stream(), schedule)


def test_batch_metrics_match_row_counts_after_replays_and_lost_progress_reports(
    spark, tmp_path, source
):
    def run_append(start_id: int, end_id: int) -> LoggedTable:
        send(source, start_id, end_id)
        topic = LoggedTable(spark, f"{tmp_path}/topic")
        topic.append(source.stream(), Schedule.once(f"{tmp_path}/progress")).wait()
        return topic

    run_append(0, 10)
    delete_last_checkpoint_commit(tmp_path / "progress")
    run_append(10, 30)
    shutil.rmtree(tmp_path / "topic/_progress/batches/0000000001")
    topic = run_append(30, 70)
    assert to_sorted_rows(topic.batches.read(), "batch_no", "delivered", "read") == [
        (0, 10, 10),
        (1, 20, None),
        (2, 40, 40),
    ]
    assert topic.read().count() == 70 and not spark.streams._jsqm.listListeners()
