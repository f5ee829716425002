"""Plans that run each streaming monitor over its full input and return the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentlens.plans.workspace import Workspace
from commentlens.sources.data_folder import DataFolder
from commentlens.streaming import monitors


def stream_sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages in the preprocessed topic by hour and sentiment."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "sentiment-windows")
    windows = monitors.SentimentWindows(spark, workspace.path("counts"))
    windows.start(
        data.stream("enriched_messages"), workspace.schedule, data.vocabulary.lexicon
    ).wait()
    return windows.read()


def stream_volume_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw topic traffic over six-hour windows that slide by one hour."""
    return _run_monitor(monitors.TrafficWindows, spark, data_dir, "raw_messages")


def stream_negative_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each hour in which most results for a video are negative."""
    return _run_monitor(monitors.NegativeAlerts, spark, data_dir, "stored_results")


def stream_comment_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect comment bursts per video: sessions of three or more comments with no long gap."""
    return _run_monitor(monitors.CommentBursts, spark, data_dir, "video_comments")


def stream_late_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late writes by day and sentiment. Late writes arrive after the daily cutoff."""
    return _run_monitor(monitors.DailyClose, spark, data_dir, "stored_results")


def stream_video_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment totals per video, accounting for edited and rescored comments."""
    return _run_monitor(monitors.VideoTotals, spark, data_dir, "stored_results")


def stream_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top three categories by positive and by negative message count."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "leaderboard")
    leaderboard = monitors.CategoryLeaderboard(spark, workspace.path("tables"))
    leaderboard.start(
        data.stream("enriched_messages"),
        data.vocabulary.lexicon,
        data.table("videos"),
        workspace.schedule,
    ).wait()
    return leaderboard.read()


def _run_monitor(
    kind: type, spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    workspace = Workspace(spark, kind.__name__)
    monitor = kind(spark, workspace.path("tables"))
    monitor.start(DataFolder(spark, data_dir).stream(table), workspace.schedule).wait()
    return monitor.read()
