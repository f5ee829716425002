"""Dashboard views and reports. Results are deduplicated to the latest write per comment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from commentlens.operators import reports
from commentlens.plans.enrichment import DEFAULT_CUTOFF
from commentlens.session import new_work_path
from commentlens.sources.data_folder import DataFolder
from commentlens.stores.dashboard import Dashboard


def results_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored result and the version count for each comment."""
    writes = DataFolder(spark, data_dir).table("stored_results")
    columns = [
        name for name in writes.columns if name not in ("comment_id", "author_id")
    ]
    return reports.current_results_with_versions(writes, *columns)


def sentiment_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments by posting date and sentiment, with each label's share of the daily total."""
    results = _load_current_results(DataFolder(spark, data_dir), "ts", "sentiment")
    return reports.with_share(reports.daily_sentiment_counts(results), ["day"])


def top_categories(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` video categories by positive and by negative comment count."""
    data = DataFolder(spark, data_dir)
    opinions = _load_current_results(data, "video_id", "sentiment").filter(
        reports.is_opinion()
    )
    counts = reports.count_per_category(opinions, data.table("videos"), ["sentiment"])
    return reports.rank_top_categories(counts, ["sentiment"], k)


def volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct landed comments per day, with the change from the previous day that had comments."""
    comments = reports.with_utc_day(DataFolder(spark, data_dir).table("video_comments"))
    daily_counts = comments.groupBy("day").agg(count_distinct("comment_id").alias("n"))
    return reports.with_daily_change(daily_counts)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Build the dashboard summary from writes before ``cutoff``, then incrementally apply the rest."""
    data = DataFolder(spark, data_dir)
    writes = data.table("stored_results")
    videos = data.table("videos")
    dashboard = Dashboard(spark, new_work_path(spark, "dashboard"))
    dashboard.refresh(writes.filter(col("stored_at") < cutoff), videos)
    dashboard.refresh(writes.filter(col("stored_at") >= cutoff), videos)
    dashboard.publish_views()
    return dashboard.summary().drop("likes")


def sentiment_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sentiment by country and language, with country subtotals and a grand total."""
    results = _load_current_results(
        DataFolder(spark, data_dir), "country", "language", "sentiment"
    )
    return reports.country_breakdown(results)


def video_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment metrics for every video, both unweighted and weighted by likes."""
    data = DataFolder(spark, data_dir)
    results = _load_current_results(
        data, "video_id", "author_id", "ts", "sentiment", "like_count"
    )
    return reports.video_scorecards(results, data.table("videos"))


def rolling_net_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net sentiment per category over a rolling seven-day window."""
    data = DataFolder(spark, data_dir)
    results = _load_current_results(data, "video_id", "ts", "sentiment")
    return reports.moving_net_sentiment(results, data.table("videos"))


def negative_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a video's negative comment count spikes above its prior seven-day average."""
    return reports.detect_negative_spikes(
        _load_current_results(
            DataFolder(spark, data_dir), "video_id", "ts", "sentiment"
        )
    )


def top_comments(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return each video's top ``k`` positive and top ``k`` negative comments by like count."""
    results = _load_current_results(
        DataFolder(spark, data_dir), "video_id", "sentiment", "like_count", "comment"
    )
    return reports.rank_most_liked(results, k)


def top_terms_by_sentiment(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the terms that best distinguish positive from negative comments in each category."""
    data = DataFolder(spark, data_dir)
    results = _load_current_results(data, "video_id", "sentiment", "translated_comment")
    stop_words = data.vocabulary.english_stop_words()
    return reports.distinguishing_terms(results, data.table("videos"), stop_words, k)


def sentiment_by_video_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate comment volume and sentiment by category and days since the video was published."""
    data = DataFolder(spark, data_dir)
    results = _load_current_results(data, "video_id", "ts", "sentiment")
    return reports.sentiment_by_age(results, data.table("videos"))


def _load_current_results(data: DataFolder, *columns: str) -> DataFrame:
    return reports.current_results(data.table("stored_results"), *columns)
