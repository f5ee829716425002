"""Queries that ingest landed pages and comments into topics and tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from commentlens.functions.payloads import decode_record, decode_utf8
from commentlens.operators.page_chains import walk_page_chains
from commentlens.operators.threads import flatten_threads
from commentlens.plans.enrichment import DEFAULT_CUTOFF
from commentlens.plans.workspace import Workspace
from commentlens.session import new_work_path
from commentlens.sources.commits import Commit
from commentlens.sources.data_folder import DataFolder
from commentlens.stores.tables import results_log_table
from commentlens.stores.threads import ThreadStore
from commentlens.streaming import ingest, stages
from commentlens.streaming.chains import PageDashboardPipeline


def thread_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed pages into one row per top-level comment."""
    return flatten_threads(DataFolder(spark, data_dir).table("thread_pages")).drop(
        "fetch_id"
    )


def ingest_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each thread from the landed pages with emoji stripped, and return the raw topic."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "ingest-threads")
    pages_stream = data.stream("thread_pages")
    emoji_catalog = data.vocabulary.emoji
    ingest.start_page_ingest(
        pages_stream,
        emoji_catalog,
        workspace.topic,
        workspace.quarantine,
        workspace.schedule,
    ).wait()
    return workspace.topic.read().select(
        "page_id",
        "position",
        "video_id",
        _decode_comment(),
        decode_utf8(col("value")).alias("value"),
    )


def pages_to_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the landed pages through ingestion, enrichment and scoring, and return the results table."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "pages-to-results")
    results_table = results_log_table(spark, workspace.path("results"))
    stages.start_end_to_end_pipeline(
        data.stream("thread_pages"),
        data.vocabulary,
        results_table,
        workspace.quarantine,
        workspace.schedule,
    ).wait()
    return results_table.read().select(
        "page_id",
        "position",
        "video_id",
        "ts",
        "comment",
        "translated_comment",
        "language",
        "country",
        "sentiment",
    )


def pages_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 4, 15, tzinfo=UTC),
) -> DataFrame:
    """Load the pages fetched before ``cutoff``, then the rest, and return the three dashboard views."""
    data = DataFolder(spark, data_dir)
    pipeline = PageDashboardPipeline(
        spark,
        new_work_path(spark, "page-dashboard"),
        data.vocabulary,
        data.table("videos"),
    )
    pages_df = data.table("thread_pages")
    is_before_cutoff = col("fetched_at") < cutoff
    pipeline.load(pages_df.filter(is_before_cutoff), Commit("early"))
    pipeline.load(pages_df.filter(~is_before_cutoff), Commit("late"))
    return pipeline.dashboard.all_views()


def thread_snapshot_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Merge the pages fetched before ``cutoff``, then the rest, and return each thread's current row."""
    pages_df = DataFolder(spark, data_dir).table("thread_pages")
    store = ThreadStore(spark, new_work_path(spark, "threads"))
    store.merge(pages_df.filter(col("fetched_at") < cutoff))
    store.merge(pages_df.filter(col("fetched_at") >= cutoff))
    return store.read()


def page_chain_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each fetch's pagination is complete, with a resume token if a page is missing."""
    return walk_page_chains(DataFolder(spark, data_dir).table("thread_pages"))


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every landed comment with non-null text as unkeyed JSON, and return the decoded topic."""
    comments_df = DataFolder(spark, data_dir).table("video_comments")
    workspace = Workspace(spark, "topic-publish")
    ingest.publish_comments(
        comments_df, workspace.topic, workspace.quarantine, max_bytes=None
    )
    return workspace.topic.read().select(
        "comment_id", "video_id", "ts", _decode_comment()
    )


def delivery_counts(
    spark: SparkSession, data_dir: str, max_bytes: int = ingest.MAX_COMMENT_BYTES
) -> DataFrame:
    """Count delivered and rejected comments per video when publishing to a topic with a size limit."""
    comments_df = DataFolder(spark, data_dir).table("video_comments")
    workspace = Workspace(spark, "delivery-counts")
    ingest.publish_comments(
        comments_df, workspace.topic, workspace.quarantine, max_bytes=max_bytes
    )
    return ingest.build_delivery_report(
        workspace.topic.read(), workspace.quarantine.read()
    )


def _decode_comment() -> Column:
    return decode_record(col("value"), ["comment"])["comment"].alias("comment")
