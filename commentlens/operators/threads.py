"""Extraction of comment threads from raw pages fetched from the comment API."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, shiftleft, when, xxhash64

from commentlens.functions.emoji import EmojiCatalog
from commentlens.operators.common import compute_once
from commentlens.operators.messages import mark_rejected

# Low bits of a message ID that store the thread's position in its page. The API returns at most 100 threads per page.
POSITION_BITS = 20


def flatten_threads(pages_df: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per thread, with the page identifiers and a zero-based ``position``.

    A null struct at any nesting level yields nulls for its fields; the row is kept.
    """
    comment_snippet = col("item.snippet.topLevelComment.snippet")
    return pages_df.select("*", posexplode("items").alias("position", "item")).select(
        "page_id",
        "position",
        "fetch_id",
        "video_id",
        "fetched_at",
        col("item.id").alias("thread_id"),
        col("item.snippet.totalReplyCount").alias("reply_count"),
        comment_snippet["textDisplay"].alias("comment"),
        comment_snippet["likeCount"].alias("like_count"),
        comment_snippet["publishedAt"].alias("published_at"),
        comment_snippet["updatedAt"].alias("updated_at"),
    )


def build_comment_messages(
    threads_df: DataFrame, emoji_catalog: EmojiCatalog
) -> DataFrame:
    """Convert flattened threads to rows with message headers and an emoji-stripped ``comment``.

    Threads with null text are flagged as rejected. ``message_id`` increases with the page ID and ``comment_id``
    is a hash of the video and thread IDs, so a later fetch of a thread supersedes an earlier one downstream.
    """
    thread_id = col("thread_id")
    messages_df = threads_df.select(
        (shiftleft("page_id", POSITION_BITS) + col("position")).alias("message_id"),
        when(thread_id.isNotNull(), xxhash64("video_id", thread_id)).alias(
            "comment_id"
        ),
        col("published_at").alias("ts"),
        "video_id",
        "page_id",
        "position",
        "fetched_at",
        "like_count",
        "comment",
    )
    stripped_df = compute_once(
        messages_df, "comment", emoji_catalog.strip(col("comment"))
    )
    return mark_rejected(
        stripped_df, "ingest", when(col("comment").isNull(), "no_text")
    )
