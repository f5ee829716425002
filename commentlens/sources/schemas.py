"""Explicit schemas, so that no job has to scan data for schema inference."""

_TOP_LEVEL_COMMENT_TYPE = (
    "struct<snippet: struct<"
    "textDisplay: string, likeCount: bigint, publishedAt: timestamp, updatedAt: timestamp>>"
)

# A raw response page from the comment API.
THREAD_PAGE = (
    "page_id bigint, fetch_id bigint, video_id bigint, fetched_at timestamp, page_token string, "
    "next_page_token string, items array<struct<id: string, snippet: struct<"
    f"totalReplyCount: bigint, topLevelComment: {_TOP_LEVEL_COMMENT_TYPE}>>>"
)

# Metadata sent with a message's key and value. Producers populate only the fields they have.
HEADERS = (
    "message_id bigint, partition_no bigint, offset_no bigint, ts timestamp, comment_id bigint, "
    "video_id bigint, page_id bigint, position int, source_file string, record_no bigint, producer string"
)
MESSAGE = f"{HEADERS}, key binary, value binary"

# A message rejected by a job, with its original bytes.
REJECTED_MESSAGE = f"{MESSAGE}, stage string, reason string"

# A raw landed comment.
VIDEO_COMMENT = (
    "comment_id bigint, video_id bigint, author_id bigint, ts timestamp, comment string, "
    "like_count bigint"
)

# One write to the results table. The row with the highest write_id is the comment's current version.
RESULT_WRITE = (
    "write_id bigint, comment_id bigint, video_id bigint, author_id bigint, ts timestamp, "
    "stored_at timestamp, comment string, translated_comment string, language string, "
    "country string, sentiment string, like_count bigint"
)

# CSV schemas for hand-labelled comments and for exported datasets.
LABELLED_RECORD = "comment string, sentiment string"
DATASET_RECORD = (
    "comment_id bigint, comment string, translated_comment string, sentiment string"
)

# Schemas of the tables in a data folder, keyed by table name.
TABLES = {
    "video_comments": VIDEO_COMMENT,
    "videos": (
        "video_id bigint, channel_id bigint, category string, title string, published_at timestamp"
    ),
    "thread_pages": THREAD_PAGE,
    "raw_messages": MESSAGE,
    "enriched_messages": MESSAGE,
    "stored_results": RESULT_WRITE,
    "labelled_comments": (
        "example_id bigint, comment string, sentiment string, language string, is_test boolean"
    ),
    "translation_pairs": "pair_id bigint, language string, comment string, english string, is_test boolean",
    "csv_files": "file_id bigint, file_name string, content string",
    "emoji_names": "emoji string, name string",
    "language_words": "language string, word string",
    "glossary": "language string, word string, translation string",
    "lexicon": "word string, polarity_milli int, intensity_pct int, is_negation boolean",
}
