"""DuckDB reference SQL for the ingestion queries."""

from commentlens.plans.scoring_sql import with_outcome
from commentlens.plans.text_sql import with_emoji

_THREADS = """
SELECT page_id, (place - 1)::INTEGER AS position, fetch_id, video_id, fetched_at,
       item.id AS thread_id, item.snippet.totalReplyCount AS reply_count,
       item.snippet.topLevelComment.snippet.textDisplay AS comment,
       item.snippet.topLevelComment.snippet.likeCount AS like_count,
       item.snippet.topLevelComment.snippet.publishedAt AS published_at,
       item.snippet.topLevelComment.snippet.updatedAt AS updated_at
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM thread_pages)
"""

_INGESTED = f"""
SELECT page_id, position, video_id, published_at AS ts, stripped_comment AS comment
FROM ({with_emoji(_THREADS)}) WHERE stripped_comment IS NOT NULL
"""

FLAT_THREADS_SQL = f"SELECT * EXCLUDE (fetch_id) FROM ({_THREADS})"

# Omits the serialized payload because its JSON escaping is implementation-dependent.
INGESTED_COMMENTS_SQL = f"SELECT * EXCLUDE (ts) FROM ({_INGESTED})"

PAGE_RESULTS_SQL = f"""
SELECT page_id, position, video_id, ts, comment, translated_comment, language, country,
       outcome AS sentiment
FROM ({with_outcome(_INGESTED)}) WHERE reason IS NULL
"""

PAGE_DASHBOARD_SQL = f"""
WITH threads AS (
    SELECT video_id, (ts AT TIME ZONE 'UTC')::DATE AS day, sentiment, coalesce(like_count, 0) AS likes
    FROM ({PAGE_RESULTS_SQL})
    JOIN (SELECT page_id, position, thread_id, fetched_at, like_count FROM ({_THREADS})) USING (page_id, position)
    WHERE thread_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY video_id, thread_id ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1
), dated AS (
    SELECT * FROM threads WHERE day IS NOT NULL
)
SELECT 'sentiment_over_time' AS view_name, day::VARCHAR AS bucket, sentiment, count(*) AS n,
       sum(likes)::BIGINT AS likes, NULL::INTEGER AS rank, NULL::BIGINT AS change
FROM dated GROUP BY day, sentiment
UNION ALL
SELECT 'volume_trend', day::VARCHAR, '*', count(*), sum(likes)::BIGINT, NULL,
       count(*) - lag(count(*)) OVER (ORDER BY day)
FROM dated GROUP BY day
UNION ALL
SELECT 'top_categories', category, sentiment, count(*), sum(likes)::BIGINT,
       (row_number() OVER (PARTITION BY sentiment ORDER BY count(*) DESC, category))::INTEGER AS rank, NULL
FROM dated JOIN videos USING (video_id)
WHERE sentiment IN ('positive', 'negative') AND category IS NOT NULL
GROUP BY category, sentiment QUALIFY rank <= 5
"""

CURRENT_THREADS_SQL = f"""
WITH latest AS (
    SELECT video_id, fetch_id AS latest_fetch FROM thread_pages
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT video_id, thread_id,
       last(comment ORDER BY fetched_at, page_id, position) AS comment,
       last(like_count ORDER BY fetched_at, page_id, position) AS like_count,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT threads.comment) AS text_versions,
       bool_or(fetch_id = latest_fetch) AS in_latest_fetch
FROM ({_THREADS}) threads JOIN latest USING (video_id)
WHERE thread_id IS NOT NULL AND threads.comment IS NOT NULL
GROUP BY video_id, thread_id
"""

PAGE_CHAINS_SQL = """
WITH RECURSIVE links AS (
    SELECT fetch_id, video_id, page_token, next_page_token, coalesce(len(items), 0) AS threads
    FROM thread_pages
    QUALIFY row_number() OVER (PARTITION BY fetch_id, video_id, page_token ORDER BY page_id) = 1
), reached AS (
    SELECT * FROM links WHERE page_token IS NULL
    UNION
    SELECT links.* FROM reached JOIN links USING (fetch_id, video_id)
    WHERE links.page_token = reached.next_page_token
), walks AS (
    SELECT fetch_id, video_id, count(*) AS pages, sum(reached.threads) AS threads,
           bool_or(reached.next_page_token IS NULL) AS ended,
           max(reached.next_page_token) FILTER (NOT EXISTS (
               SELECT 1 FROM links
               WHERE (links.fetch_id, links.video_id) = (reached.fetch_id, reached.video_id)
                 AND links.page_token = reached.next_page_token)) AS absent
    FROM reached GROUP BY fetch_id, video_id
)
SELECT fetch_id, video_id,
       CASE WHEN pages IS NULL THEN 'no_start' WHEN ended THEN 'complete'
            WHEN absent IS NOT NULL THEN 'broken' ELSE 'loop' END AS status,
       coalesce(pages, 0) AS pages_reached, landed - pages_reached AS pages_unreached,
       coalesce(threads, 0)::BIGINT AS threads_reached, absent AS resume_token
FROM (SELECT fetch_id, video_id, count(*) AS landed FROM links GROUP BY ALL)
LEFT JOIN walks USING (fetch_id, video_id)
"""

PUBLISHED_COMMENTS_SQL = """
SELECT comment_id, video_id, ts, comment FROM video_comments WHERE comment IS NOT NULL
"""

DELIVERIES_SQL = """
SELECT video_id, count(*) FILTER (comment IS NULL) AS skipped,
       count(*) FILTER (strlen(comment) <= 4000) AS delivered,
       count(*) FILTER (strlen(comment) > 4000) AS failed,
       coalesce(sum(strlen(comment)) FILTER (strlen(comment) <= 4000), 0)::BIGINT AS delivered_bytes
FROM video_comments GROUP BY video_id
"""
