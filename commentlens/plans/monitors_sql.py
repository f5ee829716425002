"""DuckDB SQL equivalents of the streaming monitors' final output."""

from commentlens.plans.reports_sql import (
    IS_OPINION,
    NEGATIVE_COUNT,
    NEUTRAL,
    POSITIVE_COUNT,
    RESULTS,
)
from commentlens.plans.stages_sql import SCORED_MESSAGES_SQL
from commentlens.plans.text_sql import DISTINCT_COMMENTS, utc_day

_HOUR_START = "timezone('UTC', date_trunc('hour', make_timestamp(epoch_us(ts))))"
_LABELLED_MESSAGES = (
    f"SELECT * FROM ({SCORED_MESSAGES_SQL}) JOIN enriched_messages USING (message_id)"
)
_DISTINCT_WRITES = "SELECT DISTINCT * FROM stored_results"

HOURLY_SENTIMENT_SQL = f"""
SELECT {_HOUR_START} AS window_start, sentiment, count(*) AS n FROM ({_LABELLED_MESSAGES}) GROUP BY ALL
"""

SLIDING_TRAFFIC_SQL = f"""
SELECT window_start, window_start + to_hours(6) AS window_end, count(*) AS n,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS total_bytes
FROM (SELECT {_HOUR_START} - to_hours(back) AS window_start, value
      FROM (SELECT *, unnest(range(6)) AS back FROM raw_messages))
GROUP BY window_start
"""

NEGATIVE_ALERTS_SQL = f"""
SELECT video_id, {_HOUR_START} AS window_start, count(*) AS n, {NEGATIVE_COUNT} AS negative,
       negative / n AS negative_share
FROM ({_DISTINCT_WRITES}) WHERE video_id IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2 HAVING negative >= 3 AND 2 * negative > n
"""

COMMENT_BURSTS_SQL = f"""
WITH pauses AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY video_id ORDER BY ts) AS pause
    FROM ({DISTINCT_COMMENTS}) WHERE ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY video_id ORDER BY ts) AS burst
    FROM pauses
)
SELECT video_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n,
       coalesce(sum(like_count), 0)::BIGINT AS likes
FROM numbered GROUP BY video_id, burst HAVING n >= 3
"""

LATE_WRITES_SQL = f"""
SELECT {utc_day("ts")} AS day, coalesce(sentiment, 'unknown') AS sentiment,
       count(*) FILTER ({utc_day("stored_at")} < {utc_day("ts")} + 2) AS on_time,
       count(*) - on_time AS late
FROM ({_DISTINCT_WRITES}) WHERE ts IS NOT NULL GROUP BY 1, 2
"""

VIDEO_TOTALS_SQL = f"""
SELECT video_id, {POSITIVE_COUNT} AS positive, {NEGATIVE_COUNT} AS negative, {NEUTRAL} AS neutral,
       count(*) - positive - negative - neutral AS other, coalesce(sum(like_count), 0)::BIGINT AS likes
FROM ({RESULTS}) WHERE video_id IS NOT NULL GROUP BY video_id
"""

WEEKLY_LEADERS_SQL = f"""
SELECT week_start, sentiment,
       row_number() OVER (PARTITION BY week_start, sentiment ORDER BY n DESC, category)::INTEGER
           AS rank,
       category, n
FROM (SELECT date_trunc('week', {utc_day("ts")})::DATE AS week_start, sentiment, category,
             count(*) AS n
      FROM ({_LABELLED_MESSAGES}) JOIN videos USING (video_id)
      WHERE {IS_OPINION} AND category IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 3
"""
