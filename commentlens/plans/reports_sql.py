"""DuckDB SQL equivalents of the report queries."""

from commentlens.plans.text_sql import DISTINCT_COMMENTS, tokens, utc_day

RESULTS = f"""
SELECT *, {utc_day("ts")} AS day FROM stored_results
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY write_id DESC) = 1
"""

CATEGORIZED_RESULTS = f"""
SELECT results.*, coalesce(category, 'Unknown') AS category
FROM ({RESULTS}) results LEFT JOIN videos USING (video_id)
"""

POSITIVE_COUNT = "count(*) FILTER (sentiment = 'positive')"
NEGATIVE_COUNT = "count(*) FILTER (sentiment = 'negative')"
NEUTRAL = "count(*) FILTER (sentiment = 'neutral')"
IS_OPINION = "sentiment IN ('positive', 'negative')"
ENGLISH_STOP_WORDS = "SELECT word FROM language_words WHERE language = 'en'"

CURRENT_RESULTS_SQL = f"""
SELECT comment_id, write_id, video_id, ts, stored_at, comment, translated_comment, language, country,
       sentiment, like_count, versions
FROM ({RESULTS})
JOIN (SELECT comment_id, count(DISTINCT write_id) AS versions FROM stored_results GROUP BY ALL)
USING (comment_id)
"""

DAILY_SENTIMENT_SQL = f"""
SELECT *, n / sum(n) OVER (PARTITION BY day) AS share
FROM (SELECT day, coalesce(sentiment, 'unknown') AS sentiment, count(*) AS n
      FROM ({RESULTS}) WHERE ts IS NOT NULL GROUP BY ALL)
"""

LEADING_CATEGORIES_SQL = f"""
SELECT sentiment,
       row_number() OVER (PARTITION BY sentiment ORDER BY count(*) DESC, category)::INTEGER AS rank,
       category, count(*) AS n
FROM ({RESULTS}) JOIN videos USING (video_id)
WHERE {IS_OPINION} AND category IS NOT NULL
GROUP BY sentiment, category QUALIFY rank <= 5
"""

DAILY_VOLUME_SQL = f"""
SELECT day, n, lag(day) OVER by_day AS previous_day, n - lag(n) OVER by_day AS change,
       change / lag(n) OVER by_day AS change_ratio
FROM (SELECT {utc_day("ts")} AS day, count(*) AS n
      FROM ({DISTINCT_COMMENTS}) WHERE ts IS NOT NULL GROUP BY ALL)
WINDOW by_day AS (ORDER BY day)
"""

DASHBOARD_SUMMARY_SQL = f"""
SELECT day, category, coalesce(sentiment, 'unknown') AS sentiment, count(*) AS n
FROM ({CATEGORIZED_RESULTS}) WHERE ts IS NOT NULL GROUP BY ALL
"""

COUNTRY_BREAKDOWN_SQL = f"""
WITH results AS (
    SELECT coalesce(country, 'Unknown') AS country, coalesce(language, 'unknown') AS language,
           sentiment
    FROM ({RESULTS})
), levels AS (
    SELECT 'language' AS level, country, language, sentiment FROM results
    UNION ALL SELECT 'country', country, '*', sentiment FROM results
    UNION ALL SELECT 'total', '*', '*', sentiment FROM results
)
SELECT level, country, language, count(*) AS n, {POSITIVE_COUNT} AS positive, {NEGATIVE_COUNT} AS negative,
       {NEUTRAL} AS neutral, (positive - negative) / n AS net_sentiment
FROM levels GROUP BY level, country, language
"""

VIDEO_SCORECARDS_SQL = f"""
SELECT video_id, channel_id, category, count(comment_id) AS n, {POSITIVE_COUNT} AS positive,
       {NEGATIVE_COUNT} AS negative, count(DISTINCT author_id) AS commenters,
       (positive - negative) / nullif(n, 0) AS net_sentiment,
       sum(CASE sentiment WHEN 'positive' THEN weight WHEN 'negative' THEN -weight ELSE 0 END)
           / sum(weight) AS weighted_net,
       max(ts) AS last_ts
FROM videos
LEFT JOIN (SELECT *, 1 + greatest(like_count, 0)::HUGEINT AS weight FROM ({RESULTS})) USING (video_id)
GROUP BY video_id, channel_id, category
"""

MOVING_NET_SENTIMENT_SQL = f"""
WITH daily AS (
    SELECT category, day, count(*) AS n, {POSITIVE_COUNT} - {NEGATIVE_COUNT} AS net
    FROM ({CATEGORIZED_RESULTS}) WHERE ts IS NOT NULL GROUP BY category, day
)
SELECT category, today.day, today.n, sum(week.n)::BIGINT AS n_7d, sum(week.net) / n_7d AS net_7d
FROM daily today JOIN daily week USING (category)
WHERE week.day BETWEEN today.day - 6 AND today.day
GROUP BY category, today.day, today.n
"""

NEGATIVE_SPIKES_SQL = f"""
WITH daily AS (
    SELECT video_id, day, count(*) AS negative FROM ({RESULTS})
    WHERE sentiment = 'negative' AND video_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
)
SELECT * FROM (
    SELECT *, (SELECT coalesce(sum(negative), 0)::BIGINT FROM daily earlier
               WHERE earlier.video_id = today.video_id
                 AND earlier.day BETWEEN today.day - 7 AND today.day - 1) AS prior_negative
    FROM daily today)
WHERE negative >= 3 AND 7 * negative > 3 * prior_negative
"""

MOST_LIKED_SQL = f"""
SELECT video_id, sentiment,
       row_number() OVER (PARTITION BY video_id, sentiment
                          ORDER BY coalesce(like_count, 0) DESC, comment_id)::INTEGER AS rank,
       comment_id, coalesce(like_count, 0) AS like_count, comment
FROM ({RESULTS}) WHERE {IS_OPINION} AND video_id IS NOT NULL QUALIFY rank <= 3
"""

DISTINGUISHING_TERMS_SQL = f"""
WITH counts AS (
    SELECT category, sentiment, term, count(*) AS n
    FROM (SELECT category, sentiment, unnest(list_distinct({tokens("translated_comment")})) AS term
          FROM ({CATEGORIZED_RESULTS}) WHERE {IS_OPINION})
    WHERE term NOT IN ({ENGLISH_STOP_WORDS}) GROUP BY ALL
), margins AS (
    SELECT *, (2 * n - sum(n) OVER (PARTITION BY category, term))::BIGINT AS margin FROM counts
)
SELECT category, sentiment,
       row_number() OVER (PARTITION BY category, sentiment ORDER BY margin DESC, term)::INTEGER
           AS rank,
       term, n, margin
FROM margins WHERE margin > 0 QUALIFY rank <= 10
"""

SENTIMENT_BY_AGE_SQL = f"""
SELECT *, sum(n) OVER (PARTITION BY category ORDER BY age_days) / sum(n) OVER (PARTITION BY category)
           AS cumulative_share
FROM (SELECT coalesce(category, 'Unknown') AS category,
             ((epoch_us(ts) - epoch_us(published_at)) // 86400000000)::INTEGER AS age_days,
             count(*) AS n, {POSITIVE_COUNT} AS positive, {NEGATIVE_COUNT} AS negative
      FROM ({RESULTS}) JOIN videos USING (video_id) WHERE ts >= published_at GROUP BY 1, 2)
"""
