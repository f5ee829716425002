"""DuckDB reference SQL for the message queries."""

from commentlens.plans.text_sql import trim_whitespace

ENRICHED_COLUMNS = "original_comment, cleaned_comment, translated_comment, language, country, sentiment"

ENVELOPES_AS_TEXT_SQL = """
SELECT message_id, try(decode(key)) AS key_text, try(decode(value)) AS value_text
FROM enriched_messages
"""

DECODED_RAW_SQL = """
WITH texts AS (SELECT message_id, value, try(decode(value)) AS text FROM raw_messages),
parsed AS (SELECT *, CASE WHEN json_valid(text) THEN text END AS record FROM texts),
judged AS (
    SELECT *, CASE WHEN value IS NULL THEN 'no_value'
                   WHEN text IS NULL THEN 'bad_encoding'
                   WHEN record IS NULL THEN 'bad_json'
                   WHEN json_type(record) <> 'OBJECT' THEN 'not_object'
                   WHEN json_type(record, '$.comment') <> 'VARCHAR' THEN 'comment_not_text'
                   ELSE 'ok' END AS status
    FROM parsed
)
SELECT message_id, status,
       CASE WHEN status = 'ok' THEN coalesce(record ->> '$.comment', '') END AS comment,
       CASE WHEN status <> 'ok' THEN NULL
            WHEN json_exists(record, '$.sentiment') THEN record ->> '$.sentiment'
            ELSE 'unknown' END AS sentiment
FROM judged
"""

DECODED_ENRICHED_SQL = f"""
WITH texts AS (SELECT message_id, try(decode(value)) AS text FROM enriched_messages),
parsed AS (SELECT message_id, CASE WHEN json_valid(text) THEN text END AS record FROM texts)
SELECT message_id, {", ".join(f"record ->> '$.{name}' AS {name}" for name in ENRICHED_COLUMNS.split(", "))}
FROM parsed
"""

STORED_COMMENTS_SQL = f"""
SELECT * FROM (SELECT message_id, {trim_whitespace("comment")} AS comment, sentiment FROM ({DECODED_RAW_SQL}))
WHERE comment <> ''
"""

OFFSET_GAPS_SQL = """
WITH messages AS (
    SELECT 'raw' AS topic, message_id, partition_no, offset_no, ts FROM raw_messages
    UNION ALL
    SELECT 'enriched', message_id, partition_no, offset_no, ts FROM enriched_messages
)
SELECT topic, partition_no, lag(offset_no) OVER in_order + 1 AS first_missing,
       offset_no - 1 AS last_missing, last_missing - first_missing + 1 AS missing,
       lag(ts) OVER in_order AS ts_before, ts AS ts_after
FROM messages
WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY offset_no, message_id)
QUALIFY missing > 0
"""

TOPIC_AS_TEXT_SQL = """
SELECT message_id, partition_no, offset_no, ts, try(decode(key)) AS key_text,
       try(decode(value)) AS value_text, octet_length(value)::INTEGER AS value_bytes
FROM raw_messages
"""

PUBLISHED_WRITES_SQL = """
SELECT write_id AS message_id, comment_id, video_id, ts, comment, sentiment FROM stored_results
"""

INSERTED_COMMENTS_SQL = """
SELECT comment_id, video_id, author_id, ts, comment, like_count FROM video_comments
"""
