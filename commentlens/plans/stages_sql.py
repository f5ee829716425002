"""DuckDB SQL equivalents of the streaming stages' final output."""

from commentlens.plans.enrichment_sql import with_enrichment
from commentlens.plans.messages_sql import (
    DECODED_ENRICHED_SQL,
    DECODED_RAW_SQL,
    ENRICHED_COLUMNS,
    STORED_COMMENTS_SQL,
)
from commentlens.plans.reports_sql import RESULTS
from commentlens.plans.scoring_sql import with_polarity
from commentlens.plans.text_sql import trim_whitespace

ENRICHED_MESSAGES_SQL = f"""
SELECT message_id, comment AS {ENRICHED_COLUMNS} FROM ({with_enrichment(DECODED_RAW_SQL)}) WHERE reason IS NULL
"""

REJECTED_MESSAGES_SQL = f"""
SELECT message_id,
       CASE WHEN status <> 'ok' THEN 'decode' WHEN no_content IS NOT NULL THEN 'clean'
            ELSE 'translate' END AS stage,
       CASE WHEN status <> 'ok' THEN status ELSE outcomes.reason END AS reason,
       octet_length(value)::INTEGER AS payload_bytes
FROM ({with_enrichment(DECODED_RAW_SQL)}) outcomes JOIN raw_messages USING (message_id)
WHERE outcomes.reason IS NOT NULL
"""

SCORED_MESSAGES_SQL = f"""
SELECT *, list_count([{ENRICHED_COLUMNS}])::INTEGER AS member_count
FROM (SELECT * EXCLUDE (hits, total, polarity, scored) REPLACE (scored AS sentiment)
      FROM ({with_polarity(DECODED_ENRICHED_SQL, "translated_comment")}))
"""

TAPPED_MESSAGES_SQL = f"""
SELECT message_id, 'raw' AS stage, try(decode(value)) AS raw_data FROM enriched_messages
UNION ALL BY NAME SELECT message_id, 'parsed' AS stage, {ENRICHED_COLUMNS} FROM ({DECODED_ENRICHED_SQL})
UNION ALL BY NAME SELECT message_id, 'scored' AS stage, {ENRICHED_COLUMNS} FROM ({SCORED_MESSAGES_SQL})
"""

COMMENTS_BY_TEXT_SQL = f"""
SELECT comment, sentiment, message_id AS last_message_id FROM ({STORED_COMMENTS_SQL})
QUALIFY row_number() OVER (PARTITION BY comment ORDER BY message_id DESC) = 1
"""

UPSERTED_RESULTS_SQL = f"""
WITH incoming AS (
    SELECT comment_id, video_id, original_comment AS comment, language, country, sentiment
    FROM ({SCORED_MESSAGES_SQL}) JOIN enriched_messages USING (message_id)
    WHERE comment_id IS NOT NULL AND original_comment IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY message_id DESC) = 1
)
SELECT *, CASE WHEN comment_id IN (SELECT comment_id FROM stored_results) THEN 'updated'
               ELSE 'inserted' END AS action
FROM incoming
UNION ALL
SELECT comment_id, video_id, comment, language, country, sentiment, 'kept'
FROM ({RESULTS}) ANTI JOIN incoming USING (comment_id)
"""

DEDUPLICATED_MESSAGES_SQL = """
SELECT comment_id, ts, try(decode(value)) AS value_text FROM (
    SELECT DISTINCT comment_id, ts, value FROM raw_messages WHERE comment_id IS NOT NULL
    UNION ALL
    SELECT comment_id, ts, value FROM raw_messages WHERE comment_id IS NULL)
"""

LOGGED_TOTALS_SQL = f"""
SELECT 'score' AS job, count(*) AS n_read, count(*) AS n_delivered FROM enriched_messages
UNION ALL
SELECT 'store', count(*), count(*) FILTER ({trim_whitespace("original_comment")} <> '') FROM ({DECODED_ENRICHED_SQL})
"""
