"""DuckDB SQL equivalents of the scoring queries. Word scores use exact decimal arithmetic."""

from commentlens.plans.enrichment_sql import with_enrichment
from commentlens.plans.reports_sql import ENGLISH_STOP_WORDS, RESULTS
from commentlens.plans.text_sql import (
    COMMENTS,
    DISTINCT_COMMENTS,
    cleaned,
    has_min_length,
    tokens,
    utc_day,
    with_emoji,
)

USABLE_EXAMPLES = """
SELECT comment, language AS given_language, lower(trim(sentiment, ' ')) AS label
FROM labelled_comments
WHERE comment IS NOT NULL AND label IN ('positive', 'negative', 'neutral')
"""


def with_polarity(source: str, text: str = "comment") -> str:
    """Add ``hits``, their summed score ``total``, ``polarity``, and the sentiment label ``scored``."""
    return f"""
WITH source AS MATERIALIZED ({source}),
words AS (
    SELECT text, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT text, {tokens("text")} AS words FROM (SELECT DISTINCT {text} AS text FROM source))
), neighbours AS (
    SELECT text, polarity_milli, lag(intensity_pct) OVER in_order AS intensity,
           lag(is_negation) OVER in_order AS negation, lag(is_negation, 2) OVER in_order AS earlier
    FROM words LEFT JOIN lexicon USING (word)
    WINDOW in_order AS (PARTITION BY text ORDER BY place)
), sums AS (
    SELECT text, count(*)::INTEGER AS found,
           sum(least(greatest(polarity_milli::BIGINT * coalesce(intensity, 100) * 0.00001, -1), 1)
               * CASE WHEN negation OR (intensity IS NOT NULL AND earlier) THEN -0.5 ELSE 1 END)
               AS worth
    FROM neighbours WHERE polarity_milli IS NOT NULL GROUP BY text
)
SELECT source.*, coalesce(found, 0) AS hits, coalesce(worth, 0) AS total,
       CASE WHEN source.{text} IS NOT NULL
            THEN (total * 1000000)::BIGINT / (greatest(hits, 1) * 1000000::BIGINT) END AS polarity,
       CASE WHEN NOT {has_min_length(f"source.{text}")} THEN 'unknown'
            WHEN total > 0.2 * hits THEN 'positive' WHEN total < -0.2 * hits THEN 'negative'
            ELSE 'neutral' END AS scored
FROM source LEFT JOIN sums ON sums.text = source.{text}
"""


def with_outcome(source: str, text: str = "comment") -> str:
    """Add the enrichment columns and the full pipeline's ``outcome``: a sentiment label or ``dropped``."""
    return f"""
SELECT *, CASE WHEN reason IS NULL THEN scored ELSE 'dropped' END AS outcome
FROM ({with_polarity(with_enrichment(source, text), "translated_comment")})
"""


def _propagate_once(scores_sql: str) -> str:
    return f"""
SELECT word, coalesce(any_value(seed), avg(mean)) AS score
FROM mentions
JOIN (SELECT comment_id, avg(score) AS mean FROM mentions JOIN ({scores_sql}) USING (word) GROUP BY ALL)
USING (comment_id)
GROUP BY word
"""


def _propagate_scores(iterations: int) -> str:
    if iterations == 0:
        return "SELECT DISTINCT word, coalesce(seed, 0) AS score FROM mentions"
    return _propagate_once(_propagate_scores(iterations - 1))


POLARITIES_SQL = f"SELECT comment_id, hits, polarity FROM ({with_polarity(COMMENTS)})"

LABELS_SQL = f"SELECT comment_id, scored AS sentiment FROM ({with_polarity(COMMENTS)})"

PUNCTUATION_LABELS_SQL = f"""
SELECT comment_id,
       CASE WHEN status <> 'scored' THEN 'unknown' WHEN balance > 0 THEN 'positive'
            WHEN balance < 0 THEN 'negative' ELSE 'neutral' END AS sentiment, status
FROM (SELECT comment_id,
             length(replace(comment, '?', '')) - length(replace(comment, '!', '')) AS balance,
             CASE WHEN NOT {has_min_length("comment")} THEN 'skipped'
                  WHEN contains(comment, 'http') THEN 'failed' ELSE 'scored' END AS status
      FROM video_comments)
"""

DAILY_TEXT_SENTIMENT_SQL = f"""
SELECT {utc_day("ts")} AS day, scored AS sentiment, count(*) AS n, min(polarity) AS min_polarity,
       max(polarity) AS max_polarity
FROM ({with_polarity(cleaned(DISTINCT_COMMENTS), "cleaned_comment")})
WHERE ts IS NOT NULL GROUP BY ALL
"""

CONFUSION_SQL = f"""
SELECT *, n / sum(n) OVER (PARTITION BY language, label) AS share
FROM (SELECT language, label, outcome AS predicted, count(*) AS n
      FROM ({with_outcome(USABLE_EXAMPLES)}) GROUP BY ALL)
"""

THRESHOLD_ACCURACY_SQL = f"""
WITH predictions AS (
    SELECT threshold_milli::INTEGER AS threshold_milli, label,
           CASE WHEN 1000 * total > threshold_milli * hits THEN 'positive'
                WHEN 1000 * total < -threshold_milli * hits THEN 'negative'
                WHEN label IS NOT NULL THEN 'neutral' END AS predicted
    FROM range(0, 601, 50) thresholds(threshold_milli)
    LEFT JOIN ({with_polarity(USABLE_EXAMPLES)}) ON given_language = 'en'
)
SELECT threshold_milli, count(*) FILTER (predicted = 'positive') AS n_positive,
       count(*) FILTER (predicted = 'negative') AS n_negative,
       count(*) FILTER (predicted = 'neutral') AS n_neutral,
       count(*) FILTER (predicted = label) AS correct, correct / nullif(count(label), 0) AS accuracy,
       row_number() OVER (ORDER BY correct DESC, threshold_milli) = 1 AS is_best
FROM predictions GROUP BY threshold_milli
"""

VARIANT_LABELS_SQL = f"""
WITH base AS (SELECT comment_id, outcome AS base_label FROM ({with_outcome(DISTINCT_COMMENTS)})),
variants AS (
    SELECT comment_id, 'emoji_deleted' AS variant, outcome AS variant_label
    FROM ({with_outcome(
        f"SELECT comment_id, stripped_comment AS comment FROM ({with_emoji(DISTINCT_COMMENTS)})"
    )})
    UNION ALL
    SELECT comment_id, 'untranslated', CASE WHEN no_content IS NULL THEN scored ELSE 'dropped' END
    FROM ({with_polarity(with_enrichment(DISTINCT_COMMENTS), "cleaned_comment")})
)
SELECT variant, base_label, variant_label, count(*) AS n
FROM base JOIN variants USING (comment_id) GROUP BY ALL
"""

CHANGED_LABELS_SQL = f"""
SELECT comment_id, write_id, sentiment AS old_sentiment, scored AS new_sentiment
FROM ({with_polarity(RESULTS, "translated_comment")}) WHERE sentiment IS DISTINCT FROM scored
"""

PROPOSED_POLARITIES_SQL = f"""
WITH mentions AS MATERIALIZED (
    SELECT comment_id, word, polarity_milli / 1000 AS seed
    FROM (SELECT comment_id, unnest(list_distinct({tokens("translated_comment")})) AS word
          FROM ({RESULTS}))
    LEFT JOIN lexicon USING (word)
    WHERE word NOT IN ({ENGLISH_STOP_WORDS}) QUALIFY count(*) OVER (PARTITION BY word) >= 5
)
SELECT word, count(*) AS n_comments, score
FROM mentions JOIN ({_propagate_scores(5)}) USING (word) ANTI JOIN lexicon USING (word)
GROUP BY word, score
"""
