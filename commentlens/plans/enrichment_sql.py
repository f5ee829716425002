"""DuckDB reference SQL for the enrichment queries."""

from commentlens.plans.messages_sql import DECODED_ENRICHED_SQL
from commentlens.plans.text_sql import (
    COMMENTS,
    DISTINCT_COMMENTS,
    cleaned,
    has_min_length,
    lower,
    with_cleaned,
)

IS_FOREIGN = "language NOT IN ('en', 'unknown')"


def country(text: str) -> str:
    """Return a SQL expression that infers the country from ``text`` and the ``language`` column."""
    return f"""CASE WHEN contains({lower(text)}, 'colombia') THEN 'Colombia'
        WHEN contains({lower(text)}, 'punjab') THEN 'India'
        WHEN language = 'es' THEN 'Spain' WHEN language = 'en' THEN 'United States'
        WHEN language = 'bn' THEN 'Bangladesh' WHEN language = 'tr' THEN 'Turkey'
        WHEN language = 'ar' THEN 'Saudi Arabia' WHEN language = 'ru' THEN 'Russia'
        ELSE 'Unknown' END"""


def with_language(source: str, text: str = "comment") -> str:
    """Return a query that adds the detected ``language`` column to ``source``."""

    def is_majority_script(unicode_range: str) -> str:
        return f"2 * len(regexp_extract_all(letters, '[{unicode_range}]')) > length(letters)"

    return rf"""
WITH source AS MATERIALIZED ({source}),
texts AS (
    SELECT DISTINCT {text} AS text, regexp_replace({text}, '\P{{L}}', '', 'g') AS letters
    FROM source WHERE {has_min_length(text)}
), words AS (
    SELECT DISTINCT text, unnest(regexp_extract_all({lower("text")}, '\p{{L}}+')) AS word FROM texts
), winners AS (
    SELECT text, language FROM words JOIN language_words USING (word) GROUP BY text, language
    QUALIFY row_number() OVER (PARTITION BY text ORDER BY count(*) DESC, language) = 1
), detected AS (
    SELECT text, CASE WHEN {is_majority_script(r"\x{0400}-\x{04FF}")} THEN 'ru'
                      WHEN {is_majority_script(r"\x{0600}-\x{06FF}")} THEN 'ar'
                      WHEN {is_majority_script(r"\x{0980}-\x{09FF}")} THEN 'bn'
                      ELSE language END AS code
    FROM texts LEFT JOIN winners USING (text)
)
SELECT source.*, coalesce(code, 'unknown') AS language
FROM source LEFT JOIN detected ON detected.text = source.{text}
"""


def with_translation(source: str) -> str:
    """Add ``translated_comment`` and ``words_replaced``."""
    return f"""
WITH source AS MATERIALIZED ({source}),
words AS (
    SELECT language, cleaned_comment, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT DISTINCT language, cleaned_comment, string_split(cleaned_comment, ' ') AS words
          FROM source WHERE {IS_FOREIGN})
), english AS (
    SELECT language, cleaned_comment, count(translation)::INTEGER AS found,
           string_agg(coalesce(translation, word), ' ' ORDER BY place) AS rebuilt
    FROM words LEFT JOIN glossary USING (language, word)
    GROUP BY language, cleaned_comment
)
SELECT source.*, coalesce(rebuilt, source.cleaned_comment) AS translated_comment,
       coalesce(found, 0) AS words_replaced
FROM source LEFT JOIN english USING (language, cleaned_comment)
"""


def with_enrichment(source: str, text: str = "comment") -> str:
    """Return a query that adds all enrichment columns and a drop ``reason`` (null for retained rows)."""
    return f"""
SELECT *, {country(text)} AS country,
       coalesce(no_content, CASE WHEN length(translated_comment) < 3 THEN 'short_translation' END)
           AS reason
FROM ({with_translation(with_language(with_cleaned(source, text), text))})
"""


LANGUAGES_SQL = f"SELECT comment_id, language FROM ({with_language(COMMENTS)})"

COUNTRIES_SQL = f"""
SELECT comment_id, language, {country("comment")} AS country,
       coalesce(regexp_matches({lower("comment")}, 'colombia|punjab'), false) AS by_keyword
FROM ({with_language(COMMENTS)})
"""

GLOSSARY_TRANSLATIONS_SQL = f"""
SELECT comment_id, language, translated_comment, words_replaced
FROM ({with_enrichment(COMMENTS)}) WHERE reason IS NULL
"""

TRANSLATION_VERDICTS_SQL = f"""
SELECT comment_id, language, cleaned_comment, translated_comment, reason IS NULL AS is_kept
FROM ({with_enrichment(COMMENTS)}) WHERE no_content IS NULL AND {IS_FOREIGN}
"""

BACKEND_TRANSLATIONS_SQL = f"""
SELECT comment_id, language, translated_comment, status FROM (
    SELECT *, CASE WHEN NOT {IS_FOREIGN} THEN 'skipped'
                   WHEN length(cleaned_comment) > 200 THEN 'failed' ELSE 'translated' END AS status,
           CASE WHEN status <> 'translated' THEN cleaned_comment
                WHEN contains(cleaned_comment, ' ')
                THEN array_to_string(list_reverse(string_split(cleaned_comment, ' ')), ' ') || '!'
           END AS translated_comment
    FROM ({with_language(cleaned(COMMENTS))}))
WHERE length(translated_comment) >= 3
"""

TRANSLATION_MEMO_SQL = f"""
SELECT language, cleaned_comment, translated_comment AS translation,
       min(CASE WHEN ts < TIMESTAMPTZ '2025-04-01 00:00:00+00' THEN 1 ELSE 2 END) AS first_run,
       count(*) AS uses
FROM ({with_enrichment(COMMENTS)}) WHERE no_content IS NULL AND {IS_FOREIGN}
GROUP BY ALL
"""

ENRICHED_COMMENTS_SQL = f"""
SELECT comment_id, video_id, ts, comment AS original_comment, cleaned_comment, translated_comment,
       language, country, 'unknown' AS sentiment
FROM ({with_enrichment(COMMENTS)}) WHERE reason IS NULL
"""

ENRICHMENT_FUNNEL_SQL = f"""
SELECT language, count(*) AS n, count(*) FILTER (reason = 'blank') AS blank,
       count(*) FILTER (reason = 'too_short') AS too_short,
       count(*) FILTER (reason = 'digits_only') AS digits_only,
       count(*) FILTER (reason = 'short_translation') AS short_translation,
       count(*) FILTER (reason IS NULL) AS kept
FROM ({with_enrichment(COMMENTS)}) GROUP BY language
"""

GLOSSARY_GAPS_SQL = f"""
WITH words AS (
    SELECT comment_id, language, unnest(string_split(cleaned_comment, ' ')) AS word
    FROM ({with_language(cleaned(DISTINCT_COMMENTS))}) WHERE {IS_FOREIGN}
)
SELECT language,
       row_number() OVER (PARTITION BY language ORDER BY count(*) DESC, word)::INTEGER AS rank,
       word, count(*) AS occurrences, count(DISTINCT comment_id) AS n_comments
FROM words ANTI JOIN glossary USING (language, word)
GROUP BY language, word QUALIFY rank <= 50
"""

RULE_VIOLATIONS_SQL = f"""
WITH records AS (
    SELECT *, list_count([original_comment, cleaned_comment, translated_comment, language, country])
               AS present
    FROM ({DECODED_ENRICHED_SQL})
), whole AS (SELECT * FROM records WHERE present = 5)
SELECT message_id, 'unreadable' AS rule FROM records WHERE present = 0
UNION ALL SELECT message_id, 'missing_field' FROM records WHERE present BETWEEN 1 AND 4
UNION ALL SELECT message_id, 'short_cleaned' FROM whole WHERE length(cleaned_comment) < 3
UNION ALL SELECT message_id, 'short_translation' FROM whole WHERE length(translated_comment) < 3
UNION ALL SELECT message_id, 'changed_without_translation' FROM whole
          WHERE NOT {IS_FOREIGN} AND translated_comment <> cleaned_comment
UNION ALL SELECT message_id, 'wrong_country' FROM whole
          WHERE country <> {country("original_comment")}
"""
