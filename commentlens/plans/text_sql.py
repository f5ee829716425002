"""DuckDB SQL equivalents of the text cleaning queries.

The query builders here and in the sibling modules wrap a source query and add columns to it.
"""

from commentlens.functions.text import DIGIT_CHAR_CLASS

WHITE_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"

COMMENTS = "SELECT * FROM video_comments"
DISTINCT_COMMENTS = "SELECT DISTINCT * FROM video_comments"

_EMOJI_OR_CHARACTER = """(
    SELECT coalesce(string_agg(regexp_escape(emoji) || '|', '' ORDER BY length(emoji) DESC), '')
           || '(?s:.)'
    FROM emoji_names WHERE emoji <> '')"""


def utc_day(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def lower(text: str) -> str:
    """Lowercase the text with full Unicode case mapping, where dotted capital I becomes two code points."""
    return f"lower(replace({text}, 'İ', 'i' || chr(775)))"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace from the text."""
    return f"regexp_replace({text}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"


def has_min_length(text: str) -> str:
    """Check whether the trimmed text has at least three code points."""
    return f"coalesce(length({trim_whitespace(text)}) >= 3, false)"


def strip_urls(text: str) -> str:
    """Strip URLs from the text."""
    return f"regexp_replace({text}, '(http|www)[^{WHITE_SPACE}]+', '', 'g')"


def strip_symbols(text: str) -> str:
    """Strip everything except word characters and whitespace from the text."""
    return rf"regexp_replace({text}, '[^\p{{L}}\p{{N}}_{WHITE_SPACE}]', '', 'g')"


def normalize_whitespace(text: str) -> str:
    """Trim the text and collapse whitespace to single spaces."""
    return f"trim(regexp_replace({text}, '[{WHITE_SPACE}]+', ' ', 'g'), ' ')"


def tokens(text: str) -> str:
    """Split the text into a list of lowercase tokens, removing apostrophes first."""
    without_apostrophes = f"replace(replace({lower(text)}, '''', ''), '’', '')"
    return rf"regexp_extract_all({without_apostrophes}, '[\p{{L}}\p{{N}}_]+')"


def with_emoji(source: str, text: str = "comment") -> str:
    """Add ``named_comment``, ``stripped_comment`` and ``emoji_count``."""
    return f"""
WITH source AS MATERIALIZED ({source}),
pieces AS (
    SELECT text, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (SELECT text, regexp_extract_all(text, {_EMOJI_OR_CHARACTER}) AS pieces
          FROM (SELECT DISTINCT {text} AS text FROM source))
), rebuilt AS (
    SELECT text, count(name)::INTEGER AS found,
           string_agg(coalesce(':' || name || ':', piece), '' ORDER BY place) AS named,
           string_agg(CASE WHEN name IS NULL THEN piece ELSE '' END, '' ORDER BY place) AS stripped
    FROM pieces LEFT JOIN emoji_names ON emoji = piece
    GROUP BY text
)
SELECT source.*, coalesce(named, source.{text}) AS named_comment,
       coalesce(stripped, source.{text}) AS stripped_comment, coalesce(found, 0) AS emoji_count
FROM source LEFT JOIN rebuilt ON rebuilt.text = source.{text}
"""


def with_cleaned(source: str, text: str = "comment") -> str:
    """Add ``cleaned_comment`` and ``no_content``, the rejection reason (null for valid rows)."""
    return f"""
SELECT * EXCLUDE (named_comment, stripped_comment, emoji_count),
       {normalize_whitespace(lower(strip_symbols(strip_urls("named_comment"))))} AS cleaned_comment,
       CASE WHEN coalesce({trim_whitespace(text)}, '') = '' THEN 'blank'
            WHEN length(cleaned_comment) < 3 THEN 'too_short'
            WHEN regexp_full_match(cleaned_comment, '[{DIGIT_CHAR_CLASS}]+') THEN 'digits_only'
       END AS no_content
FROM ({with_emoji(source, text)})
"""


def cleaned(source: str) -> str:
    """Add ``cleaned_comment`` and drop blank and low-content rows."""
    return f"SELECT * FROM ({with_cleaned(source)}) WHERE no_content IS NULL"


NON_BLANK_COMMENTS_SQL = f"""
SELECT comment_id, comment FROM video_comments WHERE {trim_whitespace("comment")} <> ''
"""

WITHOUT_EMOJI_SQL = (
    f"SELECT comment_id, stripped_comment, emoji_count FROM ({with_emoji(COMMENTS)})"
)

NAMED_EMOJI_SQL = (
    f"SELECT comment_id, named_comment, emoji_count FROM ({with_emoji(COMMENTS)})"
)

WITHOUT_URLS_SQL = f"""
SELECT comment_id, {strip_urls("comment")} AS stripped_comment FROM video_comments
"""

WITHOUT_SYMBOLS_SQL = f"""
SELECT comment_id, {strip_symbols("comment")} AS stripped_comment FROM video_comments
"""

NORMALIZED_COMMENTS_SQL = f"""
SELECT comment_id, {normalize_whitespace(lower("comment"))} AS normalized_comment FROM video_comments
"""

COMMENTS_WITH_CONTENT_SQL = f"SELECT comment_id, comment FROM ({cleaned(COMMENTS)})"

CLEANED_COMMENTS_SQL = f"SELECT comment_id, cleaned_comment FROM ({cleaned(COMMENTS)})"

CLEANING_EFFECTS_SQL = f"""
WITH texts AS (
    SELECT {strip_urls("named_comment")} AS no_urls, {strip_symbols("no_urls")} AS no_symbols,
           {lower("no_symbols")} AS lowered,
           [comment, named_comment, no_urls, no_symbols, lowered, {normalize_whitespace("lowered")}] AS after
    FROM ({with_emoji(COMMENTS)}) WHERE comment IS NOT NULL
)
SELECT step_no, step, count(*) FILTER (after[step_no] <> after[step_no + 1]) AS rows_changed,
       coalesce(sum(length(after[step_no])), 0)::BIGINT AS chars_before,
       coalesce(sum(length(after[step_no + 1])), 0)::BIGINT AS chars_after
FROM (VALUES (1, 'emoji'), (2, 'url'), (3, 'symbol'), (4, 'case'), (5, 'space')) steps(step_no, step)
LEFT JOIN texts ON true
GROUP BY step_no, step
"""
