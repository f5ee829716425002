"""Column expressions for language detection based on Unicode script and stop words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_remove,
    array_size,
    coalesce,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)

from commentlens.functions.text import is_ascii

ENGLISH = "en"
UNKNOWN_LANGUAGE = "unknown"

# Unicode block for each language that is detected by script alone.
SCRIPT_RANGES = {
    "ru": r"\x{0400}-\x{04FF}",
    "ar": r"\x{0600}-\x{06FF}",
    "bn": r"\x{0980}-\x{09FF}",
}


def detect_language_by_script(text: Column) -> Column:
    """Return the language whose script covers more than half of the text's letters, or null if none does."""

    def get_majority_language(letters: Column) -> Column:
        letter_count = length(letters)
        return coalesce(
            *(
                when(
                    2 * length(regexp_replace(letters, f"[^{block}]+", ""))
                    > letter_count,
                    code,
                )
                for code, block in SCRIPT_RANGES.items()
            )
        )

    has_known_script = ~is_ascii(text) & text.rlike(
        f"[{''.join(SCRIPT_RANGES.values())}]"
    )
    # Wrap in a single-element array so that the letters are extracted once and reused for every script.
    letters = array(regexp_replace(text, r"\P{L}+", ""))
    return when(has_known_script, transform(letters, get_majority_language)[0])


def extract_distinct_words(text: Column) -> Column:
    """Return the distinct lowercased words (runs of letters) in the text."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"\p{L}+"), 0))


def majority_vote(votes: Column) -> Column:
    """Return the most frequent code in an array, or null if it is empty. Ties go to the lowest code."""
    vote_counts = transform(
        array_distinct(votes),
        lambda code: struct(
            array_size(array_remove(votes, code)).alias("against"), code.alias("code")
        ),
    )
    return array_min(vote_counts)["code"]


def needs_translation(language: Column) -> Column:
    """Return whether the language needs translation, i.e. is neither English nor unknown."""
    return ~language.isin(ENGLISH, UNKNOWN_LANGUAGE)
