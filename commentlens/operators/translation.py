"""Translation of ``cleaned_comment`` into English, based on its ``language``.

Text in English or an unknown language is never translated: its ``translated_comment`` is the cleaned text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    desc,
    inline,
    lit,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from commentlens.functions.language import needs_translation
from commentlens.functions.text import is_short
from commentlens.operators.common import compute_once, top_per_group
from commentlens.operators.dictionary import LookupTable
from commentlens.operators.user_code import FAILED, SKIPPED, Batched, guarded_call

TRANSLATED = "translated"

# Takes a text and its language code and returns the English translation. May raise or return None.
Backend = Callable[[str, str], str | None] | Batched

# Adds ``translated_comment`` to a DataFrame with ``cleaned_comment`` and ``language``, preserving all rows.
# Translators that can fail also add a ``status`` column.
Translator = Callable[[DataFrame], DataFrame]


def with_glossary_translation(rows: DataFrame, glossary: LookupTable) -> DataFrame:
    """Add ``translated_comment`` and ``words_replaced``, word by word; unlisted words stay."""
    language = col("language")
    rows = rows.withColumn(
        "_words", when(needs_translation(language), split("cleaned_comment", " "))
    )
    lookup_keys = transform("_words", lambda word: concat_ws(" ", language, word))
    rows = glossary.look_up(rows, lookup_keys, "_found")
    translated_words = zip_with(
        "_found", "_words", lambda translation, word: coalesce(translation, word)
    )
    translated_text = coalesce(array_join(translated_words, " "), "cleaned_comment")
    return (
        compute_once(rows, "translated_comment", translated_text)
        .withColumn(
            "words_replaced", coalesce(array_size(array_compact("_found")), lit(0))
        )
        .drop("_words", "_found")
    )


def with_backend_translation(rows: DataFrame, backend: Backend) -> DataFrame:
    """Add ``translated_comment`` from a user's backend, and a ``status``.

    The status is ``translated``, ``skipped``, or ``failed``, in which case the text stays as it was.
    """
    language = col("language")
    return with_translation_result(
        rows,
        guarded_call(
            backend, needs_translation(language), col("cleaned_comment"), language
        ),
    )


def with_translation_result(rows: DataFrame, call_result: Column) -> DataFrame:
    """Add ``translated_comment`` and ``status`` from the outcome of a ``guarded_call``."""
    rows = rows.withColumn("_call", call_result)
    cleaned_text = col("cleaned_comment")
    failed = col("_call.failed")
    return rows.withColumns(
        {
            "translated_comment": when(~failed, col("_call.answer")).otherwise(
                cleaned_text
            ),
            "status": when(failed, FAILED).when(~failed, TRANSLATED).otherwise(SKIPPED),
        }
    ).drop("_call")


def drop_short_translations(rows: DataFrame) -> DataFrame:
    """Drop rows whose translation is null or too short."""
    return rows.filter(~is_short(col("translated_comment")))


def find_missing_glossary_words(
    comments_df: DataFrame, glossary: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` most frequent words per language that are missing from the glossary table.

    ``comments_df`` has one row per comment, with ``language`` and ``cleaned_comment``. Words are
    aggregated before the anti join with the glossary, so each word is joined only once.
    """
    words = split("cleaned_comment", " ")
    word_entries = concat(
        transform(
            words, lambda word: struct(word.alias("word"), lit(False).alias("once"))
        ),
        transform(
            array_distinct(words),
            lambda word: struct(word.alias("word"), lit(True).alias("once")),
        ),
    )
    word_counts_df = (
        comments_df.select("language", inline(word_entries))
        .groupBy("language", "word")
        .agg(
            count_if(~col("once")).alias("occurrences"),
            count_if("once").alias("n_comments"),
        )
    )
    missing_words_df = word_counts_df.join(glossary, ["language", "word"], "left_anti")
    return top_per_group(
        missing_words_df, ["language"], [desc("occurrences"), "word"], k
    ).select("language", "rank", "word", "occurrences", "n_comments")
