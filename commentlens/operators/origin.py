"""Language detection and country inference for comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, coalesce, col, flatten, lit, when

from commentlens.functions.country import infer_country
from commentlens.functions.language import (
    UNKNOWN_LANGUAGE,
    extract_distinct_words,
    majority_vote,
    detect_language_by_script,
)
from commentlens.functions.text import has_min_trimmed_length
from commentlens.operators.common import compute_once
from commentlens.operators.dictionary import LookupTable


def with_language(
    df: DataFrame, stop_words: LookupTable, text_col: str = "comment"
) -> DataFrame:
    """Add ``language``, detected from the raw text.

    A dominant Cyrillic, Arabic or Bengali script takes precedence. Otherwise the language with the most
    distinct stop words in the text is used. Very short text, or text with neither signal, is ``unknown``.
    """
    comment = col(text_col)
    script_language = col("language")
    df = df.withColumn(
        "language",
        when(
            has_min_trimmed_length(comment), detect_language_by_script(comment)
        ).otherwise(UNKNOWN_LANGUAGE),
    )
    df = stop_words.look_up(
        df, when(script_language.isNull(), extract_distinct_words(comment)), "_votes"
    )
    df = df.withColumn("_votes", flatten(array_compact("_votes")))
    language = coalesce(
        script_language, majority_vote(col("_votes")), lit(UNKNOWN_LANGUAGE)
    )
    return compute_once(df, "language", language).drop("_votes")


def with_country(df: DataFrame, text_col: str = "comment") -> DataFrame:
    """Add ``country``, inferred from a place name in the raw text with ``language`` as the fallback."""
    return df.withColumn("country", infer_country(col(text_col), col("language")))
