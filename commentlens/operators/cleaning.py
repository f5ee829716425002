"""Clean comment text and filter out comments with no meaningful content."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    length,
    lit,
    lower,
    struct,
    when,
)

from commentlens.functions import text as T
from commentlens.functions.emoji import EmojiCatalog
from commentlens.operators.common import compute_once


def cleaning_steps(emoji: EmojiCatalog) -> dict[str, Callable[[Column], Column]]:
    """Return the cleaning steps keyed by name, in execution order."""
    return {
        "emoji": emoji.name,
        "url": T.strip_urls,
        "symbol": T.strip_symbols,
        "case": lower,
        "space": T.collapse_spaces,
    }


def with_cleaned_text(
    rows: DataFrame, emoji: EmojiCatalog, text: str = "comment"
) -> DataFrame:
    """Add ``cleaned_comment``: replace emoji with names, strip URLs and symbols, lowercase, and collapse spaces."""
    replace_emoji, *other_steps = cleaning_steps(emoji).values()
    cleaned = col("cleaned_comment")
    for step in other_steps:
        cleaned = step(cleaned)
    emoji_replaced_df = rows.withColumn("cleaned_comment", replace_emoji(col(text)))
    return compute_once(emoji_replaced_df, "cleaned_comment", cleaned)


def content_drop_reason(text: str = "comment") -> Column:
    """Return the reason ``clean`` would drop a row, based on its text and ``cleaned_comment``, or null if it is kept."""
    cleaned = col("cleaned_comment")
    return (
        when(T.is_blank(col(text)), "blank")
        .when(T.is_short(cleaned), "too_short")
        .when(T.is_all_digits(cleaned), "digits_only")
    )


def drop_blank(rows: DataFrame, text: str = "comment") -> DataFrame:
    """Drop rows whose text is null, empty or only whitespace."""
    return rows.filter(~T.is_blank(col(text)))


def drop_low_content(rows: DataFrame, text: str = "cleaned_comment") -> DataFrame:
    """Drop rows whose cleaned text is null, too short or only digits."""
    return rows.filter(~T.is_short(col(text)) & ~T.is_all_digits(col(text)))


def clean(rows: DataFrame, emoji: EmojiCatalog, text: str = "comment") -> DataFrame:
    """Add ``cleaned_comment`` and keep the rows that still have content."""
    return drop_low_content(with_cleaned_text(rows, emoji, text))


def measure_cleaning_steps(
    rows: DataFrame, emoji: EmojiCatalog, text: str = "comment"
) -> DataFrame:
    """Return one row per cleaning step with the number of rows changed and the character totals before and after."""
    steps = cleaning_steps(emoji)
    stages_df = rows.filter(col(text).isNotNull()).select(col(text).alias("text_0"))
    for step_no, step in enumerate(steps.values(), start=1):
        stages_df = compute_once(
            stages_df, f"text_{step_no}", step(col(f"text_{step_no - 1}"))
        )

    def count_chars(step_no: int) -> Column:
        return coalesce(F.sum(length(f"text_{step_no}")), lit(0))

    step_metrics = [
        struct(
            lit(step_no).alias("step_no"),
            lit(name).alias("step"),
            count_if(col(f"text_{step_no}") != col(f"text_{step_no - 1}")).alias(
                "rows_changed"
            ),
            count_chars(step_no - 1).alias("chars_before"),
            count_chars(step_no).alias("chars_after"),
        )
        for step_no, name in enumerate(steps, start=1)
    ]
    return stages_df.agg(array(*step_metrics).alias("effects")).select(
        inline("effects")
    )
