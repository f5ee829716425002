"""Enrichment pipeline: text cleaning, language detection, country inference and translation."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from commentlens.functions.country import infer_country
from commentlens.functions.language import needs_translation
from commentlens.functions.text import is_short
from commentlens.operators.cleaning import clean, content_drop_reason, with_cleaned_text
from commentlens.operators.origin import with_country, with_language
from commentlens.operators.translation import (
    Translator,
    drop_short_translations,
    with_glossary_translation,
)
from commentlens.operators.vocabulary import Vocabulary
from commentlens.sources.commits import Commit

# Reasons for dropping a comment during enrichment, in evaluation order.
DROP_REASONS = ("blank", "too_short", "digits_only", "short_translation")


@dataclass(frozen=True)
class Plugins:
    """Optional hooks that customize enrichment beyond the vocabulary lookup tables.

    ``translator`` replaces glossary translation. ``detector`` receives the DataFrame and the text column
    name after rule-based detection has set ``language``, and may override it. ``batch_translator`` is a
    factory for stateful translators, which need the commit ID to recognize a replayed batch.
    """

    translator: Translator | None = None
    detector: Callable[[DataFrame, str], DataFrame] | None = None
    batch_translator: Callable[[Commit], Translator] | None = None

    def for_batch(self, commit_id: Commit) -> Plugins:
        """Return the plugins to use for the batch with the given commit ID."""
        return (
            replace(self, translator=self.batch_translator(commit_id))
            if self.batch_translator
            else self
        )


NO_PLUGINS = Plugins()


def enrich(
    rows: DataFrame,
    vocabulary: Vocabulary,
    text: str = "comment",
    plugins: Plugins = NO_PLUGINS,
) -> DataFrame:
    """Add ``cleaned_comment``, ``language``, ``country`` and ``translated_comment``.

    Rows without content, or with too short a translation, are dropped. Language and country come
    from the uncleaned text.
    """
    cleaned_df = clean(rows, vocabulary.emoji, text)
    return drop_short_translations(
        _add_origin_and_translation(cleaned_df, vocabulary, text, plugins)
    )


def enrich_with_drop_reason(
    rows: DataFrame,
    vocabulary: Vocabulary,
    text: str = "comment",
    plugins: Plugins = NO_PLUGINS,
) -> DataFrame:
    """Enrich all rows, flagging those that ``enrich`` would drop with a ``stage`` and ``reason``.

    Both columns are null for valid rows. Flagged rows still get a language, but rows rejected during
    cleaning have a null ``cleaned_comment`` so that they are never translated.
    """
    cleaned_text = col("cleaned_comment")
    has_content = col("reason").isNull()
    is_short_translation = is_short(col("translated_comment"))
    return (
        rows.transform(with_cleaned_text, vocabulary.emoji, text)
        .withColumn("reason", content_drop_reason(text))
        .withColumn("cleaned_comment", when(has_content, cleaned_text))
        .transform(_add_origin_and_translation, vocabulary, text, plugins)
        .withColumns(
            {
                "stage": when(~has_content, "clean").when(
                    is_short_translation, "translate"
                ),
                "reason": coalesce(
                    "reason", when(is_short_translation, "short_translation")
                ),
            }
        )
    )


def _add_origin_and_translation(
    rows: DataFrame, vocabulary: Vocabulary, text: str, plugins: Plugins
) -> DataFrame:
    rows = with_language(rows, vocabulary.stop_words, text)
    if plugins.detector:
        rows = plugins.detector(rows, text)
    if plugins.translator:
        rows = plugins.translator(rows)
    else:
        rows = with_glossary_translation(rows, vocabulary.glossary)
    return with_country(rows, text)


def count_enrichment_funnel(enriched_df: DataFrame) -> DataFrame:
    """Count kept rows and drops by reason, per language, in the output of ``enrich_with_drop_reason``."""
    reason = col("reason")
    return enriched_df.groupBy("language").agg(
        count("*").alias("n"),
        *(count_if(reason == name).alias(name) for name in DROP_REASONS),
        count_if(reason.isNull()).alias("kept"),
    )


def find_rule_violations(enriched_df: DataFrame) -> DataFrame:
    """Return one row per enriched record and violated data quality ``rule``.

    A record with missing fields is reported only as ``missing_field``, or ``unreadable`` if all are null.
    """
    original, cleaned, translated, language, country = required_cols = [
        col(name)
        for name in (
            "original_comment",
            "cleaned_comment",
            "translated_comment",
            "language",
            "country",
        )
    ]
    non_null_count = array_size(array_compact(array(*required_cols)))
    checks = {
        "short_cleaned": is_short(cleaned),
        "short_translation": is_short(translated),
        "changed_without_translation": ~needs_translation(language)
        & (translated != cleaned),
        "wrong_country": country != infer_country(original, language),
    }
    violations = (
        when(non_null_count == 0, array(lit("unreadable")))
        .when(non_null_count < len(required_cols), array(lit("missing_field")))
        .otherwise(
            array_compact(array(*(when(cond, rule) for rule, cond in checks.items())))
        )
    )
    return enriched_df.withColumn("rule", explode(violations))
