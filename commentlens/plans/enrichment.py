"""Language, country and English translation queries for landed comments, plus data quality reports."""

from __future__ import annotations

import logging
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit

from commentlens.examples import word_reversing_backend
from commentlens.functions.country import extract_mentioned_country
from commentlens.functions.language import needs_translation
from commentlens.functions.polarity import UNKNOWN
from commentlens.functions.text import is_short
from commentlens.operators import enrichment, messages, translation
from commentlens.operators.cleaning import clean
from commentlens.operators.common import repartition_if_few_splits
from commentlens.operators.origin import with_country, with_language
from commentlens.operators.user_code import FAILED
from commentlens.plans.text import load_comment_texts
from commentlens.session import materialize, new_work_path
from commentlens.sources.data_folder import DataFolder
from commentlens.stores.memo import TranslationMemo

log = logging.getLogger(__name__)

# Default boundary between the first and second batch for queries that load incrementally.
DEFAULT_CUTOFF = datetime(2025, 4, 1, tzinfo=UTC)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each comment's language from its script and stop words."""
    data = DataFolder(spark, data_dir)
    language_df = with_language(load_comment_texts(data), data.vocabulary.stop_words)
    return language_df.select("comment_id", "language")


def country_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each commenter's country, flagging those inferred from a place name rather than the language."""
    data = DataFolder(spark, data_dir)
    country_df = with_country(
        with_language(load_comment_texts(data), data.vocabulary.stop_words)
    )
    has_country_keyword = extract_mentioned_country(col("comment")).isNotNull()
    return country_df.select(
        "comment_id", "language", "country", has_country_keyword.alias("by_keyword")
    )


def translate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate cleaned comments to English with the glossary, dropping translations that are too short."""
    data = DataFolder(spark, data_dir)
    translated_df = translation.with_glossary_translation(
        _load_cleaned_comments(data), data.vocabulary.glossary
    )
    return translation.drop_short_translations(translated_df).select(
        "comment_id", "language", "translated_comment", "words_replaced"
    )


def filter_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each non-English comment and flag whether the translation meets the minimum length."""
    data = DataFolder(spark, data_dir)
    translated_df = translation.with_glossary_translation(
        _load_foreign_comments(data), data.vocabulary.glossary
    )
    meets_min_length = ~is_short(col("translated_comment"))
    return translated_df.select(
        "comment_id",
        "language",
        "cleaned_comment",
        "translated_comment",
        meets_min_length.alias("is_kept"),
    )


def translate_backend(
    spark: SparkSession,
    data_dir: str,
    backend: translation.Backend = word_reversing_backend,
) -> DataFrame:
    """Translate cleaned comments to English with a user-supplied backend.

    If a call fails, the text is left untranslated. The result is materialized so that reading it
    does not call the backend again.
    """
    translated_df = translation.with_backend_translation(
        _load_cleaned_comments(DataFolder(spark, data_dir)), backend
    )
    observation = Observation()
    observed_df = translated_df.observe(
        observation, count_if(col("status") == FAILED).alias("failed")
    )
    filtered_df = translation.drop_short_translations(observed_df)
    materialized_df = materialize(
        filtered_df.select("comment_id", "language", "translated_comment", "status"),
        "translations",
    )
    failed_count = observation.get["failed"]
    log.log(
        logging.WARNING if failed_count else logging.INFO,
        "translation failed for %d comments",
        failed_count,
    )
    return materialized_df


def translate_memo(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the translation cache after two runs: comments posted before ``cutoff``, then the rest.

    The second run translates only the texts that the first run did not cache.
    """
    data = DataFolder(spark, data_dir)
    work_dir = new_work_path(spark, "translate-memo")
    translate_fn = partial(
        translation.with_glossary_translation, glossary=data.vocabulary.glossary
    )
    cache = TranslationMemo(spark, f"{work_dir}/memo", translate_fn)
    comments_df = materialize(
        _load_foreign_comments(data, "ts").drop("comment"), "foreign-comments"
    )
    is_before_cutoff = coalesce(col("ts") < cutoff, lit(False))
    for run, batch_df in enumerate(
        (comments_df.filter(is_before_cutoff), comments_df.filter(~is_before_cutoff)),
        start=1,
    ):
        cache.translate(batch_df).write.parquet(f"{work_dir}/translated/run={run}")
    return cache.entries()


def enrich_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid comment with its cleaned text, language, country and English translation."""
    data = DataFolder(spark, data_dir)
    enriched_df = enrichment.enrich(
        load_comment_texts(data, "video_id", "ts"), data.vocabulary
    ).withColumns({"original_comment": col("comment"), "sentiment": lit(UNKNOWN)})
    output_df = enriched_df.select(
        "comment_id", "video_id", "ts", *messages.ENRICHED_FIELDS
    )
    return materialize(output_df, "enriched-comments")


def enrich_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per language, the comments dropped by each enrichment filter and those retained."""
    data = DataFolder(spark, data_dir)
    return enrichment.count_enrichment_funnel(
        enrichment.enrich_with_drop_reason(load_comment_texts(data), data.vocabulary)
    )


def glossary_gaps(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Return each language's ``k`` most frequent words missing from the glossary, to prioritize additions."""
    data = DataFolder(spark, data_dir)
    comments_df = (
        _load_foreign_comments(data)
        .select("comment_id", "language", "cleaned_comment")
        .distinct()
    )
    return translation.find_missing_glossary_words(
        comments_df, data.table("glossary"), k
    )


def enriched_topic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per enrichment rule violated by each message on the preprocessed topic."""
    topic_df = (
        DataFolder(spark, data_dir)
        .table("enriched_messages")
        .select("message_id", "value")
    )
    decoded_df = messages.decode_enriched(repartition_if_few_splits(topic_df))
    return enrichment.find_rule_violations(decoded_df).select("message_id", "rule")


def _load_cleaned_comments(data: DataFolder, *columns: str) -> DataFrame:
    """Load the comments that have content, adding their cleaned text and language."""
    cleaned_df = clean(load_comment_texts(data, *columns), data.vocabulary.emoji)
    return with_language(cleaned_df, data.vocabulary.stop_words)


def _load_foreign_comments(data: DataFolder, *columns: str) -> DataFrame:
    """Load the subset of ``_load_cleaned_comments`` that needs translation.

    Most comments need no translation, so filtering first avoids cleaning them.
    """
    language_df = with_language(
        load_comment_texts(data, *columns), data.vocabulary.stop_words
    )
    return clean(
        language_df.filter(needs_translation(col("language"))), data.vocabulary.emoji
    )
