"""Query plans that train a translator on hand-translated comments and use it for enrichment."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from commentlens.functions.language import UNKNOWN_LANGUAGE, needs_translation
from commentlens.ml import language, translation
from commentlens.ml.exchange import export_model, load_model
from commentlens.operators.cleaning import clean
from commentlens.operators.common import repartition_if_few_splits
from commentlens.operators.enrichment import Plugins
from commentlens.operators.origin import with_language
from commentlens.operators.scoring import with_outcome
from commentlens.plans.text import load_comment_texts
from commentlens.session import materialize, new_work_path
from commentlens.sources.data_folder import DataFolder

log = logging.getLogger(__name__)


def translation_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train, export and reload a translator, then use it to translate the held-out pairs."""
    data = DataFolder(spark, data_dir)
    pairs = translation.stage_valid_pairs(
        data.table("translation_pairs"), data.vocabulary.emoji
    )
    translated = materialize(
        train_and_reload_translator(data, pairs, model_path)(pairs.filter("is_test")),
        "translations",
    )
    log.info(
        "held-out scores: %s",
        dict(translation.bigram_scores(translated).drop("bigrams").collect()),
    )
    return translated.select(
        "pair_id",
        "language",
        "cleaned_comment",
        col("translated_comment").alias("translation"),
    )


def machine_translate(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Translate non-English comments with the model at ``model_path``, or train one first if no path is given."""
    data = DataFolder(spark, data_dir)
    translator = (
        translation.LearntTranslator(spark, model_path)
        if model_path
        else train_and_reload_translator(data)
    )
    detected = with_language(load_comment_texts(data), data.vocabulary.stop_words)
    non_english = clean(
        detected.filter(needs_translation(col("language"))), data.vocabulary.emoji
    )
    return translator(non_english).select(
        "comment_id", "language", "cleaned_comment", "translated_comment"
    )


def enrich_all_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich and label the comments of the held-out pairs using a trained language detector and translator.

    Returns the enriched rows. Comments dropped during enrichment are written to a side output with the reason.
    """
    data = DataFolder(spark, data_dir)
    work_dir = new_work_path(spark, "all-scripts")
    pairs = data.table("translation_pairs")
    example_columns = ("comment", "language", "is_test")
    examples = pairs.select(*example_columns).union(
        data.table("labelled_comments").select(*example_columns)
    )
    train_df = examples.filter(~col("is_test") & (col("language") != UNKNOWN_LANGUAGE))
    detector = load_model(
        export_model(language.train_detector(train_df), f"{work_dir}/detector")
    )
    plugins = Plugins(
        train_and_reload_translator(data),
        partial(language.with_fallback, detector=detector),
    )
    comments = repartition_if_few_splits(
        pairs.filter("is_test").select("pair_id", "comment")
    )
    outcomes = materialize(
        with_outcome(comments, data.vocabulary, plugins=plugins), "outcomes"
    )
    dropped = outcomes.filter(col("reason").isNotNull()).select(
        "pair_id", "comment", "stage", "reason"
    )
    dropped.write.parquet(f"{work_dir}/dropped")
    enriched = outcomes.filter(col("cleaned_comment").isNotNull()).withColumnRenamed(
        "outcome", "sentiment"
    )
    output_columns = (
        "cleaned_comment",
        "by_detector",
        "language",
        "country",
        "translated_comment",
        "sentiment",
    )
    return enriched.select("pair_id", *output_columns)


def train_and_reload_translator(
    data: DataFolder, pairs: DataFrame | None = None, path: str | None = None
) -> translation.LearntTranslator:
    """Train a translator on the training split of the valid pairs, then export and reload it."""
    pairs = pairs or translation.stage_valid_pairs(
        data.table("translation_pairs"), data.vocabulary.emoji
    )
    model_tables = translation.train_translator(
        pairs.filter(~col("is_test")), data.table("glossary")
    )
    export_path = translation.export_translator(
        model_tables, path or new_work_path(data.spark, "translator")
    )
    return translation.LearntTranslator(data.spark, export_path)
