"""Plans for lexicon-based sentiment scoring, and for evaluating and tuning the scorer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from commentlens.examples import punctuation_scorer
from commentlens.functions.language import ENGLISH
from commentlens.functions.polarity import polarity_label
from commentlens.operators import calibration, reports, scoring
from commentlens.operators.cleaning import clean
from commentlens.operators.common import repartition_if_few_splits
from commentlens.plans.text import load_comment_texts
from commentlens.session import new_work_path
from commentlens.sources.data_folder import DataFolder
from commentlens.stores.results import ResultsBackfill


def polarity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each comment's opinion word count and polarity, accounting for intensifiers and negation."""
    data = DataFolder(spark, data_dir)
    scored = scoring.with_polarity(load_comment_texts(data), data.vocabulary.lexicon)
    return scored.select("comment_id", "hits", "polarity")


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each comment a sentiment label based on its raw text."""
    data = DataFolder(spark, data_dir)
    labelled = scoring.with_sentiment(load_comment_texts(data), data.vocabulary.lexicon)
    return labelled.select("comment_id", "sentiment")


def custom_scorer(
    spark: SparkSession, data_dir: str, scorer: scoring.Scorer = punctuation_scorer
) -> DataFrame:
    """Label each comment with a user-defined scorer, falling back to ``unknown`` on failure."""
    comments = DataFolder(spark, data_dir).table("video_comments")
    return scoring.with_custom_sentiment(comments, scorer).select(
        "comment_id", "sentiment", "status"
    )


def daily_sentiment_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sentiment directly from the landed comments, without translation.

    Rows are deduplicated after scoring so that only the ID, day and polarity are shuffled, not the text.
    """
    data = DataFolder(spark, data_dir)
    cleaned = clean(
        reports.with_utc_day(load_comment_texts(data, "ts")), data.vocabulary.emoji
    )
    return (
        scoring.with_polarity(cleaned, data.vocabulary.lexicon, "cleaned_comment")
        .select("comment_id", "day", "polarity")
        .distinct()
        .groupBy("day", polarity_label(col("polarity")).alias("sentiment"))
        .agg(
            count("*").alias("n"),
            F.min("polarity").alias("min_polarity"),
            F.max("polarity").alias("max_polarity"),
        )
    )


def lexicon_vs_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the full pipeline against manual labels, returning a confusion matrix per detected language."""
    data = DataFolder(spark, data_dir)
    examples = calibration.usable(data.table("labelled_comments")).select(
        "comment", "label"
    )
    confusion_matrix = (
        scoring.with_outcome(repartition_if_few_splits(examples), data.vocabulary)
        .groupBy("language", "label", col("outcome").alias("predicted"))
        .agg(count("*").alias("n"))
    )
    return reports.with_share(confusion_matrix, ["language", "label"])


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of polarity thresholds from 0 to 0.6 on manually labelled English comments."""
    data = DataFolder(spark, data_dir)
    english_comments = data.table("labelled_comments").filter(
        col("language") == ENGLISH
    )
    examples = repartition_if_few_splits(
        calibration.usable(english_comments).select("comment", "label")
    )
    scored = scoring.with_polarity(examples, data.vocabulary.lexicon)
    return calibration.threshold_accuracy(scored, range(0, 601, 50))


def enrichment_label_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how labels change under two ablations: stripping emoji at ingest and skipping translation."""
    data = DataFolder(spark, data_dir)
    return calibration.compare_ablation_labels(
        load_comment_texts(data), data.vocabulary
    )


def rescore_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore a copy of the stored results with the current lexicon and return the changed labels."""
    data = DataFolder(spark, data_dir)
    backfill = ResultsBackfill(spark, new_work_path(spark, "rescored-results"))
    backfill.load(data.table("stored_results"))
    return backfill.rescore(data.vocabulary.lexicon)


def lexicon_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose polarities for frequent words missing from the lexicon, based on word co-occurrence."""
    data = DataFolder(spark, data_dir)
    comments = reports.current_results(
        data.table("stored_results"), "translated_comment"
    )
    stop_words = data.vocabulary.english_stop_words()
    return calibration.propagate_polarity(comments, data.table("lexicon"), stop_words)
