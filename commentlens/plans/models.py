"""Model training, evaluation and inference queries. Held-out examples are never used for fitting."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, greatest

from commentlens.functions.language import UNKNOWN_LANGUAGE
from commentlens.functions.polarity import LABELS, UNKNOWN
from commentlens.ml import categories, evaluation, language, sentiment
from commentlens.ml.exchange import export_model, load_model
from commentlens.operators.common import repartition_if_few_splits
from commentlens.operators.origin import with_language
from commentlens.operators.reports import current_results
from commentlens.operators.scoring import with_sentiment
from commentlens.plans.text import load_comment_texts
from commentlens.plans.workspace import Workspace
from commentlens.session import materialize, new_work_path
from commentlens.sources.data_folder import DataFolder
from commentlens.stores.tables import comments_table
from commentlens.streaming.stages import start_classification

_PROBABILITY_COLUMNS = [f"p_{label}" for label in LABELS]


def model_train(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train, export and reload the sentiment model, and return its predictions on the held-out set."""
    examples_df = DataFolder(spark, data_dir).table("labelled_comments")
    sentiment.audit_labels(examples_df)
    model = _export_and_reload(
        spark, sentiment.train(sentiment.training_set(examples_df)), model_path
    )
    return sentiment.predict(sentiment.held_out_set(examples_df), model).select(
        "example_id",
        "label",
        "predicted",
        greatest(*_PROBABILITY_COLUMNS).alias("confidence"),
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare held-out predictions before export and after reloading; they should be identical."""
    examples_df = DataFolder(spark, data_dir).table("labelled_comments")
    model = sentiment.train(sentiment.training_set(examples_df))
    before_export_df = sentiment.predict(
        sentiment.held_out_set(examples_df), model
    ).select(
        "example_id",
        "comment",
        col("predicted").alias("before_export"),
        array(*_PROBABILITY_COLUMNS).alias("probabilities"),
    )
    return sentiment.predict(before_export_df, _export_and_reload(spark, model)).select(
        "example_id",
        "before_export",
        col("predicted").alias("after_loading"),
        (col("probabilities") == array(*_PROBABILITY_COLUMNS)).alias(
            "same_probabilities"
        ),
    )


def model_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 on the held-out set, per annotated language and label."""
    examples_df = DataFolder(spark, data_dir).table("labelled_comments")
    model = sentiment.train(sentiment.training_set(examples_df))
    return evaluation.class_metrics(
        sentiment.predict(sentiment.held_out_set(examples_df), model)
    )


def model_tune(
    spark: SparkSession,
    data_dir: str,
    strengths: Sequence[float] = (0.001, 0.01, 0.1, 1.0),
    model_path: str | None = None,
) -> DataFrame:
    """Cross-validate each L2 regularization strength, then refit, test and export the best model."""
    examples_df = DataFolder(spark, data_dir).table("labelled_comments")
    tuning_result = sentiment.tune(sentiment.training_set(examples_df), strengths)
    export_model(tuning_result.model, model_path or new_work_path(spark, "model"))
    test_accuracy = evaluation.accuracy(
        sentiment.predict(sentiment.held_out_set(examples_df), tuning_result.model)
    )
    indices = range(len(strengths))
    report = {
        "candidate": pa.array([i + 1 for i in indices], pa.int32()),
        "strength": pa.array(strengths, pa.float64()),
        "n_train": [tuning_result.n_train for _ in indices],
        "cv_accuracy": tuning_result.accuracies,
        "is_best": [i == tuning_result.best for i in indices],
        "test_accuracy": pa.array(
            [test_accuracy if i == tuning_result.best else None for i in indices],
            pa.float64(),
        ),
    }
    return spark.createDataFrame(pa.table(report))


def model_top_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` highest-weighted terms for each label, with their lexicon polarity."""
    data = DataFolder(spark, data_dir)
    terms_df = evaluation.get_top_weighted_terms(
        sentiment.training_set(data.table("labelled_comments")), k
    )
    polarities_df = data.table("lexicon").select(
        col("word").alias("term"), "polarity_milli"
    )
    return terms_df.join(polarities_df, "term", "left").select(
        *terms_df.columns, "polarity_milli"
    )


def model_score_batch(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score every landed comment with an exported model, returning its label and class probabilities.

    If ``model_path`` is omitted, a model is trained and exported first. The same applies to
    ``model_score_stream`` and ``model_vs_lexicon``.
    """
    data = DataFolder(spark, data_dir)
    scored_df = sentiment.classify(
        load_comment_texts(data), _load_or_train_model(data, model_path)
    )
    output_df = scored_df.select(
        "comment_id", "is_scored", "sentiment", *_PROBABILITY_COLUMNS
    ).distinct()
    return materialize(output_df, "scored-comments")


def model_score_stream(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Classify the raw topic with an exported model, and return the results table."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "classification")
    model = _load_or_train_model(data, model_path)
    results_table = comments_table(spark, workspace.path("results"))
    start_classification(
        data.stream("raw_messages"),
        model,
        workspace.topic,
        results_table,
        workspace.quarantine,
        workspace.schedule,
    ).wait()
    return results_table.read()


def model_vs_lexicon(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Measure the agreement between an exported model and the lexicon on the landed comments."""
    data = DataFolder(spark, data_dir)
    lexicon_scored_df = with_sentiment(
        load_comment_texts(data), data.vocabulary.lexicon, into="lexicon_label"
    )
    comparison_df = sentiment.classify(
        lexicon_scored_df.filter(col("lexicon_label") != UNKNOWN),
        _load_or_train_model(data, model_path),
    )
    return evaluation.agreement(
        comparison_df.select("comment_id", "lexicon_label", "sentiment").distinct()
    )


def language_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train, export and reload a language detector, and return its predictions on the held-out set."""
    examples_df = language.filter_language_examples(
        DataFolder(spark, data_dir).table("labelled_comments")
    )
    is_test = col("is_test")
    detector = _export_and_reload(
        spark, language.train_detector(examples_df.filter(~is_test)), model_path
    )
    return language.predict_language(
        repartition_if_few_splits(examples_df.filter(is_test)), detector
    ).select("example_id", "language", "predicted")


def language_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count correct held-out predictions per language, using the rules alone and with the detector.

    This shows whether enrichment benefits from a fallback detector for comments that the rules
    classify as ``unknown``.
    """
    data = DataFolder(spark, data_dir)
    examples_df = language.filter_language_examples(data.table("labelled_comments"))
    detector = language.train_detector(examples_df.filter(~col("is_test")))
    test_df = examples_df.filter(col("is_test")).select(
        "comment", col("language").alias("given")
    )
    rule_based_df = with_language(test_df, data.vocabulary.stop_words).withColumn(
        "by_rules", col("language")
    )
    true_language = col("given")
    rule_prediction = col("by_rules")
    return (
        language.with_fallback(rule_based_df, "comment", detector)
        .groupBy("given")
        .agg(
            count("*").alias("n"),
            count_if(rule_prediction == UNKNOWN_LANGUAGE).alias("left_unknown"),
            count_if(rule_prediction == true_language).alias("right_by_rules"),
            count_if(col("language") == true_language).alias("right_with_detector"),
        )
        .withColumnRenamed("given", "language")
    )


def comment_categories(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Discover video categories from comment text, and summarize the sentiment in each."""
    data = DataFolder(spark, data_dir)
    results_df = current_results(data.table("stored_results"), "video_id", "sentiment")
    discovered_categories = categories.discover_categories(
        _load_translated_comments(data), data.table("language_words"), k
    )
    return categories.category_sentiment(results_df, discovered_categories)


def category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each uncategorized video, based on videos with similar comments."""
    data = DataFolder(spark, data_dir)
    return categories.suggest_categories(
        data.table("videos"),
        _load_translated_comments(data),
        data.table("language_words"),
    )


def _load_translated_comments(data: DataFolder) -> DataFrame:
    return current_results(
        data.table("stored_results"), "video_id", "translated_comment"
    )


def _export_and_reload(
    spark: SparkSession, model: PipelineModel, path: str | None = None
) -> PipelineModel:
    return load_model(export_model(model, path or new_work_path(spark, "model")))


def _load_or_train_model(data: DataFolder, path: str | None) -> PipelineModel:
    if path:
        return load_model(path)
    train_df = sentiment.training_set(data.table("labelled_comments"))
    return _export_and_reload(data.spark, sentiment.train(train_df))
