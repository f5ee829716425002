"""Tests for model training, export and inference, evaluated on held-out examples."""

from __future__ import annotations

import json
import random
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from commentlens.functions.polarity import LABELS
from commentlens.ml import categories, evaluation, language, sentiment
from commentlens.ml.exchange import export_model, load_model
from commentlens.operators.enrichment import Plugins, enrich
from commentlens.operators.messages import decode_raw
from commentlens.plans import models
from commentlens.sources.data_folder import DataFolder
from commentlens.sources.topics import FolderTopic
from commentlens.stores.tables import comments_table, quarantine_table
from commentlens.streaming.runner import Schedule
from commentlens.streaming.stages import start_classification
from tests.building import in_order, make_indexed_df
from tests.comparing import to_sorted_rows, run_sql


@pytest.fixture(scope="module")
def data(spark, sample_dir) -> DataFolder:
    return DataFolder(spark, sample_dir)


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory) -> tuple[str, list]:
    """Train and export a sentiment model, returning its path and held-out predictions."""
    path = str(tmp_path_factory.mktemp("models") / "sentiment")
    return path, models.model_train(spark, sample_dir, path).collect()


def majority_class_share(labels: list[str]) -> float:
    return max(Counter(labels).values()) / len(labels)


def test_model_outperforms_majority_class_baseline(data, trained):
    _, predictions = trained
    assert (
        len(predictions)
        == sentiment.held_out_set(data.table("labelled_comments")).count()
    )
    accuracy = sum(row.label == row.predicted for row in predictions) / len(predictions)
    assert accuracy > majority_class_share([row.label for row in predictions]) + 0.25
    assert all(1 / 3 <= row.confidence <= 1 for row in predictions)


def test_model_round_trip_preserves_predictions(spark, awkward_dir):
    rows = models.model_roundtrip(spark, awkward_dir).collect()
    assert rows and all(
        row.before_export == row.after_loading and row.same_probabilities
        for row in rows
    )


def test_exported_model_scores_with_dense_coefficient_matrix(spark, tmp_path):
    df = make_indexed_df(spark, ["not so good"])
    weights = np.zeros((sentiment.NUM_BUCKETS, len(LABELS)))
    buckets = sentiment.with_buckets(df).first()["_buckets"]
    weights[buckets] = np.random.default_rng(1).normal(size=(len(buckets), len(LABELS)))
    model = load_model(
        export_model(
            sentiment.build_model_from_weights(weights, (0.1, 0.2, 0.3)),
            f"{tmp_path}/model",
        )
    )
    assert isinstance(model.stages[-2].coefficientMatrix, DenseMatrix)
    exp_logits = np.exp(weights.sum(axis=0) + (0.1, 0.2, 0.3))
    predicted = sentiment.predict(df, model).first()
    assert [predicted[f"p_{label}"] for label in LABELS] == pytest.approx(
        exp_logits / exp_logits.sum(), abs=1e-12
    )


def test_export_raises_if_path_exists(trained):
    path, _ = trained
    with pytest.raises(Exception, match="already exists"):
        export_model(load_model(path), path)


def test_classify_handles_negation_and_unscorable_text(spark, trained):
    texts = ["this is good", "this is not good", "qqq zzz", " ab ", None]
    scored_df = sentiment.classify(
        make_indexed_df(spark, texts), load_model(trained[0])
    )
    good, not_good, unseen, *unscored = in_order(
        scored_df, "sentiment", "p_positive", "p_negative", "p_neutral"
    )
    assert good[0] == "positive" and not_good[1] < good[1] / 2
    assert unseen[0] in LABELS and sum(unseen[1:]) == pytest.approx(1)
    assert unscored == [("unknown", None, None, None)] * 2


def test_audit_labels_counts_unusable_examples(spark):
    rows = [
        ("a", " Positive "),
        (None, "positive"),
        ("a", None),
        ("a", " "),
        ("a", "mixed"),
    ]
    counts = sentiment.audit_labels(
        spark.createDataFrame(rows, "comment string, sentiment string")
    )
    assert counts == {"usable": 1, "no_comment": 1, "no_label": 2, "other_label": 1}


@pytest.mark.parametrize(
    "rows", [[("good", "positive"), ("bad", "negative")], [("!!!", "neutral")]]
)
def test_training_handles_missing_classes_and_text_without_tokens(spark, rows):
    examples_df = spark.createDataFrame(rows, "comment string, label string")
    assert (
        evaluation.accuracy(
            sentiment.predict(examples_df, sentiment.train(examples_df))
        )
        == 1
    )


def test_training_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(ValueError, match="no usable examples"):
        models.model_train(spark, empty_dir)


def test_class_metrics_match_hand_computed_values(spark):
    rows = [
        ("en", "positive", "positive"),
        ("en", "positive", "neutral"),
        (None, "neutral", "neutral"),
    ]
    metrics = evaluation.class_metrics(
        spark.createDataFrame(rows, "language string, label string, predicted string")
    )
    by_key = {row[:2]: row[2:] for row in to_sorted_rows(metrics)}
    assert len(by_key) == 9
    assert by_key["en", "positive"] == (2, 1, 1, 1.0, 0.5, 2 / 3)
    assert by_key["en", "neutral"] == (0, 1, 0, 0.0, None, 0.0)
    assert by_key["unknown", "negative"] == (0, 0, 0, None, None, None)
    assert by_key["*", "neutral"] == (1, 2, 1, 0.5, 1.0, 2 / 3)


def test_held_out_macro_f1_exceeds_threshold(spark, sample_dir):
    overall = (
        models.model_evaluate(spark, sample_dir).filter("language = '*'").collect()
    )
    assert sum(row.support for row in overall) == sum(row.predicted for row in overall)
    assert sum(row.f1 for row in overall) / 3 > 0.7


def test_tuning_exports_best_candidate(spark, data, sample_dir, tmp_path):
    candidates = models.model_tune(
        spark, sample_dir, model_path=f"{tmp_path}/best"
    ).collect()
    [best] = [row for row in candidates if row.is_best]
    assert best == max(candidates, key=lambda row: row.cv_accuracy)
    assert [row.test_accuracy is None for row in candidates] == [
        not row.is_best for row in candidates
    ]
    examples_df = data.table("labelled_comments")
    exported_model = load_model(f"{tmp_path}/best")
    assert best.n_train == sentiment.training_set(examples_df).count()
    predictions_df = sentiment.predict(
        sentiment.held_out_set(examples_df), exported_model
    )
    assert best.test_accuracy == evaluation.accuracy(predictions_df) > 0.7


def test_top_weighted_terms_match_label_polarity(spark, sample_dir):
    terms = models.model_top_terms(spark, sample_dir).orderBy("label", "rank").collect()
    assert [(row.label, row.rank) for row in terms] == [
        (label, n) for label in sorted(LABELS) for n in range(1, 21)
    ]
    assert all(row.n_examples >= 5 for row in terms)
    assert all(
        a.weight >= b.weight for a, b in zip(terms, terms[1:]) if a.label == b.label
    )
    polar_terms = [
        row for row in terms if row.polarity_milli and row.label != "neutral"
    ]
    sign_matches = [
        (row.polarity_milli > 0) == (row.label == "positive") for row in polar_terms
    ]
    assert sum(sign_matches) / len(sign_matches) > 0.9


def test_rare_term_is_retained_in_large_vocabulary(spark):
    text_expr = "array_join(transform(sequence(0, 99), n -> concat('w', (id * 100 + n) % 300000)), ' ')"
    filler_df = spark.range(15_000).selectExpr(
        f"{text_expr} AS comment", "if(id % 2 = 0, 'neutral', 'negative') AS label"
    )
    rare_df = spark.range(9).selectExpr(
        "if(id < 5, 'five', 'four') AS comment", "'positive' AS label"
    )
    top_terms = evaluation.get_top_weighted_terms(
        filler_df.union(rare_df), 1, max_fitted_examples=100
    )
    assert to_sorted_rows(top_terms, "n_examples") == [(5,)] * 3
    all_terms = evaluation.get_top_weighted_terms(
        filler_df.union(rare_df), 400_000, max_fitted_examples=100
    ).filter("label = 'positive'")
    assert all_terms.count() == 300_001 and to_sorted_rows(
        all_terms.filter("term in ('five', 'four')"), "term"
    ) == [("five",)]

    model = sentiment.train(filler_df.union(rare_df), strength=1e-7)
    assert (
        to_sorted_rows(sentiment.predict(rare_df, model), "predicted")
        == [("positive",)] * 9
    )


def test_top_terms_are_empty_below_min_document_frequency(spark):
    examples_df = spark.createDataFrame(
        [("good", "positive"), ("bad", "negative")], "comment string, label string"
    )
    assert evaluation.get_top_weighted_terms(examples_df, 20).isEmpty()


def test_batch_scoring_returns_one_row_per_comment(spark, data, sample_dir, trained):
    scored = models.model_score_batch(spark, sample_dir, trained[0]).collect()
    assert sorted(row[:1] for row in scored) == to_sorted_rows(
        data.table("video_comments").select("comment_id").distinct()
    )
    for row in scored:
        if row.is_scored:
            assert row[f"p_{row.sentiment}"] == max(row[3:]) and sum(
                row[3:]
            ) == pytest.approx(1)
    assert all(
        sum(row.sentiment == label for row in scored) > 0.1 * len(scored)
        for label in LABELS
    )


def test_model_and_lexicon_mostly_agree(spark, sample_dir, trained):
    for row in models.model_vs_lexicon(spark, sample_dir, trained[0]).collect():
        assert row.model_positive + row.model_negative + row.model_neutral == row.n
        assert row.agreement == row[f"model_{row.lexicon_label}"] / row.n
        assert row.lexicon_label == "neutral" or row.agreement > 0.6


def test_streaming_classification_matches_batch(
    spark, data, sample_dir, trained, tmp_path
):
    model = load_model(trained[0])
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    table = comments_table(spark, f"{tmp_path}/table")
    quarantine = quarantine_table(spark, f"{tmp_path}/aside")
    schedule = Schedule.once(f"{tmp_path}/progress")
    for _ in range(2):
        start_classification(
            data.stream("raw_messages"), model, topic, table, quarantine, schedule
        ).wait()

    decoded_df = decode_raw(data.table("raw_messages"))
    expected = to_sorted_rows(
        sentiment.classify(decoded_df.filter("status = 'ok'"), model),
        "message_id",
        "comment",
        "sentiment",
    )
    assert to_sorted_rows(table.read()) == expected
    published = [
        (row.message_id, json.loads(row.value)) for row in topic.read().collect()
    ]
    assert (
        sorted(
            (message_id, payload["comment"], payload["sentiment"])
            for message_id, payload in published
        )
        == expected
    )
    assert quarantine.read().count() == decoded_df.filter("status <> 'ok'").count()
    assert (
        to_sorted_rows(models.model_score_stream(spark, sample_dir, trained[0]))
        == expected
    )


def test_language_detector_is_accurate_and_deterministic(spark, data, sample_dir):
    predictions = to_sorted_rows(models.language_model(spark, sample_dir))
    assert (
        sum(label == predicted for _, label, predicted in predictions)
        / len(predictions)
        > 0.93
    )

    examples_df = language.filter_language_examples(data.table("labelled_comments"))
    retrained = language.train_detector(
        examples_df.filter("NOT is_test").repartition(7)
    )
    rerun_df = language.predict_language(examples_df.filter("is_test"), retrained)
    assert (
        to_sorted_rows(rerun_df, "example_id", "language", "predicted") == predictions
    )


def test_detector_fallback_resolves_most_unknown_languages(spark, sample_dir):
    totals = models.language_fallback(spark, sample_dir).groupBy().sum().first()
    _, unknown_count, correct_by_rules, correct_with_detector = totals
    assert correct_with_detector - correct_by_rules > unknown_count / 2 > 0


def test_enrichment_falls_back_to_detector_only_when_rules_fail(spark, vocabulary):
    examples_df = spark.createDataFrame(
        [("bueno malo", "es"), ("oven song", "en")], "comment string, language string"
    )
    plugins = Plugins(
        detector=partial(
            language.with_fallback, detector=language.train_detector(examples_df)
        )
    )
    df = make_indexed_df(
        spark, ["¡Bueno!", "the bueno", "好看好看"], "text"
    ).withColumn("comment", lit("kept"))
    assert in_order(
        enrich(df, vocabulary, "text", plugins),
        "country",
        "translated_comment",
        "comment",
    ) == [
        ("Spain", "Good!", "kept"),
        ("United States", "the bueno", "kept"),
        ("Unknown", "好看好看", "kept"),
    ]


def test_detector_identifies_only_scripts_seen_in_training(spark, vocabulary):
    examples_df = spark.createDataFrame(
        [("यह गाना", "hi"), ("这首歌", "zh"), ("the song", "en")],
        "comment string, language string",
    )
    plugins = Plugins(
        detector=partial(
            language.with_fallback, detector=language.train_detector(examples_df)
        )
    )
    df = make_indexed_df(
        spark, ["गाना गाना", "好歌好歌", "좋은 노래 www.example.org", "the song"]
    )
    assert in_order(
        enrich(df, vocabulary, plugins=plugins), "language", "by_detector"
    ) == [
        ("hi", True),
        ("zh", True),
        ("unknown", True),
        ("en", False),
    ]


def test_suggestions_for_masked_categories_outperform_random_baseline(
    spark, data, sample_dir, tmp_path
):
    videos_df = data.table("videos").dropna(subset=["category"])
    is_masked = col("video_id") % 3 == 0
    videos_df.withColumn("category", when(~is_masked, col("category"))).write.parquet(
        f"{tmp_path}/videos.parquet"
    )
    for name in ("stored_results", "language_words"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sample_dir}/{name}.parquet")
    rows = (
        models.category_suggestions(spark, str(tmp_path))
        .join(videos_df, "video_id")
        .collect()
    )
    assert sorted(row[:1] for row in rows) == to_sorted_rows(
        videos_df.filter(is_masked), "video_id"
    )
    assert all(
        (row.suggested is None) == (row.reason is not None) == (row.confidence is None)
        for row in rows
    )

    suggested = [row for row in rows if row.suggested]
    assert len(suggested) > 0.5 * len(rows) and all(
        0 < row.confidence <= 1 for row in suggested
    )
    assert (
        sum(row.suggested == row.category for row in suggested) / len(suggested)
        > 4 / 12
    )


def test_category_discovery_assigns_every_video_with_large_vocabulary(spark):
    # Generate 8,000 topics, each with three videos and three unique terms.
    text_expr = "concat_ws(' ', concat('a', id div 3), concat('b', id div 3), concat('c', id div 3))"
    results_df = spark.range(24_000).selectExpr(
        "id video_id", f"explode(array_repeat({text_expr}, 3)) translated_comment"
    )
    assert (
        categories.discover_categories(
            results_df, spark.sql("SELECT 'the' AS word"), k=2
        ).count()
        == 24_000
    )


def test_category_discovery_recovers_synthetic_topics(spark):
    topic_terms = [
        ["oven", "dough", "flour"],
        ["goal", "striker", "offside"],
        ["chord", "guitar", "chorus"],
    ]
    rng = random.Random(4)
    common_words = "the great awful video thanks really watch again love hate".split()
    rows = [
        (
            video_id,
            " ".join(
                [*rng.sample(common_words, 4), rng.choice(topic_terms[video_id % 3])]
            ),
            "positive",
        )
        for video_id in range(30)
        for _ in range(400 if video_id == 0 else 20)
    ]
    rows += [
        (None, "oven dough", None),
        (77, None, "negative"),
        (78, "great video", "neutral"),
    ]
    results_df = spark.createDataFrame(
        rows, "video_id bigint, translated_comment string, sentiment string"
    )

    categories_df = categories.discover_categories(
        results_df, spark.sql("SELECT 'the' AS word"), k=3
    )
    terms_by_video = {
        video_id: set(name.split(" / "))
        for video_id, name in to_sorted_rows(categories_df)
    }
    assert terms_by_video == {
        video_id: set(topic_terms[video_id % 3]) for video_id in range(30)
    }
    report_df = categories.category_sentiment(results_df, categories_df)
    assert report_df.agg(F.sum("n")).first()[0] == len(rows)
    assert to_sorted_rows(
        report_df.filter(col("category") == categories.UNCATEGORIZED), "videos", "n"
    ) == [(2, 3)]


def test_category_report_counts_every_comment(spark, sample_dir, empty_dir):
    [(comment_count,)] = to_sorted_rows(
        run_sql("SELECT count(DISTINCT comment_id) FROM stored_results", sample_dir)
    )
    report = models.comment_categories(spark, sample_dir).collect()
    assert len(report) > 5 and sum(row.n for row in report) == comment_count
    assert models.comment_categories(spark, empty_dir).isEmpty()
    assert models.category_suggestions(spark, empty_dir).isEmpty()
