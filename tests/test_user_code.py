"""Tests for user-supplied scorers and translation backends."""

from __future__ import annotations

from functools import partial

from pyspark.sql.functions import lit

from commentlens.operators.enrichment import Plugins, enrich_with_drop_reason
from commentlens.operators.scoring import with_custom_sentiment
from commentlens.operators.translation import (
    drop_short_translations,
    with_backend_translation,
)
from tests.building import in_order, make_indexed_df


def test_custom_scorer_failures_are_isolated_per_row(spark):
    def scorer(text):
        return {
            " fine ": "positive",
            "number": 7,
            "nothing": None,
            "surrogate": "\ud800",
        }[text]

    texts = [
        " fine ",
        "raises",
        "number",
        "surrogate",
        "nothing",
        " ab ",
        None,
        " fine ",
    ]
    scored_df = with_custom_sentiment(make_indexed_df(spark, texts).coalesce(1), scorer)
    assert in_order(scored_df, "sentiment", "status") == [
        ("positive", "scored"),
        *[("unknown", "failed")] * 3,
        ("unknown", "scored"),
        *[("unknown", "skipped")] * 2,
        ("positive", "scored"),
    ]


def test_backend_translations_are_kept_verbatim_unless_too_short(spark):
    def backend(text, language):
        return {
            "good": "Very good!",
            "short": "ok",
            "empty": "",
            "none": None,
            "padded": " a ",
        }[text]

    texts = ["good", "short", "empty", "none", "padded", "raises"]
    df = make_indexed_df(spark, texts, "cleaned_comment").withColumn(
        "language", lit("es")
    )
    filtered_df = drop_short_translations(with_backend_translation(df, backend))
    assert in_order(filtered_df, "translated_comment", "status") == [
        ("Very good!", "translated"),
        (" a ", "translated"),
        ("raises", "failed"),
    ]


def test_backend_is_called_once_per_non_english_comment_only(
    spark, vocabulary, tmp_path
):
    call_log_path = tmp_path / "calls"

    def backend(text, language):
        with call_log_path.open("a") as call_log:
            call_log.write(f"{language} {text}\n")
        return "very good"

    df = make_indexed_df(
        spark, ["¡Muy bueno!", "the song", "oven", "el!!", "Это плохо"]
    )
    enriched_df = enrich_with_drop_reason(
        df,
        vocabulary,
        plugins=Plugins(partial(with_backend_translation, backend=backend)),
    )
    translations = in_order(enriched_df.filter("reason IS NULL"), "translated_comment")
    assert translations == ["very good", "the song", "oven", "very good"]
    assert sorted(call_log_path.read_text().splitlines()) == [
        "es muy bueno",
        "ru это плохо",
    ]
