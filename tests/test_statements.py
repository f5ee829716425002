"""Tests that every deterministic query matches its reference SQL statement."""

from __future__ import annotations

import pytest

from commentlens.plans import (
    datasets,
    datasets_sql,
    enrichment,
    enrichment_sql,
    ingest,
    ingest_sql,
    messages,
    messages_sql,
    monitors,
    monitors_sql,
    reports,
    reports_sql,
    scoring,
    scoring_sql,
    stages,
    stages_sql,
    text,
    text_sql,
)
from tests.comparing import assert_matches_sql

SQL_EQUIVALENCE_CASES = [
    (ingest.thread_flatten, ingest_sql.FLAT_THREADS_SQL),
    (ingest.pages_to_results, ingest_sql.PAGE_RESULTS_SQL),
    (ingest.pages_to_dashboard, ingest_sql.PAGE_DASHBOARD_SQL),
    (ingest.thread_snapshot_merge, ingest_sql.CURRENT_THREADS_SQL),
    (ingest.page_chain_walk, ingest_sql.PAGE_CHAINS_SQL),
    (ingest.topic_publish, ingest_sql.PUBLISHED_COMMENTS_SQL),
    (ingest.delivery_counts, ingest_sql.DELIVERIES_SQL),
    (datasets.csv_dataset_feed, datasets_sql.DATASET_RECORDS_SQL),
    (messages.envelope_project, messages_sql.ENVELOPES_AS_TEXT_SQL),
    (messages.decode_raw, messages_sql.DECODED_RAW_SQL),
    (messages.decode_enriched, messages_sql.DECODED_ENRICHED_SQL),
    (messages.store_project, messages_sql.STORED_COMMENTS_SQL),
    (messages.topic_offset_gaps, messages_sql.OFFSET_GAPS_SQL),
    (messages.topic_read, messages_sql.TOPIC_AS_TEXT_SQL),
    (messages.topic_write, messages_sql.PUBLISHED_WRITES_SQL),
    (messages.table_write, messages_sql.INSERTED_COMMENTS_SQL),
    (text.filter_blank, text_sql.NON_BLANK_COMMENTS_SQL),
    (text.emoji_strip, text_sql.WITHOUT_EMOJI_SQL),
    (text.emoji_name, text_sql.NAMED_EMOJI_SQL),
    (text.url_strip, text_sql.WITHOUT_URLS_SQL),
    (text.symbol_strip, text_sql.WITHOUT_SYMBOLS_SQL),
    (text.normalize_text, text_sql.NORMALIZED_COMMENTS_SQL),
    (text.filter_low_content, text_sql.COMMENTS_WITH_CONTENT_SQL),
    (text.clean_comments, text_sql.CLEANED_COMMENTS_SQL),
    (text.clean_step_effects, text_sql.CLEANING_EFFECTS_SQL),
    (enrichment.language_id, enrichment_sql.LANGUAGES_SQL),
    (enrichment.country_infer, enrichment_sql.COUNTRIES_SQL),
    (enrichment.translate_text, enrichment_sql.GLOSSARY_TRANSLATIONS_SQL),
    (enrichment.filter_translation, enrichment_sql.TRANSLATION_VERDICTS_SQL),
    (enrichment.translate_backend, enrichment_sql.BACKEND_TRANSLATIONS_SQL),
    (enrichment.translate_memo, enrichment_sql.TRANSLATION_MEMO_SQL),
    (enrichment.enrich_comments, enrichment_sql.ENRICHED_COMMENTS_SQL),
    (enrichment.enrich_funnel, enrichment_sql.ENRICHMENT_FUNNEL_SQL),
    (enrichment.glossary_gaps, enrichment_sql.GLOSSARY_GAPS_SQL),
    (enrichment.enriched_topic_audit, enrichment_sql.RULE_VIOLATIONS_SQL),
    (scoring.polarity_score, scoring_sql.POLARITIES_SQL),
    (scoring.sentiment_label, scoring_sql.LABELS_SQL),
    (scoring.custom_scorer, scoring_sql.PUNCTUATION_LABELS_SQL),
    (scoring.daily_sentiment_from_text, scoring_sql.DAILY_TEXT_SENTIMENT_SQL),
    (scoring.lexicon_vs_labels, scoring_sql.CONFUSION_SQL),
    (scoring.threshold_sweep, scoring_sql.THRESHOLD_ACCURACY_SQL),
    (scoring.enrichment_label_effect, scoring_sql.VARIANT_LABELS_SQL),
    (scoring.rescore_results, scoring_sql.CHANGED_LABELS_SQL),
    (scoring.lexicon_expand, scoring_sql.PROPOSED_POLARITIES_SQL),
    (stages.stream_enrich, stages_sql.ENRICHED_MESSAGES_SQL),
    (stages.reject_records, stages_sql.REJECTED_MESSAGES_SQL),
    (stages.stream_score, stages_sql.SCORED_MESSAGES_SQL),
    (stages.stream_tap, stages_sql.TAPPED_MESSAGES_SQL),
    (stages.stream_store, messages_sql.STORED_COMMENTS_SQL),
    (stages.store_upsert_by_text, stages_sql.COMMENTS_BY_TEXT_SQL),
    (stages.results_upsert, stages_sql.UPSERTED_RESULTS_SQL),
    (stages.stream_dedup, stages_sql.DEDUPLICATED_MESSAGES_SQL),
    (stages.stream_logged_totals, stages_sql.LOGGED_TOTALS_SQL),
    (monitors.stream_sentiment_windows, monitors_sql.HOURLY_SENTIMENT_SQL),
    (monitors.stream_volume_sliding, monitors_sql.SLIDING_TRAFFIC_SQL),
    (monitors.stream_negative_alerts, monitors_sql.NEGATIVE_ALERTS_SQL),
    (monitors.stream_comment_bursts, monitors_sql.COMMENT_BURSTS_SQL),
    (monitors.stream_late_comments, monitors_sql.LATE_WRITES_SQL),
    (monitors.stream_video_totals, monitors_sql.VIDEO_TOTALS_SQL),
    (monitors.stream_top_categories, monitors_sql.WEEKLY_LEADERS_SQL),
    (reports.results_scan, reports_sql.CURRENT_RESULTS_SQL),
    (reports.sentiment_over_time, reports_sql.DAILY_SENTIMENT_SQL),
    (reports.top_categories, reports_sql.LEADING_CATEGORIES_SQL),
    (reports.volume_trend, reports_sql.DAILY_VOLUME_SQL),
    (reports.dashboard_refresh, reports_sql.DASHBOARD_SUMMARY_SQL),
    (reports.sentiment_by_country, reports_sql.COUNTRY_BREAKDOWN_SQL),
    (reports.video_scorecard, reports_sql.VIDEO_SCORECARDS_SQL),
    (reports.rolling_net_sentiment, reports_sql.MOVING_NET_SENTIMENT_SQL),
    (reports.negative_spikes, reports_sql.NEGATIVE_SPIKES_SQL),
    (reports.top_comments, reports_sql.MOST_LIKED_SQL),
    (reports.top_terms_by_sentiment, reports_sql.DISTINGUISHING_TERMS_SQL),
    (reports.sentiment_by_video_age, reports_sql.SENTIMENT_BY_AGE_SQL),
]


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir", "sample_dir"])
@pytest.mark.parametrize(
    ("query", "statement"),
    SQL_EQUIVALENCE_CASES,
    ids=[query.__name__ for query, _ in SQL_EQUIVALENCE_CASES],
)
def test_query_matches_reference_sql(spark, request, query, statement, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), statement, data_dir)
