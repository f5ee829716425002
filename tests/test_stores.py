"""Tests for tables maintained by incremental loads."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from commentlens.operators.translation import with_backend_translation
from commentlens.plans import ingest_sql, reports_sql, scoring_sql
from commentlens.sources.commits import Commit
from commentlens.sources.data_folder import DataFolder
from commentlens.sources.tables import KeyedTable
from commentlens.stores import memo as memo_module
from commentlens.stores.dashboard import Dashboard
from commentlens.stores.memo import TranslationMemo
from commentlens.stores.results import ResultsBackfill
from commentlens.stores.threads import ThreadStore
from tests.comparing import assert_matches_sql, to_sorted_rows, run_sql


@pytest.fixture
def data(spark, awkward_dir) -> DataFolder:
    return DataFolder(spark, awkward_dir)


def test_dashboard_refresh_is_order_independent_and_idempotent(
    spark, data, awkward_dir, tmp_path
):
    writes_df = data.table("stored_results")
    videos_df = data.table("videos")
    dashboard = Dashboard(spark, str(tmp_path))
    for batch_index in (2, 0, 1):
        assert (
            dashboard.refresh(
                writes_df.filter(col("write_id") % 3 == batch_index), videos_df
            )
            > 0
        )
    assert dashboard.refresh(writes_df, videos_df) == 0
    dashboard.publish_views()

    assert_matches_sql(
        dashboard.summary().drop("likes"),
        reports_sql.DASHBOARD_SUMMARY_SQL,
        awkward_dir,
    )
    assert_matches_sql(
        dashboard.view("sentiment_over_time").drop("likes"),
        reports_sql.DAILY_SENTIMENT_SQL,
        awkward_dir,
    )
    daily_volume = dashboard.view("volume_trend").orderBy("day").collect()
    assert (
        sum(row.change or 0 for row in daily_volume)
        == daily_volume[-1].n - daily_volume[0].n
    )
    top_categories_df = dashboard.view("top_categories").filter("rank = 1")
    assert to_sorted_rows(top_categories_df, "sentiment", "category") == [
        ("negative", "Music"),
        ("positive", "Music"),
    ]


def test_dashboard_recovers_from_crash_between_ledger_and_summary_writes(
    spark, data, awkward_dir, tmp_path, monkeypatch
):
    writes_df = data.table("stored_results")
    videos_df = data.table("videos")
    dashboard = Dashboard(spark, str(tmp_path))
    original_upsert = KeyedTable.upsert

    def fail_on_summary_upsert(table, df, commit):
        if "n" in df.columns:
            raise OSError("crash")
        return original_upsert(table, df, commit)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(KeyedTable, "upsert", fail_on_summary_upsert)
        dashboard.refresh(writes_df.filter("write_id < 300"), videos_df)
    dashboard.refresh(writes_df.filter("write_id >= 300"), videos_df)
    assert_matches_sql(
        dashboard.summary().drop("likes"),
        reports_sql.DASHBOARD_SUMMARY_SQL,
        awkward_dir,
    )


def test_updated_comment_is_retracted_from_previous_category(spark, tmp_path):
    dashboard = Dashboard(spark, str(tmp_path))
    for write_id, category in enumerate(["Music", "News"]):
        base_df = spark.sql(
            f"SELECT {write_id}L write_id, 1L comment_id, 1L video_id, now() ts, 'positive' sentiment"
        )
        write_df = base_df.selectExpr("*", "ts stored_at", "write_id + 5 like_count")
        dashboard.refresh(
            write_df, spark.sql(f"SELECT 1L video_id, '{category}' category")
        )
    assert to_sorted_rows(dashboard.summary(), "category", "n", "likes") == [
        ("News", 1, 6)
    ]


def test_dashboard_refresh_rejects_null_write_ids(spark, data, tmp_path):
    writes_df = data.table("stored_results").withColumn(
        "write_id", lit(None).cast("long")
    )
    with pytest.raises(Exception, match="no write_id"):
        Dashboard(spark, str(tmp_path)).refresh(writes_df, data.table("videos"))


def test_thread_merge_is_idempotent_and_independent_of_batching(
    spark, data, awkward_dir, tmp_path
):
    pages_df = data.table("thread_pages")
    store = ThreadStore(spark, str(tmp_path))
    for batch_index in (1, 2, 0, 2):
        store.merge(pages_df.filter(col("page_id") % 3 == batch_index))
    assert_matches_sql(store.read(), ingest_sql.CURRENT_THREADS_SQL, awkward_dir)


def test_backfill_updates_only_labels_and_is_idempotent(
    spark, data, awkward_dir, vocabulary, tmp_path
):
    backfill = ResultsBackfill(spark, str(tmp_path))
    backfill.load(data.table("stored_results"))
    non_label_cols = [name for name in backfill.read().columns if name != "sentiment"]
    original_rows = to_sorted_rows(backfill.read(), *non_label_cols)

    assert_matches_sql(
        backfill.rescore(vocabulary.lexicon),
        scoring_sql.CHANGED_LABELS_SQL,
        awkward_dir,
    )
    assert to_sorted_rows(backfill.read(), *non_label_cols) == original_rows
    backfill.load(data.table("stored_results"))
    assert backfill.rescore(vocabulary.lexicon).isEmpty()
    expected_labels = run_sql(
        scoring_sql.with_polarity(reports_sql.RESULTS, "translated_comment"),
        awkward_dir,
    )
    assert to_sorted_rows(backfill.read(), "comment_id", "sentiment") == to_sorted_rows(
        expected_labels, "comment_id", "scored"
    )


def test_translation_cache_does_not_double_count_replayed_batch(spark, tmp_path):
    cache = TranslationMemo(
        spark, str(tmp_path), lambda df: df.withColumn("translated_comment", lit("one"))
    )
    batch_df = spark.sql("SELECT 'es' language, 'uno' cleaned_comment")
    get_translator = cache.for_batches()
    for batch_id in ("0", "0", "1"):
        assert to_sorted_rows(
            get_translator(Commit(batch_id, "stream"))(batch_df), "translated_comment"
        ) == [("one",)]
    assert to_sorted_rows(cache.entries(), "first_run", "uses") == [(1, 2)]


def test_translation_cache_calls_backend_once_per_text_and_retries_failures(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(memo_module, "POPULAR_ENTRIES", 1)
    call_log = tmp_path / "calls"
    outage_flag = tmp_path / "outage"

    def fake_backend(text, language):
        with call_log.open("a") as log_file:
            log_file.write(f"{language} {text}\n")
        if text == "tres" and outage_flag.exists():
            raise ConnectionError
        return None if text == "nada" else f"{text.upper()} ({language})"

    cache = TranslationMemo(
        spark,
        f"{tmp_path}/memo",
        partial(with_backend_translation, backend=fake_backend),
    )
    texts = [("es", "uno")] * 9 + [
        ("fr", "uno"),
        ("es", "tres"),
        ("es", "nada"),
        ("en", "one"),
        ("es", None),
    ]
    df = spark.createDataFrame(texts, "language string, cleaned_comment string")
    outage_flag.touch()
    first_run = [row.translated_comment for row in cache.translate(df).collect()]
    outage_flag.unlink()
    cache.translate(df, Commit("second"))
    second_run = [
        row.translated_comment
        for row in cache.translate(df, Commit("second")).collect()
    ]

    expected_in_both = ["UNO (es)"] * 9 + ["UNO (fr)", None, "one", None]
    assert sorted(first_run, key=str) == sorted([*expected_in_both, "tres"], key=str)
    assert sorted(second_run, key=str) == sorted(
        [*expected_in_both, "TRES (es)"], key=str
    )
    assert sorted(call_log.read_text().splitlines()) == [
        "es nada",
        "es tres",
        "es tres",
        "es uno",
        "fr uno",
    ]
    assert to_sorted_rows(
        cache.entries(), "language", "cleaned_comment", "first_run", "uses"
    ) == [
        ("es", "nada", 1, 2),
        ("es", "tres", 2, 2),
        ("es", "uno", 1, 18),
        ("fr", "uno", 1, 2),
    ]
