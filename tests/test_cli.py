"""End-to-end tests for the CLI commands."""

from __future__ import annotations

import json
import os
import signal
import threading
import time
from collections.abc import Callable

import pytest

from commentlens import cli
from commentlens.operators import messages as M
from commentlens.plans import ingest_sql, reports_sql, stages_sql
from commentlens.plans.catalog import get_named_queries
from commentlens.sources import schemas
from commentlens.sources.commits import Commit
from commentlens.sources.topics import FolderTopic, KafkaTopic
from commentlens.stores.dashboard import Dashboard
from commentlens.stores.tables import (
    comments_table,
    current_results_table,
    results_log_table,
)
from tests.comparing import assert_matches_sql, to_sorted_rows, run_sql


@pytest.fixture
def run(spark, awkward_dir, tmp_path, capsys) -> Callable[[str], dict]:
    """Run a CLI command, expanding ``@`` to the test's temp directory and ``%`` to the data directory."""

    def run_command(command: str) -> dict:
        args = command.split()
        cli.main(
            [
                arg.replace("@", f"{tmp_path}/").replace("%", f"{awkward_dir}/")
                for arg in args
            ]
        )
        last_line = capsys.readouterr().out.strip().rpartition("\n")[2]
        return json.loads(last_line) if last_line.startswith("{") else {}

    return run_command


@pytest.fixture
def drain(run) -> Callable[[str], dict]:
    """Run a streaming command over all available input, using a per-command checkpoint."""
    return lambda command: run(
        f"{command} --checkpoint @progress/{command.split()[0]} --once"
    )


def test_json_pages_to_stored_results_with_starter_vocabulary(
    spark, run, drain, tmp_path
):
    # These comments are synthetic test data.
    texts = [
        "This is really great 👍",
        "I do not love it, awful",
        "Hola, este es un vídeo de Colombia",
        "👍",
        None,
    ]
    items = [
        {
            "id": str(position),
            "snippet": {"topLevelComment": {"snippet": {"textDisplay": text}}},
        }
        for position, text in enumerate(texts)
    ]
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "1.json").write_text(
        json.dumps({"page_id": 1, "video_id": 5, "items": items})
    )
    assert run("starter-vocabulary --output @words")["emoji_names"] > 2000

    page_args = "--pages @pages --page-format json --vocabulary @words"
    assert drain(f"ingest-pages {page_args} --topic @raw --quarantine @q1") == {
        "sent": 4,
        "failed": 1,
    }
    assert drain("deduplicate --source @raw --topic @unique --logged") == {"written": 4}
    run("show --holding batches --table @unique --output @batches")
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/batches"), "delivered") == [
        (4,)
    ]
    enrich_counts = drain(
        "enrich --source @unique --vocabulary @words --topic @enriched --quarantine @q2"
    )
    assert enrich_counts == {"published": 3, "rejected": 1}
    assert (
        drain("score --source @enriched --vocabulary @words --topic @scored --tap raw")[
            "raw"
        ]
        == 3
    )
    drain(
        "store --source @scored --member original_comment --table @stored --quarantine @q3"
    )
    stored_rows = to_sorted_rows(comments_table(spark, f"{tmp_path}/stored").read())
    assert [label for _, _, label in stored_rows] == ["positive", "negative", "neutral"]
    assert drain("monitor --kind sentiment --source @scored --table @counts")

    drain(
        "upsert --source @enriched --vocabulary @words --table @current --quarantine @q4"
    )
    current_df = current_results_table(spark, f"{tmp_path}/current").read()
    assert to_sorted_rows(current_df, "position", "language", "country")[2] == (
        2,
        "es",
        "Colombia",
    )

    backend_args = "--backend commentlens.examples:word_reversing_backend --memo @memo"
    chain_command = (
        f"chain {page_args} {backend_args} --table @results --quarantine @q5"
    )
    stage_counts = {
        "threads": 5,
        "ingested": 4,
        "cleaned": 3,
        "translated": 3,
        "translation_failures": 0,
    }
    assert drain(chain_command) == {**stage_counts, "stored": 3, "rejected": 2}
    assert drain(chain_command) == {}
    results_df = results_log_table(spark, f"{tmp_path}/results").read()
    assert to_sorted_rows(results_df, "position", "translated_comment")[2] == (
        2,
        "colombia de vídeo un es este hola!",
    )
    assert drain("monitor --kind videos --source @results --table @totals") == {
        "changed": 3
    }
    run("show --holding videos --table @totals --output @per-video")
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/per-video")) == [
        (5, 1, 1, 1, 0, 0)
    ]


def test_csv_to_trained_model_and_predictions(spark, run, drain, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.csv").write_text(
        "comment,sentiment\n" + "great,positive\nawful,negative\n" * 5 + "odd\n"
    )
    train_metrics = run("train --examples @files --csv --model @model")
    assert train_metrics == {"usable": 10, "no_comment": 1, "held_out_accuracy": None}
    ingest_counts = drain(
        "ingest-csv --files @files --topic @raw --quarantine @q1 --ledger @ledger"
    )
    assert ingest_counts == {"sent": 10, "failed": 1}
    run("show --holding deliveries --table @ledger --output @sent")
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/sent"), "outcome", "n") == [
        ("delivered", 10),
        ("malformed", 1),
    ]
    drain(
        "classify --source @raw --model @model --topic @scored --table @table --quarantine @q2"
    )
    labels = to_sorted_rows(
        comments_table(spark, f"{tmp_path}/table").read(), "comment", "sentiment"
    )
    assert set(labels) == {("great", "positive"), ("awful", "negative")}
    drain(
        "store --source @scored --connector json --option path=@json --table t --quarantine @q3"
    )
    assert to_sorted_rows(spark.read.json(f"{tmp_path}/json")) == labels
    run(
        "show --holding comments --connector json --option path=@json --table t --output @export"
    )
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/export")) == labels

    table_args = "--connector json --option path=@classified --table t"
    assert (
        drain(
            f"csv-to-results --files @files --model @model --folder @chain {table_args}"
        )["written"]
        == 10
    )
    (tmp_path / "files" / "b.csv").write_text(
        "comment,sentiment\nodd\nawful,\nok,Mixed\n"
    )
    assert (
        drain(
            f"csv-to-results --files @files --model @model --folder @chain {table_args}"
        )["written"]
        == 2
    )
    run(f"show --holding classified {table_args} --output @all")
    classified_df = spark.read.parquet(f"{tmp_path}/all")
    new_rows = to_sorted_rows(
        classified_df.filter("endswith(source_file, 'b.csv')").drop("source_file")
    )
    assert classified_df.count() == 12 and new_rows == [
        (2, "awful", None, "negative"),
        (3, "ok", "Mixed", "unknown"),
    ]


def test_enrich_with_trained_detector(run, drain):
    assert (
        0
        < run("train-detector --examples %labelled_comments.parquet --model @detector")[
            "held_out_accuracy"
        ]
        < 1
    )
    command = "enrich --source %raw_messages.parquet --vocabulary % --detector @detector --topic @out --quarantine @q"
    assert drain(command)["published"] > 0


def test_streaming_job_stops_gracefully_on_sigint(spark, run, tmp_path):
    def interrupt_after_first_batch():
        deadline = time.monotonic() + 60
        while (
            not (tmp_path / "progress/commits/0").exists()
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        os.kill(os.getpid(), signal.SIGINT)

    threading.Thread(target=interrupt_after_first_batch, daemon=True).start()
    counts = run(
        "store --source %raw_messages.parquet --table @table --quarantine @q --checkpoint @progress"
    )
    assert (
        counts["stored"]
        == comments_table(spark, f"{tmp_path}/table").read().count()
        > 0
    )
    assert not spark.streams.active


def test_upsert_into_existing_results_across_two_runs(
    spark, run, drain, awkward_dir, tmp_path
):
    source_args = "--source %enriched_messages.parquet --results %stored_results.parquet --vocabulary %"
    command = f"upsert {source_args} --table @current --quarantine @q --log @log"
    stored_count = drain(command)["stored"]
    assert drain(command) == {}
    assert (
        run("dashboard --results @log --videos %videos.parquet --table @board")[
            "changed"
        ]
        == stored_count
        > 0
    )
    assert (
        len(run("compact --holding current-results --table @current")["superseded"])
        == 1
    )
    current_df = (
        current_results_table(spark, f"{tmp_path}/current")
        .read()
        .select("comment_id", "comment", "sentiment")
    )
    expected_sql = f"SELECT comment_id, comment, sentiment FROM ({stages_sql.UPSERTED_RESULTS_SQL})"
    assert_matches_sql(current_df, expected_sql, awkward_dir)


def test_publish_named_load_is_idempotent_and_reports_correct_totals(run, awkward_dir):
    command = "publish --comments %video_comments.parquet --topic @raw --quarantine @q --load monday --max-bytes 4000"
    totals_sql = f"SELECT sum(delivered) sent, sum(skipped) skipped, sum(failed) failed FROM ({ingest_sql.DELIVERIES_SQL})"
    [expected] = run_sql(totals_sql, awkward_dir).to_pylist()
    assert run(command) == expected and min(expected.values()) > 0
    assert run(command) == {"sent": 0, "skipped": 0, "failed": 0}


def test_custom_scorer_and_pages_to_dashboard_pipeline(drain):
    scorer_args = "--scorer commentlens.examples:keyword_scorer"
    counts = drain(
        f"score --source %enriched_messages.parquet {scorer_args} --topic @scored"
    )
    assert (
        counts["scored"] + counts["skipped"] + counts["failed"]
        == counts["published"]
        > 0
    )
    source_args = (
        "--pages %thread_pages.parquet --vocabulary % --videos %videos.parquet"
    )
    assert drain(f"pages-to-dashboard {source_args} --folder @board")["changed"] > 0


def test_dashboard_refreshes_incrementally(spark, run, awkward_dir, tmp_path):
    for date_filter in ("--cutoff 2025-04-01", "--since 2025-04-01"):
        counts = run(
            f"dashboard --results %stored_results.parquet --videos %videos.parquet --table @board {date_filter}"
        )
        assert counts["changed"] > 0
    assert_matches_sql(
        Dashboard(spark, f"{tmp_path}/board").summary().drop("likes"),
        reports_sql.DASHBOARD_SUMMARY_SQL,
        awkward_dir,
    )
    run("show --holding sentiment_over_time --table @board --output @view")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/view").drop("likes"),
        reports_sql.DAILY_SENTIMENT_SQL,
        awkward_dir,
    )


def test_merged_threads_can_be_exported(spark, run, awkward_dir, tmp_path):
    assert (
        run("merge-threads --pages %thread_pages.parquet --table @threads")["threads"]
        > 0
    )
    run("show --holding threads --table @threads --output @export")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/export"),
        ingest_sql.CURRENT_THREADS_SQL,
        awkward_dir,
    )


def test_monitor_and_leaderboard_accept_table_sources(drain):
    assert drain("monitor --kind videos --source %stored_results.parquet --table @t1")[
        "changed"
    ]
    source_args = (
        "--source %enriched_messages.parquet --vocabulary % --videos %videos.parquet"
    )
    assert drain(f"leaderboard {source_args} --table @t2")["ranked"]


def test_runs_query_by_name(spark, run, awkward_dir, tmp_path):
    run("query --name volume_trend --data % --output @volume")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/volume"),
        reports_sql.DAILY_VOLUME_SQL,
        awkward_dir,
    )
    with pytest.raises(SystemExit, match="no query"):
        run("query --name nonsense --data %")


def test_queries_command_lists_all_named_queries(capsys):
    cli.main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_named_queries())


def test_default_trigger_interval_is_ten_seconds():
    command = "score --source a --vocabulary b --topic c --checkpoint d"
    assert cli.build_parser().parse_args(command.split()).interval == "10 seconds"


def test_open_topic_parses_kafka_uri(spark):
    topic = cli.open_topic(
        spark, "kafka://a.example:9092,b.example:9092/raw?failOnDataLoss=false"
    )
    assert topic == KafkaTopic(
        spark, "a.example:9092,b.example:9092", "raw", {"failOnDataLoss": "false"}
    )


def test_dataset_export_to_evaluated_model_version(run, drain):
    record_count = run(
        "export-dataset --comments %video_comments.parquet --vocabulary % --file @dataset.csv"
    )["records"]
    assert (
        drain(
            "ingest-csv --files @dataset.csv --dataset --topic @training --quarantine @q1"
        )["sent"]
        == record_count
        > 0
    )
    train_counts = drain("learn --source @training --folder @model --quarantine @q2")
    assert train_counts["learnt"] + train_counts["rejected"] == record_count
    [version] = run(
        "compare-versions --folder @model --examples %labelled_comments.parquet"
    )["versions"]
    assert (
        version["n_learnt"] == train_counts["learnt"] > 0
        and 0 <= version["accuracy"] <= 1
    )


def test_score_with_commit_log(spark, awkward_dir, drain, tmp_path):
    spark.read.parquet(f"{awkward_dir}/enriched_messages.parquet").write.parquet(
        f"{tmp_path}/enriched"
    )
    counts = drain("score --source @enriched --vocabulary % --topic @scored --logged")
    assert 0 < spark.read.parquet(f"{tmp_path}/scored").count() in counts.values()


def test_live_dashboard_processes_each_write_once(drain):
    command = "live-dashboard --results %stored_results.parquet --videos %videos.parquet --table @board"
    assert any(drain(command).values())
    assert not any(drain(command).values())


def test_translation_cache_persists_across_stream_restarts(spark, run, drain, tmp_path):
    # These comments are synthetic test data.
    pairs = [
        (pair_id, "es", "Hola mundo", "Hello world", pair_id == 0)
        for pair_id in range(6)
    ]
    spark.createDataFrame(pairs, schemas.TABLES["translation_pairs"]).write.parquet(
        f"{tmp_path}/pairs"
    )
    run("train-translator --pairs @pairs --vocabulary % --model @translator")
    path_args = "--source @foreign --translator @translator --memo @memo --topic @english --quarantine @q"
    source = FolderTopic(spark, f"{tmp_path}/foreign")
    schema = "message_id bigint, comment string, language string"
    for batch in (
        [(1, "Hola, mundo!", "es"), (2, "12", "es")],
        [(3, "hola MUNDO", "es"), (4, None, "es")],
    ):
        source.write(
            M.encode(spark.createDataFrame(batch, schema), "comment", "language"),
            Commit(),
        )
        counts = drain(f"translate {path_args} --vocabulary %")
        assert (counts["published"], counts["rejected"]) == (1, 1)

    published_df = M.decode_json_fields(
        FolderTopic(spark, f"{tmp_path}/english").read(), "translation", "from_memo"
    )
    first, second = published_df.orderBy("message_id").collect()
    assert first.translation == second.translation and (
        first.from_memo,
        second.from_memo,
    ) == ("false", "true")
