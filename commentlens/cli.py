"""Command-line interface with one subcommand per job. Each job prints a summary as one line of JSON."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import signal
import threading
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import Any
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, lit

from commentlens.ml import evaluation, language, sentiment, translation
from commentlens.ml.alignment import ALIGNMENT_BAND
from commentlens.ml.exchange import export_model, load_model
from commentlens.ml.online import LearningModel
from commentlens.operators.enrichment import Plugins
from commentlens.operators.messages import decode_enriched
from commentlens.operators.scoring import Scorer, with_outcome
from commentlens.operators.translation import Backend, with_backend_translation
from commentlens.operators.vocabulary import Vocabulary
from commentlens.plans.catalog import get_named_queries
from commentlens.session import build_session, materialize
from commentlens.sources import schemas
from commentlens.sources.commits import Commit, Sink
from commentlens.sources.csv_files import CsvFiles
from commentlens.sources.data_folder import DataFolder
from commentlens.sources.files import read_files, stream_files
from commentlens.sources.starter import write_starter_vocabulary
from commentlens.sources.tables import ConnectorTable, Console, KeyedTable
from commentlens.sources.topics import FolderTopic, KafkaTopic, Topic
from commentlens.stores import datasets, tables
from commentlens.stores.dashboard import VIEW_SCHEMAS, Dashboard
from commentlens.stores.deliveries import DeliveryLedger
from commentlens.stores.memo import TranslationMemo
from commentlens.stores.threads import ThreadStore
from commentlens.streaming import chains, ingest, learning, monitors, stages
from commentlens.streaming.live_dashboard import HORIZON, LiveDashboard
from commentlens.streaming.logged import LoggedTable
from commentlens.streaming.reconciliation import DEADLINE, Reconciliation
from commentlens.streaming.runner import (
    DEFAULT_INTERVAL,
    DEFAULT_WATERMARK_DELAY,
    Job,
    Schedule,
)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _duration(text: str) -> timedelta:
    units = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}
    if text[-1:] not in units:
        raise ValueError(text)
    return timedelta(**{units[text[-1]]: float(text[:-1])})


def _function(name: str) -> Callable[..., Any]:
    module, _, attribute = name.partition(":")
    return getattr(importlib.import_module(module), attribute)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_MONITORS = {
    "sentiment": monitors.SentimentWindows,
    "traffic": monitors.TrafficWindows,
    "alerts": monitors.NegativeAlerts,
    "bursts": monitors.CommentBursts,
    "late": monitors.DailyClose,
    "videos": monitors.VideoTotals,
}

# Factories for the tables that jobs maintain, keyed by the --holding value.
_TABLES = {
    "quarantine": tables.quarantine_table,
    "comments": tables.comments_table,
    "comments-by-text": tables.comments_by_text_table,
    "results": tables.results_log_table,
    "current-results": tables.current_results_table,
    "threads": ThreadStore,
    "leaderboard": monitors.CategoryLeaderboard,
    "deliveries": DeliveryLedger,
    "batches": lambda spark, path: LoggedTable(spark, path).batches,
    "reconciliation": Reconciliation,
    **_MONITORS,
}

# argparse settings for every command parameter. An option is required if its parameter has no default.
_OPTIONS: dict[str, dict[str, Any]] = {
    "source": {"help": "topic to read: a folder, or kafka://HOST:PORT/NAME"},
    "topic": {"help": "topic to publish to: a folder, or kafka://HOST:PORT/NAME"},
    "table": {"help": "folder of the table"},
    "quarantine": {"help": "folder of the table for rows that are turned down"},
    "vocabulary": {
        "help": "folder of emoji_names, language_words, glossary and lexicon"
    },
    "pages": {"help": "folder in which pages of the comment service land"},
    "page_format": {
        "help": "format of the landed pages",
        "choices": ["parquet", "json"],
    },
    "files": {"help": "a CSV file, or a folder in which such files arrive"},
    "file": {"help": "new CSV file to write"},
    "dataset": {
        "help": "the files have the four fields of export-dataset",
        "action": "store_true",
    },
    "comments": {"help": "Parquet table of landed comments"},
    "results": {"help": "Parquet write log of the results"},
    "videos": {"help": "Parquet table of videos"},
    "examples": {"help": "Parquet table of labelled comments"},
    "csv": {
        "help": "the examples are CSV files, all used for training",
        "action": "store_true",
    },
    "model": {"help": "folder of the exported model"},
    "load": {"help": "name of this load; repeating it sends nothing twice"},
    "max_bytes": {"help": "largest comment that the topic takes", "type": int},
    "backend": {
        "help": "translate with MODULE:FUNCTION instead of the glossary",
        "type": _function,
    },
    "memo": {"help": "folder of a memo that spares the backend repeated texts"},
    "detector": {
        "help": "folder of an exported language detector, for text that the rules cannot place"
    },
    "tap": {
        "help": "print messages at this point",
        "choices": stages.TAPS,
        "action": "append",
    },
    "tap_rows": {"help": "rows that a tap prints of each batch", "type": int},
    "scorer": {
        "help": "label with MODULE:FUNCTION instead of the lexicon",
        "type": _function,
    },
    "translator": {
        "help": "folder of an exported translator, to use instead of the glossary"
    },
    "pairs": {"help": "Parquet table of comments with their English translations"},
    "band": {
        "help": "words from the diagonal within which pairs are aligned; 0 for no limit",
        "type": int,
    },
    "max_languages": {"help": "most languages that the detector may have", "type": int},
    "log": {"help": "folder of a write log that also gets every result"},
    "by_time": {
        "help": "a comment's last stored write is current, as in a log of pages",
        "action": "store_true",
    },
    "folder": {"help": "folder under which the job keeps its topics and tables"},
    "member": {
        "help": "JSON member with the text; original_comment on the results topic"
    },
    "by_text": {"help": "keep one row per distinct text", "action": "store_true"},
    "connector": {
        "help": "reach the table through this Spark connector; --table is then its name"
    },
    "option": {
        "help": "KEY=VALUE for the connector",
        "type": _setting,
        "action": "append",
    },
    "kind": {"help": "what to watch", "choices": list(_MONITORS)},
    "holding": {
        "help": "what the table holds, or a dashboard view",
        "choices": [*_TABLES, *VIEW_SCHEMAS, "classified"],
    },
    "since": {
        "help": "take only writes stored at or after this time",
        "type": _instant,
    },
    "cutoff": {"help": "take only writes stored before this time", "type": _instant},
    "logged": {
        "help": "write the folder through Spark's commit log, and record each batch",
        "action": "store_true",
    },
    "preprocessed": {
        "help": "topic of enriched messages: a folder, or kafka://HOST:PORT/NAME"
    },
    "ledger": {"help": "folder of the record of deliveries"},
    "run": {
        "help": "number under which deliveries are recorded; keep it when restarting after a crash",
        "type": int,
    },
    "deadline": {
        "help": "time within which a message needs an outcome, such as 90m",
        "type": _duration,
    },
    "disorder": {
        "help": "how far a stream may depart from time order, such as 10m",
        "type": _duration,
    },
    "complete_until": {
        "help": "settle deadlines up to this time, although a stream is silent",
        "type": _instant,
    },
    "revisable_for": {
        "help": "time after posting in which a comment can be revised, such as 48h",
        "type": _duration,
    },
    "name": {"help": "the query, as listed by the queries command"},
    "data": {"help": "folder of the input tables"},
    "output": {"help": "new folder to write to"},
}


def ingest_pages(
    spark: SparkSession,
    schedule: Schedule,
    pages: str,
    vocabulary: str,
    topic: str,
    quarantine: str,
    page_format: str = "parquet",
    ledger: str | None = None,
    run: int = 1,
) -> Job:
    """Extract comments from landed pages, strip emoji, and publish them to the raw topic."""
    pages_df = stream_files(spark, pages, schemas.THREAD_PAGE, page_format)
    emoji = _vocabulary(spark, vocabulary).emoji
    sinks = _build_sinks(
        spark, open_topic(spark, topic), quarantine, ledger, "ingest-pages", run
    )
    return ingest.start_page_ingest(pages_df, emoji, *sinks, schedule)


def ingest_csv(
    spark: SparkSession,
    schedule: Schedule,
    files: str,
    topic: str,
    quarantine: str,
    dataset: bool = False,
    ledger: str | None = None,
    run: int = 1,
) -> Job:
    """Publish labelled comments to a topic from a CSV file of any size or a folder of incoming files."""
    source = CsvFiles(
        spark, files, schemas.DATASET_RECORD if dataset else schemas.LABELLED_RECORD
    )
    sinks = _build_sinks(
        spark, open_topic(spark, topic), quarantine, ledger, "ingest-csv", run
    )
    return ingest.start_csv_ingest(source, *sinks, schedule)


def export_dataset(
    spark: SparkSession,
    comments: str,
    vocabulary: str,
    file: str,
    detector: str | None = None,
    translator: str | None = None,
) -> Mapping[str, int]:
    """Enrich and label a table of comments, and write them to a single CSV file ordered by id."""
    comments_df = read_files(spark, comments, schemas.VIDEO_COMMENT)
    vocab = _vocabulary(spark, vocabulary)
    plugins = _load_plugins(spark, detector=detector, translator=translator)
    return {"records": datasets.export_dataset(comments_df, vocab, file, plugins)}


def publish(
    spark: SparkSession,
    comments: str,
    topic: str,
    quarantine: str,
    load: str,
    max_bytes: int = ingest.MAX_COMMENT_BYTES,
) -> Mapping[str, int]:
    """Publish a table of comments to a topic as an idempotent batch load."""
    comments_df = read_files(spark, comments, schemas.VIDEO_COMMENT)
    quarantine_sink = tables.quarantine_table(spark, quarantine)
    return ingest.publish_comments(
        comments_df, open_topic(spark, topic), quarantine_sink, Commit(load), max_bytes
    )


def deduplicate(
    spark: SparkSession,
    schedule: Schedule,
    source: str,
    topic: str,
    logged: bool = False,
) -> Job:
    """Copy messages from one topic to another, dropping redelivered duplicates."""
    messages_df = open_topic(spark, source).stream()
    return stages.start_deduplication(
        messages_df, (LoggedTable if logged else open_topic)(spark, topic), schedule
    )


def enrich(
    spark: SparkSession,
    schedule: Schedule,
    source: str,
    vocabulary: str,
    topic: str,
    quarantine: str,
    backend: Backend | None = None,
    memo: str | None = None,
    detector: str | None = None,
    translator: str | None = None,
    ledger: str | None = None,
    run: int = 1,
) -> Job:
    """Clean raw messages, add language, country and translation, and publish to the preprocessed topic."""
    return stages.start_enrichment(
        open_topic(spark, source).stream(),
        _vocabulary(spark, vocabulary),
        *_build_sinks(
            spark, open_topic(spark, topic), quarantine, ledger, "enrich", run
        ),
        schedule,
        _load_plugins(spark, backend, memo, detector, translator),
    )


def enrich_table(
    spark: SparkSession,
    comments: str,
    vocabulary: str,
    output: str,
    quarantine: str,
    detector: str | None = None,
    translator: str | None = None,
) -> Mapping[str, int]:
    """Enrich and label any Parquet table with a comment column; quarantine rejected rows with a reason."""
    plugins = _load_plugins(spark, detector=detector, translator=translator)
    outcomes_df = with_outcome(
        spark.read.parquet(comments), _vocabulary(spark, vocabulary), plugins=plugins
    )
    df = materialize(outcomes_df, "outcomes")
    is_valid = col("reason").isNull()
    labelled_df = df.filter(is_valid).withColumn("sentiment", col("outcome"))
    labelled_df.drop("outcome", "stage", "reason").write.parquet(output)
    df.filter(~is_valid).drop("outcome").write.parquet(quarantine)
    return (
        df.agg(
            count_if(is_valid).alias("enriched"), count_if(~is_valid).alias("rejected")
        )
        .first()
        .asDict()
    )


def translate(
    spark: SparkSession,
    schedule: Schedule,
    source: str,
    vocabulary: str,
    translator: str,
    memo: str,
    topic: str,
    quarantine: str,
) -> Job:
    """Translate a topic of language-tagged comments into English, caching the result per distinct text."""
    return stages.start_translation(
        open_topic(spark, source).stream(),
        _vocabulary(spark, vocabulary).emoji,
        TranslationMemo(spark, memo, translation.LearntTranslator(spark, translator)),
        open_topic(spark, topic),
        tables.quarantine_table(spark, quarantine),
        schedule,
    )


def score(
    spark: SparkSession,
    schedule: Schedule,
    source: str,
    topic: str,
    vocabulary: str | None = None,
    scorer: Scorer | None = None,
    tap: Sequence[str] | None = None,
    tap_rows: int = Console.max_rows,
    logged: bool = False,
) -> Job:
    """Score the preprocessed topic with the lexicon or a custom scorer, and publish to the results topic."""
    if bool(vocabulary) == bool(scorer) or scorer and tap:
        raise SystemExit("give either --vocabulary, with any taps, or --scorer")
    if logged and (scorer or tap):
        raise SystemExit("--logged goes with neither --scorer nor --tap")
    enriched_df = open_topic(spark, source).stream()
    sink = (LoggedTable if logged else open_topic)(spark, topic)
    if logged:
        return stages.start_logged_scoring(
            enriched_df, _vocabulary(spark, vocabulary).lexicon, sink, schedule
        )
    if scorer:
        return stages.start_custom_scoring(enriched_df, scorer, sink, schedule)
    taps = {name: Console(name, tap_rows) for name in tap or ()}
    return stages.start_scoring(
        enriched_df, _vocabulary(spark, vocabulary).lexicon, sink, schedule, taps
    )


def classify(
    spark: SparkSession,
    schedule: Schedule,
    source: str,
    model: str,
    topic: str,
    table: str,
    quarantine: str,
) -> Job:
    """Classify the raw topic with an exported model, and write the results to a topic and a table."""
    return stages.start_classification(
        open_topic(spark, source).stream(),
        load_model(model),
        open_topic(spark, topic),
        tables.comments_table(spark, table),
        tables.quarantine_table(spark, quarantine),
        schedule,
    )


def store(
    spark: SparkSession,
    schedule: Schedule,
    source: str,
    table: str,
    quarantine: str,
    member: str = "comment",
    by_text: bool = False,
    connector: str | None = None,
    option: Sequence[tuple[str, str]] | None = None,
    ledger: str | None = None,
    run: int = 1,
) -> Job:
    """Write a topic's non-empty comments and their sentiment to a table."""
    sink: Sink
    if connector:
        sink = _build_connector_table("comments", connector, table, option)
    else:
        sink = (tables.comments_by_text_table if by_text else tables.comments_table)(
            spark, table
        )
    sinks = _build_sinks(spark, sink, quarantine, ledger, "store", run)
    return stages.start_storing(
        open_topic(spark, source).stream(), *sinks, schedule, member
    )


def upsert(
    spark: SparkSession,
    schedule: Schedule,
    source: str,
    vocabulary: str,
    table: str,
    quarantine: str,
    results: str | None = None,
    log: str | None = None,
) -> Job:
    """Score the preprocessed topic and upsert one row per comment into a table, optionally seeded from --results."""
    current_table = tables.current_results_table(spark, table)
    if results:
        tables.load_initial_results(
            current_table, read_files(spark, results, schemas.RESULT_WRITE)
        )
    return stages.start_results_upsert(
        open_topic(spark, source).stream(),
        _vocabulary(spark, vocabulary).lexicon,
        current_table,
        tables.quarantine_table(spark, quarantine),
        schedule,
        tables.results_log_table(spark, log) if log else None,
    )


def relay(
    spark: SparkSession,
    schedule: Schedule,
    source: str,
    vocabulary: str,
    preprocessed: str,
    topic: str,
    table: str,
    quarantine: str,
    ledger: str,
    run: int = 1,
    detector: str | None = None,
    translator: str | None = None,
) -> list[Job]:
    """Enrich, score and store the raw topic as three chained jobs, with a persistent delivery ledger."""
    pipeline = chains.StagedPipeline(
        *(open_topic(spark, location) for location in (source, preprocessed, topic)),
        tables.scored_messages_table(spark, table),
        tables.quarantine_table(spark, quarantine),
        DeliveryLedger(spark, ledger),
    )
    plugins = _load_plugins(spark, detector=detector, translator=translator)
    return pipeline.start(_vocabulary(spark, vocabulary), run, schedule, plugins)


def reconcile(
    spark: SparkSession,
    schedule: Schedule,
    source: str,
    preprocessed: str,
    quarantine: str,
    table: str,
    deadline: timedelta = DEADLINE,
    disorder: timedelta = DEFAULT_WATERMARK_DELAY,
    complete_until: datetime | None = None,
) -> Job:
    """Report each raw message as published, quarantined or overdue, based on write timestamps."""
    reconciliation = Reconciliation(spark, table, deadline, disorder)
    if complete_until:
        reconciliation.advance_to(complete_until)
    inputs = (
        open_topic(spark, source),
        open_topic(spark, preprocessed),
        tables.quarantine_table(spark, quarantine),
    )
    return reconciliation.start(
        *(input_source.arrivals() for input_source in inputs), schedule
    )


def chain(
    spark: SparkSession,
    schedule: Schedule,
    pages: str,
    vocabulary: str,
    table: str,
    quarantine: str,
    page_format: str = "parquet",
    backend: Backend | None = None,
    memo: str | None = None,
    detector: str | None = None,
    translator: str | None = None,
) -> Job:
    """Ingest, enrich and score landed pages, and write the output to a results table."""
    return stages.start_end_to_end_pipeline(
        stream_files(spark, pages, schemas.THREAD_PAGE, page_format),
        _vocabulary(spark, vocabulary),
        tables.results_log_table(spark, table),
        tables.quarantine_table(spark, quarantine),
        schedule,
        _load_plugins(spark, backend, memo, detector, translator),
    )


def pages_to_dashboard(
    spark: SparkSession,
    schedule: Schedule,
    pages: str,
    vocabulary: str,
    videos: str,
    folder: str,
    page_format: str = "parquet",
    detector: str | None = None,
    translator: str | None = None,
) -> Job:
    """Incrementally update a results log and the three dashboard views as pages land."""
    videos_df = read_files(spark, videos, schemas.TABLES["videos"])
    plugins = _load_plugins(spark, detector=detector, translator=translator)
    pipeline = chains.PageDashboardPipeline(
        spark, folder, _vocabulary(spark, vocabulary), videos_df, plugins
    )
    return pipeline.start(
        stream_files(spark, pages, schemas.THREAD_PAGE, page_format), schedule
    )


def csv_to_results(
    spark: SparkSession,
    schedule: Schedule,
    files: str,
    model: str,
    folder: str,
    connector: str,
    table: str,
    option: Sequence[tuple[str, str]] | None = None,
) -> list[Job]:
    """Classify comments from incoming CSV files with an exported model, and write them to a connector table."""
    sink = _build_connector_table("classified", connector, table, option)
    return chains.start_classification_pipeline(
        CsvFiles(spark, files), load_model(model), folder, sink, schedule
    )


def monitor(
    spark: SparkSession, schedule: Schedule, kind: str, source: str, table: str
) -> Job:
    """Maintain streaming counts over a topic (sentiment, traffic), comments (bursts) or result writes."""
    if kind in ("sentiment", "traffic"):
        messages_df = open_topic(spark, source).stream()
        stream_df = decode_enriched(messages_df) if kind == "sentiment" else messages_df
    else:
        schema = schemas.VIDEO_COMMENT if kind == "bursts" else schemas.RESULT_WRITE
        stream_df = stream_files(spark, source, schema)
    return _MONITORS[kind](spark, table).start(stream_df, schedule)


def leaderboard(
    spark: SparkSession,
    schedule: Schedule,
    source: str,
    vocabulary: str,
    videos: str,
    table: str,
) -> Job:
    """Maintain a weekly leaderboard of the categories with the most positive and most negative messages."""
    return monitors.CategoryLeaderboard(spark, table).start(
        open_topic(spark, source).stream(),
        _vocabulary(spark, vocabulary).lexicon,
        read_files(spark, videos, schemas.TABLES["videos"]),
        schedule,
    )


def dashboard(
    spark: SparkSession,
    results: str,
    videos: str,
    table: str,
    since: datetime | None = None,
    cutoff: datetime | None = None,
    by_time: bool = False,
) -> Mapping[str, int]:
    """Merge result writes into the daily summary and rebuild the three dashboard views."""
    writes_df = read_files(spark, results, schemas.RESULT_WRITE)
    # Keep rows with a null write_id so that they are rejected downstream rather than silently dropped.
    if since:
        writes_df = writes_df.filter(
            col("write_id").isNull() | (col("stored_at") >= since)
        )
    if cutoff:
        writes_df = writes_df.filter(
            col("write_id").isNull() | (col("stored_at") < cutoff)
        )
    dashboard_store = Dashboard(spark, table, by_time=by_time)
    changed_count = dashboard_store.refresh(
        writes_df, read_files(spark, videos, schemas.TABLES["videos"])
    )
    dashboard_store.publish_views()
    return {"changed": changed_count}


def live_dashboard(
    spark: SparkSession,
    schedule: Schedule,
    results: str,
    videos: str,
    table: str,
    revisable_for: timedelta = HORIZON,
    disorder: timedelta = DEFAULT_WATERMARK_DELAY,
) -> Job:
    """Update the three dashboard views from a stream of result writes, keeping state only for revisable comments."""
    writes_df = stream_files(spark, results, schemas.RESULT_WRITE)
    videos_df = read_files(spark, videos, schemas.TABLES["videos"])
    return LiveDashboard(spark, table, revisable_for, disorder).start(
        writes_df, videos_df, schedule
    )


def merge_threads(
    spark: SparkSession, pages: str, table: str, page_format: str = "parquet"
) -> Mapping[str, int]:
    """Merge landed pages into a table with the current state of each thread."""
    pages_df = read_files(spark, pages, schemas.THREAD_PAGE, page_format)
    return {"threads": ThreadStore(spark, table).merge(pages_df)}


def show(
    spark: SparkSession,
    holding: str,
    table: str,
    output: str | None = None,
    connector: str | None = None,
    option: Sequence[tuple[str, str]] | None = None,
) -> None:
    """Show the current contents of a job's output table, or export them as plain Parquet."""
    if connector or holding not in (*VIEW_SCHEMAS, *_TABLES):
        _write_or_show(
            _build_connector_table(holding, connector, table, option).read(spark),
            output,
        )
    elif holding in VIEW_SCHEMAS:
        _write_or_show(Dashboard(spark, table).view(holding), output)
    else:
        _write_or_show(_TABLES[holding](spark, table).read(), output)


def compact(spark: SparkSession, holding: str, table: str) -> Mapping[str, list[str]]:
    """Compact an upsert table into one folder, and list the superseded folders that can be deleted."""
    target_table = _TABLES[holding](spark, table) if holding in _TABLES else None
    if not isinstance(target_table, KeyedTable):
        raise SystemExit("only comments-by-text and current-results can be compacted")
    target_table.compact()
    return {"superseded": target_table.superseded()}


def train(
    spark: SparkSession, examples: str, model: str, csv: bool = False
) -> Mapping[str, Any]:
    """Train the sentiment model on labelled comments, export it, and evaluate the exported model."""
    if csv:
        examples_df = CsvFiles(spark, examples).read().withColumn("is_test", lit(False))
    else:
        examples_df = read_files(spark, examples, schemas.TABLES["labelled_comments"])
    counts = sentiment.audit_labels(examples_df)
    export_model(sentiment.train(sentiment.training_set(examples_df)), model)
    predictions_df = sentiment.predict(
        sentiment.held_out_set(examples_df), load_model(model)
    )
    return {**counts, "held_out_accuracy": evaluation.accuracy(predictions_df)}


def learn(
    spark: SparkSession, schedule: Schedule, source: str, folder: str, quarantine: str
) -> Job:
    """Incrementally train the sentiment model on a topic of labelled comments; each run saves FOLDER/versions/N."""
    messages_df = open_topic(spark, source).stream()
    quarantine_sink = tables.quarantine_table(spark, quarantine)
    return learning.start_online_training(
        messages_df, LearningModel(spark, folder), quarantine_sink, schedule
    )


def compare_versions(
    spark: SparkSession, folder: str, examples: str
) -> Mapping[str, Any]:
    """Evaluate every saved version of the online model on the held-out examples."""
    held_out_df = sentiment.held_out_set(
        read_files(spark, examples, schemas.TABLES["labelled_comments"])
    )
    by_version = learning.predict_by_version(
        held_out_df, LearningModel(spark, folder)
    ).groupBy("version", "n_learnt")
    accuracy_df = by_version.agg(
        avg((col("predicted") == col("label")).cast("int")).alias("accuracy")
    )
    return {"versions": [row.asDict() for row in sorted(accuracy_df.collect())]}


def train_detector(
    spark: SparkSession,
    examples: str,
    model: str,
    max_languages: int = language.MAX_LANGUAGES,
) -> Mapping[str, Any]:
    """Train a language detector on labelled comments, export it, and evaluate the exported model."""
    examples_df = language.filter_language_examples(
        read_files(spark, examples, schemas.TABLES["labelled_comments"])
    )
    export_model(
        language.train_detector(examples_df.filter(~col("is_test")), max_languages),
        model,
    )
    predictions_df = language.predict_language(
        examples_df.filter(col("is_test")), load_model(model)
    )
    return {"held_out_accuracy": evaluation.accuracy(predictions_df, "language")}


def train_translator(
    spark: SparkSession,
    pairs: str,
    vocabulary: str,
    model: str,
    band: int = ALIGNMENT_BAND,
) -> Mapping[str, Any]:
    """Train a translator on human-translated comments, export it, and evaluate the exported model per language."""
    vocab_dir = DataFolder(spark, vocabulary)
    pairs_df = read_files(spark, pairs, schemas.TABLES["translation_pairs"])
    valid_df = translation.stage_valid_pairs(pairs_df, vocab_dir.vocabulary.emoji)
    trained = translation.train_translator(
        valid_df.filter("NOT is_test"), vocab_dir.table("glossary"), band=band or None
    )
    translation.export_translator(trained, model)
    translated_df = translation.LearntTranslator(spark, model)(
        valid_df.filter("is_test")
    )
    return {
        "held_out_scores": dict(
            translation.bigram_scores(translated_df).drop("bigrams").collect()
        )
    }


def starter_vocabulary(spark: SparkSession, output: str) -> Mapping[str, int]:
    """Write a small starter vocabulary."""
    return write_starter_vocabulary(spark, output)


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named query over a data folder; write its result as Parquet, or show the first rows."""
    named_queries = get_named_queries()
    if name not in named_queries:
        raise SystemExit(f"there is no query {name!r}; the queries command lists them")
    _write_or_show(named_queries[name](spark, data), output)


def queries() -> None:
    """List the named queries."""
    for name, function in get_named_queries().items():
        print(f"{name:28}{_summary(function)}")


COMMANDS = (
    ingest_pages,
    ingest_csv,
    export_dataset,
    publish,
    deduplicate,
    enrich,
    enrich_table,
    translate,
    score,
    classify,
    store,
    upsert,
    relay,
    reconcile,
    chain,
    pages_to_dashboard,
    csv_to_results,
    monitor,
    leaderboard,
    dashboard,
    live_dashboard,
    merge_threads,
    show,
    compact,
    train,
    learn,
    compare_versions,
    train_detector,
    train_translator,
    starter_vocabulary,
    query,
    queries,
)


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open a topic from a folder path or a ``kafka://HOST:PORT[,HOST:PORT]/NAME[?OPTION=VALUE&...]`` URL."""
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaTopic(
            spark, url.netloc, url.path.strip("/"), dict(parse_qsl(url.query))
        )
    return FolderTopic(spark, location)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each of ``COMMANDS``, deriving options from its signature."""
    parser = argparse.ArgumentParser("commentlens", description=__doc__)
    parser.add_argument(
        "--conf", type=_setting, action="append", default=[], help="a Spark KEY=VALUE"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        summary = _summary(command)
        subparser = subparsers.add_parser(
            _to_option_name(command.__name__), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if name == "schedule":
                subparser.add_argument(
                    "--checkpoint", required=True, help="folder for the job's progress"
                )
                subparser.add_argument(
                    "--interval", default=DEFAULT_INTERVAL, help="time between batches"
                )
                subparser.add_argument(
                    "--once", action="store_true", help="stop at the end of the input"
                )
                subparser.add_argument(
                    "--horizon",
                    help="forget state, and pass over rows, older than this",
                )
            elif name != "spark":
                is_required = parameter.default is parameter.empty
                default = None if is_required else parameter.default
                subparser.add_argument(
                    f"--{_to_option_name(name)}",
                    required=is_required,
                    default=default,
                    **_OPTIONS[name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Streaming jobs run until interrupted, and a query failure fails the command."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("commentlens").setLevel(logging.INFO)
    command = arguments.pop("command")
    spark_conf = dict(arguments.pop("conf"))
    if "checkpoint" in arguments:
        checkpoint, interval, horizon = map(
            arguments.pop, ("checkpoint", "interval", "horizon")
        )
        arguments["schedule"] = Schedule(
            checkpoint, None if arguments.pop("once") else interval, horizon
        )
    if "spark" in inspect.signature(command).parameters:
        arguments["spark"] = SparkSession.getActiveSession() or build_session(
            settings=spark_conf
        )
    result = command(**arguments)
    if isinstance(result, Job | list):
        result = _await_termination(result if isinstance(result, list) else [result])
    if result is not None:
        print(json.dumps(result))


def _await_termination(jobs: Sequence[Job]) -> Mapping[str, int]:
    """Wait for the jobs to terminate, or stop them on Ctrl-C or SIGTERM, and return their summed counts.

    The signal handlers only set a flag, because raising from one would break the in-flight JVM call.
    """
    stop_requested = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = [
        signal.signal(signum, lambda *_: stop_requested.set()) for signum in signals
    ]
    try:
        while not stop_requested.is_set() and not all(
            [job.query.awaitTermination(1) for job in jobs]
        ):
            continue
        counts: Counter[str] = Counter()
        for job in jobs:
            counts.update(job.stop())
        return dict(counts)
    finally:
        for signum, handler in zip(signals, previous_handlers):
            signal.signal(signum, handler)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=80)


def _vocabulary(spark: SparkSession, folder: str) -> Vocabulary:
    return DataFolder(spark, folder).vocabulary


def _build_sinks(
    spark: SparkSession,
    sink: Sink,
    quarantine: str,
    ledger: str | None,
    job: str,
    run: int,
) -> list[Sink]:
    """Return a job's output and quarantine sinks, wrapped to record deliveries if a ledger is given."""
    sinks = [sink, tables.quarantine_table(spark, quarantine)]
    return (
        [DeliveryLedger(spark, ledger).recording(target, job, run) for target in sinks]
        if ledger
        else sinks
    )


def _build_connector_table(
    holding: str,
    connector: str | None,
    table: str,
    option: Sequence[tuple[str, str]] | None,
) -> ConnectorTable:
    if not connector or holding not in ("comments", "classified"):
        raise SystemExit(
            "--connector goes with comments or classified, and classified needs it"
        )
    options = {"table": table, **dict(option or ())}
    if holding == "classified":
        return ConnectorTable(
            connector, chains.CLASSIFIED_RECORD_SCHEMA, options, chains.RECORD_KEY
        )
    return ConnectorTable(connector, "comment string, sentiment string", options)


def _load_plugins(
    spark: SparkSession,
    backend: Backend | None = None,
    memo: str | None = None,
    detector: str | None = None,
    translator: str | None = None,
) -> Plugins:
    if backend and translator or memo and not (backend or translator):
        raise SystemExit(
            "give --backend or --translator, not both; --memo needs one of them"
        )
    translate_fn = (
        partial(with_backend_translation, backend=backend) if backend else None
    )
    if translator:
        translate_fn = translation.LearntTranslator(spark, translator)
    return Plugins(
        translate_fn,
        (
            partial(language.with_fallback, detector=load_model(detector))
            if detector
            else None
        ),
        TranslationMemo(spark, memo, translate_fn).for_batches() if memo else None,
    )


def _summary(function: Callable[..., Any]) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _to_option_name(name: str) -> str:
    return name.replace("_", "-")
