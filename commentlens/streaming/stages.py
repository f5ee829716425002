"""Streaming stages that connect the topics: deduplicate, enrich or translate, score or classify, and store.

Messages that a stage cannot process are written to its quarantine (dead-letter) sink without failing the stream.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when

from commentlens.functions.emoji import EmojiCatalog
from commentlens.functions.payloads import decode_record
from commentlens.ml.sentiment import classify
from commentlens.operators import messages as M
from commentlens.operators.cleaning import content_drop_reason, with_cleaned_text
from commentlens.operators.common import cached, repartition_if_few_splits
from commentlens.operators.dictionary import LookupTable
from commentlens.operators.enrichment import NO_PLUGINS, Plugins
from commentlens.operators.scoring import (
    SCORED,
    Scorer,
    with_custom_sentiment,
    with_sentiment,
)
from commentlens.operators.threads import flatten_threads, build_comment_messages
from commentlens.operators.user_code import FAILED, SKIPPED
from commentlens.operators.vocabulary import Vocabulary
from commentlens.sources.commits import Commit, Sink
from commentlens.stores.memo import TranslationMemo
from commentlens.streaming.copies import deduplicate_messages
from commentlens.streaming.logged import LoggedTable
from commentlens.streaming.runner import BatchHandler, Job, Schedule, start

TAPS = ("raw", "parsed", "scored")

# Payload fields of a message labelled by a model.
CLASSIFIED_FIELDS = ("comment", "sentiment", "given_sentiment")

# Payload fields of a message on the translations topic.
TRANSLATED_FIELDS = ("language", "cleaned_comment", "translation", "from_memo")


def start_copy(
    stream_df: DataFrame, sink: Sink | LoggedTable, schedule: Schedule
) -> Job:
    """Append a stream to a topic or table unchanged."""
    if isinstance(sink, LoggedTable):
        return sink.append(stream_df, schedule)
    return start(
        "copy",
        stream_df,
        lambda batch_df, commit_id: {"written": sink.write(batch_df, commit_id)},
        schedule,
    )


def start_deduplication(
    messages_df: DataFrame, topic: Sink | LoggedTable, schedule: Schedule
) -> Job:
    """Deduplicate messages and write them to a topic. This is the only stateful stage: it tracks the keys seen."""
    return start_copy(deduplicate_messages(messages_df, schedule), topic, schedule)


def start_enrichment(
    raw_df: DataFrame,
    vocabulary: Vocabulary,
    topic: Sink,
    quarantine: Sink,
    schedule: Schedule,
    plugins: Plugins = NO_PLUGINS,
) -> Job:
    """Enrich raw messages and publish them with all six fields, including explicit nulls."""

    def process_batch(batch_df: DataFrame, commit_id: Commit) -> dict[str, int]:
        with cached(
            M.enrich_raw(
                repartition_if_few_splits(batch_df),
                vocabulary,
                plugins.for_batch(commit_id),
            )
        ) as outcomes_df:
            return {
                "published": topic.write(
                    M.encode(M.filter_accepted(outcomes_df), *M.ENRICHED_FIELDS),
                    commit_id,
                ),
                "rejected": quarantine.write(M.rejected(outcomes_df), commit_id),
                **_count_translation_failures(outcomes_df),
            }

    return start("enrichment", raw_df, process_batch, schedule)


def start_translation(
    messages_df: DataFrame,
    emoji: EmojiCatalog,
    cache: TranslationMemo,
    topic: Sink,
    quarantine: Sink,
    schedule: Schedule,
) -> Job:
    """Clean and translate messages with ``comment`` and ``language`` fields, translating each distinct text once.

    ``from_memo`` marks texts cached by an earlier run of the job. If a translation fails, the cleaned text
    is published instead, and the translation is retried for the next message with that text.
    """
    run_id = cache.next_run()

    def process_batch(batch_df: DataFrame, commit_id: Commit) -> dict[str, int]:
        cleaned_df = with_cleaned_text(
            M.decode_json_fields(
                repartition_if_few_splits(batch_df), "comment", "language"
            ),
            emoji,
        )
        with cached(
            M.mark_rejected(cleaned_df, "clean", content_drop_reason())
        ) as outcomes_df:
            translated_df = cache.translate(
                M.filter_accepted(outcomes_df), Commit(commit_id.name), run_id
            )
            with cached(
                translated_df.withColumnRenamed("translated_comment", "translation")
            ) as results_df:
                return {
                    "published": topic.write(
                        M.encode(results_df, *TRANSLATED_FIELDS), commit_id
                    ),
                    "rejected": quarantine.write(M.rejected(outcomes_df), commit_id),
                    **_count_translation_failures(results_df),
                }

    return start("translation", messages_df, process_batch, schedule)


def start_logged_scoring(
    enriched_df: DataFrame, lexicon: LookupTable, topic: LoggedTable, schedule: Schedule
) -> Job:
    """Like ``start_scoring``, but as a single plan into Spark's file sink. The lexicon must be small enough to inline."""
    return topic.append(
        M.encode(
            M.score_enriched(enriched_df, lexicon), *M.ENRICHED_FIELDS, keep_nulls=False
        ),
        schedule,
    )


def start_scoring(
    enriched_df: DataFrame,
    lexicon: LookupTable,
    topic: Sink,
    schedule: Schedule,
    taps: Mapping[str, Sink] | None = None,
) -> Job:
    """Score the sentiment of each enriched message and publish it with null fields omitted.

    Malformed messages are also published, as ``unknown``. ``taps`` maps any of ``TAPS`` to a sink that receives
    the messages at that step. All sinks share a single read of the topic and a single scoring pass.
    """
    taps = taps or {}
    if not set(taps) <= set(TAPS):
        raise ValueError(f"taps must be among {TAPS}")

    def publish(scored_df: DataFrame, commit_id: Commit) -> dict[str, int]:
        encoded_df = M.encode(scored_df, *M.ENRICHED_FIELDS, keep_nulls=False)
        return {"published": topic.write(encoded_df, commit_id)}

    def process_batch(batch_df: DataFrame, commit_id: Commit) -> dict[str, int]:
        parsed_df = M.decode_enriched(repartition_if_few_splits(batch_df)).withColumn(
            "_incoming", col("sentiment")
        )
        scored_df = with_sentiment(parsed_df, lexicon, "translated_comment")
        if not taps:
            return publish(scored_df, commit_id)
        with cached(scored_df):
            tap_dfs = {
                "raw": M.as_text(scored_df).select(
                    "message_id", "key_text", col("value_text").alias("raw_data")
                ),
                "parsed": scored_df.withColumn("sentiment", col("_incoming")).select(
                    "message_id", *M.ENRICHED_FIELDS
                ),
                "scored": scored_df.select("message_id", *M.ENRICHED_FIELDS),
            }
            tap_counts = {
                name: sink.write(tap_dfs[name], commit_id)
                for name, sink in taps.items()
            }
            return {**publish(scored_df, commit_id), **tap_counts}

    return start("scoring", enriched_df, process_batch, schedule)


def start_custom_scoring(
    enriched_df: DataFrame, scorer: Scorer, topic: Sink, schedule: Schedule
) -> Job:
    """Like ``start_scoring``, but with a user-defined scorer. Scorer errors yield ``unknown`` and do not fail the job.

    Adds a ``status`` field (scored, skipped or failed) to each message and reports a count per status.
    """

    def process_batch(batch_df: DataFrame, commit_id: Commit) -> dict[str, int]:
        with cached(
            with_custom_sentiment(
                M.decode_enriched(repartition_if_few_splits(batch_df)),
                scorer,
                "translated_comment",
            )
        ) as scored_df:
            published_count = topic.write(
                M.encode(scored_df, *M.ENRICHED_FIELDS, "status", keep_nulls=False),
                commit_id,
            )
            # A replayed batch publishes nothing and must not be double-counted.
            status_counts = (
                dict(scored_df.groupBy("status").count().collect())
                if published_count
                else {}
            )
        return {"published": published_count} | {
            status: status_counts.get(status, 0) for status in (SCORED, SKIPPED, FAILED)
        }

    return start("custom scoring", enriched_df, process_batch, schedule)


def start_classification(
    raw_df: DataFrame,
    model: PipelineModel,
    topic: Sink,
    table: Sink | None,
    quarantine: Sink,
    schedule: Schedule,
) -> Job:
    """Classify raw messages with an exported model and write them to a topic and, optionally, a table.

    Any label already on the input message is preserved as ``given_sentiment``.
    """

    def process_batch(batch_df: DataFrame, commit_id: Commit) -> dict[str, int]:
        given_sentiment = decode_record(col("value"), ["sentiment"])["sentiment"].alias(
            "given_sentiment"
        )
        classified_df = classify(
            M.decode_or_reject(repartition_if_few_splits(batch_df)), model
        )
        with cached(
            classified_df.select(
                *batch_df.columns,
                "comment",
                "sentiment",
                given_sentiment,
                "stage",
                "reason",
            )
        ) as outcomes_df:
            accepted_df = M.filter_accepted(outcomes_df)
            return {
                "published": topic.write(
                    M.encode(accepted_df, *CLASSIFIED_FIELDS), commit_id
                ),
                **({"stored": table.write(accepted_df, commit_id)} if table else {}),
                "rejected": quarantine.write(M.rejected(outcomes_df), commit_id),
            }

    return start("classification", raw_df, process_batch, schedule)


def start_storing(
    messages_df: DataFrame,
    table: Sink,
    quarantine: Sink,
    schedule: Schedule,
    text_field: str = "comment",
) -> Job:
    """Store each message's trimmed, non-empty comment with its sentiment.

    To store the results topic rather than the raw one, set ``text_field`` to ``original_comment``.
    """

    def process_batch(batch_df: DataFrame, commit_id: Commit) -> dict[str, int]:
        return _write_outcomes(
            M.decode_for_storage(repartition_if_few_splits(batch_df), text_field),
            table,
            quarantine,
            commit_id,
        )

    return start("storing", messages_df, process_batch, schedule)


def start_results_upsert(
    enriched_df: DataFrame,
    lexicon: LookupTable,
    results_table: Sink,
    quarantine: Sink,
    schedule: Schedule,
    write_log: Sink | None = None,
) -> Job:
    """Score enriched messages, upsert them by ``comment_id``, and append them to ``write_log`` if given.

    ``write_id`` and ``stored_at`` come from the message's id and timestamp, so replays are idempotent.
    """

    def process_batch(batch_df: DataFrame, commit_id: Commit) -> dict[str, int]:
        scored_df = M.score_enriched(
            repartition_if_few_splits(batch_df), lexicon
        ).withColumnRenamed("original_comment", "comment")
        writes_df = scored_df.withColumns(
            {"write_id": col("message_id"), "stored_at": col("ts")}
        )
        reject_reason = when(col("comment_id").isNull(), "no_id").when(
            col("comment").isNull(), "no_text"
        )
        with cached(M.mark_rejected(writes_df, "upsert", reject_reason)) as outcomes_df:
            log_counts = (
                {"logged": write_log.write(M.filter_accepted(outcomes_df), commit_id)}
                if write_log
                else {}
            )
            return log_counts | _write_outcomes(
                outcomes_df, results_table, quarantine, commit_id
            )

    return start("results upsert", enriched_df, process_batch, schedule)


def build_end_to_end_handler(
    vocabulary: Vocabulary,
    write_log: Sink,
    quarantine: Sink,
    plugins: Plugins = NO_PLUGINS,
    needs_id: bool = False,
) -> BatchHandler:
    """Build a batch handler that ingests, enriches and scores landed pages and appends the results to a write log.

    ``write_id`` is the thread's position within the pages and ``stored_at`` is the fetch time, so replays are
    idempotent. If ``needs_id`` is set, threads without an id are also rejected. The handler returns counts of
    ``threads`` read, threads ``ingested``, ``cleaned`` and ``translated``, and rows ``stored`` and ``rejected``.
    """

    def process_batch(batch_df: DataFrame, commit_id: Commit) -> dict[str, int]:
        comments_df = build_comment_messages(
            flatten_threads(repartition_if_few_splits(batch_df)), vocabulary.emoji
        )
        if needs_id:
            comments_df = M.mark_rejected(
                comments_df, "ingest", when(col("comment_id").isNull(), "no_id")
            )
        with cached(
            M.enrich_accepted(
                comments_df, vocabulary, "comment", plugins.for_batch(commit_id)
            )
        ) as outcomes_df:
            scored_df = with_sentiment(
                M.filter_accepted(outcomes_df), vocabulary.lexicon, "translated_comment"
            )
            writes_df = scored_df.withColumns(
                {"write_id": col("message_id"), "stored_at": col("fetched_at")}
            )
            return {
                "stored": write_log.write(writes_df, commit_id),
                "rejected": quarantine.write(
                    M.encode(M.rejected(outcomes_df), "comment"), commit_id
                ),
                **_count_stage_outcomes(outcomes_df),
                **_count_translation_failures(outcomes_df),
            }

    return process_batch


def start_end_to_end_pipeline(
    pages_df: DataFrame,
    vocabulary: Vocabulary,
    write_log: Sink,
    quarantine: Sink,
    schedule: Schedule,
    plugins: Plugins = NO_PLUGINS,
) -> Job:
    """Run the handler from ``build_end_to_end_handler`` on pages as they land, with no intermediate topics."""
    return start(
        "whole chain",
        pages_df,
        build_end_to_end_handler(vocabulary, write_log, quarantine, plugins),
        schedule,
    )


def _write_outcomes(
    outcomes_df: DataFrame, table: Sink, quarantine: Sink, commit_id: Commit
) -> dict[str, int]:
    with cached(outcomes_df):
        return {
            "stored": table.write(M.filter_accepted(outcomes_df), commit_id),
            "rejected": quarantine.write(M.rejected(outcomes_df), commit_id),
        }


def _count_translation_failures(outcomes_df: DataFrame) -> dict[str, int]:
    """Count rows left untranslated by a backend failure. Glossary translation produces no ``status`` column."""
    if "status" not in outcomes_df.columns:
        return {}
    return {"translation_failures": outcomes_df.filter(col("status") == FAILED).count()}


def _count_stage_outcomes(outcomes_df: DataFrame) -> dict[str, int]:
    def count_passed(*stages: str) -> Column:
        return count("*") - count_if(col("stage").isin(*stages))

    totals_df = outcomes_df.agg(
        count("*").alias("threads"),
        count_passed("ingest").alias("ingested"),
        count_passed("ingest", "clean").alias("cleaned"),
        count_passed("ingest", "clean", "translate").alias("translated"),
    )
    return totals_df.first().asDict()
