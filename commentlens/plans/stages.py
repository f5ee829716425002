"""Plans that run each streaming stage over a full topic and return its output."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    json_object_keys,
    lit,
    octet_length,
    when,
)

from commentlens.functions.payloads import decode_utf8
from commentlens.operators.messages import (
    ENRICHED_FIELDS,
    filter_accepted,
    decode_enriched,
    decode_for_storage,
)
from commentlens.plans.workspace import Workspace
from commentlens.sources.data_folder import DataFolder
from commentlens.sources.tables import AppendTable
from commentlens.stores.tables import (
    COMMENT_SCHEMA,
    comments_by_text_table,
    comments_table,
    current_results_table,
    load_initial_results,
)
from commentlens.streaming import stages
from commentlens.streaming.logged import LoggedTable
from commentlens.streaming.runner import Schedule


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the raw topic and return the messages published to the preprocessed topic."""
    published = _run_enrichment(spark, data_dir).topic.read()
    return decode_enriched(published).select("message_id", *ENRICHED_FIELDS)


def reject_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the raw topic and return the quarantined messages with their rejection reasons."""
    quarantined = _run_enrichment(spark, data_dir).quarantine.read()
    payload_bytes = octet_length("value").alias("payload_bytes")
    return quarantined.select("message_id", "stage", "reason", payload_bytes)


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the preprocessed topic and return the results topic, with each message's JSON key count."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "scoring")
    enriched = data.stream("enriched_messages")
    stages.start_scoring(
        enriched, data.vocabulary.lexicon, workspace.topic, workspace.schedule
    ).wait()
    member_count = array_size(json_object_keys(decode_utf8(col("value")))).alias(
        "member_count"
    )
    return decode_enriched(workspace.topic.read()).select(
        "message_id", *ENRICHED_FIELDS, member_count
    )


def stream_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages captured by the scoring job's three taps: raw, parsed and scored."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "taps")
    schema = "message_id bigint, " + ", ".join(
        f"{field} string" for field in ("raw_data", *ENRICHED_FIELDS)
    )
    taps = {
        name: AppendTable(spark, workspace.path(name), schema) for name in stages.TAPS
    }
    stages.start_scoring(
        data.stream("enriched_messages"),
        data.vocabulary.lexicon,
        workspace.topic,
        workspace.schedule,
        taps,
    ).wait()
    tap_dfs = [tap.read().withColumn("stage", lit(name)) for name, tap in taps.items()]
    return reduce(DataFrame.union, tap_dfs).select(
        "message_id", "stage", "raw_data", *ENRICHED_FIELDS
    )


def stream_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw topic's non-empty comments to the comments table and return its contents."""
    workspace = Workspace(spark, "storing")
    table = comments_table(spark, workspace.path("comments"))
    raw = DataFolder(spark, data_dir).stream("raw_messages")
    stages.start_storing(raw, table, workspace.quarantine, workspace.schedule).wait()
    return table.read()


def store_upsert_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw topic into a table keyed by comment text, keeping the latest message per key."""
    workspace = Workspace(spark, "storing-by-text")
    table = comments_by_text_table(spark, workspace.path("comments"))
    raw = DataFolder(spark, data_dir).stream("raw_messages")
    stages.start_storing(raw, table, workspace.quarantine, workspace.schedule).wait()
    return table.read().select(
        "comment", "sentiment", col("message_id").alias("last_message_id")
    )


def results_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the preprocessed topic, upsert it into the stored results, and return each row with its merge action."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "results-upsert")
    fields = ("video_id", "comment", "language", "country", "sentiment")
    table = current_results_table(spark, workspace.path("results"))
    load_initial_results(table, data.table("stored_results"))
    stages.start_results_upsert(
        data.stream("enriched_messages"),
        data.vocabulary.lexicon,
        table,
        workspace.quarantine,
        workspace.schedule,
    ).wait()
    action = (
        when(col("message_id").isNull(), "kept")
        .when(col("was_loaded"), "updated")
        .otherwise("inserted")
    )
    return table.read().select("comment_id", *fields, action.alias("action"))


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw topic so that producer retries do not inflate downstream counts."""
    workspace = Workspace(spark, "deduplication")
    raw = DataFolder(spark, data_dir).stream("raw_messages")
    stages.start_deduplication(raw, workspace.topic, workspace.schedule).wait()
    return workspace.topic.read().select(
        "comment_id", "ts", decode_utf8(col("value")).alias("value_text")
    )


def stream_logged_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain the scoring and storage jobs through a commit log and return their logged read and delivered counts."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "logged")
    results = LoggedTable(spark, workspace.path("results"))
    comments = LoggedTable(spark, workspace.path("comments"), COMMENT_SCHEMA)
    enriched = data.stream("enriched_messages")
    stages.start_logged_scoring(
        enriched, data.vocabulary.lexicon, results, workspace.schedule
    ).wait()
    comments.append(
        filter_accepted(decode_for_storage(results.stream(), "original_comment")),
        Schedule.once(workspace.path("storing")),
    ).wait()
    agg_exprs = [
        coalesce(F.sum(name), lit(0)).alias(f"n_{name}")
        for name in ("read", "delivered")
    ]
    score_totals, store_totals = (
        sink.batches.read().agg(*agg_exprs) for sink in (results, comments)
    )
    return score_totals.selectExpr("'score' AS job", "*").union(
        store_totals.selectExpr("'store'", "*")
    )


def _run_enrichment(spark: SparkSession, data_dir: str) -> Workspace:
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "enrichment")
    stages.start_enrichment(
        data.stream("raw_messages"),
        data.vocabulary,
        workspace.topic,
        workspace.quarantine,
        workspace.schedule,
    ).wait()
    return workspace
