"""Tests for the physical plan properties that determine whether a query scales."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from commentlens.operators import common, reports
from commentlens.operators.enrichment import enrich
from commentlens.operators.messages import decode_raw
from commentlens.operators.scoring import with_sentiment
from commentlens.plans import enrichment, estimates, messages, scoring, text
from commentlens.plans import reports as report_plans
from commentlens.session import new_work_path
from commentlens.sources.data_folder import DataFolder
from commentlens.streaming.copies import deduplicate_locally


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@pytest.mark.parametrize(
    "query",
    [
        text.clean_step_effects,
        enrichment.enrich_funnel,
        enrichment.glossary_gaps,
        messages.topic_offset_gaps,
        scoring.daily_sentiment_from_text,
        scoring.threshold_sweep,
        scoring.enrichment_label_effect,
        scoring.lexicon_expand,
        report_plans.video_scorecard,
        report_plans.top_terms_by_sentiment,
        estimates.approx_sentiment_share,
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_joins(spark, awkward_dir, query):
    assert not re.search(
        "Python|Pandas|InArrow|NestedLoop|Cartesian",
        get_executed_plan(query(spark, awkward_dir)),
    )


def test_enrichment_and_scoring_avoid_shuffles_and_duplicate_expressions(
    spark, awkward_dir, vocabulary
):
    decoded_df = decode_raw(DataFolder(spark, awkward_dir).table("raw_messages")).where(
        "status = 'ok'"
    )
    scored_df = with_sentiment(
        enrich(decoded_df, vocabulary), vocabulary.lexicon, "translated_comment"
    )
    with settings(spark, {"spark.sql.debug.maxToStringFields": "100"}):
        plan = get_executed_plan(
            scored_df.where("sentiment = 'positive' AND language <> 'es'")
        )
    assert "Exchange" not in plan
    for expr_fragment in (
        "parseJson",
        "(?:http|www)",
        r"\p{L}+",
        r"[\p{L}\p{N}_]+",
        "split(",
    ):
        assert plan.count(expr_fragment) == 1, expr_fragment


def test_reports_prune_unused_columns(spark, awkward_dir):
    plan = get_executed_plan(report_plans.sentiment_over_time(spark, awkward_dir))
    assert (
        "ReadSchema: struct<write_id:bigint,comment_id:bigint,ts:timestamp,sentiment:string>"
        in plan
    )


@pytest.mark.parametrize(
    ("query", "tables"),
    [(report_plans.results_scan, 1), (messages.topic_offset_gaps, 2)],
)
def test_each_table_is_scanned_once_without_joins(spark, awkward_dir, query, tables):
    plan = get_executed_plan(query(spark, awkward_dir))
    assert plan.count("FileScan") == tables and "Join" not in plan


def test_local_deduplication_avoids_shuffle_and_sends_only_keys_to_udf(spark):
    df = spark.range(0, 9_000, 1, 3).selectExpr(
        "nullif(id % 2, 1) AS key", "repeat(string(id), 50) AS payload"
    )
    deduplicated_df = deduplicate_locally(df, ["key"])
    assert [row.key for row in deduplicated_df.collect()] == [0, None] * 3
    plan = get_executed_plan(deduplicated_df)
    [udf_args] = re.findall(r"ArrowEvalPython \[is_first\(struct\(key, (.*)", plan)
    assert "Exchange" not in plan and "repeat" in plan and "repeat" not in udf_args


def test_top_k_limit_is_applied_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(report_plans.top_comments(spark, awkward_dir)),
    )


@pytest.mark.parametrize(
    "grouped", [False, True], ids=["plain lookup", "just grouped lookup"]
)
def test_skew_join_is_used_when_lookup_is_too_large_to_broadcast(spark, grouped):
    id_col = col("id")
    skewed_df = spark.range(0, 90_000, 1, 8).select(
        when(id_col % 3 == 0, 1).otherwise(id_col).alias("video_id"), id_col
    )
    videos_df = spark.range(90_000).select(
        id_col.alias("video_id"), lit("Music").alias("category")
    )
    if grouped:
        videos_df = videos_df.groupBy("video_id").agg(
            F.max("category").alias("category")
        )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        counts_df = (
            reports.with_category(skewed_df, videos_df)
            .groupBy("category")
            .agg(count_distinct("id"))
        )
        assert counts_df.collect() == [("Music", 90_000)]
        assert "skew=true" in get_executed_plan(counts_df)


def test_broadcasts_only_within_size_threshold(spark):
    df = spark.range(1)
    assert common.broadcast_if_small(df, common.MAX_BROADCAST_BYTES) is not df
    assert common.broadcast_if_small(df, common.MAX_BROADCAST_BYTES + 1) is df


@pytest.mark.parametrize(
    ("cores", "splits", "tasks"),
    [(8, 1, 8), (8, 4, 8), (8, 5, 5), (8, 40, 40), (4000, 2, 16)],
)
def test_repartitions_only_when_input_has_few_splits(
    spark, monkeypatch, cores, splits, tasks
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
    df = spark.range(0, 100, 1, splits)
    assert common.repartition_if_few_splits(df).rdd.getNumPartitions() == tasks
    assert (common.repartition_if_few_splits(df) is df) == (tasks == splits)


def test_work_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_work_path(spark, "job")
    second = new_work_path(spark, "job")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_work_path_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_work_path(spark, "job")
