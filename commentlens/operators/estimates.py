"""Approximate aggregations that use sketches and sampling to avoid shuffling or enriching all rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    try_divide,
    xxhash64,
)

from commentlens.functions.periods import to_utc_week_start
from commentlens.functions.polarity import NEGATIVE, POSITIVE, count_label
from commentlens.operators.common import sum_per_key
from commentlens.operators.reports import with_category
from commentlens.operators.scoring import with_outcome
from commentlens.operators.vocabulary import Vocabulary

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14

# The relative rank error of approximate percentiles is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# Frequent-item sketches are merged in this many tasks before the final merge.
MERGE_TASKS = 512


def weekly_commenter_sketches(
    comments_df: DataFrame, videos_df: DataFrame
) -> DataFrame:
    """Compute the exact row count ``n`` and an HLL sketch of ``authors`` per ``category`` and ``week``."""
    per_video_df = (
        comments_df.dropna(subset=["author_id", "ts"])
        .groupBy("video_id", to_utc_week_start(col("ts")).alias("week"))
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("author_id", HLL_PRECISION).alias("authors"),
        )
    )
    return merge_commenter_sketches(
        with_category(per_video_df, videos_df), ["category", "week"]
    )


def merge_commenter_sketches(sketches_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Roll up HLL sketches by ``key``. An author present in several merged sketches is counted once."""
    return sketches_df.groupBy(*key).agg(
        F.sum("n").alias("n"), hll_union_agg("authors").alias("authors")
    )


def commenters_per_period(weekly_df: DataFrame) -> DataFrame:
    """Estimate distinct ``commenters`` per category, for each week and overall (``period`` = ``all``)."""
    periods = array(col("week").cast("string"), lit("all"))
    merged_df = merge_commenter_sketches(
        weekly_df.withColumn("period", explode(periods)), ["category", "period"]
    )
    return merged_df.select(
        "category", "period", "n", hll_sketch_estimate("authors").alias("commenters")
    )


def percentiles(
    df: DataFrame, group_col: str, value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return one row per group and ``percent``, with the group size ``n`` and the approximate percentile."""
    fractions = [percent / 100 for percent in percents]
    summary_df = df.groupBy(group_col).agg(
        count("*").alias("n"),
        percentile_approx(value_col, fractions, PERCENTILE_ACCURACY).alias(value_col),
    )
    pairs = arrays_zip(lit(list(percents)).alias("percent"), value_col)
    return summary_df.select(group_col, "n", inline(pairs)).select(
        group_col, "percent", "n", value_col
    )


def frequent_texts(df: DataFrame, text_col: str, min_share: float) -> DataFrame:
    """Find the texts that make up at least ``min_share`` of the non-null values, in a single pass.

    No text below ``min_share / 2`` is returned, and each ``estimate`` is within ``total * min_share / 4``
    of the true count. These bounds are deterministic, not probabilistic: the error of a sketch with
    ``m`` counters is at most ``3.5 / m`` of the row count. Only sketches are shuffled.
    """
    num_counters = math.ceil(4 * 3.5 / min_share)
    max_results = math.ceil(2 / min_share)
    sketches_df = (
        df.filter(col(text_col).isNotNull())
        .groupBy((spark_partition_id() % MERGE_TASKS).alias("merge_task"))
        .agg(
            call_function(
                "approx_top_k_accumulate", col(text_col), lit(num_counters)
            ).alias("sketch"),
            count("*").alias("total"),
        )
    )
    # Spark cannot combine zero sketches, so group by a constant: empty input then yields no rows.
    merged_df = sketches_df.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), lit(num_counters)).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(max_results))
    return (
        merged_df.select(inline(top_items), "total")
        .filter(col("count") >= 0.75 * min_share * col("total"))
        .select(col("item").alias(text_col), col("count").alias("estimate"), "total")
    )


def sampled_sentiment_shares(
    comments_df: DataFrame,
    videos_df: DataFrame,
    vocabulary: Vocabulary,
    fraction: float,
    seed: int,
) -> DataFrame:
    """Estimate the positive and negative comment shares per category, enriching only a sample.

    Sampling hashes ``comment_id`` with the seed, so duplicates of a comment are sampled together
    and the sample is deterministic regardless of partitioning or task retries.
    """
    num_buckets = 1 << 32
    hash_bucket = pmod(xxhash64(lit(seed), "comment_id"), lit(num_buckets))
    is_sampled = hash_bucket < int(fraction * num_buckets)
    sample_df = (
        comments_df.filter(is_sampled)
        .select("comment_id", "video_id", "comment")
        .distinct()
    )
    outcomes_df = with_outcome(sample_df, vocabulary).select("video_id", "outcome")
    unsampled_df = (
        comments_df.filter(~is_sampled)
        .select("comment_id", "video_id")
        .distinct()
        .select("video_id")
    )
    per_video_df = (
        outcomes_df.unionByName(unsampled_df, allowMissingColumns=True)
        .groupBy("video_id")
        .agg(
            count("*").alias("population"),
            count("outcome").alias("sampled"),
            count_label(POSITIVE, "outcome"),
            count_label(NEGATIVE, "outcome"),
        )
    )
    return sum_per_key(
        with_category(per_video_df, videos_df).drop("video_id"), ["category"]
    ).select(
        "category",
        "population",
        "sampled",
        try_divide(POSITIVE, "sampled").alias("positive_share"),
        try_divide(NEGATIVE, "sampled").alias("negative_share"),
    )
