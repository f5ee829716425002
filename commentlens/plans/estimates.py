"""Approximate aggregation queries with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from commentlens.functions.language import UNKNOWN_LANGUAGE
from commentlens.operators import estimates
from commentlens.operators.common import repartition_if_few_splits
from commentlens.operators.reports import current_results
from commentlens.operators.scoring import with_polarity
from commentlens.session import materialize
from commentlens.sources.data_folder import DataFolder


def approx_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct commenters per category, weekly and overall, with a standard error under 1%.

    Both estimates come from materialized weekly sketches, so the comments are scanned only once.
    """
    data = DataFolder(spark, data_dir)
    weekly_sketches_df = estimates.weekly_commenter_sketches(
        data.table("video_comments"), data.table("videos")
    )
    return estimates.commenters_per_period(
        materialize(weekly_sketches_df, "weekly-commenters")
    )


def approx_polarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate polarity percentiles per language for stored comments that contain an opinion word."""
    data = DataFolder(spark, data_dir)
    writes_df = data.table("stored_results").select(
        "comment_id", "write_id", "language", "translated_comment"
    )
    # Score first so that deduplicating to each comment's latest write shuffles numbers instead of text.
    scored_df = with_polarity(
        repartition_if_few_splits(writes_df),
        data.vocabulary.lexicon,
        "translated_comment",
    )
    opinions_df = (
        current_results(scored_df, "language", "hits", "polarity")
        .filter(col("hits") > 0)
        .fillna({"language": UNKNOWN_LANGUAGE})
    )
    return estimates.percentiles(
        opinions_df, "language", "polarity", (5, 25, 50, 75, 95)
    )


def approx_frequent_texts(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Return the most frequent comment texts, such as repeated spam, with approximate frequencies."""
    comments_df = DataFolder(spark, data_dir).table("video_comments")
    return estimates.frequent_texts(comments_df, "comment", min_share)


def approx_sentiment_share(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate each category's share of positive and negative comments from a sample."""
    data = DataFolder(spark, data_dir)
    return estimates.sampled_sentiment_shares(
        data.table("video_comments"),
        data.table("videos"),
        data.vocabulary,
        fraction,
        seed,
    )
