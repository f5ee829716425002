"""Plans for individual text cleaning steps and the full cleaning pipeline. Rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from commentlens.functions import text as T
from commentlens.operators import cleaning
from commentlens.operators.common import repartition_if_few_splits
from commentlens.sources.data_folder import DataFolder


def load_comment_texts(data: DataFolder, *columns: str) -> DataFrame:
    """Load ``comment_id``, ``comment`` and the given columns from the landed comments for text processing."""
    return repartition_if_few_splits(
        data.table("video_comments").select("comment_id", "comment", *columns)
    )


def filter_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop comments that are null, empty or whitespace-only."""
    comments = DataFolder(spark, data_dir).table("video_comments")
    return cleaning.drop_blank(comments).select("comment_id", "comment")


def emoji_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip emoji from each comment, as ingest does before publishing, and count them."""
    data = DataFolder(spark, data_dir)
    emoji = data.vocabulary.emoji
    comment = col("comment")
    return load_comment_texts(data).select(
        "comment_id",
        emoji.strip(comment).alias("stripped_comment"),
        emoji.count(comment).alias("emoji_count"),
    )


def emoji_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace emoji with their names so that downstream steps can treat them as words."""
    data = DataFolder(spark, data_dir)
    emoji = data.vocabulary.emoji
    comment = col("comment")
    return load_comment_texts(data).select(
        "comment_id",
        emoji.name(comment).alias("named_comment"),
        emoji.count(comment).alias("emoji_count"),
    )


def url_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip URLs from each comment."""
    comments = DataFolder(spark, data_dir).table("video_comments")
    return comments.select(
        "comment_id", T.strip_urls(col("comment")).alias("stripped_comment")
    )


def symbol_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip everything except letters, numbers, underscores and whitespace from each comment."""
    return load_comment_texts(DataFolder(spark, data_dir)).select(
        "comment_id", T.strip_symbols(col("comment")).alias("stripped_comment")
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase and trim each comment, collapsing whitespace to single spaces."""
    return load_comment_texts(DataFolder(spark, data_dir)).select(
        "comment_id", T.normalize(col("comment")).alias("normalized_comment")
    )


def filter_low_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop comments that are too short or digits-only after cleaning, and return the raw text of the rest."""
    data = DataFolder(spark, data_dir)
    cleaned = cleaning.with_cleaned_text(
        load_comment_texts(data), data.vocabulary.emoji
    )
    return cleaning.drop_low_content(cleaned).select("comment_id", "comment")


def clean_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned text of each comment, dropping blank and low-content comments."""
    data = DataFolder(spark, data_dir)
    cleaned = cleaning.clean(load_comment_texts(data), data.vocabulary.emoji)
    return cleaned.select("comment_id", "cleaned_comment")


def clean_step_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows changed by each cleaning step, with character counts before and after."""
    data = DataFolder(spark, data_dir)
    return cleaning.measure_cleaning_steps(
        load_comment_texts(data), data.vocabulary.emoji
    )
