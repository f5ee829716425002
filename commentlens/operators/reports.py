"""Dashboard views and reports over stored results.

Unless stated otherwise, ``results_df`` has one row per comment, as returned by ``current_results``. Where
possible, reports pre-aggregate per video before joining the videos table to avoid skew from viral videos.
Window functions run over daily or per-age aggregates, never over individual comments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    get,
    greatest,
    grouping_id,
    lag,
    lit,
    max_by,
    raise_error,
    struct,
    unix_date,
    unix_micros,
    when,
)

from commentlens.functions.country import UNKNOWN_COUNTRY
from commentlens.functions.language import UNKNOWN_LANGUAGE
from commentlens.functions.periods import (
    MICROS_PER_DAY,
    to_utc_date,
    count_whole_periods,
)
from commentlens.functions.polarity import (
    LABELS,
    NEGATIVE,
    POSITIVE,
    UNKNOWN,
    count_label,
    net_sentiment,
)
from commentlens.functions.text import tokens
from commentlens.operators.common import (
    join_lookup,
    latest_per_key,
    sum_per_key,
    top_per_group,
)

UNKNOWN_CATEGORY = "Unknown"
ROLLUP_ALL = "*"


def select_validated_writes(writes_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``write_id`` and the given columns from a write log, failing the job on a null ``write_id``.

    A null ID means the table is not a write log, and skipping its rows would silently produce empty reports.
    """
    validated_id = coalesce(
        "write_id", raise_error("this is no results log: a write has no write_id")
    )
    return writes_df.select(
        validated_id.alias("write_id"),
        *(name for name in dict.fromkeys(columns) if name != "write_id"),
    )


def current_results(writes_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``comment_id`` and the given columns from the latest write for each comment."""
    latest_df = latest_per_key(
        select_validated_writes(writes_df, "comment_id", *columns),
        ["comment_id"],
        "write_id",
    )
    return latest_df.select("comment_id", *columns)


def current_results_with_versions(writes_df: DataFrame, *columns: str) -> DataFrame:
    """Return the output of ``current_results`` plus ``versions``, the number of distinct writes per comment.

    Writes are deduplicated, then aggregated per comment. Both steps use partial aggregation before the shuffle.
    """
    latest = max_by(struct(*columns), "write_id")
    version_count = count_distinct("write_id")
    by_comment = select_validated_writes(writes_df, "comment_id", *columns).groupBy(
        "comment_id"
    )
    aggregated_df = by_comment.agg(
        latest.alias("latest"), version_count.alias("versions")
    )
    return aggregated_df.select("comment_id", "latest.*", "versions")


def with_category(df: DataFrame, videos_df: DataFrame) -> DataFrame:
    """Add the video's ``category``, defaulting to ``Unknown`` for null, unmatched or uncategorized videos."""
    joined_df = join_lookup(df, videos_df.select("video_id", "category"), ["video_id"])
    return joined_df.withColumn("category", coalesce("category", lit(UNKNOWN_CATEGORY)))


def count_per_category(
    df: DataFrame, videos_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Count rows as ``n`` per ``category`` and ``key``, excluding videos without a category."""
    per_video_df = df.groupBy("video_id", *key).agg(count("*").alias("n"))
    categories_df = videos_df.select("video_id", "category").dropna()
    joined_df = join_lookup(per_video_df, categories_df, ["video_id"], "inner")
    return sum_per_key(joined_df.drop("video_id"), ["category", *key])


def is_opinion() -> Column:
    """Return a predicate that is true when ``sentiment`` is positive or negative."""
    return col("sentiment").isin(POSITIVE, NEGATIVE)


def with_utc_day(df: DataFrame) -> DataFrame:
    """Add ``day``, the UTC date of ``ts``, dropping rows where ``ts`` is null."""
    return df.filter(col("ts").isNotNull()).withColumn("day", to_utc_date(col("ts")))


def daily_sentiment_counts(results_df: DataFrame) -> DataFrame:
    """Count comments as ``n`` per ``day`` and ``sentiment``, treating a null label as ``unknown``."""
    labelled_df = with_utc_day(results_df).fillna({"sentiment": UNKNOWN})
    return labelled_df.groupBy("day", "sentiment").agg(count("*").alias("n"))


def with_share(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``share``, each row's ``n`` as a fraction of its group total."""
    return counts_df.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy(*group_cols))
    )


def rank_top_categories(
    counts_df: DataFrame, group_cols: Sequence[str], k: int, *extra_cols: str
) -> DataFrame:
    """Return the top ``k`` categories by ``n`` in each group, breaking ties alphabetically."""
    top_df = top_per_group(counts_df, group_cols, [desc("n"), "category"], k)
    return top_df.select(*group_cols, "rank", "category", "n", *extra_cols)


def with_daily_change(counts_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute the change in ``n`` between each ``day`` and the previous day present in the data."""
    day_window = Window.orderBy("day")
    prev_count = lag("n").over(day_window)
    return counts_df.select(
        "day",
        "n",
        lag("day").over(day_window).alias("previous_day"),
        (col("n") - prev_count).alias("change"),
        ((col("n") - prev_count) / prev_count).alias("change_ratio"),
        *extra_cols,
    )


def country_breakdown(results_df: DataFrame) -> DataFrame:
    """Count sentiment labels per country and language, with country subtotals and a grand total."""
    level_names = array(lit("language"), lit("country"), lit(None), lit("total"))
    return (
        results_df.fillna({"country": UNKNOWN_COUNTRY, "language": UNKNOWN_LANGUAGE})
        .rollup("country", "language")
        .agg(
            get(level_names, grouping_id().cast("int")).alias("level"),
            count("*").alias("n"),
            *map(count_label, LABELS),
        )
        .fillna({"country": ROLLUP_ALL, "language": ROLLUP_ALL})
        .select(
            "level",
            "country",
            "language",
            "n",
            *LABELS,
            net_sentiment().alias("net_sentiment"),
        )
    )


def video_scorecards(results_df: DataFrame, videos_df: DataFrame) -> DataFrame:
    """Return comment and commenter counts per video, with unweighted and like-weighted net sentiment."""
    weight = greatest("like_count", lit(0)).cast("decimal(20, 0)") + 1
    sign = when(col("sentiment") == POSITIVE, 1).when(col("sentiment") == NEGATIVE, -1)
    metrics_df = results_df.groupBy("video_id").agg(
        count("*").alias("n"),
        count_label(POSITIVE),
        count_label(NEGATIVE),
        count_distinct("author_id").alias("commenters"),
        (F.sum(sign.otherwise(0) * weight).cast("double") / F.sum(weight)).alias(
            "weighted_net"
        ),
        F.max("ts").alias("last_ts"),
    )
    count_cols = ["n", POSITIVE, NEGATIVE, "commenters"]
    return (
        videos_df.join(metrics_df, "video_id", "left")
        .fillna(0, count_cols)
        .withColumn("net_sentiment", net_sentiment())
        .select(
            "video_id",
            "channel_id",
            "category",
            *count_cols,
            "net_sentiment",
            "weighted_net",
            "last_ts",
        )
    )


def moving_net_sentiment(results_df: DataFrame, videos_df: DataFrame) -> DataFrame:
    """Compute rolling net sentiment per category and day, over that day and the previous six calendar days."""
    per_video_df = (
        with_utc_day(results_df)
        .groupBy("video_id", "day")
        .agg(count("*").alias("n"), count_label(POSITIVE), count_label(NEGATIVE))
    )
    daily_df = sum_per_key(
        with_category(per_video_df, videos_df).drop("video_id"), ["category", "day"]
    )
    window_7d = (
        Window.partitionBy("category").orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    n_7d = F.sum("n").over(window_7d)
    net_count = F.sum(col(POSITIVE) - col(NEGATIVE)).over(window_7d)
    return daily_df.select(
        "category", "day", "n", n_7d.alias("n_7d"), (net_count / n_7d).alias("net_7d")
    )


def detect_negative_spikes(
    results_df: DataFrame, min_count: int = 3, factor: int = 3, lookback_days: int = 7
) -> DataFrame:
    """Find days on which a video's negative comment count exceeds ``factor`` times its trailing daily mean.

    The mean covers the previous ``lookback_days`` calendar days. A spike needs at least ``min_count`` comments.
    """
    negative_count = col(NEGATIVE)
    negative_df = results_df.filter(
        (col("sentiment") == NEGATIVE) & col("video_id").isNotNull()
    )
    daily_df = (
        with_utc_day(negative_df)
        .groupBy("video_id", "day")
        .agg(count("*").alias(NEGATIVE))
    )
    lookback_window = (
        Window.partitionBy("video_id")
        .orderBy(unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    return daily_df.withColumn(
        "prior_negative", coalesce(F.sum(negative_count).over(lookback_window), lit(0))
    ).filter(
        (negative_count >= min_count)
        & (lookback_days * negative_count > factor * col("prior_negative"))
    )


def rank_most_liked(results_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` positive and top ``k`` negative comments per video, ranked by like count."""
    opinions_df = results_df.filter(is_opinion() & col("video_id").isNotNull()).fillna(
        {"like_count": 0}
    )
    group_cols = ["video_id", "sentiment"]
    return top_per_group(
        opinions_df, group_cols, [desc("like_count"), "comment_id"], k
    ).select(*group_cols, "rank", "comment_id", "like_count", "comment")


def distinguishing_terms(
    results_df: DataFrame, videos_df: DataFrame, stop_words_df: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` terms most indicative of each sentiment (positive and negative) per category.

    A term's ``margin`` is the difference between its document frequencies in the two sentiments.
    The category is joined before exploding into terms, as there are fewer comments than words.
    """
    opinions_df = with_category(results_df.filter(is_opinion()), videos_df)
    terms = array_distinct(tokens(col("translated_comment")))
    term_counts_df = (
        opinions_df.select("category", "sentiment", explode(terms).alias("term"))
        .groupBy("category", "term")
        .agg(count_label(POSITIVE), count_label(NEGATIVE))
        .join(stop_words_df, col("term") == stop_words_df["word"], "left_anti")
    )
    signed_margin = col(POSITIVE) - col(NEGATIVE)
    margins_df = term_counts_df.filter(signed_margin != 0).select(
        "category",
        when(signed_margin > 0, POSITIVE).otherwise(NEGATIVE).alias("sentiment"),
        "term",
        greatest(POSITIVE, NEGATIVE).alias("n"),
        F.abs(signed_margin).alias("margin"),
    )
    group_cols = ["category", "sentiment"]
    return top_per_group(margins_df, group_cols, [desc("margin"), "term"], k).select(
        *group_cols, "rank", "term", "n", "margin"
    )


def sentiment_by_age(results_df: DataFrame, videos_df: DataFrame) -> DataFrame:
    """Count comments per category and whole days since the video was published, with a cumulative share."""
    publish_times_df = videos_df.select("video_id", "category", "published_at")
    age_micros = unix_micros("ts") - unix_micros("published_at")
    counts_df = (
        join_lookup(results_df, publish_times_df, ["video_id"], "inner")
        .filter(age_micros >= 0)
        .groupBy(
            coalesce("category", lit(UNKNOWN_CATEGORY)).alias("category"),
            count_whole_periods(age_micros, MICROS_PER_DAY)
            .cast("int")
            .alias("age_days"),
        )
        .agg(count("*").alias("n"), count_label(POSITIVE), count_label(NEGATIVE))
    )
    category_window = Window.partitionBy("category")
    running_total = F.sum("n").over(category_window.orderBy("age_days"))
    return counts_df.withColumn(
        "cumulative_share", running_total / F.sum("n").over(category_window)
    )
