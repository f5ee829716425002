"""Infer the topics of uncategorized videos from their comments.

A single comment is too short to cluster, so comments are pooled per video. Most words, including praise
and complaints, appear under any video; only terms concentrated in a few videos are used.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_repeat,
    array_size,
    array_sort,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    exp,
    explode,
    flatten,
    least,
    lit,
    log,
    log1p,
    log2,
    octet_length,
    pmod,
    struct,
    when,
)

from commentlens.functions.polarity import LABELS, count_label, net_sentiment
from commentlens.functions.text import tokens
from commentlens.operators.common import (
    KEY_ROW_BYTES,
    broadcast_if_small,
    cached,
    join_lookup,
    sum_per_key,
    top_per_group,
)
from commentlens.session import materialize
from commentlens.sources.files import empty_table

UNCATEGORIZED = "Uncategorized"

# Length of the feature vector (profile) that a video's topic terms are hashed into.
PROFILE_BUCKETS = 1 << 16

# A topic term must appear in at least this many videos, and recur within a video this many times more than by chance.
MIN_VIDEOS = 3
MIN_CONCENTRATION = 2.0

# Cap on a single video's weight, as a fraction of all words.
MAX_VIDEO_SHARE = 0.03

TERMS_PER_NAME = 3

# Strength, in pseudo-videos, of the prior that smooths a term's category distribution towards the overall one.
PRIOR_VIDEOS = 6.0


def discover_categories(
    results: DataFrame, stop_words: DataFrame, k: int = 12, seed: int = 0
) -> DataFrame:
    """Assign a ``category``, out of at most ``k``, to each ``video_id`` whose comments contain topic terms.

    A category is named after its most distinctive terms, such as ``oven / dough / flour``.
    """
    mentions = materialize(_count_term_mentions(results, stop_words), "video-terms")
    topic_terms = materialize(_select_topic_terms(mentions), "subject-terms")
    size_bytes = (
        topic_terms.agg(F.sum(octet_length("term") + KEY_ROW_BYTES)).first()[0] or 0
    )
    topic_mentions = materialize(
        mentions.join(broadcast_if_small(topic_terms, size_bytes), "term"), "subjects"
    )
    if topic_mentions.isEmpty():
        return empty_table(results.sparkSession, "video_id bigint, category string")
    clusters = materialize(_cluster_videos(topic_mentions, k, seed), "video-clusters")
    cluster_names = _name_clusters(join_lookup(topic_mentions, clusters, ["video_id"]))
    category = coalesce("category", concat(lit("mixed "), "cluster")).alias("category")
    return clusters.join(broadcast(cluster_names), "cluster", "left").select(
        "video_id", category
    )


def category_sentiment(results: DataFrame, categories: DataFrame) -> DataFrame:
    """Aggregate videos, comments and sentiment per discovered category. Each comment is counted exactly once."""
    per_video = results.groupBy("video_id").agg(
        count("*").alias("n"), *map(count_label, LABELS)
    )
    categorized = per_video.join(categories, "video_id", "left").select(
        coalesce("category", lit(UNCATEGORIZED)).alias("category"),
        col("video_id").isNotNull().cast("long").alias("videos"),
        "n",
        *LABELS,
    )
    return sum_per_key(categorized, ["category"]).withColumn(
        "net_sentiment", net_sentiment()
    )


def suggest_categories(
    videos: DataFrame, results: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Return one row per uncategorized video, with a ``suggested`` category or the ``reason`` there is none.

    Uses naive Bayes trained on the categorized videos, with log-scaled counts. Words that appear everywhere only
    add noise, so features are limited to topic terms and terms with at least half their videos in one category.
    ``shared_terms`` is the number of those terms that a video shares with the suggested category, and ``confidence``
    is that category's probability, normalized over the categories that share at least one term with the video.
    """
    mentions = materialize(_count_term_mentions(results, stop_words), "video-terms")
    log_counts = mentions.select("video_id", "term", log2(col("n") + 1).alias("mass"))
    video_terms = join_lookup(
        log_counts, videos.select("video_id", "category"), ["video_id"], "inner"
    )
    by_category = video_terms.dropna(subset=["category"]).groupBy("term", "category")
    counts = materialize(
        by_category.agg(count("*").alias("videos"), F.sum("mass").alias("mass")),
        "category-terms",
    )

    majority_terms = (
        counts.groupBy("term")
        .agg((2 * F.max("videos") >= F.sum("videos")).alias("leans"))
        .filter("leans")
    )
    feature_counts = counts.join(
        majority_terms.select("term").union(_select_topic_terms(mentions)),
        "term",
        "left_semi",
    )
    category_sizes = counts.groupBy("category").agg(F.sum("mass").alias("size"))
    prior = col("size") / (counts.agg(F.sum("mass")).first()[0] or 1)
    weight = log1p(col("mass") / (PRIOR_VIDEOS * prior)).alias("weight")
    weights = join_lookup(feature_counts, category_sizes, ["category"]).select(
        "term", "category", log(prior).alias("prior"), weight
    )
    uncategorized_terms = video_terms.filter(col("category").isNull()).drop("category")
    score = F.max("prior") + F.sum(col("mass") * col("weight"))
    scores = (
        join_lookup(uncategorized_terms, weights, ["term"], "inner")
        .groupBy("video_id", "category")
        .agg(score.alias("score"), count("*").alias("shared_terms"))
    )
    video_window = Window.partitionBy("video_id")
    with_odds = scores.withColumn(
        "odds", exp(col("score") - F.max("score").over(video_window))
    )
    with_confidence = with_odds.withColumn(
        "confidence", col("odds") / F.sum("odds").over(video_window)
    )
    top_categories = top_per_group(
        with_confidence, ["video_id"], [desc(F.round("score", 9)), "category"], 1
    )
    videos_with_terms = uncategorized_terms.groupBy("video_id").agg(
        lit("no_telling_words").alias("reason")
    )
    uncategorized_videos = (
        videos.filter(col("category").isNull())
        .select("video_id")
        .join(videos_with_terms, "video_id", "left")
    )
    return uncategorized_videos.join(top_categories, "video_id", "left").select(
        "video_id",
        col("category").alias("suggested"),
        "confidence",
        coalesce("shared_terms", lit(0)).alias("shared_terms"),
        when(col("category").isNull(), coalesce("reason", lit("no_words"))).alias(
            "reason"
        ),
    )


def _count_term_mentions(results: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count each video's comments (``n``) that contain each ``term``, excluding stop words."""
    terms = explode(array_distinct(tokens(col("translated_comment")))).alias("term")
    return (
        results.filter(col("video_id").isNotNull())
        .select("video_id", terms)
        .groupBy("video_id", "term")
        .agg(count("*").alias("n"))
        .join(stop_words, col("term") == stop_words["word"], "left_anti")
    )


def _select_topic_terms(mentions: DataFrame) -> DataFrame:
    """Select terms whose frequency in the videos that contain them is well above their overall frequency.

    Videos are weighted by word count, up to a cap. Otherwise the topic of one viral video
    would be mistaken for common vocabulary.
    """
    video_size = col("size")
    video_sizes = mentions.groupBy("video_id").agg(F.sum("n").alias("size"))
    max_weight = MAX_VIDEO_SHARE * (mentions.agg(F.sum("n")).first()[0] or 0)
    weight = least(video_size, lit(max_weight))
    total_weight = video_sizes.agg(F.sum(weight)).first()[0]
    frequency = col("n") / video_size
    leave_one_out_frequency = (col("n") - 1) / video_size
    return (
        join_lookup(mentions, video_sizes, ["video_id"])
        .groupBy("term")
        .agg(
            count("*").alias("videos"),
            F.sum(weight * frequency).alias("total"),
            F.sum(weight * frequency * leave_one_out_frequency).alias("recurrence"),
        )
        .filter(col("videos") >= MIN_VIDEOS)
        .filter(
            col("recurrence") * total_weight > MIN_CONCENTRATION * col("total") ** 2
        )
        .select("term")
    )


def _cluster_videos(topic_mentions: DataFrame, k: int, seed: int) -> DataFrame:
    """Cluster videos with k-means, using cosine distance between their profiles of log-scaled term counts.

    A profile of one or two terms carries little signal, so longer ones get far more weight in fitting the centroids.
    """
    # Aggregate by hash bucket first, so that no video collects more than PROFILE_BUCKETS distinct terms.
    buckets = topic_mentions.groupBy(
        "video_id", pmod(F.hash("term"), lit(PROFILE_BUCKETS)).alias("bucket")
    )
    repeated_buckets = array_repeat("bucket", ceil(log2(col("n") + 1)).cast("int"))
    profiles = (
        buckets.agg(F.sum("n").alias("n"))
        .groupBy("video_id")
        .agg(flatten(collect_list(repeated_buckets)).alias("terms"))
        .withColumn("weight", array_size("terms") ** 2)
    )
    with cached(profiles):
        counts = HashingTF(
            inputCol="terms", outputCol="counts", numFeatures=PROFILE_BUCKETS
        ).transform(profiles)
        # Normalize because the initial centroids are chosen by Euclidean distance, even with the cosine measure.
        features = Normalizer(inputCol="counts", outputCol="features").transform(counts)
        model = KMeans(
            k=k,
            seed=seed,
            distanceMeasure="cosine",
            weightCol="weight",
            predictionCol="cluster",
            maxIter=15,
        ).fit(features)
    return model.transform(features).select("video_id", "cluster")


def _name_clusters(clustered_mentions: DataFrame) -> DataFrame:
    """Name each cluster after terms that are common in its videos and rare in others.

    Each term is assigned only to the cluster with the most videos containing it, so names are unique.
    """
    counts = clustered_mentions.groupBy("cluster", "term").agg(
        count("*").alias("videos")
    )
    distinctiveness = col("videos") ** 2 / F.sum("videos").over(
        Window.partitionBy("term")
    )
    scored_terms = counts.withColumn("telling", distinctiveness)
    assigned_terms = top_per_group(
        scored_terms, ["term"], [desc("videos"), "cluster"], 1
    )
    top_terms = top_per_group(
        assigned_terms, ["cluster"], [desc("telling"), "term"], TERMS_PER_NAME
    )
    sorted_terms = array_sort(collect_list(struct("rank", "term")))["term"]
    return top_terms.groupBy("cluster").agg(
        array_join(sorted_terms, " / ").alias("category")
    )
