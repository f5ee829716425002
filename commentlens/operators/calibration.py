"""Evaluate and tune the lexicon scorer using manual labels and ablations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    lower,
    row_number,
    trim,
    try_divide,
    when,
    xxhash64,
)

from commentlens.functions.polarity import LABELS, polarity_label
from commentlens.functions.text import tokens
from commentlens.operators.common import (
    COLUMN_BYTES,
    KEY_ROW_BYTES,
    MAX_BROADCAST_BYTES,
    compute_once,
    join_lookup,
)
from commentlens.operators.scoring import DROPPED, with_outcome, with_sentiment
from commentlens.operators.vocabulary import Vocabulary
from commentlens.session import materialize

# Maximum number of word scores that fit in one broadcast.
MAX_BROADCAST_WORDS = MAX_BROADCAST_BYTES // (KEY_ROW_BYTES + 2 * COLUMN_BYTES)


def validate_labels(examples_df: DataFrame) -> DataFrame:
    """Add the normalized manual ``label`` and ``problem``: the reason an example is invalid, or null."""
    label = lower(trim("sentiment"))
    invalid_reason = (
        when(col("comment").isNull(), "no_comment")
        .when(label.isNull() | (label == ""), "no_label")
        .when(~label.isin(*LABELS), "other_label")
    )
    return examples_df.withColumns({"label": label, "problem": invalid_reason})


def usable(examples_df: DataFrame) -> DataFrame:
    """Return the examples that have a comment and one of the three valid labels, added as ``label``."""
    return validate_labels(examples_df).filter(col("problem").isNull()).drop("problem")


def threshold_accuracy(
    scored_df: DataFrame, thresholds_milli: Sequence[int]
) -> DataFrame:
    """Return prediction counts and accuracy per threshold, given rows with a ``polarity`` and a manual ``label``.

    Rows are pre-aggregated by label and polarity, so only the counts are replicated per threshold, not the examples.
    """
    predicted = polarity_label(col("polarity"), col("threshold_milli") / 1000)
    n = col("n")
    zero_count_df = scored_df.sparkSession.range(1).select(lit(0).alias("n"))
    sweep_df = (
        scored_df.groupBy("label", "polarity")
        .agg(count("*").alias("n"))
        .unionByName(zero_count_df, allowMissingColumns=True)
        .withColumn("threshold_milli", explode(lit(list(thresholds_milli))))
        .groupBy("threshold_milli")
        .agg(
            *(
                F.sum(when(predicted == label, n).otherwise(0)).alias(f"n_{label}")
                for label in LABELS
            ),
            F.sum(when(predicted == col("label"), n).otherwise(0)).alias("correct"),
            F.sum(n).alias("examples"),
        )
    )
    rank_window = Window.orderBy(desc("correct"), "threshold_milli")
    return sweep_df.withColumns(
        {
            "accuracy": try_divide("correct", "examples"),
            "is_best": row_number().over(rank_window) == 1,
        }
    ).drop("examples")


def compare_ablation_labels(
    comments_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Count label transitions under two ablations: stripping emoji before enrichment, and skipping translation.

    ``comments_df`` must have ``comment_id`` and ``comment``; duplicates are counted once. A variant is
    scored only where its text differs from the text used for the baseline label.
    """
    comment = col("comment")
    base_label = col("base_label")
    stage = col("stage")
    df = with_outcome(comments_df, vocabulary).withColumnRenamed(
        "outcome", "base_label"
    )

    cleaned = col("cleaned_comment")
    df = df.withColumn("_text", when(cleaned != col("translated_comment"), cleaned))
    df = with_sentiment(df, vocabulary.lexicon, "_text", "untranslated")
    untranslated_label = (
        when(stage == "clean", DROPPED)
        .when(col("_text").isNull(), base_label)
        .otherwise(col("untranslated"))
    )
    df = df.select(
        "comment_id", "comment", base_label, untranslated_label.alias("untranslated")
    )

    df = compute_once(df, "_text", vocabulary.emoji.strip(comment))
    df = df.withColumn("_text", when(col("_text") != comment, col("_text")))
    df = with_outcome(df, vocabulary, "_text")
    emoji_deleted_label = when(col("_text").isNull(), base_label).otherwise(
        col("outcome")
    )

    variants = ["emoji_deleted", "untranslated"]
    return (
        df.select(
            "comment_id",
            base_label,
            emoji_deleted_label.alias("emoji_deleted"),
            "untranslated",
        )
        .distinct()
        .unpivot(["base_label"], variants, "variant", "variant_label")
        .groupBy("variant", "base_label", "variant_label")
        .agg(count("*").alias("n"))
    )


def propagate_polarity(
    comments_df: DataFrame,
    lexicon_df: DataFrame,
    stop_words_df: DataFrame,
    text: str = "translated_comment",
    min_comments: int = 5,
    passes: int = 5,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Estimate a ``score`` for each common word missing from the lexicon, using label propagation.

    Seed words keep their lexicon polarity and all others start at 0. Each pass assigns every comment the
    mean score of its words, then every word the mean score of its comments. Comments and words form a
    bipartite graph with one edge per distinct word in a comment, so comments are never compared pairwise.

    The edges are materialized once, with each word stored as a 64-bit hash. Scores for up to ``broadcast_words``
    of the most frequent words are broadcast, so only the edges of rare words are shuffled by word.
    """
    distinct_words = explode(array_distinct(tokens(col(text)))).alias("word")
    mentions_df = materialize(
        comments_df.select("comment_id", distinct_words), "mentions"
    )
    words_df = materialize(
        mentions_df.groupBy("word")
        .agg(count("*").alias("n_comments"))
        .filter(col("n_comments") >= min_comments)
        .join(stop_words_df, "word", "left_anti")
        .join(lexicon_df.withColumn("is_listed", lit(True)), "word", "left")
        .select(
            "word",
            "n_comments",
            "is_listed",
            (col("polarity_milli") / 1000).alias("seed"),
        )
        .withColumn("word_id", xxhash64("word")),
        "words",
    )
    # At most n words can each exceed 1/n of all mentions, so this cutoff bounds the broadcast for large vocabularies.
    num_words, total_mentions = words_df.agg(count("*"), F.sum("n_comments")).first()
    is_frequent = col("n_comments") > (
        total_mentions / broadcast_words if num_words > broadcast_words else 0
    )

    def join_scores(edges_df: DataFrame, scores_df: DataFrame) -> DataFrame:
        frequent_scores_df = broadcast(scores_df.filter(is_frequent))
        if num_words <= broadcast_words:
            return edges_df.join(frequent_scores_df, "word_id")
        rare_edges_df = edges_df.join(
            frequent_scores_df.select("word_id"), "word_id", "left_anti"
        )
        rare_scored_df = join_lookup(
            rare_edges_df, scores_df.filter(~is_frequent), ["word_id"], "inner"
        )
        return edges_df.join(frequent_scores_df, "word_id").union(rare_scored_df)

    scores_df = words_df.select(
        "word_id", "n_comments", "seed", coalesce("seed", lit(0.0)).alias("score")
    )
    hashed_df = mentions_df.select("comment_id", xxhash64("word").alias("word_id"))
    edges_df = materialize(
        join_scores(hashed_df, scores_df).select("comment_id", "word_id"), "edges"
    )
    for _ in range(passes):
        comment_means_df = join_scores(edges_df, scores_df).withColumn(
            "score", avg("score").over(Window.partitionBy("comment_id"))
        )
        by_word = comment_means_df.groupBy("word_id", "n_comments", "seed")
        scores_df = materialize(
            by_word.agg(coalesce("seed", avg("score")).alias("score")), "scores"
        )
    proposed_df = words_df.filter(col("is_listed").isNull()).join(
        scores_df.select("word_id", "score"), "word_id"
    )
    return proposed_df.select("word", "n_comments", "score")
