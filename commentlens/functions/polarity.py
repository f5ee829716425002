"""Lexicon-based polarity scoring and sentiment labels.

Word scores stay integers until the final division. Floating-point sums depend on summation order, which
could put a mean of exactly 0.2 on either side of the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    least,
    lit,
    transform,
    try_divide,
    when,
)

POSITIVE = "positive"
NEGATIVE = "negative"
NEUTRAL = "neutral"
UNKNOWN = "unknown"
LABELS = (POSITIVE, NEGATIVE, NEUTRAL)

# A polarity is neutral unless its absolute value is strictly greater than this threshold.
POLARITY_THRESHOLD = 0.2

# A polarity of 1 in fixed point (thousandths times percent). The scale is doubled so negation can halve it exactly.
_MAX_SCALED_POLARITY = 1000 * 100
_POLARITY_SCALE = 2 * _MAX_SCALED_POLARITY


def score_opinion_words(entries: Column) -> Column:
    """Return the score of each opinion word, given the lexicon entry (or null) of every token in order.

    An intensifier directly before the word scales its score, capped at an absolute polarity of 1. A negation
    directly before the word, or directly before that intensifier, flips the sign and halves the score.
    """

    def score_entry(entry: Column, index: Column) -> Column:
        prev_entry = get(entries, index - 1)
        second_prev_entry = get(entries, index - 2)
        intensity = prev_entry["intensity_pct"]
        scaled = entry["polarity_milli"].cast("long") * coalesce(intensity, lit(100))
        clamped = greatest(
            least(scaled, lit(_MAX_SCALED_POLARITY)), lit(-_MAX_SCALED_POLARITY)
        )
        is_negated = prev_entry["is_negation"] | (
            intensity.isNotNull() & second_prev_entry["is_negation"]
        )
        return when(
            entry["polarity_milli"].isNotNull(),
            clamped * when(is_negated, -1).otherwise(2),
        )

    return array_compact(transform(entries, score_entry))


def mean_polarity(scores: Column) -> Column:
    """Average the output of ``score_opinion_words`` into [-1, 1]. Returns 0 for an empty array and null for null."""
    total = aggregate(scores, lit(0).cast("long"), lambda acc, score: acc + score)
    num_scores = greatest(array_size(scores), lit(1)).cast("long")
    return total / (num_scores * _POLARITY_SCALE)


def polarity_label(
    polarity: Column, threshold: float | Column = POLARITY_THRESHOLD
) -> Column:
    """Return ``positive`` above ``threshold``, ``negative`` below ``-threshold``, and ``neutral`` otherwise."""
    return (
        when(polarity > threshold, POSITIVE)
        .when(polarity < -threshold, NEGATIVE)
        .otherwise(NEUTRAL)
    )


def count_label(label: str, column: str = "sentiment") -> Column:
    """Return an aggregate, aliased to ``label``, that counts the rows where ``column`` equals ``label``."""
    return count_if(col(column) == label).alias(label)


def net_sentiment() -> Column:
    """Compute ``(positive - negative) / n`` from the columns with those names. Returns null where ``n`` is 0."""
    return try_divide(col(POSITIVE) - col(NEGATIVE), col("n"))
