"""Polarity scoring and sentiment labelling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col, lit, when

from commentlens.functions.polarity import (
    POLARITY_THRESHOLD,
    UNKNOWN,
    score_opinion_words,
    mean_polarity,
    polarity_label,
)
from commentlens.functions.text import has_min_trimmed_length, tokens
from commentlens.operators.common import compute_once
from commentlens.operators.dictionary import LookupTable
from commentlens.operators.enrichment import (
    NO_PLUGINS,
    Plugins,
    enrich_with_drop_reason,
)
from commentlens.operators.user_code import FAILED, SKIPPED, Batched, guarded_call
from commentlens.operators.vocabulary import Vocabulary

DROPPED = "dropped"
SCORED = "scored"

# Takes a text and returns its sentiment label. May raise an exception.
Scorer = Callable[[str], str] | Batched


def with_polarity(
    df: DataFrame, lexicon: LookupTable, text_col: str = "comment"
) -> DataFrame:
    """Add ``hits``, the number of opinion words, and ``polarity``, their mean score from -1 to 1.

    Polarity is 0 for text with no opinion words and null for null text.
    """
    word_scores = col("_values")
    score_cols = {
        "hits": coalesce(array_size(word_scores), lit(0)),
        "polarity": mean_polarity(word_scores),
    }
    return (
        _with_hit_values(df, lexicon, text_col).withColumns(score_cols).drop("_values")
    )


def with_sentiment(
    df: DataFrame,
    lexicon: LookupTable,
    text_col: str = "comment",
    into: str = "sentiment",
    threshold: float = POLARITY_THRESHOLD,
) -> DataFrame:
    """Add or replace the sentiment label column ``into``. Null or very short text is labelled ``unknown``."""
    label = polarity_label(mean_polarity(col("_values")), threshold)
    label_or_unknown = when(has_min_trimmed_length(col(text_col)), label).otherwise(
        UNKNOWN
    )
    return compute_once(
        _with_hit_values(df, lexicon, text_col), into, label_or_unknown
    ).drop("_values")


def _with_hit_values(df: DataFrame, lexicon: LookupTable, text_col: str) -> DataFrame:
    df = lexicon.look_up(df, tokens(col(text_col)), "_roles")
    return compute_once(df, "_values", score_opinion_words(col("_roles"))).drop(
        "_roles"
    )


def with_custom_sentiment(
    df: DataFrame, scorer: Scorer, text_col: str = "comment"
) -> DataFrame:
    """Add ``sentiment`` from a user-defined scorer, and a ``status`` of scored, skipped or failed.

    Null or very short text is skipped. Skipped and failed rows are labelled ``unknown``.
    """
    comment = col(text_col)
    df = df.withColumn(
        "_call", guarded_call(scorer, has_min_trimmed_length(comment), comment)
    )
    failed = col("_call.failed")
    return df.withColumns(
        {
            "sentiment": coalesce("_call.answer", lit(UNKNOWN)),
            "status": when(failed, FAILED).when(~failed, SCORED).otherwise(SKIPPED),
        }
    ).drop("_call")


def with_outcome(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "comment",
    plugins: Plugins = NO_PLUGINS,
) -> DataFrame:
    """Enrich and score each row, adding ``outcome``: ``dropped`` or the translation's sentiment label.

    The output also includes the columns added by ``enrich_with_drop_reason``.
    """
    labelled_df = with_sentiment(
        enrich_with_drop_reason(df, vocabulary, text_col, plugins),
        vocabulary.lexicon,
        "translated_comment",
        "outcome",
    )
    return labelled_df.withColumn(
        "outcome", when(col("reason").isNull(), col("outcome")).otherwise(DROPPED)
    )


def get_relabelled_results(results_df: DataFrame, lexicon: LookupTable) -> DataFrame:
    """Rescore stored results with the lexicon and return the rows whose ``sentiment`` changed.

    The stored label is preserved as ``old_sentiment``.
    """
    rescored_df = with_sentiment(
        results_df.withColumn("old_sentiment", col("sentiment")),
        lexicon,
        "translated_comment",
    )
    return rescored_df.filter(~col("sentiment").eqNullSafe(col("old_sentiment")))
