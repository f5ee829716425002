"""Evaluation metrics and feature importance for the sentiment model."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from commentlens.functions.language import UNKNOWN_LANGUAGE
from commentlens.functions.polarity import LABELS
from commentlens.functions.text import tokens
from commentlens.ml.sentiment import class_index, build_classifier, packed
from commentlens.operators.common import (
    cached,
    join_lookup,
    repartition_if_few_splits,
    top_per_group,
)
from commentlens.operators.reports import ROLLUP_ALL
from commentlens.session import materialize

# Approximate cap on the number of labelled examples used to fit per-term weights.
MAX_FITTED_EXAMPLES = 2_000_000


def accuracy(predictions: DataFrame, label_col: str = "label") -> float | None:
    """Return the fraction of rows where ``predicted`` equals ``label_col``, or None if there are no rows."""
    is_correct = (col("predicted") == col(label_col)).cast("int")
    return predictions.agg(avg(is_correct)).first()[0]


def class_metrics(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for each label, per ``language`` and overall (``*``)."""
    confusion = (
        predictions.fillna({"language": UNKNOWN_LANGUAGE})
        .groupBy("language", "label", "predicted")
        .count()
    )

    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    def build_label_counts(label: str) -> Column:
        is_actual = col("label") == label
        is_predicted = col("predicted") == label
        return struct(
            lit(label).alias("label"),
            count_where(is_actual).alias("support"),
            count_where(is_predicted).alias("predicted"),
            count_where(is_actual & is_predicted).alias("correct"),
        )

    per_label = array(*map(build_label_counts, LABELS)).alias("per_label")
    overall = confusion.agg(lit(ROLLUP_ALL).alias("language"), per_label)
    return (
        confusion.groupBy("language")
        .agg(per_label)
        .union(overall)
        .select("language", inline("per_label"))
        .withColumns(
            {
                "precision": try_divide("correct", "predicted"),
                "recall": try_divide("correct", "support"),
                "f1": try_divide(2 * col("correct"), col("support") + col("predicted")),
            }
        )
    )


def agreement(labelled: DataFrame) -> DataFrame:
    """Return the distribution of the model's ``sentiment`` and the agreement rate for each ``lexicon_label``."""
    sentiment = col("sentiment")
    return labelled.groupBy("lexicon_label").agg(
        count("*").alias("n"),
        *(count_if(sentiment == label).alias(f"model_{label}") for label in LABELS),
        (count_if(sentiment == col("lexicon_label")) / count("*")).alias("agreement"),
    )


def get_top_weighted_terms(
    examples: DataFrame,
    k: int,
    min_examples: int = 5,
    max_fitted_examples: int = MAX_FITTED_EXAMPLES,
) -> DataFrame:
    """Return each label's ``k`` highest-weight terms in a bag-of-words regression, with their ``n_examples``.

    The vocabulary is every token found in at least ``min_examples`` of all examples; rarer ones get spurious weights.
    The regression has one weight per term, so larger inputs are randomly downsampled to about
    ``max_fitted_examples`` examples for fitting. Terms missing from the sample get weight 0.
    """
    distinct_tokens = array_distinct(tokens(col("comment"))).alias("tokens")
    tokenized = repartition_if_few_splits(examples.select("comment", "label")).select(
        distinct_tokens, "label"
    )
    tokenized = materialize(
        tokenized.withColumn("example", monotonically_increasing_id()), "tokens"
    )
    term_counts = (
        tokenized.select(explode("tokens").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("n_examples"))
    )
    terms = materialize(term_counts.filter(col("n_examples") >= min_examples), "terms")

    downsample_factor = greatest(lit(tokenized.count() / max_fitted_examples), lit(1))
    sample = tokenized.filter(
        pmod(xxhash64("example"), lit(1 << 40)) * downsample_factor < 1 << 40
    )
    mentions = join_lookup(
        sample.select("example", "label", explode_outer("tokens").alias("term")),
        terms,
        ["term"],
    )
    in_vocabulary_terms = collect_list(
        when(col("n_examples").isNotNull(), col("term"))
    ).alias("_terms")
    weights = _fit_term_weights(
        mentions.groupBy("example", "label")
        .agg(in_vocabulary_terms)
        .select("_terms", class_index())
    )

    weighted_terms = (
        terms.join(weights, "term", "left")
        .fillna(0.0, LABELS)
        .unpivot(terms.columns, LABELS, "label", "weight")
    )
    return top_per_group(weighted_terms, ["label"], [desc("weight"), "term"], k).select(
        "label", "rank", "term", "weight", "n_examples"
    )


def _fit_term_weights(examples: DataFrame) -> DataFrame:
    """Fit the classifier and return one row per ``term``, with a weight column for each label."""
    vocabulary, weights = [], [[] for _ in LABELS]
    with cached(examples):
        n_examples, n_occurrences = examples.agg(
            count("*"), F.sum(array_size("_terms"))
        ).first()
        if n_occurrences:
            vectorizer = CountVectorizer(
                inputCol="_terms", outputCol="_features", vocabSize=2**31 - 1
            ).fit(examples)
            model = build_classifier(1 / n_examples).fit(
                vectorizer.transform(packed(examples, n_examples))
            )
            vocabulary, weights = (
                vectorizer.vocabulary,
                model.coefficientMatrix.toArray(),
            )
    columns = {
        label: pa.array(row, pa.float64()) for label, row in zip(LABELS, weights)
    }
    return examples.sparkSession.createDataFrame(
        pa.table({"term": pa.array(vocabulary, pa.string()), **columns})
    )
