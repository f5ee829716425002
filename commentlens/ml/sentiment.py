"""A three-class logistic regression that predicts sentiment from comment text."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, HashingTF, IndexToString, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    pmod,
    unwrap_udt,
    when,
    xxhash64,
)

from commentlens.functions.polarity import LABELS, UNKNOWN
from commentlens.functions.text import has_min_trimmed_length
from commentlens.ml.sharded_validation import cross_validate
from commentlens.operators.calibration import usable, validate_labels
from commentlens.operators.common import cached, repartition_if_few_splits

log = logging.getLogger(__name__)

# Terms are hashed into this many features, so no term is dropped and model size is independent of corpus size.
NUM_BUCKETS = 1 << 18

# Fitting runs one Spark job per iteration, so each task needs at least this many examples to amortize the overhead.
EXAMPLES_PER_TASK = 20_000

# MLlib sends every gradient of every fit to the driver, so its cross-validation is only used up to this many features.
MAX_CENTRAL_FEATURES = 1 << 15

# Words that negate what follows, in the languages that the library detects.
NEGATIONS = tuple(
    "not no never dont doesnt didnt isnt wasnt cant wont nunca não pas jamais nicht nie kein "
    "değil asla не никогда لا ليس أبدا না".split()
)

# Tokenize into words and emoji. A token up to two positions after a negation becomes a separate term, so "not
# very good" does not count as "good". The empty term is appended so that every text has at least one term.
# Written in SQL so that it is exported with the model.
_TERMS_SQL = rf"""
SELECT * EXCEPT (_words), array_append(transform(_words, (word, place) ->
    if(get(_words, place - 1) IN {NEGATIONS} OR get(_words, place - 2) IN {NEGATIONS},
       concat('not ', word), word)), '') AS _terms
FROM (
    SELECT *, regexp_extract_all(
        replace(replace(lower(coalesce(comment, '')), chr(39)), '’'),
        r'[\p{{L}}\p{{M}}\p{{N}}_]+|\p{{So}}', 0) AS _words
    FROM __THIS__)
"""

_TEMP_COLUMNS = ("_terms", "_features", "_margins", "_probabilities", "_choice")


@dataclass(frozen=True)
class TuningResult:
    """Cross-validation results, with the best candidate refitted on all folds."""

    model: PipelineModel
    n_train: int
    accuracies: list[float]

    @property
    def best(self) -> int:
        """The index of the most accurate candidate, or of the first such candidate on a tie."""
        return self.accuracies.index(max(self.accuracies))


def audit_labels(examples: DataFrame) -> dict[str, int]:
    """Count and log the examples by validation status: ``usable`` or the problem found."""
    status = coalesce("problem", lit("usable"))
    counts = dict(validate_labels(examples).groupBy(status).count().collect())
    log.log(
        logging.WARNING if counts.keys() - {"usable"} else logging.INFO,
        "labelled examples: %s",
        counts,
    )
    return counts


def training_set(examples: DataFrame) -> DataFrame:
    """Return the usable examples in the training split."""
    return usable(examples.filter(~col("is_test")))


def held_out_set(examples: DataFrame) -> DataFrame:
    """Return the usable examples in the held-out test split."""
    return usable(examples.filter(col("is_test")))


def train(
    examples: DataFrame, strength: float | None = None, buckets: int = NUM_BUCKETS
) -> PipelineModel:
    """Fit a model on rows with ``comment`` and ``label`` columns.

    The L2 regularization ``strength`` defaults to one over the number of examples, a unit prior on each weight.
    """
    with _featurize(examples.select("comment", "label"), buckets) as (
        features_df,
        build_pipeline,
        num_examples,
    ):
        return build_pipeline(
            build_classifier(strength or 1 / num_examples).fit(features_df)
        )


def tune(
    examples: DataFrame,
    strengths: Sequence[float],
    num_folds: int = 3,
    buckets: int = NUM_BUCKETS,
    max_central_features: int = MAX_CENTRAL_FEATURES,
) -> TuningResult:
    """Select the L2 regularization strength by cross-validation, assigning folds by a hash of ``example_id``.

    If the data has more than ``max_central_features`` distinct buckets, the per-fold models stay on the executors and
    only the best candidate is refitted through the driver. Both paths take the same steps and differ only by rounding.
    """
    fold_hash = xxhash64("example_id").alias("_lot")
    with _featurize(examples.select("comment", "label", fold_hash), buckets) as (
        features_df,
        build_pipeline,
        num_examples,
    ):
        features_df, estimator = features_df.select(
            "_features", "_class", "_lot"
        ), build_classifier(strengths[0])
        if features_df.first()["_features"].size > max_central_features:
            stopping_criteria = estimator.getMaxIter(), estimator.getTol()
            accuracies = cross_validate(
                features_df, len(LABELS), strengths, num_folds, *stopping_criteria
            )
            best_model = build_classifier(strengths[np.argmax(accuracies)]).fit(
                features_df
            )
        else:
            cv_model = CrossValidator(
                estimator=estimator,
                estimatorParamMaps=ParamGridBuilder()
                .addGrid(estimator.regParam, strengths)
                .build(),
                evaluator=MulticlassClassificationEvaluator(
                    predictionCol="_choice", labelCol="_class", metricName="accuracy"
                ),
                numFolds=num_folds,
                foldCol="_fold",
                parallelism=len(strengths),
            ).fit(
                features_df.select(
                    "_features",
                    "_class",
                    pmod("_lot", lit(num_folds)).cast("int").alias("_fold"),
                )
            )
            accuracies, best_model = cv_model.avgMetrics, cv_model.bestModel
    return TuningResult(
        build_pipeline(best_model),
        num_examples,
        [float(accuracy) for accuracy in accuracies],
    )


def with_buckets(df: DataFrame, buckets: int = NUM_BUCKETS) -> DataFrame:
    """Add ``_buckets``, the hashed feature indices of the terms in ``comment``. The array is never empty."""
    hashed_df = PipelineModel(_build_text_stages(buckets)).transform(df)
    return hashed_df.withColumn("_buckets", unwrap_udt("_features")["indices"]).drop(
        "_terms", "_features"
    )


def build_model_from_weights(
    weights: np.ndarray, intercepts: Sequence[float] = (0.0,) * len(LABELS)
) -> PipelineModel:
    """Build a pipeline model from a weight matrix with one row per bucket and one column per label."""
    # Use a dense matrix so a prediction reads only the weights of its own terms. MLlib scans all buckets of a sparse one.
    coefficients = DenseMatrix(len(LABELS), len(weights), weights.ravel())
    estimator = build_classifier(0.0)
    # MLlib has no Python constructor for this model, so call the JVM one.
    constructor_args = (
        estimator.uid,
        coefficients,
        DenseVector(intercepts),
        len(LABELS),
        True,
    )
    java_model = estimator._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel", *constructor_args
    )
    classifier = LogisticRegressionModel(java_model)
    label_decoder = IndexToString(
        inputCol="_choice", outputCol="predicted", labels=list(LABELS)
    )
    return PipelineModel(
        [
            *_build_text_stages(len(weights)),
            estimator._copyValues(classifier),
            label_decoder,
        ]
    )


def predict(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``predicted`` label for ``comment``, and a ``p_<label>`` probability column for each label."""
    probabilities = vector_to_array(col("_probabilities"))
    labels = model.stages[-1].getLabels()
    return (
        model.transform(df)
        .withColumns(
            {f"p_{label}": probabilities[index] for index, label in enumerate(labels)}
        )
        .drop(*_TEMP_COLUMNS)
    )


def classify(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``is_scored``, ``sentiment`` and the probability columns, overwriting any that already exist.

    Null or very short text is not scored: its sentiment is ``unknown`` and its probabilities are null.
    """
    is_scored = has_min_trimmed_length(col("comment"))
    return (
        predict(df, model)
        .withColumns(
            {
                "is_scored": is_scored,
                "sentiment": when(is_scored, col("predicted")).otherwise(UNKNOWN),
                **{
                    f"p_{label}": when(is_scored, col(f"p_{label}")) for label in LABELS
                },
            }
        )
        .drop("predicted")
    )


def packed(examples: DataFrame, num_examples: int) -> DataFrame:
    """Coalesce the examples to at most one partition per ``EXAMPLES_PER_TASK`` rows, rounded up."""
    return examples.coalesce(math.ceil(num_examples / EXAMPLES_PER_TASK))


def build_classifier(strength: float) -> LogisticRegression:
    """Build the logistic regression estimator that predicts ``_class`` from ``_features``.

    Features are binary and are not standardized, because that would weaken the regularization of rare terms.
    """
    return LogisticRegression(
        featuresCol="_features",
        labelCol="_class",
        rawPredictionCol="_margins",
        probabilityCol="_probabilities",
        predictionCol="_choice",
        family="multinomial",
        regParam=strength,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )


def class_index() -> Column:
    """Encode ``label`` as its index in ``LABELS``, with metadata that declares three classes even if one is absent."""
    label_index = array_position(lit(list(LABELS)), col("label")) - 1
    nominal_metadata = {"ml_attr": {"type": "nominal", "vals": list(LABELS)}}
    return label_index.cast("double").alias("_class", metadata=nominal_metadata)


@contextmanager
def _featurize(
    examples: DataFrame, buckets: int
) -> Iterator[
    tuple[DataFrame, Callable[[LogisticRegressionModel], PipelineModel], int]
]:
    """Yield the featurized examples, a function that builds a full pipeline from a fitted classifier, and the row count.

    The examples gain ``_features`` and ``_class`` columns. Only buckets that occur in the data are fitted, since
    the weights of the others would stay zero anyway.
    """
    hashed_df = with_buckets(repartition_if_few_splits(examples), buckets).withColumn(
        "_buckets", col("_buckets").cast("array<string>")
    )
    with cached(
        hashed_df.select("*", class_index()).drop("comment", "label")
    ) as cached_df:
        num_examples = cached_df.count()
        if num_examples == 0:
            raise ValueError("there are no usable examples to train on")
        vectorizer_model = CountVectorizer(
            inputCol="_buckets", outputCol="_features", vocabSize=buckets
        ).fit(cached_df)

        def build_pipeline(classifier: LogisticRegressionModel) -> PipelineModel:
            weights = np.zeros((buckets, len(LABELS)))
            weights[np.array(vectorizer_model.vocabulary, int)] = (
                classifier.coefficientMatrix.toArray().T
            )
            return build_model_from_weights(
                weights, classifier.interceptVector.toArray()
            )

        yield vectorizer_model.transform(
            packed(cached_df, num_examples)
        ), build_pipeline, num_examples


def _build_text_stages(buckets: int) -> list[SQLTransformer | HashingTF]:
    vectorizer = HashingTF(
        inputCol="_terms", outputCol="_features", numFeatures=buckets, binary=True
    )
    return [SQLTransformer(statement=_TERMS_SQL), vectorizer]
