"""Tests that sharded cross-validation on the executors matches MLlib. The comment data is synthetic."""

from __future__ import annotations

import pickle
import random

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col

from commentlens.functions.polarity import LABELS
from commentlens.ml import sentiment, sharded_validation
from commentlens.ml.lbfgs import minimize
from commentlens.ml.sharded_validation import cross_validate

EXAMPLES_SCHEMA = "example_id long, comment string, label string"


def random_comments(count: int, num_rare_words: int) -> list[tuple[int, str, str]]:
    rng, rows = random.Random(1), []
    for example_id in range(count):
        label = rng.choice(LABELS)
        signal_words = [
            f"{label if rng.random() < 0.6 else rng.choice(LABELS)}{rng.randrange(9)}"
            for _ in "ab"
        ]
        rows.append(
            (
                example_id,
                " ".join(
                    signal_words
                    + [f"w{rng.randrange(10**6)}" for _ in range(num_rare_words)]
                ),
                label,
            )
        )
    return rows


def random_vectors(spark, count: int):
    rng, rows = random.Random(2), []
    for fold_key in range(count):
        label = rng.randrange(3)
        active_indices = sorted(
            {0, 1 + (label + (rng.random() < 0.3)) % 3, *rng.choices(range(4, 11), k=2)}
        )
        rows.append(
            (
                Vectors.sparse(12, active_indices, [1.0] * len(active_indices)),
                float(label),
                fold_key,
            )
        )
    return spark.createDataFrame(rows, ["_features", "_class", "_lot"])


def test_high_dimensional_tuning_matches_mllib_without_collecting_gradients(
    spark, monkeypatch
):
    examples_df = spark.createDataFrame(random_comments(900, 45), EXAMPLES_SCHEMA)
    reg_params = [1.0, 0.01]
    mllib_fits = []
    collected = []
    original_fit = LogisticRegression._fit
    original_collect = RDD.collect
    with monkeypatch.context() as patch:
        patch.setattr(
            LogisticRegression,
            "_fit",
            lambda *args: mllib_fits.append(original_fit(*args)) or mllib_fits[-1],
        )
        patch.setattr(
            RDD,
            "collect",
            lambda rdd: collected.append(original_collect(rdd)) or collected[-1],
        )
        actual = sentiment.tune(examples_df, reg_params)
    [refitted_model] = mllib_fits
    assert refitted_model.getRegParam() == reg_params[actual.best]
    assert (
        len(pickle.dumps(collected))
        < refitted_model.coefficientMatrix.toArray().nbytes / 2
    )

    expected = sentiment.tune(
        examples_df, reg_params, max_central_features=sentiment.NUM_BUCKETS
    )
    assert (actual.accuracies, actual.n_train) == (expected.accuracies, 900)
    weights = [
        result.model.stages[2].coefficientMatrix.toArray()
        for result in (actual, expected)
    ]
    np.testing.assert_allclose(*weights, atol=1e-8)


# The 12-example case is split into so many blocks that some are empty.
@pytest.mark.parametrize(
    ("count", "block_occurrences", "shard_features"), [(300, 200, 5), (12, 3, 100)]
)
def test_convergence_matches_mllib_for_any_block_and_shard_size(
    spark, monkeypatch, count, block_occurrences, shard_features
):
    examples_df = random_vectors(spark, count)
    objective_histories = []

    def minimize_spy(iterations, tolerance):
        optimizer = minimize(iterations, tolerance)
        objectives = []
        response = None
        objective_histories.append(objectives)
        try:
            while True:
                response = yield optimizer.send(response)
                objectives.append(response[0])
        except StopIteration as stop:
            objectives[:] = [*(objectives[eval_index] for eval_index in stop.value)]
            return stop.value

    monkeypatch.setattr(sharded_validation, "minimize", minimize_spy)
    [accuracy] = cross_validate(
        examples_df, 3, [0.1], 2, 30, 1e-4, block_occurrences, shard_features
    )
    fold_accuracies = []
    for fold, objectives in enumerate(objective_histories):
        is_held_out = col("_lot") % 2 == fold
        model = sentiment.build_classifier(0.1).fit(examples_df.filter(~is_held_out))
        assert len(objectives) < 30 and objectives == pytest.approx(
            model.summary.objectiveHistory, abs=1e-10
        )
        fold_accuracies.append(model.evaluate(examples_df.filter(is_held_out)).accuracy)
    assert accuracy == np.mean(fold_accuracies)


def test_cross_validate_raises_on_empty_fold(spark):
    with pytest.raises(ValueError, match="a fold has no examples"):
        cross_validate(random_vectors(spark, 2), 3, [0.1], 3, 30, 1e-4)
