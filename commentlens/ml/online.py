"""Online training of the sentiment model, one batch at a time and without revisiting earlier examples.

The model stores a precision (inverse variance) with each weight. Each batch is fitted with the current weights and
precisions as a Gaussian prior, then adds its own curvature to the precisions (Chapelle and Li, 2011). Weights of
frequent terms therefore change slowly, those of new terms adapt quickly, and there is no learning rate to tune.

Each shard of a batch is fitted independently, and the updates are combined in a precision-weighted average. This can
overshoot when terms co-occur, so a second pass runs a line search over the whole batch to choose the step size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from commentlens.functions.polarity import LABELS
from commentlens.ml import sentiment
from commentlens.ml.exchange import export_model
from commentlens.operators.common import cached
from commentlens.sources.commits import Commit, CommitFolder
from commentlens.sources.files import read_files
from commentlens.stores.tables import versioned_table

EXAMPLES_PER_SHARD = sentiment.EXAMPLES_PER_TASK

_PRIOR_PRECISION = 1.0
_MAX_ITERATIONS = 100
_STEP_SIZES = (*(0.7**power for power in range(12)), 0.0)

_WEIGHT_COLUMNS = [f"weight_{label}" for label in LABELS]
_PRECISION_COLUMNS = [f"precision_{label}" for label in LABELS]
_POSTERIOR_SCHEMA = "bucket int, " + ", ".join(
    f"{name} double" for name in _WEIGHT_COLUMNS + _PRECISION_COLUMNS
)


class ModelVersion(NamedTuple):
    """A model snapshot trained on ``n_learnt`` examples. Pass its ``path`` to ``load_model`` to load it."""

    number: int
    n_learnt: int
    path: str


class LearningModel:
    """Model weights and saved versions stored under ``path``. Model size is independent of the number of examples."""

    def __init__(
        self, spark: SparkSession, path: str, shard_examples: int = EXAMPLES_PER_SHARD
    ) -> None:
        self._spark = spark
        self._beliefs = versioned_table(
            spark,
            f"{path}/weights",
            f"{_POSTERIOR_SCHEMA}, n_learnt bigint",
            ["bucket"],
            "n_learnt",
        )
        self._versions = CommitFolder(spark, f"{path}/versions")
        self._shard_examples = shard_examples

    def learn(self, examples: DataFrame, commit: Commit) -> int:
        """Update the stored weights from rows of ``comment`` and ``label``, skipping a commit that is already applied.

        Returns the number of examples trained on. Only the weights of terms in the batch are upserted.
        """
        if commit.name in self._beliefs.commits():
            return 0
        hashed_df = sentiment.with_buckets(examples.select("comment", "label"))
        with cached(
            hashed_df.select("_buckets", sentiment.class_index())
        ) as features_df:
            if not (num_examples := features_df.count()):
                return 0
            weights, precisions, n_learnt = self._load()
            sharded_df = features_df.repartition(
                math.ceil(num_examples / self._shard_examples)
            )
            buckets, weighted_updates, precision_gains = _fit_shards(
                sharded_df, weights, precisions
            )
            update = np.zeros_like(weights)
            update[buckets] = weighted_updates / (precisions[buckets] + precision_gains)
            weights = (
                weights
                + _find_best_step_size(features_df, weights, precisions, update)
                * update
            )
        posterior_df = self._spark.createDataFrame(
            pa.table(
                _to_record_batch(
                    buckets, weights[buckets], precisions[buckets] + precision_gains
                )
            )
        )
        self._beliefs.upsert(
            posterior_df.withColumn("n_learnt", lit(n_learnt + num_examples)), commit
        )
        return num_examples

    def save_version(self) -> ModelVersion:
        """Atomically export the current weights as the next model version."""
        weights, _, n_learnt = self._load()
        version = max(map(int, self._versions.names()), default=0) + 1
        with self._versions.staged(str(version)) as staging_dir:
            export_model(sentiment.build_model_from_weights(weights), staging_dir)
            self._spark.sql(
                f"SELECT {version} AS number, {n_learnt}L AS n_learnt"
            ).write.parquet(f"{staging_dir}/version")
        return ModelVersion(version, n_learnt, f"{self._versions.path}/{version}")

    def versions(self) -> list[ModelVersion]:
        """Return all saved versions, oldest first."""
        metadata_paths = [
            f"{self._versions.path}/{name}/version" for name in self._versions.names()
        ]
        rows = sorted(
            read_files(
                self._spark, metadata_paths, "number int, n_learnt bigint"
            ).collect()
        )
        return [
            ModelVersion(version, n_learnt, f"{self._versions.path}/{version}")
            for version, n_learnt in rows
        ]

    def _load(self) -> tuple[np.ndarray, np.ndarray, int]:
        posterior_table = self._beliefs.read(as_writer=True).toArrow()
        shape = (sentiment.NUM_BUCKETS, len(LABELS))
        weights = np.zeros(shape)
        precisions = np.full(shape, _PRIOR_PRECISION)
        buckets, weights[buckets], precisions[buckets] = _to_numpy_arrays(
            posterior_table
        )
        return (
            weights,
            precisions,
            int(posterior_table["n_learnt"].to_numpy().max(initial=0)),
        )


class _SparseExamples:
    """A batch of ``_buckets`` and ``_class`` rows as a sparse matrix over the distinct ``buckets`` in the batch."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self.sizes = rows["_buckets"].value_lengths().to_numpy()
        self.buckets, self._columns = np.unique(
            rows["_buckets"].flatten().to_numpy(), return_inverse=True
        )
        self.truth = np.eye(len(LABELS))[rows["_class"].to_numpy().astype(int)]

    def log_probabilities(self, weights: np.ndarray) -> np.ndarray:
        margins = np.add.reduceat(
            weights.take(self._columns, axis=0), np.cumsum(self.sizes) - self.sizes
        )
        return margins - np.logaddexp.reduce(margins, axis=1, keepdims=True)

    def per_bucket(self, values: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(self._columns, np.repeat(column, self.sizes))
                for column in values.T
            ]
        )


def _fit_shards(
    sharded_df: DataFrame, weights: np.ndarray, precisions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Fit each shard and return the observed buckets with their summed precision-weighted updates and precision gains."""
    prior_broadcast = sharded_df.sparkSession.sparkContext.broadcast(
        (weights, precisions)
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (shard_batches := list(batches)):
            return
        examples = _SparseExamples(pa.concat_batches(shard_batches))
        prior_mean, prior_precision = (
            values[examples.buckets] for values in prior_broadcast.value
        )
        # Nesterov's accelerated gradient. An upper bound on the curvature keeps the step sizes stable.
        curvature_bound = prior_precision + examples.per_bucket(
            examples.sizes[:, None] / 2
        )
        fitted = lookahead = prior_mean
        for iteration in range(_MAX_ITERATIONS):
            residuals = np.exp(examples.log_probabilities(lookahead)) - examples.truth
            previous = fitted
            fitted = (
                lookahead
                - (
                    examples.per_bucket(residuals)
                    + prior_precision * (lookahead - prior_mean)
                )
                / curvature_bound
            )
            lookahead = fitted + iteration / (iteration + 3) * (fitted - previous)
        probabilities = np.exp(examples.log_probabilities(fitted))
        precision_gains = examples.per_bucket(probabilities * (1 - probabilities))
        yield _to_record_batch(
            examples.buckets,
            (fitted - prior_mean) * (prior_precision + precision_gains),
            precision_gains,
        )

    sum_exprs = (
        F.sum(name).alias(name) for name in _WEIGHT_COLUMNS + _PRECISION_COLUMNS
    )
    bucket_totals = (
        sharded_df.mapInArrow(fit_partition, _POSTERIOR_SCHEMA)
        .groupBy("bucket")
        .agg(*sum_exprs)
        .toArrow()
    )
    prior_broadcast.destroy()
    return _to_numpy_arrays(bucket_totals)


def _find_best_step_size(
    features_df: DataFrame,
    weights: np.ndarray,
    precisions: np.ndarray,
    update: np.ndarray,
) -> float:
    """Return the candidate step size along ``update`` that minimizes the batch loss plus the prior penalty."""
    search_broadcast = features_df.sparkSession.sparkContext.broadcast(
        (weights, update)
    )

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for examples in map(_SparseExamples, batches):
            initial_weights, direction = (
                values[examples.buckets] for values in search_broadcast.value
            )
            losses = [
                -(
                    examples.truth
                    * examples.log_probabilities(initial_weights + step * direction)
                ).sum()
                for step in _STEP_SIZES
            ]
            yield pa.record_batch({"step": _STEP_SIZES, "loss": losses})

    loss_by_step = dict(
        features_df.mapInArrow(compute_losses, "step double, loss double")
        .groupBy("step")
        .sum("loss")
        .collect()
    )
    search_broadcast.destroy()
    penalty = (precisions * update**2).sum() / 2
    return min(_STEP_SIZES, key=lambda step: loss_by_step[step] + step**2 * penalty)


def _to_record_batch(
    buckets: np.ndarray, weights: np.ndarray, precisions: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        [buckets, *weights.T, *precisions.T],
        ["bucket", *_WEIGHT_COLUMNS, *_PRECISION_COLUMNS],
    )


def _to_numpy_arrays(rows: pa.Table) -> tuple[np.ndarray, ...]:
    matrices = (
        np.column_stack([rows[name].to_numpy() for name in names])
        for names in (_WEIGHT_COLUMNS, _PRECISION_COLUMNS)
    )
    return rows["bucket"].to_numpy(), *matrices
