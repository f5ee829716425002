"""Distributed cross-validation of high-dimensional logistic regression, without collecting weights to the driver.

Examples are partitioned into blocks and features into shards. All candidates across all folds are optimized in
lockstep: shards send each block the weights of the features it uses, blocks return gradients, and shards aggregate and
cache them. The driver collects only losses and inner products, which it uses to choose the next steps.

The model matches MLlib's multinomial logistic regression with an L2 penalty and ``standardization`` disabled. As in
MLlib, the optimizer itself runs on centred and scaled features.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, size, unwrap_udt

from commentlens.ml.lbfgs import Point, minimize

# Approximate maximum number of nonzero feature values per block. A task needs about 30 bytes per nonzero.
NONZEROS_PER_BLOCK = 8_000_000

# Lower bound on the block size when blocks are split further to use all cores.
_MIN_NONZEROS_PER_BLOCK = 250_000

# A shard stores the full gradient history of its features: about 8 kB per feature for 12 models with 3 classes.
FEATURES_PER_SHARD = 16_384

_PACKED_BLOCK_SCHEMA = "block long, classes binary, lengths binary, features binary"


class _FoldCandidate(NamedTuple):
    """A model with a given L2 strength, trained on all folds except the held-out one."""

    strength: float
    held_out: int


class _PartitionLayout(NamedTuple):
    """Block ``n`` belongs to fold ``n % folds``. Each shard has ``places`` slots: the intercept, then its features."""

    folds: int
    blocks: int
    shards: int
    places: int
    # Weights sum to zero across classes, so they are stored in this orthonormal basis, which needs one row fewer.
    contrasts: np.ndarray


class _ShardGradients(NamedTuple):
    """A shard's gradient slice, partial objective value and partial inner products per candidate, for one evaluation."""

    vectors: dict[_FoldCandidate, np.ndarray]
    reports: dict[_FoldCandidate, np.ndarray]


def cross_validate(
    examples: DataFrame,
    classes: int,
    reg_params: Sequence[float],
    num_folds: int,
    max_iter: int,
    tolerance: float,
    nonzeros_per_block: int = NONZEROS_PER_BLOCK,
    features_per_shard: int = FEATURES_PER_SHARD,
) -> list[float]:
    """Return the mean held-out accuracy for each L2 regularization strength.

    Each example needs a sparse binary ``_features`` vector with at least one nonzero, a ``_class``, and a random
    integer ``_lot``; its fold is ``_lot`` modulo ``num_folds``. Block and shard sizes affect task memory, not results.
    """
    layout = _plan_layout(
        examples, classes, num_folds, nonzeros_per_block, features_per_shard
    )
    candidates = (
        _FoldCandidate(reg_param, fold)
        for reg_param in reg_params
        for fold in range(num_folds)
    )
    optimizers = {candidate: minimize(max_iter, tolerance) for candidate in candidates}
    points, solutions = {
        candidate: next(optimizer) for candidate, optimizer in optimizers.items()
    }, {}
    with ExitStack() as stack:

        def persist(rdd: RDD) -> RDD:
            stack.callback(rdd.persist(StorageLevel.MEMORY_AND_DISK).unpersist)
            return rdd

        blocks = persist(
            _shuffle_to_partitions(
                _pack_blocks(examples, layout),
                layout.blocks,
                partial(_ExampleBlock, layout),
            )
        )
        shard_rdds = [
            persist(
                _shuffle_to_partitions(
                    blocks.flatMap(_ExampleBlock.counts),
                    layout.shards,
                    partial(_FeatureShard, layout),
                )
            )
        ]

        def map_blocks(
            func: Callable, points: dict[_FoldCandidate, Point], is_training: bool
        ) -> RDD:
            weights = _zip_partitions(
                shard_rdds,
                partial(_FeatureShard.weights, points=points, is_training=is_training),
            )
            return _zip_partitions(
                [blocks, _shuffle_to_partitions(weights, layout.blocks, _joined)], func
            )

        while points:
            totals = _shuffle_to_partitions(
                map_blocks(_ExampleBlock.gradients, points, True),
                layout.shards,
                partial(_sum_losses_and_gradients, layout),
            )
            compute_gradients = partial(_FeatureShard.gradients, points=points)
            shard_rdds.append(
                persist(
                    _zip_partitions(
                        [shard_rdds[0], totals, *shard_rdds[1:]],
                        compute_gradients,
                        stays=True,
                    )
                )
            )
            reports, evaluated_points, points = (
                shard_rdds[-1].map(lambda gradients: gradients.reports).collect(),
                points,
                {},
            )
            for candidate in evaluated_points:
                objective, *inner_products = sum(
                    report[candidate] for report in reports
                )
                try:
                    points[candidate] = optimizers[candidate].send(
                        (objective, np.array(inner_products))
                    )
                except StopIteration as stop:
                    solutions[candidate] = stop.value
        accuracy_counts = (
            map_blocks(_ExampleBlock.hits, solutions, False)
            .reduceByKey(np.add, 1)
            .collectAsMap()
        )
    return [
        float(
            np.mean(
                [
                    np.divide(*accuracy_counts[reg_param, fold])
                    for fold in range(num_folds)
                ]
            )
        )
        for reg_param in reg_params
    ]


def _plan_layout(
    examples: DataFrame,
    classes: int,
    num_folds: int,
    nonzeros_per_block: int,
    features_per_shard: int,
) -> _PartitionLayout:
    vector = unwrap_udt("_features")
    fold_stats_df = examples.groupBy(pmod("_lot", lit(num_folds))).agg(
        F.sum(size(vector["indices"])), F.max(vector["size"])
    )
    _, fold_nonzeros, vector_sizes = zip(*fold_stats_df.collect())
    if len(fold_nonzeros) < num_folds:
        raise ValueError("a fold has no examples")
    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    max_nonzeros = max(fold_nonzeros)
    blocks_per_fold = max(
        math.ceil(max_nonzeros / nonzeros_per_block),
        min(num_cores // num_folds, max_nonzeros // _MIN_NONZEROS_PER_BLOCK),
    )
    num_shards = math.ceil(vector_sizes[0] / features_per_shard)
    contrasts = np.linalg.qr(np.eye(classes)[:, 1:] - 1 / classes)[0].T
    return _PartitionLayout(
        num_folds,
        num_folds * blocks_per_fold,
        num_shards,
        1 + math.ceil(vector_sizes[0] / num_shards),
        contrasts,
    )


def _pack_blocks(examples: DataFrame, layout: _PartitionLayout) -> RDD:
    """Pack each block's examples into a single ``_PACKED_BLOCK_SCHEMA`` row, keyed by block ID."""

    def pack_block(rows: pa.Table) -> pa.Table:
        arrays = (
            rows["_class"],
            pc.list_value_length(rows["features"]),
            pc.list_flatten(rows["features"]),
        )
        classes, lengths, features = (
            [array.to_numpy().astype(np.int32).tobytes()] for array in arrays
        )
        return pa.table(
            {
                "block": rows["block"][:1],
                "classes": classes,
                "lengths": lengths,
                "features": features,
            }
        )

    block_id = pmod("_lot", lit(layout.blocks))
    features = unwrap_udt("_features")["indices"]
    assigned_df = examples.select(
        block_id.alias("block"), "_class", features.alias("features")
    )
    return (
        assigned_df.groupBy("block")
        .applyInArrow(pack_block, _PACKED_BLOCK_SCHEMA)
        .rdd.keyBy(lambda row: row.block)
    )


def _shuffle_to_partitions(
    messages: RDD, num_partitions: int, combine: Callable[[int, Iterator], Any]
) -> RDD:
    """Shuffle messages keyed by partition ID, then reduce each partition to a single element with ``combine``."""
    return messages.partitionBy(num_partitions).mapPartitionsWithIndex(
        lambda number, records: [combine(number, (message for _, message in records))],
        preservesPartitioning=True,
    )


def _zip_partitions(
    rdds: Sequence[RDD], func: Callable[..., Iterable], stays: bool = False
) -> RDD:
    """Call ``func`` with each partition's elements from all RDDs. A union of co-partitioned RDDs needs no shuffle."""
    return (
        rdds[0]
        .context.union(list(rdds))
        .mapPartitions(lambda elements: func(*elements), stays)
    )


def _joined(
    _: int, messages: Iterator[tuple[int, dict[_FoldCandidate, np.ndarray]]]
) -> dict[_FoldCandidate, np.ndarray]:
    """Concatenate the weights a block received from all shards, in shard order."""
    shard_weights = [
        weights for _, weights in sorted(messages, key=lambda message: message[0])
    ]
    return {
        candidate: np.hstack([weights[candidate] for weights in shard_weights])
        for candidate in shard_weights[0]
    }


def _sum_losses_and_gradients(
    layout: _PartitionLayout, _: int, messages: Iterator[tuple]
) -> tuple[dict[_FoldCandidate, float], dict[_FoldCandidate, np.ndarray]]:
    """Sum the losses and gradients a shard received from all blocks."""
    losses = defaultdict(float)
    gradient_sums = defaultdict(
        lambda: np.zeros((len(layout.contrasts), layout.places))
    )
    for slots, block_results in messages:
        for candidate, (loss, gradient) in block_results.items():
            losses[candidate] += loss
            gradient_sums[candidate][:, slots] += gradient
    return dict(losses), dict(gradient_sums)


class _ExampleBlock:
    """A partition of one fold's examples. Its columns are the slots those examples use, ordered by shard."""

    def __init__(
        self, layout: _PartitionLayout, number: int, rows: Iterator[Row]
    ) -> None:
        packed_row = next(rows, (number, b"", b"", b""))
        self._classes, self._lengths, features = (
            np.frombuffer(buffer, np.int32) for buffer in packed_row[1:]
        )
        self._number = number
        self._contrasts = layout.contrasts
        global_slots = (
            features % layout.shards * layout.places + features // layout.shards + 1
        )
        counts = np.bincount(global_slots, minlength=layout.shards * layout.places)
        is_used = counts > 0
        is_used[:: layout.places], counts[:: layout.places] = True, len(self._classes)
        self._columns = (np.cumsum(is_used, dtype=np.int32) - 1)[global_slots]
        self._counts = counts[is_used]
        self._places = (np.flatnonzero(is_used) % layout.places).astype(np.int32)
        self._intercepts = np.flatnonzero(self._places == 0)

    def counts(self) -> Iterator[tuple[int, tuple]]:
        """Yield this block's example counts per slot and per class, keyed by shard ID."""
        class_counts = np.bincount(self._classes, minlength=self._contrasts.shape[1])
        for shard_id, shard_slice in self._by_shard():
            yield shard_id, (
                self._number,
                self._places[shard_slice],
                self._counts[shard_slice],
                class_counts,
            )

    def gradients(
        self, weights: dict[_FoldCandidate, np.ndarray]
    ) -> Iterator[tuple[int, tuple]]:
        """Yield each candidate's loss on this block and its gradient slice for each shard, keyed by shard ID."""
        columns = self._columns.astype(np.intp)
        label_index = (self._classes, np.arange(len(self._classes)))
        results = {}
        for candidate, margins in self._margins(weights):
            margins -= margins.max(axis=0)
            exp_margins = np.exp(margins)
            normalizers = exp_margins.sum(axis=0)
            residuals = exp_margins / normalizers
            residuals[label_index] -= 1
            residuals = self._contrasts @ residuals
            gradient = np.array(
                [
                    np.bincount(columns, row.repeat(self._lengths), len(self._places))
                    for row in residuals
                ]
            )
            gradient[:, self._intercepts] = residuals.sum(axis=1, keepdims=True)
            results[candidate] = (
                np.sum(np.log(normalizers) - margins[label_index]),
                gradient,
            )
        for shard_id, shard_slice in self._by_shard():
            yield shard_id, (
                self._places[shard_slice],
                {
                    candidate: (loss, full_gradient[:, shard_slice])
                    for candidate, (loss, full_gradient) in results.items()
                },
            )

    def hits(
        self, weights: dict[_FoldCandidate, np.ndarray]
    ) -> Iterator[tuple[_FoldCandidate, np.ndarray]]:
        """Yield each candidate's correct and total prediction counts on this block."""
        for candidate, margins in self._margins(weights):
            yield candidate, np.array(
                [np.sum(margins.argmax(axis=0) == self._classes), len(self._classes)]
            )

    def _margins(
        self, weights: dict[_FoldCandidate, np.ndarray]
    ) -> Iterator[tuple[_FoldCandidate, np.ndarray]]:
        columns = self._columns.astype(np.intp)
        offsets = np.cumsum(self._lengths) - self._lengths
        for candidate, weight_matrix in weights.items():
            contrast_margins = [
                np.add.reduceat(row[columns], offsets) + row[self._intercepts].sum()
                for row in weight_matrix
            ]
            yield candidate, self._contrasts.T @ np.array(contrast_margins)

    def _by_shard(self) -> Iterator[tuple[int, slice]]:
        return enumerate(map(slice, self._intercepts, [*self._intercepts[1:], None]))


class _FeatureShard:
    """A partition of the features, with their per-fold training statistics. The first shard also fits the intercept."""

    def __init__(
        self, layout: _PartitionLayout, number: int, messages: Iterator[tuple]
    ) -> None:
        self._number = number
        self._folds = layout.folds
        self._used = {}
        counts = np.zeros((layout.folds, layout.places))
        class_counts = np.zeros((layout.folds, layout.contrasts.shape[1]))
        for block_id, slots, block_slot_counts, block_class_counts in messages:
            self._used[block_id] = slots
            counts[block_id % layout.folds, slots] += block_slot_counts
            class_counts[block_id % layout.folds] += block_class_counts
        counts = counts.sum(axis=0) - counts
        class_counts = class_counts.sum(axis=0) - class_counts
        self._examples = counts[:, 0].copy()
        self._means = counts / counts[:, :1]
        std_devs = np.sqrt(
            counts * (1 - self._means) / np.maximum(counts[:, :1] - 1, 1)
        )
        self._scales = np.divide(
            1, std_devs, out=np.zeros_like(std_devs), where=std_devs > 0
        )
        self._priors = np.log1p(class_counts) @ layout.contrasts.T * (number == 0)

    def weights(
        self,
        *history: _ShardGradients,
        points: dict[_FoldCandidate, Point],
        is_training: bool,
    ) -> Iterator[tuple]:
        """Yield each block's weights for the candidates that train on it if ``is_training``, else those that hold it out."""
        weights = {}
        for candidate, point in points.items():
            coefficients = self._position(candidate, point, history)
            weights[candidate] = coefficients * self._scales[candidate.held_out]
            weights[candidate][:, 0] = (
                coefficients[:, 0]
                - weights[candidate] @ self._means[candidate.held_out]
            )
        for block_id, slots in self._used.items():
            candidates = (
                candidate
                for candidate in points
                if (candidate.held_out != block_id % self._folds) == is_training
            )
            yield block_id, (
                self._number,
                {candidate: weights[candidate][:, slots] for candidate in candidates},
            )

    def gradients(
        self,
        totals: tuple[dict, dict],
        *history: _ShardGradients,
        points: dict[_FoldCandidate, Point],
    ) -> list[_ShardGradients]:
        """Convert the blocks' ``totals`` to L2-regularized losses and gradients for the centred and scaled features."""
        (losses, gradient_sums), result, is_first_shard = (
            totals,
            _ShardGradients({}, {}),
            self._number == 0,
        )
        for candidate, point in points.items():
            num_examples, means, scales = (
                by_fold[candidate.held_out]
                for by_fold in (self._examples, self._means, self._scales)
            )
            weights = self._position(candidate, point, history) * scales
            mean_gradient = gradient_sums[candidate] / num_examples
            gradient = (
                mean_gradient
                - mean_gradient[:, :1] * means
                + candidate.strength * weights
            ) * scales
            gradient[:, 0] = mean_gradient[:, 0] * is_first_shard
            objective = (
                candidate.strength / 2 * np.vdot(weights, weights)
                + losses[candidate] / num_examples * is_first_shard
            )
            result.vectors[candidate] = gradient
            result.reports[candidate] = np.array(
                [
                    objective,
                    *(
                        np.vdot(gradient, entry.vectors[candidate])
                        for entry in (*history, result)
                    ),
                ]
            )
        return [result]

    def _position(
        self,
        candidate: _FoldCandidate,
        point: Point,
        history: Sequence[_ShardGradients],
    ) -> np.ndarray:
        coefficients = np.zeros((self._priors.shape[1], self._means.shape[1]))
        coefficients[:, 0] = self._priors[candidate.held_out]
        for eval_index, weight in point.items():
            coefficients += weight * history[eval_index].vectors[candidate]
        return coefficients
