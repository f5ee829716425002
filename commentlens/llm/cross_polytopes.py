"""Cross-polytope locality-sensitive hashing (LSH) for angular distance (Andoni et al., 2015).

Each hash applies a pseudo-random rotation (three rounds of random sign flips and a fast Hadamard transform) and returns
the nearest signed axis, a corner of the polytope. A bucket id combines several hashes, using each corner as a digit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def hadamard_transform(matrix: np.ndarray) -> None:
    """Apply the unnormalised Hadamard transform to each column in place. The row count must be a power of two."""
    stride = 1
    while stride < len(matrix):
        pairs = matrix.reshape(-1, 2, stride * matrix.shape[1])
        difference = pairs[:, 0] - pairs[:, 1]
        pairs[:, 0] += pairs[:, 1]
        pairs[:, 1] = difference
        stride *= 2


class CrossPolytopeHasher:
    """Hashes vectors into ``tables`` tables, each concatenating ``depth`` hashes for at least ``min_buckets`` buckets."""

    def __init__(
        self, width: int, tables: int, min_buckets: int, seed: int = 0
    ) -> None:
        self.width = width
        self._axes = 1 << (width - 1).bit_length()
        self.corners, self.depth = 2 * self._axes, 1
        while self.corners**self.depth < min_buckets:
            self.depth += 1
        self._place_values = self.corners ** np.arange(self.depth)[::-1]
        self._signs = np.random.default_rng(seed).choice(
            np.float32([-1, 1]), (tables * self.depth, 3, self._axes, 1)
        )

    def _closeness(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each hash, the similarity of each vector (rows) to each corner (columns)."""
        directions = np.zeros((self._axes, len(vectors)), np.float32)
        directions[: vectors.shape[1]] = (
            vectors / np.abs(vectors).max(axis=1, keepdims=True)
        ).T
        for hash_signs in self._signs:
            rotated = directions.copy()
            for signs in hash_signs:
                rotated *= signs
                hadamard_transform(rotated)
            yield np.hstack([rotated.T, -rotated.T])

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each vector (rows) in each table (columns)."""
        corner_ids = np.column_stack(
            [similarity.argmax(axis=1) for similarity in self._closeness(vectors)]
        )
        return corner_ids.reshape(len(vectors), -1, self.depth) @ self._place_values

    def nearest_corners(self, queries: np.ndarray, probes: int) -> np.ndarray:
        """Return the ``probes`` nearest corners, in order, per query, table and hash. Every combination is probed."""
        top_corners = [
            np.argsort(-similarity, axis=1, kind="stable")[:, :probes]
            for similarity in self._closeness(queries)
        ]
        return np.stack(top_corners, axis=1).reshape(
            len(queries), -1, self.depth, min(probes, self.corners)
        )

    def probes_needed(self, query: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """For each row of ``buckets``, return the minimum probe count at which the query hits one of its buckets."""
        corner_ranks = np.argsort(
            self.nearest_corners(query[None], self.corners), axis=3
        )
        corner_ids = buckets[:, :, None] // self._place_values % self.corners
        return 1 + np.take_along_axis(corner_ranks, corner_ids[..., None], axis=3).max(
            axis=(2, 3)
        ).min(axis=1)
