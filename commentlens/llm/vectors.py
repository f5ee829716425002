"""Embedding helpers for the vector operators: row validation in Spark and dense matrices within a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit

from commentlens.llm.batches import concat_ranges


@dataclass(frozen=True)
class VectorBatch:
    """Distinct vectors sorted by ``ids`` and zero-padded to a common width."""

    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, width: int) -> VectorBatch:
        """Build a batch from the ``vec_id`` and ``embedding`` columns."""
        table = table.sort_by("vec_id")
        embeddings = table["embedding"].combine_chunks()
        lengths = np.diff(embeddings.offsets.to_numpy())
        flat_values = embeddings.flatten().to_numpy()
        values = np.zeros(len(table) * width, flat_values.dtype)
        values[concat_ranges(np.arange(len(table)) * width, lengths)] = flat_values
        return cls(table["vec_id"].to_numpy(), values.reshape(len(table), width))


def is_finite(vector_col: str) -> Column:
    """Return whether every component of the vector is non-null and finite, or null for a null vector."""
    return forall(
        vector_col,
        lambda x: coalesce(F.abs(x.cast("double")) < float("inf"), lit(False)),
    )


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding``, dropping rows where either is null or a component is null or non-finite."""
    is_valid = col("vec_id").isNotNull() & is_finite("embedding")
    return df.select(col("vec_id").cast("long"), "embedding").filter(is_valid)


def top_k_indices(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by ascending id."""
    candidates = (
        np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        if len(scores) > k
        else np.arange(len(scores))
    )
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]
