"""Limit the memory of Python workers, which are reused across tasks and share executor memory with the JVM."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from commentlens.session import apply_defaults

# Each batch is copied several times on its way to a worker. Spark's default limit of 64 MB suits short rows.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

_kept: dict[tuple, Any] = {}


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Set a small Arrow batch size on the session, unless one is already configured, and return ``df`` unchanged."""
    apply_defaults(df.sparkSession, _ARROW_BATCH_CONF)
    return df


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that the operators' tasks expect."""
    return with_small_arrow_batches(docs).select(
        col("doc_id").cast("long"), col("text").cast("string")
    )


def get_or_build_cached[T](build: Callable[[Any], T], source: Hashable) -> T:
    """Return ``build(source)``, cached per worker. The cache has one entry, so a miss evicts the previous value."""
    key = build, source
    if key not in _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()
        _kept[key] = build(source)
    return _kept[key]
