"""Look up each word of a text in a key-value table, such as a glossary or a lexicon."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_sort,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    mode,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
)

from commentlens.functions.lookup import build_literal_lookup
from commentlens.functions.payloads import MICROSECOND_TIMESTAMP_OPTIONS
from commentlens.functions.text import digest
from commentlens.operators.common import join_lookup

# Maximum JSON-encoded size of a table that is embedded in the query plan.
MAX_EMBEDDED_BYTES = 12 << 20


def collect_if_small(entries_df: DataFrame, max_bytes: int) -> dict[str, Any] | None:
    """Collect the ``key`` and ``value`` columns into a dict, or return None if their JSON size exceeds ``max_bytes``.

    The size is computed on the executors first, so an oversized table is never collected to the driver.
    """
    json_df = entries_df.select(to_json(struct("key", "value")).alias("entry"))
    if (json_df.agg(F.sum(octet_length("entry"))).first()[0] or 0) > max_bytes:
        return None
    return {
        entry["key"]: entry.get("value")
        for entry in map(json.loads, json_df.toArrow()["entry"].to_pylist())
    }


class LookupTable:
    """A table for per-word lookups, with a unique string ``key`` and a ``value`` of any type.

    A table of up to ``max_embedded`` bytes is embedded in the query plan, so lookups need no shuffle. A
    larger one is joined, with identical results. The jobs run lookups within each micro-batch, where both
    strategies work; a streaming DataFrame supports only embedded lookups.
    """

    def __init__(
        self, entries_df: DataFrame, max_embedded: int = MAX_EMBEDDED_BYTES
    ) -> None:
        self._entries = entries_df.select("key", "value").filter(col("key").isNotNull())
        self._max_embedded = max_embedded

    @property
    def is_embedded(self) -> bool:
        """Whether the table is small enough to embed in the query plan."""
        return self._value_of is not None

    def look_up(self, df: DataFrame, keys: Column, output_col: str) -> DataFrame:
        """Add the array column ``output_col`` with the value for each of ``keys`` in order, or null for missing keys."""
        if self.is_embedded:
            return df.withColumn(output_col, transform(keys, self._value_of))
        if df.isStreaming:
            raise ValueError(
                "this dictionary is too large to embed; use it on each micro-batch"
            )
        return self._join(df, keys, output_col)

    @cached_property
    def _value_of(self) -> Callable[[Column], Column] | None:
        mapping = collect_if_small(self._entries, self._max_embedded)
        if mapping is None:
            return None
        return build_literal_lookup(
            mapping, self._entries.schema["value"].dataType.simpleString()
        )

    def _join(self, df: DataFrame, keys: Column, output_col: str) -> DataFrame:
        """Explode each row's keys, join them to the table, and reassemble the row, in a single pass.

        The row ID is a hash of the row's content and partition ID, which, unlike a generated ID, is stable across
        task retries. Exact duplicates within a partition therefore collapse, so they are counted and restored.
        """
        row, key_array = col("_row"), col("_keys")
        row_id = digest(
            to_json(struct(row, spark_partition_id()), MICROSECOND_TIMESTAMP_OPTIONS)
        )
        packed_df = df.select(struct("*").alias("_row"), keys.alias("_keys"))

        # Attach the original row only to its first key, or to a null placeholder if it has no keys.
        def build_key_struct(key: Column, position: Column) -> Column:
            head = when(
                position == 0, struct(row, array_size(key_array).alias("words"))
            )
            return struct(key.alias("key"), position.alias("place"), head.alias("head"))

        padded_keys = when(array_size(key_array) > 0, key_array).otherwise(
            array(lit(None))
        )
        exploded_df = packed_df.withColumn("_id", row_id).select(
            "_id", inline(transform(padded_keys, build_key_struct))
        )
        reassembled_df = (
            join_lookup(exploded_df, self._entries, ["key"])
            .groupBy("_id")
            .agg(
                # All non-null heads in a group are equal. Unlike first(), mode() does not copy the row for each key.
                mode("head").alias("head"),
                count("head").alias("copies"),
                array_sort(collect_set(struct("place", "value")))["value"].alias(
                    "found"
                ),
            )
        )
        restored_df = reassembled_df.withColumn(
            "_copy", explode(sequence(lit(1), "copies"))
        )
        return restored_df.select(
            "head._row.*", F.slice("found", 1, col("head.words")).alias(output_col)
        )
