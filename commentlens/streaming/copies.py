"""Stream deduplication, regardless of how far apart the duplicates arrive."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from commentlens.functions.text import digest
from commentlens.streaming.runner import Schedule


def deduplicate_locally(
    df: DataFrame, key: Sequence[str], version: str | None = None
) -> DataFrame:
    """Deduplicate by key within each Arrow batch, without a shuffle, keeping the highest ``version`` if given.

    Only the key and version columns are sent from the JVM to Python.
    """

    @arrow_udf("boolean")
    def is_first(keys: pa.Array) -> pa.Array:
        row_indices = np.arange(len(keys))
        indexed = pa.Table.from_struct_array(keys).append_column(
            "_place", [row_indices]
        )
        ordered = indexed.sort_by([(version, "descending")]) if version else indexed
        first_per_key = ordered.group_by(list(key), use_threads=False).aggregate(
            [("_place", "first")]
        )
        return pa.array(np.isin(row_indices, first_per_key["_place_first"].to_numpy()))

    # The result depends on the other rows in the batch, so the optimizer must not reorder or re-evaluate the UDF.
    return df.filter(
        is_first.asNondeterministic()(struct(*key, *filter(None, [version])))
    )


def deduplicate_stream(
    df: DataFrame, key: Sequence[str], schedule: Schedule, time_col: str = "ts"
) -> DataFrame:
    """Keep one row per key and ``time_col``. Only those columns are held in the state store.

    Spark's streaming deduplication shuffles all duplicates of a key to a single task, so rows are
    deduplicated locally first to limit skew from hot keys.
    """
    key = [*key, time_col]
    return schedule.within_horizon(
        deduplicate_locally(df, key), time_col
    ).dropDuplicates(key)


def deduplicate_messages(messages: DataFrame, schedule: Schedule) -> DataFrame:
    """Deduplicate messages by ``comment_id``, ``ts`` and ``value``.

    Edits differ in timestamp or value, so they are kept. Messages without a ``comment_id`` are never
    treated as duplicates, so they pass through without using any state.
    """
    has_id = col("comment_id").isNotNull()
    hashed = messages.filter(has_id).withColumn("_value", digest(col("value")))
    return (
        deduplicate_stream(hashed, ["comment_id", "_value"], schedule)
        .drop("_value")
        .unionByName(messages.filter(~has_id))
    )
