"""DataFrame utilities shared across operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
)

MAX_BROADCAST_BYTES = 32 << 20

# Size in Spark of a row with one numeric column, and of each additional fixed-width column.
KEY_ROW_BYTES = 16
COLUMN_BYTES = 8

# Prevents a small batch on a large cluster from producing thousands of tiny tasks and files.
MAX_TASKS_PER_SPLIT = 8

# A lookup table too large to broadcast is replicated this many times, to spread each key over that many tasks.
NUM_SALT_BUCKETS = 32


def compute_once(rows: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add or replace an expensive column, ensuring that it is evaluated only once.

    Catalyst inlines a column's full expression into every downstream filter on it. Filters cannot be pushed
    below the generator that produces the column, so exploding a single-element array prevents re-evaluation.
    """
    return rows.withColumn(name, explode(array(expression)))


def repartition_if_few_splits(rows: DataFrame) -> DataFrame:
    """Repartition an input with few splits to use idle cores. Larger inputs are not shuffled.

    Call this directly on a source DataFrame: counting partitions makes Spark execute any upstream shuffle.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_splits = rows.rdd.getNumPartitions()
    if num_splits == 0 or 2 * num_splits > num_cores:
        return rows
    return rows.repartition(min(num_cores, MAX_TASKS_PER_SPLIT * num_splits))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions within the context. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured ``size_bytes`` is within the limit; otherwise return the input unchanged."""
    return broadcast(rows) if size_bytes <= MAX_BROADCAST_BYTES else rows


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one row per key, tolerating heavy skew in the join key.

    Spark broadcasts the lookup table if it measures it as small. Otherwise adaptive query execution (AQE)
    splits the hot key across tasks, but only if both sides come directly from a shuffle. A lookup table just
    grouped by the join key would skip its shuffle, so the key column is regenerated to force one.
    """
    return rows.join(compute_once(lookup_df, key[0], col(key[0])), list(key), how)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame. All columns must be string, binary or fixed-width."""
    variable_width_cols = (
        name for name, dtype in rows.dtypes if dtype in ("string", "binary")
    )
    row_bytes = sum(
        (coalesce(octet_length(name), lit(0)) for name in variable_width_cols),
        lit(KEY_ROW_BYTES),
    )
    return rows.agg(F.sum(row_bytes + COLUMN_BYTES * len(rows.columns))).first()[0] or 0


def join_lookup_by_size(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_by: Column,
    how: str = "inner",
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join like ``join_lookup``, but without relying on AQE, which is unavailable in stateful streaming queries.

    The lookup table is scanned to estimate its size, so it should be cheap to read. Up to ``max_bytes`` it is
    broadcast. Otherwise the join is salted by a hash of ``salt_by``, which should vary among rows with the same key.
    """
    if estimate_size_bytes(lookup_df) <= max_bytes:
        return rows.join(broadcast(lookup_df), list(key), how)
    salted_df = rows.withColumn("_salt", pmod(F.hash(salt_by), lit(NUM_SALT_BUCKETS)))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [*key, "_salt"], how).drop(
        "_salt"
    )


def latest_per_key(
    rows: DataFrame, key: Sequence[str], version: str | Column
) -> DataFrame:
    """Deduplicate by key, keeping the full row with the highest version.

    Uses an aggregate rather than a window so that hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in key]
    latest_df = rows.groupBy(*key).agg(
        max_by(struct(*value_cols), version).alias("_latest")
    )
    return latest_df.select(*key, "_latest.*").select(*rows.columns)


def sum_per_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Group by key and sum every other column."""
    sums = [F.sum(name).alias(name) for name in rows.columns if name not in key]
    return rows.groupBy(*key).agg(*sums)


def top_per_group(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank`` column.

    Spark applies the limit within each task before the shuffle, so large groups are not shuffled in full.
    """
    ranked_df = rows.withColumn(
        "rank", row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    )
    return ranked_df.filter(col("rank") <= k)
