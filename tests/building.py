"""Test helpers to build small DataFrames, collect them in order, override Spark config and simulate crashes."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession


def make_indexed_df(
    spark: SparkSession, values: Sequence, column_name: str = "comment"
) -> DataFrame:
    """Create one row per value, with its index as ``n``. The column is binary if named ``value``, otherwise string."""
    array = pa.array(values, pa.binary() if column_name == "value" else pa.string())
    return spark.createDataFrame(
        pa.table({"n": range(len(values)), column_name: array})
    )


def in_order(df: DataFrame, *columns: str | Column) -> list:
    """Collect ``columns`` ordered by the ``make_indexed_df`` index: a tuple per row, or a scalar for a single column."""
    sorted_rows = sorted(df.select("n", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in sorted_rows]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def delete_last_checkpoint_commit(checkpoint_dir: Path) -> None:
    """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
    last_batch_id = max(
        int(commit_file.name) for commit_file in checkpoint_dir.glob("commits/[0-9]*")
    )
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / filename).unlink(missing_ok=True)
