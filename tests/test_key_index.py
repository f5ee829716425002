"""Test that the rows scanned by an indexed lookup scale with the number of keys. All rows are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from commentlens.sources import key_index
from commentlens.sources.commits import Commit
from commentlens.sources.tables import KeyedTable
from commentlens.stores.tables import versioned_table
from tests.building import settings
from tests.comparing import to_sorted_rows


def make_indexed_table(
    spark: SparkSession, directory: Path, num_rows: int
) -> KeyedTable:
    table = versioned_table(
        spark,
        str(directory),
        "id bigint, version int, note string",
        ["id"],
        "version",
        indexed=True,
    )
    table.upsert(
        spark.range(num_rows).selectExpr("id", "1 version", "sha(string(id)) note"),
        Commit(),
    )
    return table


def count_matched_and_scanned_rows(df: DataFrame) -> tuple[int, int]:
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        num_matched = len(df.collect())
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return num_matched, sum(
        scan.metrics().apply("numOutputRows").value() for scan in scans
    )


def test_large_lookup_scans_at_most_one_page_per_key(spark, tmp_path):
    table = make_indexed_table(spark, tmp_path, 600_000)
    keys_df = spark.range(-3_000, 3_000)
    num_matched, num_scanned = count_matched_and_scanned_rows(table.read_for(keys_df))
    assert num_matched == 3_000 and 0 < num_scanned <= 6_000 * key_index.PAGE_ROWS


def test_lookup_prunes_partitions_by_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(key_index, "PARTITION_ROWS", 500)
    table = make_indexed_table(spark, tmp_path, 8_000)
    keys_df = spark.range(2)
    matched_df = table.read_for(keys_df)
    assert len(table.read().inputFiles()) == 16 and len(matched_df.inputFiles()) <= 2
    assert to_sorted_rows(matched_df, "id") == to_sorted_rows(keys_df)
    assert table.read_for(keys_df.limit(0)).isEmpty()


@pytest.mark.parametrize("max_named", [1_000, 2], ids=["named", "too many to name"])
def test_lookup_returns_latest_version_after_large_small_and_empty_upserts(
    spark, tmp_path, monkeypatch, max_named
):
    monkeypatch.setattr(key_index, "MAX_NAMED_KEYS", max_named)
    table = make_indexed_table(spark, tmp_path, 5_000)
    for ids_df in (spark.range(-1, 1), spark.range(0)):
        table.upsert(ids_df.selectExpr("id", "2 version"), Commit())
    matched_df = table.read_for(spark.range(-2, 3))
    assert sorted(version for (version,) in to_sorted_rows(matched_df, "version")) == [
        1,
        1,
        2,
        2,
    ]
    assert count_matched_and_scanned_rows(matched_df.select("*"))[1] <= (
        5 * key_index.PAGE_ROWS + 2 if max_named > 5 else 5_002
    )
