"""Tests for table commits, appends and upserts."""

from __future__ import annotations

import random
import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from commentlens.sources import tables
from commentlens.sources.commits import Commit, CommitFolder
from commentlens.sources.tables import AppendTable, ConnectorTable, Console
from commentlens.stores.tables import counter_table, versioned_table, snapshot_table
from tests.comparing import to_sorted_rows


def test_append_is_idempotent_per_commit_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), "id bigint, note string")
    assert table.read().columns == ["id", "note"] and table.read().isEmpty()
    written_counts = [
        table.write(spark.range(size), Commit(name))
        for size, name in ((3, "a"), (5, "a"), (0, "b"), (1, "c"))
    ]
    assert written_counts == [3, 0, 0, 1]
    assert to_sorted_rows(table.read()) == [(0, None), (0, None), (1, None), (2, None)]


def test_failed_write_commits_nothing_and_can_be_retried(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "if(id < 99, id, raise_error('lost')) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        table.write(failing_df, Commit("load"))
    assert table.read().isEmpty()
    assert table.write(spark.range(100), Commit("load")) == table.read().count() == 100


def test_task_retry_does_not_duplicate_rows_or_counts(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    table = AppendTable(spark, str(tmp_path), "id bigint")
    assert (
        table.write(
            spark.range(0, 100, 1, 4).mapInArrow(fail_on_first_attempt, "id bigint"),
            Commit(),
        )
        == 100
    )
    assert to_sorted_rows(table.read()) == [(n,) for n in range(100)]


def test_table_rejects_stream_with_different_checkpoint(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.write(spark.range(1), Commit("0", "first-stream"))
    with pytest.raises(ValueError, match="another checkpoint"):
        table.write(spark.range(1), Commit("0", "second-stream"))


@pytest.mark.parametrize("name", ["../up", "_hidden", "a/b", "a,b", ""])
def test_commit_id_rejects_invalid_names(name):
    with pytest.raises(ValueError):
        Commit(name)


def test_compaction_preserves_upserts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "PARTS_PER_FOLD", 3)
    latest_table = versioned_table(
        spark, f"{tmp_path}/with space", "id bigint, version bigint", ["id"], "version"
    )
    sums_table = counter_table(
        spark, f"{tmp_path}/counters", "id bigint, version bigint", ["id"]
    )
    rng = random.Random(5)
    expected_versions = {}
    expected_sums = Counter()
    for batch_id in range(14):
        rows = [(rng.choice([None, 1, 2, 3, 4]), rng.randint(0, 99)) for _ in range(4)]
        batch_df = spark.createDataFrame(rows, "id bigint, version bigint").coalesce(1)
        for table in (latest_table, sums_table, sums_table):
            table.upsert(batch_df, Commit(f"batch-{batch_id}"))
        for key, version in rows:
            expected_versions[key] = max(version, expected_versions.get(key, 0))
            expected_sums[key] += version
    assert dict(to_sorted_rows(latest_table.read())) == expected_versions
    assert dict(to_sorted_rows(sums_table.read())) == expected_sums
    assert list(sums_table.commits()) == [f"batch-{batch_id}" for batch_id in range(14)]

    active_dirs = {str(Path(uri).parent) for uri in sums_table.read().inputFiles()}
    assert len(active_dirs) == 4
    assert not any(
        part_dir.endswith(superseded)
        for part_dir in active_dirs
        for superseded in sums_table.superseded()
    )

    sums_table.compact()
    [compacted_part] = {Path(uri).parent.name for uri in sums_table.read().inputFiles()}
    assert (
        dict(
            to_sorted_rows(spark.read.parquet(f"{tmp_path}/counters/{compacted_part}"))
        )
        == expected_sums
    )
    assert sums_table.upsert(batch_df, Commit("batch-13")) == 0


@pytest.mark.parametrize(
    "few", [True, False], ids=["few upserts", "too many to broadcast"]
)
def test_large_table_read_avoids_shuffling_unchanged_rows(
    spark, tmp_path, monkeypatch, few
):
    if not few:
        monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    table = versioned_table(
        spark, str(tmp_path), "id bigint, version int, note string", ["id"], "version"
    )
    table.upsert(
        spark.range(20_000).selectExpr(
            "nullif(id, 0) id", "1 version", "sha(string(id)) note"
        ),
        Commit(),
    )
    updates_df = spark.createDataFrame(
        [(None, 2, "newer"), (1, 0, "older"), (2, 2, "newer"), (-1, 0, "new")],
        table.schema,
    )
    table.upsert(updates_df.coalesce(1), Commit())

    current_df = table.read()
    assert (
        "LeftAnti" in current_df._jdf.queryExecution().optimizedPlan().toString()
    ) == few
    assert current_df.count() == 20_001
    expected_changes = [(-1, 0, "new"), (2, 2, "newer"), (None, 2, "newer")]
    assert to_sorted_rows(current_df.filter("version <> 1")) == expected_changes
    lookup_df = table.read_for(updates_df)
    assert to_sorted_rows(lookup_df.filter("version <> 1")) == expected_changes
    assert lookup_df.count() == (4 if few else 20_001)


def test_concurrent_writers_are_detected(spark, tmp_path):
    table = counter_table(spark, str(tmp_path), "id bigint, n bigint", ["id"])
    table.upsert(spark.range(1), Commit("mine"))
    [part_dir] = tmp_path.glob("*-mine")
    shutil.copytree(
        part_dir, part_dir.with_name(part_dir.name.replace("mine", "theirs"))
    )
    with pytest.raises(ValueError, match="at the same time"):
        table.read()


def test_writer_lists_large_commit_history_only_once(spark, tmp_path, monkeypatch):
    counter_table(spark, str(tmp_path), "id bigint, n bigint", ["id"]).upsert(
        spark.sql("SELECT 1L id, 5L n"), Commit()
    )
    [first_part_dir] = tmp_path.glob("0*")
    first_part_dir.rename(tmp_path / f"{1:010d}-{5000:010d}-")
    for commit_number in range(1, 5001):
        (
            tmp_path / f"{commit_number:010d}-{commit_number:010d}-old{commit_number}"
        ).mkdir()
    list_calls = []
    original_names = CommitFolder.names
    monkeypatch.setattr(
        CommitFolder,
        "names",
        lambda folder, *args: list_calls.append(1) or original_names(folder, *args),
    )

    table = counter_table(spark, str(tmp_path), "id bigint, n bigint", ["id"])
    increment_df = spark.sql("SELECT 1L id, 1L n")
    for name in ("a", "old77", "b", "a"):
        table.upsert(increment_df, Commit(name))
        table.read_for(increment_df)
    assert (
        to_sorted_rows(table.read(as_writer=True)) == [(1, 7)] and len(list_calls) == 1
    )

    counter_table(spark, str(tmp_path), "id bigint, n bigint", ["id"]).upsert(
        increment_df, Commit("by-another")
    )
    table.upsert(increment_df, Commit("c"))
    assert to_sorted_rows(table.read()) == [(1, 9)]


def test_replace_supersedes_all_previous_rows(spark, tmp_path):
    table = snapshot_table(spark, str(tmp_path), "id bigint")
    for size in (3, 0, 2):
        table.replace(spark.range(size), Commit())
        assert table.read().count() == size


def test_connector_table_writes_and_reads_spark_data_source(spark, tmp_path):
    sink = ConnectorTable(
        "json", "id bigint", {"path": str(tmp_path / "rows")}, key=("id",)
    )
    assert sink.write(spark.range(3).withColumn("other", lit(1)), Commit()) == 3
    assert to_sorted_rows(spark.read.json(str(tmp_path / "rows"))) == [(0,), (1,), (2,)]
    sink.write(spark.range(2, 4), Commit())
    assert to_sorted_rows(sink.read(spark)) == [(0,), (1,), (2,), (3,)]


def test_console_sink_does_not_truncate_text(spark, capsys):
    assert (
        Console("raw").write(
            spark.range(1).select(lit("long " * 500 + "end")), Commit()
        )
        == 1
    )
    assert "long " * 500 + "end" in capsys.readouterr().out
