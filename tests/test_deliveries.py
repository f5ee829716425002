"""Tests for the delivery ledger of the chained jobs and for reconciling raw messages with their outcomes."""

from __future__ import annotations

import shutil
from collections import Counter
from datetime import UTC, datetime, timedelta

from commentlens import cli
from commentlens.sources.commits import Commit
from commentlens.sources.files import stream_files
from commentlens.sources.topics import FolderTopic
from commentlens.stores.deliveries import DeliveryLedger
from commentlens.stores.tables import quarantine_table, scored_messages_table
from commentlens.streaming.reconciliation import Reconciliation
from commentlens.streaming.runner import Schedule
from tests.building import delete_last_checkpoint_commit
from tests.comparing import to_sorted_rows

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)


def test_ledger_and_reconciliation_report_match_pipeline_output(
    spark, awkward_dir, tmp_path
):
    common_args = f"--source {awkward_dir}/raw_messages.parquet --preprocessed @enriched --quarantine @quarantine --once"
    relay_command = f"relay {common_args} --vocabulary {awkward_dir} --topic @out --table @table --ledger @ledger --checkpoint @p"

    def run_cli(command: str) -> None:
        cli.main(command.replace("@", f"{tmp_path}/").split())

    run_cli(relay_command)
    # Simulate every job crashing before its checkpoint commit, and the score job also before writing its ledger entry.
    for job in ("enrich", "score", "store"):
        delete_last_checkpoint_commit(tmp_path / "p" / job)
    shutil.rmtree(*tmp_path.glob("ledger/score-*"))
    run_cli(relay_command)

    stored = to_sorted_rows(
        scored_messages_table(spark, f"{tmp_path}/table").read(),
        "message_id",
        "partition_no",
    )
    rejected = to_sorted_rows(
        quarantine_table(spark, f"{tmp_path}/quarantine").read(),
        "message_id",
        "partition_no",
        "reason",
    )
    expected = Counter(
        (job, partition, "delivered")
        for _, partition in stored
        for job in ("enrich", "score", "store")
    )
    expected.update(("enrich", partition, reason) for _, partition, reason in rejected)
    entries = DeliveryLedger(spark, f"{tmp_path}/ledger").read().collect()
    assert {
        (entry.job, entry.partition_no, entry.outcome): entry.n for entry in entries
    } == expected

    complete_until = (datetime.now(UTC) + timedelta(days=1)).isoformat()
    run_cli(
        f"reconcile {common_args} --table @report --checkpoint @r --deadline 12h --complete-until {complete_until}"
    )
    statuses = [(n, "published", None) for n, _ in stored] + [
        (n, "quarantined", reason) for n, _, reason in rejected
    ]
    report_df = Reconciliation(spark, f"{tmp_path}/report").read()
    assert (
        stored
        and rejected
        and to_sorted_rows(report_df, "message_id", "status", "reason")
        == sorted(statuses)
    )


def test_running_totals_accumulate_across_runs(spark, tmp_path):
    ledger = DeliveryLedger(spark, str(tmp_path))
    for run_no, batch_id, offsets in (
        (1, "a", (0, 3)),
        (1, "b", (5, 6)),
        (2, "b", (5, 6)),
        (2, "c", (6, 8)),
    ):
        ledger.enter(
            spark.range(*offsets).selectExpr("id offset_no", "7L partition_no"),
            "job",
            run_no,
            Commit(batch_id),
        )
    assert to_sorted_rows(ledger.read()) == [
        ("job", 1, 7, "delivered", 4, 0, 5, 4),
        ("job", 2, 7, "delivered", 2, 6, 7, 6),
    ]


def test_messages_are_reconciled_once_when_watermark_passes_deadline(spark, tmp_path):
    tables = [FolderTopic(spark, f"{tmp_path}/{name}") for name in ("raw", "published")]
    tables.append(quarantine_table(spark, f"{tmp_path}/quarantine"))
    report = Reconciliation(
        spark, f"{tmp_path}/report", timedelta(minutes=30), timedelta(minutes=1)
    )

    def run_reconciliation(*batches: list[tuple[int, int]]):
        """Write one batch of (message ID, minutes after noon) pairs to each input stream, then run the job."""
        for table, batch in zip(tables, batches):
            rows = [
                (n, NOON + timedelta(minutes=minutes), "blank") for n, minutes in batch
            ]
            table.write(
                spark.createDataFrame(
                    rows, "message_id long, ts timestamp, reason string"
                ),
                Commit(),
            )
        job = report.start(
            *(stream_files(spark, t.path, t.schema) for t in tables),
            Schedule.once(f"{tmp_path}/p"),
        )
        return job.wait(), job.query.lastProgress.stateOperators

    raw_batch = [(0, 0), (1, 0), (2, 0), (3, 0), (3, 0), (4, 40), (5, 50)]
    run_reconciliation(
        raw_batch, [(1, 30), (2, 31), (3, 9), (3, 9), (3, 20)], [(4, 45)]
    )
    expected = [
        (0, "overdue", None),
        (1, "published", 1800),
        (2, "overdue", None),
        (3, "published", 540),
    ]
    assert (
        to_sorted_rows(report.read(), "message_id", "status", "delay_seconds")
        == expected
    )

    delete_last_checkpoint_commit(tmp_path / "p")
    report.advance_to(NOON + timedelta(minutes=100))
    counts, state_operators = run_reconciliation(
        [(6, 70), (7, 1)], [(4, 60), (5, 55)], []
    )
    expected += [(4, "quarantined", 300), (5, "published", 300), (6, "overdue", None)]
    assert (
        to_sorted_rows(report.read(), "message_id", "status", "delay_seconds")
        == expected
    )
    assert (
        counts == {"written": 3, "too_late": 1}
        and sum(operator.numRowsTotal for operator in state_operators) == 0
    )
