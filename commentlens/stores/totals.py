"""Incremental aggregates that stay correct when a comment is edited or rescored."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct
from pyspark.sql.types import StructType

from commentlens.operators.common import latest_per_key
from commentlens.sources.commits import Commit
from commentlens.sources.tables import KeyedTable
from commentlens.stores.tables import versioned_table


class IncrementalTotals:
    """Counters to which each comment contributes once, using its write with the highest ``write_id``.

    A ledger at ``path`` stores the ``fields`` each comment is currently counted with. For every new or updated
    comment, ``compute_deltas`` receives the new fields with ``sign`` 1 and any previous fields with ``sign`` -1
    (a retraction), and returns the deltas to add to ``counters``. Changes are detected against the ledger alone,
    so duplicate and out-of-order writes are safe. With ``by_time``, writes are ordered by ``stored_at``, then id.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: str,
        counters: KeyedTable,
        compute_deltas: Callable[[DataFrame], DataFrame],
        by_time: bool = False,
    ) -> None:
        version_type = "struct<stored_at: timestamp, write_id: bigint>"
        schema = f"comment_id bigint, version {version_type}, counted struct<{fields}>, former struct<{fields}>"
        self._ledger = versioned_table(
            spark, path, schema, ["comment_id"], "version", indexed=True
        )
        self._by_time = by_time
        self._fields = StructType.fromDDL(fields).names
        self._counters = counters
        self._tally = compute_deltas

    def apply(
        self,
        writes: DataFrame,
        commit: Commit,
        derive_fields: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> int:
        """Apply a batch of writes and return the number of comments inserted or updated.

        ``derive_fields`` adds any fields missing from the writes. It receives only the new or updated comments.
        """
        self._update_counters()
        if commit.name in self._ledger.commits():
            return 0
        changes_df = derive_fields(self._news(writes)).withColumn(
            "counted", struct(*self._fields)
        )
        changed_count = self._ledger.upsert(changes_df, commit)
        self._update_counters()
        return changed_count

    def _news(self, writes: DataFrame) -> DataFrame:
        """Return each comment's latest write if it is newer than the ledger's, along with any previous values."""
        stored_at = col("stored_at") if self._by_time else lit(None).cast("timestamp")
        versioned_df = writes.withColumn(
            "version", struct(stored_at.alias("stored_at"), "write_id")
        )
        latest_df = latest_per_key(
            versioned_df.dropna(subset=["comment_id"]), ["comment_id"], "version"
        )
        if not self._ledger.commits():
            return latest_df
        existing_df = self._ledger.read_for(writes).select(
            "comment_id",
            col("version").alias("former_version"),
            col("counted").alias("former"),
        )
        is_new_version = col("former_version").isNull() | (
            col("version") > col("former_version")
        )
        return latest_df.join(existing_df, "comment_id", "left").filter(is_new_version)

    def _update_counters(self) -> None:
        """Apply the ledger's latest commit to the counters if it is still pending, as it may be after a crash."""
        latest_commit = next(reversed(self._ledger.commits()), None)
        if latest_commit is None or latest_commit in self._counters.commits():
            return
        signed_entries = array(
            col("counted").withField("sign", lit(1)),
            col("former").withField("sign", lit(-1)),
        )
        signed_df = self._ledger.read_commit(latest_commit).select(
            inline(array_compact(signed_entries))
        )
        self._counters.upsert(self._tally(signed_df), Commit(latest_commit))
