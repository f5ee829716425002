"""The current state of every thread, merged from repeated fetches of its video."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct

from commentlens.functions.text import digest
from commentlens.operators.common import join_lookup
from commentlens.operators.threads import flatten_threads
from commentlens.sources.commits import Commit
from commentlens.sources.tables import KeyedTable
from commentlens.stores.tables import versioned_table

_KEY_COLUMNS = ["video_id", "thread_id"]
_THREADS_SCHEMA = (
    "video_id bigint, thread_id string, first_seen timestamp, current struct<fetched_at: timestamp, "
    "page_id: bigint, position: int, comment: string, like_count: bigint>"
)
_OBSERVATIONS_SCHEMA = (
    "video_id bigint, thread_id string, fetch_id bigint, text_digest binary"
)
_FETCHES_SCHEMA = (
    "video_id bigint, fetch_id bigint, fetched_at timestamp, page_id bigint"
)


class ThreadStore:
    """One row per video and thread, stored under ``path``.

    Merging pages is idempotent and independent of their order or batching. Two auxiliary tables hold each
    video's latest fetch and the text digests observed in each fetch. Observations have their own narrow
    table because an array column on the thread's row would grow without bound.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._threads = KeyedTable(
            spark, f"{path}/threads", _THREADS_SCHEMA, _KEY_COLUMNS, _merge_threads
        )
        self._sightings = KeyedTable(
            spark,
            f"{path}/sightings",
            _OBSERVATIONS_SCHEMA,
            [*_KEY_COLUMNS, "fetch_id", "text_digest"],
            DataFrame.distinct,
        )
        self._fetches = versioned_table(
            spark,
            f"{path}/fetches",
            _FETCHES_SCHEMA,
            ["video_id"],
            "fetched_at",
            "page_id",
        )

    def merge(self, pages: DataFrame) -> int:
        """Merge landed pages into the store and return the number of distinct threads in them."""
        commit = Commit()
        observations_df = flatten_threads(pages).dropna(subset=["thread_id", "comment"])
        current_state = struct(
            "fetched_at", "page_id", "position", "comment", "like_count"
        )
        self._fetches.upsert(pages, commit)
        self._sightings.upsert(
            observations_df.withColumn("text_digest", digest(col("comment"))), commit
        )
        return self._threads.upsert(
            observations_df.withColumns(
                {"first_seen": col("fetched_at"), "current": current_state}
            ),
            commit,
        )

    def read(self) -> DataFrame:
        """Return each thread's latest text and likes, first and last seen times, and presence in the latest fetch."""
        latest_fetches_df = self._fetches.read().select(
            "video_id", "fetch_id", lit(True).alias("is_latest")
        )
        history_df = (
            join_lookup(
                self._sightings.read(), latest_fetches_df, ["video_id", "fetch_id"]
            )
            .groupBy(*_KEY_COLUMNS)
            .agg(
                count_distinct("text_digest").alias("text_versions"),
                (count("is_latest") > 0).alias("in_latest_fetch"),
            )
        )
        return (
            self._threads.read()
            .join(history_df, _KEY_COLUMNS)
            .select(
                *_KEY_COLUMNS,
                "current.comment",
                "current.like_count",
                "first_seen",
                col("current.fetched_at").alias("last_seen"),
                "text_versions",
                "in_latest_fetch",
            )
        )


def _merge_threads(threads: DataFrame) -> DataFrame:
    return threads.groupBy(*_KEY_COLUMNS).agg(
        F.min("first_seen").alias("first_seen"), F.max("current").alias("current")
    )
