"""Sink tables whose write cost scales with the batch size rather than the table size."""

from __future__ import annotations

from collections.abc import Callable, KeysView, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64
from pyspark.sql.types import StructType

from commentlens.operators.common import KEY_ROW_BYTES, MAX_BROADCAST_BYTES
from commentlens.sources.commits import (
    SINK_METADATA_DIR,
    Commit,
    CommitFolder,
    CountedRows,
    skip_replayed_batch,
)
from commentlens.sources.files import empty_table, read_files, stream_with_arrival_time
from commentlens.sources.key_index import KeyIndex

# Reduces rows to one per key. Must be associative and commutative, as rows may be batched or ordered in any way.
MergeFunction = Callable[[DataFrame], DataFrame]

# Number of parts at the same compaction level that are compacted into one.
PARTS_PER_FOLD = 16

# Avoid shuffling the oldest part when it is at least this many times the size of all other parts combined.
DOMINANT_RATIO = 8

# Holds an empty marker directory per started write, so a writer can detect that its cached listing is stale.
_STARTED_MARKER = "_begun"


class AppendTable:
    """An append-only Parquet table that writes each batch exactly once.

    Columns not in the schema are dropped, and columns missing from a batch are filled with nulls.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.schema = schema
        self._folder = CommitFolder(spark, path)

    @property
    def path(self) -> str:
        """The table's root directory."""
        return self._folder.path

    def write(self, rows: DataFrame, commit: Commit) -> int:
        """Append the rows unless the commit already exists. Return the number of rows added."""
        self._folder.claim(commit)
        return self._append(rows, commit)

    def read(self) -> DataFrame:
        """Return all committed rows."""
        if not self._folder.exists():
            return empty_table(self.spark, self.schema)
        return read_files(self.spark, self.path, self.schema)

    def read_commit(self, commit: Commit) -> DataFrame:
        """Return the rows added by the given commit."""
        return read_files(self.spark, f"{self.path}/{commit.name}", self.schema)

    def commits(self) -> list[str]:
        """Return the names of all commits."""
        return self._folder.names()

    def arrivals(self) -> DataFrame:
        """Stream the rows without a rate limit, with ``ts`` set to each row's write time."""
        self.create()
        return stream_with_arrival_time(self.spark, self.path, self.schema)

    def create(self) -> None:
        """Create the table directory, so a streaming read can start before the first write."""
        if not self._folder.exists():
            self._folder.make()

    def _append(self, rows: DataFrame, commit: Commit) -> int:
        if self._folder.exists(commit.name):
            return skip_replayed_batch(rows, commit)
        if self._folder.exists(SINK_METADATA_DIR):
            raise ValueError(
                f"{self.path} has a commit log, and only the stream that keeps it can add rows"
            )
        return self._folder.publish(
            rows.to(StructType.fromDDL(self.schema)), commit.name
        )


class _Part(NamedTuple):
    """A subdirectory of a keyed table, covering write numbers ``first`` through ``last``."""

    first: int
    last: int
    commit: str

    @classmethod
    def named(cls, name: str) -> _Part:
        first, last, commit = name.split("-", 2)
        return cls(int(first), int(last), commit)

    @property
    def name(self) -> str:
        return f"{self.first:010d}-{self.last:010d}-{self.commit}"


class _PartListing:
    """The parts of a keyed table. ``live`` lists those not superseded by a wider write range, oldest first."""

    def __init__(self, parts: list[_Part]) -> None:
        self.parts = parts
        self.by_commit = {
            part.commit: part
            for part in sorted(parts, key=lambda part: part.last)
            if part.commit
        }
        self.live: list[_Part] = []
        for part in sorted(parts, key=lambda part: (part.first, -part.last)):
            if not self.live or part.last > self.live[-1].last:
                self.live.append(part)

    @property
    def writes(self) -> int:
        return self.live[-1].last if self.live else 0

    def add(self, part: _Part) -> None:
        """Register a new part, whose range must end at the latest write."""
        self.parts.append(part)
        self.live = [
            *(live_part for live_part in self.live if live_part.last < part.first),
            part,
        ]
        if part.commit:
            self.by_commit[part.commit] = part


class KeyedTable:
    """A single-writer, merge-on-read Parquet table with one row per key.

    An upsert writes only the batch's rows, as a new part. At read time, ``merge`` resolves each key across
    parts, for example by keeping the latest row or summing counters. Parts are compacted as they
    accumulate, so their count stays logarithmic in the number of writes. The oldest part, which may be
    a very large initial load, is rewritten only by ``compact``.

    The writer lists the directory once and then tracks its own parts, so the cost of a batch does not grow
    with the table's history. An ``indexed`` table is optimized for key lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        merge: MergeFunction,
        indexed: bool = False,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self._key = key
        self._merge = merge
        self._folder = CommitFolder(spark, path)
        self._index = KeyIndex(spark, self._folder, schema, key) if indexed else None
        self._kept: _PartListing | None = None

    def upsert(self, rows: DataFrame, commit: Commit) -> int:
        """Upsert the rows unless the commit already exists. Return the number of keys written."""
        return self._add(rows, commit, replace=False)

    write = upsert

    def replace(self, rows: DataFrame, commit: Commit) -> int:
        """Overwrite the table with the rows unless the commit already exists."""
        return self._add(rows, commit, replace=True)

    def read(self, as_writer: bool = False) -> DataFrame:
        """Return the current row for each key. ``as_writer`` uses the cached listing and is only for the writer.

        When a large table has only a few upserted rows, its unchanged rows are not shuffled.
        """
        parts = (self._listing() if as_writer else self._list()).live
        if len(parts) <= 1:
            return self._scan(parts)
        base_size, *delta_sizes = (self._folder.size(part.name) for part in parts)
        base_df = self._scan(parts[:1])
        delta_df = self._scan(parts[1:])
        if base_size < DOMINANT_RATIO * sum(delta_sizes) or not self._are_few(delta_df):
            return self._merge(self._scan(parts))
        merged_df = self._merge(
            self._match(base_df, delta_df, "left_semi").union(delta_df)
        )
        return self._match(base_df, delta_df, "left_anti").unionByName(merged_df)

    def read_for(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for the given keys. The result may include other keys too.

        A small key set avoids shuffling the table and, if the table is ``indexed``, skips most of the scan.
        """
        parts = self._listing().live
        rows = (
            self._index.find([part.name for part in parts], keys)
            if parts and self._index
            else self._scan(parts)
        )
        if parts and self._are_few(keys):
            rows = self._match(rows, keys, "left_semi")
        return rows if len(parts) <= 1 else self._merge(rows)

    def read_commit(self, name: str) -> DataFrame:
        """Return the rows written by the given commit."""
        part = self._listing().by_commit.get(name)
        return self._scan([part] if part else [])

    def commits(self) -> KeysView[str]:
        """Return the names of the commits whose directories still exist, oldest first."""
        return self._listing().by_commit.keys()

    def write_count(self) -> int:
        """Return the total number of writes, including those whose directories have been deleted."""
        return self._listing().writes

    def compact(self) -> None:
        """Compact the table into one part, which can be read without a shuffle and by any Parquet reader."""
        self._kept = listing = self._list()
        if len(listing.live) > 1:
            self._publish(
                listing,
                self._scan(listing.live),
                _Part(listing.live[0].first, listing.writes, ""),
            )

    def superseded(self) -> list[str]:
        """Return the directories that reads no longer use. They are safe to delete while no job or reader is active."""
        listing = self._list()
        # Retain the latest commit, which is needed to detect a replay of it.
        obsolete_parts = [
            part
            for part in listing.parts
            if part not in listing.live and part.last < listing.writes
        ]
        return [f"{self._folder.path}/{part.name}" for part in obsolete_parts]

    def _add(self, rows: DataFrame, commit: Commit, replace: bool) -> int:
        self._folder.claim(commit)
        listing = self._listing()
        if commit.name in listing.by_commit:
            return skip_replayed_batch(rows, commit)
        write_no = listing.writes + 1
        self._folder.make(f"{_STARTED_MARKER}/{write_no}")
        while not replace and self._is_due(
            recent_parts := listing.live[1:][-PARTS_PER_FOLD:]
        ):
            self._publish(
                listing,
                self._scan(recent_parts),
                _Part(recent_parts[0].first, recent_parts[-1].last, ""),
            )
        part = _Part(1 if replace else write_no, write_no, commit.name)
        return self._publish(listing, rows.to(StructType.fromDDL(self.schema)), part)

    def _publish(self, listing: _PartListing, rows: DataFrame, part: _Part) -> int:
        count = (self._index or self._folder).publish(self._merge(rows), part.name)
        listing.add(part)
        return count

    def _match(self, rows: DataFrame, keys: DataFrame, join_type: str) -> DataFrame:
        """Filter rows with a broadcast join on key hashes, so the broadcast size is independent of key length.

        A hash collision is harmless: it only sends an extra row through the merge.
        """
        key_hash = xxhash64(*self._key)
        hashes = broadcast(keys.select(key_hash.alias("_key_hash")))
        return rows.join(hashes, key_hash == col("_key_hash"), join_type)

    def _listing(self) -> _PartListing:
        """Return the cached part listing, refreshing it only if a write it does not include has started."""
        if self._kept is None or self._folder.exists(
            f"{_STARTED_MARKER}/{self._kept.writes + 1}"
        ):
            self._kept = self._list()
        return self._kept

    def _list(self) -> _PartListing:
        parts = [_Part.named(name) for name in self._folder.names()]
        write_numbers = [part.last for part in parts if part.commit]
        if len(set(write_numbers)) < len(write_numbers):
            raise ValueError(
                f"two jobs have written to {self._folder.path} at the same time"
            )
        return _PartListing(parts)

    def _scan(self, parts: list[_Part]) -> DataFrame:
        return read_files(
            self.spark,
            [f"{self._folder.path}/{part.name}" for part in parts],
            self.schema,
        )

    @staticmethod
    def _are_few(keys: DataFrame) -> bool:
        return keys.count() * KEY_ROW_BYTES <= MAX_BROADCAST_BYTES

    @staticmethod
    def _is_due(recent_parts: list[_Part]) -> bool:
        return (
            len(recent_parts) == PARTS_PER_FOLD
            and len({p.last - p.first for p in recent_parts}) == 1
        )


@dataclass(frozen=True)
class ConnectorTable:
    """A table accessed through any Spark connector, such as ``org.apache.spark.sql.cassandra``.

    Replayed batches are written again, so the table should have a key that makes inserts idempotent. For
    stores without keys, such as files, set ``key`` to deduplicate on read.
    """

    connector: str
    schema: str
    options: Mapping[str, str] = field(default_factory=dict)
    key: tuple[str, ...] = ()

    def write(self, rows: DataFrame, commit: Commit) -> int:
        """Insert the rows and return the row count."""
        counted_rows = CountedRows(rows.to(StructType.fromDDL(self.schema)))
        counted_rows.write.format(self.connector).options(**self.options).mode(
            "append"
        ).save()
        return counted_rows.count

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table through the same connector. Only file-based connectors are given an explicit schema."""
        schema = StructType.fromDDL(self.schema)
        reader = spark.read.format(self.connector).options(**self.options)
        rows = (
            (reader.schema(schema) if "path" in self.options else reader)
            .load()
            .to(schema)
        )
        return rows.dropDuplicates(self.key) if self.key else rows


@dataclass(frozen=True)
class Console:
    """A sink that prints the first rows of each batch without truncation."""

    title: str
    max_rows: int = 20

    def write(self, rows: DataFrame, commit: Commit) -> int:
        """Print the batch and return its row count."""
        print(f"{self.title}, batch {commit.batch}")
        rows.show(self.max_rows, truncate=False)
        return rows.count()
