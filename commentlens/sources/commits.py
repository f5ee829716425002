"""Exactly-once batch writes to a directory.

Each batch is written to a hidden staging path and then renamed to a subdirectory named after its
commit ID, so commits are atomic for readers and replays can be detected. Nothing is ever
overwritten or deleted. As with Spark checkpoints, the file system must support atomic renames.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from commentlens.sources.files import file_system

_STAGING_DIR = "_staging"
_STREAM_OWNER_MARKER = "_stream"

# The commit log of Spark's file sink. When it is present, readers see only the files that it lists.
SINK_METADATA_DIR = "_spark_metadata"


@dataclass(frozen=True)
class Commit:
    """Idempotency key for a write. Writing again with an already committed ID is a no-op.

    ``batch`` is the name of a batch load (unique by default) or a micro-batch ID; ``stream`` is the
    ID of the streaming query that the micro-batch belongs to.
    """

    batch: str = field(default_factory=lambda: uuid.uuid4().hex)
    stream: str | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", self.name, re.ASCII):
            raise ValueError(f"{self.name!r} cannot be used as a folder name")

    @property
    def name(self) -> str:
        """The name of the commit's subdirectory."""
        return f"{self.stream}-{self.batch}" if self.stream else self.batch


class Sink(Protocol):
    """A destination that a job can write batches to."""

    def write(self, rows: DataFrame, commit: Commit) -> int:
        """Write one batch and return the number of rows added by this call."""


class CountedRows:
    """Counts rows with an ``Observation`` during the write, avoiding a second pass."""

    def __init__(self, rows: DataFrame) -> None:
        self._observation = Observation()
        self.write: DataFrameWriter = rows.observe(
            self._observation, F.count("*").alias("n")
        ).write

    @property
    def count(self) -> int:
        """The row count, available once the write has finished."""
        return self._observation.get["n"]


class CommitFolder:
    """A directory of committed Parquet subdirectories on any Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._path_type = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = file_system(spark, self.path)

    def exists(self, name: str = ".") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._fs.exists(self._entry(name))

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted names of the non-hidden entries in ``subdir``."""
        if not self.exists(subdir):
            return []
        statuses = self._fs.listStatus(self._entry(subdir))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        if not paths:
            return []
        # Formatting the listing as "{path,path}" in the JVM takes one Py4J call instead of three per entry.
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        entries = re.findall(
            re.escape(paths[0].getParent().toString()) + r"/([^,}]+)", listing
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def make(self, name: str = ".") -> None:
        """Create the directory, or the named subdirectory, if it does not exist."""
        self._fs.mkdirs(self._entry(name))

    def size(self, name: str) -> int:
        """Return the size of the named subdirectory in bytes."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def publish(
        self,
        rows: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> int:
        """Atomically write ``rows`` to the subdirectory ``name`` and return the row count."""
        counted = CountedRows(rows)
        with self.staged(name) as staging_path:
            counted.write.options(**options).partitionBy(*partition_by).parquet(
                staging_path
            )
        return counted.count

    @contextmanager
    def staged(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path and rename it to the subdirectory ``name`` on success."""
        staging_dir = f"{_STAGING_DIR}/{uuid.uuid4().hex}"
        yield f"{self.path}/{staging_dir}"
        if self.exists(name) or not self._fs.rename(
            self._entry(staging_dir), self._entry(name)
        ):
            raise OSError(
                f"could not commit {self.path}/{name}; is another job writing there?"
            )

    def claim(self, commit: Commit) -> None:
        """Record the first stream that writes to the directory as its owner, and reject any other.

        A stream with a new checkpoint restarts from the beginning and would write duplicates.
        """
        if commit.stream is None or self.exists(
            f"{_STREAM_OWNER_MARKER}/{commit.stream}"
        ):
            return
        if self.names(_STREAM_OWNER_MARKER):
            raise ValueError(
                f"{self.path} belongs to a stream with another checkpoint; "
                "resume from that checkpoint, or write to a new folder"
            )
        self.make(f"{_STREAM_OWNER_MARKER}/{commit.stream}")

    def _entry(self, name: str):
        return self._path_type(f"{self.path}/{name}")


def skip_replayed_batch(rows: DataFrame, commit: Commit) -> int:
    """Skip a batch that has already been committed.

    A replayed micro-batch is still evaluated, because that is what updates the stream's state store.
    """
    if commit.stream is not None:
        rows.write.format("noop").mode("append").save()
    return 0
