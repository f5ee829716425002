"""Working directory for the output and checkpoint of a job run by a query."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession

from commentlens.session import new_work_path
from commentlens.sources.tables import AppendTable
from commentlens.sources.topics import FolderTopic
from commentlens.stores.tables import quarantine_table
from commentlens.streaming.runner import Schedule


class Workspace:
    """A new directory on shared storage with standard checkpoint, topic and quarantine locations."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._root = new_work_path(spark, label)

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the workspace."""
        return f"{self._root}/{name}"

    @property
    def schedule(self) -> Schedule:
        """A schedule that processes all available input and then stops."""
        return Schedule.once(self.path("checkpoint"))

    @cached_property
    def topic(self) -> FolderTopic:
        """The topic that the job publishes to."""
        return FolderTopic(self._spark, self.path("topic"))

    @cached_property
    def quarantine(self) -> AppendTable:
        """The quarantine table for records that the job rejects."""
        return quarantine_table(self._spark, self.path("quarantine"))
