"""Input tables stored in one directory, each as a file or subdirectory named ``<name>.parquet``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from commentlens.operators.vocabulary import Vocabulary
from commentlens.sources.files import stream_files
from commentlens.sources.schemas import TABLES


class DataFolder:
    """Reads the input tables under ``path`` with their declared schemas."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._path = path.rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(TABLES[name]).parquet(self._location(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream, starting from its oldest file."""
        return stream_files(self.spark, self._location(name), TABLES[name])

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The folder's emoji names, stop words, glossary and lexicon."""
        return Vocabulary(self.table)

    def _location(self, name: str) -> str:
        return f"{self._path}/{name}.parquet"
