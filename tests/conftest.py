"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from commentlens.operators.vocabulary import Vocabulary
from commentlens.session import build_session
from commentlens.sources.data_folder import DataFolder
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "commentlens tests",
        # Allow one retry per task, as would happen after an executor is lost.
        "local[*, 2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Dates and hours must be in UTC regardless of the session time zone, so test with an unusual offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of sample tables with a few thousand realistic rows."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small edge-case tables with nulls, ties, duplicates and boundary values."""
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory in which every input table exists but is empty."""
    return awkward.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward.tables(), [])
    )


@pytest.fixture(scope="session")
def vocabulary(spark: SparkSession, awkward_dir: str) -> Vocabulary:
    """Vocabulary loaded from the lookup tables in ``tests.awkward``."""
    return DataFolder(spark, awkward_dir).vocabulary
