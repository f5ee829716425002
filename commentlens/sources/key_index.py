"""A Parquet layout whose lookup cost scales with the number of keys rather than the table size.

Each row is stored with its key hash. Rows are partitioned by hash prefix, using enough bits to keep files small,
and sorted by hash into pages of a few rows. A lookup prunes partitions by hash and pushes the hashes down to the
scan as a filter, so that Parquet's page index skips pages that contain none of them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from commentlens.session import apply_defaults, materialize
from commentlens.sources.commits import CommitFolder
from commentlens.sources.files import read_files

PARTITION_ROWS = 250_000
PAGE_ROWS = 32

# Lookup hashes are collected to the driver (8 MB at most). A batch with more keys is joined against a full scan.
MAX_NAMED_KEYS = 1_000_000

# Below this many bytes per lookup key, most pages of a subdirectory would match, so it is scanned in full.
SCAN_BYTES_PER_KEY = 1_024

# IN lists above the session's threshold are pushed down as a min/max range, which prunes nothing for hashes.
# The values of a list become nested Parquet predicates, so lists cannot be much longer than this.
_KEYS_PER_IN_FILTER = 128
_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(_KEYS_PER_IN_FILTER)
}

# Look up the sorted hashes in chunks, so that each file is filtered only on hashes in or near its range.
_KEYS_PER_SCAN = 4_096

# Dictionary encoding is disabled because reading any page would also require reading the column's dictionary.
_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": str(PAGE_ROWS),
    "parquet.page.size.row.check.min": str(PAGE_ROWS),
    "parquet.enable.dictionary": "false",
    "parquet.size.statistics.enabled": "false",
}

_HASH_COLUMN = "key_hash"

# The partition value is the lower bound of its hash range, so readers do not need to know the prefix length.
_PARTITION_COLUMN = "from_hash"


class KeyIndex:
    """Writes hash-partitioned subdirectories of ``folder`` and looks up rows by the ``key`` columns."""

    def __init__(
        self, spark: SparkSession, folder: CommitFolder, schema: str, key: Sequence[str]
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = f"{schema}, {_HASH_COLUMN} bigint"
        self._key = key
        self._layouts: dict[str, tuple[int, np.ndarray]] = {}

    def publish(self, rows: DataFrame, name: str) -> int:
        """Write ``rows`` to the subdirectory ``name`` and return the row count."""
        # Materialize because the row count is needed first, and the data may be too large to cache or costly to recompute.
        hashed = materialize(rows, "unindexed").withColumn(
            _HASH_COLUMN, xxhash64(*self._key)
        )
        prefix_bits = max(
            math.ceil(hashed.count() / PARTITION_ROWS) - 1, 0
        ).bit_length()
        prefix = (
            col(_HASH_COLUMN).bitwiseAND(-1 << 64 - prefix_bits)
            if prefix_bits
            else lit(-1 << 63)
        )
        partitioned = hashed.withColumn(_PARTITION_COLUMN, prefix).repartition(
            1 << prefix_bits, _PARTITION_COLUMN
        )
        return self._folder.publish(
            partitioned.sortWithinPartitions(_PARTITION_COLUMN, _HASH_COLUMN),
            name,
            [_PARTITION_COLUMN],
            **_WRITE_OPTIONS,
        )

    def find(self, names: Sequence[str], keys: DataFrame) -> DataFrame:
        """Return the rows in the named subdirectories that match ``keys``. The result may include false positives."""
        distinct_hashes = keys.select(xxhash64(*self._key)).distinct()
        lookup_hashes = np.sort(
            distinct_hashes.limit(MAX_NAMED_KEYS + 1).toArrow()[0].to_numpy()
        )
        for session in (self._spark, keys.sparkSession):
            apply_defaults(session, _PUSHDOWN_SETTINGS)

        self._layouts = {
            name: self._layouts.get(name) or self._layout(name) for name in names
        }
        prunable_dirs = {
            name: lower_bounds
            for name, (size_bytes, lower_bounds) in self._layouts.items()
            if len(lower_bounds)
            and len(lookup_hashes)
            <= min(MAX_NAMED_KEYS, size_bytes / SCAN_BYTES_PER_KEY)
        }
        scans = [self._scan([name for name in names if name not in prunable_dirs])]
        for hashes in batched(
            lookup_hashes.tolist() if prunable_dirs else (), _KEYS_PER_SCAN
        ):
            partitions = [
                f"{name}/{_PARTITION_COLUMN}={lower_bound}"
                for name, lower_bounds in prunable_dirs.items()
                for lower_bound in np.unique(
                    lower_bounds[np.searchsorted(lower_bounds, hashes, "right") - 1]
                )
            ]
            in_lists = (
                ", ".join(f"{value}L" for value in chunk)
                for chunk in batched(hashes, _KEYS_PER_IN_FILTER)
            )
            scans.append(
                self._scan(partitions).filter(
                    " OR ".join(
                        f"{_HASH_COLUMN} IN ({in_list})" for in_list in in_lists
                    )
                )
            )
        return reduce(DataFrame.union, scans).drop(_HASH_COLUMN)

    def _layout(self, name: str) -> tuple[int, np.ndarray]:
        """Return a subdirectory's size in bytes and its partitions' lower bounds. Both are immutable."""
        entries = (entry.partition("=") for entry in self._folder.names(name))
        lower_bounds = sorted(
            int(value) for column, _, value in entries if column == _PARTITION_COLUMN
        )
        return self._folder.size(name), np.array(lower_bounds, np.int64)

    def _scan(self, names: Sequence[str]) -> DataFrame:
        return read_files(
            self._spark, [f"{self._folder.path}/{name}" for name in names], self._schema
        )
