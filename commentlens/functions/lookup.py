"""Constant-time lookup in a small mapping, as a column expression."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import crc32, from_json, get, lit, try_element_at

ENTRIES_PER_BUCKET = 4


def build_literal_lookup(
    mapping: Mapping[str, Any], value_type: str
) -> Callable[[Column], Column]:
    """Return a function that looks up a key column in ``mapping``, yielding null for missing keys.

    Spark scans map literals linearly, so the entries are hash-bucketed into many small maps by the
    CRC32 of their key. The maps are serialized as a single JSON literal, which the optimizer
    constant-folds. Unlike a join, the lookup can be applied to each element of an array.
    """
    buckets: list[dict[str, Any]] = [
        {} for _ in range(len(mapping) // ENTRIES_PER_BUCKET + 1)
    ]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    buckets_json = json.dumps(buckets, ensure_ascii=False, separators=(",", ":"))
    bucket_maps = from_json(lit(buckets_json), f"array<map<string, {value_type}>>")

    def lookup(key: Column) -> Column:
        bucket_index = (crc32(key.cast("binary")) % len(buckets)).cast("int")
        return try_element_at(get(bucket_maps, bucket_index), key)

    return lookup
