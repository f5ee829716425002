"""Best-fit decreasing bin packing of tokenized documents into training sequences.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024): a document is split only if it is longer
than a sequence, and each piece is assigned to the open sequence with the least remaining capacity that fits it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from commentlens.llm.batches import ids_to_binary, concat_ranges, iter_row_slices
from commentlens.llm.tokens import END_TOKEN_ID, broadcast_encoder
from commentlens.llm.workers import select_id_and_text
from commentlens.session import materialize

TOKENS_PER_SEQUENCE = 4096

# Target shard size. Pieces are distributed evenly, and sharding costs about one extra sequence per shard.
PIECES_PER_SHARD = 40_000

_PLACEMENT_COLUMNS = ("sequence_id", "offset")


class CapacityTree:
    """A segment tree over remaining capacities, where each node counts the open bins in its range."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def put(self, remaining: int, bin_id: int) -> None:
        """Insert a bin with the given remaining capacity."""
        self._bins[remaining].append(bin_id)
        self._count(remaining, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for ``length`` and return its remaining capacity and id, or None if no bin fits."""
        node = self._leaves + length
        # Move right through larger ranges until one contains a bin, then descend to its leftmost non-empty leaf.
        while not self._counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._counts[2 * node])
        remaining = node - self._leaves
        self._count(remaining, -1)
        return remaining, self._bins[remaining].pop()

    def _count(self, remaining: int, delta: int) -> None:
        node = self._leaves + remaining
        while node:
            self._counts[node] += delta
            node >>= 1


def pack_best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Pack the lengths in the given order, and return each one's bin id and offset within that bin."""
    tree = CapacityTree(capacity)
    n_bins = 0
    bin_ids = []
    offsets = []
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens cannot go into a sequence of {capacity}"
            )
        remaining, bin_id = tree.take_tightest(length) or (capacity, n_bins)
        n_bins = max(n_bins, bin_id + 1)
        tree.put(remaining - length, bin_id)
        bin_ids.append(bin_id)
        offsets.append(capacity - remaining)
    return bin_ids, offsets


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = TOKENS_PER_SEQUENCE,
    end_id: int = END_TOKEN_ID,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). A null or empty text produces one piece containing only the end id.
    Each row is split independently, even if ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in iter_row_slices(batches):
            ids, offsets = get_encoder().encode(rows["text"], end_id)
            n_pieces = -(-np.diff(offsets) // capacity)
            row_idx = np.repeat(np.arange(len(rows)), n_pieces)
            piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            bounds = np.append(offsets[row_idx] + piece_idx * capacity, len(ids))
            columns = [
                piece_idx.astype(np.int32),
                piece_idx * capacity,
                np.diff(bounds),
                ids_to_binary(ids, bounds),
            ]
            yield pa.record_batch(
                [rows["doc_id"].take(row_idx), *columns],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return select_id_and_text(docs).mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def assign_pieces_to_sequences(
    pieces: DataFrame,
    capacity: int = TOKENS_PER_SEQUENCE,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each row from ``split_into_pieces`` a ``sequence_id`` and an ``offset``, contiguous from 0 per sequence.

    Other columns pass through; drop ``ids`` first if only the layout is needed. Each shard is a random sample of
    the pieces, so it matches the corpus's length distribution regardless of skew. Ties in length are broken by
    ``doc_id`` and ``piece``, so a retried task produces the same layout. Empty input produces empty output.
    """
    materialized = materialize(pieces.drop(*_PLACEMENT_COLUMNS), "pieces")
    n_shards = max(1, -(-materialized.count() // shard_pieces))
    sort_keys = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("piece", "ascending"),
        ("sequence_id", "ascending"),
    ]

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(sort_keys)
        bin_ids, offsets = pack_best_fit(shard["length"].to_pylist(), capacity)
        sequence_ids = np.array(bin_ids, np.int64) * n_shards + key[0].as_py()
        packed = shard.drop_columns(list(_PLACEMENT_COLUMNS)).append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        return packed.append_column("offset", pa.array(offsets, pa.int64()))

    # Until packing overwrites them, sequence_id holds the row hash and offset holds the shard id.
    # The file row index salts the hash, so duplicate rows are spread across shards instead of causing skew.
    row_hash = xxhash64("doc_id", "piece", col("_metadata.row_index"))
    sharded = materialized.withColumn("sequence_id", row_hash).withColumn(
        "offset", pmod("sequence_id", lit(n_shards))
    )
    schema = StructType(
        [
            *materialized.schema,
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )
    return (
        sharded.repartition(2 * n_shards, "offset")
        .groupBy("offset")
        .applyInArrow(pack_shard, schema)
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = TOKENS_PER_SEQUENCE,
) -> DataFrame:
    """Run ``split_into_pieces`` and ``assign_pieces_to_sequences``, keeping ``ids`` and adding its ``ids_crc32``.

    Packing tasks receive the lengths but not the token ids. Those are materialized and joined back on a unique
    surrogate key, so duplicate document ids or rows do not create a hot key.
    """
    tokenized = split_into_pieces(docs, tokenizer_path, capacity).withColumn(
        "ids_crc32", crc32("ids")
    )
    pieces = materialize(
        tokenized.withColumn("number", monotonically_increasing_id()), "tokenised"
    )
    layout = assign_pieces_to_sequences(pieces.drop("ids"), capacity)
    return (
        layout.hint("merge")
        .join(pieces.select("number", "ids"), "number")
        .drop("number")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its pieces' concatenated ``ids``, ``doc_ids`` and ``lengths`` in order."""
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
