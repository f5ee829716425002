"""Read and write a corpus as compressed token ids, ordered by ``doc_id``.

A token directory contains two Parquet tables. ``blocks`` has one row per block of whole documents: ``part`` (its
file's partition index), ``part_start`` (its token offset within that file), ``n_tokens``, the ``doc_ids`` and
``lengths`` of its documents, and the ``payload`` encoded by ``range_coder``. ``index`` maps each ``part`` to its
global token offset, ``start``; it is written last, so it also marks the directory as complete. Each block can be
decoded independently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from commentlens.llm.batches import ids_to_binary, lengths_to_offsets, iter_row_slices
from commentlens.llm.range_coder import CorruptBlockError, decode_block, encode_block
from commentlens.llm.tokens import END_TOKEN_ID, broadcast_encoder
from commentlens.llm.workers import select_id_and_text, with_small_arrow_batches
from commentlens.operators.common import COLUMN_BYTES, KEY_ROW_BYTES, broadcast_if_small

# Larger blocks compress better; smaller ones make a single document cheaper to read.
BLOCK_TEXT_BYTES = 4 << 20

_BLOCK_SCHEMA = "part int, part_start long, n_tokens long, doc_ids array<long>, lengths array<long>, payload binary"
_INDEX_SCHEMA = "part int, start long"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = END_TOKEN_ID,
    block_text_bytes: int = BLOCK_TEXT_BYTES,
) -> None:
    """Tokenise each ``text``, append ``end_id``, and write the ids to a new token directory at ``path``.

    Each block covers about ``block_text_bytes`` of text, or one Arrow batch if that is smaller; documents are never
    split across blocks. A null or empty text produces only the end id. Null ``doc_id`` values sort first, and rows
    with a duplicate ``doc_id`` are all written, ordered by a hash of their text. Other columns are ignored. Empty
    input produces a directory with no blocks.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for rows in iter_row_slices(batches, block_text_bytes):
            ids, offsets = get_encoder().encode(rows["text"], end_id)
            yield pa.record_batch(
                {
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "part_start": [tokens_written],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
                    "lengths": pa.ListArray.from_arrays(
                        [0, len(rows)], np.diff(offsets)
                    ),
                    "payload": [
                        encode_block(
                            ids, max(get_encoder().vocabulary_size, end_id + 1)
                        )
                    ],
                }
            )
            tokens_written += len(ids)

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sorted_docs.mapInArrow(compress_partition, _BLOCK_SCHEMA).write.parquet(
        f"{path}/blocks", compression="none"
    )

    # The unpartitioned window is safe because its input has only one row per file.
    part_sizes = (
        spark.read.schema(_BLOCK_SCHEMA)
        .parquet(f"{path}/blocks")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    start = F.sum("size").over(Window.orderBy("part")) - col("size")
    part_sizes.select("part", start.alias("start")).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token directory into ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. A corrupt block fails the read.
    """
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    part_offsets = broadcast_if_small(
        index, index.count() * (KEY_ROW_BYTES + COLUMN_BYTES)
    )
    blocks = (
        spark.read.schema(_BLOCK_SCHEMA)
        .parquet(f"{path}/blocks")
        .join(part_offsets, "part")
    )
    blocks_with_offsets = blocks.select(
        (col("start") + col("part_start")).alias("start"),
        "doc_ids",
        "lengths",
        "payload",
    )
    return with_small_arrow_batches(blocks_with_offsets).mapInArrow(
        _decompress_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def _decompress_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, payload in zip(*batch.columns):
            ids = decode_block(payload.as_py())
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(ids):
                raise CorruptBlockError("a block's documents do not add up to its ids")
            columns = [
                doc_ids.values,
                start.as_py() + offsets[:-1],
                lengths.values,
                ids_to_binary(ids, offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
