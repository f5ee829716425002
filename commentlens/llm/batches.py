"""Helpers for processing batches of texts as flat numpy arrays, in slices of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from commentlens.llm.workers import with_small_arrow_batches

# A task's working memory is a few dozen times this size, or the size of its longest text if that is larger.
SLICE_BYTES = 2 << 20

# Masks that keep the first 0 to 8 bytes of a little-endian integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

_LONG_WORD_BYTES = 64


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their n + 1 offsets. Nulls are treated as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets_buffer, data_buffer = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets_buffer, offset_dtype)[
        texts.offset : texts.offset + len(texts) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _get_slice_bounds(texts: pa.Array, slice_bytes: int) -> Iterator[tuple[int, int]]:
    if not len(texts):
        return iter(())
    _, offsets = get_text_buffers(texts)
    return pairwise(
        [
            0,
            *(np.flatnonzero(np.diff(offsets[:-1] // slice_bytes)) + 1).tolist(),
            len(texts),
        ]
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of about ``slice_bytes`` bytes each, without splitting any text."""
    return (texts[start:end] for start, end in _get_slice_bounds(texts, slice_bytes))


def iter_row_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of rows whose ``text`` column totals about ``slice_bytes`` bytes."""
    return (
        batch[start:end]
        for batch in batches
        for start, end in _get_slice_bounds(batch["text"], slice_bytes)
    )


def with_text_analysis(
    docs_df: DataFrame,
    analyse_fn: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns in ``schema_ddl``, computed by applying ``analyse_fn`` to each slice of ``text``.

    Only ``text`` leaves the JVM. Other columns pass through unless an output column of the same name replaces them.
    """
    schema = StructType.fromDDL(schema_ddl)

    @arrow_udf(schema)
    def analysis(texts: pa.Array) -> pa.Array:
        results = (analyse_fn(text_slice) for text_slice in iter_text_slices(texts))
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(columns, schema.names) for columns in results]
        )

    temp_col = "_" * max(map(len, docs_df.columns)) + "analysis"
    # Mark the UDF as nondeterministic so that a downstream filter does not evaluate it a second time.
    analysed_df = with_small_arrow_batches(docs_df).withColumn(
        temp_col, analysis.asNondeterministic()(col("text").cast("string"))
    )
    return analysed_df.withColumns(
        {name: col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each maximal run of true values in ``mask``. Runs never cross text boundaries."""
    is_continuation = np.zeros(len(mask) + 1, bool)
    is_continuation[1:-1] = mask[1:] & mask[:-1]
    is_continuation[offsets] = False
    return (
        np.flatnonzero(mask & ~is_continuation[:-1]),
        np.flatnonzero(mask & ~is_continuation[1:]) + 1,
    )


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each word, splitting on ASCII whitespace."""
    return find_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each byte offset as a little-endian integer, zero-padded past the end."""
    return np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each run of bytes, processing eight bytes at a time."""
    windows = read_uint64_windows(data)
    lengths = ends - starts
    hashes = mix64(
        mix64(windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64)
    )
    pending_runs = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending_runs] - offset
        hashes[pending_runs] = mix64(
            hashes[pending_runs]
            ^ (
                windows[starts[pending_runs] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
        )
        pending_runs = pending_runs[remaining_bytes > 8]
    for run in pending_runs:
        hashes[run] = xxhash.xxh3_64_intdigest(data[starts[run] : ends[run]])
    return hashes


def sum_by_offsets(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive offsets. Empty ranges sum to 0."""
    non_empty_indices = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    sums[non_empty_indices] = np.add.reduceat(
        values, offsets[non_empty_indices], dtype=sums.dtype
    )
    return sums


def ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the ids between each pair of consecutive offsets into one binary value of little-endian uint32s."""
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
