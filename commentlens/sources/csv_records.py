"""Find record boundaries and assign record numbers in CSV files of any size with multiline quoted fields.

Spark's multiline reader uses one task per file. This module instead reads lines from Spark's regular input splits.
Whether a split starts inside quotes is not known up front, so a first pass scans it from both initial states and
computes the end state and record count for each. Prefix sums over a file's splits then give the actual states and
record numbers. A second pass assembles records within each split; only records that span splits are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    last,
    lit,
    octet_length,
    raise_error,
    struct,
    when,
    xxhash64,
)

from commentlens.operators.common import broadcast_if_small, estimate_size_bytes
from commentlens.session import apply_defaults, materialize

# Only a field's leading quote starts quoting, so stray quotes do not affect later records. The patterns never backtrack.
_QUOTED_FIELD_TAIL_PATTERN = r'(?:[^"]++|"")*+"'
FIELD_PATTERN = rf'(?:"{_QUOTED_FIELD_TAIL_PATTERN}|(?!"))[^,]*+'
_REMAINING_FIELDS_PATTERN = rf"(?:,{FIELD_PATTERN})*+\z"

_SOURCE_COLUMNS = ["source_file", "arrived_at", "split_start"]
_FLAG_COLUMNS = ["opens", "stays", "is_blank"]
_SPLIT_SUMMARY_SCHEMA = (
    "split bigint, source_file string, arrived_at timestamp, split_start bigint, "
    "opens boolean, stays boolean, from_outside bigint, from_inside bigint"
)
_FRAGMENT_SCHEMA = "split bigint, place bigint, text binary, is_whole boolean"


def with_source_metadata(text_df: DataFrame) -> DataFrame:
    """Add source file and input split metadata to each row of a text source."""
    return text_df.select(
        "value",
        xxhash64(
            "_metadata.file_path",
            "_metadata.file_block_start",
            "_metadata.file_block_length",
        ).alias("split"),
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_modification_time").alias("arrived_at"),
        col("_metadata.file_block_start").alias("split_start"),
    )


def assemble_records(lines: DataFrame, max_bytes: int) -> DataFrame:
    """Return ``source_file``, ``arrived_at``, 0-based ``record_no`` and ``text`` (bytes with line ending) per record.

    ``lines`` must come from ``with_source_metadata``, in scan order. Empty lines outside quotes are skipped. Records
    over ``max_bytes``, such as the rest of a file after an unclosed quote, are truncated but still exceed the limit.
    """
    spark = lines.sparkSession
    # Pin the split size, which otherwise depends on the executor count and could change between the two passes.
    apply_defaults(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    )
    flagged = _with_quote_flags(lines)
    summaries = flagged.select("split", *_SOURCE_COLUMNS, *_FLAG_COLUMNS).mapInArrow(
        _summarize_splits, _SPLIT_SUMMARY_SCHEMA
    )
    splits = materialize(_resolve_split_states(summaries), "csv-splits")

    # Safe to collect: at most nine bytes per split, and the driver has already planned every split.
    fragmented_splits = (
        splits.filter("starts_inside OR ends_inside")
        .select("split", "starts_inside")
        .toArrow()
    )
    splits_starting_in_quotes = spark.sparkContext.broadcast(
        set(
            fragmented_splits["split"]
            .filter(fragmented_splits["starts_inside"])
            .to_pylist()
        )
    )
    split_metadata = broadcast_if_small(splits, estimate_size_bytes(splits))

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split, split_batches in _group_by_split(batches):
            for positions, texts, is_complete in _join_lines(
                split_batches, split in splits_starting_in_quotes.value, max_bytes
            ):
                columns = {
                    "split": np.full(len(positions), split),
                    "place": positions,
                    "text": texts,
                    "is_whole": is_complete,
                }
                yield pa.record_batch(columns)

    def extract_fragments(df: DataFrame, is_complete: bool) -> DataFrame:
        line = concat("value", lit("\n")).cast("binary").alias("line")
        fragments = (
            df.select("split", line, *_FLAG_COLUMNS)
            .mapInArrow(assemble_partition, _FRAGMENT_SCHEMA)
            .filter(col("is_whole") == is_complete)
        )
        record_offset = coalesce(
            "records_before",
            raise_error("the size of splits was changed while reading CSV files"),
        )
        return fragments.join(split_metadata, "split", "left").withColumn(
            "record_no", record_offset + col("place") - 1
        )

    key = ["source_file", "arrived_at", "record_no"]
    complete_records = extract_fragments(flagged, True).select(*key, "text")
    if not len(fragmented_splits):
        return complete_records
    in_fragmented_split = expr(
        f"split IN ({', '.join(f'{split}L' for split in fragmented_splits['split'].to_pylist())})"
    )
    return complete_records.unionByName(
        _merge_fragments(
            extract_fragments(flagged.filter(in_fragmented_split), False),
            key,
            max_bytes,
        )
    )


def _with_quote_flags(lines: DataFrame) -> DataFrame:
    """Flag whether each line ends inside quotes when it starts outside (``opens``) or inside (``stays``) them."""
    line = col("value")
    return lines.withColumns(
        {
            "opens": line.contains('"')
            & ~line.rlike(rf"\A{FIELD_PATTERN}{_REMAINING_FIELDS_PATTERN}"),
            "stays": ~(
                line.contains('"')
                & line.rlike(
                    rf"\A{_QUOTED_FIELD_TAIL_PATTERN}[^,]*+{_REMAINING_FIELDS_PATTERN}"
                )
            ),
            "is_blank": line.isin("", "\r"),
        }
    )


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    def slice_by_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        boundaries = np.flatnonzero(np.diff(batch["split"].to_numpy())) + 1
        return (
            batch[start:end]
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)])
        )

    return groupby(
        (chunk for batch in batches if len(batch) for chunk in slice_by_split(batch)),
        lambda chunk: chunk["split"][0].as_py(),
    )


def _track_quote_state(
    lines: pa.RecordBatch, in_quotes: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean arrays for whether each line ends inside quotes and whether it starts a record.

    A line preserves, toggles or resets the state, so the state is the last reset value XOR the toggle parity since.
    """
    opens, stays, is_blank = (
        lines[name].to_numpy(zero_copy_only=False) for name in _FLAG_COLUMNS
    )
    toggle_parity = np.logical_xor.accumulate(opens & ~stays)
    last_reset_index = np.maximum.accumulate(
        np.where(opens == stays, np.arange(len(opens)), -1)
    )
    ends_in_quotes = (
        np.where(
            last_reset_index < 0, in_quotes, (opens ^ toggle_parity)[last_reset_index]
        )
        ^ toggle_parity
    )
    return ends_in_quotes, ~np.append(in_quotes, ends_in_quotes[:-1]) & ~is_blank


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, split_batches in _group_by_split(batches):
        states, record_counts = [False, True], [0, 0]
        for lines in split_batches:
            for i, in_quotes in enumerate(states):
                ends_in_quotes, starts_record = _track_quote_state(lines, in_quotes)
                states[i], record_counts[i] = bool(ends_in_quotes[-1]), record_counts[
                    i
                ] + int(starts_record.sum())
        summary = zip(
            ("opens", "stays", "from_outside", "from_inside"),
            ([value] for value in states + record_counts),
        )
        yield pa.record_batch(
            {
                **{name: lines[name][:1] for name in ("split", *_SOURCE_COLUMNS)},
                **dict(summary),
            }
        )


def _resolve_split_states(summaries: DataFrame) -> DataFrame:
    """Compute each split's quote state and record offset, applying the ``_track_quote_state`` logic per file."""
    file_window = Window.partitionBy("source_file").orderBy("split_start")
    opens = col("opens")
    stays = col("stays")
    toggle_parity = col("swapped")
    last_reset = last(
        when(opens == stays, opens != toggle_parity), ignorenulls=True
    ).over(file_window)
    record_count = when(col("starts_inside"), col("from_inside")).otherwise(
        col("from_outside")
    )
    return (
        summaries.withColumn(
            "swapped", count_if(opens & ~stays).over(file_window) % 2 == 1
        )
        .withColumn("ends_inside", coalesce(last_reset, lit(False)) != toggle_parity)
        .withColumn(
            "starts_inside", lag("ends_inside", default=False).over(file_window)
        )
        .withColumn(
            "records_before", F.sum(record_count).over(file_window) - record_count
        )
        .select(
            "split", *_SOURCE_COLUMNS, "starts_inside", "ends_inside", "records_before"
        )
    )


def _join_lines(
    batches: Iterable[pa.RecordBatch], in_quotes: bool, max_bytes: int
) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """Yield a split's record positions, texts and completeness flags. Position 0 continues an earlier split's record."""
    position, buffer = 0, bytearray()
    for lines in batches:
        ends_in_quotes, starts_record = _track_quote_state(lines, in_quotes)
        end_indices = np.flatnonzero(~ends_in_quotes)
        positions = position + np.cumsum(starts_record)
        offsets = np.concatenate([[0], end_indices + 1, [len(lines)]])
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, lines["line"].cast(pa.binary())), b""
        )
        buffer += texts[0].as_py()[: max_bytes + 1 - len(buffer)]
        if len(end_indices):
            non_blank = ~lines["is_blank"].to_numpy(zero_copy_only=False)[end_indices]
            terminated_texts = pa.concat_arrays(
                [pa.array([bytes(buffer)]), texts[1:-1]]
            ).filter(non_blank)
            yield positions[end_indices[non_blank]], terminated_texts, positions[
                end_indices[non_blank]
            ] > 0
            buffer = bytearray(texts[-1].as_py()[: max_bytes + 1])
        in_quotes = ends_in_quotes[-1]
        position = positions[-1]
    if in_quotes:
        yield np.array([position]), pa.array([bytes(buffer)]), np.array([False])


def _merge_fragments(fragments: DataFrame, key: list[str], max_bytes: int) -> DataFrame:
    size = octet_length("text")
    bytes_before = (
        F.sum(size).over(Window.partitionBy(*key).orderBy("split_start")) - size
    )
    within_limit = fragments.withColumn("bytes_before", bytes_before).filter(
        col("bytes_before") <= max_bytes
    )
    sorted_texts = array_sort(collect_list(struct("split_start", "text")))["text"]
    return within_limit.groupBy(*key).agg(
        aggregate(sorted_texts, lit(b""), lambda acc, x: concat(acc, x)).alias("text")
    )
