"""Detect and collapse periodic runs: degenerate text in which a few words or sentences repeat consecutively.

Adjacent suffix array entries are treated as edges weighted by their longest common prefix (LCP). Kruskal's
algorithm merges them in descending weight order, and each component keeps its positions sorted. Two positions that
become adjacent in a merge have exactly that edge's LCP. If their distance is at most that LCP, it is the smallest
period of a substring starting at the first position. Every run is found this way at its first word.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, when

from commentlens.llm.batches import (
    find_words,
    lengths_to_offsets,
    get_text_buffers,
    with_text_analysis,
)
from commentlens.llm.suffix_arrays import build_lcp_array, build_suffix_array

MIN_WORDS = 6
MIN_REPEATS = 4

# Sorted sets are stored as lists of sorted chunks, so an insert shifts at most this many positions.
_CHUNK_SIZE = 1024
type _Positions = list[list[int]]

# Sentinel for a missing neighbour; larger than any possible LCP.
_SENTINEL_POSITION = 1 << 60

_EDGE_BATCH_SIZE = 1 << 16
_first = itemgetter(0)


def find_periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add ``runs``, the periodic runs in ``text``, and ``collapsed``, the text with each run reduced to one period.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run has a ``start``, a ``length``
    and a smallest ``period``. It spans at least ``min_words`` words and ``min_repeats`` periods, and is maximal:
    no adjacent word extends it. Runs may overlap or nest, and are sorted by start, then period. Collapsing removes
    only the words after a run's first period, along with the whitespace preceding each of them.

    Null or empty text has no runs and collapses to an empty string; empty input gives empty output. Rows are
    processed independently, without a shuffle, so duplicate rows are preserved. Other columns pass through unless
    their names collide with an output column. Each text is processed whole, using about 150 bytes of task memory
    per word.
    """
    if min_repeats < 2:
        raise ValueError("a run has at least two periods")
    output_schema = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return with_text_analysis(
        docs,
        partial(analyse_runs, min_words=min_words, min_repeats=min_repeats),
        output_schema,
    )


def get_most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there are none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def analyse_runs(texts: pa.Array, min_words: int, min_repeats: int) -> list[pa.Array]:
    """Compute the runs and collapsed text for a batch of texts, using one suffix array for the whole batch."""
    data, offsets = get_text_buffers(texts)
    symbols, byte_ends, symbol_offsets = _encode_words(data, offsets)
    sorted_runs = sorted(_iter_runs(symbols, min_words, min_repeats))
    start, period, length = np.array(sorted_runs, np.int64).reshape(-1, 3).T
    run_offsets = np.searchsorted(start, symbol_offsets)
    fields = {
        "start": start - np.repeat(symbol_offsets[:-1], np.diff(run_offsets)),
        "length": length,
        "period": period,
    }
    runs = pa.ListArray.from_arrays(
        run_offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )

    drop_starts, drop_ends = (
        np.bincount(start + n_words, minlength=len(symbols))
        for n_words in (period, length)
    )
    keep_mask = np.cumsum(drop_starts - drop_ends) == 0
    byte_sizes = np.diff(byte_ends, prepend=0)
    collapsed = _to_binary_array(
        data[np.repeat(keep_mask, byte_sizes)],
        lengths_to_offsets(byte_sizes * keep_mask)[symbol_offsets],
    )
    return [runs, collapsed.cast(pa.binary()).view(pa.string())]


def _encode_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode words as integer symbols, appending a terminator symbol to each text.

    Returns the symbols, each symbol's end byte offset, and each text's offset into the symbols. Symbols are equal
    only for identical words within the same text, so a common prefix never crosses a text boundary.
    """
    starts, ends = find_words(data, offsets)
    # Slices alternate between words and the gaps between them.
    words = _to_binary_array(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )[::2].dictionary_encode()
    text_ends = np.searchsorted(starts, offsets[1:])
    alphabet_size = len(words.dictionary) + 1
    symbol_offsets = np.append(0, text_ends + np.arange(1, len(offsets)))
    symbols = np.repeat(
        alphabet_size * np.arange(len(text_ends)), np.diff(symbol_offsets)
    )
    symbols += np.insert(words.indices.to_numpy() + 1, text_ends, 0)
    return symbols, np.insert(ends, text_ends, offsets[1:]), symbol_offsets


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _iter_runs(
    symbols: np.ndarray, min_words: int, min_repeats: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, period, length)`` for every run."""
    words = memoryview(symbols)
    parents = memoryview(np.arange(len(symbols)))
    components: dict[int, tuple[int, _Positions]] = {}

    def pop_component(position: int) -> tuple[int, _Positions, int]:
        while parents[position] != position:
            position = parents[position]
        return *(components.pop(position, None) or (1, [[position]])), position

    # The suffixes at a run's first two periods have LCP = length - period, so edges below this bound yield no runs.
    for lcp, src, dst in _iter_edges_by_lcp_desc(
        symbols, max(min_words - min_words // min_repeats, 1)
    ):
        small = pop_component(src)
        large = pop_component(dst)
        if small[0] > large[0]:
            small, large = large, small
        parents[small[2]], components[large[2]] = large[2], (
            small[0] + large[0],
            large[1],
        )
        for start, next_start in _merge_position_sets(
            small[1], large[1], lcp // (min_repeats - 1)
        ):
            period = next_start - start
            if words[start - 1] != words[next_start - 1] and lcp + period >= min_words:
                yield start, period, lcp + period


def _iter_edges_by_lcp_desc(symbols: np.ndarray, min_lcp: int) -> Iterator[list[int]]:
    """Yield the LCP and positions of adjacent suffixes sharing at least ``min_lcp`` words, highest LCP first."""
    suffix_array = build_suffix_array(symbols)
    lcps = build_lcp_array(symbols, suffix_array)
    edges = np.flatnonzero(lcps >= min_lcp)
    edges = edges[np.argsort(-lcps[edges])]
    for batch_start in range(0, len(edges), _EDGE_BATCH_SIZE):
        batch = edges[batch_start : batch_start + _EDGE_BATCH_SIZE]
        yield from np.column_stack(
            [lcps[batch], suffix_array[batch], suffix_array[batch + 1]]
        ).tolist()


def _merge_position_sets(
    small: _Positions, large: _Positions, max_distance: int
) -> list[tuple[int, int]]:
    """Merge ``small`` into ``large`` and return the newly adjacent position pairs at most ``max_distance`` apart."""
    adjacent_pairs = []
    prev_position = -_SENTINEL_POSITION
    for position, next_position in pairwise(chain(*small, (_SENTINEL_POSITION,))):
        predecessor, successor = _insert_position(large, position)
        if predecessor > prev_position and position - predecessor <= max_distance:
            adjacent_pairs.append((predecessor, position))
        if successor < next_position and successor - position <= max_distance:
            adjacent_pairs.append((position, successor))
        prev_position = position
    return adjacent_pairs


def _insert_position(chunks: _Positions, position: int) -> tuple[int, int]:
    """Insert a position into the sorted set and return its predecessor and successor."""
    chunk_idx = bisect(chunks, position, 1, key=_first) - 1
    chunk = chunks[chunk_idx]
    insert_idx = bisect(chunk, position)
    predecessor = chunk[insert_idx - 1] if insert_idx else -_SENTINEL_POSITION
    if insert_idx < len(chunk):
        successor = chunk[insert_idx]
    else:
        successor = (
            chunks[chunk_idx + 1][0]
            if chunk_idx + 1 < len(chunks)
            else _SENTINEL_POSITION
        )
    chunk.insert(insert_idx, position)
    if len(chunk) > _CHUNK_SIZE:
        chunks[chunk_idx : chunk_idx + 1] = (
            chunk[: _CHUNK_SIZE // 2],
            chunk[_CHUNK_SIZE // 2 :],
        )
    return predecessor, successor
