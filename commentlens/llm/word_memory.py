"""Per-worker cache of word token ids, so that each distinct word is encoded roughly once."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

from commentlens.llm.batches import (
    LOW_BYTE_MASKS,
    read_uint64_windows,
    lengths_to_offsets,
    concat_ranges,
)

# Callers should pass text in slices of this size, so that the working arrays fit in the CPU cache.
SLICE_BYTES = 256 << 10

# The cache has 2**_SLOT_BITS slots, each for a word of up to 16 bytes and 8 ids: 64 MB with 16-bit token ids.
_SLOT_BITS = 21
_IDS_PER_SLOT = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def flatten_ids(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Flatten lists of token ids into one array, and return it with the list offsets."""
    offsets = lengths_to_offsets([len(ids) for ids in id_lists])
    return np.fromiter(chain.from_iterable(id_lists), np.uint32, offsets[-1]), offsets


class WordCache:
    """Direct-mapped cache in which a colliding word evicts the old entry. Results do not depend on cache state."""

    def __init__(
        self, encode_words: Callable[[list[str]], list[list[int]]], vocabulary_size: int
    ) -> None:
        self._encode_words = encode_words
        # Ids are stored as id + 1, so that zero marks an unused position. No word has an all-zero key.
        # Each slot holds a key of two uint64s followed by the ids, so that one memory read fetches both.
        self._id_type = np.min_scalar_type(max(vocabulary_size, 256))
        self._slots = np.zeros(
            (1 << _SLOT_BITS, 2 + _IDS_PER_SLOT * self._id_type.itemsize // 8),
            np.uint64,
        )

    def ids_of(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the words at these byte ranges of UTF-8 ``data``, with per-word offsets."""
        # A key is the word's inverted bytes, zero-padded. UTF-8 never contains 0xFF, so no inverted byte is zero.
        windows = read_uint64_windows(data)
        sizes = ends - starts
        key_low = ~windows[starts] & LOW_BYTE_MASKS.take(sizes, mode="clip")
        key_high = ~windows[np.minimum(starts + 8, len(data))] & LOW_BYTE_MASKS.take(
            sizes - 8, mode="clip"
        )
        slots = (
            (key_low + key_high * _HASH_MULTIPLIER) * _HASH_MULTIPLIER
            >> 64 - _SLOT_BITS
        ).view(np.int64)
        entries = self._slots.take(slots, axis=0)
        misses = np.flatnonzero(
            (entries[:, 0] != key_low) | (entries[:, 1] != key_high) | (sizes > 16)
        )

        buffers = pa.py_buffer(lengths_to_offsets(sizes[misses])), pa.py_buffer(
            data[concat_ranges(starts[misses], sizes[misses])]
        )
        new_words = pa.Array.from_buffers(
            pa.large_string(), len(misses), [None, *buffers]
        ).dictionary_encode()
        new_ids, new_offsets = flatten_ids(
            self._encode_words(new_words.dictionary.to_pylist())
        )
        word_indices = new_words.indices.to_numpy()
        id_counts = np.diff(new_offsets)[word_indices]
        id_starts = new_offsets[word_indices]

        # A new word's first _IDS_PER_SLOT ids go into its entry; overflow ids are inserted into the output below.
        slot_ids = np.zeros((len(misses), _IDS_PER_SLOT), self._id_type)
        slot_counts = np.minimum(id_counts, _IDS_PER_SLOT)
        slot_ids.put(
            concat_ranges(np.arange(len(misses)) * _IDS_PER_SLOT, slot_counts),
            new_ids[concat_ranges(id_starts, slot_counts)] + 1,
        )
        entries[misses] = new_entries = np.column_stack(
            [key_low[misses], key_high[misses], slot_ids.view(np.uint64)]
        )
        is_cacheable = (sizes[misses] <= 16) & (id_counts <= _IDS_PER_SLOT)
        unique_slots, first_indices = np.unique(
            slots[misses[is_cacheable]], return_index=True
        )
        self._slots[unique_slots] = new_entries[is_cacheable][first_indices]

        padded_ids = np.ascontiguousarray(entries[:, 2:]).view(self._id_type).ravel()
        is_used = padded_ids != 0
        lengths = np.bitwise_count(is_used.view(np.uint64)).astype(np.int64)
        overflow_counts = id_counts - slot_counts
        insert_positions = np.repeat(np.cumsum(lengths)[misses], overflow_counts)
        ids = np.insert(
            padded_ids.compress(is_used) - 1,
            insert_positions,
            new_ids[concat_ranges(id_starts + slot_counts, overflow_counts)],
        )
        lengths[misses] = id_counts
        return ids.astype(np.uint32), lengths_to_offsets(lengths)
