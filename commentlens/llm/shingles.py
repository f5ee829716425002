"""Word shingle sets, represented as sorted 64-bit hashes, and their MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from commentlens.llm.batches import find_words, hash_runs, mix64, get_text_buffers

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2048


def iter_shingle_sets(texts: pa.Array, words_per_shingle: int) -> Iterator[np.ndarray]:
    """Yield the sorted, deduplicated shingle hashes of each text.

    A text shorter than ``words_per_shingle`` words forms a single shingle; a text with no words has none.
    Words are split on ASCII whitespace, and only A-Z are lowercased.
    """
    data, offsets = get_text_buffers(pc.ascii_lower(texts))
    starts, ends = find_words(data, offsets)
    word_hashes = hash_runs(data, starts, ends)
    shingles = _hash_windows(word_hashes, words_per_shingle)
    for text_start, text_end in pairwise(np.searchsorted(starts, offsets).tolist()):
        if text_end - text_start < words_per_shingle:
            yield _hash_windows(
                word_hashes[text_start:text_end], max(text_end - text_start, 1)
            )
        else:
            sorted_shingles = np.sort(
                shingles[text_start : text_end - words_per_shingle + 1]
            )
            yield sorted_shingles[
                np.concatenate([[True], sorted_shingles[1:] != sorted_shingles[:-1]])
            ]


def _hash_windows(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    n_windows = max(len(word_hashes) - window_size + 1, 0)
    hashes = np.full(n_windows, window_size, np.uint64)
    for offset in range(window_size):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + n_windows]
    return mix64(hashes)


class MinHasher:
    """Computes MinHash signatures. Each hash function multiplies a shingle's low 32 bits by its own odd constant."""

    def __init__(self, num_hashes: int) -> None:
        self._factors = (
            mix64(np.arange(1, num_hashes + 1, dtype=np.uint64) * _HASH_MULTIPLIER) | 1
        ).astype(np.uint32)[:, None]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum value of each hash function over the shingle set."""
        values = shingles.astype(np.uint32)
        min_hashes = np.full(len(self._factors), 0xFFFFFFFF, np.uint32)
        for batch_start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                (
                    self._factors
                    * values[batch_start : batch_start + _SHINGLE_BATCH_SIZE]
                ).min(axis=1),
                out=min_hashes,
            )
        return min_hashes
