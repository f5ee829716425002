"""SentencePiece normalisation rules, such as NFKC, applied as a deterministic transducer over bytes.

The model file stores the rules as a double-array trie (Aoe, 1989) whose leaves point to their replacements.
Traversal is vectorised: a lookup starts at every character of a slice, and all advance one byte per step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from commentlens.llm.batches import lengths_to_offsets, concat_ranges, get_text_buffers

# Bit layout of a 32-bit trie unit. Value units have the top bit set, so they never match an input byte.
_LABEL, _VALUE = 0x800000FF, 0x7FFFFFFF
_HAS_LEAF = 1 << 8
_HAS_WIDE_OFFSET = 1 << 9
_OFFSET_SHIFT = 10


class CharacterMap:
    """Applies replacement rules using leftmost-longest matching. Unmatched characters are copied unchanged."""

    def __init__(self, precompiled_charsmap: bytes) -> None:
        trie_size = int.from_bytes(precompiled_charsmap[:4], "little")
        self._units = np.frombuffer(
            precompiled_charsmap, "<u4", trie_size // 4, 4
        ).astype(np.int64)
        self._offsets = (
            self._units
            >> _OFFSET_SHIFT
            << np.where(self._units & _HAS_WIDE_OFFSET, 8, 0)
        )
        # Replacement strings are null-terminated.
        self._replacements = np.frombuffer(
            precompiled_charsmap, np.uint8, offset=4 + trie_size
        )
        self._replacement_ends = np.flatnonzero(self._replacements == 0)

    def rewrite(self, texts: pa.Array) -> pa.Array:
        """Apply the rules to each text. Matches never cross text boundaries, and nulls are treated as empty."""
        data, offsets = get_text_buffers(texts)
        starts, ends, replacement_starts = self._matches(data, offsets)
        replacement_lengths = (
            self._replacement_ends[
                np.searchsorted(self._replacement_ends, replacement_starts)
            ]
            - replacement_starts
        )
        replacement_bytes = self._replacements[
            concat_ranges(replacement_starts, replacement_lengths)
        ]
        cumulative_removed = lengths_to_offsets(ends - starts)
        unmatched_bytes = np.delete(data, concat_ranges(starts, ends - starts))
        rewritten = np.insert(
            unmatched_bytes,
            np.repeat(starts - cumulative_removed[:-1], replacement_lengths),
            replacement_bytes,
        )
        new_offsets = (
            offsets
            + (lengths_to_offsets(replacement_lengths) - cumulative_removed)[
                np.searchsorted(starts, offsets)
            ]
        )
        buffers = [
            None,
            pa.py_buffer(new_offsets.astype(np.int32)),
            pa.py_buffer(rewritten),
        ]
        return pa.Array.from_buffers(pa.string(), len(texts), buffers)

    def _matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end of each match to replace, and the start offset of its replacement."""
        text_ends = np.repeat(offsets[1:], np.diff(offsets))
        match_lengths = np.zeros(len(data), np.int64)
        replacement_starts = np.zeros(len(data), np.int64)
        active_starts = np.flatnonzero(data & 0xC0 != 0x80)
        states = np.full(len(active_starts), self._offsets[0])
        depth = 0
        while len(active_starts):
            labels = data[active_starts + depth]
            nodes, depth = states ^ labels, depth + 1
            units = self._units[nodes]
            states = nodes ^ self._offsets[nodes]
            has_transition = units & _LABEL == labels
            is_final = has_transition & (units & _HAS_LEAF != 0)
            (
                match_lengths[active_starts[is_final]],
                replacement_starts[active_starts[is_final]],
            ) = (depth, self._units[states[is_final]] & _VALUE)
            can_advance = has_transition & (
                active_starts + depth < text_ends[active_starts]
            )
            active_starts = active_starts[can_advance]
            states = states[can_advance]

        starts = np.flatnonzero(match_lengths)
        ends = starts + match_lengths[starts]
        is_selected = _select_non_overlapping(starts, ends)
        return (
            starts[is_selected],
            ends[is_selected],
            replacement_starts[starts[is_selected]],
        )


def _select_non_overlapping(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of non-overlapping matches, selected greedily from left to right."""
    is_selected = np.ones(len(starts), bool)
    is_selected[1:] = starts[1:] >= np.maximum.accumulate(ends)[:-1]
    last_end = 0
    for i in np.flatnonzero(~is_selected):
        last_end = ends[i - 1] if is_selected[i - 1] else last_end
        is_selected[i] = starts[i] >= last_end
    return is_selected
