"""Suffix array and LCP array construction for integer sequences that end in a unique sentinel symbol."""

from __future__ import annotations

import numpy as np

# Maximum symbols compared per step, unless there are more suffixes than this (each compares at least one).
_COMPARISON_BATCH_SIZE = 1 << 20


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in sorted order, using prefix doubling. Only tied suffixes are re-sorted."""
    n = len(symbols)
    suffix_array = np.arange(n)
    rank = np.empty(n, np.int64)
    unresolved = np.arange(n)
    keys = symbols
    prefix_length = 1
    while len(unresolved):
        key_order = np.argsort(keys)
        suffix_array[unresolved], keys = (
            suffix_array[unresolved[key_order]],
            keys[key_order],
        )
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffix_array[unresolved]] = np.maximum.accumulate(
            unresolved * is_group_start[:-1]
        )
        unresolved = unresolved[~(is_group_start[:-1] & is_group_start[1:])]
        tied = suffix_array[unresolved]
        keys = rank[tied] * n + rank[tied + prefix_length]
        prefix_length = 2 * prefix_length
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of adjacent suffixes in ``suffix_array``.

    If two adjacent suffixes are preceded by the same symbol, their LCP is one less than that of the suffixes one
    position earlier. Only the remaining, irreducible pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    n = len(symbols)
    if n < 2:
        return np.empty(0, np.int64)
    previous = np.empty(n, np.int64)
    previous[suffix_array] = np.roll(suffix_array, 1)
    has_common_prefix = symbols == symbols[previous]
    irreducible = np.flatnonzero(
        has_common_prefix & (np.roll(symbols, 1) != symbols[previous - 1])
    )
    match_ends = np.arange(n)
    match_ends[irreducible] += _compute_match_lengths(
        symbols, irreducible, previous[irreducible]
    )
    return (np.maximum.accumulate(match_ends) - np.arange(n))[suffix_array[1:]]


def _compute_match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths, active, width = np.zeros(len(left), np.int64), np.arange(len(left)), 1
    while len(active):
        width = max(1, min(2 * width, _COMPARISON_BATCH_SIZE // len(active)))
        offsets = lengths[active, None] + np.arange(width)
        left_window, right_window = (
            symbols.take(starts[active, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        num_matched = np.logical_and.accumulate(
            left_window == right_window, axis=1
        ).sum(axis=1)
        lengths[active] += num_matched
        active = active[num_matched == width]
    return lengths
