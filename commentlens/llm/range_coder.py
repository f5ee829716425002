"""An adaptive, context-mixing range coder for a block of token ids.

An id's probability is a weighted sum of three predictors: the order-0 counts of the block so far, and the id
that usually follows the previous id (order 1) and the previous two ids (order 2). Mixing weights are learnt
from each predictor's hit rate, separately for every combination of confidence levels.

A block is split into lanes that are coded in parallel, one id per lane per step, so each step is a few
vectorised NumPy operations. All lanes share one model, which is reset for every block. Only integer arithmetic
is used, so encoded blocks are portable across machines.

Block format (little-endian): id count, vocabulary size and CRC-32 of the ids (three 32-bit integers); code word
count per lane (16 bits each); each lane's code words (32 bits each); CRC-32 of all preceding bytes.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from commentlens.llm.batches import lengths_to_offsets

IDS_PER_LANE = 512
MAX_VOCABULARY = 1 << 19

_HEADER = struct.Struct("<III")

# Total weight of the order-0 distribution. Each higher order is capped at seven times this.
_ORDER0_WEIGHT = 1 << 20
_MAX_WEIGHT = 7 * _ORDER0_WEIGHT
_ORDER2_BITS = 18
_REWEIGHT_STEPS = frozenset({1, 2, 4, 8, 16, 32, 64, 128, 256, 384})
_NUM_STATES = 32

# Bounds on a lane's range. Falling below the lower bound triggers renormalisation, which emits one code word.
_FULL_RANGE = 1 << 62
_LOW_BITS = 30
_WORD_BITS = 32


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class _AdaptiveMixtureModel:
    """Adaptive mixture of order-0, 1 and 2 predictors. Call ``predict``, ``interval`` and ``learn`` in order each step."""

    def __init__(self, n_lanes: int, vocabulary: int) -> None:
        self._vocabulary = vocabulary
        # Each entry packs a context's predicted id with a confidence counter in the two low bits.
        self._entries = np.zeros(vocabulary + (1 << _ORDER2_BITS), np.int32)
        self._contexts = np.zeros((2, n_lanes), np.intp)
        self._contexts[1] = vocabulary
        self._ids = np.empty((IDS_PER_LANE, n_lanes), np.int32)
        self._outcomes = np.empty((IDS_PER_LANE, n_lanes), np.uint8)
        self._id_counts = np.zeros(vocabulary, np.int64)
        self._outcome_counts = np.zeros((_NUM_STATES, 4), np.int64)
        self._step = self._counted = 0
        self._reweigh()

    def _reweigh(self) -> None:
        new_steps = slice(self._counted, self._step)
        self._counted = self._step
        self._id_counts += np.bincount(
            self._ids[new_steps].ravel(), minlength=self._vocabulary
        )
        self._outcome_counts += np.bincount(
            self._outcomes[new_steps].ravel(), minlength=4 * _NUM_STATES
        ).reshape(-1, 4)

        counts = self._id_counts if self._step else self._id_counts + 1
        freqs = 1 + counts * (_ORDER0_WEIGHT - self._vocabulary) // counts.sum()
        freqs[freqs.argmax()] += _ORDER0_WEIGHT - freqs.sum()
        self._shares, self._starts = freqs.astype(np.int32), lengths_to_offsets(
            freqs
        ).astype(np.int32)
        self._id_at = None

        misses, order1_hits, order2_hits, both_hits = self._outcome_counts.T
        weights = (
            _ORDER0_WEIGHT
            * np.stack([order1_hits, order2_hits + both_hits])
            // (misses + 2)
        )
        self._weights_by_state = np.minimum(weights, _MAX_WEIGHT).astype(np.int32)

    def predict(self) -> np.ndarray:
        """Compute each lane's distribution for this step and return its total weight."""
        self._found = self._entries.take(self._contexts)
        self._guesses, self._confidence = self._found >> 2, self._found & 3
        self._state = (
            self._confidence[0] * 8
            + self._confidence[1] * 2
            + (self._guesses[0] == self._guesses[1])
        )
        self._weights = self._weights_by_state.take(self._state, axis=1)
        return self._weights[0] + self._weights[1] + _ORDER0_WEIGHT

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's coding interval: the cumulative weight of all smaller ids, and its own weight."""
        self._hits = self._guesses == ids
        lower_weights = self._weights * (self._guesses < ids)
        hit_weights = self._weights * self._hits
        return (
            self._starts.take(ids) + lower_weights[0] + lower_weights[1],
            self._shares.take(ids) + hit_weights[0] + hit_weights[1],
        )

    def id_at(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``points``.

        Subtracts the order-1 and order-2 prediction weights, then looks the result up in the order-0 table.
        """
        if self._id_at is None:
            self._id_at = np.arange(
                self._vocabulary, dtype=np.min_scalar_type(self._vocabulary)
            ).repeat(self._shares)
        offsets = points - self._starts.take(self._guesses)
        order2_is_lower = self._guesses[1] < self._guesses[0]
        offsets[0] -= self._weights[1] * order2_is_lower
        offsets[1] -= self._weights[0] * ~order2_is_lower
        skipped_weights = np.minimum(np.maximum(offsets, 0), self._weights)
        return self._id_at.take(
            points - skipped_weights[0] - skipped_weights[1], mode="clip"
        ).astype(np.int32)

    def learn(self, ids: np.ndarray) -> None:
        """Update the model: a hit raises confidence, a miss lowers it, and a miss at zero replaces the prediction."""
        confidence_delta = (self._hits & (self._confidence < 3)).view(np.int8) - (
            ~self._hits
        ).view(np.int8)
        updated_entries = self._found + confidence_delta
        should_replace = self._confidence + confidence_delta < 0
        # When several lanes share a context, the last lane's write wins.
        self._entries.put(
            self._contexts,
            updated_entries + should_replace * ((ids << 2) - updated_entries),
        )
        self._ids[self._step] = ids
        self._outcomes[self._step] = (
            self._state * 4 + self._hits[0] + self._hits[1] * np.int32(2)
        )
        bigram_hash = self._contexts[0].astype(np.uint32) * np.uint32(
            0x9E3779B1
        ) + ids.view(np.uint32)
        self._contexts[1] = (
            bigram_hash * np.uint32(0x85EBCA6B) >> (32 - _ORDER2_BITS)
        ) + np.uint32(self._vocabulary)
        self._contexts[0] = ids
        self._step += 1
        if self._step in _REWEIGHT_STEPS:
            self._reweigh()


def _get_lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = -(-n_ids // IDS_PER_LANE)
    return n_lanes, -(-n_ids // max(n_lanes, 1))


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """Compress any number of token ids in ``[0, vocabulary)`` into one block."""
    if (
        not 0 < vocabulary <= MAX_VOCABULARY
        or len(ids)
        and not 0 <= ids.min() <= ids.max() < vocabulary
    ):
        raise ValueError(
            f"ids must lie within a vocabulary of at most {MAX_VOCABULARY}"
        )
    n_lanes, n_steps = _get_lane_shape(len(ids))
    padded_ids = np.zeros(n_lanes * n_steps, np.int32)
    padded_ids[: len(ids)] = ids

    model = _AdaptiveMixtureModel(n_lanes, vocabulary)
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, _FULL_RANGE, np.int64)
    # Each step emits at most one word per lane. Carries are held in a 33rd bit and propagated at the end.
    words = np.zeros((n_steps + 1, n_lanes), np.int64)
    word_counts = np.zeros(n_lanes, np.intp)
    for step_ids in np.ascontiguousarray(padded_ids.reshape(n_lanes, n_steps).T):
        scale = width // model.predict()
        cum_weight, weight = model.interval(step_ids)
        low += scale * cum_weight
        width = scale * weight
        renorm_lanes = np.flatnonzero(width < 1 << _LOW_BITS)
        renorm_low = low[renorm_lanes]
        write_positions = word_counts[renorm_lanes]
        words.put(write_positions * n_lanes + renorm_lanes, renorm_low >> _LOW_BITS)
        word_counts[renorm_lanes] = write_positions + 1
        low[renorm_lanes] = (renorm_low & (1 << _LOW_BITS) - 1) << _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS
        model.learn(step_ids)

    # Flush each lane, rounding up so that the final word, padded with zeros, falls inside the range.
    words[word_counts, np.arange(n_lanes)] = (low + (1 << _LOW_BITS) - 1) >> _LOW_BITS
    word_counts += 1
    words = words[: word_counts.max(initial=0)]
    for i in range(len(words) - 1, 0, -1):
        words[i - 1] += words[i] >> _WORD_BITS
    stream = words.T[np.arange(len(words)) < word_counts[:, None]].astype("<u4")
    header = _HEADER.pack(len(ids), vocabulary, zlib.crc32(ids.astype("<u4")))
    body = header + word_counts.astype("<u2").tobytes() + stream.tobytes()
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block written by ``encode_block``. Raises ``CorruptBlockError`` on a block or id checksum mismatch."""
    if len(block) < _HEADER.size + 4 or zlib.crc32(block[:-4]) != int.from_bytes(
        block[-4:], "little"
    ):
        raise CorruptBlockError("the block is damaged")
    n_ids, vocabulary, checksum = _HEADER.unpack_from(block)
    n_lanes, n_steps = _get_lane_shape(n_ids)
    lane_ends = np.cumsum(
        np.frombuffer(block, "<u2", n_lanes, _HEADER.size), dtype=np.intp
    )
    words = np.frombuffer(block[_HEADER.size + 2 * n_lanes : -4], "<u4")
    stream = np.insert(words, lane_ends, 0).astype(np.int64)

    model = _AdaptiveMixtureModel(n_lanes, vocabulary)
    # The decoder uses a 62-bit lookahead: one full word plus the upper 30 bits of the next.
    spare_bits = _WORD_BITS - _LOW_BITS
    lookahead = (stream[:-1] << _LOW_BITS & (1 << _WORD_BITS) - 1) | stream[
        1:
    ] >> spare_bits
    cursors = np.concatenate([[0], lane_ends[:-1] + np.arange(1, n_lanes)])[
        :n_lanes
    ].astype(np.intp)
    code = stream[cursors] << _LOW_BITS | stream[cursors + 1] >> spare_bits
    width = np.full(n_lanes, _FULL_RANGE, np.int64)
    padded_ids = np.empty((n_steps, n_lanes), np.uint32)
    for step in range(n_steps):
        scale = width // model.predict()
        padded_ids[step] = step_ids = model.id_at((code // scale).astype(np.int32))
        cum_weight, weight = model.interval(step_ids)
        code -= scale * cum_weight
        width = scale * weight
        renorm_lanes = np.flatnonzero(width < 1 << _LOW_BITS)
        cursors[renorm_lanes] = read_positions = cursors[renorm_lanes] + 1
        code[renorm_lanes] = (
            code[renorm_lanes] << _WORD_BITS | lookahead[read_positions]
        )
        width[renorm_lanes] <<= _WORD_BITS
        model.learn(step_ids)

    ids = padded_ids.T.ravel()[:n_ids]
    if zlib.crc32(ids.astype("<u4", copy=False)) != checksum:
        raise CorruptBlockError("the decoded ids are not those that were written")
    return ids
