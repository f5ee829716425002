"""A SentencePiece model implemented as a weighted finite-state transducer (WFST) from text to piece ids.

The transducer composes three stages. The normaliser applies the model's character map and rewrites spaces.
The lexicon is a trie that emits an arc wherever a piece matches, with a fallback loop that encodes any other
character as its bytes (or a run of such characters as the unknown piece, if the model has no byte fallback). The
grammar weights each piece given the previous one. Encoding composes these with the input text and finds the
shortest path in the tropical semiring, i.e. the path with the minimum total weight. The normaliser and the fallback
loop each have a single path, so they run as separate passes outside the search rather than as arcs within it.

In a unigram model, a piece's weight is its negative log-probability. BPE scores only define the merge order, so
summing them would not reproduce the model's output. However, a sequence is the BPE encoding if and only if every
adjacent pair of pieces, concatenated, encodes back to that pair (Berglund and van der Merwe, 2023). The BPE grammar
therefore gives such pairs weight 1 and all others infinite weight, leaving exactly one finite path.
"""

from __future__ import annotations

import math
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from commentlens.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    get_text_buffers,
    iter_text_slices,
)
from commentlens.llm.character_map import CharacterMap
from commentlens.llm.word_memory import SLICE_BYTES, WordCache

# Piece type and model type enum values used in SentencePiece model files.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2

# Protobuf field numbers in ModelProto, TrainerSpec and NormalizerSpec, respectively.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _ADDS_SPACE, _SQUEEZES_SPACES, _MARKS_SPACES = 2, 3, 4, 5

_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "
_PAIR_CACHE_SIZE = 1 << 18


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field number, value)`` pairs from a serialised protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        start = pos
        while message[pos] > 127:
            pos += 1
        pos += 1
        return sum((byte & 127) << 7 * i for i, byte in enumerate(message[start:pos]))

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else 4 if wire_type == 5 else 8
            yield field_number, message[pos : pos + size]
            pos += size


def _parse_piece(fields: dict[int, int | bytes]) -> tuple[str, float, int]:
    [score] = struct.unpack("<f", fields.get(2, bytes(4)))
    return fields[1].decode().replace(_SPACE_MARK, " "), score, fields.get(3, NORMAL)


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model: each piece's text (with plain spaces), score and type, plus normaliser settings."""

    pieces: list[tuple[str, float, int]]
    is_bpe: bool
    adds_space: bool
    squeezes_spaces: bool
    character_map: bytes

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Read a ``.model`` file. One with user-defined pieces, or whose pieces end with their space, is refused."""
        fields = list(_fields(content))
        pieces = [
            _parse_piece(dict(_fields(value)))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer_spec, normaliser_spec = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALISER)
        )
        normal_pieces = {text for text, _, piece_type in pieces if piece_type == NORMAL}
        piece_types = [piece_type for *_, piece_type in pieces]
        if (
            trainer_spec.get(_MODEL_TYPE, UNIGRAM) not in (UNIGRAM, BPE)
            or trainer_spec.get(_SPACE_AS_SUFFIX)
            or not normaliser_spec.get(_MARKS_SPACES, True)
            or set(piece_types) - {NORMAL, UNKNOWN, CONTROL, BYTE}
            or piece_types.count(UNKNOWN) != 1
            or piece_types.count(BYTE) not in (0, 256)
            or not {" ", *"".join(normal_pieces)} <= normal_pieces
        ):
            raise ValueError(
                "only unigram and BPE models with leading spaces and no user-defined pieces are supported"
            )
        adds_space, squeezes_spaces = (
            bool(normaliser_spec.get(flag, True))
            for flag in (_ADDS_SPACE, _SQUEEZES_SPACES)
        )
        is_bpe = trainer_spec.get(_MODEL_TYPE) == BPE
        return cls(
            pieces,
            is_bpe,
            adds_space,
            squeezes_spaces,
            normaliser_spec.get(_CHARACTER_MAP, b""),
        )


class PieceTransducer:
    """Encoder and decoder that matches the output of the ``sentencepiece`` library."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._scores = {
            text: score
            for text, score, piece_type in model.pieces
            if piece_type == NORMAL
        }
        self._characters = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        # The extra entry is deliberately invalid UTF-8 and represents any out-of-vocabulary id.
        piece_bytes = [
            *(_decode_piece(text, piece_type) for text, _, piece_type in model.pieces),
            b"\xff",
        ]
        self._bytes = np.frombuffer(b"".join(piece_bytes), np.uint8)
        self._offsets = lengths_to_offsets(list(map(len, piece_bytes)))
        self._byte_ids = {
            piece_bytes[i][0]: i
            for i, (*_, piece_type) in enumerate(model.pieces)
            if piece_type == BYTE
        }
        self._unknown_id = [piece_type for *_, piece_type in model.pieces].index(
            UNKNOWN
        )
        self._opens_with_space = [
            *(
                piece_type == NORMAL and text[0] == " "
                for text, _, piece_type in model.pieces
            ),
            False,
        ]

        self._lexicon = ahocorasick.Automaton()
        # No arc can span a byte pair that occurs in no piece, so text can safely be split between those bytes.
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        self._merges = (
            {text: self._merging(text) for text in self._scores} if model.is_bpe else {}
        )
        for piece_id, (text, score, piece_type) in enumerate(model.pieces):
            if piece_type == NORMAL and (
                not model.is_bpe or self._merges[text][-1][1] == text
            ):
                self._lexicon.add_word(
                    text, (piece_id, text, len(text), 1.0 if model.is_bpe else -score)
                )
                self._joined[
                    tuple(piece_bytes[piece_id][:-1]), tuple(piece_bytes[piece_id][1:])
                ] = True
        self._lexicon.make_automaton()
        self._unlisted = re.compile(
            f"([^{''.join(re.escape(text) for text in self._scores if len(text) == 1)}]+)"
        )
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._memory = WordCache(
            lambda words: [self._transduce(word) for word in words], len(model.pieces)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids. Null or empty text gives an empty list."""
        encoded_batches = [pa.array([], pa.list_(pa.int32()))]
        for batch in iter_text_slices(texts, SLICE_BYTES):
            data, offsets = get_text_buffers(self._normalised(batch))
            is_boundary = np.ones(len(data) + 1, bool)
            is_boundary[1:-1] = ~self._joined.take(
                data[:-1].astype(np.uint16) << 8 | data[1:]
            )
            is_boundary[offsets] = True
            boundaries = np.flatnonzero(is_boundary)
            ids, id_offsets = self._memory.ids_of(data, boundaries[:-1], boundaries[1:])
            encoded_batches.append(
                self._listed(
                    ids.view(np.int32), id_offsets[np.searchsorted(boundaries, offsets)]
                )
            )
        return pa.concat_arrays(encoded_batches)

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Invalid UTF-8 and null or out-of-vocabulary ids become U+FFFD."""
        return pa.array(
            [
                None if ids.values is None else self._text_of(ids.values)
                for ids in encoded
            ],
            pa.string(),
        )

    def _listed(self, ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Split ``ids`` into lists at ``offsets``, collapsing consecutive unknown pieces in a list into one."""
        unknown_indices = np.flatnonzero(ids == self._unknown_id)
        duplicate_indices = np.setdiff1d(
            unknown_indices[1:][np.diff(unknown_indices) == 1], offsets
        )
        return pa.ListArray.from_arrays(
            offsets - np.searchsorted(duplicate_indices, offsets),
            np.delete(ids, duplicate_indices),
        )

    def _text_of(self, piece_ids: pa.Array) -> str:
        ids = piece_ids.fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._model.pieces)), ids, len(self._model.pieces)
        )
        lengths = self._offsets[ids + 1] - self._offsets[ids]
        text = (
            self._bytes[concat_ranges(self._offsets[ids], lengths)]
            .tobytes()
            .decode(errors="replace")
        )
        strip_leading_space = (
            self._model.adds_space or self._model.squeezes_spaces
        ) and text
        return (
            text[1:]
            if strip_leading_space
            and self._opens_with_space[ids[lengths.astype(bool).argmax()]]
            else text
        )

    def _normalised(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string()).fill_null("")
        is_empty = pc.equal(texts, "")
        if self._characters:
            texts = self._characters.rewrite(texts)
        if self._model.squeezes_spaces:
            texts = pc.utf8_rtrim(
                pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " "),
                f" {_SPACE_MARK}",
            )
            is_empty = pc.equal(texts, "")
        texts = pc.replace_substring(texts, _SPACE_MARK, " ")
        if self._model.adds_space:
            texts = pc.if_else(
                is_empty, texts, pc.binary_join_element_wise("", texts, " ")
            )
        return texts

    def _transduce(self, word: str) -> list[int]:
        ids = []
        for i, segment in enumerate(self._unlisted.split(word)):
            ids += self._fallback(segment) if i % 2 else self._shortest_path(segment)
        return ids

    def _fallback(self, oov_text: str) -> list[int]:
        return (
            [self._byte_ids[byte] for byte in oov_text.encode()]
            if self._byte_ids
            else [self._unknown_id]
        )

    def _shortest_path(self, text: str) -> list[int]:
        """Return the piece ids on the shortest path, relaxing lexicon arcs in order of end position (Viterbi).

        One state per position is enough: unigram weights do not depend on the previous piece, and BPE
        reaches each position by a single finite path.
        """
        distances = [0.0] + [math.inf] * len(text)
        best_arcs = [(0, "", 0, 0.0)] * (len(text) + 1)
        is_unigram = not self._model.is_bpe
        may_follow = self._may_follow
        for last_idx, arc in self._lexicon.iter(text):
            start = last_idx + 1 - arc[2]
            distance = distances[start] + arc[3]
            if distance < distances[last_idx + 1] and (
                is_unigram or not start or may_follow(best_arcs[start][1], arc[1])
            ):
                distances[last_idx + 1], best_arcs[last_idx + 1] = distance, arc
        path, end = [], len(text)
        while end:
            path.append(best_arcs[end][0])
            end -= best_arcs[end][2]
        return path[::-1]

    def _merging(self, text: str) -> list[tuple[float, str, str]]:
        """Run BPE on a piece's characters and return ``(next merge score, first symbol, last symbol)`` per step."""
        symbols, merge_steps = list(text), []
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=-math.inf)
            merge_steps.append((best_score, symbols[0], symbols[-1]))
            if best_score == -math.inf:
                return merge_steps
            merge_idx = scores.index(best_score)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]

    def _stay_apart(self, left_piece: str, right_piece: str) -> bool:
        """Return whether BPE builds both pieces before any merge across their boundary. The leftmost merge wins ties."""
        left_steps = self._merges[left_piece]
        right_steps = self._merges[right_piece]
        i = 0
        j = 0
        while True:
            (left_score, _, left_symbol), (right_score, right_symbol, _) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_score = self._scores.get(left_symbol + right_symbol)
            if (
                boundary_score is not None
                and left_score < boundary_score >= right_score
            ):
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)


def _decode_piece(text: str, piece_type: int) -> bytes:
    """Return the bytes a piece decodes to. Byte pieces have the form ``<0x0A>``."""
    if piece_type == BYTE:
        return bytes([int(text[3:5], 16)])
    return {NORMAL: text, UNKNOWN: _UNKNOWN_TEXT, CONTROL: ""}[piece_type].encode()
