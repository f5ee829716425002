"""Encode whole texts to token ids using a ``tokenizers`` file. Each worker caches token ids by word."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from commentlens.llm.batches import (
    find_words,
    lengths_to_offsets,
    get_text_buffers,
    iter_text_slices,
)
from commentlens.llm.word_memory import SLICE_BYTES, WordCache, flatten_ids
from commentlens.llm.workers import get_or_build_cached

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_TOKEN_ID = 1

# Latin-1 letters make up most words, and normalising them only requires lowercasing.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_SIMPLE_WORD = re.compile(f"[{_LETTERS}]+")
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))

# Byte-level vocabularies map non-printable bytes to code points from 256 upwards. These are the ones that occur
# in the UTF-8 encoding of lowercase Latin-1 letters.
_BYTE_LEVEL_CHARS = {"\x9f": "Ł", "\xa0": "ł", "\xad": "Ń"}

# The fast paths must not split an added token at whitespace or punctuation, lowercase it, or treat it as a simple word.
_SAFE_ADDED_TOKEN = re.compile(rf"[^\s{_LETTERS}.,;:!?][^\s.,;:!?]*")

_WHITESPACE_PROBE_TEXT = "It's  a\tprobe,\r\nof 12 words\x0b\x0c(é) .\n\n the end "
_ALL_LETTERS = "".join(re.findall(f"[{_LETTERS}]", bytes(range(256)).decode("latin-1")))
_SIMPLE_WORD_PROBE_TEXT = f"The end. So, What?! x;: It's été, A.B.c {_ALL_LETTERS}."


class TextEncoder:
    """A much faster equivalent of ``Tokenizer.encode(text, add_special_tokens=False)`` that returns the same ids.

    Two fast paths are enabled if probe texts show that the tokenizer supports them. If it discards whitespace,
    words are encoded independently and their ids can be cached. If it also lowercases and splits off punctuation,
    fewer cache entries are needed and simple words can be passed directly to its model.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1

        full_text_ids, *per_word_ids = self._in_full(
            [_WHITESPACE_PROBE_TEXT, *_WHITESPACE_PROBE_TEXT.split()]
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._is_by_word = full_text_ids == list(chain(*per_word_ids)) and all(
            map(_SAFE_ADDED_TOKEN.fullmatch, added_tokens)
        )
        self._takes_simple_words = self._is_by_word
        self._memory = WordCache(self._encode_words, self.vocabulary_size)
        probe = [_SIMPLE_WORD_PROBE_TEXT]
        if self._is_by_word and [
            self._by_word(pa.array(probe))[0].tolist()
        ] != self._in_full(probe):
            self._takes_simple_words = False
            self._memory = WordCache(self._encode_words, self.vocabulary_size)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``end_id`` after each text, and per-text offsets. Nulls count as empty."""
        id_chunks = [np.empty(0, np.uint32)]
        lengths = [np.empty(0, np.int64)]
        for text_slice in iter_text_slices(texts, SLICE_BYTES):
            if self._is_by_word:
                ids, offsets = self._by_word(text_slice)
            else:
                ids, offsets = flatten_ids(
                    self._in_full(text_slice.fill_null("").to_pylist())
                )
            id_chunks.append(np.insert(ids, offsets[1:], end_id))
            lengths.append(np.diff(offsets) + 1)
        return np.concatenate(id_chunks), lengths_to_offsets(np.concatenate(lengths))

    def _in_full(self, texts: list[str]) -> list[list[int]]:
        return [
            encoded.ids
            for encoded in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_text_buffers(texts)
        if self._takes_simple_words:
            starts, ends = find_words(
                data, np.append(offsets, _find_punctuation_after_letters(data))
            )
            data = _lowercase_initials(data, starts[ends - starts > 1])
        else:
            starts, ends = find_words(data, offsets)
        ids, id_offsets = self._memory.ids_of(data, starts, ends)
        return ids, id_offsets[np.searchsorted(starts, offsets)]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        if not self._takes_simple_words:
            return self._in_full(words)
        matches = list(map(_SIMPLE_WORD.fullmatch, words))
        byte_level_text = (
            " ".join(compress(words, matches)).lower().encode().decode("latin-1")
        )
        for byte, replacement in _BYTE_LEVEL_CHARS.items():
            byte_level_text = byte_level_text.replace(byte, replacement)
        simple_tokens = map(self._tokenizer.model.tokenize, byte_level_text.split(" "))
        fallback_ids = iter(
            self._in_full([word for word, match in zip(words, matches) if not match])
        )
        return [
            [token.id for token in next(simple_tokens)] if match else next(fallback_ids)
            for match in matches
        ]


def _is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - np.uint8(ord("a")) < 26


def _find_punctuation_after_letters(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of punctuation that follows a Latin-1 letter (ASCII, or UTF-8 lead byte 0xC3)."""
    positions = np.flatnonzero(_IS_PUNCTUATION.take(data[2:])) + 2
    prev_bytes = data[positions - 1]
    return positions[
        _is_ascii_letter(prev_bytes)
        | (data[positions - 2] == 0xC3) & (prev_bytes != 0x97) & (prev_bytes != 0xB7)
    ]


def _lowercase_initials(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return a copy with A-Z at ``starts`` lowercased, unless the next character could be a combining mark."""
    uppercase_starts = starts[data[starts] - np.uint8(ord("A")) < 26]
    lowercased = data.copy()
    lowercased[uppercase_starts[data[uppercase_starts + 1] <= 0xC3]] |= 0x20
    return lowercased


def _build_single_threaded_encoder(definition: str) -> TextEncoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | None = None
) -> Callable[[], TextEncoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get their worker's cached encoder.

    The path is read on the driver and defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))
    return lambda: get_or_build_cached(_build_single_threaded_encoder, definition.value)
