"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's sample, using the sample's suffix
automaton at one transition per byte. Each phrase costs log2 of the sample length, the number of bits needed to
encode its position. The language with the lowest total cost is predicted.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    length,
    lit,
    min_by,
    pmod,
    substring,
    xxhash64,
)

from commentlens.llm.batches import (
    lengths_to_offsets,
    sum_by_offsets,
    get_text_buffers,
    with_text_analysis,
)
from commentlens.llm.workers import get_or_build_cached

UNDETERMINED = "und"

SAMPLE_DOCUMENTS = 128
SAMPLE_CHARACTERS = 32_000
MAX_LANGUAGES = 256

# Texts are split into chunks of this many bytes for vectorized parsing. Phrases can span chunk boundaries.
_CHUNK_BYTES = 256

# Parses from different offsets converge quickly, so this much lookback almost always gives a chunk's initial state.
_LEAD_BYTES = 64

# Assumed maximum cost of text in an unknown language. It affects the score but is never a predicted class.
FOREIGN_BITS_PER_BYTE = 6.5

# The calibrated unknown-language cost is clipped to these multiples of the held-out cost of a known language.
_FOREIGN_RATIOS = 1.6, 2.0

# Phrases within a text are highly correlated, so each bit of evidence is down-weighted by this factor.
_EVIDENCE_PER_BIT = 0.25

# Non-letter ASCII bytes map to a space. The padding byte never occurs in valid UTF-8.
_SPACE, _PADDING = 0x20, 0xFF
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, collapse each run of non-letter ASCII to one space, and return the bytes and offsets."""
    data, offsets = get_text_buffers(pc.utf8_lower(texts))
    data = _BYTE_NORMALIZATION_TABLE.take(data)
    is_space = data == _SPACE
    is_repeated_space = np.zeros(len(data) + 1, bool)
    is_repeated_space[1:-1] = is_space[1:] & is_space[:-1]
    is_repeated_space[offsets] = False
    return data[~is_repeated_space[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_repeated_space), offsets
    )


def build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Return the transitions of the suffix automaton, whose paths from state 0 are the substrings of ``sample``."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][byte]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
            suffix_links[target] = suffix_links[last] = clone
    return transitions


class PhraseCounter:
    """A suffix automaton stored as a dense transition table, where a missing transition starts a new phrase.

    The first rows represent "a new phrase started with this byte", so the state alone identifies a phrase boundary.
    """

    def __init__(self, sample: bytes) -> None:
        alphabet = sorted(set(sample))
        unknown_symbol = len(alphabet)
        padding_symbol = len(alphabet) + 1
        num_symbols = len(alphabet) + 2
        self._columns = np.full(256, unknown_symbol, np.uint8)
        self._columns[alphabet] = np.arange(unknown_symbol)
        self._columns[_PADDING] = padding_symbol

        transitions = build_suffix_automaton(sample)
        table = np.tile(
            np.arange(num_symbols, dtype=np.int32), (num_symbols + len(transitions), 1)
        )
        source_states = np.repeat(
            np.arange(len(transitions)), [len(edges) for edges in transitions]
        )
        input_bytes = np.fromiter(
            (byte for edges in transitions for byte in edges), np.uint8
        )
        target_states = np.fromiter(
            (target for edges in transitions for target in edges.values()), np.int32
        )
        table[num_symbols + source_states, self._columns[input_bytes]] = (
            num_symbols + target_states
        )
        table[:unknown_symbol] = table[table[num_symbols, :unknown_symbol]]
        table *= num_symbols
        self._table = table.ravel()
        self._idle = padding_symbol * num_symbols
        self.bits_per_phrase = np.log2(len(sample) + 2)

    def count(self, chunks: np.ndarray, is_continuation: np.ndarray) -> np.ndarray:
        """Count the phrases that start in each column of ``chunks``, where a column may continue the previous one.

        Each column's initial state is chosen speculatively, then the few mispredicted columns are reparsed in order.
        """
        idle_states = np.full(len(is_continuation), self._idle, np.int32)
        start_states = np.where(
            is_continuation,
            np.roll(self._run(chunks[-_LEAD_BYTES:], idle_states)[0], 1),
            idle_states,
        )
        (end_states, phrase_counts), table = self._run(
            chunks, start_states
        ), memoryview(self._table)
        for column in np.flatnonzero(
            is_continuation & (start_states != np.roll(end_states, 1))
        ).tolist():
            while (
                column < len(is_continuation)
                and is_continuation[column]
                and start_states[column] != end_states[column - 1]
            ):
                state = int(end_states[column - 1])
                num_phrases = 0
                start_states[column] = state
                for symbol in self._columns.take(chunks[:, column]).tolist():
                    state = table[state + symbol]
                    num_phrases += state < self._idle
                end_states[column], phrase_counts[column] = state, num_phrases
                column += 1
        return phrase_counts

    def _run(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        phrase_counts = np.zeros(len(states), np.int16)
        for row in chunks:
            states = self._table.take(states + self._columns.take(row), mode="wrap")
            phrase_counts += states < self._idle
        return states, phrase_counts


def cross_parse(
    texts: pa.Array, counters: list[PhraseCounter]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the phrase counts per text (rows) and counter (columns), and each text's normalized length in bytes."""
    data, offsets = normalize_texts(texts)
    lengths = np.diff(offsets)
    padded = np.insert(data, np.repeat(offsets[1:], -lengths % _CHUNK_BYTES), _PADDING)
    chunks = np.ascontiguousarray(padded.reshape(-1, _CHUNK_BYTES).T)
    chunk_offsets = lengths_to_offsets(-(-lengths // _CHUNK_BYTES))
    is_continuation = ~np.isin(np.arange(chunk_offsets[-1]), chunk_offsets)
    return (
        np.column_stack(
            [
                sum_by_offsets(counter.count(chunks, is_continuation), chunk_offsets)
                for counter in counters
            ]
        ),
        lengths,
    )


def _build_phrase_counters(samples: tuple[bytes, ...]) -> list[PhraseCounter]:
    return [PhraseCounter(sample) for sample in samples]


def train_language_profiles(
    labelled_df: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_characters: int = SAMPLE_CHARACTERS,
    max_languages: int = MAX_LANGUAGES,
) -> dict[str, bytes]:
    """Build a normalized ``text`` sample for each ``lang``, to be used as the model for ``identify_languages``.

    Up to ``sample_documents`` distinct texts per language are sampled by hash, and as many whole texts as fit in
    ``sample_characters`` are concatenated. A text is truncated only if even the shortest exceeds that limit. Rows
    with a null language or no letters are skipped, and empty input produces no samples. Each worker needs about 400
    bytes per character across all samples, so more than ``max_languages`` languages raises ``ValueError``.
    """
    valid_df = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    keyed_df = valid_df.select("lang", "text", xxhash64("text").alias("key"))
    # Taking the minimum hash in each bucket draws a random sample with a plain aggregation.
    min_hash_aggs = min_by(length("text"), "key").alias("size"), F.min("key").alias(
        "key"
    )
    buckets_df = keyed_df.groupBy("lang", pmod("key", lit(sample_documents))).agg(
        *min_hash_aggs
    )
    sampled_rows = sorted(
        buckets_df.select("lang", "size", "key")
        .limit(sample_documents * (max_languages + 1))
        .collect()
    )
    selected_keys, chars_by_language = [], {}
    for language, size, key in sampled_rows:
        if (
            language not in chars_by_language
            or chars_by_language[language] + size <= sample_characters
        ):
            selected_keys.append((language, key))
            chars_by_language[language] = chars_by_language.get(language, 0) + size
    if len(chars_by_language) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages; raise max_languages if the workers have the memory"
        )
    if not chars_by_language:
        return {}

    selected_keys_df = labelled_df.sparkSession.createDataFrame(
        pa.table(list(zip(*selected_keys)), ["lang", "key"])
    )
    selected_df = keyed_df.join(broadcast(selected_keys_df), ["lang", "key"])
    texts_df = selected_df.select(
        "lang", "key", substring("text", 1, sample_characters)
    )
    texts_by_language: dict[str, list[str]] = {}
    for language, _, text in sorted(texts_df.distinct().collect()):
        texts_by_language.setdefault(language, []).append(text)
    return {
        language: normalize_texts(pa.array([" ".join(texts)]))[0].tobytes()
        for language, texts in texts_by_language.items()
    }


def calibrate_foreign_threshold(samples: Mapping[str, bytes]) -> float:
    """Estimate the bits per byte above which a text is more likely in an unknown language than one in ``samples``.

    The last fifth of each sample is held out and parsed against the remainder of every sample. Its own language gives
    the cost of unseen text, and the best other language gives the cost if its language were missing from the model.
    """
    splits = [
        (sample[: -len(sample) // 5], sample[-len(sample) // 5 :])
        for sample in samples.values()
        if sample
    ]
    if not splits:
        return FOREIGN_BITS_PER_BYTE
    holdout_texts = pa.array([holdout.decode(errors="ignore") for _, holdout in splits])
    costs = []
    for train, holdout in splits:
        counter = PhraseCounter(train or holdout)
        phrase_counts, lengths = cross_parse(holdout_texts, [counter])
        costs.append(
            phrase_counts[:, 0] * counter.bits_per_phrase / np.maximum(lengths, 1)
        )
    max_known_cost = np.diagonal(costs).max()
    foreign_costs = np.where(np.eye(len(costs)), np.inf, costs).min(axis=0)
    return float(
        min(
            np.clip(
                np.median(foreign_costs),
                *(max_known_cost * ratio for ratio in _FOREIGN_RATIOS),
            ),
            FOREIGN_BITS_PER_BYTE,
        )
    )


def identify_languages(
    docs: DataFrame,
    samples: Mapping[str, bytes],
    foreign_bits_per_byte: float = FOREIGN_BITS_PER_BYTE,
) -> DataFrame:
    """Add ``lang_pred``, its confidence ``score`` from 0 to 1, and its ``bits_per_byte`` over the whole ``text``.

    The score is low when languages tie or none fits well. Ties go to the first language code in sort order. Null
    texts, texts with no letters, and all texts when ``samples`` is empty get ``und``, a score of 0 and null
    ``bits_per_byte``. Rows are classified independently; other columns pass through unless they share a name with an
    output column. Empty input produces an empty result. Each text is parsed whole, using about ten times its size
    in task memory.
    """
    languages = sorted(samples)
    samples_bc = docs.sparkSession.sparkContext.broadcast(
        tuple(samples[language] for language in languages)
    )

    def identify_batch(texts: pa.Array) -> list[pa.Array | np.ndarray]:
        if not languages:
            return [
                pa.repeat(UNDETERMINED, len(texts)),
                np.zeros(len(texts)),
                pa.nulls(len(texts), pa.float64()),
            ]
        counters = get_or_build_cached(_build_phrase_counters, samples_bc.value)
        phrase_counts, lengths = cross_parse(texts, counters)
        bits = phrase_counts * [counter.bits_per_phrase for counter in counters]
        min_bits = bits.min(axis=1)
        excess_bits = (
            np.column_stack([bits, foreign_bits_per_byte * lengths]) - min_bits[:, None]
        )
        score = 1 / np.exp2(np.minimum(-_EVIDENCE_PER_BIT * excess_bits, 1000)).sum(
            axis=1
        )
        has_letters = (
            pc.match_substring_regex(texts, r"\p{L}")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        return [
            pa.array([*languages, UNDETERMINED]).take(
                np.where(has_letters, bits.argmin(axis=1), len(languages))
            ),
            score * has_letters,
            pa.array(min_bits / np.maximum(lengths, 1), mask=~has_letters),
        ]

    return with_text_analysis(
        docs, identify_batch, "lang_pred string, score double, bits_per_byte double"
    )
