"""Toxicity classification by multiple-instance learning: a document is toxic if any of its sentences is.

A logistic model scores each sentence from its hashed words and stems, which match an insult in any inflection, and
from the number of insults in nearby sentences, which disambiguates words that are only toxic in a hostile context.
A document's score is the noisy-OR of its sentence scores, ``1 - (1 - leak) * prod(1 - p)``, where the leak accounts
for toxic labels that no sentence explains. Only documents are labelled: the sentence model is trained through the
noisy-OR and then used to locate the toxic sentences.

There are too few labels to fit a weight for every word, so only cues (features associated with toxic texts) get
one. A sentence without a cue contributes nothing, so length alone never makes a document toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, pmod, when, xxhash64

from commentlens.llm.adam import minimise, sigmoid
from commentlens.llm.batches import (
    LOW_BYTE_MASKS,
    read_uint64_windows,
    find_runs,
    hash_runs,
    lengths_to_offsets,
    mix64,
    get_text_buffers,
    iter_text_slices,
    with_text_analysis,
)

TOXICITY_THRESHOLD = 0.7
SAMPLE_DOCUMENTS = 6_000
SAMPLE_BYTES = 12 << 20

# A stem is a fixed-length prefix of a longer word.
_STEM_LENGTHS = range(4, 9)

# Multiple-testing correction: a cue has even odds of being genuine when its evidence equals the best expected by
# chance. Cues less than this many nats below that level are still fitted, in case nothing else explains their documents.
_UNCERTAINTY_MARGIN = 4.0

# Prior for a genuine cue: the number of pseudo-documents containing only that cue, and the fraction that are toxic.
# Without further evidence from the labels, it therefore takes two such words to flag a document, not one.
_PRIOR_DOCUMENTS = 3.0
_PRIOR_PROBABILITY = 0.55

# Sentence probabilities below this are ignored as noise, which would otherwise accumulate over a long document.
_MIN_PROBABILITY = 0.05

# The context window spans this many sentences on either side, within the same text.
CONTEXT_SENTENCES = 8

# Means of the unit-variance Gaussian priors on the bias and the context weight.
_PRIOR_BIAS = -3.0
_PRIOR_CONTEXT_WEIGHT = 0.0

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_IS_SENTENCE_BYTE = np.array([chr(byte) not in ".!?\n\r" for byte in range(256)])

# UTF-8 sequence length of non-ASCII punctuation and symbols, keyed by lead byte.
_SYMBOL_LENGTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3}

_SENTENCE_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]
)
_RESULT_SCHEMA = "score double, predicted int, toxic_sentences array<struct<start: long, end: long, score: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: hashed ``cues`` in descending order of confidence, their ``weights``, and the leak.

    A sentence's log-odds are ``bias``, plus the weight of each word's highest-ranked cue, plus ``context_weight``
    times ``log(1 + n)``, where ``n`` is the number of words in nearby sentences whose cue is ``trusted``.
    """

    cues: np.ndarray
    trusted: np.ndarray
    weights: np.ndarray
    bias: float = _PRIOR_BIAS
    context_weight: float = _PRIOR_CONTEXT_WEIGHT
    leak: float = 0.0


@dataclass(frozen=True)
class _Instances:
    """The ``sentences`` containing a cue, their ``texts`` and ``contexts``, and each matched word's row and cue."""

    sentences: np.ndarray
    texts: np.ndarray
    contexts: np.ndarray
    rows: np.ndarray
    cues: np.ndarray

    @classmethod
    def of(
        cls,
        text_idx: np.ndarray,
        sentence_idx: np.ndarray,
        cue_idx: np.ndarray,
        trusted: np.ndarray,
    ) -> _Instances:
        """Build instances from the text, sentence and cue index of each matched word, in reading order."""
        unique_sentences, first_idx, rows = np.unique(
            sentence_idx, return_index=True, return_inverse=True
        )
        # Pad between texts so that context windows never cross a text boundary.
        positions = sentence_idx + CONTEXT_SENTENCES * text_idx
        centres = positions[first_idx]
        trusted_positions = positions[trusted[cue_idx]]
        window_counts, sentence_counts = (
            np.searchsorted(trusted_positions, centres + radius, "right")
            - np.searchsorted(trusted_positions, centres - radius)
            for radius in (CONTEXT_SENTENCES, 0)
        )
        return cls(
            unique_sentences,
            text_idx[first_idx],
            np.log1p(window_counts - sentence_counts),
            rows,
            cue_idx,
        )

    def logits(
        self, weights: np.ndarray, bias: float, context_weight: float
    ) -> np.ndarray:
        """Return the log-odds that each sentence is toxic."""
        return (
            bias
            + np.bincount(self.rows, weights[self.cues])
            + context_weight * self.contexts
        )


def _extract_cues(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and candidate cue hashes, first for whole words and then for each stem length."""
    hashes, prefixes, lengths = words
    yield np.arange(len(hashes)), hashes
    for length in _STEM_LENGTHS:
        word_idx = np.flatnonzero(lengths > length)
        yield word_idx, mix64(prefixes[word_idx] & LOW_BYTE_MASKS[length])


class _SentenceBatch:
    """Texts split into sentences. ``words`` holds each lowercased word's hash, first eight bytes and length."""

    def __init__(self, texts: pa.Array) -> None:
        self._data, self._offsets = get_text_buffers(texts)
        self._starts, self._ends = find_runs(
            _IS_SENTENCE_BYTE.take(self._data), self._offsets
        )
        self.text_of = np.searchsorted(self._offsets, self._starts, "right") - 1

        # Lowercasing preserves sentences but can change byte lengths, so recompute the sentence offsets.
        lowercased, offsets = get_text_buffers(pc.utf8_lower(texts))
        self._lower_starts, _ = find_runs(_IS_SENTENCE_BYTE.take(lowercased), offsets)
        word_mask = _IS_WORD_BYTE.take(lowercased)
        for lead_byte, length in _SYMBOL_LENGTH_BY_LEAD_BYTE.items():
            word_mask[
                np.flatnonzero(lowercased == lead_byte)[:, None] + np.arange(length)
            ] = False
        self._word_starts, ends = find_runs(word_mask, offsets)
        hashes = hash_runs(lowercased, self._word_starts, ends)
        prefixes = read_uint64_windows(lowercased)[self._word_starts]
        self.words = np.stack(
            [hashes, prefixes, (ends - self._word_starts).view(np.uint64)]
        )

    def holding(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the sentence containing each given word."""
        return (
            np.searchsorted(self._lower_starts, self._word_starts[word_idx], "right")
            - 1
        )

    def spans(self, sentence_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of each given sentence as code point offsets within its text."""
        continuation_positions = np.flatnonzero(self._data & 0xC0 == 0x80)
        bounds = (
            self._offsets[self.text_of[sentence_idx]],
            self._starts[sentence_idx],
            self._ends[sentence_idx],
        )
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_positions, byte_offsets)
            for byte_offsets in bounds
        )
        return start - text_start, end - text_start

    def find(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and lowest matching cue index for each word that matches one of ``cues``."""
        order = np.argsort(cues)
        prefilter = np.zeros(1 << 16, bool)
        prefilter[cues >> 48] = True
        best_cue_idx = np.full(self.words.shape[1], len(cues))
        for word_idx, hashes in _extract_cues(self.words):
            candidates = np.flatnonzero(prefilter.take((hashes >> 48).view(np.int64)))
            cue_idx = order[
                np.minimum(
                    np.searchsorted(cues, hashes[candidates], sorter=order),
                    len(cues) - 1,
                )
            ]
            is_match = cues[cue_idx] == hashes[candidates]
            np.minimum.at(
                best_cue_idx, word_idx[candidates[is_match]], cue_idx[is_match]
            )
        matched_words = np.flatnonzero(best_cue_idx < len(cues))
        return self.holding(matched_words), best_cue_idx[matched_words]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit the model to the ``text`` of documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Training uses a class-balanced, hash-based sample of about ``sample_documents`` whole texts, capped at
    ``sample_bytes``. Other label values and null ids are ignored, texts are deduplicated, and an id with
    conflicting labels is treated as toxic. Without any toxic examples, the model predicts nothing as toxic.
    """
    valid_labels = labels.filter(col("toxic").isin(0, 1) & col("doc_id").isNotNull())
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    class_sizes = dict(valid_labels.groupBy("toxic").count().collect())
    class_size = when(col("toxic") == 1, class_sizes.get(1, 1)).otherwise(
        class_sizes.get(0, 1)
    )
    sampled_labels = valid_labels.filter(
        pmod(xxhash64("doc_id"), class_size) < sample_documents // 2
    )
    texts = docs.select("doc_id", "text").filter(
        octet_length("text") <= sample_bytes // 2
    )
    deduplicated = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    class_window = Window.partitionBy("toxic").orderBy(xxhash64("text"), "text")
    sample = deduplicated.withColumn(
        "bytes", F.sum(octet_length("text")).over(class_window)
    )
    examples = sample.filter(col("bytes") <= sample_bytes // 2).toArrow()
    examples = examples.sort_by(
        [("toxic", "ascending"), ("bytes", "ascending"), ("text", "ascending")]
    )

    is_toxic = examples["toxic"].to_numpy().astype(bool)
    if not is_toxic.any():
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0, bool), np.empty(0))
    # Reweight the sample to restore the class proportions of the full label set.
    sample_weights = np.array(
        [
            class_sizes.get(label, 0) / max((is_toxic == label).sum(), 1)
            for label in (0, 1)
        ]
    )[1 * is_toxic]
    return fit_noisy_or(
        examples["text"].combine_chunks(),
        is_toxic,
        sample_weights / sample_weights.mean(),
    )


def fit_noisy_or(
    texts: pa.Array, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> ToxicityModel:
    """Fit the noisy-OR model by maximising the likelihood of the labels, weighted by ``sample_weights``.

    Each word contributes only its highest-confidence cue, since a word and its stems are not independent evidence.
    """
    cues, confidence = _select_cues(texts, is_toxic)
    matches, text_offset, sentence_offset = [], 0, 0
    for text_slice in iter_text_slices(texts):
        batch = _SentenceBatch(text_slice)
        sentence_idx, cue_idx = batch.find(cues)
        matches.append(
            [
                text_offset + batch.text_of[sentence_idx],
                sentence_offset + sentence_idx,
                cue_idx,
            ]
        )
        text_offset = text_offset + len(text_slice)
        sentence_offset = sentence_offset + len(batch.text_of)
    trusted = confidence > 0.5
    instances = _Instances.of(*np.hstack(matches), trusted)
    prior_means = np.array([_PRIOR_BIAS, _PRIOR_CONTEXT_WEIGHT])
    weights = np.ones(len(cues))
    shared_params = prior_means.copy()
    leak_logit = np.array([-4.0])

    def compute_gradients() -> list[np.ndarray]:
        logits = instances.logits(weights, *shared_params)
        hazard = np.logaddexp(0, leak_logit) + np.bincount(
            instances.texts, np.logaddexp(0, logits), len(texts)
        )
        # The log-likelihood of a document is -hazard if it is non-toxic and log(1 - exp(-hazard)) if it is toxic.
        hazard_grad = sample_weights * np.where(
            is_toxic, -1 / np.expm1(np.clip(hazard, 1e-9, 50)), 1
        )
        logit_grad = hazard_grad[instances.texts] * sigmoid(logits)
        prior_grad = _PRIOR_DOCUMENTS * (
            sigmoid(shared_params[0] + weights) - _PRIOR_PROBABILITY * confidence
        )
        return [
            np.bincount(instances.cues, logit_grad[instances.rows], len(cues))
            + prior_grad,
            shared_params
            - prior_means
            + [logit_grad.sum() + prior_grad.sum(), logit_grad @ instances.contexts],
            sigmoid(leak_logit) * (hazard_grad.sum() + 1),
        ]

    minimise(
        [weights, shared_params, leak_logit], compute_gradients, steps=300, rate=0.2
    )
    return ToxicityModel(
        cues, trusted, weights, *shared_params.tolist(), float(sigmoid(leak_logit)[0])
    )


def _select_cues(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cues associated with toxic texts, most confident first, and the probability that each is genuine.

    Word occurrences are deduplicated by bigram within each class, so near-duplicates and repeated lines add no
    evidence. Each cue is tested against the baseline toxic rate of the words it co-occurs with, so ordinary words
    are not selected just because their language or topic has many toxic texts.
    """
    words, text_idx_chunks, text_offset = [], [], 0
    for text_slice in iter_text_slices(texts):
        batch = _SentenceBatch(text_slice)
        words.append(batch.words)
        text_idx_chunks.append(
            text_offset + batch.text_of[batch.holding(np.arange(batch.words.shape[1]))]
        )
        text_offset += len(text_slice)
    words = np.hstack(words)
    text_idx = np.concatenate(text_idx_chunks)
    unique_idx = np.arange(len(text_idx))
    for neighbours in (np.roll(words[0], 1), np.roll(words[0], -1)):
        bigram_hashes = mix64(neighbours) + words[0] + is_toxic[text_idx]
        unique_idx = unique_idx[
            np.unique(bigram_hashes[unique_idx], return_index=True)[1]
        ]
    words = words[:, unique_idx]
    text_idx = text_idx[unique_idx]

    cues = []
    evidence = []
    precision = []
    num_tests = 1
    baseline_rate = None
    for word_idx, hashes in _extract_cues(words):
        unique_hashes, cue_idx, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        toxic_counts = np.bincount(
            cue_idx, is_toxic[text_idx[word_idx]], len(unique_hashes)
        )
        if baseline_rate is None:
            # Smoothed leave-one-out toxic rate of each text's words, in which frequent words carry the most weight.
            leave_one_out_counts = np.bincount(
                text_idx, toxic_counts[cue_idx] - is_toxic[text_idx] + 1, len(texts)
            )
            baseline_rate = leave_one_out_counts / np.bincount(
                text_idx, counts[cue_idx] + 1, len(texts)
            ).clip(1)
        expected_rate = np.clip(
            np.bincount(cue_idx, baseline_rate[text_idx[word_idx]], len(unique_hashes))
            / counts,
            1e-6,
            1 - 1e-6,
        )
        observed_rate = np.clip(toxic_counts / counts, 1e-9, 1 - 1e-9)
        log_likelihood_ratio = toxic_counts * np.log(observed_rate / expected_rate) + (
            counts - toxic_counts
        ) * np.log((1 - observed_rate) / (1 - expected_rate))
        is_candidate = (observed_rate > np.maximum(expected_rate, 0.5)) & (counts > 1)
        cues.append(unique_hashes[is_candidate])
        evidence.append(log_likelihood_ratio[is_candidate])
        precision.append((toxic_counts / (counts + 2))[is_candidate])
        num_tests += np.count_nonzero(counts > 1)
    cues = np.concatenate(cues)
    log_odds = np.concatenate(evidence) - np.log(num_tests)
    selected = np.flatnonzero(log_odds > -_UNCERTAINTY_MARGIN)
    selected = selected[
        np.argsort(
            -(sigmoid(log_odds) * np.concatenate(precision))[selected], kind="stable"
        )
    ]
    return cues[selected], sigmoid(log_odds[selected])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 at or above ``threshold``) and ``toxic_sentences`` for each ``text``.

    ``toxic_sentences`` has the ``start``, ``end`` (code points, end exclusive) and ``score`` of each sentence that
    scores above 0.5. If a text is predicted toxic without such a sentence, it lists all the lower-scoring sentences
    that contribute to its score. Sentences end at ``.!?`` and line breaks. A null or empty text scores the leak.
    Rows are scored independently; other columns pass through unless their names collide with an output column.
    Empty input returns no rows. Each text is processed whole, which takes a few dozen times its size in task memory.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_analysis(
        docs,
        lambda texts: score_text_slice(texts, broadcast_model.value, threshold),
        _RESULT_SCHEMA,
    )


def score_text_slice(
    texts: pa.Array, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> list[pa.Array | np.ndarray]:
    """Compute the output columns of ``score_toxicity`` for a slice of texts."""
    batch = _SentenceBatch(texts)
    sentence_idx, cue_idx = batch.find(model.cues)
    instances = _Instances.of(
        batch.text_of[sentence_idx], sentence_idx, cue_idx, model.trusted
    )
    logits = instances.logits(model.weights, model.bias, model.context_weight)
    hazards = np.logaddexp(0, logits) * (sigmoid(logits) >= _MIN_PROBABILITY)
    scores = 1 - (1 - model.leak) * np.exp(
        -np.bincount(instances.texts, hazards, len(texts))
    )
    is_unexplained = (scores >= threshold) & (
        np.bincount(instances.texts, logits > 0, len(texts)) == 0
    )
    is_flagged = (logits > 0) | is_unexplained[instances.texts] & (hazards > 0)
    fields = [
        *batch.spans(instances.sentences[is_flagged]),
        sigmoid(logits[is_flagged]),
    ]
    spans = pa.StructArray.from_arrays(fields, fields=list(_SENTENCE_TYPE))
    span_offsets = lengths_to_offsets(
        np.bincount(instances.texts[is_flagged], minlength=len(texts))
    )
    return [
        scores,
        (scores >= threshold).astype(np.int32),
        pa.ListArray.from_arrays(span_offsets, spans),
    ]
