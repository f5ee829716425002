"""Test language model scores using a brute-force reference, normalization checks and held-out likelihood."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from commentlens.llm import queries
from commentlens.llm.language_model import (
    LanguageModel,
    score_texts,
    train_language_model,
)
from commentlens.llm.log_bilinear import LogBilinearNetwork, NceTrainer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def tokens(text: str | None) -> list[bytes]:
    return [*re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()), b""]


def test_counts_and_scores_are_independent_of_broadcast_size(spark):
    rng = random.Random(1)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, 6, rng.choice(["en", "de", "ru"])) for _ in range(60)),
    ]
    texts = [*train_texts, *(generate_prose(rng, 6) for _ in range(20))]
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    results = []
    for broadcast_words in (0, 50, 100_000):
        model = train_language_model(
            documents(spark, train_texts), 8, 15, broadcast_words
        )
        assert (model.tokens, model.distinct) == (counts.total(), len(counts))
        assert len(model.frequent) <= broadcast_words
        scored = index_by_doc_id(
            score_texts(
                with_conflicting_columns(documents(spark, texts), "score", "rare"),
                model,
            )
        )
        for doc_id, doc_tokens in enumerate(map(tokens, texts)):
            assert scored[doc_id][1:3] == (
                len(doc_tokens),
                sum(token in counts for token in doc_tokens),
            )
            assert scored[doc_id].base_score == pytest.approx(
                sum(math.log10((counts[t] + 0.1) / smoothed_total) for t in doc_tokens)
            )
        results.append([scored[doc_id].score for doc_id in range(len(texts))])
    assert results[0] == pytest.approx(results[1]) == results[2]


def expected_features(
    network: LogBilinearNetwork, prev2_slot: int, prev1_slot: int
) -> np.ndarray:
    slot_history, class_history, _, _, position_matrices = network.parts()
    slots_per_class = network.masses.shape[1]
    return sum(
        (slot_history[s] + class_history[s // slots_per_class]) @ matrix
        for s, matrix in zip((prev2_slot, prev1_slot), position_matrices)
    )


def expected_slot_probabilities(
    network: LogBilinearNetwork, prev2_slot: int, prev1_slot: int
) -> np.ndarray:
    (_, _, slot_targets, class_targets, _), masses = network.parts(), network.masses
    features = expected_features(network, prev2_slot, prev1_slot).astype(float)
    class_weights = masses.sum(axis=1) * np.exp(class_targets @ features)
    slot_weights = masses * np.exp(slot_targets @ features).reshape(masses.shape)
    return (
        class_weights[:, None]
        / class_weights.sum()
        * slot_weights
        / slot_weights.sum(axis=1, keepdims=True)
    ).ravel()


def reference_score(model: LanguageModel, counts: Counter, text: str | None) -> float:
    doc_tokens, score = tokens(text), 0.0
    slots = [0, 0, *model.slots.of(pa.array(doc_tokens).cast(pa.string())).tolist()]
    for token, prev2_slot, prev1_slot, slot in zip(
        doc_tokens, slots, slots[1:], slots[2:]
    ):
        prob_given_slot = (counts[token] + 0.1) / model.network.masses.flat[slot]
        score += math.log10(
            expected_slot_probabilities(model.network, prev2_slot, prev1_slot)[slot]
            * prob_given_slot
        )
    return score


def test_scores_match_brute_force_for_any_partitioning(spark):
    rng = random.Random(2)
    train_texts = [
        generate_prose(rng, 300 if n == 0 else 6, rng.choice(["en", "de"]))
        for n in range(80)
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *train_texts[:5],
        *(generate_prose(rng, 6) for _ in range(10)),
    ]
    counts = Counter(token for text in train_texts for token in tokens(text))
    model, repartitioned_model = (
        train_language_model(
            documents(spark, train_texts).repartition(num_partitions),
            8,
            16,
            50,
            2_000,
            3_000,
        )
        for num_partitions in (1, 5)
    )
    assert model.network.weights == pytest.approx(
        repartitioned_model.network.weights, abs=1e-6
    )
    scored = index_by_doc_id(score_texts(documents(spark, texts), model))
    expected = [reference_score(model, counts, text) for text in texts]
    assert [scored[n].score for n in range(len(texts))] == pytest.approx(expected)


def test_nce_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    masses = rng.random((3, 4)) + 0.1
    weights = rng.normal(0, 0.3, LogBilinearNetwork.untrained(masses).weights.shape)
    trigrams = rng.integers(0, 12, (3, 20))
    noise_classes = np.array([0, 2, 2])
    noise_slots = trigrams[2] // 4 * 4 + rng.integers(0, 4, 20)

    def compute_loss(network: LogBilinearNetwork) -> float:
        (_, _, slot_targets, class_targets, _), total = network.parts(), 0.0
        for prev2_slot, prev1_slot, slot, noise_slot in zip(*trigrams, noise_slots):
            features = expected_features(network, prev2_slot, prev1_slot)
            class_logits = class_targets @ features - math.log(3)
            slot_logits = slot_targets @ features
            total += np.logaddexp(
                0,
                [
                    -class_logits[slot // 4],
                    *class_logits[noise_classes],
                    -slot_logits[slot],
                    slot_logits[noise_slot],
                ],
            ).sum()
        return total

    gradient = NceTrainer(LogBilinearNetwork(masses, weights)).gradient(
        trigrams, noise_classes, noise_slots
    )
    for perturbation in rng.normal(0, 1e-6, (5, *weights.shape)):
        loss_delta = compute_loss(
            LogBilinearNetwork(masses, weights + perturbation)
        ) - compute_loss(LogBilinearNetwork(masses, weights - perturbation))
        assert loss_delta == pytest.approx(
            2 * (gradient * perturbation).sum(), rel=1e-5
        )


def test_context_distinguishes_words_with_same_prefix_and_count(spark):
    train_texts = ["wet street", "taut string"] * 200
    model = train_language_model(documents(spark, train_texts), shard_tokens=400)
    scored = index_by_doc_id(
        score_texts(
            documents(
                spark, ["wet street", "wet string", "taut string", "taut street"]
            ),
            model,
        )
    )
    assert [row.base_score for row in scored.values()] == pytest.approx(
        [scored[0].base_score] * 4
    )
    assert (
        scored[0].score > scored[1].score + 1 and scored[2].score > scored[3].score + 1
    )


def test_probabilities_sum_to_one_and_depend_on_word_order(spark):
    cycle = "alpha beta gamma delta epsilon zeta".split()
    train_texts = [
        " ".join((cycle * 4)[n % 6 :][: 6 + n % 11]) + f" rare{n % 40}"
        for n in range(300)
    ]
    model = train_language_model(
        documents(spark, train_texts), classes=4, class_slots=8
    )

    # A one-word text is scored as that word followed by the end-of-text token.
    # Each shared slot reserves one entry for out-of-vocabulary (OOV) words.
    vocabulary = [row.word for row in model.counts.collect() if row.word]
    oov_candidates = [
        f"{prefix}-{n}"
        for prefix in [*model.slots.prefixes.to_pylist(), "??"]
        for n in range(200)
    ]
    oov_words = dict(
        zip(model.slots.of(pa.array(oov_candidates)), oov_candidates)
    ).values()
    texts = ["", *vocabulary, *oov_words, " ".join(cycle), " ".join(reversed(cycle))]
    scored = index_by_doc_id(score_texts(documents(spark, texts), model))
    end_probs = [
        expected_slot_probabilities(model.network, 0, slot)[0]
        for slot in model.slots.of(pa.array(texts[1:-2]))
    ]
    first_word_probs = [
        10 ** scored[n].score / end_prob for n, end_prob in enumerate(end_probs, 1)
    ]
    assert 10 ** scored[0].score + sum(first_word_probs) == pytest.approx(1)
    forward_row = scored[len(texts) - 2]
    reversed_row = scored[len(texts) - 1]
    assert (
        forward_row.base_score == pytest.approx(reversed_row.base_score)
        and forward_row.score > reversed_row.score + 5
    )


def test_handles_duplicate_rows_null_ids_and_empty_training_set(spark):
    model = train_language_model(documents(spark, []))
    scored = score_texts(
        documents(spark, ["a b", "a b", None], [1, 1, None]), model
    ).collect()
    assert Counter(row[:4] for row in scored) == {
        (1, 3, 0, 0.0): 2,
        (None, 1, 0, 0.0): 1,
    }
    assert all(-math.inf < row.score < 0 for row in scored)
    assert score_texts(documents(spark, []), model).isEmpty()


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores_df = queries.language_model_scores(spark, sample_dir)
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("n_tokens", "n_known", "base_score", "score")
    ]
    train, held_out = (
        scores_df.groupBy("held_out", "train_tokens")
        .agg(*sum_exprs)
        .orderBy("held_out")
        .collect()
    )
    assert train.n_tokens == train.n_known == train.train_tokens
    assert held_out.n_known < held_out.n_tokens
    assert held_out.score - held_out.base_score > 0.2 * held_out.n_tokens
