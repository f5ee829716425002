"""Tests for the toxicity model trained on document-level labels. All insults are synthetic."""

from __future__ import annotations

import math
import random
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from commentlens.llm import queries
from commentlens.llm.batches import hash_runs, mix64
from commentlens.llm.toxicity import (
    CONTEXT_SENTENCES,
    ToxicityModel,
    fit_noisy_or,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)


def make_toxic_sentence(rng: random.Random) -> str:
    """Generate a sentence containing one fixed insult and one inflected insult."""
    sentence = [
        *words(rng, 4),
        rng.choice(["blorp", "zangfu"]),
        "grömp" + words(rng, 1)[0],
    ]
    return " ".join(rng.sample(sentence, len(sentence)))


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(1)
    texts = [
        generate_prose(rng, 10)
        + (f" {make_toxic_sentence(rng)}! " if n % 4 == 0 else "")
        + generate_prose(rng, 5)
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0 or n % 97 == 1)) for n in range(400)]
    # Near-duplicates of one toxic text. The benign words they share must not be learned as insults.
    texts += [
        f"{texts[0]} Harmless words stand here. Copy{n}" for n in range(40)
    ] + EDGE_CASE_TEXTS
    labels += [(n, 1) for n in range(400, 440)] + [(n, 0) for n in range(440, 447)]
    labels += [(None, 1), (3, None), (5, 7), (9999, 1), (0, 0), (4, 1)]
    labels_df = with_conflicting_columns(
        spark.createDataFrame(labels, "doc_id long, toxic int"), "text"
    )
    return train_toxicity(
        with_conflicting_columns(documents(spark, texts), "toxic"), labels_df
    )


def test_detects_toxic_sentences_in_unseen_texts(spark, model):
    rng = random.Random(2)
    insults = [make_toxic_sentence(rng).upper() for _ in range(30)]
    texts = [
        f"İİ {generate_prose(rng, 3000 if n == 0 else 5, 'de')}\n{insult}? {generate_prose(rng, 2)}"
        for n, insult in enumerate(insults)
    ]
    scored = index_by_doc_id(score_toxicity(documents(spark, texts), model))
    for doc_id, insult in enumerate(insults):
        [sentence] = scored[doc_id].toxic_sentences
        assert (
            scored[doc_id].predicted == 1
            and texts[doc_id][sentence.start : sentence.end] == insult
        )
        assert scored[doc_id].score == pytest.approx(
            1 - (1 - model.leak) * (1 - sentence.score)
        )


def reference_toxicity_score(text: str, model: ToxicityModel) -> float:
    """Compute the expected toxicity score by looping over each sentence and word."""
    cue_to_index = {cue: index for index, cue in enumerate(model.cues.tolist())}

    def find_first_cue(word: bytes) -> int | None:
        word_hash = hash_runs(
            np.frombuffer(word, np.uint8), np.array([0]), np.array([len(word)])
        )
        stems = [
            int.from_bytes(word[:length], "little")
            for length in range(4, min(9, len(word)))
        ]
        features = [*word_hash.tolist(), *mix64(np.array(stems, np.uint64)).tolist()]
        return min(
            (cue_to_index[feature] for feature in features if feature in cue_to_index),
            default=None,
        )

    sentence_cues = [
        [
            cue
            for word in re.findall(r"\w+", sentence)
            if (cue := find_first_cue(word.encode())) is not None
        ]
        for sentence in re.findall(r"[^.!?\n\r]+", text.lower())
    ]
    insult_counts = [sum(model.trusted[cues]) for cues in sentence_cues]
    clean_probability = 1 - model.leak
    for n, cues in enumerate(sentence_cues):
        context_count = (
            sum(
                insult_counts[max(0, n - CONTEXT_SENTENCES) : n + CONTEXT_SENTENCES + 1]
            )
            - insult_counts[n]
        )
        logit = (
            model.bias
            + sum(model.weights[cues])
            + model.context_weight * math.log(1 + context_count)
        )
        probability = 1 / (1 + math.exp(-logit))
        if cues and probability >= 0.05:
            clean_probability *= 1 - probability
    return 1 - clean_probability


def test_scores_match_brute_force(spark, model):
    rng = random.Random(4)
    weights = np.array([rng.uniform(0, 2) for _ in model.cues])
    reweighted_model = replace(model, weights=weights, bias=-4.5, context_weight=0.8)
    fragments = [*words(rng, 30), "Blorp", "zangfu", "GRÖMPer", *".!?\n" * 4]
    texts = [
        " ".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(100)
    ]
    scored = index_by_doc_id(score_toxicity(documents(spark, texts), reweighted_model))
    expected = [reference_toxicity_score(text, reweighted_model) for text in texts]
    assert len(set(expected)) > 50 and [
        scored[n].score for n in range(100)
    ] == pytest.approx(expected)


def test_ambiguous_word_is_toxic_only_when_repeated_in_context_window(spark):
    rng = random.Random(5)

    def make_text(repeats: int, gap: int) -> str:
        return " ".join(
            f"{generate_prose(rng, gap)} Wibble {generate_prose(rng, 1)}"
            for _ in range(repeats)
        )

    texts = (
        [make_text(4, 2) for _ in range(60)]
        + [make_text(2, 20) for _ in range(30)]
        + [generate_prose(rng, 12) for _ in range(200)]
    )
    fitted_model = fit_noisy_or(
        pa.array(texts), np.arange(len(texts)) < 60, np.ones(len(texts))
    )
    scored = index_by_doc_id(
        score_toxicity(
            documents(spark, [make_text(4, 2), make_text(4, 30)]), fitted_model
        )
    )
    assert scored[0].score > 0.9 and scored[1].score < 0.3


def test_text_flagged_for_mildly_toxic_sentences_reports_all_of_them(spark, model):
    mild_model = replace(
        model,
        weights=np.ones(len(model.cues)),
        bias=math.log(0.4 / 0.6) - 1,
        context_weight=0.0,
        leak=0.0,
    )
    texts = [
        "Blorp. Fine. Zangfu!\nBlorp",
        "Blorp. Fine. Zangfu!",
        "Blorp zangfu. Blorp.",
    ]
    scored = index_by_doc_id(score_toxicity(documents(spark, texts), mild_model))
    flagged_sentences = [
        [text[start:end] for start, end, _ in scored[n].toxic_sentences]
        for n, text in enumerate(texts)
    ]
    assert [scored[n].predicted for n in range(3)] == [1, 0, 1]
    assert flagged_sentences == [["Blorp", " Zangfu", "Blorp"], [], ["Blorp zangfu"]]


def test_clean_and_edge_case_texts_are_not_flagged(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(random.Random(3), 20_000),
        "Harmless words stand here.",
        "twice",
        "twice",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [*range(9), None, None]), "score", "toxic"
    )
    scored = score_toxicity(docs_df, model).collect()
    assert len(scored) == len(texts) and 0 < model.leak < 0.05
    assert all(
        row.score < 0.2
        and not row.predicted
        and not row.toxic_sentences
        and row.toxic == "mine"
        for row in scored
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 0)], [(0, 1)], [(1, 1)]],
    ids=["none", "clean", "toxic", "toxic but empty"],
)
def test_training_handles_insufficient_labels(spark, labels):
    docs_df = documents(spark, ["some words", ""])
    model = train_toxicity(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert all(
        math.isfinite(row.score) and not row.predicted
        for row in score_toxicity(docs_df, model).collect()
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_held_out_recall_and_false_positive_rate_on_sample_data(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    held_out = (
        queries.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    toxic_preds, clean_preds = (
        [row.predicted for row in held_out if row.toxic == label] for label in (1, 0)
    )
    assert sum(toxic_preds) > 0.8 * len(toxic_preds) and sum(clean_preds) < 0.03 * len(
        clean_preds
    )
