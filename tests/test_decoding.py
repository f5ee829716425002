"""Test the English language model against a reference, and beam search against brute force. All texts are synthetic."""

from __future__ import annotations

import math
import random
import time
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col

from commentlens.ml.decoding import BeamConfig, Decoder, TranslationOption
from commentlens.ml.english import (
    RARE_TOKEN,
    SENTENCE_BOUNDARY,
    EnglishLanguageModel,
    count_ngrams,
    tokenize_english,
)
from tests.building import make_indexed_df

SENTENCES = [
    "the song is good",
    "i like the song",
    "i like *",
    "the * is bad",
    "good song",
    "the song is bad",
]
DELETION_PROBABILITIES = {"the": 0.2, SENTENCE_BOUNDARY: 0.5}
UNPRUNED_BEAM = BeamConfig(width=10**9, margin=math.inf)


def reference_ngram_probabilities() -> dict[tuple[str, str], float]:
    counts, totals = Counter(), Counter()
    for words in (
        [SENTENCE_BOUNDARY, *sentence.split(), SENTENCE_BOUNDARY]
        for sentence in SENTENCES
    ):
        for end in range(1, len(words)):
            counts.update(
                (" ".join(words[start:end]), words[end])
                for start in range(max(end - 3, 0), end + 1)
            )
    for (context, _), n in counts.items():
        totals[context] += n + 1
    return {
        (context, word): n / totals[context] for (context, word), n in counts.items()
    }


ENGLISH_MODEL = EnglishLanguageModel(
    (*ngram, prob) for ngram, prob in reference_ngram_probabilities().items()
)


def option(
    start: int, end: int, text: str, stay_cost: float = 0.0, move_cost: float = math.inf
) -> TranslationOption:
    return TranslationOption(
        start, end, text, ENGLISH_MODEL.classes(text.split()), stay_cost, move_cost
    )


def random_options(rng: random.Random, num_units: int) -> list[TranslationOption]:
    spans = [(start, start + 1) for start in range(num_units)]
    spans += [
        (start, min(start + rng.randint(1, 2), num_units))
        for start in rng.choices(range(num_units), k=2)
    ]
    texts = ["song", "is", "good", "i like", "bob", "bad", ""]
    return [
        option(
            *span,
            rng.choice(texts),
            3 * rng.random(),
            rng.choice([math.inf, 3 * rng.random()]),
        )
        for span in spans
    ]


def enumerate_derivations(
    options: list[TranslationOption], num_units: int, covered: frozenset = frozenset()
):
    """Yield every derivation covering all units, as steps of (option, cost, whether a sentence boundary may precede it)."""
    if len(covered) == num_units:
        yield []
        return
    first_uncovered = min(set(range(num_units)) - covered)
    for candidate in options:
        span = set(range(candidate.start, candidate.end))
        reorder_cost = candidate.move_cost + UNPRUNED_BEAM.step_cost * (
            candidate.start - first_uncovered
        )
        if (
            not span & covered
            and (
                cost := (
                    candidate.stay_cost
                    if candidate.start == first_uncovered
                    else reorder_cost
                )
            )
            < math.inf
        ):
            for remaining_steps in enumerate_derivations(
                options, num_units, covered | span
            ):
                yield [
                    (candidate, cost, len(covered) == first_uncovered),
                    *remaining_steps,
                ]


def brute_force_decode(
    options: list[TranslationOption], num_units: int
) -> tuple[float, str]:
    def enumerate_hypotheses():
        for steps in enumerate_derivations(options, num_units):
            prefix_choices = [
                ["", "the", ".", ". the"][
                    : 1 if not step.text else 4 if allows_boundary else 2
                ]
                for step, _, allows_boundary in steps
            ]
            for prefixes in product(*prefix_choices):
                words = " ".join(
                    f"{prefix} {step.text}"
                    for prefix, (step, _, _) in zip(prefixes, steps)
                ).split()
                translation_cost = sum(cost for _, cost, _ in steps) + sum(
                    DELETION_PROBABILITIES[word] for word in " ".join(prefixes).split()
                )
                lm_cost = ENGLISH_MODEL.read(
                    (SENTENCE_BOUNDARY,),
                    ENGLISH_MODEL.classes([*words, SENTENCE_BOUNDARY]),
                )[0]
                yield translation_cost + lm_cost, " ".join(
                    word for word in words if word != SENTENCE_BOUNDARY
                )

    return min(enumerate_hypotheses())


def test_counts_ngrams_per_sentence_with_rare_words_mapped_to_one_token(spark):
    texts = [
        "The song is good. I like the song!",
        "I like Bob... The film is bad?",
        "Good song",
        "The song is bad.",
    ]
    tokens_df = make_indexed_df(spark, texts).select(
        tokenize_english(col("comment")).alias("english")
    )
    actual = {
        (context, word): prob
        for context, word, prob in count_ngrams(tokens_df, 4, 0.06).collect()
    }
    assert actual == pytest.approx(reference_ngram_probabilities())


@pytest.mark.parametrize(
    "context", [(), (SENTENCE_BOUNDARY,), (SENTENCE_BOUNDARY, "the", "song"), ("like",)]
)
def test_conditional_probabilities_sum_to_one_including_unseen_words(context):
    vocabulary = {SENTENCE_BOUNDARY, RARE_TOKEN, *" ".join(SENTENCES).split()}
    known_mass = sum(
        math.exp(-ENGLISH_MODEL.read(context, [word])[0]) for word in vocabulary
    )
    assert known_mass + (1_000 - len(vocabulary)) * math.exp(
        -ENGLISH_MODEL.read(context, ["unseen"])[0]
    ) == pytest.approx(1)


def test_unpruned_search_matches_brute_force_and_default_beam_rarely_differs():
    rng, search_errors = random.Random(0), 0
    unpruned = Decoder(ENGLISH_MODEL, DELETION_PROBABILITIES, UNPRUNED_BEAM)
    pruned = Decoder(ENGLISH_MODEL, DELETION_PROBABILITIES, BeamConfig())
    for _ in range(100):
        options = random_options(rng, num_units := rng.randint(1, 4))
        cost, translation = brute_force_decode(options, num_units)
        assert unpruned.decode(options, num_units) == (pytest.approx(cost), translation)
        search_errors += pruned.decode(options, num_units)[1] != translation
    assert search_errors <= 5


def test_reorders_verbs_within_their_clauses_in_linear_time():
    def time_decode(num_clauses: int) -> float:
        options = []
        for pos in range(0, 3 * num_clauses, 3):
            options += [
                option(pos, pos + 1, "song"),
                option(pos + 1, pos + 2, "bad"),
                option(pos + 2, pos + 3, "is", 2, 0.1),
            ]
        start_time = time.process_time()
        translation = Decoder(
            ENGLISH_MODEL, DELETION_PROBABILITIES, BeamConfig()
        ).decode(options, 3 * num_clauses)[1]
        assert translation == " ".join(["the song is bad"] * num_clauses)
        return time.process_time() - start_time

    assert time_decode(3_000) < 30 * time_decode(300)
