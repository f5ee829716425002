"""Beam search decoder for the lowest-cost English translation of one text.

The output is built from left to right. The next phrase is usually the first untranslated one, but a phrase that is
often reordered, such as a clause-final verb, may be taken from further ahead. Before any phrase the decoder may
insert a sentence boundary or a word that the source language omits. Running time is linear in text length.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

from commentlens.ml.english import SENTENCE_BOUNDARY, Context, EnglishLanguageModel


class TranslationOption(NamedTuple):
    """A candidate translation of the units in ``[start, end)``. ``move_cost`` is infinite if they are never reordered."""

    start: int
    end: int
    text: str
    classes: tuple[str, ...]
    stay_cost: float
    move_cost: float


class BeamConfig(NamedTuple):
    """Pruning settings: each step keeps up to ``width`` hypotheses that cost at most ``margin`` more than the best.

    ``reach`` is the distortion limit in units, and ``step_cost`` is the penalty for each unit skipped.
    """

    width: int = 8
    margin: float = 9.0
    reach: int = 24
    step_cost: float = 0.05


class Decoder:
    """Decoder for one source language. ``insertion_costs`` maps the words it omits to the cost of inserting them."""

    def __init__(
        self,
        language_model: EnglishLanguageModel,
        insertion_costs: Mapping[str, float],
        beam: BeamConfig,
    ) -> None:
        self._english, self._beam = language_model, beam
        word_costs = {"": 0.0} | {
            word: cost
            for word, cost in insertion_costs.items()
            if word != SENTENCE_BOUNDARY
        }
        self._leads = word_costs | {
            f"{SENTENCE_BOUNDARY} {word}": insertion_costs.get(SENTENCE_BOUNDARY, 0)
            + cost
            for word, cost in word_costs.items()
        }
        self._continuations = lru_cache(1 << 15)(self._continue)

    def decode(
        self, options: Sequence[TranslationOption], n_units: int
    ) -> tuple[float, str]:
        """Return the lowest cost found and its translation. Every unit must have a single-unit option."""
        beam = self._beam
        estimates = self._estimates(options, n_units)
        monotone_options = [[] for _ in range(n_units)]
        reordered_options = []
        for option in sorted(options):
            # Subtract the estimated cost, so that hypotheses that translate cheap units first gain no advantage.
            estimated_cost = sum(estimates[option.start : option.end])
            monotone_options[option.start].append(
                (option, option.stay_cost - estimated_cost)
            )
            if option.move_cost < math.inf:
                reordered_options.append((option, option.move_cost - estimated_cost))
        starts = [option.start for option, _ in reordered_options]

        # One stack per number of units covered: (first uncovered unit, coverage bitmask from it, context) -> (cost, backpointer).
        stacks = defaultdict(dict, {0: {(0, 0, (SENTENCE_BOUNDARY,)): (0.0, None)}})
        thresholds = defaultdict(lambda: math.inf)
        for n_covered in range(n_units):
            hypotheses = heapq.nsmallest(
                beam.width,
                stacks.pop(n_covered, {}).items(),
                key=lambda item: item[1][0],
            )
            for (first_gap, coverage, context), (cost, backpointer) in hypotheses:
                if cost > thresholds[n_covered]:
                    break
                lookahead_options = reordered_options[
                    bisect(starts, first_gap) : bisect(starts, first_gap + beam.reach)
                ]
                for (start, end, text, classes, _, _), option_cost in (
                    monotone_options[first_gap] + lookahead_options
                ):
                    span_mask = (1 << end - start) - 1 << start - first_gap
                    next_covered = n_covered + end - start
                    if span_mask & coverage:
                        continue
                    shift = (
                        (coverage | span_mask) ^ (coverage | span_mask) + 1
                    ).bit_length() - 1
                    stack = stacks[next_covered]
                    base_cost = (
                        cost + option_cost + beam.step_cost * (start - first_gap)
                    )
                    for extra_cost, next_context, prefix in self._continuations(
                        context, classes, not coverage
                    ):
                        if (total_cost := base_cost + extra_cost) > thresholds[
                            next_covered
                        ]:
                            break
                        state = (
                            first_gap + shift,
                            (coverage | span_mask) >> shift,
                            next_context,
                        )
                        if state not in stack or total_cost < stack[state][0]:
                            stack[state] = total_cost, (backpointer, prefix, text)
                            thresholds[next_covered] = min(
                                thresholds[next_covered], total_cost + beam.margin
                            )

        complete = stacks[n_units].items()
        finalized = (
            (cost + self._english.read(context, [SENTENCE_BOUNDARY])[0], backpointer)
            for (_, _, context), (cost, backpointer) in complete
        )
        cost, backpointer = min(finalized, key=lambda hypothesis: hypothesis[0])
        words = []
        while backpointer:
            backpointer, prefix, text = backpointer
            words += reversed(f"{prefix} {text}".split())
        return cost + sum(estimates), " ".join(
            word for word in reversed(words) if word != SENTENCE_BOUNDARY
        )

    def _continue(
        self, context: Context, classes: tuple[str, ...], allow_boundary: bool
    ) -> list[tuple[float, Context, str]]:
        """Return (cost, new context, inserted prefix) for each way to append these words, lowest cost first.

        A sentence cannot end while units skipped by a reordered phrase are still untranslated.
        """
        continuations = []
        for prefix, cost in self._leads.items():
            if (
                not prefix
                or classes
                and (allow_boundary or not prefix.startswith(SENTENCE_BOUNDARY))
            ):
                lm_cost, next_context = self._english.read(
                    context, self._english.classes(prefix.split()) + classes
                )
                continuations.append((cost + lm_cost, next_context, prefix))
        return sorted(continuations)

    def _estimates(
        self, options: Sequence[TranslationOption], n_units: int
    ) -> list[float]:
        estimates = [math.inf] * n_units
        for start, end, _, classes, stay_cost, move_cost in options:
            cost_per_unit = (
                min(stay_cost, move_cost)
                + self._continuations((), classes, False)[0][0]
            ) / (end - start)
            estimates[start:end] = [
                min(estimate, cost_per_unit) for estimate in estimates[start:end]
            ]
        return estimates
