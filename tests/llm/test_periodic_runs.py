"""Test periodic run detection against a brute-force reference on synthetic repetitive texts."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from hashlib import sha256
from itertools import pairwise, product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from commentlens.llm.periodic_runs import analyse_runs, find_periodic_runs
from commentlens.llm.queries import build_repetition_report
from commentlens.llm.suffix_arrays import build_lcp_array, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    with_conflicting_columns,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_periodic_runs(
    words: list[str], min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Find ``(start, length, period)`` runs by trying every period and keeping the smallest for each span."""
    word_ids = np.unique(words, return_inverse=True)[1]
    min_period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.concatenate(
            [
                [-1],
                np.flatnonzero(word_ids[period:] != word_ids[:-period]),
                [len(words) - period],
            ]
        )
        lengths = np.diff(boundaries) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            min_period_by_span.setdefault(
                (int(boundaries[i]) + 1, int(lengths[i])), period
            )
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_repeated_words(
    words: list[str], runs: list[tuple[int, int, int]]
) -> list[str]:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def reference_report(words: list[str]) -> tuple:
    runs = reference_periodic_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    digests = (
        sha256(text.encode()).hexdigest()
        for text in (serialized_runs, " ".join(remove_repeated_words(words, runs)))
    )
    return (
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        *digests,
    )


def generate_nested_repeats(rng: random.Random, depth: int = 3) -> list[str]:
    if not depth:
        return rng.choices(["a", "A", "é"], k=rng.randint(0, 3))
    parts = (
        generate_nested_repeats(rng, depth - 1) * rng.choice([1, 1, 2, 4, 5])
        for _ in range(rng.randint(1, 2))
    )
    return [word for part in parts for word in part[rng.randint(0, 1) :]]


def test_suffix_and_lcp_arrays_match_naive_sort():
    rng = random.Random(0)
    for _ in range(300):
        symbols = [
            *rng.choices([0, 2, 4][: rng.randint(1, 3)], k=rng.randint(0, 60)),
            rng.choice([1, 5]),
        ]
        suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
        assert build_suffix_array(np.array(symbols)).tolist() == suffix_array
        expected_lcp = [
            len(commonprefix([symbols[i:], symbols[j:]]))
            for i, j in pairwise(suffix_array)
        ]
        assert (
            build_lcp_array(np.array(symbols), np.array(suffix_array)).tolist()
            == expected_lcp
        )


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (7, 3), (20, 2)])
def test_runs_match_brute_force_on_all_short_texts_and_nested_repeats(limits):
    rng = random.Random(1)
    texts = [
        list(letters) for size in range(12) for letters in product("ab", repeat=size)
    ]
    texts += [generate_nested_repeats(rng) for _ in range(600)]
    runs, collapsed = analyse_runs(
        pa.array([" ".join(words) for words in texts]), *limits
    )
    for words, actual_runs, collapsed_text in zip(
        texts, runs.to_pylist(), collapsed.to_pylist(), strict=True
    ):
        expected = reference_periodic_runs(words, *limits)
        assert [tuple(run.values()) for run in actual_runs] == expected
        assert collapsed_text == " ".join(remove_repeated_words(words, expected))


def test_detects_and_collapses_long_runs_of_same_word():
    runs, collapsed = analyse_runs(
        pa.array(["no " * 150_000 + "yes " + "no " * 100_000]), 6, 4
    )
    assert [tuple(run.values()) for run in runs[0].as_py()] == [
        (0, 150_000, 1),
        (150_001, 100_000, 1),
    ]
    assert collapsed.to_pylist() == ["no yes no "]


def test_collapsing_preserves_whitespace_in_remaining_text(spark):
    text = "  Title\n\nbuy now\tbuy now buy  now\nbuy now buy\n\nThe end.\n"
    [row] = find_periodic_runs(documents(spark, [text])).collect()
    assert (row.runs, row.collapsed) == (
        [(1, 9, 2)],
        "  Title\n\nbuy now\n\nThe end.\n",
    )


def test_handles_edge_cases_duplicate_rows_and_conflicting_columns(spark):
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, "a " * 6, "a " * 6],
        [*range(len(EDGE_CASE_TEXTS)), None, None],
    )
    rows = find_periodic_runs(
        with_conflicting_columns(docs, "runs", "collapsed", "start")
    ).collect()
    assert [row.runs for row in rows] == [[]] * 6 + [[(0, 60_000, 4)]] + [
        [(0, 6, 1)]
    ] * 2
    assert [row.collapsed for row in rows] == [
        "",
        *EDGE_CASE_TEXTS[1:6],
        "The same line again.\n",
        "a ",
        "a ",
    ]
    assert {row.start for row in rows} == {"mine"}
    assert build_repetition_report(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="two periods"):
        find_periodic_runs(docs, min_repeats=1)


def test_report_selects_first_run_with_most_repeats(spark):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS[:6], "x y " * 6 + "z " * 6, "z " * 6 + "x y " * 6 + "x"]
    texts += [
        rng.choice([" ", "\n", " \t "]).join(["", *generate_nested_repeats(rng)])
        for _ in range(200)
    ]
    report = index_by_doc_id(
        build_repetition_report(
            with_conflicting_columns(documents(spark, texts), "top", "length")
        )
    )
    assert [report[n][1:] for n in range(len(texts))] == [
        reference_report(split_words(text)) for text in texts
    ]
