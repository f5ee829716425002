"""Tests for word alignment against a naive per-link reference implementation. All sentence pairs are synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrame

from commentlens.ml import alignment
from commentlens.ml.alignment import PAUSE_MARKER, align, count_phrases
from commentlens.ml.english import SENTENCE_BOUNDARY
from commentlens.session import materialize
from tests.comparing import to_sorted_rows

PAIRS_SCHEMA = (
    "pair long, language string, foreign array<string>, english array<string>"
)


def random_pairs(
    lengths: list[int], languages: tuple[str | None, ...] = ("xx",)
) -> list[tuple]:
    rng, rows = random.Random(1), []
    lexicon = [(f"f{n}", f"e{n}") for n in range(25)] + [
        ("a", "b"),
        ("b", "a"),
        ("bob", "bob"),
        (PAUSE_MARKER, SENTENCE_BOUNDARY),
    ]
    for pair_id, length in enumerate(lengths):
        entries = rng.choices(lexicon, k=length)
        english = [word for _, word in entries if rng.random() < 0.8] + rng.choices(
            ["the", "of"]
        )
        rows.append(
            (pair_id, rng.choice(languages), [token for token, _ in entries], english)
        )
    return rows


def reference_alignment(
    rows: list[tuple], iterations: int, band: int | None
) -> list[tuple[int, int, int]]:
    candidates = {}
    for pair_id, language, foreign, english in rows:
        for position, token in enumerate(foreign):
            centre = (position + 0.5) * len(english) / len(foreign) - 0.5
            candidates[pair_id, position] = [(-1, (language, "", token), 0.3)] + [
                (target, (language, word, token), 0.5 ** (abs(target - centre) / 3))
                for target, word in enumerate(english)
                if (band is None or abs(target - int(centre)) <= band)
                and (word == SENTENCE_BOUNDARY) == (token == PAUSE_MARKER)
            ]
    probs = defaultdict(lambda: 1.0)
    for _ in range(iterations):
        counts, totals = Counter(), Counter()
        for links in candidates.values():
            normalizer = sum(prior * probs[link] for _, link, prior in links)
            for _, link, prior in links:
                counts[link] += prior * probs[link] / normalizer
                totals[link[:2]] += prior * probs[link] / normalizer
        probs = {link: n / (totals[link[:2]] + 1) for link, n in counts.items()}
    return sorted(
        (
            *token_key,
            max(
                (np.float32(prior * probs[link]), target)
                for target, link, prior in links
            )[1],
        )
        for token_key, links in candidates.items()
    )


@pytest.mark.parametrize(
    ("band", "block_links"), [(12, 1_000_000), (3, 700), (None, 2_000)]
)
def test_alignment_matches_reference_regardless_of_block_size(spark, band, block_links):
    rows = random_pairs([0, 1, 2, 5, 9, 20] * 20 + [150], ("xx", "yy", None))
    rows += [
        (200, "xx", ["f1", "f2"], ["e1", *["the"] * 60, "e2"]),
        (201, "xx", ["f3"] * 70, ["e3"]),
    ]
    aligned_df = align(spark.createDataFrame(rows, PAIRS_SCHEMA), 3, band, block_links)
    assert sorted(
        to_sorted_rows(aligned_df, "pair", "place", "target")
    ) == reference_alignment(rows, 3, band)


def test_materialized_row_count_scales_with_pairs_not_links(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df, label):
        materialized_dfs.append(materialize(df, label))
        return materialized_dfs[-1]

    monkeypatch.setattr(alignment, "materialize", materialize_spy)
    assert (
        align(spark.createDataFrame(random_pairs([40] * 100), PAIRS_SCHEMA), 2).count()
        == 4_000
    )
    assert sum(df.count() for df in materialized_dfs) < 200


def test_empty_input_returns_no_alignments(spark):
    assert align(spark.createDataFrame([], PAIRS_SCHEMA)).isEmpty()


def measure_shuffle_writes(df: DataFrame, metric: str = "shuffleBytesWritten") -> int:
    """Collect ``df`` and sum ``metric`` over the shuffle exchanges in its plan. Reused exchanges count once."""
    df.collect()
    metric_by_exchange = {}
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            metric_by_exchange[node.id()] = node.metrics().apply(metric).value()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(n) for n in range(node.children().size())]
    return sum(metric_by_exchange.values())


def test_extra_iteration_does_not_shuffle_keys_or_per_block_counts(spark):
    rng, vocab_size = random.Random(1), 100
    texts = [[rng.choices(range(vocab_size), k=20) for _ in "fe"] for _ in range(1_000)]
    rows = [
        (n, "xx", [f"f{k}" for k in foreign_ids], [f"e{k}" for k in english_ids])
        for n, (foreign_ids, english_ids) in enumerate(texts)
    ]
    pairs_df = spark.createDataFrame(rows, PAIRS_SCHEMA)
    # Each of the seven blocks contains nearly every link. Shuffling a count costs 8 bytes in each direction.
    two_iter_bytes, three_iter_bytes = (
        measure_shuffle_writes(align(pairs_df, iterations, None, 60_000))
        for iterations in (2, 3)
    )
    assert 0 < three_iter_bytes - two_iter_bytes < 20 * vocab_size**2


def reference_phrases(
    rows: list[tuple], links: dict[tuple[int, int], tuple[float, int]]
) -> list[tuple]:
    phrase_counts = Counter()
    reorder_counts = Counter()
    for pair_id, language, foreign, english in rows:
        spans, best_span_by_target = [], {}
        for position, token in enumerate(foreign or []):
            weight, target = links[pair_id, position]
            if target == -1:
                phrase_counts[language, token, ""] += 1
            elif position and links[pair_id, position - 1][1] == target:
                spans[-1] = (
                    spans[-1][0],
                    target,
                    spans[-1][2] + weight,
                    f"{spans[-1][3]} {token}",
                )
            else:
                spans.append((position, target, weight, token))
        for position, target, _, span_text in sorted(spans, key=lambda span: -span[2]):
            best_span_by_target.setdefault(target, (position, target, span_text))
        previous_target = -1
        for _, target, span_text in sorted(best_span_by_target.values()):
            phrase_counts[language, span_text, english[target]] += 1
            reorder_counts[language, span_text, english[target]] += (
                previous_target > target
            )
            previous_target = target
        phrase_counts.update(
            (language, "", word)
            for target, word in enumerate(english or [])
            if target not in best_span_by_target
        )
    return sorted(
        (*phrase, n, reorder_counts[phrase]) for phrase, n in phrase_counts.items()
    )


def test_count_phrases_counts_highest_weight_spans_and_unaligned_tokens(spark):
    rng, rows = random.Random(2), random_pairs([0, 1, 2, 5, 9, 20] * 20, ("xx", "yy"))
    rows += [
        (200, "xx", ["f1", "f2"], None),
        (201, "xx", None, ["e1"]),
        (202, "xx", ["f1"], []),
        (203, "xx", [], []),
    ]
    links = {
        (pair_id, position): (
            rng.choice([0.25, 0.5]),
            rng.randrange(-1, min(len(english or []), 5)),
        )
        for pair_id, _, foreign, english in rows
        for position in range(len(foreign or []))
    }
    link_rows = [
        (*token_key, *link)
        for token_key, link in rng.sample(sorted(links.items()), len(links))
    ]
    aligned_df = spark.createDataFrame(
        link_rows, "pair long, place int, weight float, target int"
    )
    assert sorted(
        to_sorted_rows(
            count_phrases(spark.createDataFrame(rows, PAIRS_SCHEMA), aligned_df)
        )
    ) == reference_phrases(rows, links)


def test_count_phrases_does_not_shuffle_one_row_per_token(spark):
    pairs_df = spark.createDataFrame(random_pairs([40] * 200), PAIRS_SCHEMA)
    phrases_df = count_phrases(pairs_df, align(pairs_df, 2))
    assert measure_shuffle_writes(phrases_df, "shuffleRecordsWritten") < 200 * 40 / 2


def test_total_shuffle_size_is_small_multiple_of_input_size(spark):
    rows = random_pairs([40] * 2_000)
    pairs_df = spark.createDataFrame(rows, PAIRS_SCHEMA)
    text_size = sum(len(" ".join(row[2] + row[3])) for row in rows)
    assert (
        measure_shuffle_writes(count_phrases(pairs_df, align(pairs_df)), "dataSize")
        < 7 * text_size
    )
