"""Test near-duplicate grouping against a brute-force reference."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from commentlens.llm import near_duplicates, queries, queries_sql
from commentlens.llm.components import connected_components
from commentlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from commentlens.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    run_sql,
    with_conflicting_columns,
    words,
)


def shingles(text: str | None) -> set[tuple]:
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def reference_connected_components(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    groups = {doc_id: {doc_id} for doc_id in ids}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {doc_id: min(group) for doc_id, group in groups.items()}


def brute_force_near_duplicates(
    texts: list[str | None], threshold_percent: int
) -> list[tuple]:
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    component_ids = reference_connected_components(list(range(len(texts))), edges)
    return [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(texts))
    ]


def make_edge_case_corpus() -> list[str | None]:
    rng = random.Random(4)

    def make_unique_words(count: int) -> list[str]:
        return [f"w{rng.getrandbits(40)}" for _ in range(count)]

    hub = make_unique_words(100)
    chain_words = make_unique_words(400)
    shared_prefix = make_unique_words(60)
    base = make_unique_words(204)
    texts = [
        # A star: each document is similar to the hub but not to the others.
        hub,
        *(hub + make_unique_words(12) for _ in range(60)),
        # A chain: only adjacent documents are similar.
        *(chain_words[start : start + 100] for start in range(0, 300, 6)),
        # A shared prefix, with suffixes that put pairs on both sides of the threshold.
        *(shared_prefix + make_unique_words(rng.randint(1, 25)) for _ in range(120)),
        # Jaccard similarity of exactly 85%, and one shingle short of it.
        base,
        base[:174],
        make_unique_words(1) + base[31:],
        *[words(rng, 30)] * 25,
        *(words(rng, rng.randint(1, 6)) for _ in range(60)),
    ]
    corpus = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b\tC",
        "a  B c\n",
        "É",
        "é",
    ]
    return rng.sample(corpus, len(corpus))


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_brute_force(spark, percent):
    texts = make_edge_case_corpus()
    docs = with_conflicting_columns(
        documents(spark, texts), "component_id", "kept", "region"
    ).repartition(3)
    assert sorted(
        near_duplicate_groups(docs, percent).collect()
    ) == brute_force_near_duplicates(texts, percent)


def test_exact_comparison_finds_all_groups_without_forest_candidates(
    spark, monkeypatch
):
    original_candidates = near_duplicates._forest_candidates
    monkeypatch.setattr(
        near_duplicates,
        "_forest_candidates",
        lambda members: original_candidates(members).limit(0),
    )
    texts = make_edge_case_corpus()
    assert sorted(
        near_duplicate_groups(documents(spark, texts), 85).collect()
    ) == brute_force_near_duplicates(texts, 85)


def test_templated_documents_avoid_all_pairs_comparison(spark):
    rng = random.Random(6)
    templated_texts = [
        " ".join(f"w{n}{rng.choice('ab') * (n % 10 == 5)}" for n in range(300))
        for _ in range(800)
    ]
    texts = [*templated_texts, *make_edge_case_corpus()]
    shingles_df = near_duplicates._build_shingle_sets(
        documents(spark, texts), 5
    ).withColumn("component_id", col("doc_id"))
    candidates = near_duplicates._find_candidate_pairs(
        materialize(shingles_df, "shingles"), 85
    ).collect()
    unique_pairs = {tuple(sorted(pair)) for pair in candidates}
    shingle_sets = enumerate(map(shingles, texts))
    true_pairs = {
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if a and 185 * len(a & b) >= 85 * (len(a) + len(b))
    }
    assert len(unique_pairs) == len(candidates) and true_pairs <= unique_pairs
    assert (
        0
        < sum(right_id < len(templated_texts) for _, right_id in unique_pairs)
        < len(templated_texts) / 10
    )


def test_keeps_longest_text_for_duplicate_id(spark):
    rows = [
        (1, "short", "a"),
        (1, "the longer text", "a"),
        (1, "the longer text", "b"),
        (1, None, "c"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    assert drop_near_duplicates(docs).collect() == [rows[2]]


def test_large_group_needs_few_comparisons_per_member(spark, monkeypatch):
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def spy_confirmed(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", spy_confirmed)
    shared_prefix = " ".join(f"w{n}" for n in range(100))
    texts = [f"{shared_prefix} a{n}" for n in range(1500)] + [
        shared_prefix + f" b{n}" * 4 + f" c{n} d{n}" * 20 for n in range(1500)
    ]
    groups_df = near_duplicate_groups(documents(spark, texts), 90)
    assert (
        groups_df.filter("doc_id < 1500").select("component_id").distinct().count() == 1
    )
    assert sum(pair_counts) < 4 * len(texts)


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (5, "one two three"),
        (5, "one two three"),
        (7, "ONE two three"),
        (None, "one two three"),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [n for n, _ in rows]), "kept"
    )
    expected = [
        (5, 1, 5, True),
        (5, 1, 5, True),
        (7, 1, 5, False),
        (None, 1, None, True),
        (8, 0, 8, True),
        (9, 0, 9, True),
    ]
    assert sorted(map(tuple, near_duplicate_groups(docs).collect()), key=str) == sorted(
        expected, key=str
    )
    deduplicated_df = drop_near_duplicates(docs.select(*reversed(docs.columns)))
    assert deduplicated_df.columns == docs.columns[::-1]
    assert sorted((row.doc_id or 0, row.kept) for row in deduplicated_df.collect()) == [
        (n, "mine") for n in (0, 5, 8, 9)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(5).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, n) for n in range(1000, 1100)),
        (5000, 5000),
    ]
    component_ids = reference_connected_components(
        [n for edge in edges for n in edge], edges
    )
    result_df = connected_components(
        spark.createDataFrame([*edges, (None, 3)], "doc_id long, other long")
    )
    assert sorted(result_df.collect()) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_GROUPS_SQL, sample_dir)
    assert sorted(queries.near_duplicates(spark, sample_dir).collect()) == expected
    assert sum(not kept for *_, kept in expected) > 50
