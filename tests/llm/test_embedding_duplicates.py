"""Test near-duplicate embedding detection against a brute-force reference on synthetic vectors."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from commentlens.llm.binary_codes import (
    RandomRotation,
    estimate_cosines,
    may_reach_threshold,
)
from commentlens.llm.embedding_duplicates import (
    LinkingConfig,
    embedding_duplicate_groups,
)
from commentlens.llm.queries import embedding_duplicates
from commentlens.llm.queries_sql import EMBEDDING_DUPLICATE_GROUPS_SQL
from tests.llm.corpus import run_sql, with_conflicting_columns

SCHEMA = "vec_id bigint, label string, embedding array<double>"


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float | np.ndarray
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to each input vector."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def make_clustered_vectors() -> pa.Table:
    """Build pairs on both sides of the threshold, near-duplicate and exact-duplicate clusters, and a long chain."""
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((300, 40))
    chain = [base_vectors[2:3]]
    for _ in range(40):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.94))
    neighbours = 7 * make_vectors_at_cosine(
        rng, base_vectors, rng.uniform(0.92, 0.94, (300, 1))
    )
    cluster = make_vectors_at_cosine(
        rng, base_vectors[[0] * 120], rng.uniform(0.94, 0.99, (120, 1))
    )
    vectors = np.concatenate(
        [base_vectors, neighbours, cluster, base_vectors[[1] * 100], *chain]
    )
    labels = rng.choice(3, len(vectors), p=[0.9, 0.07, 0.03])
    return pa.table(
        {
            "vec_id": rng.permutation(len(vectors)) - 50,
            "label": pa.array(labels, mask=labels == 2),
            "embedding": pa.array(vectors.tolist(), pa.list_(pa.float32())),
        }
    )


@pytest.mark.parametrize("cosine", [-0.5, 0.0, 0.6, 0.93])
def test_estimates_are_unbiased_over_rotations(cosine):
    pair = np.array([[1, 0, 0], [cosine, np.sqrt(1 - cosine**2), 0]])
    encodings = (
        pa.table(RandomRotation(3, seed).encode(pair)) for seed in range(1_000)
    )
    assert np.mean(
        [estimate_cosines(encoded, encoded)[0, 1] for encoded in encodings]
    ) == pytest.approx(cosine, abs=0.01)


def test_bounds_keep_pairs_at_threshold_and_prune_most_others():
    rng = np.random.default_rng(1)
    rotation = RandomRotation(64)
    vectors = rng.standard_normal((2_000, 64))
    left_codes, right_codes = (
        pa.table(rotation.encode(side))
        for side in (vectors, make_vectors_at_cosine(rng, vectors, 0.93))
    )
    candidate_mask = may_reach_threshold(left_codes, right_codes, 0.93, 1e-6)
    assert candidate_mask.diagonal().all() and candidate_mask.sum() < 2_100
    assert (
        0.7
        < may_reach_threshold(left_codes, right_codes, 0.93, 0.3).diagonal().mean()
        < 1
    )


def test_fraction_of_pairs_estimated_decreases_with_label_size():
    linking = LinkingConfig()
    bit_counts = [linking.bucket_bits(10**power) for power in (3, 5, 7, 9)]
    fractions = [linking.tables(bits) / 2**bits for bits in bit_counts]
    assert (
        fractions == sorted(fractions, reverse=True)
        and fractions[0] == 1
        and fractions[-1] < 1e-4
    )


@pytest.mark.parametrize(
    "linking",
    [
        LinkingConfig(),
        LinkingConfig(block_vectors=90),
        LinkingConfig(block_vectors=40, row_cost=30),
    ],
    ids=["one tile", "blocks", "buckets and blocks"],
)
def test_links_and_groups_match_brute_force_for_any_partitioning(spark, linking):
    vectors = make_clustered_vectors()
    with duckdb.connect() as conn:
        expected = sorted(
            conn.register("embeddings", vectors)
            .sql(EMBEDDING_DUPLICATE_GROUPS_SQL)
            .fetchall()
        )
    assert (linking.bucket_bits(680) > 0) == (linking.row_cost == 30)
    assert (
        sorted(
            embedding_duplicate_groups(
                spark.createDataFrame(vectors), linking
            ).collect()
        )
        == expected
    )


def test_sample_vectors_match_brute_force(spark, sample_dir):
    expected = run_sql(EMBEDDING_DUPLICATE_GROUPS_SQL, sample_dir)
    assert sorted(embedding_duplicates(spark, sample_dir).collect()) == expected


def test_handles_edge_cases_duplicate_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ] * 2
    rows = [(n, "a", vector) for n, vector in enumerate(invalid_vectors)] + [
        (12, None, [1.0]),
        (13, None, [1.0]),
    ]
    rows += [(14, "b", [1.0]), (15, "a", [-1.0]), (None, "a", [1.0])]
    rows += [
        (20, "a", [1e300, 0.0]),
        (21, "a", [1e-300]),
        (22, "a", [2.0]),
        (22, "a", [2.0]),
        (22, "a", [-1.0]),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA),
        "n_links",
        "kept",
        "code",
        "digest",
        "doc_id",
    )
    expected = [(n, 0, n, True) for n in range(16)] + [
        (n, 2, 20, n == 20) for n in (20, 21, 22)
    ]
    assert sorted(embedding_duplicate_groups(vectors_df).collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert embedding_duplicate_groups(spark.createDataFrame([], SCHEMA)).isEmpty()
