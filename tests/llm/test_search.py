"""Test exact and approximate vector search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from commentlens.llm import queries, queries_sql
from commentlens.llm.approximate_search import (
    NUM_HASH_TABLES,
    CrossPolytopeIndex,
    approximate_top_k,
)
from commentlens.llm.cross_polytopes import hadamard_transform
from commentlens.llm.exact_search import (
    QuantizedPage,
    exact_top_k,
    search_top_k_with_pruning,
)
from commentlens.llm.vectors import VectorBatch
from tests.llm.corpus import embeddings, run_sql, with_conflicting_columns

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]


def brute_force_knn(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ][:k]
        rows += [
            (query_id, rank, n, scores[n].item()) for rank, n in enumerate(top_k, 1)
        ]
    return rows


def recall(results: list[tuple], ground_truth: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in results}
        & {(row[0], row[2]) for row in ground_truth}
    ) / len(ground_truth)


def test_exact_search_matches_brute_force_across_tiles_with_ties(spark):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(900, 7)) * rng.choice([0, 0.01, 1, 300], (900, 1))
    ).astype(np.float32)
    vectors[::3] = vectors[1]
    vectors_df = with_conflicting_columns(
        embeddings(spark, [*vectors, *INVALID_VECTORS]), "score", "rank", "block"
    )
    result_df = exact_top_k(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0"),
        10,
        page_vectors=200,
        block_bytes=3_000,
    )
    assert sorted(result_df.collect()) == brute_force_knn(
        np.floor(1024 * vectors.astype(float)).astype(int), range(0, 900, 10), 10
    )


def test_distance_bounds_hold_and_prune_most_reads():
    batch = VectorBatch(
        np.arange(5000), np.random.default_rng(2).normal(size=(5000, 32))
    )
    [(_, page)], fixed_point = QuantizedPage.read(
        [QuantizedPage.of(batch, 1024).stored(0)]
    ), np.floor(1024 * batch.values)
    for query_id, (lower, upper) in enumerate(
        page.bounds(VectorBatch(batch.ids[:20], batch.values[:20]), 1024)
    ):
        distances = -fixed_point @ fixed_point[query_id]
        assert (
            (lower <= distances) & (distances <= upper) == (batch.ids != query_id)
        ).all()
        assert (
            search_top_k_with_pruning(
                batch.values[query_id], batch, lower, np.inf, 10, 1024
            )[2]
            < 0.1 * 5000
        )


def test_exact_search_handles_edge_cases_and_large_values(spark):
    vectors = [
        [1.0, 0.0],
        [1.0],
        [1.0],
        [0.5],
        [],
        [4e6, 1e30],
        [-1e30],
        [9.0, 9.0],
        *INVALID_VECTORS,
    ]
    vectors_df = embeddings(spark, vectors, [0, 1, 1, 1, 2, 3, 4, None, 5, 6, 7, 8])
    result_df = exact_top_k(vectors_df, vectors_df.filter("vec_id in (0, 5, 6)"), 3)
    assert sorted(result_df.collect()) == [
        (0, 1, 3, 4_000_000 * 1024**2),
        (0, 2, 1, 1024**2),
        (0, 3, 2, 0),
    ]


@pytest.mark.parametrize("component", [1e30, -1e30])
def test_exact_search_raises_on_int64_overflow(spark, component):
    vectors_df = embeddings(spark, [[1.0], [component]])
    with pytest.raises(Exception, match="does not fit 64 bits"):
        exact_top_k(vectors_df, vectors_df.filter("vec_id = 0"), 10)


def test_exact_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.HIGHEST_INNER_PRODUCTS_SQL, sample_dir)
    assert (
        expected
        and sorted(queries.exact_neighbours(spark, sample_dir).collect()) == expected
    )


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.eye(8)
    hadamard_2x2 = np.array([[1, 1], [1, -1]])
    hadamard_transform(matrix)
    assert (matrix == np.kron(hadamard_2x2, np.kron(hadamard_2x2, hadamard_2x2))).all()


@pytest.mark.parametrize("shape", ["clustered", "uneven lengths"])
def test_lsh_reaches_target_recall_across_segments(spark, shape):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(4000, 24))
    if shape == "clustered":
        vectors = 0.3 * vectors + rng.normal(size=(40, 24))[rng.integers(0, 40, 4000)]
    else:
        vectors *= rng.lognormal(0, 0.7, (4000, 1))
    vectors = vectors.astype(np.float32)
    vectors_df = embeddings(spark, list(vectors))
    index = CrossPolytopeIndex(vectors_df, segment_vectors=1500, block_queries=120)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    calibration = index.calibrate(queries_df, 20)
    results = sorted(index.nearest(queries_df, 20, calibration.probes).collect())

    assert (
        recall(results, brute_force_knn(vectors.astype(float), range(0, 4000, 20), 20))
        > 0.94
    )
    tables_read = (
        NUM_HASH_TABLES
        * (calibration.probes / index.hashes.corners) ** index.hashes.depth
    )
    assert calibration.recall >= 0.97 and tables_read < (
        0.05 if shape == "clustered" else 1
    )
    assert [row.rank for row in results] == list(range(1, 21)) * 200
    assert [row.score for row in results] == pytest.approx(
        [vectors[r[0]].astype(float) @ vectors[r[2]] for r in results]
    )


def test_lsh_join_ranks_exactly_the_probed_buckets_with_many_duplicates(spark):
    vectors = np.random.default_rng(4).integers(-99, 100, (3000, 8)).astype(float)
    vectors[::3] = vectors[0]
    vectors_df = embeddings(spark, list(vectors.astype(np.float32)))
    index = CrossPolytopeIndex(
        vectors_df, tables=2, segment_vectors=200, block_queries=30
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    buckets = index.hashes.buckets(vectors)

    expected = []
    for query_id in range(0, 3000, 20):
        candidate_ids = np.flatnonzero(
            index.hashes.probes_needed(vectors[query_id], buckets) <= 4
        ).tolist()
        top_k = sorted(
            (-vectors[n] @ vectors[query_id], n) for n in candidate_ids if n != query_id
        )[:5]
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(top_k, 1)
        ]
    assert (
        index.hashes.depth == 3
        and sorted(index.nearest(queries_df, 5, 4).collect()) == expected
    )
    assert max(row.ranked for row in index.visits(queries_df, 5, 4).collect()) < 500


def test_fraction_of_vectors_ranked_decreases_with_index_size(spark):
    fractions = []
    for num_vectors in (1_000, 40_000):
        vectors = (
            np.random.default_rng(5).normal(size=(num_vectors, 32)).astype(np.float32)
        )
        vectors_df = embeddings(
            spark, list(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
        )
        index = CrossPolytopeIndex(vectors_df)
        queries_df = vectors_df.filter("vec_id < 50")
        visits_df = index.visits(queries_df, 10, index.calibrate(queries_df, 10).probes)
        fractions.append(
            sum(row.ranked for row in visits_df.collect()) / (50 * num_vectors)
        )
    assert fractions[1] < fractions[0] / 3


def test_query_with_too_few_candidates_probes_more_buckets(spark):
    vectors_df = embeddings(
        spark, list(np.random.default_rng(6).normal(size=(60, 4)).astype(np.float32))
    )
    queries_df = embeddings(spark, [[1.0, 2.0], [0.0, 0.0, 0.0, 0.0, 1.0]], [100, 101])
    result_df = CrossPolytopeIndex(vectors_df, tables=1).nearest(queries_df, 20, 1)
    assert sorted((row.query_id, row.rank) for row in result_df.collect()) == [
        (query_id, rank) for query_id in (100, 101) for rank in range(1, 21)
    ]


def test_lsh_handles_edge_cases(spark):
    vectors = [
        [1.0, 0.0],
        [2.0],
        [2.0, 0.0],
        [2.0, 0.0],
        [-1.0, 1.0],
        [0.0, 0.0],
        [],
        [5.0],
        *INVALID_VECTORS,
    ]
    vectors_df = with_conflicting_columns(
        embeddings(spark, vectors, [0, 2, 1, 1, 3, 4, 5, None, 6, 7, 8, 9]),
        "score",
        "query_id",
    )
    result_df = approximate_top_k(
        vectors_df, vectors_df.filter("vec_id in (0, 4, 6, 8)"), 20
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]


@pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])
def test_returns_no_rows_without_candidates_or_queries(spark, search):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [[1.0]])
    assert all(
        search(*inputs, 5).isEmpty()
        for inputs in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    )


def test_approximate_query_recall_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    results = queries.approximate_neighbours(spark, sample_dir).collect()
    assert (
        recall(results, brute_force_knn(vectors, range(0, len(vectors), 20), 20)) > 0.93
    )
