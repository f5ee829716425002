"""Exact top-k inner product search using vector-approximation files (Weber, Schek and Blott, 1998).

Each vector component is quantized to a cell index of a few bits, and the indices are materialized once, in pages.
They are enough to compute lower and upper bounds on each vector's distance (its negated score). For each block of
queries, a first scan finds a distance threshold per query that guarantees k results, and a second scan keeps the
candidates that may fall within it. Only those vectors are fetched. They are scored in order of lower bound until the
next bound exceeds the k-th best distance so far. A query-vector pair is shuffled only if it is in a page's top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    raise_error,
    size,
    xxhash64,
)

from commentlens.llm.vectors import VectorBatch, top_k_indices, filter_finite_vectors
from commentlens.llm.workers import with_small_arrow_batches
from commentlens.operators.common import MAX_BROADCAST_BYTES, top_per_group
from commentlens.session import materialize

VECTORS_PER_PAGE = 16_384
FIXED_POINT_SCALE = 1024
CELL_BITS = 6

_QUERIES_PER_SCAN = 128
_PAGE_SCHEMA = "page bigint, ids binary, marks binary, cells binary"
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_OVERFLOW_MESSAGE = "one of the highest scores does not fit 64 bits"


@dataclass(frozen=True)
class QuantizedPage:
    """A page of quantized vectors. ``cells`` holds the cell indices and ``marks`` the per-dimension quantile edges."""

    ids: np.ndarray
    marks: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, vectors: VectorBatch, scale: int) -> QuantizedPage:
        """Quantize the vectors after converting each component x to ``floor(scale * x)``."""
        values = np.floor(scale * vectors.values)
        marks = np.sort(values, axis=0)[
            np.linspace(0, len(values) - 1, (1 << CELL_BITS) + 1).astype(int)
        ]
        cells = [
            np.searchsorted(edges[1:-1], column, "right")
            for edges, column in zip(marks.T, values.T)
        ]
        return cls(vectors.ids, marks, np.column_stack(cells).astype(np.uint8))

    @classmethod
    def read(
        cls, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, QuantizedPage]]:
        """Deserialize each row into a ``(page_id, page)`` pair."""
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids = np.frombuffer(row["ids"], np.int64)
            cells = np.frombuffer(row["cells"], np.uint8)
            marks = np.frombuffer(row["marks"]).reshape((1 << CELL_BITS) + 1, -1)
            yield row["page"], cls(ids, marks, cells.reshape(len(ids), -1))

    def stored(self, page_id: int) -> pa.RecordBatch:
        """Serialize the page as a single-row record batch."""
        return pa.record_batch(
            {
                "page": [page_id],
                **{name: [array.tobytes()] for name, array in vars(self).items()},
            }
        )

    def bounds(
        self, queries: VectorBatch, scale: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield lower and upper bounds on each query's distance to every vector, with NaN for the query's own id."""
        low, high = (
            np.take_along_axis(edges, self.cells, 0)
            for edges in (self.marks[:-1], self.marks[1:])
        )
        # Pad the radius by more than the floating-point rounding error.
        centre = (low + high) / 2
        radius = (high - low) / 2 + 1e-12 * np.maximum(-low, high)
        for start in range(0, len(queries.ids), _QUERIES_PER_SCAN):
            scaled_queries = np.floor(
                scale * queries.values[start : start + _QUERIES_PER_SCAN]
            )
            for query_id, distance, margin in zip(
                queries.ids[start:],
                -scaled_queries @ centre.T,
                np.abs(scaled_queries) @ radius.T,
            ):
                unbounded = ~np.isfinite(distance + margin)
                distance[unbounded], margin[unbounded] = 0, np.inf
                distance[self.ids == query_id] = np.nan
                yield distance - margin, distance + margin


def search_top_k_with_pruning(
    query: np.ndarray,
    candidates: VectorBatch,
    lower_bounds: np.ndarray,
    threshold: float,
    k: int,
    scale: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the top ``k`` ids and scores with a lower bound within ``threshold``, and the number of vectors scored."""
    pending = np.flatnonzero(lower_bounds <= threshold)
    pending = pending[np.argsort(lower_bounds[pending], kind="stable")]
    ids = candidates.ids[:0]
    scores = np.empty(0, np.int64)
    num_scored = 0
    while len(pending):
        batch_indices, pending = np.split(pending, [max(k, num_scored)])
        ids = np.concatenate([ids, candidates.ids[batch_indices]])
        scores = np.concatenate(
            [scores, _scores(candidates.values[batch_indices], query, scale)]
        )
        top_indices = top_k_indices(ids, scores, k)
        ids = ids[top_indices]
        scores = scores[top_indices]
        num_scored = num_scored + len(batch_indices)
        if len(ids) == k:
            pending = pending[
                : np.searchsorted(lower_bounds[pending], -scores[-1], "right")
            ]
    return ids, scores, num_scored


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = FIXED_POINT_SCALE,
    page_vectors: int = VECTORS_PER_PAGE,
    block_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each query's top ``k`` integer inner products, after converting each component x to ``floor(scale * x)``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has ``query_id``, ``rank``
    (1-based), ``vec_id`` and ``score``. All candidates are returned if there are fewer than ``k``, ties go to the
    smaller id, and a query never matches its own id. Rows with a null id, a null vector, or a null or non-finite
    component are dropped. All other rows are searched regardless of magnitude, and an error is raised only if a score
    in the result overflows 64 bits. Shorter vectors are zero-padded, and duplicate ids resolve to the maximum vector.
    If either input is empty, the result is empty.

    Queries are broadcast sequentially in blocks of about ``block_bytes``.
    """
    (vectors, vector_count, dim), (queries, query_count, query_dim) = (
        _deduplicate_vectors(vectors),
        _deduplicate_vectors(queries),
    )
    dim = max(dim, query_dim, 1)
    vectors = vectors.withColumn(
        "page", _hash_bucket(math.ceil(vector_count / page_vectors))
    )
    pages_df = _build_pages(vectors, dim, scale)

    def search_block(block_df: DataFrame) -> DataFrame:
        queries_bc = vectors.sparkSession.sparkContext.broadcast(
            VectorBatch.of(block_df.toArrow(), dim)
        )
        thresholds_bc = vectors.sparkSession.sparkContext.broadcast(
            _compute_kth_upper_bounds(pages_df, queries_bc, k, scale)
        )
        top_k_df = top_per_group(
            _refine_candidates(pages_df, vectors, queries_bc, thresholds_bc, k, scale),
            ["query_id"],
            order_by,
            k,
        )
        results_df = materialize(
            top_k_df.select("query_id", "rank", "vec_id", checked_score.alias("score")),
            "nearest",
        )
        queries_bc.destroy()
        thresholds_bc.destroy()
        return results_df

    order_by = [desc("score"), "vec_id"]
    checked_score = coalesce("score", raise_error(_OVERFLOW_MESSAGE))
    num_blocks = max(1, math.ceil(query_count * 8 * (dim + 1) / block_bytes))
    return reduce(
        DataFrame.union,
        (
            search_block(queries.filter(_hash_bucket(num_blocks) == block))
            for block in range(num_blocks)
        ),
    )


def _deduplicate_vectors(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return one valid vector per id, along with the row count and the maximum dimension."""
    deduped_df = materialize(
        filter_finite_vectors(df)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding")),
        "vectors",
    )
    count, dim = deduped_df.agg(F.count("*"), F.max(size("embedding"))).first()
    return (
        deduped_df.withColumn("embedding", col("embedding").cast("array<double>")),
        count,
        dim or 0,
    )


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(max(num_buckets, 1)))


def _build_pages(vectors: DataFrame, dim: int, scale: int) -> DataFrame:
    def quantize_page(rows: pa.Table) -> pa.Table:
        return pa.table(
            QuantizedPage.of(VectorBatch.of(rows, dim), scale).stored(
                rows["page"][0].as_py()
            )
        )

    return with_small_arrow_batches(
        materialize(
            vectors.groupBy("page").applyInArrow(quantize_page, _PAGE_SCHEMA),
            "approximations",
        )
    )


def _compute_kth_upper_bounds(
    pages_df: DataFrame, queries_bc: Broadcast, k: int, scale: int
) -> np.ndarray:
    """Return each query's k-th smallest upper bound, or infinity if it has fewer than ``k`` candidates."""

    def scan_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        smallest_bounds = np.full((len(queries_bc.value.ids), k), np.inf)
        for _, page in QuantizedPage.read(batches):
            for query_bounds, (_, upper) in zip(
                smallest_bounds, page.bounds(queries_bc.value, scale)
            ):
                query_bounds[:] = np.partition(
                    np.append(query_bounds, upper[upper < query_bounds[-1]]), k - 1
                )[:k]
        yield pa.record_batch(
            {
                "place": np.repeat(np.arange(len(smallest_bounds)), k),
                "upper": smallest_bounds.ravel(),
            }
        )

    ranked_df = top_per_group(
        pages_df.mapInArrow(scan_pages, "place bigint, upper double"),
        ["place"],
        ["upper"],
        k,
    )
    kth_bounds = ranked_df.filter(col("rank") == k).toArrow()
    thresholds = np.full(len(queries_bc.value.ids), np.inf)
    thresholds[kth_bounds["place"].to_numpy()] = kth_bounds["upper"].to_numpy()
    return thresholds


def _refine_candidates(
    pages_df: DataFrame,
    vectors: DataFrame,
    queries_bc: Broadcast,
    thresholds_bc: Broadcast,
    k: int,
    scale: int,
) -> DataFrame:
    """Return each query's top ``k`` candidates per page. Scores below the int64 range are null."""

    def prune_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page_id, page in QuantizedPage.read(batches):
            is_candidate = np.zeros(len(page.ids), bool)
            for threshold, (lower, _) in zip(
                thresholds_bc.value, page.bounds(queries_bc.value, scale)
            ):
                is_candidate |= lower <= threshold
            if is_candidate.any():
                pruned_page = QuantizedPage(
                    page.ids[is_candidate], page.marks, page.cells[is_candidate]
                )
                yield pruned_page.stored(page_id).append_column(
                    "wanted", pa.array([pruned_page.ids])
                )

    def score_page(page_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        [(_, page)], queries, results = (
            QuantizedPage.read(page_table.to_batches()),
            queries_bc.value,
            [],
        )
        candidates = VectorBatch.of(vector_table, queries.values.shape[1])
        for i, (lower, _) in enumerate(page.bounds(queries, scale)):
            ids, scores, _ = search_top_k_with_pruning(
                queries.values[i], candidates, lower, thresholds_bc.value[i], k, scale
            )
            if scores.max(initial=0) >= 1 << 63:
                raise OverflowError(_OVERFLOW_MESSAGE)
            results += [
                (queries.ids[i], vec_id, score if score >= -1 << 63 else None)
                for vec_id, score in zip(ids, scores)
            ]
        return pa.table(
            [pa.array(column, pa.int64()) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )

    pruned_df = materialize(
        pages_df.mapInArrow(prune_pages, f"{_PAGE_SCHEMA}, wanted array<bigint>"),
        "survivors",
    )
    candidates_df = vectors.join(
        pruned_df.select(explode("wanted").alias("vec_id")), "vec_id", "left_semi"
    )
    return (
        pruned_df.drop("wanted")
        .groupBy("page")
        .cogroup(candidates_df.groupBy("page"))
        .applyInArrow(score_page, _RESULT_SCHEMA)
    )


def _scores(vectors: np.ndarray, query: np.ndarray, scale: int) -> np.ndarray:
    """Compute exact scores, using int64 when no sum can overflow and arbitrary-precision integers otherwise."""
    stacked = np.vstack([query, vectors])
    scaled = np.floor(scale * stacked)
    if np.abs(scaled).max() < math.sqrt(2**62 / len(query)):
        integers = scaled.astype(np.int64)
    else:
        integers = np.frompyfunc(lambda x: math.floor(scale * Fraction(x)), 1, 1)(
            stacked
        )
    return integers[1:] @ integers[0]
