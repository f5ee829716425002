"""Approximate nearest-neighbour search using cross-polytope LSH, implemented as a join of probes with buckets.

Each vector is hashed once into an index materialised in the shared folder. The number of hashes concatenated per
table grows with the vector count, so buckets stay small and each query scans a shrinking fraction of the vectors.
Adjacent buckets form a segment, and the join is keyed on table and segment. A query is shuffled only to the segments
it probes, where its candidates are reranked by exact inner product. Skewed segments are split into bounded-size parts.

The probe count needed for a given recall depends on the data, so it is calibrated: a sample of queries is searched by
brute force, and the smallest probe count that would have found enough of their true neighbours is used.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    dense_rank,
    desc,
    exists,
    explode,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from commentlens.llm.batches import lengths_to_offsets, concat_ranges
from commentlens.llm.cross_polytopes import CrossPolytopeHasher
from commentlens.llm.vectors import VectorBatch, top_k_indices, filter_finite_vectors
from commentlens.llm.workers import with_small_arrow_batches
from commentlens.operators.common import join_lookup_by_size, top_per_group
from commentlens.session import materialize

NUM_HASH_TABLES = 8
TARGET_RECALL = 0.97
SAMPLE_QUERIES = 128

# Upper bounds on the average number of vectors per bucket and per segment.
VECTORS_PER_BUCKET = 8
VECTORS_PER_SEGMENT = 32_768

# Approximate maximum number of queries that a task holds in memory alongside one segment.
QUERIES_PER_BLOCK = 16_384

_QUERY_BATCH_SIZE = 256
_SEGMENT_KEYS = ["table", "segment"]
_TASK_KEYS = [*_SEGMENT_KEYS, "part", "block"]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ProbeCalibration:
    """The number of corners to probe per hash, and the resulting recall on the sample relative to brute force."""

    probes: int
    recall: float


class CrossPolytopeIndex:
    """A reusable LSH index over ``vectors`` for maximum inner product search.

    Vectors and queries need ``vec_id`` and ``embedding``; other columns are ignored. Rows are dropped if the id is
    null or the vector is null, zero, or has a null or non-finite component. Shorter vectors are zero-padded, and
    duplicate ids keep the greatest vector. A search shuffles each vector once per table and per ``block_queries``
    queries that probe its segment in that table. Fewer ``tables`` mean less shuffle but more candidates to rerank.
    """

    def __init__(
        self,
        vectors: DataFrame,
        tables: int = NUM_HASH_TABLES,
        segment_vectors: int = VECTORS_PER_SEGMENT,
        block_queries: int = QUERIES_PER_BLOCK,
    ) -> None:
        count, width = (
            filter_finite_vectors(vectors)
            .agg(F.count("*"), F.max(size("embedding")))
            .first()
        )
        self.hashes = CrossPolytopeHasher(
            width or 1, tables, count // VECTORS_PER_BUCKET
        )
        self._part_vectors = 2 * segment_vectors
        self._block_queries = block_queries
        # A cell groups the buckets that differ only in the last hash. A segment is a contiguous range of whole cells.
        num_cells = self.hashes.corners ** (self.hashes.depth - 1)
        num_segments = max(1, -(-count // segment_vectors))
        self._segment_cells = -(-num_cells // num_segments)
        valid_df = _filter_valid_vectors(vectors)
        schema = valid_df.withColumn("buckets", lit(None).cast("array<bigint>")).schema
        self._rows = materialize(
            valid_df.mapInArrow(partial(_assign_buckets, hashes=self.hashes), schema),
            "hashed-vectors",
        )

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = TARGET_RECALL,
        sample_queries: int = SAMPLE_QUERIES,
    ) -> ProbeCalibration:
        """Find the smallest probe count that reaches ``target_recall`` on ``sample_queries`` hash-sampled queries."""
        sample_table = (
            _filter_valid_vectors(queries)
            .orderBy(xxhash64("vec_id"), "vec_id")
            .limit(sample_queries)
            .toArrow()
        )
        if not len(sample_table):
            return ProbeCalibration(1, 1.0)
        sample = _to_padded_vectors(sample_table, self.hashes.width)
        schema = "query_id bigint, vec_id bigint, score double, buckets array<bigint>"
        batch_top_k_df = self._rows.mapInArrow(
            partial(_scan, sample=sample, k=k), schema
        )
        ground_truth = top_per_group(
            batch_top_k_df, ["query_id"], [desc("score"), "vec_id"], k
        ).toArrow()
        if not len(ground_truth):
            return ProbeCalibration(1, 1.0)

        query_ids = ground_truth["query_id"].to_numpy()
        buckets = np.stack(ground_truth["buckets"].to_numpy())
        queries_with_ids = zip(sample.ids, _replace_zero_queries(sample.values))
        required_probes = np.concatenate(
            [
                self.hashes.probes_needed(query, buckets[query_ids == query_id])
                for query_id, query in queries_with_ids
            ]
        )
        probes = int(np.quantile(required_probes, target_recall, method="higher"))
        return ProbeCalibration(probes, float((required_probes <= probes).mean()))

    def nearest(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score`` for the top ``k`` neighbours found.

        Ties go to the smaller id, and a query never matches its own id. Queries with fewer than ``k`` results are
        retried with twice the probes until they have enough or every bucket has been probed.
        """
        if probes < 1:
            raise ValueError("a query probes at least one corner of each hash")
        # A neighbour found in several tables produces duplicate rows, which share a dense rank.
        rank = dense_rank().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        candidates_df = self.visits(queries, k, probes).select(
            "query_id", inline(arrays_zip("vec_id", "score"))
        )
        top_k_df = (
            candidates_df.select("query_id", rank.alias("rank"), "vec_id", "score")
            .filter(col("rank") <= k)
            .distinct()
        )
        neighbours_df = materialize(top_k_df, "neighbours")

        complete_ids_df = neighbours_df.filter(col("rank") == k).select("query_id")
        retry_df = _filter_valid_vectors(queries).join(
            complete_ids_df.toDF("vec_id"), "vec_id", "left_anti"
        )
        if probes >= self.hashes.corners or retry_df.isEmpty():
            return neighbours_df
        return neighbours_df.join(complete_ids_df, "query_id", "left_semi").unionByName(
            self.nearest(retry_df, k, 2 * probes)
        )

    def visits(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Return one row per query and task it is routed to, with the candidate count (``ranked``) and top ``k``."""
        queries_df = _filter_valid_vectors(queries)
        embedding_type = queries_df.schema["embedding"].dataType.simpleString()
        schema = f"vec_id bigint, embedding {embedding_type}, table int, segment bigint, cells array<bigint>, last array<int>"
        route_fn = partial(
            _route_queries,
            hashes=self.hashes,
            probes=probes,
            segment_cells=self._segment_cells,
        )
        probes_df = materialize(queries_df.mapInArrow(route_fn, schema), "probes")
        index_df = self._rows.select(
            "vec_id", "embedding", posexplode("buckets").alias("table", "bucket")
        )
        index_df = index_df.withColumn(
            "segment", expr(f"bucket div {self._segment_cells * self.hashes.corners}")
        )

        part_counts_df = index_df.groupBy(*_SEGMENT_KEYS).agg(
            ceil(F.count("*") / self._part_vectors).alias("parts")
        )
        block_counts_df = probes_df.groupBy(*_SEGMENT_KEYS).agg(
            ceil(F.count("*") / self._block_queries).alias("blocks")
        )
        splits_df = materialize(
            part_counts_df.join(block_counts_df, _SEGMENT_KEYS), "segments"
        )
        num_tasks = splits_df.agg(F.sum(col("parts") * col("blocks"))).first()[0] or 1

        def salt_and_group(df: DataFrame, salt_col: str, replica_col: str):
            with_splits_df = join_lookup_by_size(
                df, splits_df, _SEGMENT_KEYS, col("vec_id")
            )
            salted_df = with_splits_df.withColumn(
                salt_col, pmod(xxhash64("vec_id"), col(f"{salt_col}s"))
            )
            replicated_df = salted_df.withColumn(
                replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1))
            )
            return (
                replicated_df.drop("parts", "blocks")
                .repartition(num_tasks, *_TASK_KEYS)
                .groupBy(*_TASK_KEYS)
            )

        hashes = self.hashes
        return (
            salt_and_group(probes_df, "block", "part")
            .cogroup(salt_and_group(index_df, "part", "block"))
            .applyInArrow(
                lambda query_block, index_part: _rerank(
                    query_block, index_part, hashes, k
                ),
                "query_id bigint, ranked bigint, vec_id array<bigint>, score array<double>",
            )
        )


def approximate_top_k(
    vectors: DataFrame, queries: DataFrame, k: int, target_recall: float = TARGET_RECALL
) -> DataFrame:
    """Build, calibrate and search a ``CrossPolytopeIndex``. The result is empty if either input is empty."""
    index = CrossPolytopeIndex(vectors)
    calibration = index.calibrate(queries, k, target_recall)
    log.info(
        "%d probes give the sample a recall of %.3f",
        calibration.probes,
        calibration.recall,
    )
    return index.nearest(queries, k, calibration.probes)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    nonzero_df = filter_finite_vectors(with_small_arrow_batches(df)).filter(
        exists("embedding", lambda x: x != 0)
    )
    return nonzero_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _to_padded_vectors(rows: pa.Table, width: int) -> VectorBatch:
    """Convert to float64, padded or truncated to ``width``. Truncated query components would only multiply zeros."""
    padded = VectorBatch.of(
        rows,
        max(width, rows["embedding"].combine_chunks().value_lengths().to_numpy().max()),
    )
    return VectorBatch(padded.ids, padded.values[:, :width].astype(float))


def _replace_zero_queries(queries: np.ndarray) -> np.ndarray:
    """Replace zero queries with ones. They are orthogonal to every indexed vector, so any direction works."""
    return np.where(queries.any(axis=1, keepdims=True), queries, 1.0)


def _to_list_array(rows: list[np.ndarray] | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) for row in rows]), np.concatenate(rows)
    )


def _assign_buckets(
    batches: Iterable[pa.RecordBatch], hashes: CrossPolytopeHasher
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = pa.table(batch).sort_by("vec_id")
        buckets = hashes.buckets(_to_padded_vectors(rows, hashes.width).values)
        yield from rows.append_column("buckets", _to_list_array(buckets)).to_batches()


def _top_k_candidates(
    query: np.ndarray, vectors: VectorBatch, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    # Sum row by row so that identical vectors get identical scores regardless of their position.
    scores = np.einsum("ij,j->i", vectors.values.take(candidates, axis=0), query)
    top_indices = top_k_indices(vectors.ids[candidates], scores, k)
    return candidates[top_indices], scores[top_indices]


def _scan(
    batches: Iterable[pa.RecordBatch], sample: VectorBatch, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the exact top ``k`` neighbours of each sample query within each batch, with their buckets."""
    for batch in batches:
        rows = pa.table(batch).sort_by("vec_id")
        vectors = _to_padded_vectors(rows, sample.values.shape[1])
        queries_with_ids = zip(sample.ids, sample.values)
        top_indices, scores = zip(
            *(
                _top_k_candidates(
                    query, vectors, np.flatnonzero(vectors.ids != query_id), k
                )
                for query_id, query in queries_with_ids
            )
        )
        query_ids = np.repeat(sample.ids, [len(indices) for indices in top_indices])
        top_rows = rows.take(np.concatenate(top_indices))
        neighbours = {
            "query_id": query_ids,
            "vec_id": top_rows["vec_id"],
            "score": np.concatenate(scores),
        }
        yield from pa.table({**neighbours, "buckets": top_rows["buckets"]}).to_batches()


def _route_queries(
    batches: Iterable[pa.RecordBatch],
    hashes: CrossPolytopeHasher,
    probes: int,
    segment_cells: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and probed segment, with the probed ``cells`` and corners of the ``last`` hash."""
    cells_per_table = min(probes, hashes.corners) ** (hashes.depth - 1)
    chunk_size = max(1, min(_QUERY_BATCH_SIZE, QUERIES_PER_BLOCK // cells_per_table))
    for chunk in (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        rows = pa.table(chunk).sort_by("vec_id")
        corners = hashes.nearest_corners(
            _replace_zero_queries(_to_padded_vectors(rows, hashes.width).values), probes
        )
        cells = np.zeros((*corners.shape[:2], 1), np.int64)
        for level in range(hashes.depth - 1):
            cells = cells[..., None] * hashes.corners + np.sort(
                corners[:, :, level, None, :]
            )
            cells = cells.reshape(*corners.shape[:2], -1)
        segments = cells // segment_cells
        is_segment_start = np.diff(segments, prepend=-1) > 0
        query_indices, table_indices, _ = np.nonzero(is_segment_start)
        routes = {
            "vec_id": rows["vec_id"].take(query_indices),
            "embedding": rows["embedding"].take(query_indices),
            "table": table_indices.astype(np.int32),
            "segment": segments[is_segment_start],
            "cells": pa.ListArray.from_arrays(
                np.append(np.flatnonzero(is_segment_start), cells.size), cells.ravel()
            ),
            "last": _to_list_array(
                corners[query_indices, table_indices, -1].astype(np.int32)
            ),
        }
        yield from pa.table(routes).to_batches()


def _rerank(
    query_block: pa.Table, index_part: pa.Table, hashes: CrossPolytopeHasher, k: int
) -> pa.Table:
    """For each query in the block, rank the vectors in its probed buckets within this part of a segment."""
    ids_type = pa.list_(pa.int64())
    scores_type = pa.list_(pa.float64())
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "ranked": pa.int64(),
            "vec_id": ids_type,
            "score": scores_type,
        }
    )
    if not (len(query_block) and len(index_part)):
        return schema.empty_table()
    query_block = query_block.sort_by("vec_id")
    index_part = index_part.sort_by("vec_id")
    queries = _to_padded_vectors(query_block, hashes.width)
    vectors = _to_padded_vectors(index_part, hashes.width)
    bucket_order = np.argsort(index_part["bucket"].to_numpy())
    vectors = VectorBatch(vectors.ids[bucket_order], vectors.values[bucket_order])
    bucket_ids, bucket_sizes = np.unique(
        index_part["bucket"].to_numpy(), return_counts=True
    )
    bucket_offsets = lengths_to_offsets(bucket_sizes)
    results = []
    for query_id, query, cells, last_corners in zip(
        queries.ids,
        queries.values,
        query_block["cells"].to_numpy(),
        query_block["last"].to_numpy(),
    ):
        probed_buckets = (
            cells[:, None] * hashes.corners + np.sort(last_corners)
        ).ravel()
        bucket_indices = np.searchsorted(bucket_ids[:-1], probed_buckets)
        bucket_indices = bucket_indices[bucket_ids[bucket_indices] == probed_buckets]
        candidates = concat_ranges(
            bucket_offsets[bucket_indices], bucket_sizes[bucket_indices]
        )
        top_indices, top_scores = _top_k_candidates(
            query, vectors, candidates[vectors.ids[candidates] != query_id], k
        )
        results.append((len(candidates), vectors.ids[top_indices], top_scores))
    candidate_counts, neighbour_ids, neighbour_scores = zip(*results)
    return pa.table(
        [
            queries.ids,
            np.array(candidate_counts),
            _to_list_array(neighbour_ids),
            _to_list_array(neighbour_scores),
        ],
        schema=schema,
    )
