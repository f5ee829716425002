"""Find groups of near-duplicate embeddings within each label.

Exact duplicates are collapsed to one vector and a count, and each distinct vector is stored with its binary code.
Codes are compared in bounded-size tiles: a small label is a single bucket, a large label is partitioned with
random-hyperplane LSH over several hash tables, and oversized buckets are split into blocks. Confidence bounds on the
estimated cosine similarity prune nearly all pairs. Full vectors are fetched only to verify the remaining candidates.

Pairs are never shuffled: each tile emits one row per linked vector, with its link count and tile-local component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from commentlens.llm.batches import lengths_to_offsets, concat_ranges
from commentlens.llm.binary_codes import (
    CODE_FIELDS,
    RandomRotation,
    may_reach_threshold,
    rescale_vectors,
)
from commentlens.llm.components import connected_components
from commentlens.llm.vectors import VectorBatch, is_finite
from commentlens.llm.workers import with_small_arrow_batches
from commentlens.operators.common import join_lookup_by_size
from commentlens.session import materialize

# Salting spreads the exact duplicates of a vector over up to this many tasks to limit join skew.
_NUM_SALTS = 1024

_MAX_BUCKET_BITS = 30
_BUCKET_KEYS = ["label", "table", "bucket"]
_TILE_KEYS = [*_BUCKET_KEYS, "low", "high"]


@dataclass(frozen=True)
class LinkingConfig:
    """Similarity threshold and partitioning settings for the near-duplicate search.

    A pair at exactly ``min_cosine`` is missed with probability at most ``miss_chance``, regardless of input size;
    more similar pairs are missed far less often. Each task holds two blocks of about ``block_vectors`` vectors.
    ``row_cost`` is the cost of shuffling one code, in cosine estimates, and controls how finely a label is bucketed.
    """

    min_cosine: float = 0.93
    miss_chance: float = 1e-4
    block_vectors: int = 2_048
    row_cost: float = 1_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine < 1 and 0 < self.miss_chance < 1):
            raise ValueError("min_cosine and miss_chance must lie between 0 and 1")

    @property
    def bound_miss_chance(self) -> float:
        """The share of ``miss_chance`` allocated to the confidence bounds. LSH bucketing may use the rest."""
        return self.miss_chance / 100

    def tables(self, bits: int) -> int:
        """Return how many hash tables of ``bits`` hyperplanes are needed for a similar pair to collide in one."""
        collision_prob = (1 - math.acos(self.min_cosine) / math.pi) ** bits
        return (
            math.ceil(
                math.log(self.miss_chance - self.bound_miss_chance)
                / math.log1p(-collision_prob)
            )
            if bits
            else 1
        )

    def bucket_bits(self, num_vectors: int) -> int:
        """Return the number of hyperplanes per table that minimizes the cost for a label of this size."""
        return min(
            range(_MAX_BUCKET_BITS + 1),
            key=lambda n: self.tables(n) * (num_vectors / 2**n + self.row_cost),
        )


def embedding_duplicate_groups(
    vectors: DataFrame, config: LinkingConfig = LinkingConfig()
) -> DataFrame:
    """Return one row per ``vec_id`` with its ``n_links``, ``component_id`` and ``kept`` flag.

    Two rows are linked if they share a ``label`` and the cosine similarity of their ``embedding`` values, in double
    precision, is at least ``min_cosine``. Pairs below the threshold are never linked. ``component_id`` is the
    smallest id in the connected component, and the row with that id is kept.

    A row is never linked if its label is null, or its vector is null, empty, all zeros or has a null or non-finite
    element. Shorter vectors are zero-padded. Duplicate ids resolve to the maximum (label, vector), rows with a null
    id are dropped, and other columns are ignored. Empty input produces an empty result.
    """
    prepared_df = materialize(_prepare_vectors(vectors), "vectors")
    distinct_df = (
        prepared_df.filter(col("digest").isNotNull())
        .groupBy("label", "digest")
        .agg(
            F.min("vec_id").alias("vec_id"),
            count("*").alias("copies"),
            collect_set("salt").alias("salts"),
        )
    )
    distinct_df = materialize(distinct_df, "distinct-vectors")
    embeddings_df = prepared_df.select("vec_id", "embedding")
    encoded_df = materialize(
        _encode_and_bucket(distinct_df, embeddings_df, config), "codes"
    )

    candidates_by_tile = (
        find_candidates_by_tile(encoded_df, config)
        .join(embeddings_df, "vec_id")
        .groupBy(*_TILE_KEYS)
    )
    links_df = candidates_by_tile.applyInArrow(
        lambda tile: _link_tile(tile, config),
        "doc_id bigint, other bigint, links bigint",
    )
    links_df = materialize(links_df, "tile-links")
    matches_df = links_df.groupBy("doc_id").agg(F.sum("links").alias("links"))
    matches_df = matches_df.join(
        connected_components(links_df), "doc_id", "left"
    ).withColumnRenamed("doc_id", "vec_id")

    assignments_df = distinct_df.join(matches_df, "vec_id", "left").select(
        "digest",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
        explode("salts").alias("salt"),
    )
    component_id = coalesce("component_id", "vec_id")
    return prepared_df.join(
        assignments_df.filter("n_links > 0"), ["digest", "salt"], "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def find_candidates_by_tile(encoded_df: DataFrame, config: LinkingConfig) -> DataFrame:
    """Return each tile's encoded rows that belong to at least one pair the confidence bounds cannot prune."""
    bucketed_df = encoded_df.select("*", posexplode("buckets").alias("table", "bucket"))
    block_counts_df = bucketed_df.groupBy(*_BUCKET_KEYS).agg(
        ceil(count("*") / config.block_vectors).alias("blocks")
    )
    oversized_buckets_df = materialize(
        block_counts_df.filter("blocks > 1"), "crowded-buckets"
    )
    num_blocks = coalesce("blocks", lit(1))
    tiles_df = (
        join_lookup_by_size(
            bucketed_df, oversized_buckets_df, _BUCKET_KEYS, col("vec_id"), "left"
        )
        .withColumns(
            {
                "block": pmod(xxhash64("vec_id"), num_blocks),
                "earlier": F.slice("buckets", 1, "table"),
            }
        )
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("buckets", "blocks", "partner")
    )

    def filter_candidates(tile: pa.Table) -> pa.Table:
        left, right, candidate_mask = _find_candidate_pairs(tile, config)
        return tile.take(
            np.union1d(
                left[candidate_mask.any(axis=1)], right[candidate_mask.any(axis=0)]
            )
        )

    return tiles_df.groupBy(*_TILE_KEYS).applyInArrow(
        filter_candidates, tiles_df.schema
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by id and give each valid row a ``digest`` that its exact duplicates share."""
    is_finite_nonzero = is_finite("embedding") & exists("embedding", lambda x: x != 0)
    valid_vector = when(
        col("label").isNotNull() & is_finite_nonzero, struct("label", "embedding")
    )
    keyed_df = vectors.select(
        col("vec_id").cast("long"), valid_vector.alias("vector")
    ).dropna(subset="vec_id")
    return (
        keyed_df.groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .select(
            "vec_id",
            "vector.*",
            unhex(sha2(to_json("vector"), 256)).alias("digest"),
            pmod(F.hash("vec_id"), lit(_NUM_SALTS)).alias("salt"),
        )
    )


def _encode_and_bucket(
    distinct_df: DataFrame, embeddings_df: DataFrame, config: LinkingConfig
) -> DataFrame:
    """Compute each distinct vector's binary code and its bucket in each of its label's hash tables."""
    dim = embeddings_df.agg(F.max(array_size("embedding"))).first()[0] or 1
    label_sizes_df = materialize(
        distinct_df.groupBy("label").agg(count("*").alias("label_size")), "label-sizes"
    )
    with_sizes_df = join_lookup_by_size(
        distinct_df.select("vec_id", "label", "copies"),
        label_sizes_df,
        ["label"],
        col("vec_id"),
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation = RandomRotation(dim, config.seed)
        for batch in batches:
            rows = pa.table(batch).sort_by("vec_id")
            values = VectorBatch.of(rows, dim).values
            buckets = _buckets(
                rescale_vectors(values), rows["label_size"].to_numpy(), config
            )
            passthrough = {name: rows[name] for name in ("vec_id", "label", "copies")}
            yield from pa.table(
                {**passthrough, **rotation.encode(values), "buckets": buckets}
            ).to_batches()

    label_type = distinct_df.schema["label"].dataType.simpleString()
    schema = f"vec_id bigint, label {label_type}, copies bigint, {CODE_FIELDS}, buckets array<int>"
    return (
        with_small_arrow_batches(with_sizes_df)
        .join(embeddings_df, "vec_id")
        .mapInArrow(encode, schema)
    )


def _buckets(
    values: np.ndarray, label_sizes: np.ndarray, config: LinkingConfig
) -> pa.Array:
    unique_sizes, size_indices = np.unique(label_sizes, return_inverse=True)
    bits_per_size = [config.bucket_bits(size) for size in unique_sizes.tolist()]
    offsets = lengths_to_offsets(
        np.array([config.tables(bits) for bits in bits_per_size])[size_indices]
    )
    buckets = np.zeros(offsets[-1], np.int32)
    for bits in set(bits_per_size) - {0}:
        rows = np.flatnonzero(np.array(bits_per_size)[size_indices] == bits)
        num_tables = config.tables(bits)
        hyperplanes = np.random.default_rng([config.seed, bits]).standard_normal(
            (num_tables, values.shape[1], bits)
        )
        row_values, bit_weights = values[rows], 1 << np.arange(bits)
        bucket_ids = np.column_stack(
            [(row_values @ normals > 0) @ bit_weights for normals in hyperplanes]
        )
        buckets[concat_ranges(offsets[rows], np.full(len(rows), num_tables))] = (
            bucket_ids.ravel()
        )
    return pa.ListArray.from_arrays(offsets, buckets)


def _find_candidate_pairs(
    tile: pa.Table, config: LinkingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tile's left and right row indices, and a mask of the pairs that need an exact cosine check.

    A pair is assigned to the first hash table in which it collides, so it is counted only once.
    """
    block_ids = tile["block"].to_numpy()
    ids = tile["vec_id"].to_numpy()
    low, high, table_index = (
        tile[name][0].as_py() for name in ("low", "high", "table")
    )
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)
    if not (len(left) and len(right)):
        return left, right, np.zeros((len(left), len(right)), bool)
    candidate_mask = may_reach_threshold(
        tile.take(left), tile.take(right), config.min_cosine, config.bound_miss_chance
    )
    if low == high:
        candidate_mask &= ids[:, None] < ids
    row_mask = candidate_mask.any(axis=1)
    column_mask = candidate_mask.any(axis=0)
    left = left[row_mask]
    right = right[column_mask]
    candidate_mask = candidate_mask[row_mask][:, column_mask]
    for buckets in (
        tile["earlier"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tile), table_index)
        .T
    ):
        candidate_mask &= buckets[left, None] != buckets[right]
    return left, right, candidate_mask


def _link_tile(tile: pa.Table, config: LinkingConfig) -> pa.Table:
    """Return each linked vector's neighbor count, including their copies, and its tile-local component's minimum id."""
    tile = tile.sort_by("vec_id")
    left, right, candidate_mask = _find_candidate_pairs(tile, config)
    vectors = VectorBatch.of(
        tile, tile["embedding"].combine_chunks().value_lengths().to_numpy().max()
    )
    values = rescale_vectors(vectors.values)
    copies = tile["copies"].to_numpy()
    norms = np.linalg.norm(values, axis=1)
    link_counts = np.zeros(len(tile), np.int64)
    components = np.arange(len(tile))
    for row, is_candidate in zip(left, candidate_mask):
        neighbors = right[is_candidate]
        neighbors = neighbors[
            values[neighbors] @ values[row] / (norms[neighbors] * norms[row])
            >= config.min_cosine
        ]
        link_counts[row] += copies[neighbors].sum()
        link_counts[neighbors] += copies[row]
        to_merge = np.append(components[neighbors], components[row])
        if to_merge.min() < to_merge.max():
            components[np.isin(components, to_merge)] = to_merge.min()
    return pa.table(
        {"doc_id": vectors.ids, "other": vectors.ids[components], "links": link_counts}
    ).filter(link_counts > 0)
