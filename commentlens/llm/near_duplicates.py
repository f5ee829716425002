"""Near-duplicate document detection with an LSH forest (Bawa, Condie and Ganesan, 2005).

1. Documents with identical shingle sets are linked, and only one representative continues to the next steps.
2. Each tree sorts the MinHash signatures, starting at a different position. Documents that share the first
   ``ROOT_DEPTH`` values form a region (an LSH bucket). A document's candidates are the neighbor with the longest
   common prefix in any tree, however dense the region is, and the smallest id in its regions.
3. Candidate pairs are verified on their full shingle sets, and the links are merged into connected components.
4. A region that still spans several components may contain a missed link. Its documents are compared exactly, using
   prefix filtering (Xiao et al., 2008) on the shingles shared between components. When no shingle is rare, as in
   templated text, parity bitmaps (Sandes et al., 2020) prune pairs during the join, before any set is fetched.

A group of any size therefore costs about two comparisons per member. A link is missed only if its documents share
no region, which has a probability below ``MISS_PROBABILITY``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_zip,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
    to_json,
)

from commentlens.llm.batches import lengths_to_offsets, iter_row_slices, mix64
from commentlens.llm.components import connected_components, with_components
from commentlens.llm.shingles import MinHasher, iter_shingle_sets
from commentlens.llm.workers import select_id_and_text
from commentlens.operators.common import KEY_ROW_BYTES, broadcast_if_small, join_lookup
from commentlens.session import materialize

SIMILARITY_PERCENT = 80
WORDS_PER_SHINGLE = 5
MISS_PROBABILITY = 1e-6

# Number of full MinHash values in a region key. Deeper tree levels use one byte from each of the following values.
ROOT_DEPTH = 5
_BRANCH_DEPTH = 8

# A bitmap is stored as 64-bit fields. It can distinguish sets of up to about twice as many shingles as it has bits.
_BITMAP_FIELDS = [f"bits_{number}" for number in range(16)]


def near_duplicate_groups(
    docs: DataFrame,
    similarity_percent: int = SIMILARITY_PERCENT,
    words_per_shingle: int = WORDS_PER_SHINGLE,
) -> DataFrame:
    """Group documents into connected components, linking those whose Jaccard similarity meets the threshold.

    Returns one row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
    component) and ``kept`` (whether that is the row's own id). A text that is null or has no words has no shingles
    and no links. A row with a null id is never linked and always kept; rows with the same id share their links.
    Other columns are ignored, and empty input produces empty output. Each text is shingled whole, which takes about
    20 times its size in task memory.
    """
    if not 0 < similarity_percent <= 100:
        raise ValueError("the similarity is a percentage above 0")
    texts = select_id_and_text(docs)
    sketches = materialize(
        _compute_sketches(texts, words_per_shingle, _get_num_trees(similarity_percent)),
        "sketches",
    )
    eligible = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))

    exact_duplicates = materialize(
        _find_exact_duplicates(eligible.select("fingerprint", "doc_id")), "copies"
    )
    deduplicated = eligible.join(
        _maybe_broadcast(exact_duplicates.drop("other"), row_bytes=64),
        ["fingerprint", "doc_id"],
        "left_anti",
    )

    members = materialize(_find_shared_regions(deduplicated), "regions")
    member_texts = texts.join(
        _maybe_broadcast(materialize(members.select("doc_id").distinct(), "ids")),
        "doc_id",
        "left_semi",
    )
    sets = materialize(_build_shingle_sets(member_texts, words_per_shingle), "shingles")
    links = _confirmed(_forest_candidates(members), sets, similarity_percent)
    components = connected_components(
        links.unionByName(exact_duplicates.drop("fingerprint"))
    )

    unresolved_docs = _filter_multi_component_regions(
        with_components(members, components)
    )
    unresolved_sets = sets.join(
        _maybe_broadcast(materialize(unresolved_docs, "ids"), row_bytes=24), "doc_id"
    )
    missed_links = materialize(
        _confirmed(
            _find_candidate_pairs(unresolved_sets, similarity_percent),
            sets,
            similarity_percent,
        ),
        "links",
    )
    if not missed_links.isEmpty():
        components = connected_components(
            missed_links.unionByName(
                components.withColumnRenamed("component_id", "other")
            )
        )

    grouped = with_components(sketches.select("doc_id", "n_shingles"), components)
    return grouped.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame,
    similarity_percent: int = SIMILARITY_PERCENT,
    words_per_shingle: int = WORDS_PER_SHINGLE,
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, with all their columns.

    Rows with the same id are deduplicated by keeping the longest text. Ties are broken by the lexicographically
    greatest text, then by the greatest JSON representation of the row.
    """
    groups = near_duplicate_groups(docs, similarity_percent, words_per_shingle).filter(
        col("doc_id").isNotNull()
    )
    id_stats = groups.groupBy("doc_id").agg(
        F.min("kept").alias("kept"), count("*").alias("n")
    )
    flagged_ids = materialize(id_stats.filter("not kept or n > 1"), "ids")
    unique_docs = docs.join(
        _maybe_broadcast(flagged_ids.select("doc_id")), "doc_id", "left_anti"
    ).select(docs["*"])
    duplicate_ids = flagged_ids.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicate_rows = docs.select("doc_id", struct("*").alias("row")).join(
        _maybe_broadcast(duplicate_ids), "doc_id", "left_semi"
    )
    longest_row = max_by("row", struct(length("row.text"), "row.text", to_json("row")))
    return unique_docs.union(
        duplicate_rows.groupBy("doc_id").agg(longest_row.alias("row")).select("row.*")
    )


def _maybe_broadcast(rows: DataFrame, row_bytes: int = KEY_ROW_BYTES) -> DataFrame:
    return broadcast_if_small(rows, rows.count() * row_bytes)


def _get_num_trees(similarity_percent: int) -> int:
    miss_prob_per_tree = 1 - (similarity_percent / 100) ** ROOT_DEPTH
    return max(
        3,
        math.ceil(math.log(MISS_PROBABILITY) / math.log(max(miss_prob_per_tree, 1e-9))),
    )


def _compute_sketches(
    texts: DataFrame, words_per_shingle: int, n_trees: int
) -> DataFrame:
    """Compute each document's shingle count, shingle set fingerprint, and region and branch keys in every tree."""
    hasher = MinHasher(n_trees * ROOT_DEPTH)
    branch_idx = (
        np.arange(1, n_trees + 1)[:, None] * ROOT_DEPTH + np.arange(_BRANCH_DEPTH)
    ) % (n_trees * ROOT_DEPTH)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_row_slices(batches):
            sets = list(iter_shingle_sets(rows["text"], words_per_shingle))
            signatures = np.stack([hasher.signature(shingles) for shingles in sets])
            regions = np.tile(np.arange(n_trees, dtype=np.uint64), (len(sets), 1))
            for depth in range(ROOT_DEPTH):
                regions = mix64(
                    regions ^ signatures[:, depth::ROOT_DEPTH].astype(np.uint64) << 32
                )
            branches = (
                np.ascontiguousarray(signatures.astype(np.uint8)[:, branch_idx])
                .view(">i8")
                .astype(np.int64)
            )
            offsets = np.arange(len(sets) + 1, dtype=np.int32) * n_trees
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "region": pa.ListArray.from_arrays(
                        offsets, regions.view(np.int64).ravel()
                    ),
                    "branch": pa.ListArray.from_arrays(offsets, branches.ravel()),
                }
            )

    schema = "doc_id long, n_shingles long, fingerprint binary, region array<long>, branch array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return documents that share a fingerprint with a smaller id, with the smallest such id as ``other``."""
    groups = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("other"), count("*").alias("n")
    )
    duplicate_groups = groups.filter("n > 1").drop("n")
    return join_lookup(sketches, duplicate_groups, ["fingerprint"], "inner").filter(
        "doc_id != other"
    )


def _build_shingle_sets(texts: DataFrame, words_per_shingle: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_row_slices(batches):
            sets = list(iter_shingle_sets(rows["text"], words_per_shingle))
            offsets = lengths_to_offsets([len(shingles) for shingles in sets])
            values = np.concatenate(sets).view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "shingles": pa.ListArray.from_arrays(offsets, values),
                }
            )

    sets = texts.mapInArrow(shingle_batches, "doc_id long, shingles array<long>")
    return sets.withColumn("row", monotonically_increasing_id())


def _find_shared_regions(sketches: DataFrame) -> DataFrame:
    """Return one row per document and tree for regions with multiple ids, with the smallest id as ``leader``."""
    leaves = sketches.select("doc_id", inline(arrays_zip("region", "branch")))
    regions = leaves.groupBy("region").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    return join_lookup(
        leaves, regions.filter("leader != last").drop("last"), ["region"], "inner"
    )


def _forest_candidates(members: DataFrame) -> DataFrame:
    """Pair each document with its longest-prefix neighbor and with the smallest id in its regions."""
    # Range partitioning splits a large region evenly across partitions, which avoids skew.
    sort_keys = "region", "branch", "doc_id"
    sorted_members = (
        members.select(*sort_keys)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    neighbors = sorted_members.mapInArrow(
        _iter_adjacent_pairs, "doc_id long, other long, depth int"
    )
    nearest = neighbors.groupBy("doc_id").agg(
        max_by("other", struct("depth", -col("other"))).alias("other")
    )
    pairs = nearest.union(members.groupBy("doc_id").agg(F.min("leader")))
    id_cols = "doc_id", "other"
    canonical_pairs = pairs.select(
        greatest(*id_cols).alias("doc_id"), least(*id_cols).alias("other")
    )
    return canonical_pairs.filter("doc_id != other").distinct()


def _iter_adjacent_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield pairs of adjacent sorted rows in the same region, in both directions, with their common prefix length."""
    last_row = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [last_row, np.stack([column.to_numpy() for column in batch.columns])]
        )
        (regions, branches, ids), last_row = rows, rows[:, -1:]
        left_idx = np.flatnonzero(regions[1:] == regions[:-1])
        diff_bits = (branches[left_idx] ^ branches[left_idx + 1]).view(np.uint64)
        depth = ROOT_DEPTH + sum(
            (diff_bits >> 8 * byte) == 0 for byte in range(_BRANCH_DEPTH)
        )
        for src, dst in ((left_idx, left_idx + 1), (left_idx + 1, left_idx)):
            yield pa.record_batch(
                {"doc_id": ids[src], "other": ids[dst], "depth": depth.astype(np.int32)}
            )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs whose exact Jaccard similarity is at least ``percent``."""
    other_sets = sets.select(
        col("doc_id").alias("other"), col("shingles").alias("others")
    )
    joined = pairs.join(sets.drop("row"), "doc_id").join(other_sets, "other")
    overlap = F.size(array_intersect("shingles", "others"))
    total_size = F.size("shingles") + F.size("others")
    return joined.filter(
        overlap.cast("long") * (100 + percent) >= total_size.cast("long") * percent
    ).select("doc_id", "other")


def _filter_multi_component_regions(members: DataFrame) -> DataFrame:
    is_mixed = F.min("component_id") != F.max("component_id")
    mixed_regions = (
        members.groupBy("region").agg(is_mixed.alias("is_mixed")).filter("is_mixed")
    )
    return (
        join_lookup(members, mixed_regions, ["region"], "inner")
        .select("doc_id", "component_id")
        .distinct()
    )


def _build_bitmaps(sets: DataFrame) -> DataFrame:
    """Build a parity ``bitmap`` for each ``row``.

    Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on the size of the
    symmetric difference of their sets.
    """
    n_bits = 64 * len(_BITMAP_FIELDS)

    def encode_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = batch["shingles"]
            bitmaps = np.zeros((len(_BITMAP_FIELDS), len(batch)), np.int64)
            field_idx, bit_idx = np.divmod(shingles.flatten().to_numpy() % n_bits, 64)
            row_idx = np.repeat(
                np.arange(len(batch)), np.diff(shingles.offsets.to_numpy())
            )
            np.bitwise_xor.at(
                bitmaps.ravel(), field_idx * len(batch) + row_idx, 1 << bit_idx
            )
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "bitmap": pa.StructArray.from_arrays(bitmaps, _BITMAP_FIELDS),
                }
            )

    bitmap_schema = ", ".join(f"{name}: long" for name in _BITMAP_FIELDS)
    return sets.select("row", "shingles").mapInArrow(
        encode_bitmaps, f"row long, bitmap struct<{bitmap_schema}>"
    )


def _find_candidate_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Return all distinct cross-component pairs that could meet the threshold, with few false positives.

    Shingles are ordered from rarest to most frequent. The overlap of two sets cannot exceed either one's suffix
    starting at their first common shingle, which gives an upper bound (``reach``) on the size of a matching set.
    The smaller set of a pair needs ``reach >= size``, which holds only for its few rarest shingles.
    """
    size = F.size("shingles").cast("long").alias("size")
    postings = sets.select(
        "row", "doc_id", "component_id", size, explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("n"), F.min("component_id"), F.max("component_id")
    )
    shared_shingles = (
        shingle_stats.toDF("shingle", "n", "least", "most")
        .filter("least != most")
        .select("shingle", "n")
    )
    suffix_length = (
        row_number()
        .over(Window.partitionBy("row").orderBy(desc("n"), desc("shingle")))
        .cast("long")
    )
    ranked = join_lookup(postings, shared_shingles, ["shingle"], "inner").withColumn(
        "left", suffix_length
    )
    ranked = ranked.withColumn(
        "reach", expr(f"left * {100 + percent} div {percent} - size")
    )
    probes = materialize(
        ranked.filter(f"100 * reach >= {percent} * size").drop("n", "left"), "probes"
    )
    bitmaps = materialize(_build_bitmaps(sets), "bitmaps")

    renames = {
        "doc_id": "other",
        "component_id": "other_component",
        "size": "other_size",
        "reach": "other_reach",
    }
    prefix_index = probes.filter("reach >= size").withColumnsRenamed(renames)
    size_filter = expr("other_size <= least(size, reach) and size <= other_reach")
    # Filter on per-component bounds first, so that members of a large component are never joined with each other.
    component_bounds = prefix_index.groupBy("shingle", "other_component").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    cross_component = join_lookup(
        probes, component_bounds, ["shingle"], "inner"
    ).filter("component_id != other_component")
    probe_side = (
        cross_component.filter(size_filter)
        .drop("other_size", "other_reach")
        .join(bitmaps, "row")
        .drop("row")
    )
    index_side = prefix_index.join(bitmaps.toDF("row", "other_bitmap"), "row").drop(
        "row"
    )
    pairs = probe_side.join(index_side, ["shingle", "other_component"]).filter(
        "other_size < size or other < doc_id"
    )
    hamming_distance = sum(
        expr(f"bit_count(bitmap.{name} ^ other_bitmap.{name})")
        for name in _BITMAP_FIELDS
    )
    bitmap_filter = hamming_distance * (100 + percent) <= (
        col("size") + col("other_size")
    ) * (100 - percent)
    return (
        pairs.filter(size_filter & bitmap_filter).select("doc_id", "other").distinct()
    )
