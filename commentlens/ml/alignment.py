"""Word alignment between comments and their human English translations.

Source units (words, or single characters in scripts without spaces) are aligned by expectation maximisation (EM)
with a diagonal prior (Dyer, Chahuneau and Smith, 2013). Adjacent units aligned to the same English word form a
phrase.

A pair has hundreds of candidate links between its units and words, far too many to store or shuffle. Pairs are
therefore hash-partitioned into blocks, and a task generates a block's links on demand. Each task processes a bundle
of blocks and shuffles only one count per distinct link and word. Shards sum these counts across bundles and send the
totals back. The keys are the same in every pass, so they are shuffled once and counts are matched to them by position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_remove,
    array_size,
    array_sort,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from commentlens.ml.english import SENTENCE_BOUNDARY
from commentlens.operators.common import compute_once, join_lookup_by_size
from commentlens.session import materialize

ALIGNMENT_PASSES = 5
ALIGNMENT_BAND = 12

# Approximate number of candidate links per block. A task needs about 80 bytes per link.
LINKS_PER_BLOCK = 3_000_000

# Frequent links recur across blocks, so a task pre-aggregates the counts of this many blocks before the shuffle.
_BLOCKS_PER_BUNDLE = 8

# Long texts are split into chunks small enough that at least this many fit in a block.
_CHUNKS_PER_BLOCK = 32

# Token for a space in a script without spaces between words, where it usually ends a sentence.
PAUSE_MARKER = "/"

# Prefix for each character of such a script. Neither marker can occur in cleaned text.
LETTER_MARKER = "+"

_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}ー"

# An emoji name attached to a word in another script is a separate unit. U+0307 is the dot left by lowercasing U+0130.
_LATIN_CHARS = r"\p{IsLatin}\p{N}\x{307}_"
_UNIT_PATTERN = rf"\{LETTER_MARKER}.|{PAUSE_MARKER}|[{_LATIN_CHARS}]+|[^ {LETTER_MARKER}{PAUSE_MARKER}{_LATIN_CHARS}]+"

# A link's prior halves with every this many words from the diagonal. The null alignment has a fixed prior.
_PRIOR_HALF_DISTANCE = 3.0
_UNALIGNED_WEIGHT = 0.3

# Prevents a rare English word from aligning to every unit it co-occurs with.
_SMOOTHING = 1.0

_UNALIGNED = -1

_KEYS_SCHEMA = "language long, bundle long, shard long, keys array<long>"
_COUNTS_SCHEMA = "language long, bundle long, shard long, n array<double>"
_ALIGNMENT_SCHEMA = "pair long, first_unit int, weight array<float>, target array<int>"


def tokenize_source(cleaned: Column) -> Column:
    """Split cleaned source text into alignment units."""
    with_pauses = regexp_replace(
        cleaned, f" (?<=[{_UNSPACED_SCRIPTS}] )(?=[{_UNSPACED_SCRIPTS}])", PAUSE_MARKER
    )
    return regexp_extract_all(
        regexp_replace(with_pauses, f"[{_UNSPACED_SCRIPTS}]", f"{LETTER_MARKER}$0"),
        lit(_UNIT_PATTERN),
        0,
    )


def align(
    pairs: DataFrame,
    passes: int = ALIGNMENT_PASSES,
    band: int | None = ALIGNMENT_BAND,
    block_links: int = LINKS_PER_BLOCK,
) -> DataFrame:
    """Align each ``foreign`` unit, keyed by ``pair`` and ``place``, to a ``target`` index in ``english`` (-1 if none).

    Candidates are limited to ``band`` words from the diagonal, which keeps the work linear in text length.
    With None, the whole text is searched. ``block_links`` controls task memory and does not affect the result.
    """
    blocks = _join_token_arrays(
        materialize(_split_into_blocks(pairs, band, block_links), "alignment-blocks"),
        "units",
        "words",
    )

    def apply_per_bundle(
        func: Callable[[_BlockBundle], pa.Table], totals: DataFrame, schema: str
    ) -> DataFrame:
        cogrouped = _cogroup_by_key(blocks, totals, "language", "bundle")
        return cogrouped.applyInArrow(
            lambda chunks, bundle_totals: func(_BlockBundle(chunks, bundle_totals)),
            schema,
        )

    totals = pairs.sparkSession.createDataFrame([], _COUNTS_SCHEMA).limit(0)
    keys = apply_per_bundle(_BlockBundle.keys, totals, _KEYS_SCHEMA)
    for _ in range(passes):
        counts = apply_per_bundle(_BlockBundle.expected_counts, totals, _COUNTS_SCHEMA)
        totals = _cogroup_by_key(keys, counts, "language", "shard").applyInArrow(
            _sum_shard_counts, _COUNTS_SCHEMA
        )
    # Repartition by pair before exploding: arrays are far smaller to shuffle than one row per unit.
    aligned_chunks = apply_per_bundle(
        _BlockBundle.likeliest, totals, _ALIGNMENT_SCHEMA
    ).repartition("pair")
    units = aligned_chunks.select(
        "pair",
        "first_unit",
        posexplode(arrays_zip("weight", "target")).alias("step", "link"),
    )
    return units.select(
        "pair", (col("first_unit") + col("step")).alias("place"), "link.*"
    )


def count_phrases(pairs: DataFrame, alignments: DataFrame) -> DataFrame:
    """Count how often (``n``) each ``foreign`` phrase of a ``language`` is aligned to an ``english`` word.

    ``moved`` counts reorderings, where the phrase's word precedes that of the phrase to its left. An unaligned unit
    has an empty ``english``, and an unaligned English word, such as an article, has an empty ``foreign``.
    Each pair is shuffled once, as a whole, and its phrases are extracted within its row.
    """
    links, starts, runs, best_runs = map(col, ("links", "starts", "runs", "claims"))

    def previous_target(listed: Column, index: Column) -> Column:
        return get(listed, index - 1)["target"]

    def is_run_start(link: Column, place: Column) -> Column:
        return (link["target"] == _UNALIGNED) | ~link["target"].eqNullSafe(
            previous_target(links, place)
        )

    def build_run(place: Column, index: Column) -> Column:
        length = coalesce(get(starts, index + 1), array_size(links)) - place
        weight = aggregate(
            F.slice(links, place + 1, length),
            lit(0.0),
            lambda acc, link: acc + link["weight"],
        )
        foreign = array_join(F.slice("foreign", place + 1, length), " ")
        return struct(
            links[place]["target"].alias("target"),
            -weight,
            place.alias("place"),
            foreign.alias("foreign"),
        )

    # Keep only the highest-weight run per target word; the others are more likely misalignments than translations.
    def is_best_run(run: Column, index: Column) -> Column:
        return (run["target"] != _UNALIGNED) & ~run["target"].eqNullSafe(
            previous_target(runs, index)
        )

    def build_phrase(foreign: Column, english: Column, is_moved: Column) -> Column:
        return struct(
            foreign.alias("foreign"),
            english.alias("english"),
            is_moved.alias("is_moved"),
        )

    def build_aligned_phrase(run: Column, index: Column) -> Column:
        is_moved = previous_target(best_runs, index) > run["target"]
        return build_phrase(run["foreign"], get("english", run["target"]), is_moved)

    links_by_pair = alignments.groupBy("pair").agg(
        sort_array(collect_list(struct("place", "weight", "target")))
    )
    df = _join_token_arrays(pairs, "foreign", "english").join(
        links_by_pair.toDF("pair", "links").hint("merge"), "pair", "left"
    )
    df = df.withColumns(
        {name: array_remove(split(name, " "), "") for name in ("foreign", "english")}
    )
    df = df.withColumn("links", coalesce(links, array()))
    df = compute_once(df, "starts", F.filter(links, is_run_start)["place"])
    df = compute_once(df, "runs", sort_array(transform(starts, build_run)))
    sorted_best_runs = array_sort(
        F.filter(runs, is_best_run), lambda left, right: left["place"] - right["place"]
    )
    df = compute_once(df, "claims", sorted_best_runs)
    unaligned_units = F.filter(runs, lambda run: run["target"] == _UNALIGNED)["foreign"]
    unaligned_targets = array_except(
        transform("english", lambda _, target: target), best_runs["target"]
    )
    phrases = concat(
        transform(best_runs, build_aligned_phrase),
        transform(
            unaligned_units, lambda foreign: build_phrase(foreign, lit(""), lit(False))
        ),
        transform(
            unaligned_targets,
            lambda target: build_phrase(lit(""), get("english", target), lit(False)),
        ),
    )
    return (
        df.select("language", inline(phrases))
        .groupBy("language", "foreign", "english")
        .agg(count("*").alias("n"), count_if("is_moved").alias("moved"))
    )


def _join_token_arrays(rows: DataFrame, *columns: str) -> DataFrame:
    """Join arrays of space-free tokens into strings for a shuffle. In an array, even one character takes 16 bytes."""
    return rows.withColumns({name: concat_ws(" ", name) for name in columns})


def _cogroup_by_key(
    static_df: DataFrame, iteration_df: DataFrame, *key: str
) -> PandasCogroupedOps:
    """Cogroup both DataFrames by ``key``. Spark shuffles ``static_df`` once and reuses it in every pass."""
    # iteration_df derives from static_df, so re-alias the columns to avoid an ambiguous self-join.
    return (
        static_df.toDF(*static_df.columns)
        .groupBy(*key)
        .cogroup(iteration_df.groupBy(*key))
    )


def _split_into_blocks(
    pairs: DataFrame, band: int | None, block_links: int
) -> DataFrame:
    """Split pairs into chunks of ``units`` and candidate ``words``, each hashed to one of its language's ``blocks``."""
    n_units, n_words, band_radius, first_unit = map(
        col, ("n_units", "n_words", "reach", "first_unit")
    )
    sized_pairs = pairs.select(
        col("pair").cast("long"),
        xxhash64("language").alias("language"),
        "foreign",
        coalesce("english", array()).alias("english"),
        array_size("foreign").alias("n_units"),
        coalesce(array_size("english"), lit(0)).alias("n_words"),
    )
    sized_pairs = sized_pairs.where(n_units > 0).withColumn(
        "reach", n_words if band is None else least(n_words, lit(band))
    )
    links_per_unit = least(n_words, 2 * band_radius + 1).cast("long") + 1
    block_counts = sized_pairs.groupBy("language").agg(
        ceil(F.sum(n_units * links_per_unit) / block_links).alias("blocks")
    )

    def diagonal_index(place: Column) -> Column:
        return _diagonal_position(place, n_units, n_words).cast("int")

    chunk_length = ceil(block_links / _CHUNKS_PER_BLOCK / links_per_unit).cast("int")
    first_word = greatest(diagonal_index(first_unit) - band_radius, lit(0))
    last_word = (
        diagonal_index(least(first_unit + chunk_length, n_units) - 1) + band_radius
    )
    chunk_columns = {
        "block": pmod(xxhash64("pair", first_unit), "blocks"),
        "units": F.slice("foreign", first_unit + 1, least(chunk_length, n_units)),
        "first_word": first_word,
        "words": F.slice("english", first_word + 1, last_word - first_word + 1),
    }
    return (
        join_lookup_by_size(
            sized_pairs,
            materialize(block_counts, "block-counts"),
            ["language"],
            col("pair"),
        )
        .withColumn("first_unit", explode(sequence(lit(0), n_units - 1, chunk_length)))
        .withColumns(chunk_columns)
        .withColumn("bundle", pmod("block", ceil(col("blocks") / _BLOCKS_PER_BUNDLE)))
        .drop("foreign", "english")
    )


def _diagonal_position[T: (Column, np.ndarray)](place: T, n_units: T, n_words: T) -> T:
    """Map a source unit's position to the proportional position among the English words."""
    return (place + 0.5) * n_words / n_units - 0.5


class _BlockBundle:
    """The blocks of one task, expanded into links one at a time and weighted by the previous pass's ``totals``, if any."""

    def __init__(self, chunks: pa.Table, totals: pa.Table) -> None:
        self._bundle = {
            name: chunks[name][0].as_py() for name in ("language", "bundle")
        }
        self._shards = chunks["blocks"][0].as_py()
        self._blocks = sorted(pc.unique(chunks["block"]).to_pylist())
        self._links = lru_cache(1)(
            lambda block: _CandidateLinks(
                chunks.filter(pc.equal(chunks["block"], block))
            )
        )
        # Iterate in reverse so that the first block is still cached for the next traversal.
        self._keys = np.sort(
            pd.unique(
                np.concatenate(
                    [self._links(block).keys for block in reversed(self._blocks)]
                )
            )
        )
        self._sums = (
            _flatten_lists(totals.sort_by("shard")["n"])[0].to_numpy()
            if len(totals)
            else None
        )

    def keys(self) -> pa.Table:
        """Return the distinct link and word keys, in ``_KEYS_SCHEMA``."""
        return self._in_shards("keys", self._keys.view(np.int64))

    def expected_counts(self) -> pa.Table:
        """Return the expected count of each key in this bundle, in ``_COUNTS_SCHEMA``."""
        counts = np.zeros(len(self._keys))
        for links, key_indices, weights in self._weighed():
            counts[key_indices] += links.expected_counts(weights)
        return self._in_shards("n", counts)

    def likeliest(self) -> pa.Table:
        """Return each unit's highest-weight link, in ``_ALIGNMENT_SCHEMA``."""
        return pa.concat_tables(
            links.likeliest(weights) for links, _, weights in self._weighed()
        )

    def _weighed(self) -> Iterator[tuple[_CandidateLinks, np.ndarray, np.ndarray]]:
        """Yield each block's links, the indices of its keys in the bundle's keys, and the link weights."""
        for links in map(self._links, self._blocks):
            key_indices = np.searchsorted(self._keys, links.keys)
            yield links, key_indices, (
                links.prior
                if self._sums is None
                else links.weights(self._sums[key_indices])
            )

    def _in_shards(self, name: str, values: np.ndarray) -> pa.Table:
        """Range-partition ``values``, one per key, into one list per shard."""
        shards = np.arange(self._shards)
        lower_bounds = shards.astype(np.uint64) * np.uint64((2**64 - 1) // self._shards)
        offsets = np.append(np.searchsorted(self._keys, lower_bounds), len(values))
        bundle_columns = {
            column: np.full(self._shards, value)
            for column, value in self._bundle.items()
        }
        return pa.table(
            {
                **bundle_columns,
                "shard": shards,
                name: _build_list_array(values, offsets),
            }
        )


class _CandidateLinks:
    """One block's candidate links, ordered by unit, with their ``prior`` weights and the link and word ``keys``."""

    def __init__(self, chunks: pa.Table) -> None:
        units, unit_offsets = _flatten_lists(pc.split_pattern(chunks["units"], " "))
        words, word_offsets = _flatten_lists(pc.split_pattern(chunks["words"], " "))
        unit_keys, is_pause = _keys(units, PAUSE_MARKER)
        # Append an empty string as the null word, which unaligned units link to.
        word_keys, is_boundary = _keys(
            pa.concat_arrays([words, pa.array([""], words.type)]), SENTENCE_BOUNDARY
        )

        chunk_index = np.repeat(np.arange(len(chunks)), np.diff(unit_offsets))
        columns = "first_unit", "first_word", "n_units", "n_words", "reach"
        first_unit, first_word, n_units, n_words, band_radius = (
            chunks[name].to_numpy()[chunk_index] for name in columns
        )
        self._stretches = chunks.select(["pair", "first_unit"])
        self._unit_starts = unit_offsets
        centre = _diagonal_position(
            first_unit + np.arange(len(chunk_index)) - unit_offsets[chunk_index],
            n_units,
            n_words,
        )
        low = np.maximum(centre.astype(int) - band_radius, 0)
        high = np.minimum(centre.astype(int) + band_radius, n_words - 1)

        unit = np.repeat(np.arange(len(chunk_index), dtype=np.int32), high - low + 2)
        ends = np.cumsum(high - low + 2)
        target = (np.arange(len(unit)) - (ends - high - 2)[unit]).astype(np.int32)
        word = (word_offsets[chunk_index] - first_word).astype(np.int32)[unit] + target
        target[ends - 1], word[ends - 1] = _UNALIGNED, len(words)
        is_valid = (target == _UNALIGNED) | (is_boundary[word] == is_pause[unit])
        unit = unit[is_valid]
        target = target[is_valid]
        word = word[is_valid]
        self._unit, self._target = unit, target

        # The odd multiplier keeps a link's key distinct from the reversed link's, and nonzero when unit and word are equal.
        keys = np.concatenate(
            [
                word_keys,
                word_keys[word] + (unit_keys * np.uint64(0x9E3779B97F4A7C15))[unit],
            ]
        )
        key_indices, self.keys = pd.factorize(keys, size_hint=len(word_keys))
        self._link_slot = key_indices[len(word_keys) :]
        self._word_slot = key_indices[word]
        self.prior = np.exp2(-np.abs(target - centre[unit]) / _PRIOR_HALF_DISTANCE)
        self.prior[target == _UNALIGNED] = _UNALIGNED_WEIGHT

    def weights(self, n: np.ndarray) -> np.ndarray:
        """Compute each link's weight from ``n``, the expected count of each of the ``keys`` over all pairs."""
        return self.prior * (n[self._link_slot] / (n[self._word_slot] + _SMOOTHING))

    def expected_counts(self, weights: np.ndarray) -> np.ndarray:
        """Return the expected count of each of the ``keys`` in this block."""
        posterior = weights / np.bincount(self._unit, weights)[self._unit]
        return sum(
            np.bincount(indices, posterior, len(self.keys))
            for indices in (self._link_slot, self._word_slot)
        )

    def likeliest(self, weights: np.ndarray) -> pa.Table:
        """Return each unit's highest-weight link, in ``_ALIGNMENT_SCHEMA``. Ties go to the later word."""
        # Round to float32 so that floating-point summation order does not decide ties.
        weights = weights.astype(np.float32)
        unit_starts = np.flatnonzero(np.diff(self._unit, prepend=-1))
        max_weights = np.maximum.reduceat(weights, unit_starts)
        target = np.maximum.reduceat(
            np.where(weights == max_weights[self._unit], self._target, _UNALIGNED),
            unit_starts,
        )
        with_weights = self._stretches.append_column(
            "weight", _build_list_array(max_weights, self._unit_starts)
        )
        return with_weights.append_column(
            "target", _build_list_array(target, self._unit_starts)
        )


def _sum_shard_counts(listed: pa.Table, counts: pa.Table) -> pa.Table:
    """Replace one shard's ``counts`` of the keys in ``listed`` with their totals over all bundles, in ``_COUNTS_SCHEMA``."""
    listed = listed.sort_by("bundle")
    counts = counts.sort_by("bundle")
    keys, offsets = _flatten_lists(listed["keys"])
    key_indices = keys.dictionary_encode().indices.to_numpy()
    totals = np.bincount(key_indices, _flatten_lists(counts["n"])[0].to_numpy()).astype(
        np.float64
    )
    return counts.select(["language", "bundle", "shard"]).append_column(
        "n", _build_list_array(totals[key_indices], offsets)
    )


def _keys(tokens: pa.Array, marker: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each token, and a mask of the tokens equal to ``marker``."""
    encoded = tokens.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    codes = encoded.indices.to_numpy()
    return (
        pd.util.hash_array(distinct, categorize=False)[codes],
        (distinct == marker)[codes],
    )


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list column into its values and offsets, including the final end offset."""
    return pc.list_flatten(lists).combine_chunks(), np.append(
        0, np.cumsum(pc.list_value_length(lists).to_numpy())
    )


def _build_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
