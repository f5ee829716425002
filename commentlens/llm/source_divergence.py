"""Audit how term distributions differ between the sources of a corpus, within each language.

Distributions are compared by their triangular discrimination, the sum of (p - q)² / (p + q), in integer parts per
billion, so results do not depend on floating-point rounding or summation order. The texts are scanned once and
never shuffled. All later stages operate on the sparse table of non-zero counts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from commentlens.llm.workers import with_small_arrow_batches
from commentlens.operators.common import join_lookup_by_size, top_per_group
from commentlens.session import materialize

MIN_DOCUMENTS = 10
TOP_TERMS = 10

# Probabilities are fixed-point integers at this scale, computed with additive smoothing.
PROBABILITY_SCALE = 1_000_000_000
SMOOTHING = 2

# Approximate tile dimensions: each tile compares two blocks of sources on one shard of terms.
SOURCES_PER_BLOCK = 32
TERMS_PER_SHARD = 8_192

# A task flushes its partial counts once it has buffered more than this many.
MAX_BUFFERED_COUNTS = 400_000

# Lowercases A-Z and maps ASCII non-letters to spaces. Non-ASCII bytes are unchanged.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0x20 for byte in range(256)
).lower()

_GROUP_KEYS = ["lang", "source"]
_COUNTS_SCHEMA = "lang string, source string, term string, n bigint, documents bigint"


def audit_sources(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    block_sources: int = SOURCES_PER_BLOCK,
    shard_terms: int = TERMS_PER_SHARD,
) -> DataFrame:
    """Compute pairwise divergences and the most distinctive terms for each ``lang`` and ``source``.

    A language's vocabulary is the terms that occur in at least ``min_documents`` of its documents. Where ``part``
    is ``pair``, ``item`` is another source in the language and ``value`` is the discrimination over the vocabulary
    (0 if it is empty). Where ``part`` is ``term``, ``item`` is one of the ``top_terms`` most overrepresented in the
    source relative to its language, and ``value`` is that term's contribution to their discrimination. ``rank``
    starts at 1 within each source and part, ordered by value descending, then item ascending.

    A null ``text``, ``lang`` or ``source`` is treated as empty, duplicate rows are all counted, and other columns
    are ignored. A source without terms is still compared, and empty input returns no rows. Each text is tokenised
    in one piece, which takes about ten times its size in task memory.
    """
    counts = materialize(count_terms(docs), "term-counts")
    by_term = counts.groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("documents").alias("documents")
    )
    vocab = by_term.filter(
        col("term").isNotNull() & (col("documents") >= min_documents)
    ).drop("documents")
    vocab = materialize(vocab, "kept-terms")
    vocab_counts = materialize(
        counts.drop("documents").join(vocab, ["lang", "term"]), "kept-counts"
    )
    group_totals = materialize(
        _compute_group_totals(counts, vocab, vocab_counts), "sources"
    )

    counts_with_totals = join_lookup_by_size(
        vocab_counts, group_totals, _GROUP_KEYS, col("term")
    )
    pairs = _compute_pairwise_divergences(
        counts_with_totals, group_totals, block_sources, shard_terms
    )
    order = [desc("value"), "item"]
    parts = {
        "pair": pairs.withColumn(
            "rank", row_number().over(Window.partitionBy(*_GROUP_KEYS).orderBy(*order))
        ),
        "term": top_per_group(
            _score_overused_terms(counts_with_totals), _GROUP_KEYS, order, top_terms
        ),
    }
    pair_df, term_df = (df.withColumn("part", lit(part)) for part, df in parts.items())
    return pair_df.unionByName(term_df).select(
        *_GROUP_KEYS, "part", "item", "value", "rank"
    )


def count_terms(docs: DataFrame, max_buffered: int = MAX_BUFFERED_COUNTS) -> DataFrame:
    """Compute term frequency (``n``) and document frequency (``documents``) per ``lang``, ``source`` and ``term``.

    A term is a run of lowercased ASCII letters and any non-ASCII characters. Each source also gets a row with a
    null term, which holds its total document count.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = defaultdict(lambda: (Counter(), Counter()))
        num_buffered = 0
        for batch in batches:
            for lang, source, text in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                repeat_counts, doc_counts = counters[lang, source]
                frequencies = Counter(text.translate(_TERM_TRANSLATION_TABLE).split())
                num_buffered -= len(doc_counts)
                doc_counts.update(frequencies.keys())
                doc_counts[None] += 1
                num_buffered += len(doc_counts)
                # Most terms occur once per document, so only track occurrences beyond the first.
                repeat_counts.update(
                    {term: n - 1 for term, n in frequencies.items() if n > 1}
                )
                if num_buffered > max_buffered:
                    yield from _flush_counts(counters)
                    num_buffered = 0
        yield from _flush_counts(counters)

    lang, source, text = (
        coalesce(col(name).cast("string"), lit("")) for name in (*_GROUP_KEYS, "text")
    )
    input_df = with_small_arrow_batches(docs).select(
        lang.alias("lang"), source.alias("source"), text.cast("binary").alias("text")
    )
    sums = (F.sum(name).alias(name) for name in ("n", "documents"))
    return (
        input_df.mapInArrow(count_partition, _COUNTS_SCHEMA)
        .groupBy(*_GROUP_KEYS, "term")
        .agg(*sums)
    )


def _flush_counts(
    counters: dict[tuple[str, str], tuple[Counter, Counter]],
) -> Iterator[pa.RecordBatch]:
    while counters:
        group, (repeat_counts, doc_counts) = counters.popitem()
        doc_freqs = np.fromiter(doc_counts.values(), np.int64)
        term_freqs = doc_freqs + np.fromiter(
            (repeat_counts.get(term, 0) for term in doc_counts), np.int64
        )
        terms = pa.array(list(doc_counts), pa.binary()).view(pa.string())
        columns = [
            *(pa.repeat(name, len(terms)) for name in group),
            terms,
            term_freqs,
            doc_freqs,
        ]
        yield pa.record_batch(columns, [*_GROUP_KEYS, "term", "n", "documents"])


def _compute_group_totals(
    counts: DataFrame, vocab: DataFrame, vocab_counts: DataFrame
) -> DataFrame:
    """Return each source's in-vocabulary ``total`` with its language's ``lang_total``, ``terms`` and ``sources``."""
    sources = counts.filter(col("term").isNull()).select(
        *_GROUP_KEYS, lit(0).alias("n")
    )
    totals = (
        sources.unionByName(vocab_counts.select(*_GROUP_KEYS, "n"))
        .groupBy(*_GROUP_KEYS)
        .agg(F.sum("n").alias("total"))
    )
    lang_totals = (
        sources.unionByName(vocab, allowMissingColumns=True)
        .groupBy("lang")
        .agg(
            coalesce(F.sum("lang_n"), lit(0)).alias("lang_total"),
            F.count("term").alias("terms"),
            F.count("source").alias("sources"),
        )
    )
    return totals.join(lang_totals, "lang")


def _scaled_probability(count: Column, total_col: str) -> Column:
    """Return the smoothed fixed-point probability. Decimals avoid overflow for counts above nine billion."""
    scaled = (count + SMOOTHING).cast("decimal(20, 0)") * PROBABILITY_SCALE
    return 1 + call_function(
        "div", scaled, greatest(col(total_col) + SMOOTHING * col("terms"), lit(1))
    )


def _score_overused_terms(counts_with_totals: DataFrame) -> DataFrame:
    probabilities = {
        "p": _scaled_probability(col("n"), "total"),
        "q": _scaled_probability(col("lang_n"), "lang_total"),
    }
    overused = counts_with_totals.withColumns(probabilities).filter("p > q")
    return overused.selectExpr(
        *_GROUP_KEYS, "term AS item", "(p - q) * (p - q) div (p + q) AS value"
    )


def _compute_pairwise_divergences(
    counts_with_totals: DataFrame,
    group_totals: DataFrame,
    block_sources: int,
    shard_terms: int,
) -> DataFrame:
    """Compute the discrimination for each pair of sources in a language by summing over tiles of bounded size.

    A tile covers two blocks of sources and one shard of terms, so a large source or language is spread over many
    tasks and no term is exploded into pairs. Null-term placeholder rows ensure every source appears in every shard.
    """
    num_shards = greatest(ceil(col("terms") / shard_terms), lit(1))
    num_blocks = ceil(col("sources") / block_sources)
    observed = counts_with_totals.withColumn(
        "shard", pmod(xxhash64("term"), num_shards)
    )
    placeholders = group_totals.withColumn("n", lit(0)).withColumn(
        "shard", explode(sequence(lit(0), num_shards - 1))
    )
    replicated = observed.unionByName(placeholders, allowMissingColumns=True).select(
        *_GROUP_KEYS,
        "term",
        "terms",
        "shard",
        _scaled_probability(col("n"), "total").alias("p"),
        pmod(xxhash64("source"), num_blocks).alias("block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("partner"),
    )
    tiles = replicated.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    partial_sums = tiles.groupBy("lang", "shard", "low", "high").applyInArrow(
        _compare_tile, "lang string, source string, item string, value bigint"
    )
    return partial_sums.groupBy(*_GROUP_KEYS, "item").agg(F.sum("value").alias("value"))


def _compare_tile(tile: pa.Table) -> pa.Table:
    """Compute the tile's contribution to each source pair's discrimination, relative to a zero-count baseline.

    The baseline is the value the pair would have if neither source used any term. Only shard 0 adds it.
    """
    sources, terms = (
        tile[name].combine_chunks().dictionary_encode() for name in ("source", "term")
    )
    source_idx = sources.indices.to_numpy()
    term_idx = terms.indices.fill_null(-1).to_numpy()
    placeholder_rows = np.flatnonzero(term_idx < 0)
    zero_count_probs, block, partner = (
        tile[name].to_numpy()[placeholder_rows[source_idx[placeholder_rows].argsort()]]
        for name in ("p", "block", "partner")
    )
    probs = np.zeros((len(zero_count_probs), len(terms.dictionary) + 1), np.int64)
    probs[source_idx, term_idx] = tile["p"].to_numpy()

    baseline = _triangular_discrimination(zero_count_probs[:, None], zero_count_probs)
    pair_mask = partner[:, None] == block
    doubled_deltas = np.zeros_like(baseline)
    for source, others in enumerate(map(np.flatnonzero, pair_mask)):
        used_terms = np.flatnonzero(probs[source, :-1])
        other_probs = probs[np.ix_(others, used_terms)]
        values = _triangular_discrimination(
            probs[source, used_terms],
            np.where(other_probs, other_probs, zero_count_probs[others, None]),
        )
        # Shared terms are counted from both sides, so double the other terms and halve the total below.
        doubled_deltas[source, others] = (
            (values - baseline[source, others, None]) * np.where(other_probs, 1, 2)
        ).sum(axis=1)
    sums = (doubled_deltas + doubled_deltas.T) // 2 + (
        baseline * tile["terms"][0].as_py() if tile["shard"][0].as_py() == 0 else 0
    )

    left, right = np.nonzero(pair_mask & ~np.eye(len(pair_mask), dtype=bool))
    names = sources.dictionary
    lang = pa.repeat(tile["lang"][0], len(left))
    return pa.table(
        {
            "lang": lang,
            "source": names.take(left),
            "item": names.take(right),
            "value": sums[left, right],
        }
    )


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)
