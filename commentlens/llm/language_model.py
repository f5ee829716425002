"""Text scoring with a log-bilinear language model trained on every token of a corpus.

``P(word | history) = P(slot | two previous slots) * P(word | slot)``, where a slot is an embedding index in the
network. Words are grouped into classes by prefix. The most frequent words of a class each get a dedicated slot,
and the rest are hashed into the remaining shared slots. Within a shared slot, probabilities follow smoothed counts,
with one extra entry for unseen words. The vocabulary is not truncated: counts of frequent words are broadcast and
the rest are looked up with a join.

The network is trained by parameter mixing (McDonald et al., 2010): after a short warm-up, each shard of the corpus
trains a replica on all of its tokens, and the replicas are averaged.

Tokenization lowercases ASCII letters, splits on ASCII whitespace, and appends one end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from commentlens.llm.batches import (
    hash_runs,
    lengths_to_offsets,
    concat_ranges,
    iter_row_slices,
    sum_by_offsets,
    get_text_buffers,
)
from commentlens.llm.log_bilinear import LogBilinearNetwork, NceTrainer
from commentlens.llm.workers import select_id_and_text
from commentlens.operators.common import top_per_group
from commentlens.session import materialize

SMOOTHING = 0.1
NUM_CLASSES = 128
SLOTS_PER_CLASS = 128
MAX_BROADCAST_WORDS = 400_000
TOKENS_PER_SHARD = 4_000_000
WARM_UP_TOKENS = 600_000

# Words are never empty, so the empty string is a safe end-of-text marker. It also pads the context at the start.
END_TOKEN = ""

_PREFIX_LETTERS = 2
_BROADCAST_WORD_BYTES = 40
_SLICE_BYTES = 4 << 20
_MAX_PENDING_WORDS = 1_000_000
_TOKENS_PER_CHUNK = 1024
_WARM_UP_BATCH_SIZE = 2048
_MAX_WARM_UP_PASSES = 100


@dataclass(frozen=True)
class WordSlots:
    """Mapping from words to slot ids.

    Each entry of ``prefixes`` defines a class. Class 0 holds the end token (slot 0) and all words matching no prefix.
    ``words`` have dedicated slots, whose ids are in ``numbers``. Each class has ``size`` slots, of which the first
    ``taken`` are dedicated.
    """

    prefixes: pa.Array
    size: int
    words: pa.Array
    numbers: np.ndarray
    taken: np.ndarray

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the slot id of each word."""
        prefixes = pc.utf8_slice_codeunits(words, 0, _PREFIX_LETTERS)
        class_ids = pc.index_in(prefixes, self.prefixes).fill_null(-1).to_numpy() + 1
        data, offsets = get_text_buffers(words)
        hashes = (hash_runs(data, offsets[:-1], offsets[1:]) >> 1).view(np.int64)
        n_dedicated = self.taken[class_ids]
        dedicated_idx = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        shared_slots = (
            class_ids * self.size + n_dedicated + hashes % (self.size - n_dedicated)
        )
        return np.where(
            dedicated_idx >= 0, self.numbers[dedicated_idx], shared_slots
        ).astype(np.uint16)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    ``counts`` holds each distinct training token (``word``) and its count (``n``). ``frequent`` is a subset of it
    that is small enough to broadcast.
    """

    counts: DataFrame
    frequent: pa.Table
    tokens: int
    distinct: int
    slots: WordSlots
    network: LogBilinearNetwork


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, each token's index into them, and the token offsets of the texts."""
    trimmed = pc.ascii_trim_whitespace(
        pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    )
    # A trailing space makes the split emit the empty end token. An empty text already splits into just that token.
    terminated = pc.if_else(
        pc.equal(trimmed, ""), trimmed, pc.binary_join_element_wise(trimmed, "", " ")
    )
    token_lists = pc.ascii_split_whitespace(terminated)
    encoded = token_lists.flatten().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        token_lists.offsets.to_numpy(),
    )


def _build_trigrams(slot_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one column per token: the two preceding slots, then its own.

    The context at the start of a text is padded with the end token (slot 0).
    """
    second_previous = np.roll(slot_ids, 2)
    second_previous[offsets[:-1]] = 0
    return np.stack([second_previous, np.roll(slot_ids, 1), slot_ids])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = pa.array([], pa.string())
    counts = np.empty(0, np.int64)
    for rows in iter_row_slices(batches, _SLICE_BYTES):
        vocab, token_ids, _ = _tokenize(rows["text"])
        merged = pa.concat_arrays([words, vocab]).dictionary_encode()
        words = merged.dictionary
        counts = np.bincount(
            merged.indices.to_numpy(), np.concatenate([counts, np.bincount(token_ids)])
        ).astype(np.int64)
        if len(words) > _MAX_PENDING_WORDS or words.nbytes > 4 * _SLICE_BYTES:
            yield pa.record_batch({"word": words, "n": counts})
            words, counts = words[:0], counts[:0]
    yield pa.record_batch({"word": words, "n": counts})


def _assign_word_slots(counts: DataFrame, classes: int, class_size: int) -> WordSlots:
    """Build classes from the most frequent prefixes, dedicating up to 75% of their slots to individual words."""
    words = counts.filter(col("word") != END_TOKEN).withColumn(
        "prefix", substring("word", 1, _PREFIX_LETTERS)
    )
    prefix_counts = (
        words.groupBy("prefix").agg(F.sum("n").alias("n")).orderBy(desc("n"), "prefix")
    )
    prefixes = [row.prefix for row in prefix_counts.limit(classes - 1).collect()]
    eligible = words.filter(
        (col("n") > 1) & (octet_length("word") <= _BROADCAST_WORD_BYTES)
    )
    classified = eligible.withColumn(
        "prefix", when(col("prefix").isin(prefixes), col("prefix"))
    )
    top_words = top_per_group(
        classified, ["prefix"], [desc("n"), "word"], 3 * class_size // 4 - 1
    ).toArrow()

    prefix_array = pa.array(prefixes, pa.string())
    class_ids = (
        pc.index_in(top_words["prefix"], prefix_array).fill_null(-1).to_numpy() + 1
    )
    slot_ids = np.append(
        class_ids * class_size + top_words["rank"].to_numpy() - (class_ids > 0), 0
    )
    n_dedicated = np.bincount(slot_ids // class_size, minlength=len(prefixes) + 1)
    return WordSlots(
        prefix_array,
        class_size,
        pa.array([*top_words["word"].to_pylist(), END_TOKEN]),
        slot_ids,
        n_dedicated,
    )


def _compute_smoothed_slot_counts(counts: DataFrame, slots: WordSlots) -> np.ndarray:
    """Sum the smoothed word counts per slot, one row per class. Each shared slot also counts one unseen word."""
    slot_counts = np.where(
        np.arange(slots.size) < slots.taken[:, None], 0, SMOOTHING
    ).ravel()
    n_slots = len(slot_counts)

    def sum_by_slot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_slots)
        for batch in batches:
            sums += np.bincount(
                slots.of(batch["word"]), batch["n"].to_numpy() + SMOOTHING, n_slots
            )
        yield pa.record_batch({"slot": np.flatnonzero(sums), "mass": sums[sums > 0]})

    totals = (
        counts.mapInArrow(sum_by_slot, "slot long, mass double")
        .groupBy("slot")
        .sum("mass")
        .toArrow()
    )
    slot_counts[totals[0].to_numpy()] += totals[1].to_numpy()
    return slot_counts.clip(SMOOTHING).round(3).reshape(-1, slots.size)


def _stretches(texts: DataFrame, slots: WordSlots) -> DataFrame:
    """Split texts into chunks of 16-bit ``slots``, each prefixed with its context, with a hash ``key`` to shuffle by."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in iter_row_slices(batches, _SLICE_BYTES):
            vocab, token_ids, offsets = _tokenize(rows["text"])
            trigrams = _build_trigrams(slots.of(vocab)[token_ids], offsets)
            n_chunks = -(-np.diff(offsets) // _TOKENS_PER_CHUNK)
            row_idx = np.repeat(np.arange(len(rows)), n_chunks)
            chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
            starts = offsets[row_idx] + chunk_idx * _TOKENS_PER_CHUNK
            with_context = np.insert(
                trigrams[2], np.repeat(starts, 2), trigrams[:2, starts].T.ravel()
            )
            byte_offsets = 2 * np.append(
                starts + 2 * np.arange(len(starts)), len(with_context)
            ).astype(np.int32)
            encoded = pa.Array.from_buffers(
                pa.binary(),
                len(starts),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(with_context)],
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row_idx),
                    "part": chunk_idx,
                    "slots": encoded,
                }
            )

    chunks = texts.mapInArrow(split_into_chunks, "doc_id long, part long, slots binary")
    return chunks.select(xxhash64("doc_id", "part", "slots").alias("key"), "slots")


def _extract_chunk_trigrams(chunks: pa.Array) -> np.ndarray:
    data, offsets = get_text_buffers(chunks)
    slot_ids = data.view(np.uint16)
    starts = offsets[:-1] // 2
    target_idx = np.delete(
        np.arange(len(slot_ids), dtype=np.int32), np.concatenate([starts, starts + 1])
    )
    return np.stack([slot_ids[target_idx - lag] for lag in (2, 1, 0)])


def _warm_up(
    chunks: DataFrame, network: LogBilinearNetwork, n_tokens: int, warm_up_tokens: int
) -> NceTrainer:
    """Pretrain on a hash-based sample of chunks, so that the replicas share a feature space and can be averaged."""
    sampled = chunks.filter(pmod("key", lit(n_tokens)) < warm_up_tokens).orderBy("key")
    trigrams = _extract_chunk_trigrams(
        sampled.limit(warm_up_tokens // 64 + 1).toArrow()["slots"].combine_chunks()
    )
    trainer = NceTrainer(network)
    for _ in range(min(max(round(warm_up_tokens / n_tokens), 1), _MAX_WARM_UP_PASSES)):
        trainer.learn(trigrams, _WARM_UP_BATCH_SIZE)
    return trainer


def _train_in_shards(
    chunks: DataFrame, warm_trainer: NceTrainer, n_tokens: int, shard_tokens: int
) -> LogBilinearNetwork:
    """Train each shard for one epoch and average the updates, weighted by token count.

    Chunks are partitioned and sorted by hash, so the result does not depend on the input's partitioning or order.
    """
    initial_state = chunks.sparkSession.sparkContext.broadcast(
        (warm_trainer.network, warm_trainer.squares)
    )

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = NceTrainer(*initial_state.value)
        tokens_seen = 0
        for batch in batches:
            trigrams = _extract_chunk_trigrams(batch["slots"])
            trainer.learn(trigrams)
            tokens_seen += trigrams.shape[1]
        delta = (trainer.network.weights - initial_state.value[0].weights).ravel() * (
            tokens_seen / n_tokens
        )
        updated_idx = np.flatnonzero(delta).astype(np.int32)
        yield pa.record_batch({"place": updated_idx, "change": delta[updated_idx]})

    shards = chunks.repartition(
        -(-n_tokens // shard_tokens), "key"
    ).sortWithinPartitions("key")
    mean_deltas = (
        shards.mapInArrow(train_shard, "place int, change float")
        .groupBy("place")
        .sum("change")
        .toArrow()
    )
    weights = warm_trainer.network.weights.copy()
    weights.ravel()[mean_deltas[0].to_numpy()] += mean_deltas[1].to_numpy()
    return LogBilinearNetwork(warm_trainer.network.masses, weights)


def _select_frequent_words(counts: DataFrame, broadcast_words: int) -> pa.Table:
    """Select the words with the highest count per unit of broadcast budget. A long word costs several units."""
    cost = greatest(ceil(octet_length("word") / _BROADCAST_WORD_BYTES), lit(1))
    priority = floor(col("n") / cost)
    # N tokens give at most sqrt(2N) distinct priorities, so the histogram is safe to collect.
    histogram = (
        counts.groupBy(priority.alias("level"))
        .agg(F.sum(cost))
        .toArrow()
        .sort_by([("level", "descending")])
    )
    priorities, costs = (column.to_numpy() for column in histogram.columns)
    return counts.filter(
        priority > int(priorities[np.cumsum(costs) > broadcast_words].max(initial=0))
    ).toArrow()


def train_language_model(
    docs: DataFrame,
    classes: int = NUM_CLASSES,
    class_slots: int = SLOTS_PER_CLASS,
    broadcast_words: int = MAX_BROADCAST_WORDS,
    shard_tokens: int = TOKENS_PER_SHARD,
    warm_up_tokens: int = WARM_UP_TOKENS,
) -> LanguageModel:
    """Train a language model on every token of ``text``. Nulls are treated as empty, and duplicate rows all count.

    ``doc_id`` is used only to spread duplicate texts across shards, each of about ``shard_tokens`` tokens. The data
    collected to the driver is bounded by the parameters: the counts of ``broadcast_words`` words (a limit that does
    not affect scores), about ``warm_up_tokens`` tokens, and the embeddings of ``classes * class_slots`` slots. Empty
    input produces a model with an empty vocabulary.
    """
    if classes < 1 or class_slots < 4 or classes * class_slots >= 1 << 16:
        raise ValueError(
            "a model has at least one class of four slots, and fewer than 65,536 slots in all"
        )
    texts = select_id_and_text(docs)
    aggregated = (
        texts.mapInArrow(_count_words, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    counts = materialize(aggregated, "word-counts")
    n_tokens, vocab_size = counts.agg(coalesce(F.sum("n"), lit(0)), count("*")).first()

    slots = _assign_word_slots(counts, classes, class_slots)
    network = LogBilinearNetwork.untrained(_compute_smoothed_slot_counts(counts, slots))
    if n_tokens:
        chunks = materialize(_stretches(texts, slots), "stretches")
        warm_trainer = _warm_up(chunks, network, n_tokens, warm_up_tokens)
        network = _train_in_shards(chunks, warm_trainer, n_tokens, shard_tokens)
    return LanguageModel(
        counts,
        _select_frequent_words(counts, broadcast_words),
        n_tokens,
        vocab_size,
        slots,
        network,
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each ``text`` under the model and under a smoothed unigram baseline.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (the baseline), ``score``
    and ``perplexity``. A null or empty text is scored as just the end token. Each input row produces one output row,
    even if ``doc_id`` is null or duplicated. Other columns are ignored, and empty input produces empty output. Each
    text is scored whole, which takes about 20 times its size in task memory.
    """
    model_state = model.frequent, model.slots, model.network
    broadcast_state = docs.sparkSession.sparkContext.broadcast(model_state)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_row_slices(batches, _SLICE_BYTES):
            yield _score_slice(rows, *broadcast_state.value)

    schema = "doc_id long, n_tokens long, n_known long, counted double, predicted double, rare array<string>"
    scored = select_id_and_text(docs).mapInArrow(score_batches, schema)
    partial_scores = materialize(
        scored.withColumn("row", monotonically_increasing_id()), "lm-scores"
    )

    # A rare word's count adds the same term to both scores, so it can be joined in after its slot is predicted.
    rare_counts = partial_scores.select("row", explode("rare").alias("word")).join(
        model.counts, "word"
    )
    correction = F.sum(log10(1 + col("n") / SMOOTHING))
    corrections = rare_counts.groupBy("row").agg(
        count("*").alias("found"), correction.alias("gain")
    )
    log_count_sum = col("counted") + coalesce("gain", lit(0.0))
    log_normalizer = float(np.log10(model.tokens + SMOOTHING * (model.distinct + 1)))
    return (
        partial_scores.drop("rare")
        .join(corrections, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (col("n_known") + coalesce("found", lit(0))).alias("n_known"),
            (log_count_sum - col("n_tokens") * log_normalizer).alias("base_score"),
            (log_count_sum + col("predicted")).alias("score"),
            F.pow(10, -(log_count_sum + col("predicted")) / col("n_tokens")).alias(
                "perplexity"
            ),
        )
    )


def _score_slice(
    rows: pa.RecordBatch,
    frequent: pa.Table,
    slots: WordSlots,
    network: LogBilinearNetwork,
) -> pa.RecordBatch:
    """Compute partial scores from the frequent-word counts only, and list the remaining words in ``rare``."""
    vocab, token_ids, offsets = _tokenize(rows["text"])
    counts = (
        frequent["n"].take(pc.index_in(vocab, frequent["word"])).fill_null(0).to_numpy()
    )
    log_lifts = network.log_lifts(_build_trigrams(slots.of(vocab)[token_ids], offsets))
    network_scores = (log_lifts - np.log(network.masses.sum())) / np.log(10)

    is_rare = (counts == 0)[token_ids]
    n_tokens = np.diff(offsets).astype(np.int64)
    n_rare = sum_by_offsets(is_rare, offsets)
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "n_tokens": n_tokens,
            "n_known": n_tokens - n_rare,
            "counted": sum_by_offsets(np.log10(counts + SMOOTHING)[token_ids], offsets),
            "predicted": sum_by_offsets(network_scores, offsets),
            "rare": pa.ListArray.from_arrays(
                lengths_to_offsets(n_rare), vocab.take(token_ids[is_rare])
            ),
        }
    )
