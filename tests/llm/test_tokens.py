"""Tests for the text encoder, range coder, token files and sequence packing."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, overlay
from tokenizers import Tokenizer

from commentlens.llm import queries, tokens, word_memory
from commentlens.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from commentlens.llm.range_coder import CorruptBlockError, decode_block, encode_block
from commentlens.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_DIR / tokens.DEFAULT_TOKENIZER))
TEXT_FRAGMENTS = [
    *"aAbZJ\u030c×àíßéÉ'sd.,!?:0 \n\x00\x1c\x85́　Σİ™👍",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "wordy" * 4,
    "the ",
]


def ids_of(text: str | None, tokenizer: Tokenizer = REFERENCE_TOKENIZER) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def unpack_token_ids(blob: bytes) -> list[int]:
    return np.frombuffer(blob, "<u4").tolist()


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", [tokens.DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
@pytest.mark.parametrize("memory_bits", [3, 16])
def test_encoder_matches_reference_tokenizer(monkeypatch, name, memory_bits):
    monkeypatch.setattr(word_memory, "_SLOT_BITS", memory_bits)
    encoder = tokens.TextEncoder((TOKENIZER_DIR / name).read_text())
    rng = random.Random(1)
    reference = Tokenizer.from_file(str(TOKENIZER_DIR / name))
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 30))) for _ in range(1500)
    ]
    for texts in (
        EDGE_CASE_TEXTS,
        random_texts,
        random_texts,
        [generate_prose(rng, 20, "de") for _ in range(20)],
        [None],
        [],
    ):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()), 1)
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            ids_of(text, reference) for text in texts
        ]


@settings(max_examples=25, deadline=None)
@given(
    st.sampled_from([1, 2, 7, 49_408, 1 << 19]),
    st.integers(0, 3000),
    st.floats(0, 1),
    st.integers(0, 99),
)
def test_range_coder_round_trips_arbitrary_ids(
    vocab_size, count, repetition_rate, seed
):
    rng = np.random.default_rng(seed)
    ids = np.where(
        rng.random(count) < repetition_rate,
        np.arange(count) % 5,
        rng.integers(0, 1 << 19, count),
    )
    assert (
        decode_block(encode_block(ids % vocab_size, vocab_size)).tolist()
        == (ids % vocab_size).tolist()
    )


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    order1_transitions = rng.permutation(32)
    order2_transitions = rng.integers(0, 32, (32, 32))
    order1, order2 = [0], []
    while len(order1) < 200_000:
        order1.append(
            order1_transitions[order1[-1]] if rng.random() < 0.9 else rng.integers(32)
        )
        order2.append(
            order2_transitions[order2[-2], order2[-1]]
            if len(order2) > 1 and rng.random() < 0.9
            else rng.integers(32)
        )

    def bits_per_token(ids) -> float:
        return 8 * len(encode_block(np.array(ids), 49_408)) / len(ids)

    assert 5 < bits_per_token(rng.integers(0, 32, 200_000)) < 5.4
    assert bits_per_token(order1) < 1.5 and bits_per_token(order2) < 2


def test_rejects_corrupt_blocks_and_out_of_range_ids():
    block = encode_block(np.arange(2000) % 97, 100)
    for corrupt_block in (
        block[:-1],
        block[:5],
        block[:40] + bytes([block[40] ^ 1]) + block[41:],
    ):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)
    with pytest.raises(ValueError, match="vocabulary"):
        encode_block(np.array([100]), 100)


def test_token_files_preserve_all_rows_in_doc_id_order(spark, tmp_path):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, 5) for _ in range(40)),
        "twice",
        "twice",
        "no id",
    ]
    doc_ids = [*rng.sample(range(-50, 1000), len(texts) - 3), 2000, 2000, None]
    docs_df = with_conflicting_columns(
        documents(spark, texts, doc_ids), "start", "ids", "part"
    ).repartition(3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_token_files(docs_df, f"{tmp_path}/tokens", block_text_bytes=2000)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    rows = sorted(
        read_token_files(spark, f"{tmp_path}/tokens").collect(),
        key=lambda row: row.start,
    )
    expected = sorted(
        zip(doc_ids, map(ids_of, texts)),
        key=lambda pair: -99 if pair[0] is None else pair[0],
    )
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in rows] == expected
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    blocks = pq.read_table(f"{tmp_path}/tokens/blocks")
    assert len(blocks) > len(blocks["part"].unique()) > 1


def test_reading_corrupt_token_file_raises(spark, tmp_path):
    write_token_files(documents(spark, ["some words"]), f"{tmp_path}/good")
    blocks_df = spark.read.parquet(f"{tmp_path}/good/blocks")
    blocks_df.withColumn("payload", overlay("payload", lit(b"??"), 16)).write.parquet(
        f"{tmp_path}/bad/blocks"
    )
    spark.read.parquet(f"{tmp_path}/good/index").write.parquet(f"{tmp_path}/bad/index")
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, f"{tmp_path}/bad").collect()


def test_empty_input_returns_no_tokens_or_sequences(spark, tmp_path):
    write_token_files(documents(spark, []), f"{tmp_path}/tokens")
    assert read_token_files(spark, f"{tmp_path}/tokens").isEmpty()
    assert assemble_sequences(
        assign_pieces_to_sequences(split_into_pieces(documents(spark, [])))
    ).isEmpty()


@given(
    st.integers(1, 70).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=60)
        )
    )
)
def test_best_fit_packing_matches_linear_scan(case):
    capacity, lengths = case
    bin_loads = []
    for length, bin_index, offset in zip(lengths, *pack_best_fit(lengths, capacity)):
        best_fit_load = max(
            (load for load in bin_loads if load + length <= capacity), default=None
        )
        if best_fit_load is None:
            bin_loads.append(0)
        assert offset == bin_loads[bin_index] == (best_fit_load or 0)
        bin_loads[bin_index] += length


@pytest.mark.parametrize("shard_pieces", [10_000, 500])
def test_packing_preserves_all_document_tokens(spark, shard_pieces):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(generate_prose(rng, rng.randint(1, 4)) for _ in range(200)),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(900, "the same row")] * 30]
    docs_df = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [n for n, _ in rows]),
        "length",
        "ids",
    )
    assigned_df = assign_pieces_to_sequences(
        with_conflicting_columns(split_into_pieces(docs_df, capacity=64), "offset"),
        64,
        shard_pieces,
    )

    pieces = assigned_df.collect()
    expected = [
        (str(doc_id), start // 64, start, ids[start : start + 64])
        for doc_id, ids in ((doc_id, ids_of(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 64)
    ]
    assert sorted(
        (str(p.doc_id), p.piece, p.start, unpack_token_ids(p.ids)) for p in pieces
    ) == sorted(expected)
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(assigned_df).collect()
    }
    assert all(
        sequences[p.sequence_id][p.offset : p.offset + p.length]
        == unpack_token_ids(p.ids)
        for p in pieces
    )
    assert (
        sum(map(len, sequences.values()))
        == sum(p.length for p in pieces)
        > 0.98 * 64 * len(sequences)
    )
    assert max(map(len, sequences.values())) == 64 and {p.shard for p in pieces} == {
        "mine"
    }


def test_queries_match_reference_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    expected = dict(
        zip(table["doc_id"].to_pylist(), map(ids_of, table["text"].to_pylist()))
    )
    starts = accumulate(map(len, expected.values()), initial=0)
    expected_rows = [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, ids), start in zip(expected.items(), starts)
    ]
    assert (
        sorted(queries.token_file_round_trip(spark, sample_dir).collect())
        == expected_rows
    )

    sequence_lengths = defaultdict(int)
    for piece in (
        queries.packed_sequences(spark, sample_dir).orderBy("offset").collect()
    ):
        assert piece.ids_crc32 == checksum(
            expected[piece.doc_id][piece.start : piece.start + 4096]
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    total_tokens = sum(map(len, expected.values()))
    assert (
        sum(sequence_lengths.values()) == total_tokens
        and max(sequence_lengths.values()) == 4096
    )
    assert len(sequence_lengths) <= 1.01 * total_tokens / 4096 + 1
