"""Tests for the piece transducer, using the SentencePiece library as the reference."""

from __future__ import annotations

import os
import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from commentlens.llm import queries
from commentlens.llm.piece_transducer import (
    BPE,
    BYTE,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    PieceModel,
    PieceTransducer,
)
from commentlens.llm.sentence_pieces import DEFAULT_MODEL, decode_pieces, encode_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    with_conflicting_columns,
)

MODEL_PROTO = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL_PROTO)

USER_DEFINED = 4


def encode_varint(value: int) -> bytes:
    """Encode an integer as a varint: seven bits per byte, least significant group first."""
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def encode_proto_field(field_number: int, value: int | float | bytes) -> bytes:
    """Serialize a single protobuf field."""
    if isinstance(value, bytes):
        return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
    return encode_varint(field_number * 8) + encode_varint(value)


def piece(text: str, score: float, piece_type: int) -> bytes:
    """Serialize one vocabulary entry of a SentencePiece model proto."""
    return encode_proto_field(
        1,
        encode_proto_field(1, text.encode())
        + encode_proto_field(2, score)
        + encode_proto_field(3, piece_type),
    )


def make_synthetic_model(
    seed: int,
    model_type: int,
    adds_space: int = 1,
    collapse_spaces: int = 0,
    byte_fallback: bool = True,
    rules: str | None = None,
) -> bytes:
    """Build a model proto with random pieces over a three-character alphabet.

    Merge scores may tie, and a merge may rank ahead of the merges that produce its parts.
    """
    rng = random.Random(seed)
    multi_char_pieces = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product("aé▁", repeat=size)
    ]
    random_score = (
        (lambda: -float(rng.randint(1, 12)))
        if model_type == BPE
        else (lambda: -rng.uniform(1, 9))
    )
    pieces = [
        ("<unk>", 0.0, UNKNOWN),
        *((f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)),
    ]
    pieces += [
        (text, random_score(), NORMAL)
        for text in [*"aé▁", *rng.sample(multi_char_pieces, 50)]
    ]
    trainer_spec = encode_proto_field(3, model_type) + encode_proto_field(
        35, int(byte_fallback)
    )
    charsmap_spec = (
        SentencePieceNormalizer(rule_name=rules).serialized_normalizer_spec()
        if rules
        else b""
    )
    normalizer_spec = (
        charsmap_spec
        + encode_proto_field(3, adds_space)
        + encode_proto_field(4, collapse_spaces)
        + encode_proto_field(5, 1)
    )
    return (
        b"".join(piece(*entry) for entry in pieces)
        + encode_proto_field(2, trainer_spec)
        + encode_proto_field(3, normalizer_spec)
    )


def test_encode_and_decode_match_reference():
    rng = random.Random(1)
    transducer = PieceTransducer(PieceModel.parse(MODEL_PROTO))
    fragments = [
        *"aeéß好👍́\n\t\x00▁.-=1",
        " ",
        " ",
        "   ",
        "<s>",
        "<0x41>",
        *(REFERENCE_TOKENIZER.decode([n]) for n in range(259, 32_000, 37)),
    ]
    texts = [
        "".join(
            rng.choices(
                fragments[: rng.choice([20, None]) or None], k=rng.randint(0, 40)
            )
        )
        for _ in range(3000)
    ]
    texts += [*EDGE_CASE_TEXTS[1:], " " * 1000, "=" * 1001, "a" * 300_000]
    encoded = transducer.encode(pa.array(texts))
    assert encoded.to_pylist() == REFERENCE_TOKENIZER.encode(texts)
    assert transducer.decode(encoded).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]

    random_ids = [
        [rng.choice([0, 1, 2, 35, 259, rng.randrange(259, 32_000)]) for _ in range(4)]
        for _ in range(1000)
    ]
    assert transducer.decode(
        pa.array(random_ids)
    ).to_pylist() == REFERENCE_TOKENIZER.decode(random_ids)


@pytest.mark.parametrize(
    ("seed", "adds_space", "squeezes"), [(1, 1, 0), (2, 0, 0), (3, 1, 1), (4, 0, 1)]
)
@pytest.mark.parametrize("kind", [BPE, UNIGRAM])
def test_synthetic_models_match_reference(kind, seed, adds_space, squeezes):
    model_proto = make_synthetic_model(seed, kind, adds_space, squeezes)
    rng = random.Random(seed)
    reference = SentencePieceProcessor(model_proto=model_proto)
    texts = ["".join(rng.choices("aaéé  ü", k=rng.randint(0, 25))) for _ in range(2000)]
    actual = (
        PieceTransducer(PieceModel.parse(model_proto))
        .encode(pa.array(texts))
        .to_pylist()
    )
    expected = reference.encode(texts)
    # Ignore order for unigram models: permutations of the same pieces are equally probable.
    assert (
        actual == expected
        if kind == BPE
        else list(map(sorted, actual)) == list(map(sorted, expected))
    )


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize(("adds_space", "squeezes"), [(1, 0), (0, 0), (1, 1)])
def test_normalization_rules_match_reference(rules, adds_space, squeezes):
    model_proto = make_synthetic_model(5, BPE, adds_space, squeezes, rules=rules)
    rng = random.Random(5)
    # Composable letters and combining marks, ligatures, width variants, control characters and unusual whitespace.
    edge_case_chars = "aeAÉé \u0301\u0323\u0302\u1100\u1161\u11a8ｶﾞﬁ①ａ㍿\ufdfa¨\x00\x01\t\n\xa0\u3000\u200b▁"
    texts = [
        "".join(rng.choices(edge_case_chars, k=rng.randint(0, 12))) for _ in range(3000)
    ]
    all_chars = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts += ["".join(all_chars[offset::97]) for offset in range(97)] + [
        "e",
        "\u0301",
        *EDGE_CASE_TEXTS[1:],
    ]
    transducer = PieceTransducer(PieceModel.parse(model_proto))
    assert transducer.encode(pa.array(texts)).to_pylist() == SentencePieceProcessor(
        model_proto=model_proto
    ).encode(texts)
    assert transducer.encode(pa.array([None, ""], pa.string())).to_pylist() == [[], []]


@pytest.mark.parametrize("kind", [BPE, UNIGRAM])
def test_consecutive_oov_characters_become_one_unknown_piece_without_byte_fallback(
    kind,
):
    model_proto = make_synthetic_model(6, kind, adds_space=0, byte_fallback=False)
    rng = random.Random(6)
    reference = SentencePieceProcessor(model_proto=model_proto)
    transducer = PieceTransducer(PieceModel.parse(model_proto))
    texts = ["".join(rng.choices("aé ü好x", k=rng.randint(0, 12))) for _ in range(2000)]
    actual = transducer.encode(pa.array(texts)).to_pylist()
    expected = reference.encode(texts)
    assert (
        actual == expected
        if kind == BPE
        else list(map(sorted, actual)) == list(map(sorted, expected))
    )
    assert transducer.decode(pa.array([*actual, [-1]])).to_pylist() == [
        *reference.decode(actual),
        "\ufffd",
    ]


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel.parse(
            piece("<sep>", 0.0, USER_DEFINED) + make_synthetic_model(1, BPE)
        )


def test_dataframe_round_trip_preserves_rows_and_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "a▁b"]
    encoded_df = encode_pieces(
        with_conflicting_columns(
            documents(spark, texts, [*range(7), None, None, 9]), "ids", "round_trip"
        )
    )
    assert [(row.ids, row.round_trip, row.row) for row in encoded_df.collect()] == [
        (REFERENCE_TOKENIZER.encode(text or ""), text != "a▁b", "mine")
        for text in texts
    ]
    assert [row.text for row in decode_pieces(encoded_df).collect()] == [
        "",
        *texts[1:-1],
        "a b",
    ]

    edge_case_df = spark.createDataFrame(
        [(None,), ([],), ([None, -1, 32_000, 200],)], "ids array<int>"
    )
    assert [row.text for row in decode_pieces(edge_case_df).collect()] == [
        None,
        "",
        "�" * 4,
    ]
    assert decode_pieces(encode_pieces(documents(spark, []))).isEmpty()


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    actual = index_by_doc_id(queries.sentence_piece_ids(spark, sample_dir))
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = REFERENCE_TOKENIZER.encode(row["text"])
        assert actual[row["doc_id"]][1:] == (len(ids), ids, True)
