"""Test cross-parsing against a brute-force reference, and language identification on held-out texts."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from commentlens.llm import queries
from commentlens.llm.language_id import (
    PhraseCounter,
    cross_parse,
    normalize_texts,
    identify_languages,
    calibrate_foreign_threshold,
    train_language_profiles,
)
from tests.llm.corpus import (
    ITALIAN_TEXT,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    index_by_doc_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def count_greedy_phrases(text: bytes, sample: bytes) -> int:
    num_phrases = offset = 0
    while offset < len(text):
        length = 1
        while (
            offset + length < len(text) and text[offset : offset + length + 1] in sample
        ):
            length += 1
        num_phrases = num_phrases + 1
        offset = offset + length
    return num_phrases


@settings(deadline=None)
@given(
    st.text("ab é", max_size=60),
    st.lists(st.text("abcÉ .1", max_size=700), min_size=1, max_size=4),
)
def test_phrase_counts_match_greedy_longest_match(sample, texts):
    phrase_counts, _ = cross_parse(pa.array(texts), [PhraseCounter(sample.encode())])
    for text, count in zip(texts, phrase_counts[:, 0]):
        normalized = normalize_texts(pa.array([text]))[0].tobytes()
        assert count == count_greedy_phrases(normalized, sample.encode())


def test_phrase_can_be_as_long_as_sample():
    sample = normalize_texts(
        pa.array([generate_prose(random.Random(0), 500) + "ab" * 350])
    )[0].tobytes()
    texts = [sample[:20_000].decode(), "", "ab" * 5_000, sample[300:9_000].decode() * 3]
    phrase_counts = cross_parse(pa.array(texts), [PhraseCounter(sample)])[0][
        :, 0
    ].tolist()
    assert phrase_counts[0] == 1 and phrase_counts == [
        count_greedy_phrases(text.encode(), sample) for text in texts
    ]


def test_identifies_languages_and_handles_edge_cases(spark):
    rng = random.Random(1)
    doc_counts = {"en": 200, "de": 10, "ru": 3}
    labelled = [
        (generate_prose(rng, 12, code), code)
        for code, count in doc_counts.items()
        for _ in range(count)
    ]
    labelled += [
        (None, "xx"),
        ("123", "xx"),
        ("no language given", None),
        *labelled[:5],
    ]
    profiles = train_language_profiles(
        with_conflicting_columns(
            spark.createDataFrame(labelled, "text string, lang string"), "share"
        )
    )
    assert (
        set(profiles) == set(doc_counts) and max(map(len, profiles.values())) < 33_000
    )

    codes = list(SYLLABLES) * 30
    mostly_russian = generate_prose(rng, 3, "en") + generate_prose(rng, 3000, "ru")
    texts = [
        *(generate_prose(rng, 2, code) for code in codes),
        mostly_russian,
        "好看的电影" * 9,
        *EDGE_CASE_TEXTS,
    ]
    predictions = index_by_doc_id(
        identify_languages(
            with_conflicting_columns(documents(spark, texts), "score", "lang"), profiles
        )
    )
    assert [predictions[n].lang_pred for n in range(91)] == [*codes, "ru"]
    assert (
        min(predictions[n].score for n in range(91)) > 0.9
        and predictions[91].score < 0.01
    )
    assert [
        (predictions[n].lang_pred, predictions[n].score, predictions[n].bits_per_byte)
        for n in range(92, 96)
    ] == [("und", 0, None)] * 4
    assert all(
        0 <= row.score <= 1 and row.lang == "mine" for row in predictions.values()
    )


@pytest.mark.parametrize("codes", [["en"], ["en", "en"], ["en", "de", "ru"]])
def test_calibrated_threshold_separates_known_from_unknown_languages(codes):
    rng = random.Random(2)
    profiles = {
        f"{code}{n}": normalize_texts(pa.array([generate_prose(rng, 500, code)]))[
            0
        ].tobytes()
        for n, code in enumerate(codes)
    }
    counters = [PhraseCounter(sample) for sample in profiles.values()]
    phrase_counts, lengths = cross_parse(
        pa.array(
            [*(generate_prose(rng, 5, code) for code in codes * 20), ITALIAN_TEXT]
        ),
        counters,
    )
    *known_costs, foreign_cost = (
        phrase_counts * [counter.bits_per_phrase for counter in counters]
    ).min(axis=1) / lengths
    assert (
        max(known_costs)
        < calibrate_foreign_threshold(profiles)
        < min(foreign_cost, 2.5 * max(known_costs))
    )
    assert all(
        calibrate_foreign_threshold(tiny_profiles) > 0
        for tiny_profiles in ({}, {"a": b""}, {"a": b"x"})
    )


def test_handles_ties_empty_profiles_and_empty_input(spark):
    docs = documents(spark, ["same words", "same words"], [None, None])
    tied_rows = identify_languages(
        docs, {"b": b"same words", "a": b"same words"}
    ).collect()
    assert [(row.lang_pred, round(row.score, 2)) for row in tied_rows] == [
        ("a", 0.5)
    ] * 2
    profiles = train_language_profiles(
        documents(spark, []).withColumn("lang", lit("en"))
    )
    assert profiles == {} and {
        row.lang_pred for row in identify_languages(docs, profiles).collect()
    } == {"und"}
    assert identify_languages(documents(spark, []), {"a": b"text"}).isEmpty()


def test_raises_when_max_languages_exceeded(spark):
    with pytest.raises(ValueError, match="max_languages"):
        train_language_profiles(
            spark.range(3).selectExpr("'text' text", "string(id) lang"), max_languages=2
        )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    held_out = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(held_out) > 200 and sum(
        row.lang == row.lang_pred for row in held_out
    ) > 0.99 * len(held_out)
