"""Tests for cleaning, language detection, translation and scoring on fixed examples and random text."""

from __future__ import annotations

import random
import sys
import unicodedata

import pytest
from pyspark.sql.functions import col, concat

from commentlens.functions import text as T
from commentlens.functions.country import infer_country
from commentlens.functions.emoji import EmojiCatalog
from commentlens.operators.cleaning import clean
from commentlens.operators.enrichment import enrich_with_drop_reason, enrich
from commentlens.operators.origin import with_language
from commentlens.operators.scoring import with_polarity, with_sentiment
from commentlens.operators.vocabulary import Vocabulary
from commentlens.sources.data_folder import DataFolder
from tests import awkward, by_hand
from tests.building import in_order, make_indexed_df
from tests.comparing import to_sorted_rows

CLEANING_CASES = {
    "  Great VIDEO!!!  ": "great video",
    "see https://a.example/x?y=1 now": "see now",
    "www.a.example": None,
    "HTTP://A.EXAMPLE": "httpaexample",
    "awwww so cute": "a so cute",
    "awww so cute": "awww so cute",
    "http://a.example\u00a0kept": "kept",
    "don't like it": "dont like it",
    "good,bad": "goodbad",
    "ok!": None,
    "好看": None,
    "a b": "a b",
    "1,000": None,
    "12 34": "12 34",
    "١٢٣": None,
    "¹²³": None,
    "½½½": "½½½",
    "___": "___",
    "¡Qué BUENO!": "qué bueno",
    "cafe\u0301": "cafe",
    "খুব ভালো": "খব ভল",
    "one\u00a0\t\ntwo": "one two",
    "İYİ": "i\u0307yi\u0307",
    "ΟΔΟΣ ΣΟΣ": "οδος σος",
    "good👍": "goodthumbs_up",
    "👍👍🏽": "thumbs_upthumbs_up_medium_skin_tone",
    "𝐛𝐨𝐥𝐝 𝟏": "𝐛𝐨𝐥𝐝 𝟏",
    " \t\n": None,
    "": None,
    None: None,
}

LANGUAGE_CASES = {
    "the song is good": "en",
    "EL video ES bueno": "es",
    "un un un the is": "en",
    "so": "unknown",
    "so what": "de",
    "un song": "es",
    "oven song": "unknown",
    "это the": "en",
    "этот the": "ru",
    "هذا رائع": "ar",
    "খুব ভালো ab": "bn",
    "12345": "unknown",
    None: "unknown",
}

POLARITY_CASES = {
    "good": 0.7,
    "very good": 0.91,
    "very best": 1.0,
    "not good": -0.35,
    "not, very GOOD": -0.455,
    "don’t good": -0.35,
    "not the good": 0.7,
    "not not good": -0.35,
    "super good": 0.7,
    "hardly good": -0.1375,
    "good bad": 0.0,
    "plain good": 0.35,
    "idle song": 0.0,
    None: None,
}


@pytest.fixture(scope="module")
def random_texts() -> list[str | None]:
    rng = random.Random(7)
    return [awkward.text(rng) for _ in range(4000)]


@pytest.fixture(scope="module", params=["embedded", "joined"])
def either_vocabulary(request, spark, awkward_dir) -> Vocabulary:
    """Return the same vocabulary with its lookup tables embedded (within the size limit) or joined (above it)."""
    vocabulary = Vocabulary(
        DataFolder(spark, awkward_dir).table,
        10_000 if request.param == "embedded" else 3,
    )
    assert vocabulary.lexicon.is_embedded == (request.param == "embedded")
    return vocabulary


def test_cleaning_examples(spark, vocabulary):
    cleaned_by_comment = dict(
        in_order(
            clean(make_indexed_df(spark, list(CLEANING_CASES)), vocabulary.emoji),
            "comment",
            "cleaned_comment",
        )
    )
    assert {
        comment: cleaned_by_comment.get(comment) for comment in CLEANING_CASES
    } == CLEANING_CASES


def test_language_examples(spark, vocabulary):
    detected_df = with_language(
        make_indexed_df(spark, list(LANGUAGE_CASES)), vocabulary.stop_words
    )
    assert dict(in_order(detected_df, "comment", "language")) == LANGUAGE_CASES


def test_polarity_examples(spark, vocabulary):
    scored_df = with_polarity(
        make_indexed_df(spark, list(POLARITY_CASES)), vocabulary.lexicon
    )
    assert dict(in_order(scored_df, "comment", "polarity")) == POLARITY_CASES


def test_mean_polarity_at_threshold_is_neutral_in_any_word_order(spark, vocabulary):
    texts = [
        "fair fine neat",
        "neat fine fair",
        "fine neat fair",
        "meh",
        "neat",
        " ab ",
        None,
    ]
    labels = in_order(
        with_sentiment(make_indexed_df(spark, texts), vocabulary.lexicon), "sentiment"
    )
    assert labels == ["neutral"] * 4 + ["positive", "unknown", "unknown"]


def test_infer_country_prefers_place_names_over_language(spark):
    cases = [
        ("Saludos desde COLOMBIA", "es", "Colombia"),
        ("Punjabi music", "en", "India"),
        ("from Punjab to Colombia", "en", "Colombia"),
        ("see www.colombia.example", "unknown", "Colombia"),
        ("hola", "es", "Spain"),
        ("salut", "fr", "Unknown"),
        (None, "en", "United States"),
    ]
    df = spark.createDataFrame(
        cases, "comment string, language string, expected string"
    )
    assert df.filter(
        infer_country(col("comment"), col("language")) != col("expected")
    ).isEmpty()


def test_character_classes_match_python(spark):
    """Check all of Unicode, except letters and numbers that are newer than the JVM's Unicode tables."""
    characters = [
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c)[0] != "C" or c < "\xff"
    ]
    comment = col("comment")
    classified_df = (
        make_indexed_df(spark, characters)
        .filter(~comment.rlike(r"\p{Cn}"))
        .select(
            "comment",
            T.is_blank(comment),
            T.trim(comment) == "",
            T.is_all_digits(comment),
            T.strip_symbols(concat(comment, comment)) == concat(comment, comment),
        )
    )
    table = classified_df.toArrow()
    assert table.num_rows > 140_000
    for character, *flags in zip(*(column.to_pylist() for column in table.columns)):
        is_preserved = character.isspace() or by_hand.is_word_character(character)
        assert flags == [
            character.isspace(),
            character.isspace(),
            character.isdigit(),
            is_preserved,
        ], character


def test_emoji_functions_match_reference_implementation(
    spark, vocabulary, random_texts
):
    texts = [text for text in random_texts if text is not None]
    emoji = vocabulary.emoji
    comment = col("comment")
    results = in_order(
        make_indexed_df(spark, texts),
        emoji.name(comment),
        emoji.strip(comment),
        emoji.count(comment),
    )
    for text, result in zip(texts, results, strict=True):
        tokens = by_hand.tokenize_emoji(text)
        non_emoji_tokens = [
            token for token in tokens if token not in awkward.EMOJI_NAMES
        ]
        assert result == (
            by_hand.named(text),
            "".join(non_emoji_tokens),
            len(tokens) - len(non_emoji_tokens),
        )


def test_emoji_catalog_supports_ascii_emoticons(spark):
    emoji = EmojiCatalog({":)": "smile", ":))": "grin"})
    comment = col("comment")
    results = in_order(
        make_indexed_df(spark, ["a:)b:))):", None]),
        emoji.name(comment),
        emoji.count(comment),
    )
    assert results == [("a:smile:b:grin:):", 2), (None, 0)]


def test_enrichment_matches_reference_implementation(
    spark, either_vocabulary, random_texts
):
    expected = []
    for text in random_texts:
        cleaned = by_hand.cleaned(text)
        language = by_hand.language(text)
        if cleaned and len(translated := by_hand.translated(cleaned, language)) >= 3:
            expected.append((text, cleaned, language, translated))
    columns = ("comment", "cleaned_comment", "language", "translated_comment")
    df = make_indexed_df(spark, random_texts)
    assert in_order(enrich(df, either_vocabulary), *columns) == expected
    assert (
        in_order(
            enrich_with_drop_reason(df, either_vocabulary).filter("reason IS NULL"),
            *columns,
        )
        == expected
    )


def test_scoring_matches_exact_arithmetic_reference(
    spark, either_vocabulary, random_texts
):
    df = make_indexed_df(spark, random_texts)
    assert in_order(
        with_polarity(df, either_vocabulary.lexicon), "hits", "polarity"
    ) == [
        (
            (0, None)
            if text is None
            else (
                len(by_hand.get_lexicon_match_scores(text)),
                float(by_hand.polarity(text)),
            )
        )
        for text in random_texts
    ]
    labels = in_order(with_sentiment(df, either_vocabulary.lexicon), "sentiment")
    assert labels == list(map(by_hand.label, random_texts))


def test_very_long_text_is_not_truncated(spark, either_vocabulary):
    text = "oven 👍 " * 50_000 + " " * 200_000 + "el video es muy bueno"
    enriched_df = enrich(make_indexed_df(spark, [text]), either_vocabulary)
    scored_df = with_polarity(
        enriched_df, either_vocabulary.lexicon, "translated_comment"
    )
    [(language, translated, hits)] = in_order(
        scored_df, "language", "translated_comment", "hits"
    )
    assert (language, hits) == ("es", 50_001)
    assert translated.endswith("thumbs_up a video es very Good!")


def test_scoring_preserves_duplicate_and_near_duplicate_rows(spark, either_vocabulary):
    df = spark.range(0, 40, 1, 2).selectExpr(
        "timestamp_micros(id % 2) AS ts",
        "get(array('good', 'bad bad', '', NULL, 'good'), int(id % 5)) AS comment",
        "map('bytes', binary('x')) AS extra",
    )
    scored_df = with_polarity(df, either_vocabulary.lexicon)
    expected_df = df.selectExpr(
        "*", "CASE comment WHEN 'good' THEN 1 WHEN 'bad bad' THEN 2 ELSE 0 END AS hits"
    )
    assert to_sorted_rows(scored_df.drop("polarity")) == to_sorted_rows(expected_df)


def test_input_is_scanned_once_across_all_lookups(spark, either_vocabulary):
    df = spark.range(10).selectExpr("string(id) AS comment")
    scored_df = with_sentiment(
        enrich(df, either_vocabulary), either_vocabulary.lexicon, "translated_comment"
    )
    assert (
        scored_df._jdf.queryExecution().optimizedPlan().toString().count("Range (0, 10")
        == 1
    )


def test_only_total_size_determines_whether_lookup_table_is_embedded(spark):
    glossary_df = spark.createDataFrame(
        [("es", "uno", "one" * 100)], "language string, word string, translation string"
    )
    assert Vocabulary(lambda name: glossary_df).glossary.is_embedded
    assert not Vocabulary(
        lambda name: glossary_df, max_embedded=300
    ).glossary.is_embedded

    emoji = Vocabulary(
        lambda name: spark.createDataFrame(
            [("👍", "up" * 500)], "emoji string, name string"
        )
    ).emoji
    assert in_order(
        clean(make_indexed_df(spark, ["👍"]), emoji), "cleaned_comment"
    ) == ["up" * 500]
