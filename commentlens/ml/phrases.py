"""Building the translator's phrase table and looking up translation options for a text.

Phrases are keyed by language and first source unit, so a text needs one lookup per unit, followed by a match against
the rest of each phrase. A key with only a language holds null-aligned English words, which have no source counterpart.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    lit,
    log,
    split,
    struct,
    to_json,
    when,
)

from commentlens.functions.text import tokens
from commentlens.ml.alignment import LETTER_MARKER, PAUSE_MARKER, tokenize_source
from commentlens.ml.decoding import TranslationOption
from commentlens.ml.english import RARE_TOKEN, SENTENCE_BOUNDARY, EnglishLanguageModel
from commentlens.operators.common import join_lookup, join_lookup_by_size, top_per_group
from commentlens.session import materialize

# ``value`` is a JSON list of ``Phrase``, and ``n`` is their total occurrence count.
PHRASE_TABLE_SCHEMA = "key string, value string, n bigint"

# Keep each phrase's most frequent translations, and prune any that are much rarer than the top one.
_MAX_TRANSLATIONS_PER_PHRASE = 4
_MIN_RELATIVE_COUNT = 0.05

# Each glossary entry counts as this many occurrences.
_GLOSSARY_PSEUDOCOUNT = 2

# Only phrases reordered in at least this share of their occurrences are tried out of order.
_MIN_REORDER_SHARE = 0.15

# The cost of an out-of-vocabulary word, and the extra cost per letter when its word boundary is also unknown.
_UNKNOWN_COST = 3.0
_LETTER_COST = 4.0
_MAX_WORD_LETTERS = 6

# The extra cost of treating an out-of-vocabulary word as outside any sentence, like a mention or a timestamp.
_ASIDE_COST = 4.0


class Phrase(NamedTuple):
    """A phrase pair: source ``units``, ``english`` translation, ``cost`` and forward reordering rate (``moved``)."""

    units: list[str]
    english: str
    cost: float
    moved: float


def phrase_key(language: Column, unit: Column) -> Column:
    """Build the lookup key for phrases in ``language`` that start with ``unit``."""
    return concat(language, lit(" "), unit)


def build_phrase_table(
    phrase_counts: DataFrame, glossary: DataFrame, ngrams: DataFrame
) -> DataFrame:
    """Build the phrase table from the output of ``count_phrases`` and the glossary entries in the same languages.

    The result follows ``PHRASE_TABLE_SCHEMA``. A phrase's cost is the sum of two negative log-probabilities: of the
    phrase given the class of its translation, which the n-gram model predicts, and of the translation given the phrase.
    """
    languages_df = phrase_counts.select("language").distinct()
    glossary_pairs_df = (
        glossary.distinct()
        .join(languages_df, "language", "left_semi")
        .select(
            "language",
            array_join(tokenize_source(col("word")), " ").alias("foreign"),
            array_join(tokens(col("translation")), " ").alias("english"),
            lit(_GLOSSARY_PSEUDOCOUNT).alias("n"),
            lit(0).alias("moved"),
        )
    )
    boundaries_df = languages_df.select(
        "language", lit(""), lit(SENTENCE_BOUNDARY), lit(1), lit(0)
    )
    grouped_pairs = (
        phrase_counts.unionByName(glossary_pairs_df.filter("foreign <> ''"))
        .union(boundaries_df)
        .groupBy("language", "foreign", "english")
    )
    vocabulary_df = ngrams.filter("context = ''").selectExpr(
        "word AS english", "word AS class"
    )
    pair_counts_df = grouped_pairs.agg(
        F.sum("n").alias("n"), F.sum("moved").alias("moved")
    )
    pair_counts_df = materialize(
        pair_counts_df.join(broadcast(vocabulary_df), "english", "left").fillna(
            RARE_TOKEN, "class"
        ),
        "phrase-counts",
    )

    key_columns = ["language", "foreign"]
    n = col("n")
    class_totals_df = pair_counts_df.groupBy("language", "class").agg(
        F.sum(n).alias("of_class")
    )
    phrase_totals_df = pair_counts_df.groupBy(*key_columns).agg(
        F.sum(n).alias("of_phrase"), F.max(n).alias("most")
    )
    top_pairs_df = join_lookup(
        top_per_group(
            pair_counts_df,
            key_columns,
            [desc(n), "english"],
            _MAX_TRANSLATIONS_PER_PHRASE,
        ),
        phrase_totals_df,
        key_columns,
    )
    top_pairs_df = join_lookup_by_size(
        top_pairs_df, class_totals_df, ["language", "class"], col("foreign")
    )
    is_null_aligned = col("foreign") == ""
    cost = log(col("of_class") / n) + when(is_null_aligned, 0).otherwise(
        log(col("of_phrase") / n)
    )
    units = split("foreign", " ")
    fields = (
        units,
        col("english"),
        F.round(cost, 3),
        F.round((col("moved") + 0.02) / (n + 2), 4),
    )
    phrase_struct = struct(
        *(value.alias(name) for name, value in zip(Phrase._fields, fields))
    )
    return (
        top_pairs_df.filter(
            (n >= _MIN_RELATIVE_COUNT * col("most"))
            | (col("english") == SENTENCE_BOUNDARY)
        )
        .groupBy(phrase_key(col("language"), units[0]).alias("key"))
        .agg(
            to_json(array_sort(collect_list(phrase_struct))).alias("value"),
            F.sum(n).alias("n"),
        )
    )


def get_translation_options(
    units: list[str],
    lookup_phrases: Callable[[str], Sequence[Phrase]],
    language_model: EnglishLanguageModel,
) -> list[TranslationOption] | None:
    """Return all translation options for each span, or None if no phrase matches. Unknown words pass through unchanged."""
    options = []
    for start, unit in enumerate(units):
        for phrase in lookup_phrases(unit):
            if units[start : (end := start + len(phrase.units))] == phrase.units:
                monotone_cost = phrase.cost - math.log1p(-min(phrase.moved, 0.99))
                reorder_cost = (
                    phrase.cost - math.log(phrase.moved)
                    if phrase.moved >= _MIN_REORDER_SHARE
                    else math.inf
                )
                options.append(
                    TranslationOption(
                        start,
                        end,
                        phrase.english,
                        language_model.classes(phrase.english.split()),
                        monotone_cost,
                        reorder_cost,
                    )
                )
    known_positions = {
        option.start for option in options if option.end == option.start + 1
    }
    return (
        [*options, *_get_unknown_word_options(units, known_positions, language_model)]
        if options
        else None
    )


def _get_unknown_word_options(
    units: list[str], known_positions: set[int], language_model: EnglishLanguageModel
) -> Iterator[TranslationOption]:
    for start, unit in enumerate(units):
        if unit.startswith(LETTER_MARKER):
            word = ""
            for letter in units[start : start + _MAX_WORD_LETTERS]:
                if not letter.startswith(LETTER_MARKER):
                    break
                word += letter[1:]
                cost = _UNKNOWN_COST + _LETTER_COST * len(word)
                yield TranslationOption(
                    start, start + len(word), word, (RARE_TOKEN,), cost, math.inf
                )
        elif start not in known_positions:
            word = SENTENCE_BOUNDARY if unit == PAUSE_MARKER else unit
            yield TranslationOption(
                start,
                start + 1,
                word,
                language_model.classes([word]),
                _UNKNOWN_COST,
                math.inf,
            )
            yield TranslationOption(
                start, start + 1, word, (), _UNKNOWN_COST + _ASIDE_COST, math.inf
            )
