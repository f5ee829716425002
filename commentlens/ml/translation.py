"""Phrase-based statistical machine translation into English, trained on human-translated comments.

Spark aligns the translation pairs and counts three things: the translations of each source phrase, how often it is
moved forward in the English output, and the English n-grams. A beam search then picks the most likely words and word
order for each text, so a verb is reordered correctly even in a clause that was not seen in training.

The model is stored as two tables, so its size can scale with the training data.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from functools import cached_property, lru_cache
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    concat,
    count,
    floor,
    get,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pandas_udf,
    struct,
    transform,
    when,
    zip_with,
)

from commentlens.functions.emoji import EmojiCatalog
from commentlens.functions.language import needs_translation
from commentlens.functions.text import is_all_digits, is_short, tokens
from commentlens.ml.alignment import (
    ALIGNMENT_BAND,
    ALIGNMENT_PASSES,
    align,
    count_phrases,
    tokenize_source,
)
from commentlens.ml.decoding import BeamConfig, Decoder
from commentlens.ml.english import (
    MAX_NGRAMS,
    NGRAM_SCHEMA,
    EnglishLanguageModel,
    count_ngrams,
    tokenize_english,
)
from commentlens.ml.phrases import (
    PHRASE_TABLE_SCHEMA,
    Phrase,
    get_translation_options,
    phrase_key,
    build_phrase_table,
)
from commentlens.operators.cleaning import with_cleaned_text
from commentlens.operators.common import MAX_BROADCAST_BYTES, repartition_if_few_splits
from commentlens.operators.dictionary import LookupTable
from commentlens.operators.translation import with_translation_result
from commentlens.operators.user_code import guarded_call
from commentlens.session import materialize

log = logging.getLogger(__name__)


class TranslatorTables(NamedTuple):
    """The phrase table and English n-gram table of a trained translator."""

    phrases: DataFrame
    ngrams: DataFrame


def validate_pairs(pairs_df: DataFrame, emoji: EmojiCatalog) -> DataFrame:
    """Add ``cleaned_comment`` and ``problem``: the reason a ``comment``/``english`` pair is invalid, or null."""
    cleaned = col("cleaned_comment")
    language = col("language")
    invalid_reason = (
        when(is_short(cleaned) | is_all_digits(cleaned), "no_content")
        .when(language.isNull() | ~needs_translation(language), "no_foreign_language")
        .when(
            col("english").isNull() | (array_size(tokens(col("english"))) == 0),
            "no_english",
        )
    )
    return with_cleaned_text(pairs_df, emoji, "comment").withColumn(
        "problem", invalid_reason
    )


def stage_valid_pairs(pairs_df: DataFrame, emoji: EmojiCatalog) -> DataFrame:
    """Materialize the validated pairs to shared storage, log the counts per problem, and return the valid pairs."""
    validated_df = materialize(
        validate_pairs(repartition_if_few_splits(pairs_df), emoji), "pairs"
    )
    counts = dict(
        validated_df.groupBy(coalesce("problem", lit("usable"))).count().collect()
    )
    log.log(
        logging.WARNING if counts.keys() - {"usable"} else logging.INFO,
        "translation pairs: %s",
        counts,
    )
    return validated_df.where(col("problem").isNull()).drop("problem")


def train_translator(
    pairs_df: DataFrame,
    glossary: DataFrame,
    passes: int = ALIGNMENT_PASSES,
    band: int | None = ALIGNMENT_BAND,
    max_ngrams: int = MAX_NGRAMS,
) -> TranslatorTables:
    """Train a translator on valid pairs. The glossary extends the vocabulary of the languages in those pairs.

    ``band`` is the maximum alignment distance from the diagonal, in English words; None disables the limit.
    ``max_ngrams`` caps the size of the English language model.
    """
    source_tokens = tokenize_source(col("cleaned_comment"))
    english_tokens = tokenize_english(col("english"))
    tokenized_df = pairs_df.select(
        "language", source_tokens.alias("foreign"), english_tokens.alias("english")
    )
    indexed_df = materialize(
        tokenized_df.withColumn("pair", monotonically_increasing_id()), "split-pairs"
    )
    ngrams_df = materialize(
        count_ngrams(indexed_df, max_ngrams=max_ngrams), "english-model"
    )
    phrase_counts_df = materialize(
        count_phrases(indexed_df, align(indexed_df, passes, band)), "seen-phrases"
    )
    return TranslatorTables(
        build_phrase_table(phrase_counts_df, glossary, ngrams_df), ngrams_df
    )


def export_translator(tables: TranslatorTables, path: str) -> str:
    """Write the translator's tables as Parquet under a new ``path`` and return the path."""
    for name, table in tables._asdict().items():
        table.write.parquet(f"{path}/{name}")
    return path


class LearntTranslator:
    """A ``Translator`` implementation backed by the model exported to ``path``.

    The most frequent phrases are broadcast, up to ``max_broadcast_bytes``, and texts that need only those are
    translated without a shuffle. Any remaining rare phrases are joined only to the texts that may contain them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        beam: BeamConfig = BeamConfig(),
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> None:
        phrases_df = spark.read.schema(PHRASE_TABLE_SCHEMA).parquet(f"{path}/phrases")
        frequency_bucket = floor(log2("n"))
        size_bytes = F.sum(octet_length("key") + octet_length("value"))
        bucket_sizes = sorted(
            phrases_df.groupBy(frequency_bucket).agg(size_bytes).collect(), reverse=True
        )
        cumulative_bytes = accumulate(size for _, size in bucket_sizes)
        max_rare_bucket = next(
            (
                bucket
                for (bucket, _), total in zip(bucket_sizes, cumulative_bytes)
                if total > max_broadcast_bytes
            ),
            -1,
        )
        ngrams = spark.read.schema(NGRAM_SCHEMA).parquet(f"{path}/ngrams").toArrow()
        self._held = spark.sparkContext.broadcast(
            _BroadcastModel(
                phrases_df.where(frequency_bucket > max_rare_bucket).toArrow(),
                ngrams,
                beam,
            )
        )
        self._rare = (
            LookupTable(
                phrases_df.where(frequency_bucket <= max_rare_bucket), max_embedded=0
            )
            if max_rare_bucket >= 0
            else None
        )

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Add ``translated_comment`` and a ``status``.

        Unknown words stay. So does a whole text if it has no known phrase, if nothing of it would be left, or if
        its translation fails.
        """
        broadcast_model = self._held
        language = col("language")
        source_tokens = when(
            needs_translation(language), tokenize_source(col("cleaned_comment"))
        )

        def translate(df: DataFrame, rare_phrases: Column) -> DataFrame:
            arguments = (
                needs_translation(language),
                array_join(source_tokens, " "),
                language,
                rare_phrases,
            )
            return with_translation_result(
                df,
                guarded_call(
                    lambda *args: broadcast_model.value.translate(*args), *arguments
                ),
            )

        @pandas_udf("array<string>")
        def find_missing_keys(keys: pd.Series) -> pd.Series:
            return keys.map(broadcast_model.value.lacking, na_action="ignore")

        if self._rare:
            keys = transform(
                array_union(source_tokens, array(lit(""))),
                lambda token: phrase_key(language, token),
            )
            keyed_df = rows.withColumn("_keys", find_missing_keys(keys))
            has_no_missing_keys = get("_keys", 0).isNull()
            joined_df = self._rare.look_up(
                keyed_df.where(~has_no_missing_keys), col("_keys"), "_found"
            )
            rare_translated_df = translate(joined_df, array_join("_found", "\n")).drop(
                "_found"
            )
            translated_df = (
                translate(keyed_df.where(has_no_missing_keys), lit(""))
                .unionByName(rare_translated_df)
                .drop("_keys")
            )
        else:
            translated_df = translate(rows, lit(""))
        return translated_df.withColumn(
            "translated_comment", coalesce("translated_comment", "cleaned_comment")
        )


def bigram_scores(translated_df: DataFrame) -> DataFrame:
    """Per ``language``, twice the bigrams that ``translated_comment`` shares with ``english``, over all of both."""

    def extract_bigrams(column: str, side: int) -> Column:
        words = tokens(col(column))
        bigrams = zip_with(
            words,
            F.slice(words, 2, 1 << 30),
            lambda first, second: concat(first, lit(" "), second),
        )
        side_col = lit(side).alias("side")
        return transform(
            array_compact(bigrams),
            lambda bigram: struct(bigram.alias("bigram"), side_col),
        )

    all_bigrams = inline(
        concat(extract_bigrams("translated_comment", 0), extract_bigrams("english", 1))
    )
    grouped = translated_df.select("pair_id", "language", all_bigrams).groupBy(
        "pair_id", "language", "bigram"
    )
    overlap_df = grouped.agg(
        count("*").alias("n"),
        least(F.sum("side"), count("*") - F.sum("side")).alias("shared"),
    )
    score = 2 * F.sum("shared") / F.sum("n")
    return overlap_df.groupBy("language").agg(
        F.sum("n").alias("bigrams"), score.alias("score")
    )


class _BroadcastModel:
    """The part of a translator that is broadcast to workers. Serialized as Arrow tables and unpacked on first use."""

    def __init__(self, phrases: pa.Table, ngrams: pa.Table, beam: BeamConfig) -> None:
        self._phrases = phrases
        self._ngrams = ngrams
        self._beam = beam
        self._decoders: dict[str, Decoder] = {}

    def lacking(self, keys: Sequence[str]) -> list[str]:
        return [key for key in keys if key not in self._filed]

    def translate(
        self, source_text: str, language: str, rare_phrases: str
    ) -> str | None:
        rare_by_token = {
            phrases[0].units[0]: phrases
            for phrases in map(_parse, filter(None, rare_phrases.split("\n")))
        }

        def get_phrases(first_token: str) -> Sequence[Phrase]:
            return rare_by_token.get(first_token) or _parse(
                self._filed.get(f"{language} {first_token}", "[]")
            )

        if not (
            options := get_translation_options(
                source_tokens := source_text.split(), get_phrases, self._english
            )
        ):
            return None
        if language not in self._decoders:
            insertion_costs = {
                phrase.english: phrase.cost for phrase in get_phrases("")
            }
            self._decoders[language] = Decoder(
                self._english, insertion_costs, self._beam
            )
        return self._decoders[language].decode(options, len(source_tokens))[1] or None

    @cached_property
    def _filed(self) -> dict[str, str]:
        return dict(
            zip(self._phrases["key"].to_pylist(), self._phrases["value"].to_pylist())
        )

    @cached_property
    def _english(self) -> EnglishLanguageModel:
        return EnglishLanguageModel(
            zip(*(column.to_pylist() for column in self._ngrams.columns))
        )


@lru_cache(1 << 15)
def _parse(phrases: str) -> list[Phrase]:
    return [Phrase(**phrase) for phrase in json.loads(phrases)]
