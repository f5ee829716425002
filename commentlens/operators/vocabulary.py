"""The four lookup tables used for cleaning, language detection, translation and scoring."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, concat_ws, struct

from commentlens.functions.emoji import EmojiCatalog
from commentlens.functions.language import ENGLISH
from commentlens.operators.dictionary import (
    MAX_EMBEDDED_BYTES,
    LookupTable,
    collect_if_small,
)


class Vocabulary:
    """Lazily loaded vocabulary lookup tables.

    ``read`` loads a table by name: ``emoji_names``, ``language_words``, ``glossary`` or
    ``lexicon``. Tables larger than ``max_embedded`` bytes are joined rather than embedded.
    """

    def __init__(
        self, read: Callable[[str], DataFrame], max_embedded: int = MAX_EMBEDDED_BYTES
    ) -> None:
        self._read = read
        self._max_embedded = max_embedded

    @cached_property
    def emoji(self) -> EmojiCatalog:
        """Catalog of known emoji and their names."""
        emoji_df = self._read("emoji_names").dropna()
        entries_df = emoji_df.select(
            col("emoji").alias("key"), col("name").alias("value")
        )
        names_by_emoji = collect_if_small(
            entries_df, max(self._max_embedded, MAX_EMBEDDED_BYTES)
        )
        if names_by_emoji is None:
            raise ValueError(
                "emoji_names is too large to embed; all of Unicode's emoji make under 1 MB"
            )
        return EmojiCatalog(names_by_emoji)

    @cached_property
    def stop_words(self) -> LookupTable:
        """Lookup table mapping each stop word to the codes of the languages that list it."""
        grouped_by_word = self._read("language_words").groupBy(col("word").alias("key"))
        return self._dictionary(
            grouped_by_word.agg(collect_set("language").alias("value"))
        )

    @cached_property
    def glossary(self) -> LookupTable:
        """Lookup table mapping a ``"<language code> <word>"`` key to the word's English translation."""
        single_words_df = self._read("glossary").filter(~col("word").contains(" "))
        return self._dictionary(
            single_words_df.select(
                concat_ws(" ", "language", "word").alias("key"),
                col("translation").alias("value"),
            )
        )

    @cached_property
    def lexicon(self) -> LookupTable:
        """Lookup table mapping an English word to its polarity, intensity and negation flag."""
        word_attributes = struct("polarity_milli", "intensity_pct", "is_negation")
        return self._dictionary(
            self._read("lexicon").select(
                col("word").alias("key"), word_attributes.alias("value")
            )
        )

    def english_stop_words(self) -> DataFrame:
        """Return the English stop words as a single ``word`` column."""
        return (
            self._read("language_words")
            .filter(col("language") == ENGLISH)
            .select("word")
        )

    def _dictionary(self, entries_df: DataFrame) -> LookupTable:
        return LookupTable(entries_df, self._max_embedded)
