"""A small starter vocabulary for users who do not have their own vocabulary tables yet.

It contains names for single emoji, stop words for six languages and about 100 English opinion words.
The glossary is empty, so non-English text is left unchanged unless a backend translates it. The
``glossary_gaps`` and ``lexicon_expand`` queries show what to add first.
"""

from __future__ import annotations

import unicodedata

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import SparkSession

from commentlens.sources.schemas import TABLES

# Unicode blocks whose symbols are treated as emoji.
EMOJI_BLOCKS = (range(0x2600, 0x27C0), range(0x1F300, 0x1F700), range(0x1F900, 0x1FB00))
EMOJI_PRESENTATION = "\N{VARIATION SELECTOR-16}"

# MLlib stop word list names, keyed by language code.
STOP_WORD_LISTS = {
    "en": "english",
    "es": "spanish",
    "fr": "french",
    "de": "german",
    "pt": "portuguese",
    "tr": "turkish",
}

# Opinion words and emoji names, keyed by polarity in thousandths.
OPINION_WORDS = {
    1000: "amazing awesome best brilliant excellent fantastic masterpiece outstanding perfect "
    "superb wonderful",
    700: "beautiful enjoyed favorite favourite good great happy hilarious impressive incredible "
    "inspiring love loved lovely heavy_black_heart thumbs_up_sign",
    400: "better clear clever cool cute enjoy fun funny glad helpful interesting liked nice "
    "recommend thanks useful clapping_hands_sign fire",
    -400: "annoying confusing dull fake hard lazy misleading noisy overrated poor sad slow unclear "
    "weak wrong crying_face",
    -700: "angry bad boring clickbait disappointed disappointing dislike hate hated stupid ugly "
    "useless waste worse broken_heart thumbs_down_sign",
    -1000: "awful disgusting dreadful garbage horrible pathetic terrible trash worst",
}

# Words that scale the polarity of the next word, with the multiplier as a percentage.
INTENSIFIERS = {
    "extremely": 160,
    "absolutely": 150,
    "totally": 140,
    "very": 130,
    "so": 125,
    "really": 120,
    "somewhat": 70,
    "slightly": 50,
}

# Words that negate the next word. Apostrophes are omitted because tokens never contain them.
NEGATIONS = "not no never hardly dont doesnt didnt isnt wasnt arent cant wont".split()


def write_starter_vocabulary(spark: SparkSession, output_dir: str) -> dict[str, int]:
    """Write the four vocabulary tables to ``output_dir`` and return the row count of each."""
    rows_by_table = {
        "emoji_names": _build_emoji_names(),
        "language_words": [
            (code, word)
            for code, language in STOP_WORD_LISTS.items()
            for word in sorted(set(StopWordsRemover.loadDefaultStopWords(language)))
        ],
        "glossary": [],
        "lexicon": [
            *(
                (word, polarity, None, False)
                for polarity, words in OPINION_WORDS.items()
                for word in words.split()
            ),
            *(
                (word, None, intensity, False)
                for word, intensity in INTENSIFIERS.items()
            ),
            *((word, None, None, True) for word in NEGATIONS),
        ],
    }
    for name, rows in rows_by_table.items():
        spark.createDataFrame(rows, TABLES[name]).coalesce(1).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return {name: len(rows) for name, rows in rows_by_table.items()}


def _build_emoji_names() -> list[tuple[str, str]]:
    """Return (emoji, Unicode name) pairs, with and without the emoji variation selector."""
    symbols = [chr(code_point) for block in EMOJI_BLOCKS for code_point in block]
    return [
        (symbol + suffix, unicodedata.name(symbol).lower().replace(" ", "_"))
        for symbol in symbols
        if unicodedata.category(symbol) in ("So", "Sk")
        for suffix in ("", EMOJI_PRESENTATION)
    ]
