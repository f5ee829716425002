"""Pure-Python reference implementations of the text rules, using the lookup tables in ``tests.awkward``."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from fractions import Fraction
from itertools import groupby

from tests.awkward import EMOJI_NAMES, GLOSSARY, LEXICON, STOP_WORDS

SCRIPT_RANGES = {
    "ru": range(0x400, 0x500),
    "ar": range(0x600, 0x700),
    "bn": range(0x980, 0xA00),
}


def is_word_character(character: str) -> bool:
    return character == "_" or unicodedata.category(character)[0] in "LN"


def runs(text: str, predicate: Callable[[str], bool]) -> list[str]:
    return ["".join(run) for is_match, run in groupby(text, predicate) if is_match]


def tokenize_emoji(text: str) -> list[str]:
    """Split text into tokens, each either the longest matching emoji or a single character."""
    tokens, position = [], 0
    while position < len(text):
        matches = [emoji for emoji in EMOJI_NAMES if text.startswith(emoji, position)]
        tokens.append(max(matches, key=len, default=text[position]))
        position += len(tokens[-1])
    return tokens


def named(text: str) -> str:
    return "".join(
        f":{EMOJI_NAMES[token]}:" if token in EMOJI_NAMES else token
        for token in tokenize_emoji(text)
    )


def cleaned(text: str | None) -> str | None:
    """Return the cleaned text, or None if the comment is dropped."""
    words = []
    for word in named(text or "").split():
        url_starts = [
            position
            for prefix in ("http", "www")
            if (position := word[:-1].find(prefix)) >= 0
        ]
        words.append(
            "".join(filter(is_word_character, word[: min(url_starts, default=None)]))
        )
    result = " ".join(filter(None, words)).lower()
    return result if len(result) > 2 and not result.isdigit() else None


def language(text: str | None) -> str:
    if len((text or "").strip()) < 3:
        return "unknown"
    code_points = [ord(character) for character in text if character.isalpha()]
    for language_code, script_range in SCRIPT_RANGES.items():
        if 2 * sum(code_point in script_range for code_point in code_points) > len(
            code_points
        ):
            return language_code
    words = set(runs(text.lower(), str.isalpha))
    score, language_code = min(
        (-len(words.intersection(stop_words)), language_code)
        for language_code, stop_words in STOP_WORDS.items()
    )
    return language_code if score else "unknown"


def translated(text: str, language_code: str) -> str:
    return " ".join(
        GLOSSARY.get((language_code, word), word) for word in text.split(" ")
    )


def get_lexicon_match_scores(text: str) -> list[Fraction]:
    words = runs(text.lower().replace("'", "").replace("’", ""), is_word_character)
    default_entry = (None, None, False)
    entries = [
        default_entry,
        default_entry,
        *(LEXICON.get(word, default_entry) for word in words),
    ]
    scores = []
    for (
        (_, _, negation_two_back),
        (_, intensity, negation),
        (polarity_milli, _, _),
    ) in zip(entries, entries[1:], entries[2:]):
        if polarity_milli is not None:
            score = Fraction(polarity_milli, 1000) * Fraction(
                100 if intensity is None else intensity, 100
            )
            score = max(Fraction(-1), min(Fraction(1), score))
            scores.append(
                -score / 2
                if negation or (intensity is not None and negation_two_back)
                else score
            )
    return scores


def polarity(text: str) -> Fraction:
    scores = get_lexicon_match_scores(text)
    return sum(scores, Fraction(0)) / max(len(scores), 1)


def label(text: str | None) -> str:
    if len((text or "").strip()) < 3:
        return "unknown"
    if abs(polarity(text)) <= Fraction(1, 5):
        return "neutral"
    return "positive" if polarity(text) > 0 else "negative"
