"""Text cleaning, length checks and tokenisation.

Java's ``\\s``, ``\\w`` and ``\\d`` match only ASCII, and their Unicode variants include combining marks
and omit the information separators, so the character classes are defined explicitly here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    unhex,
    when,
)

# Unicode whitespace, plus the separators U+001C to U+001F.
WHITESPACE_CHAR_CLASS = r" \t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}"
WHITESPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Letters, numbers and the underscore. Combining marks are not included.
WORD_CHAR_CLASS = r"\p{L}\p{N}_"

# Decimal digits of every script, plus superscript, subscript, circled and similar digits.
DIGIT_CHAR_CLASS = (
    r"\p{Nd}\x{B2}\x{B3}\x{B9}\x{1369}-\x{1371}\x{19DA}\x{2070}\x{2074}-\x{2079}\x{2080}-\x{2089}"
    r"\x{2460}-\x{2468}\x{2474}-\x{247C}\x{2488}-\x{2490}\x{24EA}\x{24F5}-\x{24FD}\x{24FF}"
    r"\x{2776}-\x{277E}\x{2780}-\x{2788}\x{278A}-\x{2792}\x{10A40}-\x{10A43}\x{10E60}-\x{10E68}"
    r"\x{11052}-\x{1105A}\x{1F100}-\x{1F10A}"
)

# Minimum length in code points. Shorter text carries too little information to enrich or score.
MIN_LENGTH = 3


def trim(text: Column) -> Column:
    """Remove leading and trailing whitespace, including Unicode whitespace."""
    return btrim(text, lit(WHITESPACE_CHARACTERS))


def is_ascii(text: Column) -> Column:
    """Check whether the text is plain ASCII, which is a cheap way to rule out other scripts."""
    return length(text) == octet_length(text)


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace. Never returns null."""
    return text.isNull() | ~text.rlike(f"[^{WHITESPACE_CHAR_CLASS}]")


def is_short(text: Column) -> Column:
    """Check whether the untrimmed text is null or shorter than ``MIN_LENGTH`` code points. Never returns null."""
    return text.isNull() | (length(text) < MIN_LENGTH)


def has_min_trimmed_length(text: Column) -> Column:
    """Check whether the trimmed text has at least ``MIN_LENGTH`` code points. Never returns null."""
    pattern = f"(?s)[^{WHITESPACE_CHAR_CLASS}].{{{MIN_LENGTH - 2},}}?[^{WHITESPACE_CHAR_CLASS}]"
    return text.isNotNull() & text.rlike(pattern)


def is_all_digits(text: Column) -> Column:
    """Check whether the text contains only digits. Fractions and spaces do not count as digits."""
    return text.rlike(rf"\A[{DIGIT_CHAR_CLASS}]++\z")


def strip_urls(text: Column) -> Column:
    """Remove ``http`` or ``www`` and everything after it up to the next whitespace, even inside a word."""
    may_contain_url = text.contains("http") | text.contains("www")
    stripped = regexp_replace(text, f"(?:http|www)[^{WHITESPACE_CHAR_CLASS}]+", "")
    return when(may_contain_url, stripped).otherwise(text)


def strip_symbols(text: Column) -> Column:
    """Remove everything except word characters and whitespace, without inserting spaces."""
    # Letters and plain spaces make up most text, so rule them out before the slow check against the full class.
    return regexp_replace(
        text, rf"[\P{{L}}&&[^ ]&&[^{WORD_CHAR_CLASS}{WHITESPACE_CHAR_CLASS}]]+", ""
    )


def collapse_spaces(text: Column) -> Column:
    """Trim the text and replace each run of whitespace with a single space."""
    irregular_whitespace_pattern = (
        f"[{WHITESPACE_CHAR_CLASS}](?:[{WHITESPACE_CHAR_CLASS}]+|(?<! ))"
    )
    return F.trim(regexp_replace(text, irregular_whitespace_pattern, " "))


def normalize(text: Column) -> Column:
    """Lowercase using full Unicode rules, trim, and collapse whitespace."""
    return collapse_spaces(lower(text))


def tokens(text: Column) -> Column:
    """Tokenise into lowercase runs of word characters. Apostrophes are removed, so "don't" becomes ``dont``."""
    without_apostrophes = replace(replace(lower(text), lit("'")), lit("’"))
    return regexp_extract_all(without_apostrophes, lit(f"[{WORD_CHAR_CLASS}]+"), 0)


def digest(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a string or binary column, for use in keys."""
    return unhex(sha2(content, 256))
