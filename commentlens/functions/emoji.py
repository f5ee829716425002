"""Column expressions for counting emoji, stripping them and replacing them with their names."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from commentlens.functions.lookup import build_literal_lookup
from commentlens.functions.text import is_ascii


class EmojiCatalog:
    """A catalog of known emoji and their names.

    Text is scanned once, left to right, taking the longest match at each position. A skin-tone or
    ZWJ sequence therefore counts as one emoji if it is in the catalog; otherwise its components
    are matched separately.
    """

    def __init__(self, names: Mapping[str, str]) -> None:
        self._labels = {emoji: f":{name}:" for emoji, name in names.items() if emoji}
        # A lookahead on a coarse character class avoids testing ordinary letters against every emoji.
        self._starts = "".join(
            sorted({_get_code_point_range(emoji[0]) for emoji in self._labels})
        )
        self._pattern = (
            f"(?=[{self._starts}])(?:{_build_longest_match_pattern(self._labels)})"
        )

    def count(self, text: Column) -> Column:
        """Return the number of emoji in the text, or 0 if the text is null."""
        return self._if_possible(text, regexp_count(text, lit(self._pattern)), lit(0))

    def strip(self, text: Column) -> Column:
        """Remove emoji from the text, leaving all other characters unchanged."""
        return self._if_possible(text, regexp_replace(text, self._pattern, ""), text)

    def name(self, text: Column) -> Column:
        """Replace each emoji with ``:its_name:``, without adding spaces."""
        lookup_label = build_literal_lookup(self._labels, "string")
        token_pattern = f"{self._pattern}|(?s:.)[^{self._starts}]*+"
        tokens = regexp_extract_all(text, lit(token_pattern), 0)
        replaced_tokens = transform(
            tokens, lambda token: coalesce(lookup_label(token), token)
        )
        return self._if_possible(text, array_join(replaced_tokens, ""), text)

    def _if_possible(self, text: Column, emoji_expr: Column, default: Column) -> Column:
        """Evaluate ``emoji_expr`` only if the text may contain emoji; otherwise return ``default``.

        ASCII-only text, the common case, skips the scan unless the catalog has ASCII entries.
        """
        if not self._labels:
            return default
        has_ascii_emoji = any(emoji.isascii() for emoji in self._labels)
        may_contain_emoji = text.isNotNull() if has_ascii_emoji else ~is_ascii(text)
        return when(may_contain_emoji, emoji_expr).otherwise(default)


def _build_longest_match_pattern(emoji: Collection[str]) -> str:
    """Build a regex alternation, grouped by first code point, that matches the longest sequence in ``emoji``."""
    suffixes_by_prefix = defaultdict(list)
    for sequence in sorted(emoji, key=lambda sequence: (-len(sequence), sequence)):
        suffixes_by_prefix[sequence[0]].append(_escape_code_points(sequence[1:]))
    return "|".join(
        f"{_escape_code_points(first)}(?:{'|'.join(rest)})"
        for first, rest in suffixes_by_prefix.items()
    )


def _get_code_point_range(character: str) -> str:
    """Return the regex range for the character's block of 4,096 code points, or just the character if Latin-1."""
    code_point = ord(character)
    if code_point < 0x100:
        return _escape_code_points(character)
    return f"{_escape_code_points(chr(max(code_point & ~0xFFF, 0x100)))}-{_escape_code_points(chr(code_point | 0xFFF))}"


def _escape_code_points(characters: str) -> str:
    return "".join(f"\\x{{{ord(character):X}}}" for character in characters)
