"""Column expressions for inferring a commenter's country."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, when

UNKNOWN_COUNTRY = "Unknown"

# Place names that determine the country when a comment mentions them, in priority order.
PLACE_KEYWORDS = {"colombia": "Colombia", "punjab": "India"}

# Fallback country for each language, used when no place is mentioned.
LANGUAGE_COUNTRIES = {
    "es": "Spain",
    "en": "United States",
    "bn": "Bangladesh",
    "tr": "Turkey",
    "ar": "Saudi Arabia",
    "ru": "Russia",
}


def extract_mentioned_country(
    text: Column, keywords: Mapping[str, str] = PLACE_KEYWORDS
) -> Column:
    """Return the country of the highest-priority keyword in the text (case-insensitive substring match), or null."""
    lower_text = lower(text)
    matches = [
        when(lower_text.contains(keyword), country)
        for keyword, country in keywords.items()
    ]
    return coalesce(*matches, lit(None).cast("string"))


def infer_country(
    text: Column,
    language: Column,
    keywords: Mapping[str, str] = PLACE_KEYWORDS,
    countries: Mapping[str, str] = LANGUAGE_COUNTRIES,
) -> Column:
    """Return the country mentioned in the text, falling back to the language's country, then ``Unknown``."""
    language_fallbacks = [
        when(language == code, country) for code, country in countries.items()
    ]
    return coalesce(
        extract_mentioned_country(text, keywords),
        *language_fallbacks,
        lit(UNKNOWN_COUNTRY),
    )
