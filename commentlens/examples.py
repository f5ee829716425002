"""Minimal example scorers and a translation backend for trying the hooks without an external service."""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def punctuation_scorer(text: str) -> str:
    """Score text by counting "!" as positive and "?" as negative. Raise ``ValueError`` if it contains a link."""
    if "http" in text:
        raise ValueError("cannot score a link")
    score = text.count("!") - text.count("?")
    return "positive" if score > 0 else "negative" if score < 0 else "neutral"


def keyword_scorer(text: str) -> str:
    """Score text by substring match on "bad", then "good". Raise ``ValueError`` if it exceeds 150 characters."""
    if len(text) > 150:
        raise ValueError(f"text of {len(text)} characters is too long")
    return "negative" if "bad" in text else "positive" if "good" in text else "neutral"


def word_reversing_backend(text: str, language: str) -> str | None:
    """Reverse the word order. To mimic a real service, raise on long text and return None for a single word."""
    if len(text) > 200:
        raise ValueError(f"{language} text of {len(text)} characters is too long")
    words = text.split(" ")
    return " ".join(reversed(words)) + "!" if len(words) > 1 else None
