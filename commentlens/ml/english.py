"""An n-gram language model of English, used by the translator to score word order for fluency.

Counts use Witten-Bell smoothing (Witten and Bell, 1991). Rare words share one class, so that what the model learns
about their position in a sentence generalizes to names and out-of-vocabulary words.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_size,
    col,
    concat_ws,
    count,
    desc,
    explode,
    flatten,
    least,
    length,
    lit,
    posexplode,
    sequence,
    split,
    transform,
)

from commentlens.functions.text import tokens
from commentlens.operators.common import compute_once, join_lookup
from commentlens.operators.dictionary import LookupTable
from commentlens.session import materialize

NGRAM_ORDER = 4

# Minimum relative frequency for a word to get its own class, which bounds the vocabulary size.
MIN_WORD_SHARE = 1e-3

# Every task holds the model in memory, so it is pruned to this many n-grams. Rarer ones back off to shorter contexts.
MAX_NGRAMS = 300_000

# Special tokens; neither can collide with a real token.
SENTENCE_BOUNDARY = "."
RARE_TOKEN = "*"

NGRAM_SCHEMA = "context string, word string, share double"

_MAX_WORD_LENGTH = 64
_UNSEEN_PROBABILITY = 1e-3

type Context = tuple[str, ...]


def tokenize_english(text: Column) -> Column:
    """Tokenize English text, inserting ``SENTENCE_BOUNDARY`` between sentences."""
    sentences = F.filter(
        transform(split(text, r"[.!?]+\s"), tokens), lambda words: array_size(words) > 0
    )
    return F.slice(
        flatten(
            transform(sentences, lambda words: array_prepend(words, SENTENCE_BOUNDARY))
        ),
        2,
        1 << 30,
    )


def count_ngrams(
    texts: DataFrame,
    order: int = NGRAM_ORDER,
    min_word_share: float = MIN_WORD_SHARE,
    max_ngrams: int = MAX_NGRAMS,
) -> DataFrame:
    """Build ``NGRAM_SCHEMA`` rows from the tokenized ``english`` column. Leftover probability backs off to a shorter context."""
    word_counts = texts.select(explode("english").alias("key")).groupBy("key").count()
    total_words = texts.agg(F.sum(array_size("english"))).first()[0] or 0
    vocabulary = word_counts.filter(
        (col("count") >= min_word_share * total_words)
        & (length("key") <= _MAX_WORD_LENGTH)
    )
    vocabulary = LookupTable(
        materialize(vocabulary.withColumn("value", col("key")), "common-words")
    )
    with_classes = vocabulary.look_up(
        texts.select("english"), col("english"), "classes"
    )
    sentences = with_classes.select(
        explode(split(array_join("classes", " ", RARE_TOKEN), r" \. ")).alias(
            "sentence"
        )
    )
    sentences = compute_once(
        sentences,
        "words",
        split(
            concat_ws(" ", lit(SENTENCE_BOUNDARY), "sentence", lit(SENTENCE_BOUNDARY)),
            " ",
        ),
    )

    position = col("place")
    context_length = col("length")
    ngrams = (
        sentences.select("words", posexplode("words").alias("place", "word"))
        .filter(position > 0)
        .withColumn(
            "length", explode(sequence(lit(0), least(position, lit(order - 1))))
        )
        .groupBy(
            array_join(
                F.slice("words", position - context_length + 1, context_length), " "
            ).alias("context"),
            "word",
        )
        .agg(count("*").alias("n"))
    )
    ngrams = materialize(ngrams, "ngrams")
    context_totals = ngrams.groupBy("context").agg(
        (F.sum("n") + count("*")).alias("total")
    )
    top_ngrams = ngrams.orderBy(desc("n"), length("context"), "context", "word").limit(
        max_ngrams
    )
    return join_lookup(top_ngrams, context_totals, ["context"]).selectExpr(
        "context", "word", "n / total AS share"
    )


class EnglishLanguageModel:
    """Scores word sequences using ``NGRAM_SCHEMA`` rows. Costs are negative natural log probabilities."""

    def __init__(self, ngrams: Iterable[tuple[str, str, float]]) -> None:
        probs_by_context: dict[Context, dict[str, float]] = defaultdict(dict, {(): {}})
        for context, word, probability in ngrams:
            probs_by_context[tuple(context.split())][word] = probability
        self._contexts = {
            context: (word_probs, 1 - math.fsum(word_probs.values()))
            for context, word_probs in probs_by_context.items()
        }

    def classes(self, words: Iterable[str]) -> tuple[str, ...]:
        """Map words to their classes, replacing out-of-vocabulary words with ``RARE_TOKEN``."""
        return tuple(
            (
                word
                if word == SENTENCE_BOUNDARY or word in self._contexts[()][0]
                else RARE_TOKEN
            )
            for word in words
        )

    def read(self, context: Context, classes: Iterable[str]) -> tuple[float, Context]:
        """Return the cost of these words after ``context``, and the new context trimmed to its longest known suffix."""
        cost = 0.0
        for word in classes:
            probability = _UNSEEN_PROBABILITY
            for start in range(len(context), -1, -1):
                word_probs, backoff_weight = self._contexts.get(
                    context[start:], ({}, 1)
                )
                probability = word_probs.get(word, 0) + backoff_weight * probability
            cost -= math.log(probability)
            context = (
                (SENTENCE_BOUNDARY,) if word == SENTENCE_BOUNDARY else (*context, word)
            )
            while context not in self._contexts:
                context = context[1:]
        return cost, context
