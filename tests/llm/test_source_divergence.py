"""Tests for the source audit against a dense brute-force SQL reference, on sample and synthetic documents."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
import pytest

from commentlens.llm.queries import source_divergences
from commentlens.llm.queries_sql import SOURCE_DIVERGENCES_SQL
from commentlens.llm.source_divergence import audit_sources, count_terms
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    run_sql,
    with_conflicting_columns,
)

SCHEMA = "lang string, source string, text string"


def make_edge_case_corpus() -> pa.Table:
    """Build a corpus of edge cases.

    Covers a skewed source, identical sources that tie, sources without terms, a language whose terms are
    all filtered out, and a language with a single source.
    """
    rng = random.Random(0)
    sources = ["hot"] * 8 + [None, "", "é", "Z", *(f"site{n}" for n in range(9))]
    rows = [
        (lang, rng.choice(sources), generate_prose(rng, 3, lang or "de"))
        for lang in ("en", "ru", None, "") * 60
    ]
    rows += [
        ("en", source, "Tie ÉÉ éé 😀 ～ a_b a1b [c]{d}@e`f")
        for source in ("twin1", "twin2") * 10
    ]
    rows += [("en", f"odd{n}", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        ("rare", "a", "once"),
        ("rare", "b", None),
        *[("alone", "a", "only here")] * 12,
    ]
    return pa.table(list(zip(*rows)), ["lang", "source", "text"])


def test_sample_documents_match_brute_force(spark, sample_dir):
    assert sorted(source_divergences(spark, sample_dir).collect()) == run_sql(
        SOURCE_DIVERGENCES_SQL, sample_dir
    )


@pytest.mark.parametrize(
    "tiles",
    [{}, {"block_sources": 4, "shard_terms": 10}],
    ids=["one tile", "many tiles"],
)
def test_edge_cases_match_brute_force_regardless_of_tiling(spark, tiles):
    corpus = make_edge_case_corpus()
    with duckdb.connect() as conn:
        expected = sorted(
            conn.register("documents", corpus).sql(SOURCE_DIVERGENCES_SQL).fetchall()
        )
    docs_df = with_conflicting_columns(
        spark.createDataFrame(corpus), "term", "value", "rank", "item", "part"
    )
    assert sorted(audit_sources(docs_df, **tiles).collect()) == expected
    assert ("rare", "a", "pair", "b", 0, 1) in expected


@pytest.mark.parametrize("max_held", [1, 1_000])
def test_lowercasing_and_term_delimiters_are_ascii_only(spark, max_held):
    docs_df = spark.createDataFrame(
        [("en", None, "Ab aB1É\x00é x"), ("en", "", "ab")], SCHEMA
    ).coalesce(1)
    counts = {
        row.term: (row.n, row.documents)
        for row in count_terms(docs_df, max_held).collect()
    }
    assert counts == {"ab": (3, 2), "É": (1, 1), "é x": (1, 1), None: (2, 2)}


def test_empty_input_returns_no_rows(spark):
    audit_df = audit_sources(spark.createDataFrame([], SCHEMA))
    assert audit_df.isEmpty() and [dtype for _, dtype in audit_df.dtypes] == [
        "string"
    ] * 4 + ["bigint", "int"]
