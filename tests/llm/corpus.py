"""Synthetic test corpora and helpers for collecting results."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "th er on an ing st wh ly ed ou".split(),
    "de": "sch ung keit ei ä ü pf tz ge ß".split(),
    "ru": "ст но ова ий ра пре ть ко мы чи".split(),
}

# Made-up text that shares its script with two of the synthetic languages but belongs to neither.
ITALIAN_TEXT = "La città era silenziosa quando siamo arrivati alla stazione, e nessuno sapeva dove fosse finito il treno."

# Null, empty, whitespace only, no letters, mixed scripts with combining marks and NUL, a very long word and a very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12345 !!! 678",
    "ÀÉ İstanbul ΟΔΟΣ é a\x00b a b 👍🏽 好看",
    "x" * 5_000,
    "The same line again.\n" * 15_000,
]


def words(rng: random.Random, count: int, language: str = "en") -> list[str]:
    """Generate random words from the syllables of the given language."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, num_sentences: int, language: str = "en") -> str:
    """Generate random sentences in the given synthetic language."""
    return " ".join(
        " ".join(words(rng, rng.randint(4, 12), language)).capitalize() + "."
        for _ in range(num_sentences)
    )


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": doc_ids, "text": pa.array(texts, pa.string())})
    )


def embeddings(
    spark: SparkSession, vectors: Sequence, ids: Iterable[int | None] | None = None
) -> DataFrame:
    """Create an embeddings DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    vec_ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table(
            {"vec_id": vec_ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
        )
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output and intermediate columns."""
    return df.withColumns(
        {name: lit("mine") for name in (*names, "row", "n", "other", "shard", "key")}
    )


def index_by_doc_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by ``doc_id``."""
    return {row.doc_id: row for row in df.collect()}


def run_sql(query: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query over the documents and embeddings in ``data_dir`` and return the sorted rows."""
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return sorted(conn.sql(query).fetchall())
