"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages but the last
preserve the input columns. Empty input produces empty output, and rows are processed independently unless a
stage documents otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct

from commentlens.llm.language_id import (
    identify_languages,
    calibrate_foreign_threshold,
    train_language_profiles,
)
from commentlens.llm.near_duplicates import drop_near_duplicates
from commentlens.llm.packing import assemble_sequences, pack_documents
from commentlens.llm.queries import read_table
from commentlens.llm.secret_scan import redact_secrets
from commentlens.llm.toxicity import score_toxicity, train_toxicity
from commentlens.operators.common import repartition_if_few_splits
from commentlens.session import materialize

# Text that matches several languages equally still scores above this threshold; text that matches none does not.
MIN_LANGUAGE_SCORE = 0.1


def _nest_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` plus all columns nested in a ``row`` struct, so operator output cannot overwrite them."""
    return repartition_if_few_splits(docs).select("text", struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the ``labels`` table. Null and empty texts are kept."""
    model = train_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    is_non_toxic = (col("predicted") == 0) | (coalesce("text", lit("")) == "")
    return score_toxicity(_nest_row(docs), model).filter(is_non_toxic).select("row.*")


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the ``documents`` table.

    The foreign-language threshold is calibrated on held-out text in those languages. If that table has no language
    labels, no profiles can be trained and all documents are kept.
    """
    profiles = train_language_profiles(read_table(spark, sf_dir, "documents"))
    if not profiles:
        return docs
    identified_df = identify_languages(
        _nest_row(docs), profiles, calibrate_foreign_threshold(profiles)
    )
    return identified_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id per near-duplicate cluster and the longest text per repeated id.

    Rows with a null id or a text without words are kept.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and adjust ``n_chars`` by the change in length. Nulls are preserved."""
    if "n_chars" not in docs.columns:
        return redact_secrets(repartition_if_few_splits(docs))
    redacted_df = redact_secrets(_nest_row(docs))
    length_delta = coalesce(length("text") - length("row.text"), lit(0))
    updated_row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", col("row.n_chars") + length_delta)
    )
    return redacted_df.select(updated_row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ``ids`` and sequence position. Null or empty text yields only the EOS token."""
    return pack_documents(repartition_if_few_splits(docs.select("doc_id", "text")))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("near_dedup", keep_one_of_each),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, sequences_path: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to the shared directory.

    Returns the packed chunks with their token ids. If ``sequences_path`` is given, also writes the training sequences
    there as Parquet, one row per sequence of up to 4,096 tokens. The path must not already exist.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    if sequences_path:
        assemble_sequences(docs).write.parquet(sequences_path)
    return docs
