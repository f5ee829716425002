"""Queries that run the corpus operators with production settings over a directory of Parquet tables.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``labels`` has ``doc_id`` and ``toxic``; ``embeddings``
has ``vec_id``, ``embedding`` and ``label``. Queries that train a model hold out a fixed fold of the documents and
flag it in the output, so the result can also be used to evaluate the model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    crc32,
    expr,
    format_string,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
)

from commentlens.llm.approximate_search import approximate_top_k
from commentlens.llm.embedding_duplicates import embedding_duplicate_groups
from commentlens.llm.exact_search import exact_top_k
from commentlens.llm.language_id import identify_languages, train_language_profiles
from commentlens.llm.language_model import score_texts, train_language_model
from commentlens.llm.near_duplicates import near_duplicate_groups
from commentlens.llm.packing import split_into_pieces, assign_pieces_to_sequences
from commentlens.llm.periodic_runs import find_periodic_runs, get_most_repeated_run
from commentlens.llm.sentence_pieces import encode_pieces
from commentlens.llm.source_divergence import audit_sources
from commentlens.llm.token_files import read_token_files, write_token_files
from commentlens.llm.toxicity import score_toxicity, train_toxicity
from commentlens.operators.common import repartition_if_few_splits
from commentlens.session import new_work_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 90% of the corpus, and with its unigram baseline."""
    docs = repartition_if_few_splits(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    held_out = in_fold(10, 0)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of every 20th vector using hash-based search."""
    vectors = read_table(spark, data_dir, "embeddings")
    return approximate_top_k(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 neighbours of every 100th vector by fixed-point inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return exact_top_k(vectors, vectors.filter(col("vec_id") % 100 == 0), k=10)


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's training sequence and position within it, with a checksum of its token ids."""
    return assign_pieces_to_sequences(
        split_into_pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the layout."""
    return build_packing_layout(
        repartition_if_few_splits(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag its toxic sentences, training on the labels of two thirds of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(3, 1)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored_df = score_toxicity(repartition_if_few_splits(docs), model)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "toxic_sentences"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at an 85% similarity threshold and flag the one to keep in each group."""
    docs = repartition_if_few_splits(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return near_duplicate_groups(docs, similarity_percent=85)


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode back to the original text."""
    encoded_df = encode_pieces(
        repartition_if_few_splits(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    return encoded_df.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 75% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions_df = identify_languages(
        repartition_if_few_splits(docs.select("doc_id", "text")),
        train_language_profiles(docs.filter(~held_out)),
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to compressed token files, read them back and summarise each one."""
    path = new_work_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def build_repetition_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, most repeated run, and hashes of its runs and collapsed text."""
    formatted_runs = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    normalised_text = btrim(
        regexp_replace("collapsed", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return (
        find_periodic_runs(docs.select("doc_id", "text"))
        .withColumn("top", get_most_repeated_run(col("runs")))
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "top.*",
            expr("1000 * top.length div top.period").alias("exponent_milli"),
            sha2(array_join(formatted_runs, ""), 256).alias("runs_sha256"),
            sha2(normalised_text, 256).alias("collapsed_sha256"),
        )
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise source divergence and each source's 10 most overrepresented terms, per language."""
    return audit_sources(
        repartition_if_few_splits(
            read_table(spark, data_dir, "documents").select("lang", "source", "text")
        )
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and duplicate group within its label, at a cosine similarity threshold of 0.93."""
    return embedding_duplicate_groups(read_table(spark, data_dir, "embeddings"))
