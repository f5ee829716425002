"""Test the corpus pipeline stage by stage and end to end. The insults and the credential are fake."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import crc32

import corpus_pipeline
from commentlens.llm.packing import split_into_pieces
from commentlens.session import materialize
from tests.llm.corpus import (
    ITALIAN_TEXT,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NUM_CLEAN_DOCS = 200
TOXIC, NULL, EMPTY, DIGITS, FOREIGN, COPY, NEAR_COPY, SECRET, LONG, UNLEARNT = range(
    1000, 1010
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(1)
    path = tmp_path_factory.mktemp("corpus")

    def make_toxic_text() -> str:
        return " blorp ".join(" ".join(words(rng, 8)) for _ in range(4))

    rows = [
        (n, generate_prose(rng, 20, code), code)
        for n, code in enumerate(["en", "de"] * (NUM_CLEAN_DOCS // 2))
    ]
    rows += [
        (n, make_toxic_text(), "en") for n in range(NUM_CLEAN_DOCS, NUM_CLEAN_DOCS + 40)
    ]
    labels = [(n, int(n >= NUM_CLEAN_DOCS)) for n, _, _ in rows]
    injected_texts = [
        make_toxic_text(),
        None,
        "",
        "12 34",
        "好看的电影" * 20,
        rows[0][1],
        rows[1][1] + " End.",
    ]
    injected_texts += [
        generate_prose(rng, 9) + " password=example-only",
        generate_prose(rng, 1500),
        ITALIAN_TEXT,
    ]
    rows += [(n, text, None) for n, text in enumerate(injected_texts, TOXIC)] + [
        rows[2],
        (None, generate_prose(rng, 9), None),
    ]
    doc_rows = [
        (n, text, code, None, text and len(text) or None) for n, text, code in rows
    ]
    spark.createDataFrame(doc_rows, DOCUMENT_SCHEMA).write.parquet(
        f"{path}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_stages_affect_only_expected_rows_and_packed_output_round_trips(
    spark, folder, tmp_path
):
    docs = with_conflicting_columns(
        spark.read.parquet(f"{folder}/documents.parquet"),
        "score",
        "predicted",
        "lang_pred",
        "kept",
    )
    input_rows, affected_ids = docs.collect(), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, folder), name)
        assert result_df.dtypes == docs.dtypes
        output_rows = result_df.collect()
        affected_ids[name] = {row.doc_id for row in set(input_rows) - set(output_rows)}
        docs, input_rows = result_df, output_rows

    assert affected_ids == {
        "toxicity": {*range(NUM_CLEAN_DOCS, NUM_CLEAN_DOCS + 40), TOXIC},
        "language_id": {NULL, EMPTY, DIGITS, FOREIGN, UNLEARNT},
        "near_dedup": {COPY, NEAR_COPY},
        "secret_scan": {SECRET},
    }
    assert sorted(row.doc_id or 0 for row in output_rows) == [
        0,
        *range(NUM_CLEAN_DOCS),
        SECRET,
        LONG,
    ]
    [redacted_row] = [row for row in output_rows if row.doc_id == SECRET]
    assert redacted_row.text.endswith(
        "password=[REDACTED]"
    ) and redacted_row.n_chars == len(redacted_row.text)

    packed_df = corpus_pipeline.run(spark, folder, f"{tmp_path}/sequences")
    expected_df = split_into_pieces(docs).select(
        "doc_id", "piece", "length", crc32("ids")
    )
    assert sorted(
        packed_df.select("doc_id", "piece", "length", "ids_crc32").collect(), key=repr
    ) == sorted(
        expected_df.toDF("doc_id", "piece", "length", "ids_crc32").collect(), key=repr
    )
    assert packed_df.filter(f"doc_id = {LONG}").count() > 1

    unpacked_pieces = [
        (doc_id, row.ids[4 * (end - length) : 4 * end])
        for row in spark.read.parquet(f"{tmp_path}/sequences").collect()
        for doc_id, length, end in zip(
            row.doc_ids, row.lengths, accumulate(row.lengths)
        )
    ]
    assert Counter(unpacked_pieces) == Counter(
        map(tuple, split_into_pieces(docs).select("doc_id", "ids").collect())
    )


def test_stages_handle_null_and_empty_texts(spark, folder):
    docs = documents(spark, [None, None, "", " "])
    assert [
        stage(spark, docs, folder).count() for _, stage in corpus_pipeline.STAGES
    ] == [4, 0, 4, 4, 4]


def test_empty_input_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
