"""Test a 50 MB document whose only findings are in its last lines. The insult and the AWS key are fake."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from commentlens.llm.toxicity import fit_noisy_or, score_toxicity
from tests.llm.corpus import generate_prose

TOXIC_TEXT = "Blorp you blorp"
FAKE_AWS_KEY = "AKIA" + "Z7" * 8


@pytest.fixture(scope="module")
def text() -> str:
    rng = random.Random(1)
    paragraphs = [generate_prose(rng, 20) for _ in range(500)]
    return "\n".join([*rng.choices(paragraphs, k=50_000), TOXIC_TEXT, FAKE_AWS_KEY])


@pytest.fixture(scope="module")
def docs(spark, text, tmp_path_factory) -> DataFrame:
    assert len(text) > 50_000_000
    path = tmp_path_factory.mktemp("long") / "documents.parquet"
    pq.write_table(pa.table({"doc_id": [0], "text": [text]}), path)
    return spark.read.parquet(str(path))


def test_detects_toxic_sentence_at_end_of_long_document(docs, text):
    rng = random.Random(2)
    labels = np.arange(200) % 4 == 0
    examples = [
        f"{generate_prose(rng, 5)} {'Blorp' * label} {generate_prose(rng, 5)}"
        for label in labels.tolist()
    ]
    model = fit_noisy_or(pa.array(examples), labels, np.ones(len(labels)))
    [(predicted, [sentence])] = (
        score_toxicity(docs, model).select("predicted", "toxic_sentences").collect()
    )
    assert predicted and text[sentence.start : sentence.end] == TOXIC_TEXT
