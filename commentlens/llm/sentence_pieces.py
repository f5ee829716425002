"""Encode text to SentencePiece ids and decode it back. Rows are processed independently, without a shuffle."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from commentlens.llm.batches import with_text_analysis
from commentlens.llm.piece_transducer import PieceModel, PieceTransducer
from commentlens.llm.workers import with_small_arrow_batches, get_or_build_cached

DEFAULT_MODEL = "piece_bpe_32k.model"


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``ids``, the piece ids of ``text``, and ``round_trip``, whether they decode back to the original text.

    The round trip fails only if the normaliser changes the text (e.g. U+2581 becomes a space), or if it contains an
    out-of-vocabulary character and the model has no byte fallback. Null or empty text gives no ids. Rows are encoded
    independently; other columns pass through unless their names collide with an output column. The model is read on
    the driver and defaults to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.
    Empty input gives empty output. Each text is processed whole, using a few dozen times its size in task memory.
    """
    get_transducer = _broadcast_transducer(docs.sparkSession, model_path)

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = get_transducer().encode(texts)
        return [
            ids,
            pc.equal(
                get_transducer().decode(ids), texts.cast(pa.string()).fill_null("")
            ),
        ]

    return with_text_analysis(docs, encode, "ids array<int>, round_trip boolean")


def decode_pieces(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode the piece ``ids`` into a ``text`` column, replacing any existing one.

    A null array gives null and an empty array gives an empty string. Control pieces are skipped; null or
    out-of-vocabulary ids and invalid UTF-8 bytes become U+FFFD. Other columns pass through.
    """
    get_transducer = _broadcast_transducer(df.sparkSession, model_path)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return get_transducer().decode(ids)

    return with_small_arrow_batches(df).withColumn(
        "text", decode(col("ids").cast("array<long>"))
    )


def _build_transducer(content: bytes) -> PieceTransducer:
    return PieceTransducer(PieceModel.parse(content))


def _broadcast_transducer(
    spark: SparkSession, model_path: str | None
) -> Callable[[], PieceTransducer]:
    content = Path(
        model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    # Validate on the driver so an unsupported model fails fast rather than in every task.
    PieceModel.parse(content)
    model_broadcast = spark.sparkContext.broadcast(content)
    return lambda: get_or_build_cached(_build_transducer, model_broadcast.value)
