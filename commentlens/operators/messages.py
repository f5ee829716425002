"""Serialization and deserialization of topic messages.

A message has a binary ``key`` and ``value``. All other columns are headers and pass through.
Operators flag rejected messages instead of dropping them: they set ``stage`` and ``reason``, which are
null for accepted rows, so that a job can route each row to exactly one sink.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    get_json_object,
    lag,
    lead,
    lit,
    octet_length,
    struct,
    when,
)

from commentlens.functions import payloads as P
from commentlens.functions.polarity import UNKNOWN
from commentlens.functions.text import trim
from commentlens.operators.common import compute_once
from commentlens.operators.dictionary import LookupTable
from commentlens.operators.enrichment import (
    NO_PLUGINS,
    Plugins,
    enrich_with_drop_reason,
)
from commentlens.operators.scoring import with_sentiment
from commentlens.operators.vocabulary import Vocabulary

OK = "ok"

# Payload fields of messages on the preprocessed and results topics.
ENRICHED_FIELDS = (
    "original_comment",
    "cleaned_comment",
    "translated_comment",
    "language",
    "country",
    "sentiment",
)

# Block sizes for offset gap detection. Each pass compares offsets within blocks of the next size.
OFFSET_BLOCKS = (1 << 12, 1 << 24)


def as_text(messages_df: DataFrame) -> DataFrame:
    """Add ``key_text`` and ``value_text`` (null if not valid UTF-8) and the payload size ``value_bytes``."""
    return messages_df.withColumns(
        {
            "key_text": P.decode_utf8(col("key")),
            "value_text": P.decode_utf8(col("value")),
            "value_bytes": octet_length("value"),
        }
    )


def encode(df: DataFrame, *fields: str, keep_nulls: bool = True) -> DataFrame:
    """Serialize the given columns as a JSON object in ``value``, with a null ``key``."""
    return df.withColumns(
        {
            "key": lit(None).cast("binary"),
            "value": P.encode_record(*fields, keep_nulls=keep_nulls),
        }
    ).drop(*fields)


def decode_raw(messages_df: DataFrame, text_field: str = "comment") -> DataFrame:
    """Parse raw messages, adding ``status`` and, when it is ``ok``, ``comment`` and ``sentiment``.

    The error statuses are ``no_value``, ``bad_encoding``, ``bad_json``, ``not_object`` and
    ``comment_not_text``. Defaults apply only to missing fields: a missing comment becomes an empty
    string and a missing sentiment becomes ``unknown``, while a JSON null stays null.
    """
    json_text = col("_text")
    record = col("_record")
    parsed_df = messages_df.withColumn("_text", P.decode_utf8(col("value"))).withColumn(
        "_record", P.parse_strict_json(json_text)
    )
    status = (
        when(col("value").isNull(), "no_value")
        .when(json_text.isNull(), "bad_encoding")
        .when(record.isNull(), "bad_json")
        .when(~P.is_json_object(json_text), "not_object")
        .when(P.get_field_type(record, text_field) != "STRING", "comment_not_text")
        .otherwise(OK)
    )
    sentiment_type = P.get_field_type(record, "sentiment")
    sentiment = (
        when(sentiment_type.isNull(), UNKNOWN)
        .when(sentiment_type == "STRING", P.get_string_field(record, "sentiment"))
        .when(sentiment_type != "VOID", get_json_object(json_text, "$.sentiment"))
    )
    is_ok = col("status") == OK
    return (
        compute_once(parsed_df, "status", status)
        .withColumns(
            {
                "comment": when(
                    is_ok, coalesce(P.get_string_field(record, text_field), lit(""))
                ),
                "sentiment": when(is_ok, sentiment),
            }
        )
        .drop("_text", "_record")
    )


def decode_enriched(messages_df: DataFrame) -> DataFrame:
    """Add the six enriched fields. Malformed messages are kept, with all six set to null."""
    parsed_df = compute_once(
        messages_df, "_record", P.decode_record(col("value"), ENRICHED_FIELDS)
    )
    field_cols = {name: col(f"_record.{name}") for name in ENRICHED_FIELDS}
    return parsed_df.withColumns(field_cols).drop("_record")


def decode_json_fields(messages_df: DataFrame, *fields: str) -> DataFrame:
    """Extract the given fields as strings (null if missing), rejecting messages that are not JSON objects."""
    parsed_df = compute_once(
        messages_df, "_record", P.decode_record(col("value"), fields)
    )
    validated_df = mark_rejected(
        parsed_df, "decode", when(col("_record").isNull(), "unreadable")
    )
    return validated_df.withColumns(
        {name: col("_record")[name] for name in fields}
    ).drop("_record")


def mark_rejected(df: DataFrame, stage: str, reason: Column) -> DataFrame:
    """Flag rows with a non-null ``reason`` as rejected, preserving rejections from earlier stages."""
    rejection_cols = {"stage": when(reason.isNotNull(), stage), "reason": reason}
    if "reason" not in df.columns:
        return df.withColumns(rejection_cols)
    return df.withColumns(
        {name: coalesce(name, value) for name, value in rejection_cols.items()}
    )


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows that no stage rejected."""
    return df.filter(col("reason").isNull()).drop("stage", "reason")


def rejected(df: DataFrame) -> DataFrame:
    """Return the rows rejected by any stage."""
    return df.filter(col("reason").isNotNull())


def decode_or_reject(messages_df: DataFrame, text_field: str = "comment") -> DataFrame:
    """Apply ``decode_raw`` and use any status other than ``ok`` as the rejection reason."""
    status = col("status")
    decoded_df = decode_raw(messages_df, text_field)
    return mark_rejected(decoded_df, "decode", when(status != OK, status)).drop(
        "status"
    )


def enrich_accepted(
    df: DataFrame, vocabulary: Vocabulary, text_col: str, plugins: Plugins = NO_PLUGINS
) -> DataFrame:
    """Apply ``enrich_with_drop_reason``, giving precedence to rejections from earlier stages."""
    upstream_df = df.withColumnsRenamed({"stage": "_stage", "reason": "_reason"})
    rejection_cols = {name: coalesce(f"_{name}", name) for name in ("stage", "reason")}
    enriched_df = enrich_with_drop_reason(upstream_df, vocabulary, text_col, plugins)
    return enriched_df.withColumns(rejection_cols).drop("_stage", "_reason")


def enrich_raw(
    messages_df: DataFrame, vocabulary: Vocabulary, plugins: Plugins = NO_PLUGINS
) -> DataFrame:
    """Decode and enrich raw messages into the six enriched fields, flagging invalid ones as rejected."""
    decoded_df = decode_or_reject(messages_df).withColumnRenamed(
        "comment", "original_comment"
    )
    return enrich_accepted(decoded_df, vocabulary, "original_comment", plugins)


def score_enriched(messages_df: DataFrame, lexicon: LookupTable) -> DataFrame:
    """Decode preprocessed messages and recompute ``sentiment`` from the translated text."""
    return with_sentiment(decode_enriched(messages_df), lexicon, "translated_comment")


def decode_for_storage(
    messages_df: DataFrame, text_field: str = "comment"
) -> DataFrame:
    """Decode messages into a trimmed ``comment`` and a ``sentiment``, rejecting blank or malformed ones."""
    decoded_df = decode_or_reject(messages_df, text_field)
    trimmed_df = compute_once(decoded_df, "comment", trim(col("comment")))
    return mark_rejected(trimmed_df, "store", when(col("comment") == "", "blank"))


def find_offset_gaps(
    messages_df: DataFrame, block_sizes: Sequence[int] = OFFSET_BLOCKS
) -> DataFrame:
    """Return one row per range of missing offsets within a ``topic`` and ``partition_no``.

    Topic partitions may be heavily skewed, so they are never sorted whole. Adjacent offsets are compared
    within small blocks first, then each later pass compares only block boundaries within larger blocks.
    Detected gaps are carried through later passes, so the input is scanned once. Each block size must be
    a multiple of the previous one.
    """
    offset_info = struct("offset_no", "message_id", "ts")
    prev_offset = col("before.offset_no")
    offset = col("after.offset_no")
    is_boundary = col("is_end")
    is_gap = offset - prev_offset > 1
    df = messages_df.select(
        "topic", "partition_no", offset_info.alias("after"), lit(True).alias("is_end")
    )
    df = df.withColumn("before", lit(None).cast(df.schema["after"].dataType))
    for block_id in (
        *(call_function("div", offset, lit(size)) for size in block_sizes),
        lit(0),
    ):
        # A gap found inside a block is final, so its row gets its own window partition.
        window = Window.partitionBy(
            "topic",
            "partition_no",
            is_boundary,
            when(is_boundary, block_id).otherwise(offset),
        )
        prev_row, next_row = (
            shift_fn("after").over(window.orderBy("after")) for shift_fn in (lag, lead)
        )
        is_still_boundary = is_boundary & (prev_row.isNull() | next_row.isNull())
        df = df.withColumns(
            {"before": coalesce("before", prev_row), "is_end": is_still_boundary}
        ).filter(is_boundary | is_gap)
    return df.filter(is_gap).select(
        "topic",
        "partition_no",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing"),
        col("before.ts").alias("ts_before"),
        col("after.ts").alias("ts_after"),
    )
