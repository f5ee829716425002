"""Encode and decode the UTF-8 JSON payloads of topic messages. Malformed input never raises."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    to_json,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    xxhash64,
)

# Spark's default JSON timestamp formats drop microseconds.
MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CORRUPT_RECORD_COLUMN = "_corrupt_payload"


def decode_utf8(payload: Column) -> Column:
    """Decode bytes to a string, returning null if they are not valid UTF-8."""
    return try_validate_utf8(payload.cast("string"))


def encode_record(*fields: Column | str, keep_nulls: bool = True) -> Column:
    """Serialize the columns as a UTF-8 JSON object, omitting null fields if ``keep_nulls`` is false."""
    options = {"ignoreNullFields": str(not keep_nulls).lower()}
    return to_json(struct(*fields), options).cast("binary")


def decode_record(payload: Column, fields: Sequence[str]) -> Column:
    """Parse the named fields into a struct of strings, returning null if the payload is not a JSON object.

    Missing fields are null. Numbers and booleans are returned as their JSON text.
    """
    schema = ", ".join(f"`{name}` string" for name in (*fields, _CORRUPT_RECORD_COLUMN))
    options = {
        **_STRICT_JSON_OPTIONS,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    parsed = array(from_json(decode_utf8(payload), schema, options))
    # Spark returns partial results for malformed objects, but a corrupt message must decode to null.
    return get(
        F.filter(parsed, lambda record: record[_CORRUPT_RECORD_COLUMN].isNull()), 0
    )


def parse_strict_json(text: Column) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one strict JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is wrapped in a JSON array with its own hash appended as a sentinel. The sentinel is parsed
    as the second element only if the text has no trailing content.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    validated = F.filter(
        array(wrapped), lambda pair: try_variant_get(pair, "$[1]", "long") == sentinel
    )
    return try_variant_get(get(validated, 0), "$[0]", "variant")


def is_json_object(json_text: Column) -> Column:
    """Return whether valid JSON text is an object rather than an array or a scalar."""
    return json_text.rlike(r"\A[ \t\r\n]*+\{")


def get_field_type(record: Column, name: str) -> Column:
    """Return the type of a variant field, e.g. ``STRING``; ``VOID`` for a JSON null, and null if missing."""
    return schema_of_variant(try_variant_get(record, f"$.{name}", "variant"))


def get_string_field(record: Column, name: str) -> Column:
    """Return the unescaped value of a variant's string field."""
    return try_variant_get(record, f"$.{name}", "string")
