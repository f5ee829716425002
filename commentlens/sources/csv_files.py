"""Parallel reader for CSV files of any size with a header and an explicit schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_csv,
    is_valid_utf8,
    lit,
    octet_length,
    replace,
    rtrim,
    substring,
    when,
)
from pyspark.sql.types import StringType, StructType

from commentlens.operators.common import compute_once
from commentlens.sources import schemas
from commentlens.sources.csv_records import (
    FIELD_PATTERN,
    with_source_metadata,
    assemble_records,
)
from commentlens.sources.files import read_files, stream_files

# Quotes are escaped by doubling, backslashes are literal, and whitespace is not trimmed.
DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

MAX_RECORD_BYTES = 32 << 20

# Spark's CSV parser treats U+FFFF as a line ending and drops NUL, so both are escaped during parsing.
_ESCAPE_SEQUENCES = (("\ufffe", "\ufffe0"), ("\uffff", "\ufffe1"), ("\x00", "\ufffe2"))


@dataclass(frozen=True)
class CsvFiles:
    """Reads the UTF-8 CSV file at ``path``, or all files under it. ``options`` are passed to Spark's file source.

    Quoted fields may contain commas, line breaks and doubled quotes. Records end in LF or CRLF. A byte-order mark,
    empty lines and each file's header record are skipped. Values are not trimmed, and empty values become null.

    A record is malformed if its field count or types do not match ``schema``, if it is not valid UTF-8, if it has an
    unclosed quote, or if it exceeds ``max_record_bytes``. The size limit keeps an unclosed quote from exhausting a
    task's memory. Records before and after a malformed record are read normally.
    """

    spark: SparkSession
    path: str
    schema: str = schemas.LABELLED_RECORD
    options: Mapping[str, str] = field(default_factory=dict)
    max_record_bytes: int = MAX_RECORD_BYTES

    @property
    def fields(self) -> list[str]:
        """The field names in the schema."""
        return StructType.fromDDL(self.schema).names

    def read(self) -> DataFrame:
        """Read the files as a batch and parse them with ``records``."""
        return self.records(
            with_source_metadata(
                read_files(self.spark, self.path, **self._text_options)
            )
        )

    def stream(self) -> DataFrame:
        """Stream the files as raw lines. Each micro-batch contains complete files, as ``records`` requires."""
        return with_source_metadata(
            stream_files(self.spark, self.path, **self._text_options)
        )

    def records(self, lines: DataFrame) -> DataFrame:
        """Parse lines into one row per record: ``source_file``, ``arrived_at``, 1-based ``record_no`` and the fields.

        Malformed records have ``is_malformed`` set, null fields, and their raw bytes in ``malformed_record``.
        """
        raw_records = assemble_records(lines, self.max_record_bytes).filter(
            "record_no > 0"
        )
        within_size_limit = octet_length("text") <= self.max_record_bytes
        record = rtrim(
            substring("text", 1, self.max_record_bytes).cast("string"), lit("\r\n")
        )
        field_count_matches = col("record").rlike(
            r"\A" + ",".join([FIELD_PATTERN] * len(self.fields)) + r"\z"
        )
        # Spark's parser fails on records with thousands of fields, so validate the field count before parsing.
        parsed = when(
            within_size_limit & is_valid_utf8("record") & field_count_matches,
            self._parse(col("record")),
        )
        is_malformed = col("parsed").isNull() | col("parsed._corrupt").isNotNull()
        return compute_once(
            raw_records.withColumn("record", record), "parsed", parsed
        ).select(
            "source_file",
            "arrived_at",
            "record_no",
            *(
                when(~is_malformed, value).alias(name)
                for name, value in self._values(col("parsed")).items()
            ),
            is_malformed.alias("is_malformed"),
            when(is_malformed, col("record").cast("binary")).alias("malformed_record"),
        )

    @property
    def _text_options(self) -> dict[str, str]:
        return {
            "schema": "value string",
            "file_format": "text",
            "lineSep": "\n",
            **self.options,
        }

    def _parse(self, record: Column) -> Column:
        for character, escaped in _ESCAPE_SEQUENCES:
            record = replace(record, lit(character), lit(escaped))
        # Prepend an empty field so that the parser does not strip a leading U+FEFF.
        schema = f"_first string, {self.schema}, _corrupt string"
        return from_csv(
            concat(lit(","), record),
            schema,
            {**DIALECT, "columnNameOfCorruptRecord": "_corrupt"},
        )

    def _values(self, parsed: Column) -> dict[str, Column]:
        values = {}
        for column in StructType.fromDDL(self.schema):
            value = parsed[column.name]
            for character, escaped in reversed(
                _ESCAPE_SEQUENCES if column.dataType == StringType() else ()
            ):
                value = replace(value, lit(escaped), lit(character))
            values[column.name] = value
        return values
