"""Topics backed by Kafka or by a directory of message files. Both read and write ``schemas.MESSAGE`` rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    shiftleft,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
)
from pyspark.sql.types import StructField, StructType, TimestampType

from commentlens.functions.payloads import decode_utf8
from commentlens.sources import schemas
from commentlens.sources.commits import Commit, CountedRows, Sink
from commentlens.sources.files import stream_files
from commentlens.sources.tables import AppendTable

# Number of low bits reserved for the Kafka partition in a derived message id.
_PARTITION_BITS = 16


class Topic(Sink, Protocol):
    """A sink that can also be consumed as a stream, starting from its earliest message."""

    def stream(self) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""

    def arrivals(self) -> DataFrame:
        """Stream the messages without a rate limit, with ``ts`` set to each message's arrival time in the topic."""


class FolderTopic(AppendTable):
    """A topic stored as Parquet files, with exactly-once batch writes and support for multiple producers.

    ``producer`` is set on every message written. ``options`` are passed to Spark's file stream source.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        producer: str | None = None,
        **options: str,
    ) -> None:
        super().__init__(spark, path, schemas.MESSAGE)
        self._producer = producer
        self._options = options

    def stream(self) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""
        return stream_files(self.spark, self.path, self.schema, **self._options)

    def write(self, rows: DataFrame, commit: Commit) -> int:
        """Publish the messages unless the commit already exists. Return the number sent."""
        return self._append(
            rows.withColumn("producer", lit(self._producer).cast("string")), commit
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector.

    Offsets no longer available on the broker are skipped; use ``find_offset_gaps`` to detect them afterwards.
    To fail instead, set ``failOnDataLoss`` to ``true`` in ``options``.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        """Return the Kafka source options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": "100000000",
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        client_options = {
            key: value
            for key, value in self.options.items()
            if key.startswith("kafka.")
        }
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **client_options,
        }

    def stream(self) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""
        records = (
            self.spark.readStream.format("kafka").options(**self.read_options()).load()
        )
        return from_kafka_records(records)

    def arrivals(self) -> DataFrame:
        """Stream the messages without a rate limit, with ``ts`` set to the Kafka record timestamp."""
        options = {
            key: value
            for key, value in self.read_options().items()
            if key != "maxOffsetsPerTrigger"
        }
        records = self.spark.readStream.format("kafka").options(**options).load()
        headers_without_ts = F.filter("headers", lambda header: header["key"] != "ts")
        return from_kafka_records(records.withColumn("headers", headers_without_ts))

    def write(self, rows: DataFrame, commit: Commit) -> int:
        """Publish the messages and return the number sent."""
        counted_rows = CountedRows(to_kafka_records(rows))
        counted_rows.write.format("kafka").options(**self.write_options()).save()
        return counted_rows.count


def _get_kafka_header_fields() -> list[StructField]:
    """Return the fields sent as Kafka headers. Partition and offset are excluded because Kafka assigns them."""
    fields = StructType.fromDDL(schemas.HEADERS).fields
    return [
        header for header in fields if header.name not in ("partition_no", "offset_no")
    ]


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to ``key``, ``value`` and ``headers`` columns for the Kafka sink.

    Header values are serialized as text, with timestamps in epoch microseconds.
    """

    def encode_header(header: StructField) -> Column:
        value = col(header.name)
        raw_value = (
            unix_micros(value) if isinstance(header.dataType, TimestampType) else value
        )
        entry = struct(
            lit(header.name).alias("key"),
            raw_value.cast("string").cast("binary").alias("value"),
        )
        return when(value.isNotNull(), entry)

    headers = array_compact(array(*map(encode_header, _get_kafka_header_fields())))
    conformed_df = messages.to(StructType.fromDDL(schemas.MESSAGE))
    return conformed_df.select("key", "value", headers.alias("headers"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source rows to messages.

    Records without our headers fall back to the Kafka timestamp and an id that increases with the offset.
    """

    def decode_header(header: StructField) -> Column:
        matches = F.filter("headers", lambda entry: entry["key"] == header.name)
        text = decode_utf8(try_element_at(matches, lit(-1))["value"])
        if isinstance(header.dataType, TimestampType):
            return timestamp_micros(text.try_cast("long"))
        return text.try_cast(header.dataType)

    headers = {
        header.name: decode_header(header) for header in _get_kafka_header_fields()
    }
    fallback_id = shiftleft("offset", _PARTITION_BITS) + col("partition")
    return records.withColumns(
        {
            **headers,
            "message_id": coalesce(headers["message_id"], fallback_id),
            "ts": coalesce(headers["ts"], "timestamp"),
            "partition_no": col("partition"),
            "offset_no": col("offset"),
        }
    ).to(StructType.fromDDL(schemas.MESSAGE))
