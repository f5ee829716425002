"""Tests for message decoding and encoding. The corrupted payloads are synthetic."""

from __future__ import annotations

import json
import random

from pyspark.sql.functions import current_timestamp, lit

from commentlens.operators import messages as M
from commentlens.plans import ingest, ingest_sql
from commentlens.plans.messages import encode_json
from commentlens.sources.data_folder import DataFolder
from commentlens.sources.topics import KafkaTopic, from_kafka_records, to_kafka_records
from tests.building import in_order, make_indexed_df
from tests.comparing import assert_matches_sql, to_sorted_rows

RAW_PAYLOAD_CASES = {
    b'{"comment": " Nice one "}': ("ok", " Nice one ", "unknown"),
    b' \n{"sentiment": "positive", "comment": "\\u00e9\\ud83d\\udc4d"}\t': (
        "ok",
        "é👍",
        "positive",
    ),
    b'{"\\u0063omment": "x", "sentiment": null}': ("ok", "x", None),
    b'{"Comment": "x", "inner": {"comment": 1}}': ("ok", "", "unknown"),
    b'{"sentiment": {"b": [1.0, true], "a": "x"}}': (
        "ok",
        "",
        '{"b":[1.0,true],"a":"x"}',
    ),
    b'{"sentiment": "null", "big": 1e999}': ("ok", "", "null"),
    b'{"comment": null}': ("comment_not_text", None, None),
    b'{"comment": 12}': ("comment_not_text", None, None),
    b'{"comment": ["a"]}': ("comment_not_text", None, None),
    b"null": ("not_object", None, None),
    b'"{}"': ("not_object", None, None),
    b'[{"comment": "x"}]': ("not_object", None, None),
    b"": ("bad_json", None, None),
    b'{"comment": "x"} and more': ("bad_json", None, None),
    b'{"comment": "x"}{"comment": "y"}': ("bad_json", None, None),
    b'{"comment": "x"}, 1]': ("bad_json", None, None),
    b'{"comment": "x",}': ("bad_json", None, None),
    b"{'comment': 'x'}": ("bad_json", None, None),
    b'{"comment": "x", "n": NaN}': ("bad_json", None, None),
    b'{"comment": "line\nbreak"}': ("bad_json", None, None),
    b'\xef\xbb\xbf{"comment": "x"}': ("bad_json", None, None),
    b'{"comment": "caf\xe9"}': ("bad_encoding", None, None),
    b'{"comment": "\xed\xa0\x80"}': ("bad_encoding", None, None),
    None: ("no_value", None, None),
}


def parse(text: str) -> object:
    """Parse JSON strictly, raising ValueError on malformed input, including NaN and Infinity."""
    return json.loads(text, parse_constant=lambda name: int(name))


def damaged(record: dict, count: int) -> list[str]:
    """Return `count` copies of the record's JSON, each with a random deletion, insertion, substitution or truncation."""
    rng = random.Random(3)
    serialized = json.dumps(record)
    positions = (rng.randrange(len(serialized)) for _ in range(count))
    return [
        serialized[:pos]
        + rng.choice(["", *'{}[]",:\\ 0e'])
        + serialized[pos + rng.choice([0, 1, 999]) :]
        for pos in positions
    ]


def test_decode_raw_handles_payload_edge_cases(spark):
    decoded_df = M.decode_raw(make_indexed_df(spark, list(RAW_PAYLOAD_CASES), "value"))
    assert (
        dict(
            zip(
                RAW_PAYLOAD_CASES,
                in_order(decoded_df, "status", "comment", "sentiment"),
            )
        )
        == RAW_PAYLOAD_CASES
    )


def test_decode_raw_matches_python_parser_on_corrupted_payloads(spark):
    texts = damaged({"comment": "a\tb", "n": [10, -2.5], "sentiment": "positive"}, 3000)
    decoded_df = M.decode_raw(
        make_indexed_df(spark, [text.encode() for text in texts], "value")
    )
    for text, (status, comment) in zip(
        texts, in_order(decoded_df, "status", "comment"), strict=True
    ):
        try:
            record = parse(text)
        except ValueError:
            assert status == "bad_json", text
        else:
            expected = (
                ("ok", record.get("comment", ""))
                if isinstance(record, dict)
                else ("not_object", None)
            )
            assert (status, comment) == expected, text


def test_decode_enriched_returns_nulls_instead_of_partial_records(spark):
    texts = damaged(
        {"original_comment": "a\tb", "language": "en", "country": "Spain"}, 3000
    )
    decoded_df = M.decode_enriched(
        make_indexed_df(spark, [text.encode() for text in texts], "value")
    )
    for text, fields in zip(
        texts, in_order(decoded_df, *M.ENRICHED_FIELDS), strict=True
    ):
        try:
            # Trailing text after a complete object is ignored here because the object itself is valid.
            record = json.JSONDecoder().raw_decode(text.lstrip())[0]
        except ValueError:
            record = None
        record = record if isinstance(record, dict) else {}
        assert fields == tuple(map(record.get, M.ENRICHED_FIELDS)), text


def test_encode_json_includes_or_omits_null_fields(spark, awkward_dir):
    writes = {
        row.write_id: row.asDict()
        for row in DataFolder(spark, awkward_dir).table("stored_results").collect()
    }
    for write_id, with_nulls, without_nulls in encode_json(
        spark, awkward_dir
    ).collect():
        fields = json.loads(with_nulls)
        assert len(fields) == 5 and fields.items() <= writes[write_id].items()
        assert json.loads(without_nulls) == {
            k: v for k, v in fields.items() if v is not None
        }


def test_ingested_payloads_contain_only_comment_field(spark, awkward_dir):
    published_df = ingest.ingest_threads(spark, awkward_dir)
    assert_matches_sql(
        published_df.drop("value"), ingest_sql.INGESTED_COMMENTS_SQL, awkward_dir
    )
    assert all(
        json.loads(row.value) == {"comment": row.comment}
        for row in published_df.collect()
    )


def test_offset_gaps_are_independent_of_block_size(spark, awkward_dir):
    messages_df = (
        DataFolder(spark, awkward_dir)
        .table("raw_messages")
        .withColumn("topic", lit("raw"))
    )
    gaps = [
        to_sorted_rows(M.find_offset_gaps(messages_df, block_sizes))
        for block_sizes in ((), (1,), (7, 21, 2100))
    ]
    assert gaps[0] and gaps[0] == gaps[1] == gaps[2]


def test_kafka_record_round_trip_preserves_headers(spark, awkward_dir):
    messages_df = DataFolder(spark, awkward_dir).table("raw_messages")
    kafka_metadata = {
        "partition": lit(2),
        "offset": lit(9).cast("long"),
        "timestamp": current_timestamp(),
    }
    round_trip_df = from_kafka_records(
        to_kafka_records(messages_df).withColumns(kafka_metadata)
    )
    preserved_cols = [
        name
        for name in messages_df.columns
        if name not in ("partition_no", "offset_no")
    ]
    assert to_sorted_rows(round_trip_df, *preserved_cols) == to_sorted_rows(
        messages_df, *preserved_cols
    )
    assert set(to_sorted_rows(round_trip_df, "partition_no", "offset_no")) == {(2, 9)}


def test_external_kafka_records_get_ids_increasing_with_offset(spark):
    records_df = spark.sql(
        "SELECT binary(NULL) key, binary('{}') value, 3 partition, id offset, now() timestamp, "
        "if(id = 0, NULL, array(named_struct('key', 'video_id', 'value', binary('x')))) headers FROM range(3)"
    )
    messages = from_kafka_records(records_df).orderBy("offset_no").collect()
    assert messages[0].message_id < messages[1].message_id < messages[2].message_id
    assert all(
        message.ts is not None and message.video_id is None for message in messages
    )


def test_kafka_option_defaults_and_overrides(spark):
    defaults = {
        "subscribe": "raw",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    assert (
        defaults.items()
        <= KafkaTopic(spark, "broker.example:9092", "raw").read_options().items()
    )
    topic = KafkaTopic(
        spark,
        "broker.example:9092",
        "raw",
        {"failOnDataLoss": "true", "kafka.client.id": "a"},
    )
    assert topic.read_options()["failOnDataLoss"] == "true"
    assert topic.write_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "topic": "raw",
        "kafka.acks": "all",
        "kafka.client.id": "a",
    }
