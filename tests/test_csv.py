"""Tests for reading, ingesting and writing CSV files. All records, including malformed ones, are synthetic."""

from __future__ import annotations

import csv
import gzip
import json
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, spark_partition_id

from commentlens.sources.csv_export import write_csv_file
from commentlens.sources.csv_files import CsvFiles
from commentlens.sources.topics import FolderTopic
from commentlens.stores.tables import quarantine_table
from commentlens.streaming.ingest import start_csv_ingest
from commentlens.streaming.runner import Schedule
from tests.building import make_indexed_df, settings
from tests.comparing import to_sorted_rows

SPLIT_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
RECORD_COLUMNS = "record_no", "comment", "sentiment", "is_malformed"

FIELD_VALUES = [
    "",
    " ",
    "good",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "two\nlines",
    "\n",
    "\\",
    '\\"',
    "#tag",
    "é👍",
    "null",
]


def write_files(directory: Path, file_ids: range) -> Counter:
    """Write files with mixed line ends and blank lines; return (name, comment, sentiment, malformed)."""
    directory.mkdir(exist_ok=True)
    expected = Counter()
    for file_id in file_ids:
        rng = random.Random(file_id)
        records = [
            rng.choices(FIELD_VALUES, k=rng.choice([1, 2, 2, 2, 2, 3]))
            for _ in range(rng.randint(0, 12))
        ]
        lines = [rng.choice(["", "\ufeff"])]
        for record in [["comment", "sentiment"], *records]:
            lines += rng.choices(["\n", "\r\n"], k=rng.choice([0, 0, 0, 1, 2]))
            lines += [
                ",".join(quote_field(field, rng, len(record)) for field in record),
                rng.choice(["\n", "\r\n"]),
            ]
        (directory / f"{file_id}.csv").write_bytes(
            "".join(lines[: rng.choice([-1, None])]).encode()
        )
        for record in records:
            values = (
                [field or None for field in record]
                if len(record) == 2
                else [None, None]
            )
            expected[f"{file_id}.csv", *values, len(record) != 2] += 1
    return expected


def quote_field(field: str, rng: random.Random, num_fields: int) -> str:
    needs_quotes = any(character in field for character in ',"\n') or (
        num_fields == 1 and not field
    )
    return (
        '"' + field.replace('"', '""') + '"'
        if needs_quotes or rng.random() < 0.3
        else field
    )


def test_records_round_trip(spark, tmp_path):
    expected = write_files(tmp_path, range(150))
    for name, content in (
        ("empty", ""),
        ("mark", "\ufeff"),
        ("header", "comment,sentiment"),
    ):
        (tmp_path / f"{name}.csv").write_text(content, "utf-8")
    rows = CsvFiles(spark, str(tmp_path)).read().collect()
    assert (
        Counter(
            (Path(r.source_file).name, r.comment, r.sentiment, r.is_malformed)
            for r in rows
        )
        == expected
    )


def test_detects_malformed_records_regardless_of_column_pruning(spark, tmp_path):
    expected = write_files(tmp_path, range(20))
    records_df = CsvFiles(spark, str(tmp_path)).read()
    assert records_df.filter("is_malformed").count() == sum(
        n for key, n in expected.items() if key[3]
    )
    comments = Counter(row.comment for row in records_df.select("comment").collect())
    assert comments == Counter(key[1] for key in expected.elements())


def test_ingest_quarantines_very_wide_record_and_assigns_unique_ids(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for name, records in (
        ("wide", f'a,b\n{"," * 21_000}\n5" disk,"c"\n'),
        ("long", "same,row\n" * 500_000),
    ):
        (tmp_path / "landing" / f"{name}.csv").write_text(
            f"comment,sentiment\n{records}"
        )
    wide_df = (
        CsvFiles(spark, f"{tmp_path}/landing/wide.csv").read().select(*RECORD_COLUMNS)
    )
    assert wide_df.collect() == [
        (1, "a", "b", False),
        (2, None, None, True),
        (3, '5" disk', "c", False),
    ]

    topic = FolderTopic(spark, f"{tmp_path}/topic")
    quarantine = quarantine_table(spark, f"{tmp_path}/aside")
    job = start_csv_ingest(
        CsvFiles(spark, f"{tmp_path}/landing"),
        topic,
        quarantine,
        Schedule.once(f"{tmp_path}/p"),
    )
    assert job.wait() == {"sent": 500_002, "failed": 1}
    assert topic.read().select("message_id").distinct().count() == 500_002
    assert to_sorted_rows(quarantine.read(), "record_no", "reason", "value") == [
        (2, "malformed", b"," * 21_000)
    ]


def test_files_are_published_exactly_once_across_restarts(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    quarantine = quarantine_table(spark, f"{tmp_path}/aside")
    records, counts = Counter(), Counter()
    for new_file_ids in (range(6), range(6, 12), range(0)):
        records += write_files(landing_dir, new_file_ids)
        files = CsvFiles(spark, str(landing_dir), options={"maxFilesPerTrigger": "4"})
        with settings(spark, {SPLIT_BYTES_CONF: 60}):
            counts += start_csv_ingest(
                files, topic, quarantine, Schedule.once(f"{tmp_path}/progress")
            ).wait()

    messages = topic.read().collect()
    sent = Counter(tuple(json.loads(message.value).values()) for message in messages)
    assert sent == Counter(
        tuple(filter(None, key[1:3])) for key in records.elements() if key[1]
    )
    assert counts == {"sent": sent.total(), "failed": records.total() - sent.total()}
    assert quarantine.read().count() == counts["failed"]
    assert len({message.message_id for message in messages}) == len(messages)
    assert all(message.key is None for message in messages)


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(count)
    alphabet = [
        *'""",,\n\n\r\\ \t#a01é👍\x00\x85',
        "\r\n",
        "null",
        "\u2028",
        "\ufeff",
        "\ufffe",
        "\uffff",
    ]
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(count)]


@pytest.mark.parametrize(("split_bytes", "batch_rows"), [(13, 100), (211, 2)])
def test_records_and_record_numbers_are_independent_of_split_boundaries(
    spark, tmp_path, split_bytes, batch_rows
):
    rng = random.Random(split_bytes)
    fields = [*FIELD_VALUES, "looks,like\ntwo,records\n" * 3, '\n\n"",\n', '5" disk']
    records = [rng.choices(fields, k=rng.choice([1, 2, 2, 2, 3])) for _ in range(40)]
    lines = (
        ",".join(
            f if f == '5" disk' else quote_field(f, rng, len(record)) for f in record
        )
        for record in records
    )
    content = "".join(
        line + rng.choice(["\n", "\r\n", "\n\r\n"])
        for line in ['\ufeff\n"com\nment",label', *lines]
    )
    (tmp_path / "one.csv").write_bytes(content.encode())
    with settings(spark, {SPLIT_BYTES_CONF: split_bytes, BATCH_ROWS_CONF: batch_rows}):
        actual = to_sorted_rows(CsvFiles(spark, str(tmp_path)).read(), *RECORD_COLUMNS)
    assert actual == [
        (
            record_no,
            *(
                (field or None for field in record)
                if len(record) == 2
                else (None, None)
            ),
            len(record) != 2,
        )
        for record_no, record in enumerate(records, 1)
    ]


def test_reads_single_file_in_parallel_and_detects_split_size_change(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        "n,text\n" + "".join(f'{n},"two\nlines"\n' for n in range(1, 100_001))
    )
    with settings(spark, {SPLIT_BYTES_CONF: 100_001}):
        records_df = CsvFiles(
            spark, f"{tmp_path}/one.csv", "n bigint, text string"
        ).read()
        valid_df = records_df.filter(
            (col("n") == col("record_no")) & (col("text") == "two\nlines")
        )
        partition_sizes = [
            count
            for _, count in valid_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 100_000
        and len(partition_sizes) >= 18
        and max(partition_sizes) < 7_000
    )
    with pytest.raises(Exception, match="size of splits was changed"):
        records_df.count()


def test_corruption_is_isolated_to_the_malformed_record(spark, tmp_path):
    unclosed_record = b'6,"never closed\n' + b"7,swallowed\n" * 50
    content = (
        b'n,text\n1,a\nx,b\n3,\xff\n4,"'
        + b"long\n" * 40
        + b'"\n5,c\n'
        + unclosed_record
    )
    (tmp_path / "plain.csv").write_bytes(content)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content))
    with settings(spark, {SPLIT_BYTES_CONF: 64}):
        records_df = CsvFiles(
            spark, str(tmp_path), "n int, text string", max_record_bytes=100
        ).read()
        actual = to_sorted_rows(records_df, "record_no", "text", "malformed_record")
    malformed = {
        2: b"x,b",
        3: b"3,\xff",
        4: content[19:119],
        6: unclosed_record[:100].rstrip(),
    }
    assert actual == [
        (n, {1: "a", 5: "c"}.get(n), malformed.get(n))
        for n in range(1, 7)
        for _ in range(2)
    ]


def test_minimally_quoted_fields_round_trip(spark, tmp_path):
    records = list(zip(make_edge_case_texts(5_000), make_edge_case_texts(5_001)))
    with open(tmp_path / "one.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([("comment", "sentiment"), *records])
    actual = to_sorted_rows(CsvFiles(spark, str(tmp_path)).read(), *RECORD_COLUMNS)
    assert actual == [
        (record_no, *record, False) for record_no, record in enumerate(records, 1)
    ]


@pytest.mark.parametrize(
    "mounted", [True, False], ids=["written by tasks", "copied in turn"]
)
def test_merges_part_files_into_single_sorted_file(spark, tmp_path, mounted):
    texts = make_edge_case_texts(3_000)
    output_path = f"{tmp_path}/out/all of it.csv"
    multipart_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": 300,
    }
    with settings(
        spark,
        multipart_conf | {"fs.viewfs.mounttable.test.link./data": tmp_path.as_uri()},
    ):
        path = output_path if mounted else "viewfs://test/data/out/all of it.csv"
        assert write_csv_file(
            make_indexed_df(spark, texts).repartition(3), path, ["n"]
        ) == len(texts)
    with open(output_path, encoding="utf-8", newline="") as file:
        assert list(csv.reader(file)) == [
            ["n", "comment"],
            *([str(n), text] for n, text in enumerate(texts)),
        ]
    assert to_sorted_rows(
        CsvFiles(spark, output_path, "n int, text string").read(), "n", "text"
    ) == list(enumerate(texts))
    assert [entry.name for entry in (tmp_path / "out").glob("[!.]*")] == [
        "all of it.csv"
    ]
    with pytest.raises(FileExistsError):
        write_csv_file(make_indexed_df(spark, []), output_path, ["n"])
