"""Generators for small test tables with a high proportion of edge cases.

All comments and payloads here, including the deliberately corrupted ones, are synthetic test data.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EMOJI_NAMES = {
    "👍": "thumbs_up",
    "👍🏽": "thumbs_up_medium_skin_tone",
    "❤": "red_heart",
    "❤\ufe0f": "red_heart",
    "❤\ufe0f\u200d🔥": "heart_on_fire",
    "🔥": "fire",
    "#\ufe0f\u20e3": "keycap_#",
    "*\ufe0f\u20e3": "keycap_*",
    "1\ufe0f\u20e3": "keycap_1",
    "🇨🇴": "Colombia",
    "©": "copy$1\\right",
    "🦖": "T-Rex 👍",
}

STOP_WORDS = {
    "en": ["the", "is", "not", "very", "so", "a"],
    "es": ["el", "es", "muy", "un", "no"],
    "fr": ["le", "très", "un"],
    "de": ["so", "das"],
    "tr": ["çok", "bu"],
}

GLOSSARY = {
    ("es", "muy"): "very",
    ("es", "bueno"): "Good!",
    ("es", "no"): "don't",
    ("es", "malo"): "so bad",
    ("es", "vale"): "",
    ("es", "el"): "a",
    ("fr", "très"): "very",
    ("fr", "bueno"): "bad",
    ("ru", "плохо"): "bad",
    ("ru", "ладно"): "ok",
    ("bn", "ভল"): "good",
}

# Maps each word to (polarity in thousandths, intensity in percent, is_negation).
LEXICON = {
    "good": (700, None, False),
    "bad": (-700, None, False),
    "best": (1000, None, False),
    "fair": (100, None, False),
    "fine": (200, None, False),
    "neat": (300, None, False),
    "meh": (-200, None, False),
    "plain": (0, None, False),
    "thumbs_up": (500, None, False),
    "very": (None, 130, False),
    "super": (400, 150, False),
    "hardly": (-100, 50, True),
    "not": (None, None, True),
    "dont": (None, None, True),
    "idle": (None, None, False),
}

WORDS = [
    *LEXICON,
    *(word for words in STOP_WORDS.values() for word in words),
    *(word for _, word in GLOSSARY),
    *EMOJI_NAMES,
    *"GOOD Not don't don’t song oven ভালো رائع Плохо COLOMBIA Punjabi İYİ cafe\u0301 𝐛𝐨𝐥𝐝 𝟏𝟐".split(),
    *"http://a.example/x?y=1 www.colombia.example awwww HTTP://A.EXAMPLE www 1,000 ²³ ½ ① ___".split(),
    *["🦩", "🏽", "\u200d", "🇨", "1", "#", "\u200b", '"', "\\", "好看"],
]
SEPARATORS = [" "] * 8 + [
    "",
    ",",
    "! ",
    "? ",
    "\n",
    "\r\n",
    "\u00a0",
    "\u3000 ",
    "\x1f",
    "\x85",
    "\t",
]
NO_CONTENT_TEXTS = [
    None,
    "",
    " ",
    "\u2003\x1c",
    "ok",
    " a ",
    "123",
    "١٢٣",
    "👍",
    "ладно",
    "el!!",
]

BAD_PAYLOADS = [
    None,
    b"",
    b" ",
    b"\xff\xfe{",
    b'{"comment": "caf\xe9',
    b"{oops",
    b'{"comment": "cut',
    b'{"original_comment": "whole", "language": "en"',
    b"[1, 2]",
    b'[{"comment": "inside", "original_comment": "inside"}]',
    b'"text"',
    b"77",
    b"null",
    b"{}",
]

# Close to a Monday midnight one day before the default cutoff, so timestamps fall near every time boundary.
START_TIME = datetime(2025, 3, 30, 22, tzinfo=UTC)
SENTIMENTS = [
    "positive",
    "positive",
    "negative",
    "negative",
    "negative",
    "neutral",
    "unknown",
    "Positive",
    None,
]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_TOP_LEVEL_COMMENT_TYPE = pa.struct(
    {
        "textDisplay": pa.string(),
        "likeCount": pa.int64(),
        "publishedAt": _TIMESTAMP_TYPE,
        "updatedAt": _TIMESTAMP_TYPE,
    }
)
_SNIPPET_TYPE = pa.struct(
    {
        "totalReplyCount": pa.int64(),
        "topLevelComment": pa.struct({"snippet": _TOP_LEVEL_COMMENT_TYPE}),
    }
)
_COLUMN_TYPES = {
    **dict.fromkeys(("ts", "stored_at", "published_at", "fetched_at"), _TIMESTAMP_TYPE),
    **dict.fromkeys(("key", "value"), pa.binary()),
    **dict.fromkeys(("polarity_milli", "intensity_pct"), pa.int32()),
    **dict.fromkeys(("is_test", "is_negation"), pa.bool_()),
    "items": pa.list_(pa.struct({"id": pa.string(), "snippet": _SNIPPET_TYPE})),
}
_MESSAGE_COLUMNS = "message_id partition_no offset_no ts comment_id video_id key value"
_TABLE_COLUMNS = {
    "video_comments": "comment_id video_id author_id ts comment like_count",
    "videos": "video_id channel_id category title published_at",
    "thread_pages": "page_id fetch_id video_id fetched_at page_token next_page_token items",
    "raw_messages": _MESSAGE_COLUMNS,
    "enriched_messages": _MESSAGE_COLUMNS,
    "stored_results": "write_id comment_id video_id author_id ts stored_at comment "
    "translated_comment language country sentiment like_count",
    "labelled_comments": "example_id comment sentiment language is_test",
    "emoji_names": "emoji name",
    "language_words": "language word",
    "glossary": "language word translation",
    "lexicon": "word polarity_milli intensity_pct is_negation",
}


def to_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named input table's schema from tuples in column order."""
    columns = _TABLE_COLUMNS[table_name].split()
    schema = pa.schema(
        (
            column,
            _COLUMN_TYPES.get(
                column,
                (
                    pa.int64()
                    if column.endswith(("_id", "_no", "_count"))
                    else pa.string()
                ),
            ),
        )
        for column in columns
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Iterable[tuple]]) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in rows_by_table.items():
        pq.write_table(to_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def text(chance: random.Random) -> str | None:
    """Generate a short comment with unusual separators, or occasionally a very long one or one with no content."""
    if chance.random() < 0.12:
        return chance.choice(NO_CONTENT_TEXTS)
    word_count = 900 if chance.random() < 0.01 else chance.randint(1, 7)
    return "".join(
        chance.choice(WORDS) + chance.choice(SEPARATORS) for _ in range(word_count)
    )


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    videos = [
        (1, 1, "Music", "one", START_TIME - timedelta(days=1)),
        (2, 1, "Éclairs", "two", START_TIME + timedelta(hours=1)),
        (3, 2, None, None, START_TIME),
        (4, 2, "Zoo", "four", None),
        (5, 2, "Unknown", "five", START_TIME - timedelta(days=400)),
        (6, 3, "art", "six", START_TIME),
        (99, 3, "Music", "no comments", START_TIME),
    ]
    comments = [
        (
            n,
            rng.randint(1, 7),
            _randomly_null(rng, n % 9),
            _randomly_null(rng, _random_timestamp(rng)),
            text(rng),
            _random_like_count(rng),
        )
        for n in range(600)
    ]
    labels = [
        "positive",
        " Negative ",
        "neutral",
        "NEUTRAL",
        "\tpositive",
        "mixed",
        "",
        None,
    ]
    return {
        "video_comments": _with_duplicates(rng, comments),
        "videos": videos,
        "thread_pages": pages(rng),
        "raw_messages": _random_messages(rng, _random_raw_payload),
        "enriched_messages": _random_messages(rng, _random_enriched_payload),
        "stored_results": _with_duplicates(
            rng, [_random_result_write(rng, n) for n in range(600)]
        ),
        "labelled_comments": [
            (
                n,
                text(rng),
                rng.choice(labels),
                rng.choice(["en", "en", "es", None]),
                n % 5 == 0,
            )
            for n in range(300)
        ],
        "emoji_names": [*EMOJI_NAMES.items(), ("", "nothing")],
        "language_words": [
            (code, word) for code, words in STOP_WORDS.items() for word in words
        ],
        "glossary": [(*key, translation) for key, translation in GLOSSARY.items()],
        "lexicon": [(word, *entry) for word, entry in LEXICON.items()],
    }


def pages(chance: random.Random, fetches: int = 40, longest: int = 6) -> list[tuple]:
    """Generate paginated fetches with missing pages, duplicates and token cycles. Two videos may share a fetch id."""
    page_rows = []
    for fetch_index in range(fetches):
        video_id = fetch_index % 5
        tokens = [None, "", *(f"t{n}" for n in range(chance.randint(0, longest)))]
        for token, expected_next_token in zip(tokens, [*tokens[1:], None]):
            for _ in range(chance.choices([0, 1, 2], [1, 3 * longest, 2])[0]):
                next_token = (
                    chance.choice(tokens)
                    if chance.random() < 0.5 / longest
                    else expected_next_token
                )
                items = _randomly_null(
                    chance,
                    [_random_thread(chance) for _ in range(chance.randint(0, 4))],
                )
                page_rows.append(
                    (
                        fetch_index // 2,
                        video_id,
                        _random_timestamp(chance),
                        token,
                        next_token,
                        items,
                    )
                )
    chance.shuffle(page_rows)
    return [(page_id, *page) for page_id, page in enumerate(page_rows)]


def _randomly_null(chance: random.Random, value: object) -> object:
    return None if chance.random() < 0.08 else value


def _random_timestamp(chance: random.Random) -> datetime:
    """Generate a timestamp on a half-hour boundary, or one microsecond before or after it."""
    days = chance.choice([0, 0, 0, 1, 1, 2, 6, 7, 8, 9])
    return START_TIME + timedelta(
        days,
        minutes=30 * chance.randint(0, 7),
        microseconds=chance.choice([-1, 0, 0, 1]),
    )


def _random_like_count(chance: random.Random) -> int | None:
    return chance.choice([None, -3, 0, 0, 1, 1, 5, 10**12])


def _with_duplicates(chance: random.Random, rows: list[tuple]) -> list[tuple]:
    rows_with_duplicates = rows + chance.choices(rows, k=len(rows) // 8)
    chance.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _random_thread(chance: random.Random) -> dict | None:
    comment = {
        "textDisplay": chance.choice(["same", text(chance)]),
        "likeCount": _random_like_count(chance),
        "publishedAt": _randomly_null(chance, _random_timestamp(chance)),
        "updatedAt": _random_timestamp(chance),
    }
    top_level = _randomly_null(chance, {"snippet": _randomly_null(chance, comment)})
    snippet = _randomly_null(
        chance,
        {"totalReplyCount": _random_like_count(chance), "topLevelComment": top_level},
    )
    return _randomly_null(
        chance,
        {
            "id": _randomly_null(chance, f"thread{chance.randint(0, 12)}"),
            "snippet": snippet,
        },
    )


def _random_result_write(chance: random.Random, write_id: int) -> tuple:
    return (
        write_id,
        chance.randint(0, 450),
        _randomly_null(chance, chance.choice([1, 1, 1, 2, 3, 4, 5, 6, 7])),
        _randomly_null(chance, chance.randint(0, 9)),
        _randomly_null(chance, _random_timestamp(chance)),
        _random_timestamp(chance),
        text(chance),
        text(chance),
        chance.choice(["en", "es", "EN", "unknown", None]),
        chance.choice(["Spain", "India", "Unknown", None]),
        chance.choice(SENTIMENTS),
        _random_like_count(chance),
    )


def _random_messages(chance: random.Random, make_payload) -> list[tuple]:
    records = [
        (
            _random_timestamp(chance),
            _randomly_null(chance, chance.randint(300, 600)),
            _randomly_null(chance, chance.randint(1, 7)),
            chance.choice([None, None, b"", b"key", b"\xc3("]),
            (
                chance.choice(BAD_PAYLOADS)
                if chance.random() < 0.15
                else make_payload(chance)
            ),
        )
        for _ in range(350)
    ]
    offsets, messages = [0, 65_500, 7], []
    for message_id, record in enumerate(_with_duplicates(chance, records)):
        partition = chance.choice([0, 1, 1, 2])
        offsets[partition] += chance.choices([0, 1, 2, 70_000], [1, 40, 4, 1])[0]
        messages.append((message_id, partition, offsets[partition], *record))
    chance.shuffle(messages)
    return messages


def _random_raw_payload(chance: random.Random) -> bytes:
    record = {
        chance.choice(["comment"] * 9 + ["Comment"]): chance.choices(
            [text(chance), 7, {"a": 1}], [20, 1, 1]
        )[0]
    }
    if chance.random() < 0.5:
        record["sentiment"] = chance.choice(
            [*SENTIMENTS, "", 1, True, [1, "a"], {"b": None, "a": 2}]
        )
    return _encode_json(chance, record)


def _random_enriched_payload(chance: random.Random) -> bytes:
    cleaned_text = text(chance)
    record = {
        "original_comment": text(chance),
        "cleaned_comment": cleaned_text,
        "translated_comment": chance.choices(
            [cleaned_text, text(chance), 31, False], [9, 9, 1, 1]
        )[0],
        "language": chance.choice(["en", "es", "unknown", "EN"]),
        "country": chance.choice(["Spain", "United States", "Unknown", "Colombia"]),
        "sentiment": chance.choice(SENTIMENTS),
        "extra": {"language": "nested"},
    }
    return _encode_json(
        chance,
        {name: value for name, value in record.items() if chance.random() > 0.04},
    )


def _encode_json(chance: random.Random, record: dict) -> bytes:
    return json.dumps(
        record, ensure_ascii=chance.random() < 0.5, indent=chance.choice([None, 1])
    ).encode()
