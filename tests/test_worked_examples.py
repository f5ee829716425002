"""Test reports against hand-computed results on a small synthetic dataset."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from fractions import Fraction

import pytest

from commentlens.operators.calibration import propagate_polarity
from commentlens.plans import ingest, monitors, reports
from tests import awkward
from tests.comparing import to_sorted_rows

MIDNIGHT = datetime(2025, 4, 1, tzinfo=UTC)
TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MARCH_31 = date(2025, 3, 31)
APRIL_1 = date(2025, 4, 1)
APRIL_3 = date(2025, 4, 3)


def write(
    write_id: int,
    comment_id: int,
    video_id: int,
    ts: datetime | None,
    sentiment: str | None,
    likes: int,
    delay=HOUR,
):
    stored_at = (ts or MIDNIGHT) + delay
    return (
        write_id,
        comment_id,
        video_id,
        1,
        ts,
        stored_at,
        "text",
        "text",
        "en",
        "Spain",
        sentiment,
        likes,
    )


def thread(
    thread_id: str | None,
    text: str,
    likes: int | None,
    published_at: datetime | None = MIDNIGHT,
) -> dict:
    snippet = {"textDisplay": text, "likeCount": likes, "publishedAt": published_at}
    return {"id": thread_id, "snippet": {"topLevelComment": {"snippet": snippet}}}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    tables = awkward.tables()
    tables["videos"] = [
        (1, 1, "Music", "", MIDNIGHT),
        (2, 1, "Art", "", MIDNIGHT),
        (3, 1, None, "", MIDNIGHT),
    ]
    tables["stored_results"] = [
        write(1, 1, 1, MIDNIGHT - TICK, "positive", 1, delay=DAY),
        write(2, 2, 1, MIDNIGHT - TICK, "positive", 2, delay=DAY + TICK),
        # Comment 3 is updated by write 9, which is replayed as a duplicate.
        write(9, 3, 2, MIDNIGHT, "negative", 4),
        write(3, 3, 2, MIDNIGHT, "positive", 8),
        write(9, 3, 2, MIDNIGHT, "negative", 4),
        write(4, 4, 1, MIDNIGHT + HOUR - TICK, "negative", 16),
        write(5, 5, 3, MIDNIGHT + 2 * DAY, "negative", 32),
        write(6, 6, 3, MIDNIGHT + 2 * DAY, None, 64),
        write(7, 7, 2, None, "positive", 128),
    ]
    minute_offsets = [0, 30, 60, 91, 92, 200]
    comments = [
        (i, 1, 1, MIDNIGHT + timedelta(minutes=m), "text", 1)
        for i, m in enumerate(minute_offsets)
    ]
    tables["video_comments"] = [
        *comments,
        comments[3],
        (9, 2, 1, MIDNIGHT + 2 * DAY, "text", 1),
    ]
    # The later fetch has the smaller page ID, so ID order differs from fetch order.
    tables["thread_pages"] = [
        (
            5,
            1,
            1,
            MIDNIGHT + DAY,
            None,
            None,
            [
                thread("a", "the good", 1),
                thread("b", "the good", 2),
                thread(None, "the bad", 4),
            ],
        ),
        (
            4,
            2,
            1,
            MIDNIGHT + 20 * DAY,
            None,
            None,
            [
                thread("a", "the bad", 8),
                thread("b", "!", 16),
                thread("c", "the bad", 1, None),
            ],
        ),
        (
            6,
            3,
            3,
            MIDNIGHT + 20 * DAY,
            None,
            None,
            [thread("a", "the good", None, MIDNIGHT + 2 * DAY)],
        ),
    ]
    return awkward.write_tables(tmp_path_factory.mktemp("worked"), tables)


def test_sentiment_over_time_splits_days_at_midnight_and_deduplicates_revisions(
    spark, folder
):
    assert to_sorted_rows(reports.sentiment_over_time(spark, folder)) == [
        (MARCH_31, "positive", 2, 1.0),
        (APRIL_1, "negative", 2, 1.0),
        (APRIL_3, "negative", 1, 0.5),
        (APRIL_3, "unknown", 1, 0.5),
    ]


def test_top_categories_breaks_ties_by_name(spark, folder):
    assert to_sorted_rows(reports.top_categories(spark, folder)) == [
        ("negative", 1, "Art", 1),
        ("negative", 2, "Music", 1),
        ("positive", 1, "Music", 2),
        ("positive", 2, "Art", 1),
    ]


def test_volume_trend_skips_empty_days_and_duplicates(spark, folder):
    assert to_sorted_rows(reports.volume_trend(spark, folder)) == [
        (APRIL_1, 6, None, None, None),
        (APRIL_3, 1, APRIL_1, -5, -5 / 6),
    ]


def test_late_comment_cutoff_is_exactly_one_day_after_window_end(spark, folder):
    assert to_sorted_rows(monitors.stream_late_comments(spark, folder))[0] == (
        MARCH_31,
        "positive",
        1,
        1,
    )


def test_gap_of_exactly_30_minutes_does_not_end_burst(spark, folder):
    assert to_sorted_rows(monitors.stream_comment_bursts(spark, folder)) == [
        (1, MIDNIGHT, MIDNIGHT + HOUR, 3, 3)
    ]


def test_video_totals_use_latest_revision(spark, folder):
    totals = to_sorted_rows(
        monitors.stream_video_totals(spark, folder),
        "video_id",
        "positive",
        "negative",
        "other",
        "likes",
    )
    assert totals == [(1, 2, 1, 0, 19), (2, 1, 1, 0, 132), (3, 0, 1, 1, 96)]


def test_dashboard_uses_latest_valid_version_of_each_thread(spark, folder):
    assert to_sorted_rows(ingest.pages_to_dashboard(spark, folder)) == [
        ("sentiment_over_time", "2025-04-01", "negative", 1, 8, None, None),
        ("sentiment_over_time", "2025-04-01", "positive", 1, 2, None, None),
        ("sentiment_over_time", "2025-04-03", "positive", 1, 0, None, None),
        ("top_categories", "Music", "negative", 1, 8, 1, None),
        ("top_categories", "Music", "positive", 1, 2, 1, None),
        ("volume_trend", "2025-04-01", "*", 2, 10, None, None),
        ("volume_trend", "2025-04-03", "*", 1, 0, None, -1),
    ]


@pytest.mark.parametrize(
    "broadcast_words", [100, 2], ids=["all broadcast", "the rare joined"]
)
def test_propagate_polarity_scores_after_five_iterations(spark, broadcast_words):
    # x co-occurs with a seed word of polarity 1 in three comments and with y in one; y appears only in that comment.
    texts = ["good x", "good x", "good x", "x y", "x"]
    x = y = Fraction(0)
    for _ in range(5):
        x, y = (3 * (1 + x) / 2 + (x + y) / 2 + x) / 5, (x + y) / 2
    comments = spark.createDataFrame(
        list(enumerate(texts)), "comment_id long, translated_comment string"
    )
    lexicon = spark.sql("SELECT 'good' word, 1000 polarity_milli")
    stop_words = spark.sql("SELECT 'the' word")
    scores = propagate_polarity(
        comments, lexicon, stop_words, min_comments=1, broadcast_words=broadcast_words
    )
    assert to_sorted_rows(scores) == [
        ("x", 5, pytest.approx(float(x))),
        ("y", 1, pytest.approx(float(y))),
    ]
