"""Test that approximate reports stay within their documented error bounds of the exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, concat, floor, lit, sqrt, when

from commentlens.operators.estimates import frequent_texts
from commentlens.plans import estimates
from commentlens.plans.reports_sql import RESULTS
from commentlens.plans.scoring_sql import with_outcome, with_polarity
from commentlens.plans.text_sql import DISTINCT_COMMENTS, utc_day
from tests.comparing import to_sorted_rows, run_sql


@pytest.fixture(params=["awkward_dir", "empty_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_commenters(spark, data_dir):
    exact_sql = f"""
        SELECT coalesce(category, 'Unknown'), period, count(*), count(DISTINCT author_id)
        FROM (SELECT *, unnest([date_trunc('week', {utc_day("ts")})::DATE::TEXT, 'all']) AS period
              FROM video_comments WHERE author_id IS NOT NULL AND ts IS NOT NULL)
        LEFT JOIN videos USING (video_id) GROUP BY ALL"""
    pairs = zip(
        to_sorted_rows(estimates.approx_commenters(spark, data_dir)),
        to_sorted_rows(run_sql(exact_sql, data_dir)),
        strict=True,
    )
    for estimated, exact in pairs:
        assert estimated[:3] == exact[:3]
        assert abs(estimated[3] - exact[3]) <= max(2, 0.05 * exact[3])


def test_approx_polarity_quantiles(spark, data_dir):
    scored_sql = with_polarity(RESULTS, "translated_comment")
    exact_sql = f"SELECT coalesce(language, 'unknown'), polarity FROM ({scored_sql}) WHERE hits > 0"
    polarities = defaultdict(list)
    for language, polarity in to_sorted_rows(run_sql(exact_sql, data_dir)):
        polarities[language].append(polarity)
    estimated = to_sorted_rows(estimates.approx_polarity_quantiles(spark, data_dir))
    assert [row[:3] for row in estimated] == [
        (language, percentile, len(values))
        for language, values in polarities.items()
        for percentile in (5, 25, 50, 75, 95)
    ]
    for language, percentile, n, polarity in estimated:
        sorted_values = polarities[language]
        ranks = range(
            bisect_left(sorted_values, polarity) + 1,
            bisect_right(sorted_values, polarity) + 1,
        )
        assert min(abs(rank - n * percentile / 100) for rank in ranks) <= 0.01 * n + 1


def assert_frequency_estimates(
    estimated: list[tuple], exact_counts: dict[str, int]
) -> None:
    total = sum(exact_counts.values())
    assert {text for text, n in exact_counts.items() if n >= 0.002 * total} <= {
        row[0] for row in estimated
    }
    for text, estimate, reported_total in estimated:
        assert reported_total == total and exact_counts[text] >= 0.001 * total
        assert abs(estimate - exact_counts[text]) <= 0.001 * total


def test_approx_frequent_texts(spark, data_dir):
    exact_counts = run_sql(
        "SELECT comment, count(*) FROM video_comments WHERE comment IS NOT NULL GROUP BY 1",
        data_dir,
    )
    assert_frequency_estimates(
        to_sorted_rows(estimates.approx_frequent_texts(spark, data_dir)),
        dict(to_sorted_rows(exact_counts)),
    )


@pytest.mark.parametrize("partitions", [1, 40])
def test_frequent_texts_when_cardinality_far_exceeds_counters(spark, partitions):
    """Half of the rows are unique; the rest repeat texts with frequencies spanning the thresholds."""
    n = col("id")
    text = when(n % 2 == 0, concat(lit("once "), n)).otherwise(
        floor(sqrt(n / 2)).cast("string")
    )
    df = spark.range(0, 300_000, 1, partitions).select(text.alias("comment"))
    estimated = to_sorted_rows(frequent_texts(df, "comment", 0.002))
    assert len(estimated) > 50
    assert_frequency_estimates(
        estimated, dict(to_sorted_rows(df.groupBy("comment").count()))
    )


EXACT_SHARES_SQL = f"""
    SELECT coalesce(category, 'Unknown'), count(*), avg((outcome = 'positive')::INT), avg((outcome = 'negative')::INT)
    FROM ({with_outcome(DISTINCT_COMMENTS)}) LEFT JOIN videos USING (video_id) GROUP BY 1"""


def test_approx_sentiment_share(spark, data_dir):
    estimated = to_sorted_rows(estimates.approx_sentiment_share(spark, data_dir))
    for row, exact in zip(
        estimated, to_sorted_rows(run_sql(EXACT_SHARES_SQL, data_dir)), strict=True
    ):
        category, population, sample_size, *shares = row
        assert (category, population) == exact[:2]
        assert abs(sample_size - population / 10) <= 2 + 1.5 * math.sqrt(population)
        assert shares == (
            pytest.approx(exact[2:], abs=2.5 / math.sqrt(sample_size))
            if sample_size
            else [None, None]
        )


def test_sampling_is_deterministic_per_seed_and_full_sample_is_exact(
    spark, awkward_dir
):
    baseline, same_seed, other_seed = (
        to_sorted_rows(estimates.approx_sentiment_share(spark, awkward_dir, seed=s))
        for s in (1, 1, 2)
    )
    assert baseline == same_seed != other_seed
    full_sample = to_sorted_rows(
        estimates.approx_sentiment_share(spark, awkward_dir, fraction=1.0).drop(
            "population"
        )
    )
    assert full_sample == [
        pytest.approx(row)
        for row in to_sorted_rows(run_sql(EXACT_SHARES_SQL, awkward_dir))
    ]
