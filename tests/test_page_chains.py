"""Tests for page token chain traversal, both within a single row and by pointer doubling."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from commentlens.operators.page_chains import walk_page_chains
from tests import awkward
from tests.comparing import to_sorted_rows


def reference_page_outcomes(pages: list[tuple]) -> list[tuple]:
    links_by_fetch = defaultdict(dict)
    for _, fetch_id, video_id, _, token, next_token, items in sorted(
        pages, key=lambda page: page[0]
    ):
        links_by_fetch[fetch_id, video_id].setdefault(
            token, (next_token, len(items or []))
        )
    outcomes = []
    for fetch_key, links in sorted(links_by_fetch.items()):
        visited, token = set(), None
        while token in links and token not in visited:
            visited.add(token)
            token = links[token][0]
        if token is None:
            status = "complete" if visited else "no_start"
        else:
            status = "loop" if token in visited else "broken"
        counts = (
            len(visited),
            len(links) - len(visited),
            sum(links[page_token][1] for page_token in visited),
        )
        outcomes.append(
            (*fetch_key, status, *counts, token if status == "broken" else None)
        )
    return outcomes


@pytest.mark.parametrize(
    "max_pages_in_row", [0, 12, 200], ids=["doubling", "both", "in a row"]
)
def test_traversal_matches_reference_implementation(spark, max_pages_in_row):
    pages = awkward.pages(random.Random(2), fetches=120, longest=25)
    expected = reference_page_outcomes(pages)
    assert {outcome[2] for outcome in expected} == {
        "complete",
        "broken",
        "loop",
        "no_start",
    }
    outcomes_df = walk_page_chains(
        spark.createDataFrame(awkward.to_arrow_table("thread_pages", pages)),
        max_pages_in_row,
    )
    assert to_sorted_rows(outcomes_df) == expected


def test_long_chain_is_fully_traversed(spark):
    num_pages = 1500
    pages = [
        (n, 1, 1, awkward.START_TIME, f"t{n}" if n else None, f"t{n + 1}", [None])
        for n in range(num_pages)
    ]
    outcomes_df = walk_page_chains(
        spark.createDataFrame(awkward.to_arrow_table("thread_pages", pages))
    )
    assert to_sorted_rows(outcomes_df) == [
        (1, 1, "broken", num_pages, 0, num_pages, f"t{num_pages}")
    ]
