"""Pagination checks that verify each fetch of a video has a complete chain of pages.

Each page links to the next by token. Short chains are collected and traversed within a single row.
Longer ones use pointer doubling, which takes O(log n) joins for a chain of n pages and never
collects a whole fetch into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    lit,
    map_from_entries,
    map_keys,
    min_by,
    struct,
    substr,
    try_element_at,
    when,
)

from commentlens.operators.common import join_lookup
from commentlens.session import materialize

FETCH_KEY = ["fetch_id", "video_id"]
MAX_PAGES_IN_ROW = 200

# Tokens are prefixed so that the empty string can serve as a sentinel for the first page.
_TOKEN_PREFIX = ">"
_FIRST_PAGE = ""


def walk_page_chains(
    pages_df: DataFrame, max_pages_in_row: int = MAX_PAGES_IN_ROW
) -> DataFrame:
    """Return one row per fetch with its status: ``complete``, ``broken``, ``loop`` or ``no_start``.

    Pages are deduplicated by token, keeping the first one ingested. For a broken fetch,
    ``resume_token`` is the token of the page to request again.
    """
    links_df = materialize(_links(pages_df), "page-links")
    page_counts_df = links_df.groupBy(*FETCH_KEY).count()
    long_fetches_df = page_counts_df.filter(col("count") > max_pages_in_row).select(
        *FETCH_KEY
    )
    if long_fetches_df.isEmpty():
        return _summarize_chains(links_df, _traverse_in_row(links_df))
    visited_df = _traverse_in_row(
        join_lookup(links_df, long_fetches_df, FETCH_KEY, "left_anti")
    ).unionByName(
        _traverse_by_pointer_doubling(
            join_lookup(links_df, long_fetches_df, FETCH_KEY, "left_semi")
        )
    )
    return _summarize_chains(links_df, visited_df)


def _links(pages_df: DataFrame) -> DataFrame:
    """Return one row per distinct page of a fetch, with its ``node``, ``next`` node and ``threads`` count."""
    node = coalesce(concat(lit(_TOKEN_PREFIX), "page_token"), lit(_FIRST_PAGE))
    link = struct(
        concat(lit(_TOKEN_PREFIX), "next_page_token").alias("next"),
        coalesce(array_size("items"), lit(0)).alias("threads"),
    )
    deduped_df = pages_df.groupBy(*FETCH_KEY, node.alias("node")).agg(
        min_by(link, "page_id").alias("link")
    )
    return deduped_df.select(*FETCH_KEY, "node", "link.*")


def _traverse_in_row(links_df: DataFrame) -> DataFrame:
    """Return all nodes reachable from the first page. The last node may refer to a missing page."""
    successors = col("successors")

    def append_successor(acc: Column, _: Column) -> Column:
        return array_append(acc, try_element_at(successors, element_at(acc, -1)))

    initial_path = array(lit(_FIRST_PAGE)).cast("array<string>")
    path = aggregate(map_keys(successors), initial_path, append_successor)
    return (
        links_df.groupBy(*FETCH_KEY)
        .agg(map_from_entries(collect_list(struct("node", "next"))).alias("successors"))
        .select(*FETCH_KEY, explode(array_distinct(array_compact(path))).alias("node"))
    )


def _traverse_by_pointer_doubling(links_df: DataFrame) -> DataFrame:
    """Return the same nodes as ``_traverse_in_row``. After k passes, jumps span 2^k pages and 2^k are visited."""
    jumps_df = links_df.filter(col("next").isNotNull()).select(
        *FETCH_KEY, "node", "next"
    )
    visited_df = links_df.select(*FETCH_KEY, lit(_FIRST_PAGE).alias("node")).distinct()
    visited_count = visited_df.count()
    while True:
        reached_df = visited_df.join(jumps_df, [*FETCH_KEY, "node"]).select(
            *FETCH_KEY, col("next").alias("node")
        )
        visited_df = materialize(
            visited_df.union(reached_df).distinct(), "visited-pages"
        )
        visited_count, prev_count = visited_df.count(), visited_count
        if visited_count == prev_count:
            return visited_df
        first_hop_df = jumps_df.select(
            *FETCH_KEY, col("node").alias("origin"), col("next").alias("node")
        )
        two_hop_df = join_lookup(first_hop_df, jumps_df, [*FETCH_KEY, "node"], "inner")
        jumps_df = materialize(
            two_hop_df.select(*FETCH_KEY, col("origin").alias("node"), "next"),
            "page-jumps",
        )


def _summarize_chains(links_df: DataFrame, visited_df: DataFrame) -> DataFrame:
    page_exists = col("threads").isNotNull()
    is_visited = col("is_visited").isNotNull()
    is_reached = page_exists & is_visited
    missing_node = F.max(when(~page_exists, col("node")))
    status = (
        when(missing_node == _FIRST_PAGE, "no_start")
        .when(missing_node.isNotNull(), "broken")
        .when(bool_or(is_reached & col("next").isNull()), "complete")
        .otherwise("loop")
    )
    resume_token = substr(missing_node, lit(len(_TOKEN_PREFIX) + 1))
    return (
        links_df.join(
            visited_df.withColumn("is_visited", lit(True)), [*FETCH_KEY, "node"], "full"
        )
        .groupBy(*FETCH_KEY)
        .agg(
            status.alias("status"),
            count_if(is_reached).alias("pages_reached"),
            count_if(~is_visited).alias("pages_unreached"),
            F.sum(when(is_reached, col("threads")).otherwise(0)).alias(
                "threads_reached"
            ),
            when(missing_node != _FIRST_PAGE, resume_token).alias("resume_token"),
        )
    )
