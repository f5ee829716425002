"""Connected components of a graph of ids, computed by hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least

from commentlens.operators.common import join_lookup
from commentlens.session import materialize


def connected_components(links_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the smallest reachable id) for each id connected to a smaller one.

    ``links_df`` holds undirected edges as ``doc_id`` and ``other``; self-loops and null endpoints are ignored. Each
    iteration repoints every edge to the smallest id two hops away, roughly halving the longest path, and is
    materialised in the shared folder. High-degree ids are only ever aggregated or looked up, which limits skew.
    """
    endpoint_cols = "doc_id", "other"
    valid_links_df = links_df.filter(col("doc_id") != col("other"))
    edges_df = materialize(
        valid_links_df.select(
            greatest(*endpoint_cols).alias("child"),
            least(*endpoint_cols).alias("parent"),
        ),
        "links",
    )
    has_changes = not edges_df.isEmpty()
    while has_changes:
        min_parents_df = edges_df.groupBy("child").agg(F.min("parent").alias("step"))
        next_hops_df = min_parents_df.select(
            col("child").alias("step"), col("step").alias("next")
        )
        targets_df = join_lookup(min_parents_df, next_hops_df, ["step"]).select(
            "child", coalesce("next", "step").alias("target")
        )
        updated_df = join_lookup(edges_df, targets_df, ["child"], "inner").select(
            explode(array("child", "parent")).alias("child"),
            col("target").alias("parent"),
            (col("parent") != col("target")).alias("moved"),
        )
        deduplicated_df = (
            updated_df.filter("child != parent")
            .groupBy("child", "parent")
            .agg(F.max("moved").alias("moved"))
        )
        edges_df = materialize(deduplicated_df, "links")
        has_changes = not edges_df.filter("moved").isEmpty()
    return edges_df.select(
        col("child").alias("doc_id"), col("parent").alias("component_id")
    )


def with_components(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add ``component_id`` to each row, defaulting to ``doc_id`` for ids missing from ``components_df``."""
    return df.join(components_df, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )
