"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from parcelwise.sources.scratch import ScratchDirectory, StoredTable


def find_connected_components(
    edges_df: DataFrame, scratch: ScratchDirectory
) -> StoredTable:
    """Map each node to the smallest node in its component, given edges ``(node, root)`` with ``node > root``.

    Component roots get no output row. The number of iterations grows logarithmically with component size, and each
    step is a partially aggregated minimum and a join, so no task has to hold a node's adjacency list in memory.
    """
    edges = scratch.store(edges_df.select("node", "root").distinct())
    while edges.count and not _is_star_forest(edges.rows):
        large_star_edges = scratch.store(_large_star(edges.rows, scratch))
        scratch.release(edges)
        edges = scratch.store(_small_star(large_star_edges.rows, scratch))
        scratch.release(large_star_edges)
    return edges


def _is_star_forest(edges_df: DataFrame) -> bool:
    nodes_df = edges_df.selectExpr("stack(2, node, 1, root, 0) AS (node, outward)")
    return (
        nodes_df.groupBy("node")
        .agg(expr("max(outward) = 1 AND count(*) > 1 AS inner"))
        .where("inner")
        .isEmpty()
    )


def _min_neighbours(edges_df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    return scratch.store(
        edges_df.groupBy(col("node").alias("via")).agg(F.min("root").alias("smallest"))
    ).lookup


def _large_star(edges_df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = edges_df.join(
        _min_neighbours(edges_df, scratch), expr("root = via"), "left"
    )
    return joined_df.selectExpr("node", "coalesce(smallest, root) AS root").distinct()


def _small_star(edges_df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = edges_df.join(_min_neighbours(edges_df, scratch), expr("node = via"))
    return joined_df.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()
