"""Detect dense clusters: large groups of near-duplicates that can be linked without pairwise comparison.

Jaccard distance is a metric, so all sets within half the maximum distance of a common centre are linked. A centre is
built by majority vote over a few nodes sampled from a skewed block, which for edited copies recovers the original.
The choice of centres only affects how many comparisons are skipped: unclustered sets go through the regular join.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    collect_list,
    element_at,
    explode,
    expr,
    least,
    lit,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from parcelwise.llm.count_tree import meets_jaccard_threshold
from parcelwise.sources.scratch import ScratchDirectory, StoredTable

_SAMPLES_PER_BLOCK = 9
_SALTED_BLOCK_KEY = ["block", "lane"]


def find_dense_clusters(
    points: DataFrame,
    skewed_blocks: StoredTable,
    load_shingle_sets: Callable[[DataFrame], DataFrame],
    threshold: Fraction,
    scratch: ScratchDirectory,
) -> StoredTable:
    """Return each clustered ``node``, its cluster's smallest node (``root``) and its intra-cluster ``links`` count.

    ``skewed_blocks`` lists the blocks to search, with their ``load`` and number of salt buckets (``lanes``).
    ``load_shingle_sets`` returns the ``shingles`` and ``copies`` of the given nodes.
    """
    empty_result = points.limit(0).selectExpr("node", "node AS root", "0L AS links")
    if not skewed_blocks.count:
        return scratch.store(empty_result)
    block_nodes = points.select("node", explode("rarest").alias("block")).join(
        skewed_blocks.lookup, "block"
    )
    primary_blocks = scratch.store(_assign_primary_blocks(block_nodes))
    samples = scratch.store(
        _filter_to_blocks(_sample_block_nodes(block_nodes), primary_blocks.rows)
    )
    candidates = scratch.store(
        _filter_by_sample_similarity(
            points, primary_blocks, samples, threshold, scratch
        )
    )
    if not candidates.count:
        return scratch.store(empty_result)

    centre_samples = scratch.store(_filter_to_blocks(samples.rows, candidates.rows))
    shingle_sets = scratch.store(
        load_shingle_sets(
            candidates.rows.select("node").union(centre_samples.rows.select("node"))
        )
    )
    centres = scratch.store(
        _explode_salts(
            _compute_block_centres(
                shingle_sets.rows.join(centre_samples.lookup, "node")
            )
        )
    )
    overlap = size(array_intersect("shingles", "centre")).cast("long")
    is_near_centre = meets_jaccard_threshold(
        overlap, size("shingles") + size("centre"), (1 + threshold) / 2
    )
    matches = (
        shingle_sets.rows.join(candidates.lookup, "node")
        .join(centres.lookup, _SALTED_BLOCK_KEY)
        .where(is_near_centre)
    )
    # Blocks with the same centre merge into one cluster.
    members = scratch.store(
        matches.select("node", "copies", xxhash64("centre").alias("crowd"))
    ).rows
    scratch.release(shingle_sets, centres)

    cluster_stats = scratch.store(
        members.groupBy("crowd").agg(
            F.min("node").alias("root"), F.sum("copies").alias("total")
        )
    )
    return scratch.store(
        members.join(cluster_stats.lookup, "crowd").selectExpr(
            "node", "root", "total - copies AS links"
        )
    )


def _assign_primary_blocks(block_nodes: DataFrame) -> DataFrame:
    """Assign each node to its highest-load ``block`` and to a salt bucket (``lane``) within that block."""
    primary_blocks = block_nodes.groupBy("node").agg(
        F.max(struct("load", "block", "lanes")).alias("home")
    )
    return primary_blocks.selectExpr(
        "node", "home.block", "pmod(xxhash64(node), home.lanes) AS lane"
    )


def _sample_block_nodes(block_nodes: DataFrame) -> DataFrame:
    """Sample a few nodes per block by hash, using partial aggregation before the shuffle."""
    node_hash = xxhash64("node")
    by_slot = block_nodes.groupBy(
        "block", "lanes", pmod(node_hash, lit(_SAMPLES_PER_BLOCK)).alias("slot")
    )
    return by_slot.agg(min_by("node", node_hash).alias("node")).drop("slot")


def _filter_by_sample_similarity(
    points: DataFrame,
    primary_blocks: StoredTable,
    samples: StoredTable,
    threshold: Fraction,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Filter ``primary_blocks`` to nodes that may be similar to a majority of their block's samples.

    Compares count vectors only, which avoids loading text for nodes that are filtered out.
    """

    def may_be_similar(sample_point: Column) -> Column:
        sizes = element_at("point", -1), element_at(sample_point, -1)
        minima = zip_with("point", sample_point, lambda left, right: least(left, right))
        max_overlap = aggregate(
            minima, -least(*sizes).cast("long"), lambda acc, x: acc + x
        )
        return meets_jaccard_threshold(max_overlap, sizes[0] + sizes[1], threshold)

    by_block = points.join(samples.lookup, "node").groupBy("block", "lanes")
    sample_points = scratch.store(
        _explode_salts(by_block.agg(collect_list("point").alias("voters")))
    )
    points_with_samples = points.join(primary_blocks.lookup, "node").join(
        sample_points.lookup, _SALTED_BLOCK_KEY
    )
    return points_with_samples.where(
        2 * size(F.filter("voters", may_be_similar)) > size("voters")
    ).select("node", *_SALTED_BLOCK_KEY)


def _compute_block_centres(samples: DataFrame) -> DataFrame:
    """Compute each block's centre: the shingles present in a majority of its samples.

    Every sample contains the block's own shingle, so the highest shingle count equals the sample size.
    """
    shingles = samples.select("block", "lanes", explode("shingles").alias("shingle"))
    shingle_counts = (
        shingles.groupBy(*shingles.columns)
        .count()
        .withColumn("voters", expr("max(count) OVER (PARTITION BY block)"))
    )
    majority_by_block = shingle_counts.where("2 * count > voters").groupBy(
        "block", "lanes"
    )
    return majority_by_block.agg(sort_array(collect_list("shingle")).alias("centre"))


def _filter_to_blocks(df: DataFrame, blocks: DataFrame) -> DataFrame:
    return df.join(blocks.select("block").distinct(), "block")


def _explode_salts(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("lane", expr("explode(sequence(0, lanes - 1))")).drop(
        "lanes"
    )
