"""Per-tile steps of the Jaccard join: find candidate pairs with R-trees, verify them, and aggregate the links.

A tile has one row per node, with its count vector (``point``), the position of the block's shingle in its set
(``place``), the few ``preceding`` shingles, a join ``side`` and a dense cluster id (``crowd``). A tile joins side -1
to side 1, or self-joins if all rows have side 0. Pairs within a cluster are skipped, as their links are already known.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parcelwise.llm import arrays
from parcelwise.llm.arrays import RaggedArray
from parcelwise.llm.count_tree import CountTree, meets_jaccard_threshold

_TILE_KEY = ("block", "tile")
_SMALL_TILE_SIZE = 64
_WORDS_PER_CHUNK = 2**20


def with_surviving_pairs(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep rows that appear in at least one R-tree candidate pair within their tile."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, groups in arrays.rebatch_by_group(batches, _TILE_KEY):
            is_candidate = np.zeros(len(batch), bool)
            for tile, left, right in _find_candidate_pairs(batch, groups, threshold):
                is_candidate[tile][left] = is_candidate[tile][right] = True
            yield batch.filter(is_candidate)

    return _partition_by_tile(tiles).mapInArrow(filter_batches, tiles.schema)


def verify_candidate_pairs(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Check the exact similarity of candidate pairs and return one row per tile and linked node.

    ``root`` is the smallest node reachable within the tile, and ``links`` is the number of linked documents there.
    The input must also include each node's ``shingles`` and number of ``copies``.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, groups in arrays.rebatch_by_group(batches, _TILE_KEY):
            shingle_sets = arrays.ragged_from_lists(batch["shingles"])
            nodes = batch["node"].to_numpy()
            copies = batch["copies"].to_numpy()
            roots = nodes.copy()
            link_counts = np.zeros(len(batch), np.int64)
            for tile, left, right in _find_candidate_pairs(batch, groups, threshold):
                tile_sets = shingle_sets.take(np.arange(tile.start, tile.stop))
                sizes = tile_sets.lengths
                is_similar = meets_jaccard_threshold(
                    _count_overlaps(tile_sets, left, right),
                    sizes[left] + sizes[right],
                    threshold,
                )
                earlier_shingles = tile_sets.where(
                    tile_sets.values < batch["block"][tile.start].as_py()
                )
                is_first_match = is_similar & (
                    _count_overlaps(earlier_shingles, left, right) == 0
                )
                left = left[is_first_match]
                right = right[is_first_match]
                np.add.at(link_counts[tile], left, copies[tile][right])
                np.add.at(link_counts[tile], right, copies[tile][left])
                roots[tile] = nodes[tile][
                    _find_component_roots(len(sizes), left, right)
                ]
            yield pa.record_batch(
                {"node": nodes, "root": roots, "links": link_counts}
            ).filter(link_counts > 0)

    return _partition_by_tile(tiles).mapInArrow(
        verify_batches, "node long, root long, links long"
    )


def _partition_by_tile(tiles: DataFrame) -> DataFrame:
    return tiles.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY, "node")


def _find_candidate_pairs(
    batch: pa.RecordBatch, tiles: list[slice], threshold: Fraction
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each tile that has candidate pairs, with the pairs as row indices relative to the tile."""
    points, preceding = (
        batch[name].flatten().to_numpy().reshape(len(batch), -1)
        for name in ("point", "preceding")
    )
    sides = batch["side"].to_numpy()
    sizes = points[:, -1].astype(np.int64)
    cluster_ids = batch["crowd"].to_numpy()
    suffix_lengths = sizes - batch["place"].to_numpy()

    def prune_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Keep cross-cluster pairs that may be similar with the block's shingle as their first common shingle."""
        shares_earlier_shingle = (
            preceding[left, :, None] == preceding[right, None, :]
        ).any(axis=(1, 2))
        may_be_similar = meets_jaccard_threshold(
            np.minimum(suffix_lengths[left], suffix_lengths[right]),
            sizes[left] + sizes[right],
            threshold,
        )
        return np.stack([left, right], dtype=np.int32)[
            :,
            may_be_similar
            & ~shares_earlier_shingle
            & (cluster_ids[left] != cluster_ids[right]),
        ]

    for tile in tiles:
        tree_pairs = _trees_to_join(
            points, np.arange(tile.start, tile.stop), sides[tile], preceding[tile]
        )
        candidates = [
            prune_pairs(*pairs)
            for tree, other in tree_pairs
            for pairs in tree.join(other, threshold)
        ]
        if any(pairs.size for pairs in candidates):
            yield tile, *(np.hstack(candidates) - tile.start)


def _trees_to_join(
    points: np.ndarray, rows: np.ndarray, sides: np.ndarray, preceding: np.ndarray
) -> Iterator[tuple[CountTree, CountTree]]:
    """Yield the pairs of R-trees to join for a tile.

    In large tiles, row pairs that share the most frequent preceding shingle are skipped: an earlier block covers them.
    """
    has_top_shingle = np.zeros(len(rows), bool)
    if len(rows) > _SMALL_TILE_SIZE:
        shingles, frequencies = np.unique(preceding, return_counts=True)
        has_top_shingle = (preceding == shingles[frequencies.argmax()]).any(axis=1)
    if sides[0]:
        mask_pairs = [
            ((sides < 0) & ~has_top_shingle, sides > 0),
            ((sides < 0) & has_top_shingle, (sides > 0) & ~has_top_shingle),
        ]
    else:
        mask_pairs = [(~has_top_shingle,) * 2, (has_top_shingle, ~has_top_shingle)]
    for left_mask, right_mask in mask_pairs:
        if left_mask.any() and right_mask.any():
            tree = CountTree(points, rows[left_mask])
            yield tree, (
                tree if right_mask is left_mask else CountTree(points, rows[right_mask])
            )


def _count_overlaps(
    shingle_sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's exact overlap using bitsets of the shingles that occur in more than one set."""
    _, shingle_ids, frequencies = np.unique(
        shingle_sets.values, return_inverse=True, return_counts=True
    )
    shared_ids = RaggedArray(
        (np.cumsum(frequencies > 1) - 1)[shingle_ids], shingle_sets.offsets
    ).where(frequencies[shingle_ids] > 1)
    size = len(shingle_sets.lengths)
    num_shared = np.count_nonzero(frequencies > 1)
    rows = np.repeat(np.arange(size), shared_ids.lengths)
    overlaps = np.zeros(len(left), np.int64)
    chunk_bits = 64 * (
        1 + min(num_shared // 64, _WORDS_PER_CHUNK // max(len(left), 8 * size))
    )
    for start in range(0, num_shared, chunk_bits):
        flags = np.zeros((size, chunk_bits), bool)
        in_chunk = (shared_ids.values >= start) & (
            shared_ids.values < start + chunk_bits
        )
        flags[rows[in_chunk], shared_ids.values[in_chunk] - start] = True
        bitsets = np.packbits(flags, axis=1).view(np.uint64)
        overlaps += np.bitwise_count(bitsets[left] & bitsets[right]).sum(
            axis=1, dtype=np.int64
        )
    return overlaps


def _find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    roots = np.arange(size, dtype=np.int32)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots
