"""A balanced k-d tree (Bentley, 1975) with vectorized batch queries. All distances are squared."""

from __future__ import annotations

import numpy as np

_QUERY_BATCH_SIZE = 2_048


def squared_norm(vectors: np.ndarray) -> np.ndarray:
    """Return the sum of squares along the last axis, using a deterministic summation order."""
    return sum(vectors[..., axis] ** 2 for axis in range(vectors.shape[-1]))


class KdTree:
    """Splits ``points`` at the median of the widest axis until each leaf has ``leaf_size`` to ``2 * leaf_size``.

    The leaf regions partition the whole space. ``box`` is the bounding box of all possible points, if larger than
    that of ``points``; it lets queries far outside it prune most regions.
    """

    def __init__(
        self,
        points: np.ndarray,
        leaf_size: int,
        box: tuple[np.ndarray, np.ndarray] | None = None,
    ):
        self._count = len(points)
        self._box = box or (points.min(axis=0), points.max(axis=0))
        self._splits: list[tuple[np.ndarray, np.ndarray]] = []
        # Each leaf is a row of point indexes. Short rows are padded with a NaN sentinel point, which sorts last.
        padded = np.vstack([points, np.full(points.shape[1], np.nan)])
        members = np.arange(len(padded))[None]
        while len(points) >= 2 * leaf_size * len(members):
            members = self._halved(members, padded)
        self._members = members
        self._places = padded[members]
        self._lows, self._highs = np.fmin.reduce(self._places, axis=1), np.fmax.reduce(
            self._places, axis=1
        )

    def _halved(self, members: np.ndarray, padded: np.ndarray) -> np.ndarray:
        leaves = np.arange(len(members))
        coords = np.take(padded.T, members, axis=1)
        axes = (np.fmax.reduce(coords, axis=2) - np.fmin.reduce(coords, axis=2)).argmax(
            axis=0
        )
        members = np.take_along_axis(
            members, coords[axes, leaves].argsort(axis=1), axis=1
        )
        sizes = (members < self._count).sum(axis=1)
        self._splits.append((axes, padded[members[leaves, sizes // 2], axes]))

        child_sizes = np.column_stack([sizes // 2, sizes - sizes // 2]).reshape(-1, 1)
        children = np.full((len(child_sizes), child_sizes.max()), self._count)
        children[np.arange(children.shape[1]) < child_sizes] = members[
            members < self._count
        ]
        return children

    @property
    def leaf_count(self) -> int:
        """The number of leaves."""
        return len(self._members)

    def leaf_of(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose region contains each query."""
        leaves = np.zeros(len(queries), dtype=np.int64)
        for axes, split_values in self._splits:
            leaves = 2 * leaves + (
                queries[np.arange(len(queries)), axes[leaves]] >= split_values[leaves]
            )
        return leaves

    def leaves_within(
        self, queries: np.ndarray, sq_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, leaf) index pairs where the leaf's region intersects the query's search radius."""
        query = np.arange(len(queries))
        leaf = np.zeros(len(queries), dtype=np.int64)
        offsets = np.abs(queries - np.clip(queries, *self._box))
        for axes, split_values in self._splits:
            split_offset = queries[query, axes[leaf]] - split_values[leaf]
            query = np.tile(query, 2)
            offsets = np.tile(offsets, (2, 1))
            axis_index = (np.arange(len(query)), np.tile(axes[leaf], 2))
            offsets[axis_index] = np.maximum(
                offsets[axis_index], np.concatenate([split_offset, -split_offset])
            )
            in_range = squared_norm(offsets) <= sq_radius[query]
            query = query[in_range]
            leaf = np.concatenate([2 * leaf, 2 * leaf + 1])[in_range]
            offsets = offsets[in_range]
        return query, leaf

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return indexes and distances of each query's ``k`` nearest neighbours, or all points if there are fewer.

        Ties are broken by lowest index. ``k`` must not exceed the leaf size.
        """
        batches = np.array_split(queries, 1 + len(queries) // _QUERY_BATCH_SIZE)
        indexes, distances = zip(
            *(self._nearest(batch, min(k, self._count)) for batch in batches)
        )
        return np.concatenate(indexes), np.concatenate(distances)

    def _nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        # Every leaf has at least k points, so its k-th nearest point and farthest corner both bound the search radius.
        sq_radius = np.sort(
            squared_norm(self._places[self.leaf_of(queries)] - queries[:, None])
        )[:, k - 1]
        query, leaf = self.leaves_within(queries, sq_radius)
        below = self._lows[leaf] - queries[query]
        above = queries[query] - self._highs[leaf]
        np.minimum.at(sq_radius, query, squared_norm(np.minimum(below, above)))
        in_range = squared_norm(np.maximum(below, above).clip(0)) <= sq_radius[query]
        query, leaf = query[in_range], leaf[in_range]

        distances = squared_norm(self._places[leaf] - queries[query, None])
        np.minimum.at(sq_radius, query, np.sort(distances)[:, k - 1])
        pair, slot = np.nonzero(distances <= sq_radius[query, None])
        query = query[pair]
        point = self._members[leaf[pair], slot]
        distance = distances[pair, slot]
        sort_order = np.lexsort((point, distance, query))
        top_k = sort_order[
            np.searchsorted(query[sort_order], np.arange(len(queries)))[:, None]
            + np.arange(k)
        ]
        return point[top_k], distance[top_k]
