"""An R-tree over count vectors for finding candidate pairs of similar sets (Zhang et al., 2017).

A set's tokens are hashed into buckets, and its count vector holds the number of tokens per bucket. Within a bucket,
two sets share at most the smaller count, so the sum of element-wise minima is an upper bound on their overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property
from itertools import combinations_with_replacement, product
from typing import TypeVar

import numpy as np
from pyspark.sql import Column

Figures = TypeVar("Figures", np.ndarray, Column)

_LEAF_SIZE = 48
_FAN_OUT = 4


def meets_jaccard_threshold(
    overlap: Figures, total_size: Figures, threshold: Fraction
) -> Figures:
    """Check whether two sets have a Jaccard similarity of at least ``threshold``, using exact arithmetic."""
    return threshold.denominator * overlap >= threshold.numerator * (
        total_size - overlap
    )


class CountTree:
    """An R-tree node over the rows of ``points`` indexed by ``members``, bulk-loaded by splitting on the widest axis.

    A point's last coordinate is its set size, so bounding boxes also separate sets of different sizes.
    """

    def __init__(self, points: np.ndarray, members: np.ndarray):
        self.members = members
        self.points = points[members]
        self.children: list[CountTree] = []
        if len(members) > _LEAF_SIZE:
            low, high = self.box
            sorted_members = members[
                np.argsort(self.points[:, np.argmax(high - low)], kind="stable")
            ]
            num_children = min(_FAN_OUT, -(-len(members) // _LEAF_SIZE))
            self.children = [
                CountTree(points, chunk)
                for chunk in np.array_split(sorted_members, num_children)
            ]

    @cached_property
    def box(self) -> tuple[np.ndarray, np.ndarray]:
        """The lower and upper corners of the minimum bounding rectangle."""
        return self.points.min(axis=0).astype(np.int64), self.points.max(axis=0).astype(
            np.int64
        )

    def join(
        self, other: CountTree, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield member pairs whose similarity upper bound meets ``threshold``, one batch per pair of leaves.

        A self-join yields each pair once.
        """
        if not self.children and not other.children:
            yield self._join_leaves(other, threshold)
            return
        if other is self:
            child_pairs = combinations_with_replacement(self.children, 2)
        else:
            child_pairs = product(self.children or [self], other.children or [other])
        for left, right in child_pairs:
            if left._may_meet(right, threshold):
                yield from left.join(right, threshold)

    def _may_meet(self, other: CountTree, threshold: Fraction) -> bool:
        (low, high), (other_low, other_high) = self.box, other.box
        gaps = np.maximum(np.maximum(low - other_high, other_low - high), 0)
        max_total_size = high[-1] + other_high[-1]
        # The sum of minima is (total size - L1 distance) / 2, and the gaps give a lower bound on that distance.
        return meets_jaccard_threshold(
            max_total_size - max(gaps[:-1].sum(), gaps[-1]),
            2 * max_total_size,
            threshold,
        )

    def _join_leaves(
        self, other: CountTree, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        max_overlaps = np.minimum(
            self.points[:, None, :-1], other.points[None, :, :-1]
        ).sum(axis=2, dtype=np.int64)
        left, right = np.nonzero(
            meets_jaccard_threshold(
                max_overlaps, self.points[:, -1:] + other.points[:, -1], threshold
            )
        )
        if other is self:
            left, right = left[left < right], right[left < right]
        return self.members[left], other.members[right]
