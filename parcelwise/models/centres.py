"""Initialize and update k-means centres from rows pre-aggregated into a bounded number of groups."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NUM_INITS = 10
MAX_STEPS = 100

# Lloyd's algorithm stops once updating the centres would reduce the inertia by less than this fraction.
TOLERANCE = 1e-4

# Round to this precision so that floating-point differences from summation order do not affect any decision.
STABLE_DECIMALS = 10

_VARIANCE_EPSILON = 1e-24


@dataclass(frozen=True)
class GroupStats:
    """Per-group statistics: row count, mean vector and sum of squared deviations along each axis."""

    weights: np.ndarray
    means: np.ndarray
    scatter: np.ndarray

    def pooled(self, labels: np.ndarray, num_labels: int) -> GroupStats:
        """Merge the groups by label. An unused label produces an empty group."""
        membership = (labels == np.arange(num_labels)[:, None]).astype(float)
        weights = membership @ self.weights
        means = membership * self.weights @ self.means / weights.clip(1)[:, None]
        scatter = (
            self.scatter + self.weights[:, None] * (self.means - means[labels]) ** 2
        )
        return GroupStats(weights, means, membership @ scatter)

    def spread(self) -> float:
        """Return the inertia: the sum of squared distances from each row to its group mean."""
        return float(self.scatter.sum())

    def total_spread(self) -> float:
        """Return the sum of squared distances from each row to the overall mean."""
        return self.pooled(np.zeros(len(self.weights), dtype=int), 1).spread()


def find_initial_centres(cells: GroupStats, k: int, seed: int) -> np.ndarray:
    """Return up to ``k`` centres from the best of several k-means runs, treating each cell as one weighted point.

    A run may stop at ``MAX_STEPS`` without converging, since convergence is checked later against the rows.
    """
    points = cells.means.round(STABLE_DECIMALS)
    weights = cells.weights
    rng = np.random.default_rng(seed)
    runs = [
        _run_lloyd(
            points, weights, _kmeans_plus_plus(points, weights, k, rng), 10 * TOLERANCE
        )
        for _ in range(NUM_INITS)
    ]
    return _run_lloyd(
        points, weights, min(runs, key=lambda run: run[0])[1], tolerance=0
    )[1]


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to ``k`` distinct points using k-means++ (Arthur and Vassilvitskii, 2007)."""
    centres = []
    sampling_weights = weights
    sq_distances = np.inf
    while len(centres) < k and sampling_weights.any():
        centres.append(
            points[rng.choice(len(points), p=sampling_weights / sampling_weights.sum())]
        )
        sq_distances = np.minimum(
            sq_distances, ((points - centres[-1]) ** 2).sum(axis=1)
        )
        sampling_weights = weights * sq_distances
    return np.array(centres)


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray, tolerance: float
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm and return the mean squared distance and the centres.

    Stops once the relative improvement is at most ``tolerance``, or after ``MAX_STEPS``.
    """
    mean_sq_norm = np.average((points**2).sum(axis=1), weights=weights)
    cost = np.inf
    for _ in range(MAX_STEPS):
        labels = ((centres**2).sum(axis=1) - points @ (2 * centres.T)).argmin(axis=1)
        membership = (labels == np.arange(len(centres))[:, None]) * weights
        sizes = membership.sum(axis=1, keepdims=True)
        centres = np.where(sizes > 0, membership @ points / sizes.clip(1), centres)
        prev_cost = cost
        cost = round(
            mean_sq_norm - (sizes * centres**2).sum() / sizes.sum(), STABLE_DECIMALS
        )
        if prev_cost - cost <= tolerance * cost:
            break
    return cost, centres


def update_centres(clusters: GroupStats) -> np.ndarray:
    """Return the means of the non-empty clusters as the new centres.

    Each empty cluster is replaced by splitting one of the highest-inertia clusters along its highest-variance axis.
    """
    non_empty = clusters.weights > 0
    means = clusters.means[non_empty]
    scatter = clusters.scatter[non_empty]
    weights = clusters.weights[non_empty]
    split_centres = []
    for index in np.argsort(-scatter.sum(axis=1), kind="stable")[
        : np.count_nonzero(~non_empty)
    ]:
        variances = scatter[index] / weights[index]
        if variances.max(initial=0) > _VARIANCE_EPSILON:
            offset = (
                np.sqrt(variances)
                / 2
                * (np.arange(len(variances)) == variances.argmax())
            )
            split_centres.append(means[index] + offset)
            means[index] -= offset
    return np.vstack([means, *split_centres])


def has_converged(centres: np.ndarray, clusters: GroupStats) -> bool:
    """Return whether the centres match the means of their ``clusters`` within tolerance and none needs replacing."""
    non_empty = np.flatnonzero(clusters.weights)
    improvement = clusters.weights[non_empty] @ (
        (clusters.means[non_empty] - centres[non_empty]) ** 2
    ).sum(axis=1)
    threshold = (
        TOLERANCE * clusters.spread() + _VARIANCE_EPSILON * clusters.weights.sum()
    )
    return improvement <= threshold and len(update_centres(clusters)) == len(non_empty)
