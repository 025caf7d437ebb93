"""Brute-force NumPy reference implementations used to verify the distributed algorithms."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd


def split_of(key, seed: int = 123) -> str:
    hash_fraction = (
        int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2**32
    )
    return (
        "test"
        if hash_fraction < 0.20
        else "validate" if hash_fraction < 0.44 else "train"
    )


def rmse(actual, predicted) -> float:
    return float(np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2)))


def least_squares(features, target) -> tuple[np.ndarray, float]:
    """Return the minimum-norm least-squares coefficients and the intercept."""
    x = np.asarray(features, dtype=float)
    y = np.asarray(target, dtype=float)
    coefficients = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-12)[0]
    return coefficients, y.mean() - coefficients @ x.mean(axis=0)


def add_quadratic_terms(features) -> np.ndarray:
    x = np.asarray(features, dtype=float)
    i, j = np.triu_indices(x.shape[1])
    return np.hstack([x, x[:, i] * x[:, j]])


def elimination_ranks(
    features: pd.DataFrame, target, keep: int, tie: float
) -> dict[str, int]:
    remaining, ranks = sorted(features.columns), {}
    while len(remaining) > keep:
        magnitudes = np.abs(least_squares(features[remaining], target)[0])
        rank = len(remaining) - keep + 1
        ranks[
            remaining.pop(np.flatnonzero(magnitudes <= magnitudes.min() + tie)[-1])
        ] = rank
    return ranks | dict.fromkeys(remaining, 1)


def assert_lasso_optimal(
    features, target, coefficients, intercept, penalty: float
) -> None:
    """Assert the lasso KKT optimality conditions, which hold only at the minimum."""
    x = np.asarray(features)
    coefficients = np.asarray(coefficients)
    residual = np.asarray(target) - intercept - x @ coefficients
    neg_gradient = x.T @ residual / len(x)
    assert abs(residual.mean()) < 1e-10
    assert np.all(np.abs(neg_gradient) <= penalty + 1e-10)
    np.testing.assert_allclose(
        neg_gradient[coefficients != 0],
        penalty * np.sign(coefficients[coefficients != 0]),
        atol=1e-10,
    )


def impute_chained(train, to_impute, iterations: int = 10) -> np.ndarray:
    """Impute missing values in ``to_impute`` using unregularized chained regressions fitted on ``train``."""
    train = np.asarray(train, dtype=float)
    to_impute = np.asarray(to_impute, dtype=float)
    mean = np.nanmean(train, axis=0)
    std = np.nanstd(train, axis=0)
    values = (np.vstack([train, to_impute]) - mean) / std
    missing = np.isnan(values)
    in_train = np.arange(len(values)) < len(train)
    values[missing] = 0
    order = [
        j
        for j in np.argsort(missing[in_train].sum(axis=0), kind="stable")
        if missing[in_train, j].any()
    ]
    for column in order * iterations:
        predictors = np.delete(values, column, axis=1)
        observed = in_train & ~missing[:, column]
        coefficients, intercept = least_squares(
            predictors[observed], values[observed, column]
        )
        values[missing[:, column], column] = (
            intercept + predictors[missing[:, column]] @ coefficients
        )
    return values[~in_train] * std + mean


def neighbour_fills(
    df: pd.DataFrame, id_column: str, coordinates: list[str], columns, k: int = 5
) -> list[tuple]:
    imputations = []
    for column in columns:
        donors = df.dropna(subset=[column, *coordinates]).sort_values(id_column)
        donor_points = donors[coordinates].to_numpy()
        values = donors[column].to_numpy()
        mean = df[column].mean() if df[column].notna().any() else None
        for key, *point in df.loc[
            df[column].isna(), [id_column, *coordinates]
        ].itertuples(index=False):
            if np.isnan(point).any() or donors.empty:
                imputations.append((key, column, mean, 0))
            else:
                nearest = np.argsort(
                    ((donor_points - point) ** 2).sum(axis=1), kind="stable"
                )[:k]
                imputations.append((key, column, values[nearest].mean(), len(nearest)))
    return sorted(imputations)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def best_inertia(points: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest k-means inertia (within-cluster sum of squares) over ``n_init`` random initializations."""
    rng, best = np.random.default_rng(0), math.inf
    for _ in range(n_init):
        previous = None
        centroids = points[rng.choice(len(points), k, replace=False)]
        while not np.array_equal(previous, centroids):
            distances = squared_distances(points, centroids)
            previous = centroids
            centroids = cluster_means(points, distances.argmin(axis=1))
        best = min(best, distances.min(axis=1).sum())
    return best


def anova(
    df: pd.DataFrame, response: str, factor: str
) -> tuple[int, int, float, float]:
    """Return the row count, group count, F-statistic and p-value (computed by integrating the beta density)."""
    valid_df = df.dropna(subset=[response, factor])
    group_means = valid_df.groupby(factor)[response].transform("mean")
    n, g = len(valid_df), valid_df[factor].nunique()
    ss_between = ((group_means - valid_df[response].mean()) ** 2).sum()
    ss_within = ((valid_df[response] - group_means) ** 2).sum()
    a = (n - g) / 2
    b = (g - 1) / 2
    upper_limit = ss_within / (ss_within + ss_between)
    steps = 4_000_000
    x = (np.arange(steps) + 0.5) * upper_limit / steps
    log_density = (
        (a - 1) * np.log(x)
        + (b - 1) * np.log1p(-x)
        + math.lgamma(a + b)
        - math.lgamma(a)
        - math.lgamma(b)
    )
    return (
        n,
        g,
        ss_between / (g - 1) / (ss_within / (n - g)),
        np.exp(log_density).mean() * upper_limit,
    )
