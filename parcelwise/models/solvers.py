"""Regression solvers that take a covariance matrix with the target as its last variable.

Constant features always get a coefficient of 0.
"""

from __future__ import annotations

import numpy as np

# Correlation matrix eigenvalues below this fraction of the largest are treated as exact linear dependencies.
RANK_TOLERANCE = 1e-11

_LASSO_TOLERANCE = 1e-13
_MAX_LASSO_SWEEPS = 20_000


def least_squares(covariance: np.ndarray) -> np.ndarray:
    """Return the least squares solution with the minimum Euclidean norm.

    Collinearity is detected on the correlation matrix, so that small-scale features are not mistaken for
    noise next to large-scale ones. The norm is then minimized in the features' original units.
    """
    std_devs = np.sqrt(np.diag(covariance)[:-1].clip(0))
    non_constant = np.flatnonzero(std_devs)
    scale = std_devs[non_constant]
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance[np.ix_(non_constant, non_constant)] / np.outer(scale, scale)
    )
    is_nonzero = eigenvalues > RANK_TOLERANCE * eigenvalues.max(initial=0)
    whitening = eigenvectors[:, is_nonzero] / np.outer(
        scale, np.sqrt(eigenvalues[is_nonzero])
    )

    solution = whitening @ (whitening.T @ covariance[non_constant, -1])
    null_basis, _ = np.linalg.qr(
        _sparsify_null_space(eigenvectors[:, ~is_nonzero]) / scale[:, None]
    )
    coefficients = np.zeros(len(std_devs))
    coefficients[non_constant] = solution - null_basis @ (null_basis.T @ solution)
    return coefficients


def _sparsify_null_space(null_basis: np.ndarray) -> np.ndarray:
    """Return an equivalent null space basis with exact zeros for features not involved in each dependency.

    Floating-point noise in those entries would be amplified by the ratio of the feature scales.
    """
    basis = np.zeros_like(null_basis)
    projector = null_basis @ null_basis.T
    for index in range(basis.shape[1]):
        pivot = projector.diagonal().argmax()
        basis[:, index] = projector[pivot] / np.sqrt(projector[pivot, pivot])
        projector -= np.outer(basis[:, index], basis[:, index])
    return np.where(np.abs(basis) > RANK_TOLERANCE, basis, 0.0)


def ridge(covariance: np.ndarray, penalty: float) -> np.ndarray:
    """Minimize ``mean squared error / 2 + penalty * sum(coefficient ** 2) / 2``."""
    if penalty == 0:
        return least_squares(covariance)
    return np.linalg.solve(
        covariance[:-1, :-1] + penalty * np.eye(len(covariance) - 1),
        covariance[:-1, -1],
    )


def lasso(covariance: np.ndarray, penalty: float) -> np.ndarray:
    """Minimize ``mean squared error / 2 + penalty * sum(abs(coefficient))``; weak features get exactly 0.

    Uses coordinate descent with covariance updates (Friedman, Hastie and Tibshirani, 2010).
    """
    variances = np.diag(covariance)[:-1].clip(0)
    coefficients = np.zeros(len(variances))
    for _ in range(_MAX_LASSO_SWEEPS):
        previous = coefficients.copy()
        for j in np.flatnonzero(variances):
            residual_cov = (
                covariance[j, -1]
                - covariance[j, :-1] @ coefficients
                + variances[j] * coefficients[j]
            )
            coefficients[j] = (
                (residual_cov - np.copysign(penalty, residual_cov)) / variances[j]
                if abs(residual_cov) > penalty
                else 0.0
            )
        if variances @ (coefficients - previous) ** 2 <= _LASSO_TOLERANCE**2 * abs(
            covariance[-1, -1]
        ):
            return coefficients
    raise ArithmeticError(f"the lasso did not converge in {_MAX_LASSO_SWEEPS} sweeps")
