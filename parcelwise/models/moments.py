"""Gram matrices and moments, the sufficient statistics for least squares."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from parcelwise.functions.expressions import array_of

# Spark disables whole-stage codegen for aggregations with more than 100 sums; 12 terms stay below that limit.
MAX_TERMS_IN_SQL = 12


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariance matrix for a set of variables."""

    count: float
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def from_sums(cls, gram_matrix: np.ndarray) -> Moments:
        """Compute moments from the Gram matrix of ``(1, variables...)``."""
        raw_moments = gram_matrix / max(gram_matrix[0, 0], 1)
        mean = raw_moments[0, 1:]
        return cls(gram_matrix[0, 0], mean, raw_moments[1:, 1:] - np.outer(mean, mean))

    @classmethod
    def of_weighted_rows(cls, rows: np.ndarray, weights: np.ndarray) -> Moments:
        """Compute moments from distinct rows and their integer frequency weights."""
        count = weights.sum()
        mean = weights @ rows / max(count, 1)
        return cls(
            count, mean, (rows - mean).T * weights @ (rows - mean) / max(count, 1)
        )

    def select(self, indices: Sequence[int]) -> Moments:
        """Return the moments of the variables at the given indices."""
        return Moments(
            self.count,
            self.mean[list(indices)],
            self.covariance[np.ix_(indices, indices)],
        )

    def mapped(self, matrix: np.ndarray, shift: np.ndarray) -> Moments:
        """Return the moments of the affine transform ``matrix @ variables + shift``."""
        return Moments(
            self.count, matrix @ self.mean + shift, matrix @ self.covariance @ matrix.T
        )


def compute_gram_matrix(df: DataFrame, terms: Sequence[str]) -> np.ndarray:
    """Compute the Gram matrix (sums of pairwise products) of ``(1, terms...)`` in one pass.

    Terms must be non-null SQL expressions. They should be roughly centred to avoid precision loss in the covariances.
    """
    if len(terms) > MAX_TERMS_IN_SQL:
        return _compute_wide_gram_matrix(df, terms)
    return symmetric_from_triangle(
        compute_grouped_gram_matrices(df, terms).first()["sums"]
    )


def compute_grouped_gram_matrices(
    df: DataFrame, terms: Sequence[str], *group_keys: str
) -> DataFrame:
    """Compute each group's Gram matrix of ``(1, terms...)``, with its upper triangle in the array column ``sums``."""
    sums_sql = array_of(
        f"coalesce(sum(t{i} * t{j}), 0D)"
        for i, j in zip(*np.triu_indices(len(terms) + 1))
    )
    return (
        df.selectExpr(*group_keys, *_alias_terms(terms))
        .groupBy(*group_keys)
        .agg(expr(f"{sums_sql} AS sums"))
    )


def symmetric_from_triangle(triangle: Sequence[float]) -> np.ndarray:
    """Build a symmetric matrix from its flattened upper triangle."""
    size = math.isqrt(2 * len(triangle))
    rows, columns = np.triu_indices(size)
    matrix = np.zeros((size, size))
    matrix[rows, columns] = matrix[columns, rows] = triangle
    return matrix


def sum_partition_matrices(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Compute a square matrix from each partition's Arrow batches and sum the matrices element-wise in Spark."""

    def emit_matrix_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"cell": np.arange(size * size), "part": partition_fn(batches).ravel()}
        )

    sums = np.zeros((size, size))
    for flat_index, total in (
        df.mapInArrow(emit_matrix_entries, "cell bigint, part double")
        .groupBy("cell")
        .sum("part")
        .collect()
    ):
        sums.flat[flat_index] = total
    return sums


def _compute_wide_gram_matrix(df: DataFrame, terms: Sequence[str]) -> np.ndarray:
    size = len(terms) + 1

    def compute_partition_gram(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        blocks = (
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        )
        return sum((block @ block.T for block in blocks), np.zeros((size, size)))

    return sum_partition_matrices(
        df.selectExpr(*_alias_terms(terms)), compute_partition_gram, size
    )


def _alias_terms(terms: Sequence[str]) -> list[str]:
    return [f"{term} AS t{index}" for index, term in enumerate(["1D", *terms])]
