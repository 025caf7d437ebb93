"""Row-level chained imputation, the fallback for tables with too many missingness patterns.

The input is a single array column: a leading 1 followed by the standardized values, with null for missing values.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from parcelwise.models.moments import sum_partition_matrices

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ImputationSteps = Sequence[tuple[int, Sequence[float]]]


def impute_values(values: Column, steps: ImputationSteps) -> Column:
    """Impute the array column by applying ``steps``, each a (column index, regression weights) pair."""

    @arrow_udf("array<double>")
    def fill(rows: pa.Array) -> pa.Array:
        imputed, _ = _apply_steps(rows, steps)
        return pa.FixedSizeListArray.from_arrays(
            imputed.ravel(), imputed.shape[1]
        ).cast(pa.list_(pa.float64()))

    return fill(values)


def compute_observed_gram_matrix(
    df: DataFrame, size: int, steps: ImputationSteps, column_index: int
) -> np.ndarray:
    """Apply ``steps`` and compute the Gram matrix over the rows where the given column is observed."""

    def compute_partition_gram(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        gram_matrix = np.zeros((size, size))
        for batch in batches:
            imputed, missing_mask = _apply_steps(batch[0], steps)
            observed = imputed[~missing_mask[:, column_index + 1]]
            gram_matrix += observed.T @ observed
        return gram_matrix

    return sum_partition_matrices(df, compute_partition_gram, size)


def _apply_steps(
    rows: pa.Array, steps: ImputationSteps
) -> tuple[np.ndarray, np.ndarray]:
    values = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
    missing_mask = np.isnan(values)
    imputed = np.where(missing_mask, 0.0, values)
    missing_rows = [np.flatnonzero(is_missing) for is_missing in missing_mask.T[1:]]
    for column_index, weights in steps:
        imputed[missing_rows[column_index], column_index + 1] = (
            imputed[missing_rows[column_index]] @ weights
        )
    return imputed, missing_mask
