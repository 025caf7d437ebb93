"""Imputation by chained regressions (van Buuren and Groothuis-Oudshoorn, 2011), in two passes over the data.

A naive implementation needs a hundred full table scans for ten iterations over ten columns. However, for rows
with the same missing columns, each imputed value is the same affine function of the observed values at every
step. One Gram matrix per *missingness pattern* is therefore sufficient for all iterations, and the fitted
chain reduces to one matrix per pattern. Tables with too many patterns fall back to fitting the same chain
with one pass per regression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from parcelwise.fitted import Fitted
from parcelwise.functions.expressions import array_of, count_true, measured, number
from parcelwise.models import replay, solvers
from parcelwise.models.moments import (
    Moments,
    compute_grouped_gram_matrices,
    symmetric_from_triangle,
)
from parcelwise.operators.columns import with_expressions
from parcelwise.operators.layout import collect_at_most, repartition_if_small
from parcelwise.operators.scaling import ColumnSummary, Scaler, summarize
from parcelwise.sources.literals import create_small_df
from parcelwise.sources.workspace import materialize

# Limit the amount of data collected and broadcast. With 12 or fewer columns, MAX_PATTERNS cannot be exceeded.
MAX_COLUMNS = 30
MAX_PATTERNS = 2**12
_TOO_MANY_PATTERNS_MESSAGE = f"values are missing in over {MAX_PATTERNS} patterns; ChainedImputer.fit takes any number"

NUM_ITERATIONS = 10

# Ridge penalty on the standardized scale, just large enough to stabilize the fit for collinear columns.
PENALTY = 1e-6


def _pattern(columns: Sequence[str]) -> str:
    """Return SQL for a bitmask in which bit ``i`` is set if column ``i`` is missing."""
    return (
        " + ".join(
            f"IF({measured(name)} IS NULL, {1 << bit}, 0)"
            for bit, name in enumerate(columns)
        )
        or "0"
    )


def _initial_values_sql(scaler: Scaler) -> list[str]:
    """Return SQL for the standardized columns, with missing values set to the mean."""
    return [f"coalesce({scaler.scaled(name)}, 0D)" for name in scaler.columns]


def _values_with_missing_sql(scaler: Scaler) -> str:
    """Return SQL for the input array that ``replay`` expects."""
    return array_of(["1D", *map(scaler.scaled, scaler.columns)])


def _summarize_non_empty_columns(
    train: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnSummary]:
    return {
        name: summary
        for name, summary in summarize(train, columns).items()
        if summary.values
    }


def _incomplete_columns(summaries: dict[str, ColumnSummary]) -> list[int]:
    """Return the indices of columns with missing values, in ascending order of missing count."""
    missing_counts = [summary.rows - summary.values for summary in summaries.values()]
    return sorted(
        (column for column, num_missing in enumerate(missing_counts) if num_missing),
        key=missing_counts.__getitem__,
    )


def _has_few_patterns(train: DataFrame, columns: Sequence[str]) -> bool:
    if 2 ** len(columns) <= MAX_PATTERNS:
        return True
    return (
        len(columns) <= MAX_COLUMNS
        and train.selectExpr(_pattern(columns)).distinct().count() <= MAX_PATTERNS
    )


@dataclass(frozen=True)
class PatternSums:
    """The Gram matrix of ``(1, initial values...)`` for each missingness pattern."""

    summaries: dict[str, ColumnSummary]
    missing: np.ndarray
    sums: np.ndarray

    @classmethod
    def measure(cls, train: DataFrame, columns: Sequence[str]) -> PatternSums:
        """Compute per-pattern Gram matrices from the training data, excluding columns that are entirely missing."""
        if len(columns) > MAX_COLUMNS:
            raise ValueError(
                f"at most {MAX_COLUMNS} columns have pattern sums; ChainedImputer.fit takes more"
            )
        summaries = _summarize_non_empty_columns(train, columns)
        terms = _initial_values_sql(Scaler.standard(summaries))
        pattern_df = with_expressions(train, {"_pattern": _pattern(list(summaries))})
        groups = collect_at_most(
            compute_grouped_gram_matrices(pattern_df, terms, "_pattern"),
            MAX_PATTERNS,
            _TOO_MANY_PATTERNS_MESSAGE,
        )
        gram_by_pattern = {
            pattern: symmetric_from_triangle(triangle)
            for pattern, triangle in sorted(groups)
        }
        size = len(summaries) + 1
        return cls(
            summaries,
            _patterns_to_mask(list(gram_by_pattern), len(summaries)),
            np.reshape(list(gram_by_pattern.values()), (-1, size, size)),
        )

    def without(self, column: str) -> PatternSums:
        """Return statistics equivalent to calling ``measure`` without ``column``."""
        column_indices = [
            index for index, name in enumerate(self.summaries) if name != column
        ]
        gram_indices = [0, *(index + 1 for index in column_indices)]
        summaries = {
            name: summary for name, summary in self.summaries.items() if name != column
        }
        return PatternSums(
            summaries,
            self.missing[:, column_indices],
            self.sums[:, gram_indices][:, :, gram_indices],
        )


@dataclass(frozen=True)
class FillStep(Fitted):
    """One regression in the chain. Imputes a column's missing values as ``weights @ (1, current values...)``."""

    column: int
    weights: list[float]

    @classmethod
    def fit(cls, column: int, gram_matrix: np.ndarray, penalty: float) -> FillStep:
        """Regress a column on the others, given the Gram matrix of the rows where it is observed."""
        predictors = [index for index in range(len(gram_matrix) - 1) if index != column]
        moments = Moments.from_sums(gram_matrix).select([*predictors, column])
        slopes = solvers.ridge(moments.covariance, penalty)
        intercept = float(moments.mean[-1] - slopes @ moments.mean[:-1])
        return cls(column, [intercept, *np.insert(slopes, column, 0.0).tolist()])

    def apply(self, transforms: np.ndarray, missing_mask: np.ndarray) -> None:
        """Update each pattern's affine transform from initial to current values, in place."""
        is_missing = missing_mask[:, self.column]
        transforms[is_missing, self.column + 1] = self.weights @ transforms[is_missing]


@dataclass(frozen=True)
class ChainedImputer(Fitted):
    """Initializes missing values to the training mean, then applies the fitted regressions in order.

    Columns that were complete in training are mean-imputed. Columns that were entirely missing are not imputed.
    """

    scaler: Scaler
    steps: list[FillStep]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        columns: Sequence[str],
        sweeps: int = NUM_ITERATIONS,
        penalty: float = PENALTY,
    ) -> ChainedImputer:
        """Fit the imputer. ``train`` is scanned up to three times, so materialize it if it is expensive to compute."""
        if _has_few_patterns(train, columns):
            return cls.from_sums(PatternSums.measure(train, columns), sweeps, penalty)
        summaries = _summarize_non_empty_columns(train, columns)
        scaler, steps = Scaler.standard(summaries), []
        values_df = materialize(
            repartition_if_small(train).selectExpr(
                f"{_values_with_missing_sql(scaler)} AS values"
            )
        )
        for column in _incomplete_columns(summaries) * sweeps:
            gram_matrix = replay.compute_observed_gram_matrix(
                values_df, len(summaries) + 1, list(map(astuple, steps)), column
            )
            steps.append(FillStep.fit(column, gram_matrix, penalty))
        return cls(scaler, steps)

    @classmethod
    def from_sums(
        cls,
        patterns: PatternSums,
        sweeps: int = NUM_ITERATIONS,
        penalty: float = PENALTY,
    ) -> ChainedImputer:
        """In each sweep, regress every incomplete column on the others over its observed rows, fewest missing first."""
        transforms = _identity_matrices(patterns.missing)
        steps = []
        for column in _incomplete_columns(patterns.summaries) * sweeps:
            is_observed = ~patterns.missing[:, column]
            gram_matrices = (
                transforms[is_observed]
                @ patterns.sums[is_observed]
                @ transforms[is_observed].transpose(0, 2, 1)
            )
            steps.append(FillStep.fit(column, gram_matrices.sum(axis=0), penalty))
            steps[-1].apply(transforms, patterns.missing)
        return cls(Scaler.standard(patterns.summaries), steps)

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing values in any pattern and add ``filled_count``, the number of values imputed per row."""
        columns = self.scaler.columns
        size = len(self.scaler.columns) + 1
        if 2 ** len(columns) <= MAX_PATTERNS:
            initial_values = array_of(["1D", *_initial_values_sql(self.scaler)])
            pattern_df = with_expressions(
                df, {"_pattern": _pattern(columns), "_starts": initial_values}
            )
            prepared_df = pattern_df.join(
                broadcast(self._maps(df.sparkSession)), "_pattern", "left"
            )
            # Use higher-order functions: unrolling the dot products generates a method too large for the JVM to compile.
            products = (
                f"zip_with(slice(_map, {start}, {size}), _starts, (a, b) -> a * b)"
                for start in count(1, size)
            )
            fill_exprs = (
                f"aggregate({terms}, 0D, (total, product) -> total + product)"
                for terms in products
            )
        else:
            imputed_values = replay.impute_values(
                expr(_values_with_missing_sql(self.scaler)),
                list(map(astuple, self.steps)),
            )
            prepared_df = df.withColumn("_fills", imputed_values)
            fill_exprs = (f"_fills[{index}]" for index in count(1))

        output_exprs = {
            "filled_count": count_true(f"{measured(name)} IS NULL" for name in columns)
        }
        for name, fill_expr in zip(columns, fill_exprs):
            offset = number(self.scaler.offsets[name])
            span = number(self.scaler.spans[name])
            output_exprs[name] = (
                f"coalesce({measured(name)}, {offset} + {span} * {fill_expr})"
            )
        return with_expressions(prepared_df, output_exprs).drop(
            "_pattern", "_map", "_starts", "_fills"
        )

    def _maps(self, spark: SparkSession) -> DataFrame:
        """Build a lookup table of flattened initial-to-final transforms for every pattern with missing values."""
        num_columns = len(self.scaler.columns)
        patterns = range(1, 2**num_columns)
        missing_mask = _patterns_to_mask(patterns, num_columns)
        transforms = _identity_matrices(missing_mask)
        for step in self.steps:
            step.apply(transforms, missing_mask)
        rows = [
            (pattern, matrix[1:].ravel())
            for pattern, matrix in zip(patterns, transforms)
        ]
        return create_small_df(spark, rows, "_pattern int, _map array<double>")


def _patterns_to_mask(patterns: Sequence[int], num_columns: int) -> np.ndarray:
    return (
        np.array(patterns, dtype=int)[:, None] >> np.arange(num_columns) & 1
    ).astype(bool)


def _identity_matrices(missing_mask: np.ndarray) -> np.ndarray:
    return np.tile(np.eye(missing_mask.shape[1] + 1), (len(missing_mask), 1, 1))
