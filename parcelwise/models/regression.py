"""Linear, penalized, polynomial and principal-component regression, and recursive feature elimination.

The training data is aggregated once into a ``Design``. Any number of models, penalties and feature subsets can
then be fitted from it without rescanning the data.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from parcelwise.fitted import Fitted
from parcelwise.functions.expressions import measured, number, quoted, weighted_sum
from parcelwise.models import solvers
from parcelwise.models.moments import Moments, compute_gram_matrix
from parcelwise.operators.columns import with_expressions
from parcelwise.operators.filters import drop_incomplete_rows
from parcelwise.operators.layout import collect_at_most
from parcelwise.operators.scaling import Scaler, summarize

MAX_FEATURE_COMBINATIONS = 100_000

# Coefficients within this relative tolerance differ only by floating-point error and are treated as tied.
_RELATIVE_TIE_TOLERANCE = 1e-10

# Variance below this fraction of a term's squared mean is floating-point error, so the term is treated as constant.
_CONSTANT_TERM_TOLERANCE = 1e-13


def polynomial_terms(features: Sequence[str], degree: int) -> list[list[str]]:
    """Return all monomials of degree 1 to ``degree``, each as a list of feature names."""
    return [
        list(term)
        for n in range(1, degree + 1)
        for term in combinations_with_replacement(features, n)
    ]


@dataclass(frozen=True)
class Regression(Fitted):
    """A linear model whose terms are products of scaled features.

    Predictions are null for rows with a missing feature, and for all rows if the training set was empty.
    """

    scaler: Scaler
    terms: list[list[str]]
    coefficients: list[float]
    intercept: float | None
    log_link: bool = False

    def coefficient_by_term(self) -> dict[str, float | None]:
        """Return the coefficients keyed by term name (``a``, ``a*b``), followed by the intercept."""
        return {
            **dict(zip(map("*".join, self.terms), self.coefficients)),
            "intercept": self.intercept,
        }

    def evaluate(self, values: Mapping[str, np.ndarray]) -> np.ndarray:
        """Predict from in-memory feature arrays, using NaN for null."""
        scaled = {
            feature: self.scaler.evaluate(feature, values[feature])
            for feature in self.scaler.columns
        }
        products = (
            math.prod(scaled[feature] for feature in term) for term in self.terms
        )
        linear_predictor = sum(
            map(np.multiply, self.coefficients, products), np.float64(self.intercept)
        )
        return np.exp(linear_predictor) if self.log_link else linear_predictor

    def transform(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        """Add the prediction column."""
        input_aliases = {
            feature: f"_input_{index}"
            for index, feature in enumerate(self.scaler.columns)
        }
        products = [
            " * ".join(input_aliases[feature] for feature in term)
            for term in self.terms
        ]
        linear_predictor = weighted_sum(products, self.coefficients, self.intercept)
        scaled_df = self.scaler.transform(df, input_aliases)
        return with_expressions(
            scaled_df,
            {name: f"exp({linear_predictor})" if self.log_link else linear_predictor},
        ).drop(*input_aliases.values())


@dataclass(frozen=True)
class ComponentRegression(Fitted):
    """A regression on principal components, each of which is a linear function of the scaled features."""

    components: dict[str, Regression]
    regression: Regression

    def evaluate(self, values: Mapping[str, np.ndarray]) -> np.ndarray:
        """Predict from in-memory feature arrays, using NaN for null."""
        return self.regression.evaluate(
            {
                name: projection.evaluate(values)
                for name, projection in self.components.items()
            }
        )

    def transform(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        """Add the component columns (``pc1``, ``pc2``, ...) and the prediction column."""
        for component, projection in self.components.items():
            df = projection.transform(df, component)
        return self.regression.transform(df, name)


@dataclass(frozen=True)
class Design:
    """Sufficient statistics for regression: the moments of the terms, with the target as the last variable."""

    scaler: Scaler
    terms: list[list[str]]
    moments: Moments

    @classmethod
    def measure(
        cls, train: DataFrame, features: Sequence[str], target: str, degree: int = 1
    ) -> Design:
        """Build a design from rows with no missing feature or target, standardizing the features on those rows.

        ``train`` is scanned twice, so materialize it if it is expensive to compute.
        """
        complete_df = drop_incomplete_rows(train, [*features, target])
        summaries = summarize(complete_df, [*features, target])
        target_summary = summaries.pop(target)
        scaler = (
            Scaler.standard(summaries)
            if target_summary.values
            else Scaler.identity(features)
        )
        return cls._of(
            complete_df,
            scaler,
            polynomial_terms(features, degree),
            target,
            target_summary.mean or 0.0,
        )

    def remeasure(self, holdout: DataFrame, target: str) -> Design:
        """Build a holdout design with the same scaling, so its ``rmse`` can score models fitted from this design."""
        complete_df = drop_incomplete_rows(holdout, [*self.scaler.columns, target])
        return self._of(
            complete_df, self.scaler, self.terms, target, self.moments.mean[-1]
        )

    @classmethod
    def _of(
        cls,
        df: DataFrame,
        scaler: Scaler,
        terms: list[list[str]],
        target: str,
        target_offset: float,
    ) -> Design:
        products = [" * ".join(map(quoted, term)) for term in terms]
        gram_matrix = compute_gram_matrix(
            scaler.transform(df),
            [*products, f"{measured(target)} - {number(target_offset)}"],
        )
        moments = Moments.from_sums(gram_matrix)
        has_variance = (
            np.diag(moments.covariance) > _CONSTANT_TERM_TOLERANCE * moments.mean**2
        )
        mean = np.append(moments.mean[:-1], moments.mean[-1] + target_offset)
        return cls(
            scaler,
            terms,
            Moments(
                moments.count,
                mean,
                moments.covariance * np.outer(has_variance, has_variance),
            ),
        )

    def rmse(self, model: Regression) -> float | None:
        """Return the model's RMSE on this design's data. The model must use the same scaling and terms."""
        weights = np.array([*model.coefficients, -1.0])
        if not self.moments.count or model.intercept is None:
            return None
        bias = model.intercept + weights @ self.moments.mean
        return math.sqrt(
            max(weights @ self.moments.covariance @ weights, 0.0) + bias**2
        )

    def unscaled(self) -> Design:
        """Return this degree-1 design with the features in their original units."""
        features = self._features()
        spans = [self.scaler.spans[feature] for feature in features]
        offsets = [self.scaler.offsets[feature] for feature in features]
        moments = self.moments.mapped(np.diag([*spans, 1.0]), np.array([*offsets, 0.0]))
        return Design(Scaler.identity(features), self.terms, moments)

    def mean_only(self) -> Regression:
        """Fit an intercept-only baseline that predicts the target mean."""
        return Design(Scaler.identity([]), [], self.moments.select([-1]))._regression(
            np.zeros(0)
        )

    def least_squares(self) -> Regression:
        """Fit ordinary least squares, using the minimum-norm solution if the design is rank-deficient."""
        return self._regression(solvers.least_squares(self.moments.covariance))

    def ridge(self, penalty: float) -> Regression:
        """Fit L2-penalized least squares (a Tweedie model with power 0). The intercept is not penalized."""
        return self._regression(solvers.ridge(self.moments.covariance, penalty))

    def lasso(self, penalty: float) -> Regression:
        """Fit L1-penalized least squares. The intercept is not penalized."""
        return self._regression(solvers.lasso(self.moments.covariance, penalty))

    def on_principal_components(self, num_components: int) -> ComponentRegression:
        """Fit least squares on the top principal components, each oriented so its dominant loading is positive."""
        variances, eigenvectors = np.linalg.eigh(self.moments.covariance[:-1, :-1])
        variances = variances[::-1][:num_components]
        loadings = eigenvectors.T[::-1][:num_components]
        components, coefficients = {}, []
        for index, (variance, loading) in enumerate(zip(variances, loadings), start=1):
            loading = loading * np.sign(loading[np.abs(loading).argmax()])
            component_mean = float(loading @ self.moments.mean[:-1])
            components[f"pc{index}"] = Regression(
                self.scaler,
                self.terms,
                loading.tolist(),
                self._if_fitted(-component_mean),
            )
            # Components are centred and uncorrelated, so each coefficient can be computed independently.
            has_variance = variance > solvers.RANK_TOLERANCE * variances[0]
            coefficients.append(
                float(loading @ self.moments.covariance[:-1, -1] / variance)
                if has_variance
                else 0.0
            )
        terms = polynomial_terms(list(components), 1)
        intercept = self._if_fitted(self.moments.mean[-1])
        return ComponentRegression(
            components,
            Regression(Scaler.identity(components), terms, coefficients, intercept),
        )

    def rank_by_elimination(
        self, keep: int, tie_tolerance: float = 0.0
    ) -> dict[str, int]:
        """Rank features by recursive feature elimination (Guyon et al., 2002).

        Refit least squares and drop the feature with the smallest absolute coefficient until ``keep`` remain.
        Ties within ``tie_tolerance`` drop the feature whose name sorts last. Selected features get rank 1, the
        last one eliminated gets rank 2, and so on. The result is ordered by rank, then name.
        """
        features = self._features()
        remaining = list(range(len(features)))
        removed = []
        while len(remaining) > keep:
            magnitudes = np.abs(
                solvers.least_squares(self.moments.select([*remaining, -1]).covariance)
            )
            tie_mask = [
                math.isclose(
                    magnitude,
                    magnitudes.min(),
                    rel_tol=_RELATIVE_TIE_TOLERANCE,
                    abs_tol=tie_tolerance,
                )
                for magnitude in magnitudes
            ]
            removed.append(
                max(
                    (index for index, is_tied in zip(remaining, tie_mask) if is_tied),
                    key=features.__getitem__,
                )
            )
            remaining.remove(removed[-1])
        selected_ranks = dict.fromkeys(
            sorted(features[index] for index in remaining), 1
        )
        return selected_ranks | {
            features[index]: rank
            for rank, index in enumerate(reversed(removed), start=2)
        }

    def _features(self) -> list[str]:
        if any(len(term) > 1 for term in self.terms):
            raise ValueError("this needs a design of degree 1")
        return [feature for (feature,) in self.terms]

    def _regression(self, coefficients: np.ndarray) -> Regression:
        intercept = self.moments.mean[-1] - coefficients @ self.moments.mean[:-1]
        return Regression(
            self.scaler, self.terms, coefficients.tolist(), self._if_fitted(intercept)
        )

    def _if_fitted(self, value: float) -> float | None:
        return float(value) if self.moments.count else None


@dataclass(frozen=True)
class FeatureCombinations:
    """Training data grouped by low-cardinality feature combinations, such as a few one-hot encoded columns.

    One aggregation computes the row count, target mean and target variance for each combination. These are
    sufficient to build a design of any degree on any subset of the features.
    """

    values: dict[str, np.ndarray]
    counts: np.ndarray
    target_means: np.ndarray
    target_variances: np.ndarray

    @classmethod
    def measure(
        cls,
        train: DataFrame,
        features: Sequence[str],
        target: str,
        limit: int = MAX_FEATURE_COMBINATIONS,
    ) -> FeatureCombinations:
        """Aggregate rows with no missing feature or target. Raise an error if there are over ``limit`` groups."""
        target_sql = measured(target)
        grouped = drop_incomplete_rows(train, [*features, target]).groupBy(
            *map(quoted, features)
        )
        stats_df = grouped.agg(
            expr("count(*) AS _rows"),
            expr(f"avg({target_sql})"),
            expr(f"var_pop({target_sql})"),
        )
        error_message = (
            f"the features take over {limit} combinations; use Design.measure instead"
        )
        rows = collect_at_most(stats_df.where("_rows > 0"), limit, error_message)
        *values, counts, means, variances = (
            np.array(sorted(rows), dtype=float).reshape(-1, len(features) + 3).T
        )
        return cls(dict(zip(features, values)), counts, means, variances)

    def design(self, features: Sequence[str], degree: int = 1) -> Design:
        """Build an unscaled design for the given features."""
        terms = polynomial_terms(features, degree)
        columns = [
            math.prod(self.values[feature] for feature in term) for term in terms
        ]
        moments = Moments.of_weighted_rows(
            np.column_stack([*columns, self.target_means]), self.counts
        )
        moments.covariance[-1, -1] += (
            self.counts @ self.target_variances / max(moments.count, 1)
        )
        return Design(Scaler.identity(features), terms, moments)
