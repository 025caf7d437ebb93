"""Models that predict valuation error from a home's segments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from parcelwise.fitted import Fitted
from parcelwise.functions.expressions import array_of, number
from parcelwise.models.regression import (
    ComponentRegression,
    FeatureCombinations,
    Regression,
)
from parcelwise.operators.columns import with_expressions
from parcelwise.operators.encoding import Indicators
from parcelwise.study import settings


@dataclass(frozen=True)
class ErrorModels(Fitted):
    """Cluster indicators, their feature elimination ranks, and the models fitted on the top-ranked features."""

    indicators: Indicators
    ranks: dict[str, int]
    models: dict[str, Regression | ComponentRegression]

    @classmethod
    def fit(cls, train: DataFrame, indicators: Indicators) -> ErrorModels:
        """Select features and fit the baseline and five models from a single aggregation of the segmented rows."""
        cluster_combinations = FeatureCombinations.measure(
            train, list(indicators.levels), settings.TARGET
        )
        encoded = replace(
            cluster_combinations,
            values=_one_hot_encode_clusters(indicators, cluster_combinations.values),
        )
        full_design = encoded.design(indicators.names())
        ranks = full_design.rank_by_elimination(
            settings.NUM_SELECTED_FEATURES, settings.COEFFICIENT_TIE_TOLERANCE
        )
        selected_features = [feature for feature, rank in ranks.items() if rank == 1]
        design = encoded.design(selected_features)
        models = {
            "baseline": design.mean_only(),
            "linear": design.least_squares(),
            "lasso": design.lasso(settings.LASSO_PENALTY),
            "tweedie": design.ridge(settings.TWEEDIE_PENALTY),
            "polynomial": encoded.design(selected_features, degree=2).least_squares(),
            "pca": design.on_principal_components(settings.NUM_PRINCIPAL_COMPONENTS),
        }
        return cls(indicators, ranks, models)

    def transform(
        self, segments: DataFrame, model_names: Sequence[str] | None = None
    ) -> DataFrame:
        """Add a prediction column for each model in ``model_names`` (default: all models).

        Predictions depend only on the three cluster ids, so they are precomputed for every combination
        of ids and looked up by index for each row.
        """
        cardinalities = {
            name: max(len(ids), 1) for name, ids in self.indicators.levels.items()
        }
        id_grid = np.indices(cardinalities.values()).reshape(len(cardinalities), -1)
        features = _one_hot_encode_clusters(
            self.indicators, dict(zip(cardinalities, id_grid))
        )
        index_expr = reduce(
            lambda acc, name: f"({acc}) * {cardinalities[name]} + {name}",
            cardinalities,
            "0",
        )
        prediction_exprs = {}
        for name in self.models if model_names is None else model_names:
            predictions = np.broadcast_to(
                self.models[name].evaluate(features), id_grid.shape[1]
            )
            prediction_exprs[name] = (
                f"{array_of(map(number, predictions))}[{index_expr}]"
            )
        return with_expressions(segments, prediction_exprs)


def _one_hot_encode_clusters(
    indicators: Indicators, cluster_ids: Mapping[str, np.ndarray]
) -> dict[str, np.ndarray]:
    return {
        name: (cluster_ids[column] == cluster_id).astype(float)
        for column, names in indicators.names_by_column.items()
        for name, cluster_id in zip(names, indicators.levels[column])
    }
