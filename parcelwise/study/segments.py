"""The three segmentations of homes: by sale month, by building era and by size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from parcelwise.fitted import Fitted
from parcelwise.functions.expressions import stack_rows
from parcelwise.models.clustering import Clustering, fit_clusterings
from parcelwise.operators.encoding import Indicators
from parcelwise.study.preparation import HomeBands
from parcelwise.study.settings import SEGMENTATIONS, TARGET


@dataclass(frozen=True)
class Segmenter(Fitted):
    """Bins and clustering models that assign each imputed home to its three segments."""

    bands: HomeBands
    clusterings: dict[str, Clustering]

    @classmethod
    def fit(cls, train_df: DataFrame, bins: HomeBands) -> Segmenter:
        """Fit the three clustering models on the imputed train split, sharing passes over the data."""
        models = fit_clusterings(
            bins.transform(train_df), list(SEGMENTATIONS.values()), scaling="minmax"
        )
        return cls(bins, dict(zip(SEGMENTATIONS, models)))

    def transform(self, imputed_df: DataFrame) -> DataFrame:
        """Add the bin labels and the three cluster IDs."""
        segments = self.bands.transform(imputed_df)
        for name, model in self.clusterings.items():
            segments = model.transform(segments, name)
        return segments

    def indicators(self) -> Indicators:
        """Return a one-hot encoder for the cluster IDs. Every cluster occurs in train, so no scan is needed."""
        return Indicators(
            {
                name: list(range(len(model.centres)))
                for name, model in self.clusterings.items()
            }
        )


def profile_segments(segments: DataFrame) -> DataFrame:
    """Return each cluster's row count, mean log error, most frequent category and that category's share of rows."""
    memberships = [
        (repr(name), name, *spec.categories) for name, spec in SEGMENTATIONS.items()
    ]
    category_stats = (
        segments.selectExpr(
            stack_rows(memberships, "clustering", "cluster_id", "category"), TARGET
        )
        .groupBy("clustering", "cluster_id", "category")
        .agg(
            expr("count(*) AS homes"),
            expr("count(category) AS categorized"),
            expr(f"count({TARGET}) AS errors"),
            expr(f"sum({TARGET}) AS error_sum"),
        )
    )
    return category_stats.groupBy("clustering", "cluster_id").agg(
        expr("sum(homes) AS row_count"),
        expr("min_by(category, struct(-categorized, category)) AS characteristic"),
        expr("max(categorized) / sum(homes) AS share"),
        expr("try_divide(sum(error_sum), sum(errors)) AS mean_logerror"),
    )
