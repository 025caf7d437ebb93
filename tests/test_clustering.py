"""Tests for K-means quality against a random-restart baseline, reproducibility and degenerate inputs."""

from __future__ import annotations

from math import nan

import numpy as np
import pandas as pd
import pytest

from parcelwise.models import clustering as kmeans
from parcelwise.models.clustering import Clustering
from tests import brute_force
from tests.helpers import make_df, rows, to_pandas


@pytest.fixture(scope="module")
def places(source_dir) -> pd.DataFrame:
    parcels = pd.read_parquet(f"{source_dir}/properties_2017.parquet").set_index(
        "parcelid"
    )
    features = parcels[["latitude", "longitude", "yearbuilt"]].dropna()
    return (features - features.mean()) / features.std(ddof=0)


def test_parcel_clusters_have_low_inertia_and_are_ordered_by_centroid(
    result_of, places
):
    assert len(result_of("cluster_parcels")) == len(places)
    labels = (
        result_of("cluster_parcels")
        .set_index("parcelid")
        .loc[places.index, "cluster_id"]
        .to_numpy()
    )
    points = places.to_numpy()
    centroids = brute_force.cluster_means(points, labels)
    assert set(labels) == set(range(9))
    assert centroids.tolist() == sorted(centroids.tolist())
    assert (
        brute_force.squared_distances(points, centroids).argmin(axis=1) == labels
    ).mean() >= 0.985
    assert ((points - centroids[labels]) ** 2).sum() <= 1.05 * brute_force.best_inertia(
        points, 9
    )


def test_sweep_inertia_is_near_optimal_for_every_k(result_of, places):
    sweep = result_of("cluster_count_sweep")
    assert sweep["k"].tolist() == list(range(2, 11))
    for row in sweep.itertuples():
        assert (row.row_count, row.total_ss) == (
            len(places),
            pytest.approx(3 * len(places)),
        )
        assert (
            0.9
            <= row.within_ss / brute_force.best_inertia(places.to_numpy(), row.k)
            <= 1.05
        )
        assert row.smallest_cluster <= len(places) / row.k <= row.largest_cluster


def test_recovers_separated_blobs_regardless_of_partitioning(spark):
    rng = np.random.default_rng(7)
    true_labels = rng.integers(0, 4, 2000)
    x = 10 * true_labels + rng.normal(size=2000)
    y = 10 * (true_labels % 2) + rng.normal(size=2000) / 2
    df = make_df(spark, blob=true_labels, x=x, y=y)
    for train_df in (df, df.repartition(7)):
        clustering = Clustering.fit(train_df, 4, ["x", "y"])
        assert (
            to_pandas(clustering.transform(df))["cluster_id"].tolist()
            == true_labels.tolist()
        )
        assert clustering.sizes == np.bincount(true_labels).tolist()


def test_no_empty_clusters_when_outlier_forces_other_points_into_one_grid_cell(spark):
    df = make_df(spark, x=[*np.linspace(0, 1, 200), 1e5])
    assert {
        label for _, label in rows(Clustering.fit(df, 6, ["x"]).transform(df))
    } == set(range(6))


@pytest.mark.parametrize(
    ("values", "labels"),
    [([0.1, 0.3, 0.1, 0.1, 0.3], [0, 1, 0, 0, 1]), ([2.0, 2.0], [0, 0]), ([nan], [0])],
)
def test_handles_fewer_distinct_points_than_clusters(spark, values, labels):
    df = make_df(spark, x=values)
    clustering = Clustering.fit(df, 4, ["x"])
    assert [label for _, label in rows(clustering.transform(df))] == labels
    assert clustering.within_ss == pytest.approx(0)


def test_assigns_cluster_to_unseen_categories_and_missing_values(spark):
    train_df = make_df(spark, x=[0.0, 0.1, 0.9, 1.0], kind=["a", "a", "b", "b"])
    clustering = Clustering.fit(
        train_df, 2, ["x"], categories=["kind"], scaling="minmax"
    )
    test_df = make_df(spark, x=[1.0, None, 5.0, nan], kind=["a", "b", "new", None])
    assert [row.cluster_id for row in clustering.transform(test_df).collect()] == [
        0,
        1,
        1,
        0,
    ]


def test_handles_high_cardinality_categorical_column(spark, source_dir):
    numeric_cols = ["latitude", "longitude", "yearbuilt"]
    df = (
        spark.read.parquet(f"{source_dir}/properties_2017.parquet")
        .select(*numeric_cols, "regionidzip")
        .dropna()
    )
    clustering = Clustering.fit(df, 5, numeric_cols, categories=["regionidzip"])
    result = to_pandas(clustering.transform(df))
    scaled = (result[numeric_cols] - result[numeric_cols].mean()) / result[
        numeric_cols
    ].std(ddof=0)
    points = np.column_stack([scaled, pd.get_dummies(result["regionidzip"])])
    labels = result["cluster_id"].to_numpy()
    centroids = brute_force.cluster_means(points, labels)
    assert (
        brute_force.squared_distances(points, centroids).argmin(axis=1) == labels
    ).mean() >= 0.985
    assert clustering.within_ss == pytest.approx(
        ((points - centroids[labels]) ** 2).sum()
    )


@pytest.mark.parametrize("categories", [[], ["a", "b", "c"]])
def test_handles_features_or_category_combinations_exceeding_grid_capacity(
    spark, categories
):
    rng = np.random.default_rng(8)
    true_labels = rng.integers(0, 3, 600)
    features = {
        f"x{axis}": 10 * true_labels + rng.normal(size=600) for axis in range(24)
    }
    df = make_df(
        spark, **features, **{name: rng.integers(0, 60, 600) for name in categories}
    )
    clustering = Clustering.fit(df, 3, list(features), categories)
    assert (
        to_pandas(clustering.transform(df))["cluster_id"].tolist()
        == true_labels.tolist()
    )


def test_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        Clustering.fit(make_df(spark, x=[*np.linspace(0, 1, 200), 1e5]), 6, ["x"])
