"""Tests for chained-regression and KNN imputation against brute-force reference implementations."""

from __future__ import annotations

from math import nan

import numpy as np
import pandas as pd
import pytest

from parcelwise.models import imputation
from parcelwise.models.imputation import ChainedImputer
from parcelwise.operators import neighbours
from parcelwise.operators.kdtree import KdTree
from parcelwise.operators.neighbours import nearest_neighbour_fills
from parcelwise.plans.quality import LOCAL_MEASURES, RELATED_MEASURES
from tests import brute_force
from tests.helpers import make_df, rows, to_pandas


def make_correlated_columns(
    num_rows: int, num_cols: int, seed: int
) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    values = (
        rng.normal(size=(num_rows, 1)) + rng.normal(size=(num_rows, num_cols))
    ) * 10.0 ** np.arange(num_cols) + 1e6
    values[rng.random(values.shape) < 0.15] = nan
    values[0] = nan
    return {f"c{index}": column for index, column in enumerate(values.T)}


def test_chained_imputation_matches_brute_force(spark):
    train_data = make_correlated_columns(800, 5, seed=1)
    test_data = make_correlated_columns(300, 5, seed=2)
    train_data["c0"] = np.nan_to_num(train_data["c0"], nan=1e6)
    imputer = ChainedImputer.fit(
        make_df(spark, **train_data).repartition(4), list(train_data), penalty=0
    )
    for data in (train_data, test_data):
        imputed = to_pandas(imputer.transform(make_df(spark, **data)))
        expected = brute_force.impute_chained(
            pd.DataFrame(train_data), pd.DataFrame(data)
        )
        np.testing.assert_allclose(imputed[list(data)], expected, rtol=1e-11)
        assert (
            imputed["filled_count"].tolist()
            == pd.DataFrame(data).isna().sum(axis=1).tolist()
        )


def test_pattern_based_and_row_based_fits_match_on_wide_table(spark, monkeypatch):
    data = make_correlated_columns(400, 14, seed=3)
    df = make_df(spark, **data)
    pdf = pd.DataFrame(data)
    pattern_imputer = ChainedImputer.fit(df, df.columns, penalty=0)
    imputed = to_pandas(pattern_imputer.transform(df))
    errors = imputed[df.columns] - brute_force.impute_chained(pdf, pdf)
    np.testing.assert_allclose(errors / pdf.std(), 0, atol=1e-8)
    assert imputed["filled_count"].tolist() == pdf.isna().sum(axis=1).tolist()

    monkeypatch.setattr(imputation, "MAX_PATTERNS", 50)
    row_imputer = ChainedImputer.fit(df, df.columns, sweeps=2, penalty=0)
    for step, expected in zip(
        row_imputer.steps, pattern_imputer.steps[:28], strict=True
    ):
        assert (step.column, step.weights) == (
            expected.column,
            pytest.approx(expected.weights, abs=1e-9),
        )


def test_handles_more_columns_than_fit_in_missingness_bitmask(spark):
    values = np.random.default_rng(5).normal(size=(300, 40))
    values[:, 0] = values[:, 1:].sum(axis=1)
    df = make_df(
        spark,
        **{
            f"c{i}": np.where(np.arange(300) < 9 * (i == 0), nan, c)
            for i, c in enumerate(values.T)
        },
    )
    imputed = to_pandas(
        ChainedImputer.fit(df, df.columns, sweeps=1, penalty=0).transform(df)
    )
    np.testing.assert_allclose(imputed[df.columns], values, atol=1e-9)


def test_handles_constant_and_all_missing_columns(spark):
    df = make_df(
        spark,
        x=[1.0, 2.0, 3.0, 4.0],
        y=[3.0, 5.0, 7.0, None],
        flat=[0.1, nan, 0.1, 0.1],
        void=[nan] * 4,
    )
    imputed = to_pandas(ChainedImputer.fit(df, df.columns).transform(df))
    assert imputed["y"].tolist() == [3, 5, 7, pytest.approx(9, abs=1e-4)]
    assert imputed["flat"].tolist() == [0.1] * 4
    assert imputed["void"].isna().all()
    assert imputed["filled_count"].tolist() == [0, 1, 0, 1]


def test_iterative_impute_fills_all_parcels_and_preserves_observed_values(
    result_of, source_dir
):
    parcels = pd.read_parquet(f"{source_dir}/properties_2017.parquet").set_index(
        "parcelid"
    )[list(RELATED_MEASURES)]
    imputed = (
        result_of("iterative_impute")
        .set_index("parcelid")
        .loc[parcels.index, parcels.columns]
    )
    assert imputed.where(parcels.notna()).equals(parcels)
    assert (
        np.abs((imputed - brute_force.impute_chained(parcels, parcels)) / parcels.std())
        .to_numpy()
        .max()
        < 1e-3
    )


def assert_same_fills(actual, expected):
    pd.testing.assert_frame_equal(
        pd.DataFrame(map(tuple, actual)), pd.DataFrame(expected), rtol=1e-12, atol=0
    )


def make_skewed_parcels(num_rows: int) -> pd.DataFrame:
    """Generate parcels on integer coordinates with many ties, a hotspot, distant outliers and a donor-free region."""
    rng = np.random.default_rng(4)
    parcels = pd.DataFrame(
        rng.normal(scale=25, size=(num_rows, 2)).round(), columns=["x", "y"]
    )
    parcels["id"] = rng.permutation(num_rows) - 100
    parcels.loc[: num_rows // 3, ["x", "y"]] = 3.0
    parcels.loc[num_rows - 20 :, ["x", "y"]] += 1e7
    parcels["patchy"] = np.where(
        (rng.random(num_rows) < 0.2) | (parcels["x"] > 20), nan, rng.random(num_rows)
    )
    parcels["rare"] = np.where(
        np.arange(num_rows) % (num_rows // 3) == 5, rng.random(num_rows), nan
    )
    parcels["void"] = nan
    parcels.loc[::50, "y"] = nan
    return parcels


@pytest.mark.parametrize(
    ("tile_rows", "shards", "k"),
    [(32, 1, 5), (128, 1, 1), (128, 1, 40), (512, 4, 5), (2**17, 1, 5)],
)
def test_knn_imputation_is_exact_regardless_of_tiling(
    spark, monkeypatch, tile_rows, shards, k
):
    monkeypatch.setattr(neighbours, "MAX_SHARD_ROWS", tile_rows // shards)
    parcels = make_skewed_parcels(3000)
    columns = ["patchy", "rare", "void"]
    df = make_df(
        spark, **{name: column.to_numpy() for name, column in parcels.items()}
    ).repartition(3)
    actual = rows(
        nearest_neighbour_fills(df, "id", ["x", "y"], columns, k, tile_rows),
        "id",
        "column_name",
    )
    assert_same_fills(
        actual, brute_force.neighbour_fills(parcels, "id", ["x", "y"], columns, k)
    )


def test_query_fan_out_from_donor_free_region_stays_bounded_as_tile_count_grows():
    def compute_mean_fan_out(num_tiles: int) -> float:
        rng = np.random.default_rng(num_tiles)
        donors = pd.DataFrame(
            rng.uniform(size=(128 * num_tiles, 2)), columns=["x", "y"]
        ).assign(value=1.0)
        queries = pd.DataFrame(
            rng.normal((3, 0.5), 0.1, size=(200, 2)), columns=["x", "y"]
        ).assign(value=nan)
        pdf = (
            pd.concat([donors, queries], ignore_index=True)
            .reset_index(names="id")
            .assign(item=0)
        )
        coords = pdf[["x", "y"]].to_numpy()
        tiling = neighbours._Tiling(
            pdf[::4], ["x", "y"], (coords.min(axis=0), coords.max(axis=0)), k=5
        )
        tiling.bound(next(tiling.extents(pdf)), pdf[::4], shards=1)
        return len(next(tiling.route(pdf))) / len(queries)

    # The five sampled donors that determine a query's search radius may each be in a different tile.
    assert max(map(compute_mean_fan_out, (64, 1024, 8192))) < 5 + 2


def test_knn_impute_job_matches_brute_force(result_of, source_dir):
    parcels = pd.read_parquet(f"{source_dir}/properties_2017.parquet")
    expected = brute_force.neighbour_fills(
        parcels, "parcelid", ["latitude", "longitude"], LOCAL_MEASURES
    )
    assert_same_fills(sorted(result_of("knn_impute").itertuples(index=False)), expected)


@pytest.mark.parametrize("count", [1, 4, 9, 700])
def test_kdtree_finds_nearest_points_and_breaks_ties_by_lowest_index(count):
    rng = np.random.default_rng(count)
    points = rng.integers(0, 9, (count, 3)).astype(float)
    queries = rng.integers(-20, 30, (200, 3)).astype(float)
    expected = np.argsort(
        brute_force.squared_distances(queries, points), axis=1, kind="stable"
    )[:, :5]
    np.testing.assert_array_equal(KdTree(points, 5).nearest(queries, 5)[0], expected)
