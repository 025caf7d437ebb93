"""Tests for IQR outlier bounds, binning, scaling and one-hot encoding."""

from __future__ import annotations

from math import nan

import pytest

from parcelwise.operators.binning import Bands
from parcelwise.operators.encoding import (
    Indicators,
    encode_sparse,
    build_indicator_index,
)
from parcelwise.operators.outliers import Fences, compute_iqr_bounds_by_group
from parcelwise.operators.scaling import Scaler
from tests.helpers import make_df, rows


@pytest.fixture
def spiky(spark):
    return make_df(
        spark,
        id=range(1, 8),
        x=[1.0, 2.0, 3.0, 4.0, 100.0, None, nan],
        flat=[2] * 7,
        void=[nan] * 7,
    )


def values(df, column):
    return [value for (value,) in rows(df.select(column))]


def test_iqr_bounds_report(spiky):
    assert rows(Fences.fit(spiky, exclude=["id"]).report(spiky)) == [
        ("x", "double", 5, 2, 4, -1, 7, 0, 1),
        ("flat", "bigint", 7, 2, 2, 2, 2, 0, 0),
        ("void", "double", 0, None, None, None, None, 0, 0),
    ]


def test_capping_and_upper_excess_return_null_for_missing_values(spiky):
    bounds = Fences.fit(spiky, ["x", "void"])
    assert bounds.cap(spiky).columns == ["id", "x_capped", "flat", "void_capped"]
    assert values(bounds.cap(spiky), "x_capped") == [1, 2, 3, 4, 7, None, None]
    assert values(bounds.add_upper_excess(spiky), "x_outliers_upper") == [
        0,
        0,
        0,
        0,
        93,
        None,
        None,
    ]


def test_iqr_bounds_are_inclusive(spark, spiky):
    test_df = make_df(spark, x=[-1.5, -1.0, 7.0, 7.5, None])
    assert values(Fences.fit(spiky, ["x"]).trim(test_df), "x") == [-1, 7, None]
    assert values(Fences.fit(spiky, ["x"], k=3).trim(test_df), "x") == [
        -1.5,
        -1,
        7,
        7.5,
        None,
    ]


def test_upper_summary_lists_only_columns_with_outliers(spiky):
    assert rows(Fences.fit(spiky).upper_summary(spiky)) == [("x", 7, 1, 1)]
    assert rows(Fences.fit(spiky, ["flat"]).upper_summary(spiky)) == []


def test_iqr_bounds_by_group_include_all_null_groups(spiky):
    zoned_df = spiky.selectExpr(
        "*", "CASE WHEN id <= 5 THEN 'a' WHEN id = 6 THEN 'b' END AS zone"
    )
    bounds = rows(compute_iqr_bounds_by_group(zoned_df, ["zone"], ["x"], "id"), "zone")
    assert bounds == [("a", "x", 5, -1, 7, 0, 1), ("b", "x", 0, None, None, 0, 0)]


@pytest.mark.parametrize(
    ("open_ended", "below", "above"), [(False, None, None), (True, "low", "high")]
)
def test_value_on_bin_edge_is_assigned_to_lower_bin(spark, open_ended, below, above):
    df = make_df(spark, x=[-0.1, 0.0, 5.0, 5.1, 10.0, 10.1, nan, None])
    binned_df = Bands("x", [0, 5, 10], ["low", "high"], open_ended).transform(df)
    assert values(binned_df, "x_binned") == [
        below,
        "low",
        "low",
        "high",
        "high",
        above,
        None,
        None,
    ]


def test_quantile_binning_handles_constant_and_all_missing_columns(spiky):
    assert Bands.fit(spiky, "x", 2).labels == ["1-3", "3-100"]
    assert set(values(spiky, Bands.fit(spiky, "flat").band())) == {1}
    assert set(values(spiky, Bands.fit(spiky, "void").band())) == {None}


@pytest.mark.parametrize(("edges", "labels"), [([0, 1], ["a", "b"]), ([1, 0], ["a"])])
def test_rejects_invalid_bin_edges_or_labels(edges, labels):
    with pytest.raises(ValueError):
        Bands("x", edges, labels)


@pytest.mark.parametrize(("method", "expected"), [("minmax", 2), ("standard", 3)])
def test_scaler_uses_training_statistics_without_clipping(spark, method, expected):
    train = make_df(
        spark, x=[1.0, 3.0, nan], flat=[0.1, 0.1, 0.1], void=[nan] * 3
    ).repartition(3)
    test = make_df(spark, x=[5.0, nan], flat=[9.0, None], void=[1.0, 1.0])
    assert rows(Scaler.fit(train, train.columns, method).transform(test)) == [
        (expected, 0, None),
        (None, None, None),
    ]


def test_unseen_and_missing_values_encode_as_all_false(spark):
    encoder = Indicators.fit(
        make_df(spark, kind=["b", "a", None], baths=[10.0, 2.5, nan]), ["kind", "baths"]
    )
    encoded_df = encoder.transform(
        make_df(spark, id=[1, 2, 3], kind=["b", "c", None], baths=[2.5, nan, 10.0])
    )
    assert encoded_df.columns == ["id", "kind_a", "kind_b", "baths_2_5", "baths_10_0"]
    assert rows(encoded_df) == [
        (1, False, True, True, False),
        (2, False, False, False, False),
        (3, False, False, False, True),
    ]


def test_categories_differing_in_case_or_punctuation_get_distinct_columns(spark):
    df = make_df(spark, code=["a b", "a.b", "A b", "", "it's ${x}"])
    encoded_df = Indicators.fit(df, ["code"]).transform(df)
    assert len({name.lower() for name in encoded_df.columns}) == 5
    assert sorted(row.index(True) for row in rows(encoded_df)) == [0, 1, 2, 3, 4]


def test_rejects_too_many_categories_and_column_name_collisions(spark):
    df = make_df(spark, code=[1, 2, 3], code_2=[0, 0, 0])
    with pytest.raises(ValueError, match="over 2 levels"):
        Indicators.fit(df, ["code"], max_indicators=2)
    with pytest.raises(ValueError, match="code_2"):
        Indicators.fit(df, ["code"]).transform(df)


def test_sparse_vectors_match_boolean_columns(spark):
    df = make_df(
        spark, id=[1, 2, 3], size=[10.0, 9.5, nan], void=[nan] * 3, code=["", None, "B"]
    )
    cols = ["size", "void", "code"]
    index_df = build_indicator_index(df, cols)
    assert rows(index_df, "indicator") == [
        (0, "size", "9.5"),
        (1, "size", "10.0"),
        (2, "code", ""),
        (3, "code", "B"),
    ]
    vectors = values(
        encode_sparse(df, cols, index_df, "id").orderBy("id"), "indicators"
    )
    assert [tuple(vector.toArray()) for vector in vectors] == rows(
        Indicators.fit(df, cols).transform(df).drop("id")
    )
