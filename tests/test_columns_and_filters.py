"""Tests for column selection, row filters and dropping sparse rows and columns."""

from __future__ import annotations

from math import nan

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from parcelwise.operators import columns, filters, missing
from tests.helpers import make_df, physical_plan, rows


def test_rejects_unknown_column_names(spark):
    df = make_df(spark, a=[1])
    with pytest.raises(ValueError, match="b, c"):
        columns.without_columns(df, ["a", "b", "c"])
    with pytest.raises(ValueError, match="b"):
        columns.select_renamed(df, {"b": "x"})


def test_escapes_special_characters_in_column_names(spark):
    df = make_df(
        spark, **{"a.b": [nan, 1.0], "c `d`": ["x", None], "flag": [True, False]}
    )
    assert columns.numeric_column_names(df) == ["a.b"]
    assert rows(columns.without_columns(columns.nan_to_null(df), ["flag"])) == [
        (None, "x"),
        (1.0, None),
    ]
    assert rows(missing.null_counts(df), "column_name") == [
        ("a.b", 2, 1, 0.5),
        ("c `d`", 2, 1, 0.5),
        ("flag", 2, 0, 0),
    ]


def test_minimum_filter_drops_missing_values_and_range_filter_keeps_them(spark):
    df = make_df(spark, id=[1, 2, 3, 4, 5, 6], area=[None, nan, 49.0, 50.0, 60.0, 61.0])
    assert rows(filters.filter_at_least(df, "area", 50).select("id")) == [
        (4,),
        (5,),
        (6,),
    ]
    assert rows(filters.filter_in_range(df, {"area": (50, 60)}).select("id")) == [
        (1,),
        (2,),
        (4,),
        (5,),
    ]


def test_minimum_filter_is_pushed_down_to_parquet_scan(spark, tiny_dir):
    parcels_df = spark.read.parquet(f"{tiny_dir}/properties_2017.parquet")
    assert "GreaterThanOrEqual(fips,6100.0)" in physical_plan(
        filters.filter_at_least(parcels_df, "fips", 6100)
    )


def test_sparse_column_thresholds_at_exactly_20_percent_missing(spark):
    df = make_df(spark, full=[""] * 5, gappy=[nan, 1.0, 2.0, 3.0, 4.0])
    assert missing.keep_dense_columns(df, 0.20).columns == ["full", "gappy"]
    assert missing.drop_sparse_by_fraction(df, 0.8, 0.75).columns == ["full"]


@pytest.mark.parametrize(
    ("width", "filled", "by_fraction", "by_count"),
    [(10, 7, 2, 1), (6, 4, 2, 2), (6, 3, 1, 1)],
)
def test_row_thresholds_are_floored_or_rounded_half_even(
    spark, width, filled, by_fraction, by_count
):
    df = make_df(
        spark, **{f"c{i}": [1, 1 if i < filled else None] for i in range(width)}
    )
    assert missing.keep_dense_rows(df, 0.75).count() == by_fraction
    assert missing.drop_sparse_by_count(df).count() == by_count


def test_row_threshold_excludes_removed_columns_and_row_id(spark):
    df = make_df(spark, id=[1, 2], gone=[1, 1], a=[1, None])
    pruned_df = missing.drop_sparse_by_count(
        df, per_row=0.6, remove=["gone"], row_id=["id"]
    )
    assert (pruned_df.columns, rows(pruned_df)) == (["id", "a"], [(1, 1)])


def test_counts_collected_during_materialization_match_direct_counts(spark):
    df = make_df(spark, id=[1, 2, 3], a=[1.0, nan, None]).repartition(3)
    materialized_df, counts = missing.ValueCounts.while_storing(df, exclude=["id"])
    assert (
        counts
        == missing.ValueCounts.of(materialized_df, exclude=["id"])
        == missing.ValueCounts(3, {"a": 1})
    )


def test_null_fraction_is_null_for_empty_table(spark):
    assert rows(missing.null_counts(make_df(spark, a=[1]).limit(0))) == [
        ("a", 0, 0, None)
    ]


def test_drops_sparse_parcel_columns(result_of, source_dir):
    pdf = pd.read_parquet(f"{source_dir}/properties_2017.parquet")
    expected = pdf.loc[:, pdf.isna().sum() <= len(pdf) / 5].sort_values(
        "parcelid", ignore_index=True
    )
    pd.testing.assert_frame_equal(
        result_of("drop_sparse_columns").sort_values("parcelid", ignore_index=True),
        expected,
    )


def test_range_filter_is_pushed_down_only_when_nan_safe(spark, tmp_path):
    pq.write_table(
        pa.table({"n": [1, 2, 9], "x": [1.0, nan, 2.0]}), tmp_path / "part.parquet"
    )
    result = filters.filter_in_range(
        spark.read.parquet(str(tmp_path)), {"n": (1.5, 3), "x": (5, None)}
    )
    assert rows(result.select("n")) == [(2,)]
    assert (
        "PushedFilters: [Or(IsNull(n),And(GreaterThanOrEqual(n,1),LessThanOrEqual(n,3)))]"
        in physical_plan(result)
    )
