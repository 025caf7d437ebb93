"""Tests for exact and approximate quantiles, both global and per group."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelwise.operators import group_quantiles as grouped
from parcelwise.operators.quantiles import (
    Quantiles,
    compute_quantiles,
    compute_order_statistics,
)
from parcelwise.operators.rank_sketch import RANK_ERROR, RankSketch
from parcelwise.sources.tables import PARCEL_MEASURES
from tests.helpers import make_df, rows

PROBABILITIES = (0, 0.25, 0.5, 0.9, 1)
NUM_ROWS = 30_001


@pytest.fixture(scope="module")
def samples() -> dict[str, np.ndarray]:
    """Return sample distributions that require anywhere from one refinement pass to the maximum."""
    rng = np.random.default_rng(1)
    return {
        "normal": rng.normal(size=NUM_ROWS),
        "heavy_tail": rng.standard_cauchy(NUM_ROWS) ** 3,
        "few_values": rng.integers(0, 4, NUM_ROWS).astype(float),
        "hot_value": np.where(rng.random(NUM_ROWS) < 0.4, 0.3, rng.random(NUM_ROWS)),
        "narrow": -1.18e8 + rng.random(NUM_ROWS),
        "last_bits": 1 + rng.integers(0, 1500, NUM_ROWS) * 2.0**-52,
    }


def test_quartiles_interpolate_and_skip_missing_values(spark):
    df = make_df(
        spark, a=[4.0, 1.0, None, 3.0, nan, 2.0], whole=[7] * 6, void=[nan] * 6
    )
    assert compute_quantiles(df, df.columns) == {
        "a": Quantiles(4, (1.75, 2.5, 3.25)),
        "whole": Quantiles(6, (7, 7, 7)),
        "void": Quantiles(0, (None, None, None)),
    }


def test_exact_quantiles_match_numpy(spark, samples):
    actual = compute_quantiles(
        make_df(spark, **samples).repartition(5), list(samples), PROBABILITIES
    )
    for name, values in samples.items():
        assert actual[name] == Quantiles(
            NUM_ROWS, tuple(np.quantile(values, PROBABILITIES))
        ), name


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(values=st.lists(st.floats(allow_nan=False), min_size=1, max_size=60))
def test_order_statistics_match_sorted_values_for_arbitrary_doubles(spark, values):
    values = [*values, 5e-324, 1e-320, 2.0**960, 1.7e308, -inf]
    actual = compute_order_statistics(make_df(spark, value=values), ["value"], range)[
        "value"
    ].found
    assert [actual[rank] for rank in range(len(values))] == sorted(values)


def test_approx_quantiles_are_within_rank_error_tolerance(spark, samples):
    df = make_df(spark, **samples, void=[nan] * NUM_ROWS).repartition(16)
    actual = compute_quantiles(df, df.columns, exact=False)
    assert actual.pop("void") == Quantiles(0, (None, None, None))
    for name, values in samples.items():
        for p, estimate in zip((0.25, 0.5, 0.75), actual[name].values):
            assert (values < estimate).mean() <= p + 0.001 and (
                values <= estimate
            ).mean() >= p - 0.001


def test_approx_quantiles_scan_input_once(spark, samples):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = make_df(spark, **samples)
    compute_quantiles(df.mapInArrow(count_rows, df.schema), df.columns, exact=False)
    assert rows_read.value == NUM_ROWS
    assert compute_quantiles(df.limit(0), ["narrow"], [0.5], exact=False) == {
        "narrow": Quantiles(0, (None,))
    }


@pytest.mark.parametrize(
    "arranged",
    [np.sort, np.random.default_rng(3).permutation],
    ids=["sorted", "shuffled"],
)
def test_sketch_error_bound_holds_across_four_level_merge_tree(arranged):
    size = 1_000_003
    sketches = [
        RankSketch.of(chunk)
        for chunk in np.array_split(arranged(np.arange(size, dtype=float)), 27)
    ]
    while len(sketches) > 1:
        sketches = [
            RankSketch.merged(sketches[start : start + 3])
            for start in range(0, len(sketches), 3)
        ]
    (merged_sketch,) = sketches
    assert (
        merged_sketch.total,
        merged_sketch.value_at(0),
        merged_sketch.value_at(size - 1),
    ) == (size, 0, size - 1)
    assert (
        max(abs(merged_sketch.value_at(rank) - rank) for rank in range(0, size, 97))
        <= RANK_ERROR * size
    )


def test_rejects_probabilities_outside_0_to_1(spark):
    with pytest.raises(ValueError):
        compute_quantiles(make_df(spark, a=[1.0]), ["a"], [25])


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_group_quantiles_match_numpy(spark, samples, monkeypatch, broadcast_limit):
    monkeypatch.setattr(grouped, "MAX_BROADCAST_ROWS", broadcast_limit)
    groups = {
        **samples,
        None: samples["narrow"][:50],
        "one": np.array([3.0]),
        "two": np.array([1.0, 1.0001]),
    }
    keys = [key for key, values in groups.items() for _ in values]
    df = make_df(
        spark, key=[*keys, "void"], value=np.concatenate([*groups.values(), [nan]])
    ).repartition(5)
    probabilities_by_name = {str(p): p for p in PROBABILITIES}
    actual = {
        key: stats
        for key, *stats in rows(
            grouped.group_quantiles(df, ["key"], "value", probabilities_by_name)
        )
    }
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        assert actual[key] == pytest.approx(
            [len(values), *np.quantile(values, PROBABILITIES)], rel=3e-16, abs=0
        ), key


def test_group_quantiles_treat_weights_as_frequencies(spark):
    rng = np.random.default_rng(2)
    values = 100 + rng.random(500)
    weights = rng.integers(0, 9, 500)
    df = make_df(spark, key=[1] * 500, value=values, times=weights)
    median_df = grouped.group_quantiles(
        df, ["key"], "value", {"median": 0.5}, weight="times"
    )
    assert rows(median_df) == [
        (1, weights.sum(), np.median(np.repeat(values, weights)))
    ]


@pytest.mark.parametrize("job", ["approx_quantiles", "approx_iqr_bounds"])
def test_approx_parcel_quartiles_are_within_rank_error_tolerance(
    result_of, source_dir, job
):
    parcels = pd.read_parquet(f"{source_dir}/properties_2017.parquet")
    assert result_of(job)["column_name"].tolist() == list(PARCEL_MEASURES)
    for row in result_of(job).to_dict("records"):
        values = parcels[row["column_name"]].dropna()
        assert row["value_count"] == len(values)
        for name in row.keys() & {"q1", "median", "q3"}:
            probability = {"q1": 0.25, "median": 0.5, "q3": 0.75}[name]
            assert (values < row[name]).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= row[name]).sum() >= (probability - 0.001) * len(
                values
            ) - 1


def test_approx_iqr_bounds_report_exact_outlier_counts(result_of, source_dir):
    parcels = pd.read_parquet(f"{source_dir}/properties_2017.parquet")[
        list(PARCEL_MEASURES)
    ]
    report = result_of("approx_iqr_bounds").set_index("column_name")
    margin = 1.5 * (report["q3"] - report["q1"])
    assert report["lower_bound"].equals(report["q1"] - margin) and report[
        "upper_bound"
    ].equals(report["q3"] + margin)
    assert (
        report["lower_outliers"].tolist()
        == (parcels < report["lower_bound"]).sum().tolist()
    )
    assert (
        report["upper_outliers"].tolist()
        == (parcels > report["upper_bound"]).sum().tolist()
    )
