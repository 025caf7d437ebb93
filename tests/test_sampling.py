"""Tests for dataset splits, sampling and row numbering."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import desc

from parcelwise.operators import sampling
from parcelwise.operators.ordering import add_row_numbers
from parcelwise.session import overriding
from tests import brute_force
from tests.helpers import make_df, rows


def expected_split_sizes(row_count: int) -> Counter:
    test_size = -(-row_count // 5)
    validation_size = -(-3 * (row_count - test_size) // 10)
    return Counter(
        test=test_size,
        validate=validation_size,
        train=row_count - test_size - validation_size,
    )


def test_split_is_assigned_by_key_hash(spark):
    keys = list(range(-50, 500))
    expected = [(key, brute_force.split_of(key, seed=7)) for key in keys]
    assert rows(
        sampling.split_by_key(make_df(spark, key=[*keys, None]), "key", seed=7)
    ) == [*expected, (None, None)]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 13, 50, 20_011])
def test_exact_split_sizes(spark, count):
    assert Counter(
        split for _, split in rows(sampling.split_exactly(spark.range(count), "id"))
    ) == expected_split_sizes(count)


def test_exact_split_sizes_with_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        sampling, "_uniform", lambda seed, key: f"pmod(hash({key}), 3) / 3"
    )
    assert Counter(
        split for _, split in rows(sampling.split_exactly(spark.range(101), "id"))
    ) == expected_split_sizes(101)


def test_exact_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(1000)
    assignments = rows(sampling.split_exactly(df, "id"), "id")
    assert assignments == rows(sampling.split_exactly(df.repartition(7), "id"), "id")
    assert assignments != rows(sampling.split_exactly(df, "id", seed=1), "id")


@pytest.mark.parametrize("column", ["transactionid", "logerror"])
def test_exact_split_proportions_hold_across_deciles(result_of, column):
    sales = result_of("exact_size_split").merge(
        result_of("parse_date"), on="transactionid"
    )
    assert Counter(sales["split_name"]) == expected_split_sizes(len(sales))
    for _, decile in sales.groupby(pd.qcut(sales[column], 10), observed=True):
        for split, ratio in {"test": 0.2, "validate": 0.24, "train": 0.56}.items():
            assert abs((decile["split_name"] == split).mean() - ratio) < 5 * math.sqrt(
                ratio * (1 - ratio) / len(decile)
            )


def test_oversized_sample_returns_all_rows_including_duplicates(spark):
    sample = rows(
        sampling.draw_rows(
            make_df(spark, a=[1, 1, 1, None, 2], b=[None, None, None, 1, 2]), 10
        )
    )
    assert [row[0] for row in sample] == [1, 2, 3, 4, 5]
    assert Counter(row[1:] for row in sample) == {(1, None): 3, (None, 1): 1, (2, 2): 1}


def test_duplicates_are_sampled_proportionally_regardless_of_partitioning(spark):
    df = spark.range(90_000).selectExpr("IF(id % 3 = 0, -1, id) AS value")
    sample = rows(sampling.draw_rows(df, 900))
    assert abs(sum(value == -1 for _, value in sample) - 300) < 4 * math.sqrt(
        900 * 2 / 9
    )
    assert sample == rows(sampling.draw_rows(df.repartition(5), 900))
    assert sample[:100] == rows(sampling.draw_rows(df, 100))


def test_plot_samples_are_subsets_of_melted_residuals(result_of):
    def count_row_occurrences(df):
        return Counter(
            df[result_of("melt_residuals").columns].astype(str).itertuples(index=False)
        )

    for name, size in {"residuals": 100, "predictions": 300}.items():
        sample = result_of("sample_rows").query(f"sample_name == '{name}'")
        assert sorted(sample["draw_number"]) == list(range(1, size + 1))
        assert sample["cols"].nunique() == 5
        assert count_row_occurrences(sample) <= count_row_occurrences(
            result_of("melt_residuals")
        )


def test_rows_are_numbered_without_gaps_across_partitions(spark):
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_row_numbers(spark.range(5000).repartition(3), desc("id"))
    assert numbered_df.rdd.getNumPartitions() == 8
    assert rows(numbered_df, "position") == [
        (5000 - position, position) for position in range(1, 5001)
    ]
