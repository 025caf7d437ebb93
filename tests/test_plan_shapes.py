"""Tests that physical plans for large tables avoid unnecessary shuffles and column reads."""

from __future__ import annotations

import re
from datetime import date

import pytest

from parcelwise.operators import joins
from parcelwise.operators.sampling import TRAIN, filter_splits
from parcelwise.plans.catalog import JOBS
from parcelwise.session import overriding
from parcelwise.study.extract import Sources, build_extract
from parcelwise.study.runner import Study
from parcelwise.study.snapshot import SnapshotTable
from tests.helpers import make_df, physical_plan, count_shuffled_rows


@pytest.fixture(autouse=True)
def planned_as_if_large(spark, without_broadcasts):
    with overriding(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    ):
        yield


def extract_shuffle_keys(plan: str) -> list[str]:
    return sorted(
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    )


def test_extract_salts_joins_and_shuffles_each_input_once(spark, awkward_dir):
    plan = physical_plan(build_extract(Sources.read(spark, awkward_dir)))
    assert extract_shuffle_keys(plan) == ["parcelid, _lane"] * 2
    assert plan.count("BroadcastHashJoin") == 9
    assert plan.count("RLIKE") == 1


@pytest.mark.parametrize(
    "name", ["cap_outliers", "exact_size_split", "iterative_impute", "cluster_parcels"]
)
def test_fitted_transforms_avoid_shuffles_and_python_udfs(spark, tiny_dir, name):
    assert not re.search(
        r"\bExchange|Python|Pandas|Arrow", physical_plan(JOBS[name](spark, tiny_dir))
    )


def test_error_by_map_cell_prunes_columns_and_aggregates_before_join(
    spark, awkward_dir
):
    plan = physical_plan(JOBS["error_by_map_cell"](spark, awkward_dir))
    assert sorted(
        schema.count(":") for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ) == [2, 4]
    assert extract_shuffle_keys(plan) == [
        "cell_row, cell_column",
        "parcelid",
        "parcelid",
    ]


def test_small_incremental_join_does_not_shuffle_parcels(spark, source_dir):
    sources = Sources.read(spark, source_dir, lookups=())
    batch_df = sources.sales.where("transactionid % 100 = 0")
    joined_df = joins.join_incremental(
        batch_df,
        sources.parcels.select("parcelid", "fips"),
        "parcelid",
        "transactionid",
        "left",
    )
    assert 0 < count_shuffled_rows(joined_df) <= batch_df.count() == joined_df.count()


def test_large_incremental_join_distributes_new_hot_key_across_partitions(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    batch_df = spark.range(4000).selectExpr(
        "id AS transactionid", "IF(id < 3000, 7, id) AS parcelid"
    )
    joined_df = joins.join_incremental(
        batch_df,
        Sources.read(spark, tiny_dir).parcels,
        "parcelid",
        "transactionid",
        "left",
    )
    sizes = [
        size
        for _, size in joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(sizes) == 4000 and max(sizes) < 1500


def test_small_upsert_does_not_shuffle_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path)
    first_date, *later_dates = date(2017, 1, 1), date(2017, 2, 1), date(2018, 1, 1)
    table.upsert(
        make_df(
            spark,
            transactionid=range(9000),
            parcelid=range(9000),
            transactiondate=[first_date] * 9000,
        )
    )
    table.upsert(
        make_df(
            spark, transactionid=[-1, -2], parcelid=[1, 2], transactiondate=later_dates
        )
    )
    assert 0 < count_shuffled_rows(table.read()) < 30
    assert {row.transactionid for row in table.read().collect()} == {
        -1,
        0,
        *range(3, 9000),
    }


def test_training_split_scan_prunes_partitions_and_columns(spark, tiny_dir):
    plan = physical_plan(
        filter_splits(Study(spark, tiny_dir, store=()).filled, TRAIN).select("home_age")
    )
    assert re.search(
        r"PartitionFilters: \[.*split_name#\d+ = train.*ReadSchema: struct<home_age:\w+>",
        plan,
    )
