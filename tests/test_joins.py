"""Tests for skewed joins, lookups and selecting the latest rows per key."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from parcelwise.operators import joins
from parcelwise.session import overriding
from tests.helpers import make_df, physical_plan, rows


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows have key 7 and another third have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def dimension(spark):
    return spark.range(0, 30_000, 7).selectExpr(
        "CAST(id AS int) AS key", "id * 2 AS detail"
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(facts, dimension, how):
    salted_df = joins.join_dimension(facts, dimension, ["key"], "id", how)
    assert rows(salted_df, "id") == rows(facts.join(dimension, "key", how), "id")


@pytest.mark.usefixtures("without_broadcasts")
def test_hot_and_null_keys_are_distributed_across_partitions(spark, facts, dimension):
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.join_dimension(facts, dimension, ["key"], "id", "left")
        sizes = [
            size
            for _, size in rows(
                joined_df.select(spark_partition_id().alias("task"))
                .groupBy("task")
                .count()
            )
        ]
    assert max(sizes) < 2 * sum(sizes) / 8


def test_skips_hot_key_detection_when_join_needs_no_shuffle(facts, dimension):
    assert joins.HotKeys.for_joins(facts, ["key"], dimension).lanes is None


def test_only_hot_keys_get_multiple_salt_buckets(facts):
    assert joins.HotKeys.find(facts, ["id"]).lanes is None
    salted_df = facts.where(f"{joins.HotKeys.find(facts, ['key']).lanes} > 1")
    assert rows(salted_df.select("key").distinct(), "key") == [(None,), (7,)]


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**7, True), (0, False)])
def test_broadcasts_only_tables_under_size_limits(
    monkeypatch, facts, dimension, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    expected = rows(facts.join(dimension, "key", "left").select("id", "detail"), "id")
    enriched_df = joins.add_lookups(facts, {"key": dimension}, "id")
    for joined_df in (
        enriched_df,
        joins.join_aggregate(facts, dimension, ["key"], "id", "left"),
    ):
        assert ("Broadcast" in physical_plan(joined_df)) == is_broadcast
        assert rows(joined_df.select("id", "detail"), "id") == expected


def test_get_latest_rows_keeps_ties_and_ignores_null_keys_and_timestamps(spark):
    df = make_df(
        spark,
        id=[1, 2, 3, 4, 5, 6],
        key=[1, 1, 1, 2, None, 1],
        day=[5, 5, 4, None, 9, None],
    )
    assert rows(joins.get_latest_rows(df, "key", "day", "id", count_as="n"), "id") == [
        (1, 1, 5, 3),
        (2, 1, 5, 3),
    ]


def test_key_match_report(spark):
    source_df = make_df(spark, key=[1, 1, 9, 9, 8, None])
    target_df = make_df(spark, key=[1, 2])
    relationships = {
        "full": (source_df, target_df, "key"),
        "void": (source_df.limit(0), target_df.limit(0), "key"),
    }
    report_df = joins.build_key_match_report(relationships)
    assert rows(report_df, "target_table") == [
        ("full", 6, 1, 2, 3, 2, 1),
        ("void", 0, 0, 0, 0, 0, 0),
    ]
