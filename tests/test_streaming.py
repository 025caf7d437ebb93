"""Tests for the snapshot table and streaming queries with out-of-order data, duplicates and restarts."""

from __future__ import annotations

import os
import shutil
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from parcelwise.plans import streams
from parcelwise.sources.tables import SALES, SCORES, SourceError
from parcelwise.sources.versions import VersionedTable
from parcelwise.streaming.control import read_file_stream
from parcelwise.streaming.scores import track_model_errors
from parcelwise.study.sales import HOME_MEASURES
from parcelwise.study.snapshot import SnapshotTable
from tests.helpers import copy_sources, make_df, rows, to_pandas

STREAMED_TABLES = {
    streams.stream_latest_snapshot: SALES,
    streams.stream_monthly_error: SALES,
    streams.stream_score_sales: SALES,
    streams.stream_model_errors: SCORES,
}

# Rows are (sale ID, parcel ID, date). Parcel 1 is resold twice on one day, parcel 2 after the cutoff, parcel 3 never.
LOADS = [
    [(1, 1, date(2017, 1, 1)), (2, 2, date(2017, 1, 1)), (3, 3, date(2017, 12, 31))],
    [(4, 1, date(2017, 6, 1)), (5, 2, date(2018, 1, 1)), (6, 3, None)],
    [(7, 1, date(2017, 6, 1)), (8, 2, date(2017, 9, 1)), (9, 3, date(2017, 2, 1))],
]


@pytest.mark.parametrize("rewrite_share", [0, 100])
@pytest.mark.parametrize("order", [(0, 1, 2, 2), (2, 1, 1, 0)])
def test_snapshot_is_independent_of_batch_order_replays_and_compaction(
    spark, tmp_path, order, rewrite_share
):
    for batch_index in order:
        sale_ids, parcel_ids, sale_dates = zip(*LOADS[batch_index])
        table = SnapshotTable(spark, tmp_path, rewrite_share)
        table.upsert(
            make_df(
                spark,
                transactionid=sale_ids,
                parcelid=parcel_ids,
                transactiondate=sale_dates,
            )
        )
    assert len(list(tmp_path.glob("base/v*"))) == (1 if rewrite_share else 4)
    assert rows(table.read().select("transactionid"), "transactionid") == [
        (3,),
        (4,),
        (7,),
    ]
    table.rewrite()
    assert (
        spark.read.parquet(f"{max(tmp_path.glob('base/v*'))}/retired=false").count()
        == 3
    )


def test_resume_raises_when_single_file_source_has_changed(spark, tiny_dir, tmp_path):
    streams.stream_monthly_error(
        spark, copy_sources(tiny_dir, tmp_path / "source"), tmp_path / "output"
    )
    source_dir = copy_sources(
        tiny_dir, tmp_path / "source", predictions_2017=lambda sales: sales[1:]
    )
    with pytest.raises(SourceError, match="has changed"):
        streams.stream_monthly_error(spark, source_dir, tmp_path / "output")


@pytest.mark.parametrize(("asked", "stores"), [(None, 8), (3, 3)])
def test_state_partition_count_is_set_by_caller_not_first_batch(
    spark, tiny_dir, tmp_path, asked, stores
):
    streams.stream_model_errors(spark, tiny_dir, tmp_path, state_partitions=asked)
    assert len(list(tmp_path.glob("progress/state/0/[0-9]"))) == stores


def test_scores_are_deduplicated_across_restarts(spark, tmp_path):
    totals_table = VersionedTable(spark, tmp_path / "totals")
    original_conf = spark.conf.getAll
    for ids in ([1, 1, 2], [2, 3]):
        batch_df = make_df(spark, score_id=ids).selectExpr(
            "*", "'train' AS split_name", "score_id AS y", "0 AS m"
        )
        batch_df.write.mode("append").parquet(str(tmp_path / "inbox"))
        stream_df = read_file_stream(spark, tmp_path / "inbox", batch_df)
        track_model_errors(
            stream_df, "y", ["m"], totals_table, tmp_path / "progress"
        ).awaitTermination()
    assert rows(totals_table.read().select("score_count", "mean_residual")) == [
        (3, 2.0)
    ]
    assert spark.conf.getAll == original_conf


def test_saved_regression_scores_each_sale_exactly_once(
    spark, source_dir, tmp_path, result_of
):
    streams.stream_score_sales(spark, source_dir, tmp_path)
    # Delete the last checkpoint commit so the query treats that micro-batch as incomplete and replays it.
    for filename in ("2", ".2.crc"):
        (tmp_path / "progress" / "commits" / filename).unlink()
    scores = to_pandas(
        streams.stream_score_sales(spark, source_dir, tmp_path)
    ).set_index("transactionid")
    assert sorted(scores.index) == sorted(result_of("parse_date")["transactionid"])

    terms = result_of("linear_regression").set_index("term")["coefficient"]
    sales = result_of("inner_join").set_index("transactionid").reindex(scores.index)
    expected = (
        terms["intercept"] + sales[list(HOME_MEASURES)] @ terms[list(HOME_MEASURES)]
    )
    np.testing.assert_allclose(scores["prediction"], expected, atol=1e-12)
    np.testing.assert_allclose(
        scores["residual"], sales["logerror"] - expected, atol=1e-12
    )
