"""Streaming queries that join sales to the static parcels table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from parcelwise.functions.dates import period_start
from parcelwise.functions.text import recode
from parcelwise.models.regression import Regression
from parcelwise.operators.columns import nan_to_null
from parcelwise.operators.filters import drop_incomplete_rows
from parcelwise.operators.joins import join_incremental
from parcelwise.sources.versions import VersionedTable
from parcelwise.streaming.control import start
from parcelwise.streaming.totals import add_to_totals
from parcelwise.study.extract import filter_valid_date_sales
from parcelwise.study.settings import (
    COUNTY_NAMES,
    PARCEL_ID,
    SALE_DATE,
    SALE_ID,
    TARGET,
)
from parcelwise.study.snapshot import SnapshotTable


def maintain_snapshot(
    sales: DataFrame,
    parcels: DataFrame,
    table: SnapshotTable,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Join each batch of sales to ``parcels`` and upsert the result into ``table``."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(
            nan_to_null(join_incremental(batch_df, parcels, PARCEL_ID, SALE_ID))
        )

    return start(
        sales.sparkSession,
        filter_valid_date_sales(sales).writeStream.foreachBatch(upsert_batch),
        checkpoint_dir,
        interval,
    )


def monitor_monthly_error(
    sales: DataFrame,
    parcels: DataFrame,
    totals: VersionedTable,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the count, mean and root mean square of the error per sale month and county in ``totals``."""
    derived_metrics = {
        "mean_logerror": "error_sum / sale_count",
        "rms_logerror": "sqrt(square_sum / sale_count)",
    }
    county = recode("fips", COUNTY_NAMES, otherwise=lit("Unknown"))

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by parcel to avoid hot keys in the join.
        parcel_totals = batch_df.groupBy(
            period_start(SALE_DATE, "month").alias("month_start"), PARCEL_ID
        ).agg(
            expr("count(*) AS sale_count"),
            expr(f"sum({TARGET}) AS error_sum"),
            expr(f"sum({TARGET} * {TARGET}) AS square_sum"),
        )
        joined = join_incremental(
            parcel_totals,
            parcels.select(PARCEL_ID, "fips"),
            PARCEL_ID,
            "month_start",
            "left",
        )
        increments = joined.withColumn("county", county).drop(PARCEL_ID, "fips")
        add_to_totals(
            totals, batch_id, increments, ["month_start", "county"], derived_metrics
        )

    valid_sales = drop_incomplete_rows(filter_valid_date_sales(sales), [TARGET])
    return start(
        sales.sparkSession,
        valid_sales.writeStream.foreachBatch(update_totals),
        checkpoint_dir,
        interval,
    )


def score_sales(
    sales: DataFrame,
    parcels: DataFrame,
    model: Regression,
    scores: VersionedTable,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each sale's predicted error and residual to ``scores`` exactly once, as one version per batch."""
    predictions = model.transform(parcels).select(PARCEL_ID, "prediction")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not scores.newer_than(batch_id - 1):
            scored = join_incremental(batch_df, predictions, PARCEL_ID, SALE_ID, "left")
            residual = f"{TARGET} - prediction AS residual"
            scores.write(
                scored.selectExpr(SALE_ID, PARCEL_ID, "prediction", residual),
                number=batch_id,
            )

    return start(
        sales.sparkSession,
        nan_to_null(sales).writeStream.foreachBatch(append_batch),
        checkpoint_dir,
        interval,
    )
