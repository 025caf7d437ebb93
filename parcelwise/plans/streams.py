"""Jobs that run streaming queries over a source table until all available data is processed.

Each job resumes from its checkpoint when rerun with the same ``output_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelwise.models.regression import Design, Regression
from parcelwise.operators.columns import select_columns
from parcelwise.operators.sampling import SPLIT_COLUMN, TRAIN, filter_splits
from parcelwise.plans.scorecards import ACTUAL
from parcelwise.sources.tables import LOGGED_MODELS, PARCELS, SALES, SCORES, read_table
from parcelwise.sources.workspace import Workspace, materialize
from parcelwise.streaming.control import stream_table
from parcelwise.streaming.sales import (
    maintain_snapshot,
    monitor_monthly_error,
    score_sales,
)
from parcelwise.streaming.scores import track_model_errors
from parcelwise.study.extract import Sources, filter_single_family_parcels
from parcelwise.study.sales import HOME_MEASURES, read_measured_sales
from parcelwise.study.settings import PARCEL_ID, SALE_DATE, SALE_ID, TARGET
from parcelwise.study.snapshot import SnapshotTable


def stream_latest_snapshot(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update a snapshot table of each single-family parcel's latest sales."""
    workspace = Workspace(spark, output_dir)
    sources = Sources.read(spark, source_dir, lookups=["propertylandusetype"])
    parcels = select_columns(
        filter_single_family_parcels(sources), [PARCEL_ID, "taxvaluedollarcnt"]
    )
    table = SnapshotTable(spark, workspace.path("snapshot"))
    sales_stream = stream_table(spark, source_dir, SALES, workspace.table("inbox"))
    maintain_snapshot(
        sales_stream, parcels, table, workspace.path("progress")
    ).awaitTermination()
    return select_columns(
        table.read(), [SALE_ID, PARCEL_ID, SALE_DATE, TARGET, "taxvaluedollarcnt"]
    )


def stream_monthly_error(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the error by sale month and county, without dropping late-arriving sales."""
    workspace = Workspace(spark, output_dir)
    parcels = read_table(spark, source_dir, PARCELS, [PARCEL_ID, "fips"])
    totals = workspace.table("monthly_error")
    sales_stream = stream_table(spark, source_dir, SALES, workspace.table("inbox"))
    monitor_monthly_error(
        sales_stream, parcels, totals, workspace.path("progress")
    ).awaitTermination()
    return select_columns(
        totals.read(),
        ["month_start", "county", "sale_count", "mean_logerror", "rms_logerror"],
    )


def stream_score_sales(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming sales with the saved linear regression, appending each predicted error exactly once."""
    workspace = Workspace(spark, output_dir)

    def fit_model() -> Regression:
        train_df = materialize(
            filter_splits(read_measured_sales(spark, source_dir), TRAIN)
        )
        return (
            Design.measure(train_df, HOME_MEASURES, TARGET).unscaled().least_squares()
        )

    model = Regression.load_or_fit(spark, workspace.path("model"), fit_model)
    parcels = read_table(spark, source_dir, PARCELS, [PARCEL_ID, *HOME_MEASURES])
    scores = workspace.table("scores")
    sales_stream = stream_table(spark, source_dir, SALES, workspace.table("inbox"))
    score_sales(
        sales_stream, parcels, model, scores, workspace.path("progress")
    ).awaitTermination()
    return scores.read_all()


def stream_model_errors(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Track each model's error per split over the deduplicated stream of logged scores."""
    workspace = Workspace(spark, output_dir)
    totals = workspace.table("model_errors")
    checkpoint_dir = workspace.path("progress")
    scores_stream = stream_table(spark, source_dir, SCORES, workspace.table("inbox"))
    query = track_model_errors(
        scores_stream,
        ACTUAL,
        LOGGED_MODELS,
        totals,
        checkpoint_dir,
        state_partitions=state_partitions,
    )
    query.awaitTermination()
    return select_columns(
        totals.read(), ["model", SPLIT_COLUMN, "score_count", "mean_residual", "rmse"]
    )
