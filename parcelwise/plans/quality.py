"""Jobs that profile the parcel table and handle its missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from parcelwise.models.imputation import ChainedImputer
from parcelwise.operators.columns import nan_to_null
from parcelwise.operators.layout import repartition_if_small
from parcelwise.operators.missing import (
    null_counts,
    drop_sparse_by_count,
    drop_sparse_by_fraction,
    count_present_sql,
)
from parcelwise.operators.neighbours import nearest_neighbour_fills
from parcelwise.operators.ordering import add_report_row_numbers
from parcelwise.operators.quantiles import compute_quantiles
from parcelwise.operators.statistics import sorted_value_counts
from parcelwise.sources.literals import create_small_df
from parcelwise.sources.tables import PARCEL_MEASURES, PARCELS, read_table
from parcelwise.sources.workspace import Workspace, materialize
from parcelwise.study.extract import Sources, build_extract
from parcelwise.study.settings import PARCEL_ID, SALE_ID

# Numeric columns that predict each other well enough for regression imputation.
RELATED_MEASURES = (
    "taxvaluedollarcnt",
    "bathroomcnt",
    "bedroomcnt",
    "calculatedfinishedsquarefeet",
    "latitude",
    "longitude",
    "lotsizesquarefeet",
    "yearbuilt",
)

# Numeric columns whose values are similar across neighbouring parcels.
LOCAL_MEASURES = ("lotsizesquarefeet", "yearbuilt", "taxvaluedollarcnt")

# Columns that are redundant with the assessed value.
VALUE_COMPONENTS = ("landtaxvaluedollarcnt", "structuretaxvaluedollarcnt", "taxamount")


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each parcel column's count and fraction of missing values, ranked by descending null count."""
    return add_report_row_numbers(
        null_counts(read_table(spark, source_dir, PARCELS)),
        desc("null_count"),
        "column_name",
    )


def prune_by_fraction(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    per_column: float = 0.8,
    per_row: float = 0.75,
) -> DataFrame:
    """Drop parcel columns, then rows, below the required non-null fraction, and write the result."""
    pruned = drop_sparse_by_fraction(
        nan_to_null(read_table(spark, source_dir, PARCELS)), per_column, per_row
    )
    stored = Workspace(spark, output_dir).write(
        "pruned_parcels", repartition_if_small(pruned)
    )
    return _summarize_pruned_rows(stored, PARCEL_ID, pruned.columns)


def prune_by_count(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    per_column: float = 0.5,
    per_row: float = 0.75,
) -> DataFrame:
    """Drop sparse parcel columns, then rows, rounding required non-null fractions to counts, and write the result."""
    pruned = drop_sparse_by_count(
        nan_to_null(read_table(spark, source_dir, PARCELS)), per_column, per_row
    )
    stored = Workspace(spark, output_dir).write(
        "pruned_parcels", repartition_if_small(pruned)
    )
    return _summarize_pruned_rows(stored, PARCEL_ID, pruned.columns)


def prepare_table(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    per_column: float = 0.5,
    per_row: float = 0.75,
    remove: Sequence[str] = VALUE_COMPONENTS,
) -> DataFrame:
    """Write the extract after dropping the assessed value components and any sparse columns and rows."""
    extract = materialize(build_extract(Sources.read(spark, source_dir)))
    pruned = drop_sparse_by_count(
        extract, per_column, per_row, remove, row_id=[SALE_ID]
    )
    stored = Workspace(spark, output_dir).write("pruned_extract", pruned)
    return _summarize_pruned_rows(stored, SALE_ID, pruned.drop(SALE_ID).columns)


def _summarize_pruned_rows(
    pruned: DataFrame, row_id: str, columns: Sequence[str]
) -> DataFrame:
    non_null_count = expr(f"{count_present_sql(pruned, columns)} AS filled_count")
    return pruned.select(
        row_id, non_null_count, lit(",".join(sorted(columns))).alias("kept_columns")
    )


def distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the distinct zoning descriptions in sorted order, with their parcel counts."""
    return sorted_value_counts(
        read_table(spark, source_dir, PARCELS, ["propertyzoningdesc"]),
        "propertyzoningdesc",
    )


def quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the exact quartiles and median of every parcel measure."""
    return _build_quartile_table(spark, source_dir, exact=True)


def approx_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the quartiles and median of every parcel measure, with a relative rank error of at most 0.001."""
    return _build_quartile_table(spark, source_dir, exact=False)


def _build_quartile_table(
    spark: SparkSession, source_dir: str, exact: bool
) -> DataFrame:
    quartiles = compute_quantiles(
        read_table(spark, source_dir, PARCELS), PARCEL_MEASURES, exact=exact
    )
    rows = [(name, stats.count, *stats.values) for name, stats in quartiles.items()]
    return create_small_df(
        spark,
        rows,
        "column_name string, value_count bigint, q1 double, median double, q3 double",
    )


def iterative_impute(
    spark: SparkSession, source_dir: str, columns: Sequence[str] = RELATED_MEASURES
) -> DataFrame:
    """Impute missing values for all parcels by iteratively regressing each incomplete column on the others."""
    parcels = read_table(spark, source_dir, PARCELS, [PARCEL_ID, *columns])
    return ChainedImputer.fit(parcels, columns).transform(nan_to_null(parcels))


def knn_impute(
    spark: SparkSession,
    source_dir: str,
    columns: Sequence[str] = LOCAL_MEASURES,
    k: int = 5,
) -> DataFrame:
    """Impute missing lot size, year built and assessed value from the ``k`` nearest parcels with observed values."""
    parcels = read_table(spark, source_dir, PARCELS)
    return nearest_neighbour_fills(
        parcels, PARCEL_ID, ["latitude", "longitude"], columns, k
    )
