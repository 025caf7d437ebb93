"""Jobs that detect and handle outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelwise.functions.expressions import number
from parcelwise.operators.columns import nan_to_null
from parcelwise.operators.outliers import (
    DEFAULT_IQR_MULTIPLIER,
    Fences,
    compute_iqr_bounds_by_group,
)
from parcelwise.sources.tables import (
    PARCEL_DOUBLES,
    PARCEL_MEASURES,
    PARCELS,
    SALES,
    read_table,
)
from parcelwise.study.settings import PARCEL_ID, SALE_ID, TARGET

# Measures whose typical values depend on the local market.
MARKET_MEASURES = (
    "taxvaluedollarcnt",
    "calculatedfinishedsquarefeet",
    "lotsizesquarefeet",
)

# Trimming drops a parcel if it is an outlier in any of these measures.
TRIMMED_MEASURES = (
    "taxvaluedollarcnt",
    "bedroomcnt",
    "bathroomcnt",
    "calculatedfinishedsquarefeet",
    "lotsizesquarefeet",
    "yearbuilt",
)


def iqr_bounds(
    spark: SparkSession, source_dir: str, k: float = DEFAULT_IQR_MULTIPLIER
) -> DataFrame:
    """Report each parcel measure's IQR and bounds, rounded to five decimals, with lower and upper outlier counts."""
    measures = read_table(spark, source_dir, PARCELS, PARCEL_MEASURES)
    report = Fences.fit(measures, k=k).report(measures)
    return report.selectExpr(
        "column_name",
        "column_type",
        "bround(q3 - q1, 5) AS iqr",
        "bround(lower_bound, 5) AS lower_bound",
        "lower_outliers",
        "bround(upper_bound, 5) AS upper_bound",
        "upper_outliers",
    )


def approx_iqr_bounds(
    spark: SparkSession, source_dir: str, k: float = DEFAULT_IQR_MULTIPLIER
) -> DataFrame:
    """Report each parcel measure's IQR bounds from approximate quartiles, with exact counts of values outside them."""
    measures = read_table(spark, source_dir, PARCELS, PARCEL_MEASURES)
    return Fences.fit(measures, k=k, exact=False).report(measures).drop("column_type")


def iqr_bounds_by_zip(
    spark: SparkSession, source_dir: str, k: float = DEFAULT_IQR_MULTIPLIER
) -> DataFrame:
    """Compute IQR bounds per ZIP code, so that homes are compared with their local market."""
    return compute_iqr_bounds_by_group(
        read_table(spark, source_dir, PARCELS),
        ["regionidzip"],
        MARKET_MEASURES,
        PARCEL_ID,
        k=k,
    )


def upper_outlier_summary(
    spark: SparkSession, source_dir: str, k: float = DEFAULT_IQR_MULTIPLIER
) -> DataFrame:
    """List the parcel columns that have upper outliers, in descending order of outlier count."""
    numeric_df = read_table(spark, source_dir, PARCELS, PARCEL_DOUBLES)
    return Fences.fit(numeric_df, k=k).upper_summary(numeric_df)


def cap_outliers(
    spark: SparkSession, source_dir: str, k: float = DEFAULT_IQR_MULTIPLIER
) -> DataFrame:
    """Clamp every parcel measure to its IQR bounds instead of dropping rows."""
    parcels = read_table(spark, source_dir, PARCELS, [PARCEL_ID, *PARCEL_MEASURES])
    return Fences.fit(parcels, exclude=[PARCEL_ID], k=k).cap(parcels)


def upper_excess(
    spark: SparkSession, source_dir: str, k: float = DEFAULT_IQR_MULTIPLIER
) -> DataFrame:
    """Compute how far each sale's error exceeds the upper IQR bound."""
    sales = nan_to_null(read_table(spark, source_dir, SALES, [SALE_ID, TARGET]))
    bounds = Fences.fit(sales, [TARGET], k=k)
    upper_bound = f"{number(bounds.by_column[TARGET].upper)} AS upper_bound"
    return bounds.add_upper_excess(sales).selectExpr(
        SALE_ID, TARGET, upper_bound, f"{TARGET}_outliers_upper AS excess"
    )


def upper_excess_columns(
    spark: SparkSession, source_dir: str, k: float = DEFAULT_IQR_MULTIPLIER
) -> DataFrame:
    """Compute how far each parcel exceeds the upper IQR bound of every numeric column."""
    parcels = read_table(spark, source_dir, PARCELS, [PARCEL_ID, *PARCEL_DOUBLES])
    return (
        Fences.fit(parcels, exclude=[PARCEL_ID], k=k)
        .add_upper_excess(parcels)
        .drop(*PARCEL_DOUBLES)
    )


def iqr_trim(
    spark: SparkSession, source_dir: str, k: float = DEFAULT_IQR_MULTIPLIER
) -> DataFrame:
    """Drop parcels outside the IQR bounds computed from the parcels table itself."""
    parcels = read_table(spark, source_dir, PARCELS, [PARCEL_ID, *TRIMMED_MEASURES])
    return nan_to_null(Fences.fit(parcels, TRIMMED_MEASURES, k=k).trim(parcels))
