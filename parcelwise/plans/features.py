"""Jobs that derive features and splits from the full source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import quarter

from parcelwise.functions.dates import (
    date_parse_status,
    month_name,
    parse_day,
    quarter_flags,
)
from parcelwise.functions.numeric import log_ratio, nan_as_null
from parcelwise.operators.binning import Bands
from parcelwise.operators.columns import select_renamed
from parcelwise.operators.encoding import encode_sparse, build_indicator_index
from parcelwise.operators.layout import repartition_if_small
from parcelwise.operators.sampling import (
    SPLIT_COLUMN,
    TRAIN,
    filter_splits,
    split_by_key,
    split_exactly,
)
from parcelwise.operators.scaling import Scaler, summarize
from parcelwise.sources.tables import PARCELS, SALES, read_table
from parcelwise.sources.workspace import Workspace
from parcelwise.study.settings import PARCEL_ID, SALE_DATE, SALE_ID

# Source columns mapped to the prefixes of their derived columns.
ONE_HOT_PREFIXES = {
    "fips": "county",
    "propertycountylandusecode": "zoning",
    "regionidzip": "zip",
}
SCALED_MEASURES = {
    "calculatedfinishedsquarefeet": "living",
    "lotsizesquarefeet": "lot",
    "yearbuilt": "year",
}


def sale_calendar_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each sale date and derive its month name and quarter flags, marking unparseable dates."""
    date_col = "transaction_date"
    sales = read_table(spark, source_dir, SALES).withColumn(
        date_col, parse_day(SALE_DATE)
    )
    features = sales.select(
        SALE_ID,
        date_col,
        date_parse_status(SALE_DATE, date_col).alias("date_status"),
        month_name(date_col).alias("transaction_month"),
    )
    return features.withColumns(quarter_flags(quarter(date_col)))


def quantile_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bin parcels by living area, using the quartiles of the full parcel table as bin edges."""
    parcels = read_table(spark, source_dir, PARCELS)
    bands = Bands.fit(parcels, "calculatedfinishedsquarefeet", count=4)
    return parcels.select(
        PARCEL_ID,
        nan_as_null(bands.column).alias("living_sq_feet"),
        bands.band().alias("size_band"),
        bands.lower_edge().alias("lower_edge"),
        bands.upper_edge().alias("upper_edge"),
    )


def one_hot(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode county, zoning code and ZIP code, and write the sparse vectors and indicator index."""
    workspace = Workspace(spark, output_dir)
    columns = list(ONE_HOT_PREFIXES)
    parcels = read_table(spark, source_dir, PARCELS, [PARCEL_ID, *columns])
    indicator_index = workspace.write(
        "indicator_list", build_indicator_index(parcels, columns)
    )
    encoded = encode_sparse(
        repartition_if_small(parcels, PARCEL_ID), columns, indicator_index, PARCEL_ID
    )
    stored = workspace.write("encoded_parcels", encoded)
    aliases = {
        f"{name}_indicator": f"{prefix}_index"
        for name, prefix in ONE_HOT_PREFIXES.items()
    }
    return select_renamed(
        stored, {PARCEL_ID: PARCEL_ID, **aliases, "indicator_count": "indicator_count"}
    )


def log_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the log error of each parcel's assessed value against its last sale price."""
    error = log_ratio("taxvaluedollarcnt", "lastsaleprice")
    return read_table(spark, source_dir, PARCELS).select(
        PARCEL_ID, error.alias("log_error")
    )


def scale_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply min-max and standard scaling to parcel features, using statistics from the training set."""
    parcels = split_by_key(
        read_table(spark, source_dir, PARCELS, [PARCEL_ID, *SCALED_MEASURES]), PARCEL_ID
    )
    train_stats = summarize(filter_splits(parcels, TRAIN), list(SCALED_MEASURES))
    scalers = {
        "minmax": Scaler.minmax(train_stats),
        "standard": Scaler.standard(train_stats),
    }
    scaled_exprs = [
        f"{scaler.scaled(name)} AS {prefix}_{method}"
        for name, prefix in SCALED_MEASURES.items()
        for method, scaler in scalers.items()
    ]
    return parcels.selectExpr(PARCEL_ID, SPLIT_COLUMN, *scaled_exprs)


def three_way_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split sales by parcel into training, validation and test sets. Assignments stay stable as data grows."""
    return split_by_key(
        read_table(spark, source_dir, SALES, [SALE_ID, PARCEL_ID]), PARCEL_ID
    )


def exact_size_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Randomly split sales into sets of exact size: 20% for testing, then 30% of the rest for validation."""
    return split_exactly(
        read_table(spark, source_dir, SALES, [SALE_ID, PARCEL_ID]), SALE_ID
    )
