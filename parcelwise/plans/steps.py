"""Jobs that apply a single preprocessing step from the study to a full source table.

The study filters the data before most of its steps. These jobs show each step's effect on the unfiltered data.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from parcelwise.functions import dates
from parcelwise.functions.numeric import age_in_year, nan_as_null
from parcelwise.functions.text import code_text, recode
from parcelwise.operators.columns import (
    select_columns,
    nan_to_null,
    numeric_column_names,
    select_renamed,
    without_columns,
)
from parcelwise.operators.filters import filter_at_least, filter_in_range
from parcelwise.operators.joins import max_per_key, join_dimension
from parcelwise.operators.missing import keep_dense_columns, keep_dense_rows
from parcelwise.operators.ordering import add_row_numbers
from parcelwise.operators.sampling import SPLIT_COLUMN, count_occurrences, split_by_key
from parcelwise.operators.statistics import shape
from parcelwise.plans.quality import VALUE_COMPONENTS
from parcelwise.sources.tables import LOOKUPS, PARCELS, SALES, read_table
from parcelwise.sources.workspace import Workspace
from parcelwise.study import settings
from parcelwise.study.extract import (
    Sources,
    filter_single_family_parcels,
    parse_sale_dates,
)
from parcelwise.study.settings import PARCEL_ID, SALE_DATE, SALE_ID, TARGET


def cached_source(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the sales with parsed dates from a Parquet cache, populating it on first use."""
    cache = Workspace(spark, output_dir).table("dated_sales")
    return cache.read_or_write(lambda: parse_date(spark, source_dir))


def parse_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each sale's date string; invalid dates become null."""
    return parse_sale_dates(nan_to_null(read_table(spark, source_dir, SALES)))


def month_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace each sale's date with its month name."""
    return (
        parse_date(spark, source_dir)
        .withColumn("transaction_month", dates.month_name(SALE_DATE))
        .drop(SALE_DATE)
    )


def quarter_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-hot encode each sale's calendar quarter from its month name, keeping all four indicator columns."""
    flags = dates.quarter_flags(
        dates.quarter_of_month_name("transaction_month"), quarters=(1, 2, 3, 4)
    )
    return (
        month_name(spark, source_dir)
        .select(SALE_ID, "transaction_month")
        .withColumns(flags)
    )


def group_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest sale date for each parcel."""
    return max_per_key(parse_date(spark, source_dir), PARCEL_ID, SALE_DATE).toDF(
        PARCEL_ID, "last_sale_date"
    )


def sort_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all sold parcels by sale count, which reveals master parcels and duplicate loads."""
    sales = read_table(spark, source_dir, SALES, [PARCEL_ID]).where(
        f"{PARCEL_ID} IS NOT NULL"
    )
    return add_row_numbers(
        count_occurrences(sales, "sale_count"), desc("sale_count"), PARCEL_ID
    )


def inner_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inner join sales to parcels on the parcel ID."""
    sources = Sources.read(spark, source_dir, lookups=())
    return nan_to_null(
        join_dimension(
            parse_sale_dates(sources.sales), sources.parcels, [PARCEL_ID], SALE_ID
        )
    )


def filter_predicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all sales, not just the latest, of geolocated single-family parcels through the study's end date."""
    sources = Sources.read(spark, source_dir, lookups=["propertylandusetype"])
    period_sales = parse_sale_dates(nan_to_null(sources.sales)).where(
        col(SALE_DATE) <= settings.LAST_DAY
    )
    matched_sales = join_dimension(
        period_sales,
        filter_single_family_parcels(sources).select(PARCEL_ID),
        [PARCEL_ID],
        SALE_ID,
        "left_semi",
    )
    return select_columns(matched_sales, period_sales.columns)


def select_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select and rename the study's columns for every sale with a matching parcel."""
    return select_renamed(
        inner_join(spark, source_dir), {SALE_ID: SALE_ID, **settings.STUDY_COLUMNS}
    )


def range_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep sales of any land use whose measures are missing or within the fixed inlier ranges."""
    sales = select_rename(spark, source_dir).withColumn(
        "home_age", age_in_year(settings.STUDY_YEAR, "year_built")
    )
    return filter_in_range(
        select_columns(sales, [SALE_ID, *settings.INLIER_RANGES]),
        settings.INLIER_RANGES,
    )


def min_value_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep parcels whose living area is present and at least ``MIN_LIVING_AREA``."""
    area_column = "calculatedfinishedsquarefeet"
    return filter_at_least(
        read_table(spark, source_dir, PARCELS, [PARCEL_ID, area_column]),
        area_column,
        settings.MIN_LIVING_AREA,
    )


def drop_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop the parcel columns that are redundant with the assessed value."""
    return without_columns(_read_parcels(spark, source_dir), VALUE_COMPONENTS)


def numeric_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select the numeric parcel columns, excluding lookup IDs."""
    parcels = _read_parcels(spark, source_dir)
    return select_columns(
        parcels,
        numeric_column_names(parcels, exclude=[f"{lookup}id" for lookup in LOOKUPS]),
    )


def drop_sparse_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop parcel columns with more than 20% missing values."""
    return keep_dense_columns(
        _read_parcels(spark, source_dir), settings.MAX_MISSING_FRACTION_PER_COLUMN
    )


def drop_sparse_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep parcels with non-null values in at least 80% of the parcel columns used by the study."""
    columns = [
        name for name in settings.STUDY_COLUMNS if name not in (TARGET, SALE_DATE)
    ]
    return keep_dense_rows(
        select_columns(_read_parcels(spark, source_dir), columns),
        settings.MIN_NON_NULL_FRACTION_PER_ROW,
    )


def table_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows and columns in the train, validation and test splits of the parcels table."""
    return shape(
        split_by_key(read_table(spark, source_dir, PARCELS), PARCEL_ID), [SPLIT_COLUMN]
    )


def cast_identifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast each parcel's ID and census block to strings, without scientific notation."""
    return read_table(spark, source_dir, PARCELS).select(
        col(PARCEL_ID).cast("string").alias("parcel_id"),
        code_text("rawcensustractandblock").alias("blockgroup_assignment"),
    )


def recode_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each parcel's FIPS code to a county name; unknown codes are kept as strings."""
    county = recode("fips", settings.COUNTY_NAMES, otherwise=code_text("fips"))
    return read_table(spark, source_dir, PARCELS).select(
        PARCEL_ID, county.alias("county_by_fips")
    )


def age_from_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute every building's age in the study year."""
    age = age_in_year(settings.STUDY_YEAR, "yearbuilt")
    return read_table(spark, source_dir, PARCELS).select(
        PARCEL_ID, age.alias("home_age")
    )


def labelled_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bin each parcel's year built into a labelled era; years outside the bins get a null label."""
    era = replace(settings.ERA_BINS, column="yearbuilt").label()
    year = nan_as_null("yearbuilt").alias("year_built")
    return read_table(spark, source_dir, PARCELS).select(
        PARCEL_ID, year, era.alias("era")
    )


def _read_parcels(spark: SparkSession, source_dir: str) -> DataFrame:
    return nan_to_null(read_table(spark, source_dir, PARCELS))
