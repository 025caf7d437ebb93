"""Jobs for exploratory analysis of log error and home values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr

from parcelwise.functions.dates import PERIOD_TYPES, period_start
from parcelwise.functions.text import fixed_decimal_text
from parcelwise.operators.columns import select_columns, nan_to_null
from parcelwise.operators.filters import drop_incomplete_rows
from parcelwise.operators.group_quantiles import group_quantiles
from parcelwise.operators.joins import add_lookups
from parcelwise.operators.statistics import (
    best_by_f_score,
    compute_correlations,
    one_way_anova,
)
from parcelwise.session import run_concurrently
from parcelwise.sources.tables import (
    PARCEL_DOUBLES,
    PARCELS,
    SALES,
    read_table,
    read_tables,
)
from parcelwise.sources.workspace import materialize
from parcelwise.study.extract import parse_sale_dates
from parcelwise.study.sales import read_sold_parcels
from parcelwise.study.settings import ERA_BINS, PARCEL_ID, SALE_DATE, TARGET

HOME_VALUE = "taxvaluedollarcnt"
GROUPING_COLUMNS = (
    "regionidzip",
    "propertycountylandusecode",
    "architecturalstyletypeid",
)
CORRELATED_MEASURES = (
    HOME_VALUE,
    "bathroomcnt",
    "bedroomcnt",
    "calculatedfinishedsquarefeet",
    "lotsizesquarefeet",
    "yearbuilt",
    "latitude",
    "longitude",
)

# Coordinates are stored in millionths of a degree, and grid cells span 0.01 degrees.
UNITS_PER_DEGREE = 1_000_000
CELLS_PER_DEGREE = 100


def group_difference_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test whether log error and home value differ by ZIP code, zoning code or architectural style."""
    sales = read_sold_parcels(spark, source_dir, [HOME_VALUE, *GROUPING_COLUMNS])
    return one_way_anova(sales, [TARGET, HOME_VALUE], GROUPING_COLUMNS)


def feature_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute pairwise correlations among the log error, value, size, age and location of sold homes."""
    pairs = list(combinations(sorted([TARGET, *CORRELATED_MEASURES]), 2))
    return compute_correlations(
        read_sold_parcels(spark, source_dir, CORRELATED_MEASURES), pairs
    )


def select_k_best(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank numeric parcel columns by univariate F-score against log error, and select the top five."""
    return best_by_f_score(
        read_sold_parcels(spark, source_dir, PARCEL_DOUBLES),
        PARCEL_DOUBLES,
        TARGET,
        k=5,
    )


def error_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize log error by week, month, two-month period, quarter and half-year."""
    sales = parse_sale_dates(read_table(spark, source_dir, SALES, [SALE_DATE, TARGET]))
    valid_sales = drop_incomplete_rows(sales, [SALE_DATE, TARGET])
    period_keys = ["period_type", "period_start"]

    def unpivot_periods(df: DataFrame) -> DataFrame:
        period_starts = df.withColumns(
            {kind: period_start(SALE_DATE, kind) for kind in PERIOD_TYPES}
        )
        return period_starts.unpivot(
            df.drop(SALE_DATE).columns, list(PERIOD_TYPES), *period_keys
        )

    daily_totals = valid_sales.groupBy(SALE_DATE).agg(
        expr("count(*) AS sales"),
        expr(f"sum({TARGET}) AS error_sum"),
        expr(f"sum({TARGET} * {TARGET}) AS square_sum"),
    )
    means = (
        unpivot_periods(daily_totals)
        .groupBy(*period_keys)
        .agg(
            expr("sum(error_sum) / sum(sales) AS mean_logerror"),
            expr("sqrt(sum(square_sum) / sum(sales)) AS rms_logerror"),
        )
    )
    medians = group_quantiles(
        unpivot_periods(valid_sales), period_keys, TARGET, {"median_logerror": 0.5}
    )
    return means.join(medians, period_keys).selectExpr(
        *period_keys,
        "value_count AS sale_count",
        "mean_logerror",
        "median_logerror",
        "rms_logerror",
    )


def error_by_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the log error and value of sold homes by ZIP code, census block and zoning code."""
    areas = {
        "zip": col("regionidzip").cast("string"),
        "block": fixed_decimal_text("rawcensustractandblock"),
        "zoning_code": col("propertycountylandusecode"),
    }
    parcel_columns = [
        HOME_VALUE,
        "regionidzip",
        "rawcensustractandblock",
        "propertycountylandusecode",
    ]
    metrics = ["sales", "error_sum", "absolute_error_sum", HOME_VALUE]
    parcels = _aggregate_errors_by_parcel(
        spark, source_dir, parcel_columns
    ).withColumns(areas)
    area_keys = ["area_type", "area"]
    unpivoted = materialize(select_columns(parcels, [*metrics, *areas])).unpivot(
        metrics, list(areas), *area_keys
    )
    unpivoted = unpivoted.where("area IS NOT NULL")
    means = unpivoted.groupBy(*area_keys).agg(
        expr("sum(sales) AS sale_count"),
        expr("sum(error_sum) / sum(sales) AS mean_logerror"),
        expr("sum(absolute_error_sum) / sum(sales) AS mean_abs_logerror"),
    )
    medians = group_quantiles(
        unpivoted, area_keys, HOME_VALUE, {"median_home_value": 0.5}, weight="sales"
    )
    return means.join(medians.drop("value_count"), area_keys, "left")


def error_by_map_cell(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the log error and value of sold homes on a 0.01-degree grid."""
    parcels = _aggregate_errors_by_parcel(
        spark, source_dir, [HOME_VALUE, "latitude", "longitude"]
    )
    cell_size = UNITS_PER_DEGREE // CELLS_PER_DEGREE
    cells = drop_incomplete_rows(parcels, ["latitude", "longitude"]).selectExpr(
        "*",
        f"floor(latitude / {cell_size}) AS cell_row",
        f"floor(longitude / {cell_size}) AS cell_column",
    )
    return cells.groupBy("cell_row", "cell_column").agg(
        expr(f"(cell_row + 0.5D) / {CELLS_PER_DEGREE} AS centre_latitude"),
        expr(f"(cell_column + 0.5D) / {CELLS_PER_DEGREE} AS centre_longitude"),
        expr("sum(sales) AS sale_count"),
        expr("count(*) AS parcel_count"),
        expr("sum(error_sum) / sum(sales) AS mean_logerror"),
        expr(
            f"sum(sales * {HOME_VALUE}) / sum(IF({HOME_VALUE} IS NULL, NULL, sales)) AS mean_home_value"
        ),
    )


def _aggregate_errors_by_parcel(
    spark: SparkSession, source_dir: str, parcel_columns: Sequence[str]
) -> DataFrame:
    """Return one row per sold parcel with its error totals. Aggregating before the join avoids key skew."""
    sales, parcels = read_tables(
        spark,
        source_dir,
        {SALES: [PARCEL_ID, TARGET], PARCELS: [PARCEL_ID, *parcel_columns]},
    )
    error_totals = (
        drop_incomplete_rows(sales, [TARGET])
        .groupBy(PARCEL_ID)
        .agg(
            expr("count(*) AS sales"),
            expr(f"sum({TARGET}) AS error_sum"),
            expr(f"sum(abs({TARGET})) AS absolute_error_sum"),
        )
    )
    return error_totals.join(nan_to_null(parcels), PARCEL_ID)


def value_by_style_and_era(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare home values across architectural styles within each building era, using the full parcel table."""
    parcels, styles = read_tables(
        spark, source_dir, dict.fromkeys([PARCELS, "architecturalstyletype"])
    )
    enriched = add_lookups(
        drop_incomplete_rows(parcels, [HOME_VALUE]),
        {"architecturalstyletypeid": styles},
        PARCEL_ID,
    )
    homes = enriched.select(
        replace(ERA_BINS, column="yearbuilt").label().alias("era"),
        expr("coalesce(architecturalstyledesc, 'Unknown') AS style"),
        HOME_VALUE,
    )
    homes = materialize(homes.where("era IS NOT NULL"))
    style_medians, era_medians = run_concurrently(
        spark,
        [
            lambda: group_quantiles(
                homes, ["era", "style"], HOME_VALUE, {"median_value": 0.5}
            ),
            lambda: group_quantiles(
                homes, ["era"], HOME_VALUE, {"era_median": 0.5}
            ).drop("value_count"),
        ],
    )
    means = homes.groupBy("era", "style").agg(avg(HOME_VALUE).alias("mean_value"))
    value_stats = means.join(style_medians, ["era", "style"]).join(era_medians, "era")
    return value_stats.selectExpr(
        "era",
        "style",
        "value_count AS parcel_count",
        "mean_value",
        "median_value",
        "try_divide(median_value, era_median) AS ratio_to_era",
    )
