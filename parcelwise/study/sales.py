"""All recorded sales joined to their parcels, for analyses that are not limited to the extract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from parcelwise.operators.filters import drop_incomplete_rows
from parcelwise.operators.joins import join_dimension
from parcelwise.operators.sampling import split_by_key
from parcelwise.sources.tables import PARCELS, SALES, read_tables
from parcelwise.study.settings import PARCEL_ID, SALE_ID, TARGET

# Numeric features that the log error is regressed on.
HOME_MEASURES = (
    "bathroomcnt",
    "bedroomcnt",
    "calculatedfinishedsquarefeet",
    "lotsizesquarefeet",
    "yearbuilt",
    "taxvaluedollarcnt",
)


def read_sold_parcels(
    spark: SparkSession, source_dir: str, parcel_columns: Sequence[str]
) -> DataFrame:
    """Read all sales that match a parcel, including repeat sales, with their log error and ``parcel_columns``."""
    columns_by_table = {
        SALES: [SALE_ID, PARCEL_ID, TARGET],
        PARCELS: [PARCEL_ID, *parcel_columns],
    }
    sales, parcels = read_tables(spark, source_dir, columns_by_table)
    return join_dimension(sales, parcels, [PARCEL_ID], SALE_ID)


def read_measured_sales(
    spark: SparkSession, source_dir: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Read the sales that have a log error and all ``HOME_MEASURES``, and assign splits by parcel ID."""
    sales = read_sold_parcels(spark, source_dir, [*HOME_MEASURES, *extra_columns])
    return split_by_key(
        drop_incomplete_rows(sales, [*HOME_MEASURES, TARGET]), PARCEL_ID
    )
