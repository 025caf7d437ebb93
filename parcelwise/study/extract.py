"""Build the extract: single-family parcels joined to their latest sales and lookup descriptions."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from parcelwise.functions.dates import parse_day
from parcelwise.operators.columns import select_columns, nan_to_null
from parcelwise.operators.filters import drop_incomplete_rows
from parcelwise.operators.joins import (
    HotKeys,
    add_lookups,
    join_lookup,
    get_latest_rows,
)
from parcelwise.operators.layout import repartition_if_small
from parcelwise.session import run_concurrently
from parcelwise.sources.jdbc import Database
from parcelwise.sources.tables import (
    LOOKUPS,
    PARCELS,
    SALES,
    conform_to_schema,
    read_tables,
)
from parcelwise.sources.workspace import Workspace
from parcelwise.study.settings import (
    LAND_USE,
    LAST_DAY,
    PARCEL_ID,
    SALE_DATE,
    SALE_ID,
    TARGET,
)


@dataclass(frozen=True)
class Sources:
    """The parcels and sales tables, plus the lookup tables keyed by id column."""

    parcels: DataFrame
    sales: DataFrame
    lookups: dict[str, DataFrame]

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        source: str | Database,
        lookups: Iterable[str] = LOOKUPS,
    ) -> Sources:
        """Read from a Parquet directory or a database, raising ``SourceError`` for a missing table or column."""
        tables = [PARCELS, SALES, *lookups]
        if isinstance(source, Database):
            dfs = run_concurrently(
                spark,
                [
                    partial(_stage_jdbc_table, Workspace(spark), source, table)
                    for table in tables
                ],
            )
        else:
            dfs = read_tables(spark, source, dict.fromkeys(tables))
        return cls(
            dfs[0], dfs[1], {f"{table}id": df for table, df in zip(tables[2:], dfs[2:])}
        )


def _stage_jdbc_table(
    workspace: Workspace, database: Database, table: str
) -> DataFrame:
    """Stage a table in the workspace so that repeated reads and retries do not query the database again."""
    partition_column = {PARCELS: PARCEL_ID, SALES: SALE_ID}.get(table)
    df = database.read_query(
        workspace.spark, f"SELECT * FROM {table}", partition_column
    )
    return workspace.write(table, conform_to_schema(df, table))


def parse_sale_dates(sales: DataFrame) -> DataFrame:
    """Parse the sale date column, setting invalid dates to null."""
    return sales.withColumn(SALE_DATE, parse_day(SALE_DATE))


def filter_valid_date_sales(sales: DataFrame) -> DataFrame:
    """Parse the sale date column and drop sales without a valid date."""
    # The explode stops Spark from inlining the parse expression into every downstream filter on the date.
    return sales.withColumn(SALE_DATE, explode(array(parse_day(SALE_DATE)))).where(
        f"{SALE_DATE} IS NOT NULL"
    )


def filter_single_family_parcels(sources: Sources) -> DataFrame:
    """Return the parcels that have a single-family land use and both coordinates."""
    land_uses = sources.lookups["propertylandusetypeid"].where(
        col("propertylandusedesc") == LAND_USE
    )
    geocoded_parcels = drop_incomplete_rows(sources.parcels, ["latitude", "longitude"])
    return join_lookup(
        geocoded_parcels, land_uses, "propertylandusetypeid", PARCEL_ID, "left_semi"
    )


def build_extract(sources: Sources, last_day: date | None = LAST_DAY) -> DataFrame:
    """Return one row per sale on its parcel's latest sale date, including ties.

    The ``last_day`` cutoff is applied after selecting the latest sales, so parcels resold after it are excluded.
    The wide parcel rows are shuffled once: they are filtered before the join and enriched with lookups after it.
    """
    hot_keys = HotKeys.for_joins(
        sources.sales, [PARCEL_ID], sources.parcels, sources.sales
    )
    sales = hot_keys.spread(filter_valid_date_sales(sources.sales), SALE_ID)
    latest_sales = get_latest_rows(
        sales, PARCEL_ID, SALE_DATE, SALE_ID, hot_keys=hot_keys
    )
    if last_day:
        latest_sales = latest_sales.where(col(SALE_DATE) <= last_day)
    joined = hot_keys.join(
        latest_sales,
        repartition_if_small(filter_single_family_parcels(sources), PARCEL_ID),
        SALE_ID,
    )
    projected = select_columns(
        joined, [SALE_ID, *sources.parcels.columns, TARGET, SALE_DATE]
    )
    return add_lookups(nan_to_null(projected), sources.lookups, SALE_ID)
