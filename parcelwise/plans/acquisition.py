"""Jobs that build, validate and refresh the extract."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from parcelwise.operators.columns import select_columns, nan_to_null
from parcelwise.operators.joins import (
    add_lookups,
    get_latest_rows,
    build_key_match_report,
)
from parcelwise.sources.csv_files import get_or_create_csv_cache
from parcelwise.sources.tables import LOOKUPS, PARCELS, SALES, read_table, read_tables
from parcelwise.sources.workspace import Workspace
from parcelwise.study.extract import Sources, build_extract, filter_valid_date_sales
from parcelwise.study.settings import PARCEL_ID, SALE_DATE, SALE_ID, TARGET
from parcelwise.study.snapshot import SnapshotTable


def latest_snapshot(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the extract: each single-family parcel with its latest sale and lookup descriptions."""
    return Workspace(spark, output_dir).write(
        "extract", build_extract(Sources.read(spark, source_dir))
    )


def cached_extract(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the extract from its CSV cache, populating the cache first if it is missing or incomplete.

    Once the cache is populated, the source tables are not read again, even if they change or are deleted.
    """
    cache_path = Workspace(spark, output_dir).path("extract_csv")

    def load_extract() -> DataFrame:
        return get_or_create_csv_cache(
            spark, cache_path, lambda: build_extract(Sources.read(spark, source_dir))
        )

    load_extract()
    return load_extract()


def refresh_snapshot(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a snapshot from the lower half of the sale ID range, upsert the upper half, and return the diff."""
    sources = Sources.read(spark, source_dir)
    min_id, max_id = sources.sales.agg(F.min(SALE_ID), F.max(SALE_ID)).first()
    in_initial_load = col(SALE_ID) <= (0 if min_id is None else (min_id + max_id) // 2)
    table = SnapshotTable(spark, Workspace(spark, output_dir).path("snapshot"))

    def upsert_and_read(batch: DataFrame) -> DataFrame:
        # Include sales after the cutoff, since they delete their parcels from the snapshot.
        table.upsert(build_extract(replace(sources, sales=batch), last_day=None))
        return select_columns(table.read(), [SALE_ID, PARCEL_ID, SALE_DATE, TARGET])

    before = upsert_and_read(sources.sales.where(in_initial_load))
    return _diff_snapshots(
        before, upsert_and_read(sources.sales.where(~in_initial_load))
    )


def _diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    combined = before.selectExpr("*", "-1 AS change").union(
        after.selectExpr("*", "1 AS change")
    )
    change_type = (
        "CASE sum(change) WHEN 0 THEN 'kept' WHEN 1 THEN 'inserted' ELSE 'deleted' END"
    )
    return combined.groupBy(*before.columns).agg(expr(f"{change_type} AS change_type"))


def latest_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each parcel's latest sales, including ties, and its count of sales with a valid date."""
    sales = filter_valid_date_sales(nan_to_null(read_table(spark, source_dir, SALES)))
    latest = get_latest_rows(
        sales, PARCEL_ID, SALE_DATE, SALE_ID, count_as="sale_count"
    )
    return latest.selectExpr(
        SALE_ID, PARCEL_ID, f"{SALE_DATE} AS transaction_date", TARGET, "sale_count"
    )


def lookup_enrich(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich parcels with descriptions from the seven lookup tables. Unmatched IDs get null descriptions."""
    parcels, *lookups = read_tables(
        spark, source_dir, dict.fromkeys([PARCELS, *LOOKUPS])
    )
    enriched = add_lookups(
        parcels,
        {f"{name}id": lookup for name, lookup in zip(LOOKUPS, lookups)},
        PARCEL_ID,
    )
    return select_columns(enriched, [PARCEL_ID, *LOOKUPS.values()])


def join_match_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check each join between the source tables for null, unmatched and unused keys."""
    sources = Sources.read(spark, source_dir)
    joins = {PARCELS: (sources.sales, sources.parcels, PARCEL_ID)}
    joins |= {
        name: (sources.parcels, sources.lookups[f"{name}id"], f"{name}id")
        for name in LOOKUPS
    }
    return build_key_match_report(joins)
