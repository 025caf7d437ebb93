"""Assign row numbers in sort order."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, monotonically_increasing_id, row_number

from parcelwise.functions.expressions import array_of
from parcelwise.operators.columns import with_expressions
from parcelwise.sources.workspace import materialize

# Number of low bits in which monotonically_increasing_id stores a row's offset within its partition.
_ROW_OFFSET_BITS = 33


def add_report_row_numbers(
    report_df: DataFrame, *order_by: Column | str, name: str = "position"
) -> DataFrame:
    """Sort a report and number its rows from 1.

    Intended for reports whose size is bounded by the arguments (one row per column, model or drawn sample). Use
    ``add_row_numbers`` for anything that grows with the data.
    """
    return report_df.withColumn(
        name, row_number().over(Window.orderBy(*order_by))
    ).orderBy(name)


def add_row_numbers(
    df: DataFrame, *order_by: Column | str, name: str = "position", start: int = 1
) -> DataFrame:
    """Add consecutive row numbers to a table of any size. ``order_by`` must not produce ties.

    The table is range-partitioned, sorted and materialized so that its partitions are stable. A row's number is its
    offset within its partition plus the sizes of the preceding partitions; only those sizes are collected.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_place", monotonically_increasing_id())
    )
    partition_id_sql = f"CAST(shiftright(_place, {_ROW_OFFSET_BITS}) AS int)"
    partition_sizes = dict(sorted_df.groupBy(expr(partition_id_sql)).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    row_number_sql = f"{array_of(f'{offset}L' for offset in offsets)}[{partition_id_sql}] + (_place & {2**_ROW_OFFSET_BITS - 1})"
    return with_expressions(sorted_df, {name: row_number_sql}).drop("_place")
