"""Row filters on numeric columns."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from parcelwise.functions.expressions import (
    all_of,
    measured,
    number,
    is_present,
    quoted,
)

Range = tuple[float | None, float | None]


def is_out_of_range(column: str, bounds: Range) -> str:
    """Return a SQL predicate for values strictly outside either bound. Missing values and bounds compare as false."""
    low, high = bounds
    return f"(({measured(column)} < {number(low)} OR {measured(column)} > {number(high)}) IS TRUE)"


def within(ranges: Mapping[str, Range]) -> str:
    """Return a SQL predicate that is true when every listed column is missing or inside its inclusive range."""
    return all_of(
        f"NOT {is_out_of_range(column, bounds)}" for column, bounds in ranges.items()
    )


def filter_in_range(df: DataFrame, ranges: Mapping[str, Range]) -> DataFrame:
    """Keep the rows that are ``within`` the ranges.

    Predicates on integer columns are pushed down to the scan. Those on floating-point columns must not be: Parquet
    statistics exclude NaN, so a row group could be skipped even though its NaN rows should be kept.
    """
    pushdown_predicates = (
        f"{quoted(column)} IS NULL OR {quoted(column)} {comparison} {round_outward(bound)}"
        for column, bounds in ranges.items()
        if isinstance(df.schema[column].dataType, IntegralType)
        for bound, comparison, round_outward in zip(
            bounds, (">=", "<="), (math.floor, math.ceil)
        )
        if bound is not None and abs(bound) < 2**53
    )
    return df.where(all_of([*pushdown_predicates, within(ranges)]))


def filter_at_least(df: DataFrame, column: str, minimum: float) -> DataFrame:
    """Keep the rows where ``column`` is at least ``minimum``. Rows with a missing value are dropped."""
    return df.where(
        f"{is_present(df.schema[column])} AND {quoted(column)} >= {number(minimum)}"
    )


def drop_incomplete_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the rows with a missing value in any of ``columns``."""
    return df.where(all_of(is_present(df.schema[column]) for column in columns))
