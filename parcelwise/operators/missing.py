"""Count missing values and drop sparse columns and rows.

Columns are filtered once, based on all rows; rows are then filtered based on the remaining columns.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import explode, expr, lit, map_from_arrays

from parcelwise.functions.expressions import array_of, count_true, is_present, quoted
from parcelwise.operators.columns import (
    select_columns,
    with_expressions,
    without_columns,
)
from parcelwise.sources.workspace import Workspace


@dataclass(frozen=True)
class ValueCounts:
    """A table's row count and the number of non-missing values in each column."""

    rows: int
    values: dict[str, int]

    @classmethod
    def of(cls, df: DataFrame, exclude: Collection[str] = ()) -> ValueCounts:
        """Compute counts for all columns not in ``exclude`` in a single aggregation."""
        return cls._labelled(df, exclude, df.select(_value_counts_expr(df)).first()[0])

    @classmethod
    def while_storing(
        cls, df: DataFrame, exclude: Collection[str] = ()
    ) -> tuple[DataFrame, ValueCounts]:
        """Materialize an expensive ``df`` as Parquet in the shared workspace and compute counts in the same pass."""
        observation = Observation()
        materialized_df = Workspace(df.sparkSession).write(
            "counted", df.observe(observation, _value_counts_expr(df).alias("counts"))
        )
        return materialized_df, cls._labelled(df, exclude, observation.get["counts"])

    @classmethod
    def _labelled(
        cls, df: DataFrame, exclude: Collection[str], counts: Sequence[int]
    ) -> ValueCounts:
        return cls(
            counts[0],
            {
                name: count
                for name, count in zip(df.columns, counts[1:])
                if name not in exclude
            },
        )

    def columns_missing_at_most(self, fraction: float) -> list[str]:
        """Return the columns whose fraction of missing values does not exceed ``fraction``."""
        return [
            name
            for name, count in self.values.items()
            if (self.rows - count) / max(self.rows, 1) <= fraction
        ]

    def columns_with_at_least(self, min_count: int) -> list[str]:
        """Return the columns with at least ``min_count`` non-missing values."""
        return [name for name, count in self.values.items() if count >= min_count]


def _value_counts_expr(df: DataFrame) -> Column:
    return expr(
        array_of(
            ["count(*)", *(f"count_if({is_present(field)})" for field in df.schema)]
        )
    )


def to_presence_flags(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Replace values with true if present and null if missing, for columns where only presence matters."""
    return with_expressions(
        df, {name: f"IF({is_present(df.schema[name])}, true, NULL)" for name in columns}
    )


def null_counts(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the count and fraction of missing values, with one row per column and ``group_by`` group."""
    fields = [field for field in df.schema if field.name not in group_by]
    totals_df = df.groupBy(*map(quoted, group_by)).agg(
        expr("count(*) AS row_count"),
        expr(
            f"{array_of(f'count_if(NOT {is_present(field)})' for field in fields)} AS null_counts"
        ),
    )
    counts_by_column = map_from_arrays(
        lit([field.name for field in fields]), "null_counts"
    )
    per_column_df = totals_df.select(
        "*", explode(counts_by_column).alias("column_name", "null_count")
    )
    fraction_sql = "try_divide(null_count, row_count) AS null_fraction"
    return per_column_df.selectExpr(
        *map(quoted, group_by), "column_name", "row_count", "null_count", fraction_sql
    )


def count_present_sql(df: DataFrame, columns: Collection[str]) -> str:
    """Return SQL that counts a row's non-missing values across ``columns``."""
    return count_true(is_present(df.schema[name]) for name in columns)


def keep_dense_columns(
    df: DataFrame, max_missing: float, row_id: Collection[str] = ()
) -> DataFrame:
    """Drop the columns whose fraction of missing values is strictly above ``max_missing``."""
    return _select_in_schema_order(
        df, [*row_id, *ValueCounts.of(df, row_id).columns_missing_at_most(max_missing)]
    )


def keep_dense_rows(
    df: DataFrame, min_fraction: float, subset: Collection[str] | None = None
) -> DataFrame:
    """Keep rows with at least ``floor(min_fraction * len(subset))`` values present in ``subset`` (default: all columns)."""
    subset = df.columns if subset is None else subset
    return df.where(
        f"{count_present_sql(df, subset)} >= {int(min_fraction * len(subset))}"
    )


def drop_sparse_by_fraction(
    df: DataFrame, per_column: float, per_row: float, row_id: Collection[str] = ()
) -> DataFrame:
    """Drop the columns, then the rows, that fall below a required fraction of non-missing values.

    A column's maximum missing fraction is ``1 - per_column`` in floating point. For 0.8 that is just under 0.2,
    so a column with exactly 20% missing is dropped. ``row_id`` columns are always kept and never counted.
    """
    dense_df = keep_dense_columns(df, 1 - per_column, row_id)
    return keep_dense_rows(
        dense_df, per_row, [name for name in dense_df.columns if name not in row_id]
    )


def drop_sparse_by_count(
    df: DataFrame,
    per_column: float = 0.5,
    per_row: float = 0.75,
    remove: Collection[str] = (),
    row_id: Collection[str] = (),
) -> DataFrame:
    """Drop the ``remove`` columns, then the columns and rows below a minimum count of non-missing values.

    Each threshold is the given fraction of the row or column count, rounded half to even.
    ``row_id`` columns are always kept and never counted.
    """
    df = without_columns(df, remove)
    counts = ValueCounts.of(df, row_id)
    dense_columns = counts.columns_with_at_least(round(per_column * counts.rows))
    return _select_in_schema_order(df, [*row_id, *dense_columns]).where(
        f"{count_present_sql(df, dense_columns)} >= {round(per_row * len(dense_columns))}"
    )


def _select_in_schema_order(df: DataFrame, names: Collection[str]) -> DataFrame:
    return select_columns(df, [name for name in df.columns if name in names])
