"""Detect outliers using Tukey's fences: inclusive bounds ``k`` interquartile ranges (IQR) beyond the quartiles."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from parcelwise.fitted import Fitted
from parcelwise.functions.expressions import array_of, measured, number, quoted
from parcelwise.operators.columns import numeric_column_names, with_expressions
from parcelwise.operators.filters import drop_incomplete_rows, filter_in_range
from parcelwise.operators.group_quantiles import group_quantiles
from parcelwise.operators.joins import join_aggregate
from parcelwise.operators.ordering import add_report_row_numbers
from parcelwise.operators.quantiles import compute_quantiles

DEFAULT_IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class IqrBounds(Fitted):
    """One column's quartiles and outlier bounds; all None if it has no values."""

    value_count: int
    q1: float | None = None
    q3: float | None = None
    lower: float | None = None
    upper: float | None = None

    @classmethod
    def around(
        cls, value_count: int, q1: float | None, q3: float | None, k: float
    ) -> IqrBounds:
        """Compute the bounds ``k`` interquartile ranges beyond the given quartiles."""
        return (
            cls(value_count, q1, q3, q1 - k * (q3 - q1), q3 + k * (q3 - q1))
            if value_count
            else cls(0)
        )


@dataclass(frozen=True)
class Fences(Fitted):
    """IQR bounds for multiple columns, fitted together and applicable to any table with those columns."""

    by_column: dict[str, IqrBounds]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        exclude: Collection[str] = (),
        k: float = DEFAULT_IQR_MULTIPLIER,
        exact: bool = True,
    ) -> Fences:
        """Fit bounds for ``columns``, which defaults to all numeric columns not in ``exclude``."""
        columns = numeric_column_names(df, exclude) if columns is None else columns
        quartiles_by_column = compute_quantiles(df, columns, (0.25, 0.75), exact)
        return cls(
            {
                name: IqrBounds.around(quartiles.count, *quartiles.values, k)
                for name, quartiles in quartiles_by_column.items()
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Clamp each column to its bounds, preserving missing values."""
        clamp_exprs = {}
        for name, bounds in self.by_column.items():
            value = measured(name)
            lower = number(bounds.lower)
            upper = number(bounds.upper)
            clamp_exprs[name] = (
                f"IF({value} < {lower}, {lower}, IF({value} > {upper}, {upper}, {value}))"
            )
        return with_expressions(df, clamp_exprs)

    def cap(self, df: DataFrame) -> DataFrame:
        """Apply ``transform`` and rename each clamped column to ``<name>_capped``."""
        return self.transform(df).withColumnsRenamed(
            {name: f"{name}_capped" for name in self.by_column}
        )

    def trim(self, df: DataFrame) -> DataFrame:
        """Drop the rows with an outlier in any fitted column."""
        return filter_in_range(
            df,
            {
                name: (bounds.lower, bounds.upper)
                for name, bounds in self.by_column.items()
            },
        )

    def add_upper_excess(self, df: DataFrame) -> DataFrame:
        """Add ``<name>_outliers_upper``: the excess over the upper bound, 0 if none, or null for a missing value."""
        excess_exprs = {}
        for name, bounds in self.by_column.items():
            excess_sql = f"{measured(name)} - {number(bounds.upper)}"
            excess_exprs[f"{name}_outliers_upper"] = (
                f"IF({excess_sql} <= 0, 0D, {excess_sql})"
            )
        return with_expressions(df, excess_exprs)

    def report(self, df: DataFrame) -> DataFrame:
        """Return one row per column with its type, quartiles, bounds and exact lower and upper outlier counts in ``df``."""
        stats_sql = array_of(
            f"named_struct('value_count', {bounds.value_count}L, 'q1', {number(bounds.q1)}, 'q3', {number(bounds.q3)}, "
            f"'lower_bound', {number(bounds.lower)}, 'upper_bound', {number(bounds.upper)}, "
            f"'lower_outliers', count_if({measured(name)} < {number(bounds.lower)}), "
            f"'upper_outliers', count_if({measured(name)} > {number(bounds.upper)}))"
            for name, bounds in self.by_column.items()
        )
        names = list(self.by_column)
        types = dict(df.dtypes)
        column_idx = col("item")
        return df.selectExpr(f"posexplode({stats_sql}) AS (item, figures)").select(
            lit(names)[column_idx].alias("column_name"),
            lit([types[name] for name in names])[column_idx].alias("column_type"),
            "figures.*",
        )

    def upper_summary(self, df: DataFrame) -> DataFrame:
        """Return the columns with values above their upper bound, sorted by descending outlier count."""
        counts_df = self.report(df).selectExpr(
            "column_name AS feature", "upper_bound", "upper_outliers AS total_outliers"
        )
        return add_report_row_numbers(
            counts_df.where("total_outliers > 0"), desc("total_outliers"), "feature"
        )


def compute_iqr_bounds_by_group(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    row_id: str,
    k: float = DEFAULT_IQR_MULTIPLIER,
) -> DataFrame:
    """Compute exact IQR bounds and outlier counts per group and column, excluding rows with a missing key."""
    group_keys = [*keys, "_item"]
    unpivoted_df = drop_incomplete_rows(df, keys).selectExpr(
        *map(quoted, [row_id, *keys]),
        f"posexplode({array_of(map(measured, columns))}) AS (_item, _value)",
    )
    bounds_df = group_quantiles(
        unpivoted_df, group_keys, "_value", {"q1": 0.25, "q3": 0.75}
    ).selectExpr(
        *map(quoted, group_keys),
        f"q1 - {number(k)} * (q3 - q1) AS lower_bound",
        f"q3 + {number(k)} * (q3 - q1) AS upper_bound",
    )
    stats_df = (
        join_aggregate(unpivoted_df, bounds_df, group_keys, row_id, "left")
        .groupBy(*map(quoted, group_keys))
        .agg(
            expr("count(_value) AS value_count"),
            expr("max(lower_bound) AS lower_bound"),
            expr("max(upper_bound) AS upper_bound"),
            expr("count_if(_value < lower_bound) AS lower_outliers"),
            expr("count_if(_value > upper_bound) AS upper_outliers"),
        )
    )
    return stats_df.withColumn(
        "_item", lit(list(columns))[col("_item")]
    ).withColumnRenamed("_item", "column_name")
