"""One-hot encoding. No level is dropped, and a missing or unseen value sets none of its column's indicators.

``Indicators`` produces a boolean column per level and suits moderate cardinality. ``build_indicator_index`` and
``encode_sparse`` produce a single sparse vector, and keep the levels in Spark regardless of cardinality.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, col, lit, when, zeroifnull

from parcelwise.fitted import Fitted
from parcelwise.functions.expressions import as_column, quoted
from parcelwise.operators.columns import select_columns, nan_to_null, with_expressions
from parcelwise.operators.joins import add_lookups
from parcelwise.operators.layout import collect_at_most
from parcelwise.operators.ordering import add_row_numbers

MAX_INDICATOR_COLUMNS = 5_000


def _distinct_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per level, with the value in its own column and null elsewhere. Uses a single shuffle."""
    names = [quoted(name) for name in columns]
    grouped = nan_to_null(select_columns(df, columns)).groupingSets(
        [[name] for name in names], *names
    )
    return (
        grouped.agg(lit(0).alias("_unused"))
        .drop("_unused")
        .where(" OR ".join(f"{n} IS NOT NULL" for n in names))
    )


@dataclass(frozen=True)
class Indicators(Fitted):
    """One-hot encoder storing each column's levels in ascending order: numbers by value, strings by code point."""

    levels: dict[str, list]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        max_indicators: int = MAX_INDICATOR_COLUMNS,
    ) -> Indicators:
        """Collect the distinct levels. Raises rather than truncating if there are more than ``max_indicators``."""
        error_message = f"{', '.join(columns)} have over {max_indicators} levels; use encode_sparse instead"
        rows = (
            collect_at_most(
                _distinct_levels(df, columns), max_indicators, error_message
            )
            if columns
            else []
        )
        return cls(
            {
                name: sorted(row[i] for row in rows if row[i] is not None)
                for i, name in enumerate(columns)
            }
        )

    @cached_property
    def names_by_column(self) -> dict[str, list[str]]:
        """Indicator names: ``<column>_<value>``, with punctuation replaced by ``_`` and ``_`` appended on collision."""
        used_names: set[str] = set()

        def make_unique_name(column: str, level: object) -> str:
            name = re.sub(r"\W", "_", f"{column}_{level}")
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            return name

        return {
            column: [make_unique_name(column, level) for level in levels]
            for column, levels in self.levels.items()
        }

    def names(self, columns: Sequence[str] | None = None) -> list[str]:
        """Return the indicator names for ``columns`` (default: all), ordered by column and then by level."""
        return [
            name
            for column in columns or self.levels
            for name in self.names_by_column[column]
        ]

    def level_number(self, column: str) -> Column:
        """Return the 1-based position of the row's value in the column's levels, or 0 if it is missing or unseen."""
        if not self.levels[column]:
            return lit(0)
        return zeroifnull(
            array_position(lit(self.levels[column]), as_column(column))
        ).cast("int")

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the encoded columns with their indicator columns."""
        collisions = {name.lower() for name in self.names()} & {
            name.lower() for name in df.columns
        }
        if collisions:
            raise ValueError(
                f"indicators would replace the columns {', '.join(sorted(collisions))}"
            )
        index_cols = {
            f"_level_{index}": column for index, column in enumerate(self.levels)
        }
        indicator_exprs = {
            name: f"{index_col} = {position}"
            for index_col, column in index_cols.items()
            for position, name in enumerate(self.names_by_column[column], start=1)
        }
        indexed_df = df.withColumns(
            {
                index_col: self.level_number(column)
                for index_col, column in index_cols.items()
            }
        )
        return with_expressions(indexed_df, indicator_exprs).drop(
            *index_cols, *self.levels
        )


def build_indicator_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per level: its ``indicator`` index (0-based, across ``columns`` in order), column and value."""
    sort_cols = [as_column(name).asc_nulls_last() for name in columns]
    return add_row_numbers(
        _distinct_levels(df, columns), *sort_cols, name="_indicator", start=0
    ).select(
        col("_indicator").cast("int").alias("indicator"),
        coalesce(*(when(as_column(name).isNotNull(), name) for name in columns)).alias(
            "column_name"
        ),
        coalesce(*(as_column(name).cast("string") for name in columns)).alias("value"),
    )


def encode_sparse(
    df: DataFrame, columns: Sequence[str], indicator_index: DataFrame, row_id: str
) -> DataFrame:
    """Replace ``columns`` with ``indicators``, an MLlib vector with one entry per row of ``indicator_index``.

    ``<column>_indicator`` holds the index of each column's active indicator, and ``indicator_count`` the vector
    size. ``indicator_index`` should be materialized, and ``columns`` must be in the order used to build it.
    """
    level_counts = dict(indicator_index.groupBy("column_name").count().collect())
    sizes = [level_counts.get(name, 0) for name in columns]
    lookups = {
        name: indicator_index.where(col("column_name") == name).select(
            col("value").try_cast(df.schema[name].dataType).alias(name),
            col("indicator").alias(f"{name}_indicator"),
        )
        for name in columns
    }
    indexed_df = (
        add_lookups(df, lookups, row_id)
        .drop(*columns)
        .withColumn("indicator_count", lit(sum(sizes)))
    )

    # MLlib drops each column's last category, so reserve that index for missing and unseen values.
    category_indexes = [
        coalesce(as_column(f"{name}_indicator") - offset, lit(size)).alias(
            f"_place_{offset}",
            metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}},
        )
        for name, size, offset in zip(columns, sizes, accumulate(sizes, initial=0))
        if size
    ]
    features_df = indexed_df.select("*", *category_indexes)
    input_cols = features_df.columns[len(indexed_df.columns) :]
    vec_cols = [f"{name}_vector" for name in input_cols]
    if input_cols:
        features_df = (
            OneHotEncoder(inputCols=input_cols, outputCols=vec_cols)
            .fit(features_df)
            .transform(features_df)
        )
    encoded_df = VectorAssembler(inputCols=vec_cols, outputCol="indicators").transform(
        features_df
    )
    # Clear the per-indicator metadata, which would repeat the whole index in every file's schema.
    return encoded_df.drop(*input_cols, *vec_cols).withMetadata("indicators", {})
