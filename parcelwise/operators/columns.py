"""Helpers for selecting, renaming and dropping columns."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from parcelwise.functions.expressions import supports_nan, quoted


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any ``columns`` that are missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {', '.join(missing)}")


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` in the given order. Names are treated literally, not parsed as expressions."""
    return df.selectExpr(*map(quoted, columns))


def select_renamed(df: DataFrame, rename_map: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``rename_map``, in order, and alias them to their new names."""
    require_columns(df, rename_map)
    return df.selectExpr(
        *(f"{quoted(old)} AS {quoted(new)}" for old, new in rename_map.items())
    )


def without_columns(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raises if a column does not exist."""
    require_columns(df, columns)
    return df.drop(*columns)


def numeric_column_names(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric column names, except those in ``exclude`` (typically IDs, coordinates or the target)."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Apply SQL expressions like ``withColumns``: replace existing columns in place and append new ones."""
    merged = {**{name: quoted(name) for name in df.columns}, **expressions}
    return df.selectExpr(
        *(
            sql if sql == quoted(name) else f"{sql} AS {quoted(name)}"
            for name, sql in merged.items()
        )
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every column, so missing values have a single representation."""
    return with_expressions(
        df,
        {
            f.name: f"nanvl({quoted(f.name)}, NULL)"
            for f in df.schema
            if supports_nan(f)
        },
    )
