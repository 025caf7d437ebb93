"""Spark SQL string builders for operators that generate an expression per column or coefficient.

Every ``Column`` operation is a call into the JVM, so wide projections are much faster to plan from SQL
strings. Only identifiers and numbers are interpolated; string values from the data are always passed via ``lit``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, FloatType, StructField


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: Column | str) -> Column:
    """Convert an exact column name to a ``Column``. A ``Column`` is returned unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value


def number(value: float | None) -> str:
    """Return a full-precision SQL double literal. None and NaN become null."""
    if value is None or math.isnan(value):
        return "CAST(NULL AS double)"
    return f"CAST('{value}' AS double)" if math.isinf(value) else f"({float(value)!r}D)"


def measured(name: str) -> str:
    """Return SQL that casts a column to double and replaces NaN with null."""
    return f"nanvl(CAST({quoted(name)} AS double), NULL)"


def supports_nan(field: StructField) -> bool:
    """Return whether the column's data type can hold NaN."""
    return isinstance(field.dataType, (DoubleType, FloatType))


def is_present(field: StructField) -> str:
    """Return a SQL predicate that the column is neither null nor NaN. Empty strings count as present."""
    name = quoted(field.name)
    return (
        f"({name} IS NOT NULL AND NOT isnan({name}))"
        if supports_nan(field)
        else f"({name} IS NOT NULL)"
    )


def all_of(conditions: Iterable[str]) -> str:
    """Combine SQL conditions with AND, returning ``true`` if there are none."""
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def count_true(conditions: Iterable[str]) -> str:
    """Return SQL that counts the true conditions per row. The conditions must never be null."""
    return (
        "("
        + (" + ".join(f"CAST({condition} AS int)" for condition in conditions) or "0")
        + ")"
    )


def weighted_sum(
    terms: Iterable[str], weights: Iterable[float], intercept: float | None = 0.0
) -> str:
    """Return SQL for ``intercept + sum(weight * term)``, which is null if any term is null."""
    products = (
        f"{number(weight)} * ({term})"
        for term, weight in zip(terms, weights, strict=True)
    )
    return "(" + " + ".join([number(intercept), *products]) + ")"


def stack_rows(rows: Sequence[Iterable[object]], *names: str) -> str:
    """Return a SQL ``stack`` call that expands each input row into ``rows``, with the given column names."""
    values = ", ".join(str(value) for row in rows for value in row)
    return f"stack({len(rows)}, {values}) AS ({', '.join(names)})"


def array_of(elements: Iterable[str]) -> str:
    """Return SQL for an array of the given expressions."""
    return f"array({', '.join(elements)})"
