"""Column functions for formatting numeric codes as strings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_string, isnan, regexp_replace, when

from parcelwise.functions.expressions import as_column


def fixed_decimal_text(value: Column | str, decimals: int = 6) -> Column:
    """Format a number in fixed-point notation with ``decimals`` decimal places. Null and NaN become null."""
    value = as_column(value).cast("double")
    # The decimal cast is the fast path; fall back to format_string for values that overflow a decimal.
    fallback = when(
        value.isNotNull() & ~isnan(value), format_string(f"%.{decimals}f", value)
    )
    return coalesce(value.try_cast(f"decimal(38, {decimals})").cast("string"), fallback)


def code_text(value: Column | str) -> Column:
    """Format a fractional code with one to six decimal places (``6999.0``, ``60371234.56``)."""
    return regexp_replace(fixed_decimal_text(value), "0{1,5}$", "")


def recode(
    value: Column | str, labels: Mapping[object, str], otherwise: Column
) -> Column:
    """Map codes to their labels, using ``otherwise`` for unmapped values."""
    value = as_column(value)
    return coalesce(
        *(when(value == code, label) for code, label in labels.items()), otherwise
    )
