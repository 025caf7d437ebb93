"""Numeric column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import java_method, lit, log, nanvl, rint, when

from parcelwise.functions.expressions import as_column


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(as_column(value), lit(None))


def log_ratio(estimate: Column | str, actual: Column | str) -> Column:
    """Compute ``ln(estimate) - ln(actual)``: positive for an overestimate, null unless both values are positive."""
    return log(nan_as_null(estimate)) - log(nan_as_null(actual))


def age_in_year(year: int, year_built: Column | str) -> Column:
    """Compute the age as of ``year`` from ``year_built``."""
    return year - nan_as_null(year_built)


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Round half to even by scaling, rounding and unscaling in double precision, matching NumPy."""
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale


def f_upper_tail(
    statistic: Column, numerator_dof: Column, denominator_dof: Column
) -> Column:
    """Compute the upper-tail probability (p-value) of an F statistic, or null if ``statistic`` is null.

    Spark SQL has no distribution functions, so this calls the regularized incomplete beta function of
    Apache Commons Math, which ships with Spark.
    """
    x = denominator_dof / (denominator_dof + numerator_dof * statistic)
    beta_class = lit("org.apache.commons.math3.special.Beta")
    p_value = java_method(
        beta_class, lit("regularizedBeta"), x, denominator_dof / 2, numerator_dof / 2
    )
    return when(statistic.isNotNull(), p_value.cast("double"))
