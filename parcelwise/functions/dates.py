"""Strict date parsing and calendar features, independent of locale and time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    ceil,
    lit,
    nullifzero,
    replace,
    split,
    trunc,
    try_element_at,
    when,
)

from parcelwise.functions.expressions import as_column

# English month names, in calendar order.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Length in months of each calendar period. Periods are aligned to January.
MONTHS_PER_PERIOD = {"month": 1, "two_months": 2, "quarter": 3, "half_year": 6}
PERIOD_TYPES = ("week", *MONTHS_PER_PERIOD)

# Matches exactly yyyy-MM-dd or yyyy/MM/dd. Year 0000 is rejected because the calendar has no year 0.
_DATE_PATTERN = r"\A(?!0000)\d{4}([-/])(?:0[1-9]|1[0-2])\1[0-3]\d\z"


def parse_day(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` or ``yyyy/MM/dd`` date, or return null if invalid. No trimming or format inference."""
    text = as_column(text)
    return when(
        text.rlike(_DATE_PATTERN), replace(text, lit("/"), lit("-")).try_cast("date")
    )


def date_parse_status(text: Column | str, day: Column | str) -> Column:
    """Return the status of parsing ``text`` into ``day``: 'ok', 'missing' (null or empty) or 'unreadable'."""
    return (
        when(as_column(day).isNotNull(), "ok")
        .when(as_column(text) != "", "unreadable")
        .otherwise("missing")
    )


def month_name(day: Column | str) -> Column:
    """Return the full English month name of a date."""
    return try_element_at(_month_names(), F.month(as_column(day)))


def quarter_of_month_name(name: Column | str) -> Column:
    """Return the calendar quarter (1 to 4) of a full month name, or null for any other string."""
    month = nullifzero(array_position(_month_names(), as_column(name)))
    return ceil(month / 3).cast("int")


def quarter_flags(
    quarter: Column | str, quarters: tuple[int, ...] = (1, 2, 3)
) -> dict[str, Column]:
    """Build a non-null ``q<n>_transaction`` flag per listed quarter. By default Q4 is the reference level."""
    quarter = as_column(quarter)
    return {f"q{n}_transaction": quarter.eqNullSafe(n) for n in quarters}


def period_start(day: Column | str, period_type: str) -> Column:
    """Truncate a date to the start of its period (one of ``PERIOD_TYPES``). Weeks start on Monday."""
    day = as_column(day)
    if period_type == "week":
        return trunc(day, "week")
    return add_months(
        trunc(day, "month"), -((F.month(day) - 1) % MONTHS_PER_PERIOD[period_type])
    )


def _month_names() -> Column:
    return split(lit(" ".join(MONTH_NAMES)), " ")
