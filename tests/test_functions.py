"""Tests for row-level date, text and numeric functions."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from parcelwise.functions import dates, numeric, text
from parcelwise.functions.expressions import number
from tests.helpers import make_df


def apply_to_values(spark, function, values):
    return [
        row[0]
        for row in make_df(spark, value=values).select(function("value")).collect()
    ]


def test_parse_day_accepts_only_valid_strictly_formatted_dates(spark):
    valid = {
        "2017-03-04": date(2017, 3, 4),
        "2016/02/29": date(2016, 2, 29),
        "0001-01-01": date(1, 1, 1),
    }
    invalid = [
        "2017-02-29",
        "2017-03/04",
        "17-6-3",
        "2017-04",
        " 2017-03-04",
        "2017-03-04\n",
        "0000-01-01",
        "",
        None,
    ]
    assert apply_to_values(spark, dates.parse_day, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_date_parse_status_distinguishes_missing_from_malformed(spark):
    raw_dates = ["2017-01-01", "", None, " "]
    statuses = apply_to_values(
        spark,
        lambda value: dates.date_parse_status(value, dates.parse_day(value)),
        raw_dates,
    )
    assert statuses == ["ok", "missing", "missing", "unreadable"]


def test_maps_dates_to_month_names_and_month_names_to_quarters(spark):
    assert apply_to_values(
        spark, dates.month_name, [date(2017, 3, 1), date(1999, 11, 30), None]
    ) == ["March", "November", None]
    names = ["March", "April", "December", "march", None]
    assert apply_to_values(spark, dates.quarter_of_month_name, names) == [
        1,
        2,
        4,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("period", "start"),
    [
        ("week", date(2017, 12, 25)),
        ("month", date(2017, 12, 1)),
        ("two_months", date(2017, 11, 1)),
        ("quarter", date(2017, 10, 1)),
        ("half_year", date(2017, 7, 1)),
    ],
)
def test_period_start_truncates_dates(spark, period, start):
    assert apply_to_values(
        spark, lambda day: dates.period_start(day, period), [date(2017, 12, 31), start]
    ) == [start, start]


def test_code_text_avoids_scientific_notation(spark):
    codes = [60371234.56, 6999.0, 1e-6, 60371234.1234567, -100.0, 1e40, math.nan, None]
    expected = [
        "60371234.56",
        "6999.0",
        "0.000001",
        "60371234.123457",
        "-100.0",
        f"{10**40}.0",
        None,
        None,
    ]
    assert apply_to_values(spark, text.code_text, codes) == expected


def test_recode_falls_back_for_unmapped_codes(spark):
    names = apply_to_values(
        spark,
        lambda code: text.recode(code, {1: "one"}, text.code_text(code)),
        [1.0, 1.5, None],
    )
    assert names == ["one", "1.5", None]


def test_log_ratio_is_null_unless_both_inputs_are_positive(spark):
    ratios = apply_to_values(
        spark,
        lambda price: numeric.log_ratio(lit(10.0), price),
        [10.0, 5.0, 0.0, -1.0, math.nan, None],
    )
    assert ratios == [0, pytest.approx(math.log(2)), None, None, None, None]


def test_round_half_even_uses_double_arithmetic(spark):
    assert apply_to_values(
        spark, lambda value: numeric.round_half_even(value, 2), [0.125, 0.135, 1.015]
    ) == [0.12, 0.14, 1.01]


@pytest.mark.parametrize("denominator", [1, 10, 10**7])
def test_f_upper_tail_matches_closed_form_for_two_degrees_of_freedom(
    spark, denominator
):
    statistics = [0.0, 0.5, 3.0, 20.0]
    p_values = apply_to_values(
        spark,
        lambda f: numeric.f_upper_tail(col(f), lit(2), lit(denominator)),
        [*statistics, None],
    )
    assert p_values[:-1] == pytest.approx(
        [(1 + 2 * f / denominator) ** (-denominator / 2) for f in statistics], rel=1e-7
    )
    assert p_values[-1] is None


def test_number_literals_preserve_full_precision(spark):
    values = [0.1, -1 / 3, 5e-324, 1.7976931348623157e308, -math.inf, None]
    assert list(spark.range(1).selectExpr(*map(number, values)).first()) == values
