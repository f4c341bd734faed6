"""Tests for column expressions and reporting periods."""

from datetime import date
from decimal import Decimal
from statistics import NormalDist

import pytest
from pyspark.sql.functions import lit

from periodgrid import periods
from periodgrid.functions import dates, numbers
from periodgrid.functions.keys import normalize_key
from periodgrid.periods import Period


def check(spark, column_fn, expected):
    """Assert that a column function maps each key of ``expected`` to its value."""
    results = (
        spark.range(1).select(*(column_fn(lit(value)) for value in expected)).first()
    )
    assert dict(zip(expected, results)) == expected


def test_normalize_key_uppercases_and_trims_spaces_but_not_tabs(spark):
    check(
        spark,
        normalize_key,
        {" ab ": "AB", "qöl": "QÖL", "a\t": "A\t", " a b": "A B", "  ": ""},
    )


def test_parse_typed_date_requires_valid_date_and_exact_format(spark):
    leap_day = date(2024, 2, 29)
    invalid_dates = [
        "2025-02-29",
        "2024-2-29",
        "02/29/2024",
        "2024-02-29 10:00",
        "2024-02-29\n",
        "0000-01-01",
        "2024",
        "",
    ]
    check(
        spark,
        dates.parse_typed_date,
        {"2024-02-29": leap_day, "29/02/2024": leap_day} | dict.fromkeys(invalid_dates),
    )


def test_parse_leading_date_allows_trailing_time(spark):
    check(
        spark,
        dates.parse_leading_date,
        {"2024-11-07 10:00": date(2024, 11, 7), " 2024-11-07": None, "soon": None},
    )


def test_parse_amount_accepts_only_plain_decimals(spark):
    invalid_amounts = [
        "1e3",
        "NaN",
        "1,200",
        "1.234",
        ".5",
        "5.",
        "+5",
        "1234567890123",
        "5\n",
    ]
    check(
        spark,
        numbers.parse_amount,
        {"-1.5": Decimal("-1.50"), "007": Decimal(7)} | dict.fromkeys(invalid_amounts),
    )


def test_is_leap_year_follows_century_rule(spark):
    check(
        spark,
        dates.is_leap_year,
        {1900: False, 2000: True, 2023: False, 2024: True, 2100: False},
    )


def test_shift_year_preserves_day_of_month_and_clamps_leap_day(spark):
    check(
        spark,
        dates.shift_year,
        {date(2024, 2, 29): date(2025, 2, 28), date(2023, 2, 28): date(2024, 2, 28)},
    )


@pytest.mark.parametrize("start_month", [1, 4, 7, 12])
def test_financial_year_expressions_match_python_periods(spark, start_month):
    days = [date(2024, month, day) for month in range(1, 13) for day in (1, 29)]
    financial_years = {day: periods.financial_year_of(day, start_month) for day in days}
    check(
        spark,
        lambda date_col: dates.financial_year(date_col, start_month),
        {day: financial_years[day].last.year for day in days},
    )
    check(
        spark,
        lambda date_col: dates.financial_year_start(date_col, start_month),
        {day: financial_years[day].first for day in days},
    )


def test_normal_cdf_matches_standard_library(spark):
    check(
        spark,
        numbers.normal_cdf,
        {
            z: pytest.approx(NormalDist().cdf(z), abs=2e-4)
            for z in (-40.0, -2.7, 0.0, 1.3)
        },
    )


def test_periods_derive_from_as_of_date():
    saturday = date(2025, 3, 15)
    assert periods.trailing_year(saturday) == Period(first=date(2024, 3, 2))
    assert periods.prior_trailing_year(saturday) == Period(
        date(2023, 3, 2), date(2024, 3, 15)
    )
    assert periods.prior_trailing_year(date(2024, 2, 29)).last == date(2023, 2, 28)
    assert periods.last_complete_weeks(saturday, 52) == Period(
        date(2024, 3, 11), date(2025, 3, 9)
    )
    assert periods.last_month_end(saturday) == date(2025, 2, 28)


def test_period_ending_on_as_of_date_is_complete():
    assert periods.last_sunday(date(2025, 3, 16)) == date(2025, 3, 16)
    assert periods.last_month_end(date(2025, 3, 31)) == date(2025, 3, 31)
