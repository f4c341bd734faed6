"""Reporting periods. Every job derives its date ranges from one as-of date."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

# Jobs never read the system clock, so reruns are reproducible. Scheduled runs pass their own date.
DEFAULT_AS_OF = date(2025, 3, 15)
FINANCIAL_YEAR_START_MONTH = 7
ONE_DAY = timedelta(days=1)
DAYS_IN_52_WEEKS = 364


def date_literal(day: date | None) -> Column:
    """Return a date literal. Unlike ``lit``, this supports years before 1000, which can result from typos."""
    return lit(day and day.isoformat()).cast("date")


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``. Omit a bound to leave it open-ended."""

    first: date = date.min
    last: date = date.max

    @property
    def day_count(self) -> int:
        return (self.last - self.first).days + 1

    def contains(self, day: Column | str = "date") -> Column:
        """Return whether a date falls within the period. Null dates evaluate to false."""
        day = col(day) if isinstance(day, str) else day
        in_period = day.isNotNull()
        if self.first != date.min:
            in_period &= day >= date_literal(self.first)
        if self.last != date.max:
            in_period &= day <= date_literal(self.last)
        return in_period

    def spanning(self, other: Period) -> Period:
        """Return the shortest period that covers both this period and ``other``."""
        return Period(min(self.first, other.first), max(self.last, other.last))

    def year_earlier(self) -> Period:
        return Period(add_months(self.first, -12), add_months(self.last, -12))

    def with_year_before(self) -> Period:
        """Return this period extended to start one year earlier."""
        return Period(
            add_months(self.first, -12) if self.first.year > 1 else date.min, self.last
        )

    def weeks_earlier(self, weeks: int) -> Period:
        return Period(
            self.first - timedelta(weeks=weeks), self.last - timedelta(weeks=weeks)
        )


ALL_DATES = Period()


def add_months(day: date, months: int) -> date:
    """Shift a date by whole months, clamping to the last day of a shorter month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(
        year, month_index + 1, min(day.day, monthrange(year, month_index + 1)[1])
    )


def calendar_month(day: date) -> Period:
    return Period(
        day.replace(day=1), day.replace(day=monthrange(day.year, day.month)[1])
    )


def calendar_year(year: int) -> Period:
    return Period(date(year, 1, 1), date(year, 12, 31))


def financial_year_of(
    day: date, start_month: int = FINANCIAL_YEAR_START_MONTH
) -> Period:
    start_date = date(
        day.year if day.month >= start_month else day.year - 1, start_month, 1
    )
    return Period(start_date, add_months(start_date, 12) - ONE_DAY)


def trailing_year(as_of: date) -> Period:
    """Return the open-ended period from the 2nd of the as-of month one year earlier. Future bookings are included."""
    return Period(first=add_months(as_of.replace(day=1), -12) + ONE_DAY)


def prior_trailing_year(as_of: date) -> Period:
    """Return the trailing year for the date twelve months before ``as_of``, ending on that date."""
    prior_as_of = add_months(as_of, -12)
    return Period(trailing_year(prior_as_of).first, prior_as_of)


def last_n_days(as_of: date, num_days: int) -> Period:
    return Period(as_of - timedelta(days=num_days - 1), as_of)


def last_sunday(as_of: date) -> date:
    """Return the latest Sunday on or before ``as_of``, which ends the last complete Monday-to-Sunday week."""
    return as_of - timedelta(days=as_of.isoweekday() % 7)


def last_complete_weeks(as_of: date, num_weeks: int) -> Period:
    return last_n_days(last_sunday(as_of), 7 * num_weeks)


def last_month_end(as_of: date) -> date:
    """Return the latest month-end date on or before ``as_of``."""
    return (as_of + ONE_DAY).replace(day=1) - ONE_DAY
