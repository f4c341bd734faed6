"""Expressions for dates and local timestamps, independent of the session's time zone and locale."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    datediff,
    dayofmonth,
    dayofyear,
    floor,
    hour,
    lit,
    make_date,
    minute,
    month,
    pmod,
    regexp_replace,
    second,
    substring,
    trunc,
    unix_date,
    when,
)

from periodgrid.periods import FINANCIAL_YEAR_START_MONTH

ISO_DATE_REGEX = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST_DATE_REGEX = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
# Regexes for each date pattern field, and for an ISO 8601 or SQL time suffix.
DATE_FIELD_REGEXES = {
    "yyyy": "(?<y>[0-9]{4})",
    "MM": "(?<m>[0-9]{2})",
    "M": "(?<m>[0-9]{1,2})",
    "dd": "(?<d>[0-9]{2})",
    "d": "(?<d>[0-9]{1,2})",
    "HH": "(?:[01][0-9]|2[0-3])",
    "H": "(?:[01]?[0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
    "T": "T",
}
TIME_SUFFIX_REGEX = r"[T ](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?\z"


def to_local_date(timestamp_col: str) -> Column:
    """Cast a local timestamp to a date. Spark pushes predicates on the result down to the scan."""
    return col(timestamp_col).cast("date")


def trunc_to_month(day: Column | str = "date") -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def trunc_to_week(day: Column | str = "date") -> Column:
    """Truncate a date to the Monday that starts its week."""
    return trunc(day, "week")


def weeks_since(start_date: date, day: Column | str = "date") -> Column:
    """Return the number of whole weeks from ``start_date`` to ``day``."""
    return floor(datediff(day, lit(start_date)) / 7).cast("int")


def month_index(day: Column | str) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(day) * 12 + month(day)


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format. Return null for any other input."""
    return when(text.rlike(ISO_DATE_REGEX), text.try_cast("date"))


def parse_iso_moment(text: Column) -> Column:
    """Parse yyyy-MM-dd, discarding an optional time suffix. Return null for any other suffix."""
    return parse_iso_date(regexp_replace(text, TIME_SUFFIX_REGEX, ""))


@dataclass(frozen=True)
class DateFormat:
    """Reads text that matches one of ``patterns``, such as ``dd/MM/yyyy`` or ``M/d/yyyy HH:mm``, from end to end.

    Times are dropped, and other text gives null. With ``trim``, outer spaces are ignored.
    """

    patterns: tuple[str, ...]
    trim: bool = False

    def __call__(self, text: Column) -> Column:
        text = F.trim(text) if self.trim else text
        regexes = map(_pattern_to_regex, self.patterns)
        candidates = (
            when(text.rlike(regex), regexp_replace(text, regex, "${y}-${m}-${d}"))
            for regex in regexes
        )
        return coalesce(
            *(
                when(~date_str.startswith("0000"), date_str.try_cast("date"))
                for date_str in candidates
            )
        )


def _pattern_to_regex(pattern: str) -> str:
    tokens = [match[0] for match in re.finditer(r"(.)\1*", pattern)]
    fields = [token for token in tokens if token.isascii() and token.isalpha()]
    if set(fields) - set(DATE_FIELD_REGEXES) or sorted(
        field[0] for field in fields if field[0] in "Mdy"
    ) != list("Mdy"):
        raise ValueError(
            f"{pattern!r} needs a year, a month and a day, and no field but {', '.join(DATE_FIELD_REGEXES)}"
        )
    return (
        r"\A"
        + "".join(DATE_FIELD_REGEXES.get(token, re.escape(token)) for token in tokens)
        + r"\z"
    )


def parse_leading_date(text: Column | str) -> Column:
    """Parse the yyyy-MM-dd prefix of a string, ignoring any time or other text after it."""
    return parse_iso_date(substring(text, 1, len("yyyy-MM-dd")))


def parse_typed_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd or dd/MM/yyyy format."""
    return parse_iso_date(regexp_replace(text, DAY_FIRST_DATE_REGEX, "$3-$2-$1"))


def format_date(day: Column) -> Column:
    """Format a date as yyyy-MM-dd."""
    return day.cast("string")


def trailing_year_cutoff(as_of: Column | str) -> Column:
    """Return the trailing year's exclusive lower bound: the first of the as-of month, one year earlier."""
    return add_months(trunc_to_month(as_of), -12)


def shift_year(day: Column | str = "date") -> Column:
    """Shift a date forward by one year; 29 February becomes 28 February."""
    return add_months(day, 12)


def is_leap_day(day: Column | str = "date") -> Column:
    """Return whether a date is 29 February; false for a null date."""
    return month(day).eqNullSafe(2) & dayofmonth(day).eqNullSafe(29)


def is_leap_year(year: Column | str) -> Column:
    return dayofyear(make_date(year, lit(12), lit(31))) == 366


def financial_year(
    day: Column | str = "date", start_month: int = FINANCIAL_YEAR_START_MONTH
) -> Column:
    """Return the calendar year in which a date's financial year ends."""
    return F.year(add_months(day, (13 - start_month) % 12))


def financial_year_start(
    day: Column | str = "date", start_month: int = FINANCIAL_YEAR_START_MONTH
) -> Column:
    """Return the first day of a date's financial year."""
    return add_months(trunc_to_month(day), -pmod(month(day) - start_month, lit(12)))


def time_bucket(timestamp_col: str, duration: timedelta) -> Column:
    """Return the index of the fixed-duration bucket that contains a local timestamp."""
    seconds = (
        unix_date(to_local_date(timestamp_col)).cast("long") * 86400
        + hour(timestamp_col) * 3600
        + minute(timestamp_col) * 60
        + second(timestamp_col)
    )
    return floor(seconds / duration.total_seconds())
