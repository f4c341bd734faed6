"""Reporting calendar, holidays and working days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    date_format,
    datediff,
    explode,
    floor,
    last_day,
    lit,
    month,
    sequence,
    struct,
    weekday,
    weekofyear,
    year,
)

from periodgrid.functions.dates import (
    financial_year,
    financial_year_start,
    trunc_to_month,
    parse_leading_date,
)
from periodgrid.periods import FINANCIAL_YEAR_START_MONTH, Period, financial_year_of
from periodgrid.plans.activity import cases
from periodgrid.sources.tables import Source, Tables, open_tables

WORKING_WEEKDAYS = 5


def get_reporting_calendar(tables: Tables) -> DataFrame:
    """Return the finance team's calendar, keyed by ``date``."""
    return tables["calendar"].withColumnRenamed("date_value", "date")


def get_date_range(df: DataFrame) -> Period:
    """Return the period from the earliest to the latest ``date``, or an empty period if there are no dates."""
    min_date, max_date = df.select(F.min("date"), F.max("date")).first()
    return Period(min_date or date.max, max_date or date.min)


def get_holiday_dates(tables: Tables) -> DataFrame:
    """Return the distinct holiday dates, dropping values that cannot be parsed."""
    return (
        tables["public_holidays"]
        .select(parse_leading_date("date_value").alias("date"))
        .dropna()
        .distinct()
    )


def with_working_days(df: DataFrame, tables: Tables) -> DataFrame:
    """Add ``working_dates``: a sorted array of the Mondays to Fridays in each row's ``month``, excluding holidays."""
    holidays_df = (
        get_holiday_dates(tables)
        .groupBy(trunc_to_month().alias("month"))
        .agg(collect_list("date").alias("_holidays"))
    )
    weekdays = F.filter(
        sequence("month", last_day("month")),
        lambda day: weekday(day) < WORKING_WEEKDAYS,
    )
    working_dates = array_except(
        weekdays, coalesce("_holidays", array().cast("array<date>"))
    )
    return (
        df.join(holidays_df, "month", "left")
        .withColumn("working_dates", working_dates)
        .drop("_holidays")
    )


def add_date_attributes(
    df: DataFrame, start_month: int = FINANCIAL_YEAR_START_MONTH
) -> DataFrame:
    """Add date parts, English day and month names, ISO week, and financial year and week for each ``date``."""
    days_into_year = datediff("date", financial_year_start("date", start_month))
    return df.withColumns(
        {
            "year": year("date"),
            "month": month("date"),
            "day": F.day("date"),
            "day_name": date_format("date", "EEEE"),
            "month_name": date_format("date", "MMMM"),
            "week_number": weekofyear("date"),
            "financial_year": concat(
                lit("FY"), financial_year("date", start_month).cast("string")
            ),
            "financial_week": (floor(days_into_year / 7) + 1).cast("int"),
        }
    )


def flag_periods_to_date(
    df: DataFrame, as_of: date, start_month: int = FINANCIAL_YEAR_START_MONTH
) -> DataFrame:
    """Set ``mtd`` and ``fytd`` to 1 from the start of the as-of month or financial year through ``as_of``."""
    start_dates = {
        "mtd": as_of.replace(day=1),
        "fytd": financial_year_of(as_of, start_month).first,
    }
    return df.withColumns(
        {
            flag: Period(start, as_of).contains().cast("int")
            for flag, start in start_dates.items()
        }
    )


def calendar_dimension(
    spark: SparkSession, source: Source, start_month: int = FINANCIAL_YEAR_START_MONTH
) -> DataFrame:
    """Build a contiguous date dimension from the earliest case through the latest booking."""
    bounds_df = cases(open_tables(spark, source)).agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    return add_date_attributes(
        bounds_df.select(explode(sequence("first", "last")).alias("date")), start_month
    )


def period_to_date_flags(
    spark: SparkSession,
    source: Source,
    as_of: date = date(2025, 2, 10),
    start_month: int = FINANCIAL_YEAR_START_MONTH,
) -> DataFrame:
    """Recompute the calendar's period-to-date flags for ``as_of`` and mark which rows ``changed``."""
    flags = struct("mtd", "fytd")
    stored_df = get_reporting_calendar(open_tables(spark, source)).withColumn(
        "stored", flags
    )
    recomputed_df = flag_periods_to_date(stored_df, as_of, start_month)
    return recomputed_df.select(
        "date", "mtd", "fytd", (flags != col("stored")).alias("changed")
    )
