"""Operational reports on idle periods, holiday impact and forward bookings."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    isnotnull,
    lead,
    lit,
    when,
)

from periodgrid.functions.dates import weeks_since
from periodgrid.functions.numbers import to_money, safe_divide
from periodgrid.operators.aggregates import sum_by
from periodgrid.operators.columns import union_by_name
from periodgrid.operators.series import cumulative_window
from periodgrid.periods import DEFAULT_AS_OF, ONE_DAY, Period
from periodgrid.plans.activity import (
    CLINIC_KEYS,
    SERVICE_KEYS,
    SERVICE_DAY_KEYS,
    get_budget_lines,
)
from periodgrid.plans.calendar import get_holiday_dates
from periodgrid.plans.figures import get_exam_measures
from periodgrid.sources.tables import Source, open_tables


def idle_service_spells(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, min_days: int = 7
) -> DataFrame:
    """Find periods of at least ``min_days`` days in which a previously active service had no exams.

    Idle periods are derived from the gaps between active days, which avoids generating a row per idle day.
    """
    tables = open_tables(spark, source)
    history_period = Period(last=as_of)
    lines_df = union_by_name(
        get_exam_measures(tables, SERVICE_KEYS, history_period),
        get_budget_lines(tables, SERVICE_KEYS, history_period),
    )
    is_active = col("exams") > 0
    next_active_date = lead("last_active").over(
        Window.partitionBy(*SERVICE_KEYS).orderBy("last_active")
    )
    gaps_df = (
        sum_by(lines_df, SERVICE_DAY_KEYS, ["exams", "budget_revenue"])
        .withColumn(
            "last_active",
            F.max(when(is_active, col("date"))).over(
                cumulative_window(SERVICE_KEYS, "date")
            ),
        )
        .filter(isnotnull("last_active"))
        .groupBy(*SERVICE_KEYS, "last_active")
        .agg(
            to_money(F.sum(when(~is_active, col("budget_revenue")))).alias(
                "budget_revenue"
            )
        )
        .withColumn("last_date", coalesce(next_active_date - 1, lit(as_of)))
    )
    return gaps_df.select(
        *SERVICE_KEYS,
        (col("last_active") + 1).alias("first_date"),
        "last_date",
        datediff("last_date", "last_active").alias("day_count"),
        (col("last_date") == as_of).alias("ongoing"),
        "budget_revenue",
    ).filter(col("day_count") >= min_days)


def holiday_impact(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, weeks: int = 4
) -> DataFrame:
    """Compare each clinic's holiday exams with its non-holiday average for that weekday over the preceding ``weeks``."""
    tables = open_tables(spark, source)
    holidays_df = get_holiday_dates(tables)
    past_holidays_df = holidays_df.filter(col("date") <= as_of).withColumn(
        "holiday", col("date")
    )
    lookback_date = explode(
        array(*(col("holiday") - 7 * weeks_back for weeks_back in range(1, weeks + 1)))
    )
    baseline_dates_df = past_holidays_df.withColumn("date", lookback_date).join(
        holidays_df, "date", "left_anti"
    )
    is_baseline = col("date") != col("holiday")
    baseline_day_count = count_if(is_baseline).over(Window.partitionBy("holiday"))
    dates_df = union_by_name(past_holidays_df, baseline_dates_df).withColumn(
        "ordinary_days", baseline_day_count
    )

    daily_df = sum_by(
        get_exam_measures(tables, CLINIC_KEYS).join(dates_df, "date", "left_semi"),
        ["date", *CLINIC_KEYS],
        ["exams"],
    )
    measure_exprs = {
        "exams": when(~is_baseline, col("exams")),
        "ordinary_exams": when(is_baseline, col("exams")),
    }
    totals_df = sum_by(
        daily_df.join(dates_df, "date").withColumns(measure_exprs),
        ["holiday", "ordinary_days", *CLINIC_KEYS],
        list(measure_exprs),
    )
    return totals_df.select(
        col("holiday").alias("date"),
        *CLINIC_KEYS,
        "exams",
        safe_divide("ordinary_exams", "ordinary_days").alias("usual_exams"),
    ).withColumn("ratio", safe_divide("exams", "usual_exams"))


def forward_bookings(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, weeks: int = 13
) -> DataFrame:
    """Compare each service's booked and budgeted exams over the coming ``weeks``.

    The snapshot reports these bookings as future-dated actuals. ``fill`` is the ratio of booked to
    budgeted exams.
    """
    tables = open_tables(spark, source)
    horizon = Period(as_of + ONE_DAY, as_of + timedelta(weeks=weeks))
    lines_df = union_by_name(
        get_exam_measures(tables, SERVICE_KEYS, horizon),
        get_budget_lines(tables, SERVICE_KEYS, horizon),
    )
    week_start = (lit(horizon.first) + 7 * weeks_since(horizon.first)).alias(
        "week_start"
    )
    totals_df = sum_by(lines_df, [week_start, *SERVICE_KEYS], ["exams", "budget_exams"])
    return totals_df.withColumn(
        "fill", safe_divide("exams", "budget_exams")
    ).withColumnRenamed("exams", "booked_exams")
