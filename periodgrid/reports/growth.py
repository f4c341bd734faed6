"""Year-on-year comparisons, each adjusting for one confounding factor."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, size, when

from periodgrid.functions.dates import month_index, trunc_to_month
from periodgrid.functions.numbers import to_double, to_money, safe_divide
from periodgrid.operators.aggregates import sum_by
from periodgrid.operators.columns import union_by_name
from periodgrid.operators.grid import build_date_range
from periodgrid.operators.joins import flag_members
from periodgrid.operators.prior_year import get_prior_column_names, add_prior_measures
from periodgrid.periods import (
    DAYS_IN_52_WEEKS,
    DEFAULT_AS_OF,
    Period,
    add_months,
    financial_year_of,
    last_month_end,
    trailing_year,
)
from periodgrid.plans.activity import (
    ACTUAL_MEASURES,
    CLINIC_KEYS,
    SERVICE_KEYS,
    SERVICE_DAY_KEYS,
    get_activity_lines,
)
from periodgrid.plans.calendar import get_holiday_dates, with_working_days
from periodgrid.plans.figures import get_activity_measures, get_exam_measures
from periodgrid.sources.tables import Source, open_tables


def price_volume_mix(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build a year-on-year revenue bridge per clinic for the financial year's completed months.

    For exams performed in both years, ``after_volume`` applies the volume effect, ``after_mix`` adds the
    mix effect, and ``revenue`` adds the price effect. ``other_change`` is the change from all other exams.
    """
    period_end = last_month_end(as_of)
    current_period = Period(financial_year_of(period_end).first, period_end)
    prior_period = current_period.year_earlier()
    lines_df = get_activity_lines(
        open_tables(spark, source), CLINIC_KEYS, current_period.spanning(prior_period)
    )
    lines_df = lines_df.filter(current_period.contains() | prior_period.contains())
    measure_exprs = {
        name: when(current_period.contains(), col(name)) for name in ACTUAL_MEASURES
    } | {
        alias: when(prior_period.contains(), col(name))
        for name, alias in zip(ACTUAL_MEASURES, get_prior_column_names(ACTUAL_MEASURES))
    }
    exam_totals_df = sum_by(
        lines_df.withColumns(measure_exprs),
        [*CLINIC_KEYS, "ex_serial"],
        list(measure_exprs),
    )

    in_both_years = (col("exams") > 0) & (col("exams_prior") > 0)

    def sum_comparable(value: Column) -> Column:
        return F.sum(when(in_both_years, value))

    exams, revenue, exams_prior, revenue_prior = map(col, measure_exprs)
    return (
        exam_totals_df.groupBy(*CLINIC_KEYS)
        .agg(
            to_money(sum_comparable(revenue_prior)).alias("revenue_prior"),
            safe_divide(
                to_double(sum_comparable(revenue_prior)) * sum_comparable(exams),
                sum_comparable(exams_prior),
            ).alias("after_volume"),
            sum_comparable(
                safe_divide(to_double(revenue_prior) * exams, exams_prior)
            ).alias("after_mix"),
            to_money(sum_comparable(revenue)).alias("revenue"),
            to_money(F.sum(when(~in_both_years, revenue - revenue_prior))).alias(
                "other_change"
            ),
        )
        .filter(isnotnull("after_mix"))
    )


def same_weekday_comparison(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each service's daily actuals with 52 weeks earlier, flagging pairs where only one date is a holiday."""
    tables = open_tables(spark, source)
    report_period = Period(trailing_year(as_of).first, as_of)
    lines_df = get_activity_measures(
        tables, SERVICE_KEYS, report_period.spanning(report_period.weeks_earlier(52))
    )
    with_prior_df = add_prior_measures(
        lines_df, ACTUAL_MEASURES, col("date") + DAYS_IN_52_WEEKS
    ).filter(report_period.contains())
    measures = [*ACTUAL_MEASURES, *get_prior_column_names(ACTUAL_MEASURES)]
    holidays_df = get_holiday_dates(tables)
    return (
        sum_by(with_prior_df, SERVICE_DAY_KEYS, measures)
        .withColumn("prior_date", col("date") - DAYS_IN_52_WEEKS)
        .transform(flag_members, holidays_df, "is_holiday")
        .transform(flag_members, holidays_df.toDF("prior_date"), "was_holiday")
        .select(
            *SERVICE_DAY_KEYS,
            "prior_date",
            *measures,
            expr("is_holiday <> was_holiday").alias("holiday_mismatch"),
        )
    )


def like_for_like_growth(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, months: int = 14
) -> DataFrame:
    """Compute revenue growth in the latest completed months for clinics with exams in 13 consecutive months."""
    period_end = last_month_end(as_of)
    report_period = Period(
        add_months(period_end.replace(day=1), 1 - months), period_end
    )
    lines_df = get_activity_measures(
        open_tables(spark, source),
        CLINIC_KEYS,
        report_period.spanning(report_period.year_earlier()),
    )
    month_window = Window.partitionBy(*CLINIC_KEYS).orderBy("month_number")
    clinic_months_df = (
        sum_by(
            lines_df, [trunc_to_month().alias("month"), *CLINIC_KEYS], ACTUAL_MEASURES
        )
        .withColumn("month_number", month_index("month"))
        .withColumn(
            "comparable",
            count_if(col("exams") > 0).over(month_window.rangeBetween(-12, 0)) == 13,
        )
        .withColumn(
            "year_ago", F.max("revenue").over(month_window.rangeBetween(-12, -12))
        )
        .filter(report_period.contains("month"))
    )
    is_comparable = col("comparable")
    measure_exprs = {
        "comparable_clinics": is_comparable.cast("long"),
        "revenue": when(is_comparable, col("revenue")),
        "revenue_prior": when(is_comparable, col("year_ago")),
        "other_revenue": when(~is_comparable, col("revenue")),
    }
    month_spine_df = build_date_range(spark, report_period).select(
        trunc_to_month().alias("month")
    )
    totals_df = sum_by(
        union_by_name(clinic_months_df.withColumns(measure_exprs), month_spine_df),
        ["month"],
        list(measure_exprs),
    )
    growth_ratio = safe_divide("revenue", "revenue_prior").alias("growth_ratio")
    return totals_df.select(
        "month",
        "comparable_clinics",
        "revenue",
        "revenue_prior",
        growth_ratio,
        "other_revenue",
    )


def working_day_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each clinic's monthly exams per working day with the same month of the prior year."""
    tables = open_tables(spark, source)
    monthly_df = sum_by(
        get_exam_measures(tables, CLINIC_KEYS),
        [trunc_to_month().alias("month"), *CLINIC_KEYS],
        ["exams"],
    )
    prior_year_window = (
        Window.partitionBy(*CLINIC_KEYS)
        .orderBy(month_index("month"))
        .rangeBetween(-12, -12)
    )
    return (
        with_working_days(monthly_df, tables)
        .select(
            "month", *CLINIC_KEYS, "exams", size("working_dates").alias("working_days")
        )
        .withColumn("daily_rate", safe_divide("exams", "working_days"))
        .withColumn("prior_rate", F.max("daily_rate").over(prior_year_window))
    )
