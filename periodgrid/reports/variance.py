"""Budget variance reports by service and clinic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    last_day,
    least,
    lit,
    size,
    upper,
    when,
)

from periodgrid.functions.dates import (
    financial_year_start,
    trunc_to_week,
    trunc_to_month,
)
from periodgrid.functions.numbers import to_money, safe_divide
from periodgrid.operators.aggregates import sum_by
from periodgrid.operators.columns import union_by_name
from periodgrid.operators.prior_year import (
    LeapDayPolicy,
    get_prior_column_names,
    add_prior_measures,
)
from periodgrid.operators.series import (
    fill_gaps,
    label_consecutive_runs,
    cumulative_window,
)
from periodgrid.periods import DEFAULT_AS_OF, Period, calendar_month, last_sunday
from periodgrid.plans.activity import (
    ACTUAL_MEASURES,
    BUDGET_MEASURES,
    CLINIC_KEYS,
    SERVICE_KEYS,
    SERVICE_DAY_KEYS,
    get_budget_lines,
)
from periodgrid.plans.calendar import (
    get_date_range,
    get_reporting_calendar,
    with_working_days,
)
from periodgrid.plans.figures import get_activity_measures, get_revenue_measures
from periodgrid.sources.tables import Source, Tables, open_tables

REVENUE_AND_BUDGET = ["revenue", "budget_revenue"]


def _union_revenue_and_budget(tables: Tables, period: Period) -> DataFrame:
    return union_by_name(
        get_revenue_measures(tables, SERVICE_KEYS, period),
        get_budget_lines(tables, SERVICE_KEYS, period),
    )


def weekly_variance_report(spark: SparkSession, source: Source) -> DataFrame:
    """Compare exams and revenue with budget and prior year, per service and financial week."""
    tables = open_tables(spark, source)
    week_keys = ["financial_year", "financial_week"]
    weeks_df = (
        get_reporting_calendar(tables).select("date", *week_keys).dropna().distinct()
    )
    period = get_date_range(weeks_df)
    actuals_df = get_activity_measures(tables, SERVICE_KEYS, period.with_year_before())
    lines_df = union_by_name(
        add_prior_measures(actuals_df, ACTUAL_MEASURES, LeapDayPolicy.DROP.next_year()),
        get_budget_lines(tables, SERVICE_KEYS, period),
    )
    totals_df = sum_by(
        lines_df.join(weeks_df, "date"),
        [*week_keys, *SERVICE_KEYS],
        [*ACTUAL_MEASURES, *BUDGET_MEASURES, *get_prior_column_names(ACTUAL_MEASURES)],
    )
    return totals_df.withColumn(
        "revenue_variance", to_money(col("revenue") - col("budget_revenue"))
    )


def period_to_date_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each service's revenue with budget and prior year over the dates the calendar flags as MTD or FYTD."""
    tables = open_tables(spark, source)
    flags_df = get_reporting_calendar(tables).unpivot(
        "date", ["mtd", "fytd"], "flag", "is_set"
    )
    period_dates_df = (
        flags_df.filter("is_set = 1")
        .select("date", upper("flag").alias("period_name"))
        .distinct()
    )
    period = get_date_range(period_dates_df)
    actuals_df = get_revenue_measures(tables, SERVICE_KEYS, period.with_year_before())
    lines_df = union_by_name(
        add_prior_measures(actuals_df, ["revenue"], LeapDayPolicy.DROP.next_year()),
        get_budget_lines(tables, SERVICE_KEYS, period),
    )
    totals_df = sum_by(
        lines_df.join(period_dates_df, "date"),
        ["period_name", *SERVICE_KEYS],
        [*REVENUE_AND_BUDGET, "revenue_prior"],
    )
    return totals_df.withColumns(
        {
            "budget_ratio": safe_divide("revenue", "budget_revenue"),
            "prior_ratio": safe_divide("revenue", "revenue_prior"),
        }
    )


def fiscal_running_totals(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each service's daily running totals of revenue and budget within the month and financial year.

    Totals are computed on the dates that have data and then forward-filled across the gaps, so the
    dense result is never shuffled.
    """
    lines_df = _union_revenue_and_budget(open_tables(spark, source), Period(last=as_of))
    daily_df = sum_by(lines_df, SERVICE_DAY_KEYS, REVENUE_AND_BUDGET).withColumn(
        "year_start", financial_year_start()
    )
    service_year_keys = [*SERVICE_KEYS, "year_start"]
    windows = {
        "fytd": cumulative_window(service_year_keys, "date"),
        "mtd": cumulative_window([*service_year_keys, trunc_to_month()], "date"),
    }
    running_totals = {
        f"{name}_{period}": F.sum(measure).over(window)
        for period, window in windows.items()
        for name, measure in {"revenue": "revenue", "budget": "budget_revenue"}.items()
    }
    end_date = least(add_months("year_start", 12) - 1, lit(as_of))
    filled_df = fill_gaps(
        daily_df.withColumns(running_totals),
        service_year_keys,
        "date",
        first=col("year_start"),
        last=end_date,
    )

    on_or_after_observed = col("date") >= col("observed")
    in_observed_month = on_or_after_observed & (col("date") <= last_day("observed"))
    measure_conditions = {
        "revenue": col("date") == col("observed"),
        "revenue_mtd": in_observed_month,
        "revenue_fytd": on_or_after_observed,
        "budget_mtd": in_observed_month,
        "budget_fytd": on_or_after_observed,
    }
    measure_exprs = (
        to_money(when(condition, col(name))).alias(name)
        for name, condition in measure_conditions.items()
    )
    return filled_df.select(*SERVICE_DAY_KEYS, *measure_exprs)


def month_end_run_rate(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Project each clinic's month-end revenue from its working-day run rate and compare it with budget."""
    tables = open_tables(spark, source)
    month = calendar_month(as_of)
    lines_df = union_by_name(
        get_revenue_measures(tables, CLINIC_KEYS, Period(month.first, as_of)),
        get_budget_lines(tables, CLINIC_KEYS, month),
    )
    totals_df = with_working_days(
        sum_by(
            lines_df,
            [trunc_to_month().alias("month"), *CLINIC_KEYS],
            REVENUE_AND_BUDGET,
        ),
        tables,
    )
    elapsed_working_days = size(F.filter("working_dates", lambda day: day <= as_of))
    projected_revenue = safe_divide(
        col("revenue").cast("double") * size("working_dates"), elapsed_working_days
    )
    return totals_df.select(
        *CLINIC_KEYS,
        col("revenue").alias("revenue_mtd"),
        "budget_revenue",
        projected_revenue.alias("projected"),
    ).withColumn("projected_ratio", safe_divide("projected", "budget_revenue"))


def budget_miss_streaks(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, min_weeks: int = 3
) -> DataFrame:
    """Find streaks of at least ``min_weeks`` consecutive completed weeks in which a service's revenue was below budget."""
    lines_df = _union_revenue_and_budget(
        open_tables(spark, source), Period(last=last_sunday(as_of))
    )
    weekly_df = sum_by(
        lines_df, [*SERVICE_KEYS, trunc_to_week().alias("week")], REVENUE_AND_BUDGET
    )
    return (
        label_consecutive_runs(
            weekly_df.filter("budget_revenue > 0 AND revenue < budget_revenue"),
            SERVICE_KEYS,
            "week",
            step_days=7,
        )
        .groupBy(*SERVICE_KEYS, "run")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            count("*").cast("int").alias("week_count"),
            to_money(F.sum(col("budget_revenue") - col("revenue"))).alias("shortfall"),
        )
        .filter(col("week_count") >= min_weeks)
        .drop("run")
    )
