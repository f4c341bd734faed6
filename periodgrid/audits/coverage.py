"""Find coverage gaps between the budget, the calendar and actuals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_and,
    broadcast,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
)

from periodgrid.functions.dates import trunc_to_month
from periodgrid.functions.keys import normalize_key
from periodgrid.functions.labels import first_matching_label
from periodgrid.operators.aggregates import sum_by
from periodgrid.operators.columns import union_by_name
from periodgrid.operators.joins import flag_members
from periodgrid.operators.series import label_consecutive_runs
from periodgrid.periods import DEFAULT_AS_OF, Period, last_month_end, trailing_year
from periodgrid.plans.activity import (
    SERVICE_KEYS,
    get_budget_lines,
    get_budget_rows,
    cases,
    clinic_list,
    modality_list,
)
from periodgrid.plans.calendar import get_reporting_calendar
from periodgrid.plans.figures import get_exam_measures
from periodgrid.sources.tables import Source, open_tables


def off_grid_budget(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize budget rows with no matching calendar date, clinic or modality.

    ``fixable`` indicates whether normalizing the names would resolve the mismatch.
    """
    tables = open_tables(spark, source)
    # The calendar bounds the number of distinct dates, so broadcast them to avoid shuffling on a skewed date key.
    calendar_dates = broadcast(get_reporting_calendar(tables).select("date"))
    # Pre-aggregate by clinic and modality so the lookup joins process only a few rows per service.
    groups = (
        flag_members(get_budget_rows(tables), calendar_dates, "in_calendar")
        .groupBy("clinic", "modality", isnull("date").alias("undated"), "in_calendar")
        .agg(
            count("*").alias("row_count"),
            F.sum("budget_revenue").alias("budget_revenue"),
        )
    )
    for column, lookup in {
        "clinic": clinic_list(tables),
        "modality": modality_list(tables),
    }.items():
        normalized = normalize_key(column).alias(f"tidied_{column}")
        groups = flag_members(groups, lookup.select(column), f"{column}_known")
        groups = flag_members(
            groups.select("*", normalized),
            lookup.select(normalized),
            f"{column}_fixable",
        )

    reason = first_matching_label(
        no_date=col("undated"),
        unknown_clinic=~col("clinic_known"),
        unknown_modality=~col("modality_known"),
        outside_calendar=~col("in_calendar"),
    )
    is_fixable = (
        col("reason").startswith("unknown")
        & col("clinic_fixable")
        & col("modality_fixable")
    )
    unmatched = groups.withColumn("reason", reason).filter(isnotnull("reason"))
    group_keys = ["clinic", "modality", "reason"]
    return sum_by(
        unmatched,
        group_keys,
        ["row_count", "budget_revenue"],
        bool_and(is_fixable).alias("fixable"),
    )


def budget_coverage_gaps(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find services with activity but no budget, or budget but no activity, in each completed, budgeted month."""
    tables = open_tables(spark, source)
    completed_period = Period(last=last_month_end(as_of))
    month = trunc_to_month().alias("month")
    budget_lines = get_budget_lines(tables, SERVICE_KEYS, completed_period).withColumn(
        "budget_rows", lit(1)
    )
    lines = union_by_name(
        get_exam_measures(tables, SERVICE_KEYS, completed_period), budget_lines
    )
    gap = first_matching_label(
        no_budget=(col("exams") > 0) & (col("budget_rows") == 0),
        no_activity=(col("exams") <= 0) & (col("budget_revenue") > 0),
    )
    budgeted_months = get_budget_rows(tables).select(collect_set(month)).scalar()
    return (
        sum_by(
            lines, [month, *SERVICE_KEYS], ["exams", "budget_revenue", "budget_rows"]
        )
        .filter(gap.isNotNull() & array_contains(budgeted_months, col("month")))
        .select("month", *SERVICE_KEYS, gap.alias("gap"), "exams", "budget_revenue")
    )


def calendar_gap_audit(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find date ranges that have cases but no calendar rows, which the snapshot reports under year 0."""
    tables = open_tables(spark, source)
    daily_counts = (
        cases(tables).filter(trailing_year(as_of).contains()).groupBy("date").count()
    )
    gap_dates = flag_members(
        daily_counts, get_reporting_calendar(tables).select("date"), "covered"
    ).filter("NOT covered")
    # No partition keys are needed: this is one network-wide series with at most one row per day.
    return (
        label_consecutive_runs(gap_dates, [], "date")
        .groupBy("run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").cast("int").alias("day_count"),
            F.sum("count").alias("case_count"),
        )
        .drop("run")
    )
