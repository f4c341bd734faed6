"""Variants of the daily fact and the snapshot in which every source row is counted exactly once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from periodgrid.operators.comparison import build_comparison_grid
from periodgrid.operators.prior_year import LeapDayPolicy, get_prior_column_names
from periodgrid.periods import DEFAULT_AS_OF, Period, financial_year_of, trailing_year
from periodgrid.plans.activity import (
    ACTUAL_MEASURES,
    BUDGET_MEASURES,
    SERVICE_DAY_KEYS,
    get_budget_lines,
    get_clinic_keys,
    get_modality_keys,
)
from periodgrid.plans.figures import get_activity_measures, compute_daily_totals
from periodgrid.sources.tables import Source, open_tables


def daily_fact_reconciled(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the daily fact with codes normalized before aggregation, keeping null codes and revenue without volume."""
    return compute_daily_totals(open_tables(spark, source), trailing_year(as_of))


def snapshot_reconciled(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build an additive snapshot with one row per day and listed service, through the end of the financial year.

    Prior-year values for 29 February are added to 28 February, so no revenue is dropped from the comparison.
    """
    tables = open_tables(spark, source)
    grid_df = build_comparison_grid(
        get_activity_measures(tables),
        dimensions=[get_clinic_keys(tables), get_modality_keys(tables)],
        measures=ACTUAL_MEASURES,
        period=Period(trailing_year(as_of).first, financial_year_of(as_of).last),
        leap_day=LeapDayPolicy.FOLD,
        plan=get_budget_lines(tables),
    )
    return grid_df.select(
        *SERVICE_DAY_KEYS,
        *BUDGET_MEASURES,
        *ACTUAL_MEASURES,
        *get_prior_column_names(ACTUAL_MEASURES),
    )
