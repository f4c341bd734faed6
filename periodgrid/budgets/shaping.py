"""Redistribute the revenue budget without changing its totals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, signum, size, when

from periodgrid.functions.dates import trunc_to_month
from periodgrid.functions.numbers import CENT, to_cents, to_money
from periodgrid.operators.aggregates import sum_by
from periodgrid.operators.balancing import rake_to_margins
from periodgrid.operators.columns import union_by_name
from periodgrid.periods import DEFAULT_AS_OF, calendar_year, financial_year_of
from periodgrid.plans.activity import (
    BUDGET_KEYS,
    SERVICE_KEYS,
    get_budget_lines,
    get_budget_rows,
)
from periodgrid.plans.calendar import with_working_days
from periodgrid.plans.figures import get_revenue_measures
from periodgrid.sources.tables import Source, open_tables


def budget_daily_phasing(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each month's revenue budget evenly across its working days.

    Remainder cents are assigned to the earliest days.
    """
    tables = open_tables(spark, source)
    budget_rows = get_budget_rows(tables).dropna(
        subset=[*BUDGET_KEYS, "budget_revenue"]
    )
    monthly_totals = sum_by(
        budget_rows,
        [trunc_to_month().alias("month"), "clinic", "modality"],
        ["budget_revenue"],
    )
    total = col("budget_revenue")
    day_count = size("working_dates")
    remainder = total % (day_count * CENT)
    daily_shares = (
        with_working_days(monthly_totals, tables)
        .filter(day_count > 0)
        .withColumns(
            {
                "share": to_money((total - remainder) / day_count),
                "leftover": to_cents(remainder),
            }
        )
        .select("*", posexplode("working_dates").alias("position", "date"))
    )
    extra_cents = when(
        col("position") < F.abs("leftover"), signum("leftover").cast("int")
    ).otherwise(0)
    return daily_shares.select(
        *BUDGET_KEYS,
        to_money(col("share") + extra_cents * CENT).alias("budget_revenue"),
    )


def budget_balancing(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, sweeps: int = 20
) -> DataFrame:
    """Rebalance this financial year's budget to the previous calendar year's service mix.

    Uses iterative proportional fitting: modality totals match their budgets exactly, and clinic totals
    converge towards theirs with each iteration.
    """
    tables = open_tables(spark, source)
    lines = union_by_name(
        get_revenue_measures(tables, SERVICE_KEYS, calendar_year(as_of.year - 1)),
        get_budget_lines(tables, SERVICE_KEYS, financial_year_of(as_of)),
    )
    services = sum_by(lines, SERVICE_KEYS, ["revenue", "budget_revenue"]).filter(
        "revenue > 0 AND budget_revenue > 0"
    )
    return rake_to_margins(
        services, "clinic_key", "modality_key", "revenue", "budget_revenue", sweeps
    )
