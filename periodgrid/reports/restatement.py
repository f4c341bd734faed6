"""Reports on monthly revenue restatements caused by late-arriving postings."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, datediff, greatest, isnotnull, lit

from periodgrid.functions.dates import to_local_date, month_index, trunc_to_month
from periodgrid.operators.aggregates import sum_by
from periodgrid.operators.series import add_cumulative_total
from periodgrid.periods import DEFAULT_AS_OF, financial_year_of
from periodgrid.plans.activity import CLINIC_KEYS, MODALITY_KEYS, get_revenue_lines
from periodgrid.sources.tables import Source, open_tables


def posting_lag_triangle(spark: SparkSession, source: Source) -> DataFrame:
    """Compute incremental and cumulative revenue by service month, modality and posting lag in months.

    The lag at which ``cumulative`` levels off is the lookback window that a refresh needs.
    """
    lines_df = get_revenue_lines(open_tables(spark, source), MODALITY_KEYS).filter(
        isnotnull("recorded_at")
    )
    lag_months = greatest(
        month_index(to_local_date("recorded_at")) - month_index("date"), lit(0)
    )
    amounts_df = sum_by(
        lines_df,
        [
            trunc_to_month().alias("service_month"),
            *MODALITY_KEYS,
            lag_months.alias("lag_months"),
        ],
        ["revenue"],
    )
    series_keys = ["service_month", *MODALITY_KEYS]
    triangle_df = add_cumulative_total(
        amounts_df,
        series_keys,
        "lag_months",
        "revenue",
        first=lit(0),
        last=col("lag_months"),
    )
    return triangle_df.withColumnRenamed("revenue", "amount")


def weekly_revenue_vintages(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Reconstruct revenue and its movement per month and clinic as of each weekly run in the financial year.

    Runs fall on the weekday of ``as_of``. Each line is counted once, in the first run on or after its posting date.
    """
    last_run_index = (as_of - financial_year_of(as_of).first).days // 7
    first_run_date = lit(as_of - timedelta(weeks=last_run_index))
    posting_date = to_local_date("recorded_at")
    lines_df = get_revenue_lines(open_tables(spark, source), CLINIC_KEYS).filter(
        posting_date <= as_of
    )
    first_seen_run = greatest(
        ceil(datediff(posting_date, first_run_date) / 7), lit(0)
    ).cast("int")
    movements_df = sum_by(
        lines_df,
        [trunc_to_month().alias("month"), *CLINIC_KEYS, first_seen_run.alias("run")],
        ["revenue"],
    )
    return add_cumulative_total(
        movements_df,
        ["month", *CLINIC_KEYS],
        "run",
        "revenue",
        first=col("run"),
        last=lit(last_run_index),
    ).select(
        (first_run_date + col("run") * 7).alias("run_date"),
        "month",
        *CLINIC_KEYS,
        col("cumulative").alias("revenue"),
        col("revenue").alias("movement"),
    )
