"""Exam and revenue measures for jobs that need no finer grain than service and day.

These jobs aggregate their own input. A standalone job reads the source lines. When several jobs run
together, :func:`with_daily_totals` joins the ledger once, and they all read the small pre-aggregated result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from periodgrid.operators.aggregates import sum_by
from periodgrid.periods import ALL_DATES, Period
from periodgrid.plans.activity import (
    ACTUAL_MEASURES,
    SERVICE_KEYS,
    SERVICE_DAY_KEYS,
    get_activity_lines,
    get_exam_lines,
    get_revenue_lines,
)
from periodgrid.sources.tables import Source, Tables, merge_sources, open_tables
from periodgrid.storage import create_scratch_path, store

DAILY_TOTALS = "daily_totals"


def compute_daily_totals(tables: Tables, period: Period = ALL_DATES) -> DataFrame:
    """Aggregate exams, revenue and their source row counts by day and service, keeping null keys."""
    counts = count("cx_serial").alias("procedure_count"), count("jo_serial").alias(
        "line_count"
    )
    return sum_by(
        get_activity_lines(tables, [], period),
        SERVICE_DAY_KEYS,
        ACTUAL_MEASURES,
        *counts,
    )


def with_daily_totals(
    spark: SparkSession, source: Source, target: str | None = None
) -> Tables:
    """Materialize daily totals under ``target`` and return them with the source tables, for use by any job."""
    tables = open_tables(spark, source)
    totals_df = store(
        compute_daily_totals(tables),
        target or create_scratch_path(spark, "totals"),
        DAILY_TOTALS,
    )
    return merge_sources(tables, {DAILY_TOTALS: totals_df})


def get_exam_measures(
    tables: Tables, keys: Sequence[str] = SERVICE_KEYS, period: Period = ALL_DATES
) -> DataFrame:
    """Return ``exams`` rows for every day and key that has a procedure."""
    if DAILY_TOTALS in tables:
        return (
            _read_daily_totals(tables, keys, period)
            .filter("procedure_count > 0")
            .select("date", *keys, "exams")
        )
    return get_exam_lines(tables, keys, period).select("date", *keys, "exams")


def get_revenue_measures(
    tables: Tables, keys: Sequence[str] = SERVICE_KEYS, period: Period = ALL_DATES
) -> DataFrame:
    """Return ``revenue`` rows for every day and key that has a journal line."""
    if DAILY_TOTALS in tables:
        return (
            _read_daily_totals(tables, keys, period)
            .filter("line_count > 0")
            .select("date", *keys, "revenue")
        )
    return get_revenue_lines(tables, keys, period).select("date", *keys, "revenue")


def get_activity_measures(
    tables: Tables, keys: Sequence[str] = SERVICE_KEYS, period: Period = ALL_DATES
) -> DataFrame:
    """Return ``exams`` and ``revenue`` rows for every day and key that has a procedure or a journal line."""
    df = (
        _read_daily_totals(tables, keys, period)
        if DAILY_TOTALS in tables
        else get_activity_lines(tables, keys, period)
    )
    return df.select("date", *keys, *ACTUAL_MEASURES)


def _read_daily_totals(
    tables: Tables, keys: Sequence[str], period: Period
) -> DataFrame:
    return tables[DAILY_TOTALS].filter(period.contains()).dropna(subset=list(keys))
