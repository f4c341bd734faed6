"""The weekly report pack: all daily-grain reports and checks, built from a single pass over the ledger."""

from __future__ import annotations

import inspect
import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from periodgrid.audits import coverage
from periodgrid.errors import require_settings
from periodgrid.models import trends
from periodgrid.plans import reconciled
from periodgrid.plans.figures import with_daily_totals
from periodgrid.reports import growth, operations, revenue, variance
from periodgrid.sources.queries import stage_tables
from periodgrid.sources.tables import Source

log = logging.getLogger(__name__)

REPORT_JOBS = [
    reconciled.snapshot_reconciled,
    variance.weekly_variance_report,
    variance.period_to_date_scorecard,
    variance.fiscal_running_totals,
    variance.month_end_run_rate,
    variance.budget_miss_streaks,
    revenue.monthly_revenue_matrix,
    revenue.clinic_league_table,
    revenue.moving_revenue_totals,
    growth.same_weekday_comparison,
    growth.like_for_like_growth,
    growth.working_day_rates,
    operations.idle_service_spells,
    operations.holiday_impact,
    operations.forward_bookings,
    coverage.budget_coverage_gaps,
    trends.revenue_trend_fit,
    trends.volume_level_shifts,
    trends.daily_volume_anomalies,
]


def write_report_pack(
    spark: SparkSession, source: Source, target: str, as_of: date
) -> dict[str, DataFrame]:
    """Write each daily-grain report to ``target`` under its job name, joining the ledger only once."""
    require_settings(source=source, target=target, as_of=as_of)
    tables = with_daily_totals(spark, source, target)
    reports = {}
    for job in REPORT_JOBS:
        job_kwargs = (
            {"as_of": as_of} if "as_of" in inspect.signature(job).parameters else {}
        )
        reports[job.__name__] = job(spark, tables, **job_kwargs)
    staged_reports = stage_tables(spark, reports, target)
    log.info("wrote %d reports as of %s to %s", len(staged_reports), as_of, target)
    return staged_reports
