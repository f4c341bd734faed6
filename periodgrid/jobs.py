"""The jobs that the command line offers. Each takes a session and a source and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from periodgrid.audits import billing, chains, coverage, keys, reconciliation
from periodgrid.budgets import draft, revisions, shaping
from periodgrid.incremental import cases, close, facts, star_schema
from periodgrid.models import (
    accruals,
    forecast,
    gap_search,
    outlook,
    peers,
    sketches,
    trends,
)
from periodgrid.plans import (
    calendar,
    daily_fact,
    extracts,
    orders,
    reconciled,
    refresh,
    snapshot,
    stages,
)
from periodgrid.reports import growth, operations, restatement, revenue, variance
from periodgrid.streaming import budget, ledger, visits

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, list[Job]] = {
    "The weekly run": [
        daily_fact.daily_fact,
        daily_fact.prior_year_alignment,
        snapshot.comparison_snapshot,
        snapshot.snapshot_slice,
        snapshot.snapshot_csv_export,
        refresh.refresh_snapshot,
        extracts.stage_source_extracts,
        calendar.calendar_dimension,
        calendar.period_to_date_flags,
        reconciled.daily_fact_reconciled,
        reconciled.snapshot_reconciled,
        orders.orders_comparison_grid,
    ],
    "Audits": [
        reconciliation.snapshot_schema_check,
        reconciliation.snapshot_control_totals,
        reconciliation.ledger_to_report_bridge,
        reconciliation.revenue_path_reconciliation,
        reconciliation.misattributed_postings,
        keys.orphan_link_audit,
        keys.key_spelling_audit,
        keys.duplicate_key_audit,
        coverage.off_grid_budget,
        coverage.budget_coverage_gaps,
        coverage.calendar_gap_audit,
        billing.billing_mismatches,
        billing.double_postings,
        billing.duplicate_procedures,
        billing.reversal_matching,
        billing.fee_outliers,
        billing.journal_audit_sample,
        chains.correction_chain_revenue,
    ],
    "Reports": [
        variance.weekly_variance_report,
        variance.period_to_date_scorecard,
        variance.fiscal_running_totals,
        variance.month_end_run_rate,
        variance.budget_miss_streaks,
        revenue.fiscal_subtotals,
        revenue.monthly_revenue_matrix,
        revenue.clinic_league_table,
        revenue.top_exams_per_clinic,
        revenue.moving_revenue_totals,
        growth.price_volume_mix,
        growth.same_weekday_comparison,
        growth.like_for_like_growth,
        growth.working_day_rates,
        operations.idle_service_spells,
        operations.holiday_impact,
        operations.forward_bookings,
        restatement.posting_lag_triangle,
        restatement.weekly_revenue_vintages,
    ],
    "Budgets": [
        revisions.budget_revision_load,
        revisions.budget_revision_upsert,
        revisions.budget_revision_impact,
        revisions.budget_version_history,
        shaping.budget_daily_phasing,
        shaping.budget_balancing,
        draft.next_year_budget_draft,
    ],
    "Incremental loads": [
        facts.fact_history_backfill,
        facts.late_posting_merge,
        facts.trailing_window_rollover,
        cases.case_change_upsert,
        cases.case_change_fact_delta,
        close.month_end_close,
        star_schema.dashboard_star_schema,
    ],
    "Streams": [
        ledger.stream_journal_ingest,
        ledger.stream_daily_fact,
        ledger.stream_posting_monitor,
        budget.stream_budget_reached,
        visits.stream_case_state,
        visits.stream_clinic_sessions,
        visits.stream_invoice_deadline,
    ],
    "Models": [
        trends.revenue_trend_fit,
        trends.volume_level_shifts,
        trends.daily_volume_anomalies,
        trends.weekly_volume_decomposition,
        sketches.approx_distinct_patients,
        sketches.approx_case_revenue_quantiles,
        accruals.late_revenue_nowcast,
        accruals.unbilled_revenue_accrual,
        accruals.invoice_credit_risk,
        forecast.exam_volume_forecast,
        outlook.year_end_outlook,
        peers.clinic_peer_groups,
        gap_search.variance_driver_search,
    ],
    "Stages of the weekly run": [
        job
        for job in vars(stages).values()
        if inspect.isfunction(job) and job.__module__ == stages.__name__
    ],
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}
