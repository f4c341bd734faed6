"""Edge case tests for the audit, report and budget jobs, with hand-calculated expected values."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from periodgrid.audits.billing import (
    double_postings,
    fee_outliers,
    journal_audit_sample,
    reversal_matching,
)
from periodgrid.budgets.shaping import budget_daily_phasing
from periodgrid.models.trends import revenue_trend_fit, volume_level_shifts
from periodgrid.reports.growth import working_day_rates
from periodgrid.reports.operations import holiday_impact, idle_service_spells
from periodgrid.reports.revenue import clinic_league_table, monthly_revenue_matrix
from periodgrid.reports.variance import budget_miss_streaks
from tests.support import collect_sorted_rows, write_source

MAX_AMOUNT = Decimal("9999999999999999.99")


def week(week_index):
    """Return the Monday of the given zero-based week in the trend jobs' 52-week window."""
    return date(2024, 3, 11) + timedelta(weeks=week_index)


def write_visits_source(source_dir, rows, **extra_tables):
    """Write source tables with one billed ultrasound visit per (day, clinic, exams, revenue) row."""
    return write_source(
        source_dir,
        exams=[(1, "US")],
        case_event=[
            (serial, day, clinic) for serial, (day, clinic, _, _) in enumerate(rows)
        ],
        case_procedure=[
            (serial, serial, 1, exams) for serial, (_, _, exams, _) in enumerate(rows)
        ],
        account_transact=[(serial, serial) for serial in range(len(rows))],
        account_journal=[
            (serial, serial, None, 1, revenue)
            for serial, (_, _, _, revenue) in enumerate(rows)
        ],
        **extra_tables,
    )


def write_journal_source(source_dir, lines):
    """Write source tables with the given (amount, posting time) journal lines for a single case and exam."""
    rows = [
        (serial, 1, None, 1, amount, posted_at)
        for serial, (amount, posted_at) in enumerate(lines, 1)
    ]
    return write_source(source_dir, account_transact=[(1, 1)], account_journal=rows)


def test_double_postings_groups_duplicates_with_gaps_up_to_ten_minutes(spark, tmp_path):
    times = ["10:00", "10:10", "10:20", "10:30:00.000001", "10:30:00.000001"]
    source = write_journal_source(
        tmp_path, [(5, f"2025-01-01 {time}") for time in times]
    )
    assert collect_sorted_rows(
        double_postings(spark, source), "jo_serial", "original_serial"
    ) == [(2, 1), (3, 1), (5, 4)]


def test_reversal_matching_pairs_credits_with_oldest_unmatched_charges(spark, tmp_path):
    lines = [
        (9, None),
        (9, "2025-01-05"),
        (-9, "2025-01-03"),
        (-9, "2025-01-04"),
        (-9, None),
        (-8, "2025-01-06"),
    ]
    matches_df = reversal_matching(spark, write_journal_source(tmp_path, lines))
    assert collect_sorted_rows(matches_df) == [
        (3, -9, 2, -2),
        (4, -9, 1, None),
        (5, -9, None, None),
        (6, -8, None, None),
    ]


def test_fee_outliers_uses_lower_median(spark, tmp_path):
    source = write_journal_source(
        tmp_path, [(amount, "2025-01-01") for amount in (10, 10, 50, "50.01")]
    )
    assert collect_sorted_rows(
        fee_outliers(spark, source, min_lines=4), "jo_serial", "median_amount"
    ) == [(4, 10)]
    assert fee_outliers(spark, source, min_lines=5).isEmpty()


def test_audit_sample_counts_each_sampling_point_once_for_large_totals(spark, tmp_path):
    amounts = ["4999.99", "-0.01", 0, None, "9999.99", *[MAX_AMOUNT] * 12]
    sample = collect_sorted_rows(
        journal_audit_sample(
            spark,
            write_journal_source(tmp_path, [(amount, None) for amount in amounts]),
        )
    )
    assert sample[0] == (2, Decimal("-0.01"), 5000, 1)
    assert [serial for serial, *_ in sample[1:]] == list(range(6, 18))
    assert sum(hits for *_, hits in sample) == (sample[-1][2] + 5000) // 10000


@pytest.mark.parametrize(
    ("amount", "copies"), [(Decimal("-1.03"), 1), (MAX_AMOUNT, 37)]
)
def test_phasing_allocates_remainder_cents_to_first_working_days(
    spark, tmp_path, amount, copies
):
    source = write_source(
        tmp_path, budget=[("2025-02-01", "ALPHA", "SONO", None, amount)] * copies
    )
    shares = [
        share
        for _, share in collect_sorted_rows(
            budget_daily_phasing(spark, source), "date", "budget_revenue"
        )
    ]
    assert sum(shares) == amount * copies
    assert [abs(share - shares[-1]) for share in shares] == [Decimal("0.01")] * 3 + [
        0
    ] * 17


def test_month_without_working_days_has_no_daily_rate_phasing_or_baseline(
    spark, tmp_path
):
    source = write_visits_source(
        tmp_path,
        [("2025-01-31", "A", 3, 0)],
        public_holidays=[(date(2025, 1, day),) for day in range(1, 32)],
        budget=[("2025-01-01", "ALPHA", "SONO", None, 100)],
    )
    assert collect_sorted_rows(
        working_day_rates(spark, source), "working_days", "daily_rate"
    ) == [(0, None)]
    assert budget_daily_phasing(spark, source).isEmpty()
    assert collect_sorted_rows(holiday_impact(spark, source)) == [
        ("2025-01-31", "A", 3, None, None)
    ]


def test_league_table_ranks_ties_equally_and_takes_previous_rank_from_prior_month_only(
    spark, tmp_path
):
    rows = [("2024-11-01", "A", 1, 1), ("2024-12-01", "C", 1, 1)]
    rows += [
        ("2025-01-01", clinic, 1, revenue)
        for clinic, revenue in {"A": 40, "B": 40, "C": 20}.items()
    ]
    january_df = clinic_league_table(spark, write_visits_source(tmp_path, rows)).filter(
        "month = '2025-01-01'"
    )
    assert collect_sorted_rows(
        january_df, "clinic_key", "revenue_rank", "revenue_share", "previous_rank"
    ) == [
        ("A", 1, 0.4, None),
        ("B", 1, 0.4, None),
        ("C", 3, 0.2, 1),
    ]


def test_revenue_matrix_respects_financial_year_start_month(spark, tmp_path):
    source = write_visits_source(
        tmp_path, [("2024-03-31", "A", 1, 5), ("2024-04-01", "A", 1, 7)]
    )
    matrix_df = monthly_revenue_matrix(spark, source, start_month=4)
    assert matrix_df.columns[3] == "revenue_apr"
    assert collect_sorted_rows(
        matrix_df, "financial_year", "revenue_apr", "revenue_mar"
    ) == [(2024, 0, 5), (2025, 7, 0)]


def test_miss_streak_ends_when_budget_is_met_and_excludes_partial_week(spark, tmp_path):
    source = write_visits_source(
        tmp_path,
        [(week(46), "A", 1, 99), (week(49), "A", 1, 100)],
        clinics=[("A", "ALPHA")],
        modalities=[("US", "SONO")],
        budget=[
            (week(week_index), "ALPHA", "SONO", None, 100)
            for week_index in range(46, 53)
        ],
    )
    assert collect_sorted_rows(budget_miss_streaks(spark, source)) == [
        ("A", "US", str(week(46)), str(week(48)), 3, 201)
    ]


def test_idle_spell_requires_seven_days_and_ignores_cancelled_exams(spark, tmp_path):
    exams_by_date = {"2025-02-21": 1, "2025-03-01": 1, "2025-03-08": 1, "2025-03-12": 0}
    spells_df = idle_service_spells(
        spark,
        write_visits_source(
            tmp_path, [(day, "A", count, 0) for day, count in exams_by_date.items()]
        ),
    )
    assert collect_sorted_rows(spells_df, "first_date", "day_count", "ongoing") == [
        ("2025-02-22", 7, False),
        ("2025-03-09", 7, True),
    ]


def test_revenue_trend_fits_linear_and_constant_series(spark, tmp_path):
    rows = [
        (week(week_index), "RISING", 1, 10 + 2 * week_index) for week_index in range(52)
    ]
    rows += [(week(week_index), "FLAT", 1, "0.10") for week_index in range(52)] + [
        (week(3), "FREE", 1, 0)
    ]
    assert collect_sorted_rows(
        revenue_trend_fit(spark, write_visits_source(tmp_path, rows)).drop(
            "modality_key"
        )
    ) == [
        ("FLAT", 52, 0, pytest.approx(0.1), None),
        ("FREE", 1, 0, 0, None),
        ("RISING", 52, pytest.approx(2), pytest.approx(10), pytest.approx(1)),
    ]


def test_detects_level_shift_and_breaks_ties_by_earliest_week(spark, tmp_path):
    rows = [(week(week_index), "STEP", 4, 0) for week_index in range(13, 52)]
    rows += [(week(week_index), "BUMP", 1, 0) for week_index in range(20, 32)]
    shifts_df = volume_level_shifts(spark, write_visits_source(tmp_path, rows))
    assert collect_sorted_rows(shifts_df, "clinic_key", "shift_week", "mean_after") == [
        ("BUMP", str(week(20)), 12 / 32),
        ("STEP", str(week(13)), 4),
    ]
