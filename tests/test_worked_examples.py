"""Tests for reports and audits on a small synthetic clinic network, with hand-calculated expected values.

Clinic A performs ultrasound (exam 1) and CT (exam 2). Site Z is missing from the clinics table.

    case  day         site  procedures            journal lines
    1     2024-02-28  A     1 x US                100, posted that day
    2     2024-02-29  A     2 x US                180, posted on 2024-04-02
    3     2025-02-26  A     3 x US                360 that day, and -30 on 2025-03-05
    4     2025-02-28  a     1 x CT, duplicated    none
    5     2025-03-03  A     none                  90 for US, referencing case 3's procedure
    6     2025-03-04  Z     1 x US                50
    7     2025-03-18  A     1 x US, a booking     none

An additional orphan journal line with amount 7 references a nonexistent transaction and procedure.
"""

import pytest

from periodgrid.jobs import JOBS
from periodgrid.sources.tables import open_tables
from tests.support import collect_sorted_rows, write_source

REFERENCE_TABLES = {
    "clinics": [("A", "VELMORRAK", "Main")],
    "modalities": [("US", "SONO"), ("CT", "TOMO", "x" * 101)],
    "exams": [(1, "US", "Scan"), (2, "CT", "Slices")],
    "case_event": [
        (1, "2024-02-28", "A"),
        (2, "2024-02-29", "A"),
        (3, "2025-02-26", "A"),
        (4, "2025-02-28", "a"),
        (5, "2025-03-03", "A"),
        (6, "2025-03-04", "Z"),
        (7, "2025-03-18", "A"),
    ],
    "case_procedure": [
        (1, 1, 1, 1),
        (2, 2, 1, 2),
        (3, 3, 1, 3),
        (4, 4, 2, 1, "2025-02-28 10:00"),
        (5, 4, 2, 1, "2025-02-28 10:05"),
        (6, 6, 1, 1),
        (7, 7, 1, 1),
    ],
    "account_transact": [(1, 1), (2, 2), (3, 3), (5, 5), (6, 6)],
    "account_journal": [
        (1, 1, 1, 1, 100, "2024-02-28"),
        (2, 2, 2, 1, 180, "2024-04-02"),
        (3, 3, 3, 1, 360, "2025-02-26"),
        (4, 3, None, 1, -30, "2025-03-05"),
        (5, 5, 3, 1, 90, "2025-03-03"),
        (6, 6, 6, 1, 50, "2025-03-04"),
        (7, 99, 99, 1, 7, "2025-03-04"),
    ],
    "calendar": [
        ("2024-02-29", 2024, 2, 29, "Thursday", "February", 9, "2023/24", 35, 0, 0),
        ("2025-02-26", 2025, 2, 26, "Wednesday", "February", 9, "2024/25", 35, 0, 1),
        ("2025-02-28", 2025, 2, 28, "Friday", "February", 9, "2024/25", 35, 0, 1),
        ("2025-03-05", 2025, 3, 5, "Wednesday", "March", 10, "2024/25", 36, 1, 1),
    ],
    "public_holidays": [
        ("2024-02-29", "Leap Fair"),
        ("2025-03-10", "Kite Day"),
        ("2025-03-10", "Loom Day"),
    ],
    "budget": [
        ("2025-01-10", "VELMORRAK", "SONO", 1, 40),
        ("2025-02-26", "VELMORRAK", "SONO", 1.5, 300),
        ("2025-03-05", "VELMORRAK", "SONO", 2, 100),
        ("2025-03-18", "VELMORRAK", "SONO", 4, 300),
        ("2025-03-05", "velmorrak ", "SONO", 1, 11),
    ],
    "budget_revisions": [
        (1, None, "2025-03-05", "VELMORRAK", "SONO", "2", "500"),
        (2, None, "05/03/2025", "VELMORRAK", "SONO", "2", "130"),
    ],
    "case_event_changes": [
        (1, 6, "D"),
        (2, 6, "U", None, "2025-03-04", "A"),
        (3, 5, "D"),
    ],
}
FEBRUARY, MARCH = "2025-02-01", "2025-03-01"

# Maps each job name to (row filter, columns to compare, expected rows).
EXAMPLES = {
    # 29 February has no current-period measures; in the prior period, 28 February takes precedence over it.
    "snapshot_slice": (
        "true",
        "date budget_exams exams revenue exams_prior revenue_prior public_holiday",
        [
            ("2024-02-29", 0, 0, 0, 0, 0, "Leap Fair"),
            ("2025-02-26", 1.5, 3, 330, 0, 0, None),
            ("2025-02-28", 0, 0, 0, 1, 100, None),
        ],
    ),
    # The reconciled snapshot adds the prior-period measures for 29 February to 28 February.
    "snapshot_reconciled": (
        "modality_key = 'US' AND date BETWEEN '2025-02-26' AND '2025-02-28'",
        "date budget_exams exams revenue exams_prior revenue_prior",
        [
            ("2025-02-26", 1.5, 3, 330, 0, 0),
            ("2025-02-27", 0, 0, 0, 0, 0),
            ("2025-02-28", 0, 0, 0, 3, 280),
        ],
    ),
    "inputs_in_report_types": (
        "date = '2025-02-26'",
        "input budget_exams exams revenue financial_week",
        [
            ("budget", 1.5, None, None, None),
            ("calendar", None, None, None, 35),
            ("current", None, 3, 330, None),
        ],
    ),
    # Six dates and two modalities produce 12 rows. The CT rows exceed the description length limit.
    "checked_snapshot": (
        "true",
        "modality_key violations",
        [("CT", "modality_description")] * 6 + [("US", None)] * 6,
    ),
    "snapshot_schema_check": (
        "column_name IN ('date', 'day_name', 'modality_description')",
        "",
        [
            ("date", None, 0, 0, None),
            ("day_name", 10, 4, 0, 9),
            ("modality_description", 100, 6, 6, 101),
        ],
    ),
    "snapshot_control_totals": (
        "month >= '2025-01-01'",
        "",
        [
            (FEBRUARY, "A", 4, 5, 5, 330, 330, True),
            (MARCH, "A", 6, 1, 1, 0, 90, False),
            (MARCH, "Z", 0, 0, 1, 0, 50, False),
        ],
    ),
    "ledger_to_report_bridge": (
        "true",
        "",
        [
            ("2024-02-01", "before_window", 1, 100),
            ("2024-04-01", "before_window", 1, 180),
            (FEBRUARY, "reported", 1, 360),
            (MARCH, "no_transaction", 1, 7),
            (MARCH, "no_volume", 1, 90),
            (MARCH, "reported", 1, -30),
            (MARCH, "unknown_clinic", 1, 50),
        ],
    ),
    "revenue_path_reconciliation": (
        "difference <> 0",
        "",
        [(FEBRUARY, "A", "US", 330, 450, -120), (MARCH, "A", "US", 90, 0, 90)],
    ),
    "misattributed_postings": (
        "true",
        "",
        [(5, 3, "other_case", 5, 3, 90), (7, 99, "unknown_procedure", None, None, 7)],
    ),
    "billing_mismatches": (
        "true",
        "",
        [
            (4, 2, "2025-02-28", "unbilled", 2, 0),
            (5, 1, "2025-03-03", "not_performed", 0, 90),
        ],
    ),
    "duplicate_procedures": ("true", "cx_serial", [(5,)]),
    "orphan_link_audit": (
        "null_rows + orphan_rows > 0",
        "",
        [
            ("at_parent_serial", 5, 5, 0, 0),
            ("jo_at_serial", 7, 0, 1, 1),
            ("jo_cx_serial", 7, 1, 1, 1),
        ],
    ),
    "key_spelling_audit": (
        "true",
        "spelling spellings listed row_count",
        [("A", 2, True, 5), ("Z", 1, False, 1), ("a", 2, True, 1)],
    ),
    "duplicate_key_audit": (
        "true",
        "",
        [("public_holidays", "2025-03-10", None, None, 2, 2)],
    ),
    "off_grid_budget": (
        "true",
        "clinic reason row_count budget_revenue fixable",
        [
            ("VELMORRAK", "outside_calendar", 2, 340, False),
            ("velmorrak ", "unknown_clinic", 1, 11, True),
        ],
    ),
    "budget_coverage_gaps": (
        "true",
        "",
        [
            ("2025-01-01", "A", "US", "no_activity", 0, 40),
            (FEBRUARY, "A", "CT", "no_budget", 2, 0),
        ],
    ),
    "calendar_gap_audit": (
        "true",
        "",
        [("2025-03-03", "2025-03-04", 2, 2), ("2025-03-18", "2025-03-18", 1, 1)],
    ),
    "calendar_dimension": (
        "date IN ('2024-02-27', '2024-06-30', '2024-12-30', '2025-03-19')",
        "day_name month_name week_number financial_year financial_week",
        [("Monday", "December", 1, "FY2025", 27), ("Sunday", "June", 26, "FY2024", 53)],
    ),
    # As of 10 February, no calendar row falls in the MTD or FYTD period.
    "period_to_date_flags": (
        "true",
        "mtd fytd changed",
        [(0, 0, False)] + [(0, 0, True)] * 3,
    ),
    "weekly_variance_report": (
        "financial_year = '2024/25' AND financial_week = 35",
        "modality_key exams revenue budget_exams budget_revenue exams_prior revenue_prior revenue_variance",
        [("CT", 2, 0, 0, 0, 0, 0, 0), ("US", 3, 330, 1.5, 300, 1, 100, 30)],
    ),
    "period_to_date_scorecard": (
        "true",
        "",
        [
            ("FYTD", "A", "US", 330, 400, 100, 0.825, 3.3),
            ("MTD", "A", "US", 0, 100, 0, 0, None),
        ],
    ),
    "fiscal_running_totals": (
        "clinic_key = 'A' AND date IN ('2025-02-28', '2025-03-01', '2025-03-15')",
        "date revenue revenue_mtd revenue_fytd budget_mtd budget_fytd",
        [
            ("2025-02-28", 0, 330, 330, 300, 340),
            (MARCH, 0, 0, 330, 0, 340),
            ("2025-03-15", 0, 90, 420, 100, 440),
        ],
    ),
    # With one holiday, 9 of March's 20 working days have passed.
    "month_end_run_rate": ("clinic_key = 'A'", "", [("A", 90, 400, 200, 0.5)]),
    "fiscal_subtotals": (
        "month IS NULL AND clinic_key IS NULL AND financial_year = 2025",
        "modality_key exams revenue case_count",
        [("CT", 2, 0, 1), ("US", 5, 470, 4), (None, 7, 470, 5)],
    ),
    "top_exams_per_clinic": (
        "true",
        "",
        [
            (2024, "A", 1, 1, "Scan", 280, 1),
            (2025, "A", 1, 1, "Scan", 420, 1),
            (2025, "Z", 1, 1, "Scan", 50, 1),
        ],
    ),
    # The prior period ends on 28 February and has one scan at 100, versus three at 110 in the current period.
    "price_volume_mix": ("true", "", [("A", 100, 300, 300, 330, 0)]),
    "same_weekday_comparison": (
        "exams_prior > 0",
        "date prior_date revenue revenue_prior holiday_mismatch",
        [
            ("2025-02-26", "2024-02-28", 330, 100, False),
            ("2025-02-27", "2024-02-29", 0, 180, True),
        ],
    ),
    "forward_bookings": ("true", "", [("2025-03-16", "A", "US", 1, 4, 0.25)]),
    "posting_lag_triangle": (
        "service_month = '2024-02-01'",
        "lag_months amount cumulative",
        [(0, 100, 100), (1, 0, 100), (2, 180, 280)],
    ),
    "weekly_revenue_vintages": (
        "month = '2025-02-01'",
        "run_date revenue movement",
        [("2025-03-01", 360, 360), ("2025-03-08", 330, -30), ("2025-03-15", 330, 0)],
    ),
    "budget_revision_impact": (
        "true",
        "",
        [(MARCH, "VELMORRAK", "SONO", 1, 400, 430, 30)],
    ),
    "case_change_fact_delta": (
        "true",
        "",
        [
            ("2025-03-03", "A", "US", 0, -90),
            ("2025-03-04", "A", "US", 1, 50),
            ("2025-03-04", "Z", "US", -1, -50),
        ],
    ),
}


@pytest.fixture(scope="module")
def network(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("network"), **REFERENCE_TABLES)


def write_billed_visits_source(source_dir, visits):
    """Write source tables with one billed ultrasound visit per (day, site, exams, revenue) row."""
    return write_source(
        source_dir,
        **{name: REFERENCE_TABLES[name] for name in ("clinics", "modalities", "exams")},
        case_event=[
            (serial, day, site) for serial, (day, site, _, _) in enumerate(visits)
        ],
        case_procedure=[
            (serial, serial, 1, visit[2]) for serial, visit in enumerate(visits)
        ],
        account_transact=[(serial, serial) for serial in range(len(visits))],
        account_journal=[
            (serial, serial, None, 1, visit[3]) for serial, visit in enumerate(visits)
        ],
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_expected_rows(spark, network, name):
    row_filter, columns, expected = EXAMPLES[name]
    assert (
        collect_sorted_rows(
            JOBS[name](spark, network).filter(row_filter), *columns.split()
        )
        == expected
    )


def test_like_for_like_growth_requires_thirteen_consecutive_active_months(
    spark, tmp_path
):
    prior_year_visits = [
        (f"2023-{month:02}-10", site, 1, 100)
        for month in range(1, 13)
        for site in "AB"
        if (site, month) != ("B", 6)
    ]
    source = write_billed_visits_source(
        tmp_path,
        [*prior_year_visits, ("2024-01-10", "A", 1, 125), ("2024-01-10", "B", 1, 70)],
    )
    january, february, *later_months = collect_sorted_rows(
        JOBS["like_for_like_growth"](spark, source)
    )
    assert january == ("2024-01-01", 1, 125, 100, 1.25, 70)
    assert february == ("2024-02-01", 0, 0, 0, None, 0) and len(later_months) == 12


def test_volume_anomalies_use_same_weekday_median_of_previous_eight_weeks(
    spark, tmp_path
):
    mondays = [
        "01-13",
        "01-20",
        "01-27",
        "02-03",
        "02-10",
        "02-17",
        "02-24",
        "03-03",
        "03-10",
    ]
    source = write_billed_visits_source(
        tmp_path,
        [
            (f"2025-{day}", "A", exams, 0)
            for day, exams in zip(mondays, [0, 4] * 4 + [12])
        ],
    )
    assert collect_sorted_rows(JOBS["daily_volume_anomalies"](spark, source)) == [
        ("2025-03-10", "A", 12, 2, 2, 5)
    ]


def test_budget_draft_applies_weekday_and_monthly_seasonality(spark, tmp_path):
    # 52 exams on a single July Monday average to one per Monday, and July's seasonal factor is 364 / 31.
    source = write_billed_visits_source(
        tmp_path / "source",
        [("2024-07-08", "A", 52, 5200), ("2024-08-08", "Z", 9, 900)],
    )
    JOBS["next_year_budget_draft"](
        spark, source, str(tmp_path), growth=31, price_rise=1.5
    )
    draft_df = open_tables(spark, f"{tmp_path}/draft_2026")["budget"]
    assert draft_df.count() == 365
    assert collect_sorted_rows(draft_df.filter("budget_exams_amount > 0")) == [
        (f"2025-07-{day:02}", "VELMORRAK", "SONO", pytest.approx(364), 54_600)
        for day in (7, 14, 21, 28)
    ]
