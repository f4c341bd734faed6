"""Tests for the daily fact table and prior-year alignment, using hand-computed expected values."""

from datetime import date

import pytest

from periodgrid.operators.aggregates import sum_by
from periodgrid.operators.prior_year import (
    LeapDayPolicy,
    align_prior_year,
    add_prior_measures,
)
from periodgrid.periods import ALL_DATES
from periodgrid.plans.daily_fact import (
    daily_fact,
    join_volume_and_revenue,
    aggregate_revenue,
    aggregate_volume,
)
from periodgrid.plans.reconciled import daily_fact_reconciled
from periodgrid.sources.tables import open_tables
from tests.support import make_df, collect_sorted_rows, session_settings, write_source

PRIOR_ROWS = [
    (date(2023, 2, 28), "AAA", 1),
    (date(2024, 2, 28), "AAA", 5),
    (date(2024, 2, 29), "AAA", 3),
    (date(2024, 2, 29), "BBB", 4),
    (None, "AAA", 6),
]


@pytest.fixture
def source(tmp_path):
    return write_source(
        tmp_path,
        exams=[(10, "us")],
        case_event=[
            (1, "2024-03-01 23:59", "AAA"),
            (2, "2024-03-02 08:00", "AAA"),
            (3, "2024-03-02 09:00", " aaa"),
            (4, "2024-03-03 10:00", "BBB"),
            (5, "2024-03-04 10:00", "BBB"),
            (6, "2024-03-03 10:00", None),
            (7, "2025-06-01 10:00", "AAA"),
        ],
        case_procedure=[
            (case_id, case_id, 10, case_id) for case_id in (1, 2, 3, 4, 6, 7)
        ],
        account_transact=[(case_id, case_id) for case_id in (2, 3, 5, 6, 7)],
        account_journal=[
            (serial, case_id, None, 10, amount)
            for serial, (case_id, amount) in enumerate(
                [(2, 20), (3, 30), (5, 50), (6, 60), (7, 100), (7, -30)]
            )
        ],
    )


def test_join_fans_out_on_key_variants_and_drops_unmatched_revenue(spark, source):
    assert collect_sorted_rows(daily_fact(spark, source)) == [
        (3, 2, "2024-03-02", "AAA", "US", 2, 20),
        (3, 2, "2024-03-02", "AAA", "US", 2, 30),
        (3, 2, "2024-03-02", "AAA", "US", 3, 20),
        (3, 2, "2024-03-02", "AAA", "US", 3, 30),
        (3, 3, "2024-03-03", "BBB", "US", 4, None),
        (3, 3, "2024-03-03", None, "US", 6, None),
        (6, 1, "2025-06-01", "AAA", "US", 7, 70),
    ]


def test_reconciled_fact_counts_each_row_once(spark, source):
    assert collect_sorted_rows(
        daily_fact_reconciled(spark, source), "date", "clinic_key", "exams", "revenue"
    ) == [
        ("2024-03-02", "AAA", 5, 50),
        ("2024-03-03", "BBB", 4, 0),
        ("2024-03-03", None, 6, 60),
        ("2024-03-04", "BBB", 0, 50),
        ("2025-06-01", "AAA", 7, 70),
    ]


def test_full_outer_join_keeps_revenue_without_volume(spark, source):
    tables = open_tables(spark, source)
    fact_df = join_volume_and_revenue(
        aggregate_volume(tables, ALL_DATES),
        aggregate_revenue(tables, ALL_DATES),
        how="full",
    )
    assert collect_sorted_rows(fact_df.filter("exams IS NULL"), "revenue") == [
        (50,),
        (60,),
    ]


def test_output_is_sorted_with_nulls_last(spark, source):
    assert [row.ce_site for row in daily_fact(spark, source).collect()] == [
        "AAA"
    ] * 4 + ["BBB", None, "AAA"]


def test_as_of_date_determines_reporting_period(spark, source):
    assert daily_fact(spark, source, as_of=date(2025, 2, 28)).count() == 8
    assert daily_fact(spark, source, as_of=date(2025, 4, 1)).count() == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, source, capsys):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        daily_fact(spark, source).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(ce_start,2024-03-02T00:00)" in plan
    assert "ce_note" not in plan


@pytest.mark.parametrize(
    ("current_dates", "leap_day_kept"),
    [
        ([date(2025, 1, 1)], False),
        ([date(2025, 1, 1), date(2024, 12, 31)], True),
        ([], False),
        ([None], False),
    ],
)
def test_earliest_current_date_determines_leap_day_handling(
    spark, current_dates, leap_day_kept
):
    prior_df = make_df(spark, "date date, clinic string, exams int", PRIOR_ROWS)
    aligned_df = align_prior_year(
        prior_df, make_df(spark, "date date", zip(current_dates)), ["clinic"], ["exams"]
    )
    assert collect_sorted_rows(aligned_df) == [
        ("2024-02-28", "AAA", 1, 0),
        ("2025-02-28", "AAA", 5, int(leap_day_kept)),
        *[("2025-02-28", "BBB", 4, 0)] * leap_day_kept,
        (None, "AAA", 6, 0),
    ]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (LeapDayPolicy.FOLD, [("AAA", 8), ("BBB", 4)]),
        (LeapDayPolicy.DROP, [("AAA", 5)]),
    ],
)
def test_leap_day_is_merged_into_february_28_or_dropped(spark, rule, expected):
    with_prior_df = add_prior_measures(
        make_df(spark, "date date, clinic string, exams int", PRIOR_ROWS),
        ["exams"],
        rule.next_year(),
    )
    assert (
        collect_sorted_rows(
            sum_by(
                with_prior_df.filter("date = '2025-02-28'"), ["clinic"], ["exams_prior"]
            )
        )
        == expected
    )
