"""Tests for stored tables and their incremental jobs, including reruns and failure recovery."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from periodgrid.budgets.revisions import budget_revision_load, budget_revision_upsert
from periodgrid.crosscheck import load_sql
from periodgrid.incremental import facts
from periodgrid.incremental.cases import case_change_upsert
from periodgrid.incremental.close import close_books
from periodgrid.incremental.star_schema import load_star_schema
from periodgrid.operators.aggregates import sum_by
from periodgrid.periods import Period
from periodgrid.sinks.stepped import Layout, MonthlyTable
from periodgrid.sources.tables import merge_sources, open_tables
from tests.support import (
    assert_matches_sql,
    append_source_file,
    make_df,
    collect_sorted_rows,
    stopping,
    write_source,
)

TOTALS_LAYOUT = Layout("totals", "date date, amount long", ["date"])
RECORDS_LAYOUT = Layout("things", "id int, date date", ["id"])
JANUARY, FEBRUARY, MARCH = (date(2025, month, 15) for month in (1, 2, 3))
SINGLE_INVOICE_TABLES = {
    "exams": [(1, "US")],
    "case_event": [(1, "2025-01-05", "A")],
    "account_transact": [(1, 1)],
}


def add(spark, target_dir, step, rows):
    table = MonthlyTable(spark, str(target_dir), TOTALS_LAYOUT)
    table.merge(
        make_df(spark, TOTALS_LAYOUT.schema, rows),
        lambda df: sum_by(df, ["date"], ["amount"]),
        step,
    )
    return table


def list_data_files(target_dir):
    return set(target_dir.glob("*/rows/month=*/*.parquet"))


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    add(spark, tmp_path, "first", [(JANUARY, 1), (FEBRUARY, 2)])
    files_before = list_data_files(tmp_path)
    for _ in range(2):
        table = add(spark, tmp_path, "second", [(FEBRUARY, 10), (MARCH, 20)])
    assert collect_sorted_rows(table.read(), "amount") == [(1,), (12,), (20,)]
    assert [file.parent.name for file in files_before & list_data_files(tmp_path)] == [
        "month=2025-01-01"
    ]
    assert not list((tmp_path / "totals" / "staged").iterdir())


@pytest.mark.parametrize("moment", ["before", "after"])
@pytest.mark.parametrize("stopped_step", ["first", "second"])
def test_interrupted_merge_is_applied_exactly_once_on_retry(
    spark, tmp_path, stopped_step, moment
):
    for step, rows in {
        "first": [(JANUARY, 1)],
        "second": [(JANUARY, 10), (MARCH, 20)],
    }.items():
        if step == stopped_step:
            with stopping(MonthlyTable, "_write_partitions", moment):
                add(spark, tmp_path, step, rows)
        table = add(spark, tmp_path, step, rows)
    assert collect_sorted_rows(table.read(), "amount") == [(11,), (20,)]


def test_upsert_moves_rows_between_partitions_and_clears_emptied_partitions(
    spark, tmp_path
):
    table = MonthlyTable(spark, str(tmp_path), RECORDS_LAYOUT)
    table.upsert(
        make_df(
            spark,
            RECORDS_LAYOUT.schema,
            [(1, JANUARY), (2, None), (3, FEBRUARY), (4, MARCH)],
        )
    )
    table.upsert(
        make_df(spark, RECORDS_LAYOUT.schema, [(1, MARCH), (2, MARCH), (3, FEBRUARY)]),
        delete_when=col("id") == 3,
    )
    table.upsert(make_df(spark, RECORDS_LAYOUT.schema, []))
    assert collect_sorted_rows(table.read()) == [
        (1, "2025-03-15"),
        (2, "2025-03-15"),
        (4, "2025-03-15"),
    ]


def test_backfill_resumes_without_rewriting_completed_months(
    spark, odd_source, tmp_path
):
    target = str(tmp_path)
    assert (
        facts.backfill(spark, odd_source, target, stop_after=3)
        .select("month")
        .distinct()
        .count()
        == 3
    )
    initial_files = list_data_files(tmp_path)
    with stopping(MonthlyTable, "_write_partitions", "after"):
        facts.backfill(spark, odd_source, target, months_per_pass=5)
    history_df = facts.backfill(spark, odd_source, target, months_per_pass=12)
    assert_matches_sql(history_df, load_sql("fact_history_backfill"), odd_source)

    final_files = list_data_files(tmp_path)
    facts.backfill(spark, odd_source, target)
    assert initial_files < final_files == list_data_files(tmp_path)


def test_late_batches_can_be_merged_in_any_order(spark, odd_source, tmp_path):
    fact_df = facts.late_posting_merge(
        spark, odd_source, str(tmp_path), batches=[2, 0, 2, 1, 0]
    )
    assert_matches_sql(fact_df, load_sql("late_posting_merge"), odd_source)


def test_postings_added_to_merged_batch_are_counted_exactly_once(spark, tmp_path):
    source = write_source(
        tmp_path / "source",
        **SINGLE_INVOICE_TABLES,
        account_journal=[(5, 1, None, 1, 100, "2025-03-10")],
    )
    assert collect_sorted_rows(
        facts.late_posting_merge(spark, source, str(tmp_path), batches=[0, 2]),
        "revenue",
    ) == [(100,)]
    append_source_file(
        source,
        "account_journal",
        [(6, 1, None, 1, 50, "2025-03-20"), (4, 1, None, 1, 1, "2025-01-06")],
    )
    with stopping(MonthlyTable, "_write_partitions", "after"):
        facts.late_posting_merge(spark, source, str(tmp_path))
    assert collect_sorted_rows(
        facts.late_posting_merge(spark, source, str(tmp_path)), "revenue", "last_batch"
    ) == [(151, 2)]


def test_closed_months_are_immutable_and_late_postings_become_adjustments(
    spark, tmp_path
):
    journal_lines = [
        (1, 1, None, 1, 100, "2025-02-05 23:59"),
        (2, 1, None, 1, 20, "2025-02-06"),
        (3, 1, None, 1, 3),
    ]
    source = write_source(
        tmp_path / "source", **SINGLE_INVOICE_TABLES, account_journal=journal_lines
    )
    with stopping(MonthlyTable, "_write_partitions", "after"):
        close_books(spark, source, str(tmp_path), date(2025, 2, 5))
    close_books(spark, source, str(tmp_path), date(2025, 2, 5))
    files_before = list_data_files(tmp_path)
    append_source_file(source, "account_journal", [(4, 1, None, 1, 7, "2025-01-31")])
    books_df = close_books(spark, source, str(tmp_path), date(2025, 3, 4))
    assert collect_sorted_rows(
        books_df, "period", "own_revenue", "adjustments", "closed_by"
    ) == [
        ("2025-01-01", 100, 0, "2025-02-05"),
        ("2025-02-01", 0, 27, None),
        (None, 3, 0, None),
    ]
    assert list_data_files(tmp_path) == files_before


def test_star_schema_load_preserves_surrogate_keys_and_measures(
    spark, odd_source, tmp_path
):
    def read_clinic_members():
        return set(
            collect_sorted_rows(
                spark.read.parquet(f"{tmp_path}/clinic_dimension/rows"),
                "clinic_key",
                "clinic_id",
            )
        )

    load_star_schema(
        spark, odd_source, str(tmp_path), Period(date(2023, 3, 1), date(2023, 3, 2))
    )
    initial = read_clinic_members()
    star_df = load_star_schema(spark, odd_source, str(tmp_path))
    assert_matches_sql(
        star_df.drop("clinic_id", "modality_id"),
        load_sql("dashboard_figures"),
        odd_source,
    )
    rows = collect_sorted_rows(star_df)
    updated = read_clinic_members()
    assert (
        initial < updated
        and (None, 0) in updated
        and len(updated) == len({clinic_id for _, clinic_id in updated})
    )
    assert min(
        clinic_id for key, clinic_id in updated - initial if key is not None
    ) > max(clinic_id for _, clinic_id in initial)
    assert (
        collect_sorted_rows(load_star_schema(spark, odd_source, str(tmp_path))) == rows
    )


def test_rollover_recovers_from_interruption_and_is_idempotent(
    spark, odd_source, tmp_path
):
    target = str(tmp_path)
    with stopping(MonthlyTable, "_copy_in", "before"):
        facts.trailing_window_rollover(spark, odd_source, target)
    facts.trailing_window_rollover(spark, odd_source, target)
    files_before = list_data_files(tmp_path)
    changes_df = facts.trailing_window_rollover(spark, odd_source, target)

    assert_matches_sql(changes_df, load_sql("trailing_window_rollover"), odd_source)
    assert list_data_files(tmp_path) == files_before
    expected_df = facts.compute_trailing_revenue(
        open_tables(spark, odd_source), date(2025, 3, 1)
    )
    assert collect_sorted_rows(
        MonthlyTable(spark, target, facts.TRAILING_REVENUE_LAYOUT).read()
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(
    ("job", "log", "number"),
    [
        (case_change_upsert, "case_event_changes", "change_id"),
        (budget_revision_upsert, "budget_revisions", "revision_id"),
    ],
)
def test_change_log_upsert_handles_overlapping_out_of_order_batches(
    spark, odd_source, tmp_path, job, log, number
):
    tables = open_tables(spark, odd_source)
    for batch_filter in (
        f"{number} BETWEEN 40 AND 100",
        f"{number} > 80",
        f"{number} < 60",
    ):
        result_df = job(
            spark,
            merge_sources(tables, {log: tables[log].filter(batch_filter)}),
            str(tmp_path),
        )
    assert_matches_sql(result_df, load_sql(job.__name__), odd_source)


def test_invalid_revisions_are_quarantined_with_raw_values(spark, odd_source, tmp_path):
    report_df = budget_revision_load(spark, odd_source, str(tmp_path))
    valid_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / f"{name}_revisions"))
        for name in ("valid", "quarantined")
    )
    assert collect_sorted_rows(valid_df, "revision_id") == collect_sorted_rows(
        report_df.filter("status = 'ok'"), "revision_id"
    )
    assert collect_sorted_rows(
        quarantined_df, "revision_id", "status"
    ) == collect_sorted_rows(
        report_df.filter("status <> 'ok'"), "revision_id", "status"
    )
    assert ("1/7/2024", "bad_date") in collect_sorted_rows(
        quarantined_df, "date", "status"
    )
