"""Tests for streaming jobs with out-of-order input, restarts and mid-batch failures."""

import random

import pytest
from pyspark.errors import AnalysisException

from periodgrid.crosscheck import load_sql
from periodgrid.jobs import JOBS
from periodgrid.sinks.stepped import TransactionalTable
from periodgrid.streaming.budget import stream_budget_reached
from periodgrid.streaming.ledger import stream_daily_fact, stream_journal_ingest
from periodgrid.streaming.runner import Pace
from periodgrid.streaming.visits import stream_clinic_sessions
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    append_source_file,
    collect_sorted_rows,
    stopping,
    write_source,
)

STREAMED_TABLES = {
    "stream_journal_ingest": ["account_journal"],
    "stream_daily_fact": ["case_procedure", "account_journal"],
    "stream_posting_monitor": ["account_journal"],
    "stream_budget_reached": ["account_journal"],
    "stream_case_state": ["case_event_changes"],
    "stream_clinic_sessions": ["case_event"],
    "stream_invoice_deadline": ["case_event", "account_transact"],
}


def delete_last_commit(target):
    """Delete the latest checkpoint commit to simulate a crash just after the last batch was written."""
    (commits_dir,) = target.glob("checkpoints/*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_is_unaffected_by_input_order_batching_crashes_and_restarts(
    spark, tmp_path, name
):
    tables = generate_edge_case_tables()
    shuffled_tables = {
        table: random.Random(6).sample(rows := tables.pop(table), len(rows))
        for table in STREAMED_TABLES[name]
    }
    source = write_source(tmp_path / "source", **tables)
    target = tmp_path / "target"

    def append_batch(batch_index):
        for table, rows in shuffled_tables.items():
            append_source_file(source, table, rows[batch_index::3])

    append_batch(0)
    JOBS[name](spark, source, str(target))
    delete_last_commit(target)
    append_batch(1)
    append_batch(2)
    if name != "stream_journal_ingest":
        with stopping(TransactionalTable, "_write_partitions", "after"):
            JOBS[name](spark, source, str(target), Pace(files_per_batch=1))
    result_df = JOBS[name](spark, source, str(target), Pace(files_per_batch=1))

    assert len(list(target.glob("checkpoints/*/commits/[0-9]*"))) == 3
    assert_matches_sql(result_df, load_sql(name), source)


def test_stream_raises_on_missing_source_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_clinic_sessions(spark, str(tmp_path / "mistyped"))


def test_journal_ingest_partitions_valid_lines_by_day_and_quarantines_invalid_lines(
    spark, tmp_path
):
    lines = [
        (1, 1, None, 1, 5, "2025-01-02 10:00"),
        (2, 1, None, 99, 5, "2025-01-02 10:00"),
        (3,),
    ]
    source = write_source(tmp_path / "source", exams=[(1,)], account_journal=lines)
    stream_journal_ingest(spark, source, str(tmp_path))
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/journal/area=accepted/day=2025-01-02"),
        "jo_serial",
    ) == [(1,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/journal/area=quarantine"), "status"
    ) == [("no_exam",), ("no_time",)]


def test_late_arriving_visit_merges_sessions_across_month_boundary(spark, tmp_path):
    source = write_source(
        tmp_path / "source",
        case_event=[(1, "2025-01-31 21:30", "A"), (2, "2025-02-01 01:30", "a ")],
    )
    assert stream_clinic_sessions(spark, source, str(tmp_path)).count() == 2
    append_source_file(source, "case_event", [(3, "2025-01-31 23:30", "A")])
    assert collect_sorted_rows(
        stream_clinic_sessions(spark, source, str(tmp_path))
    ) == [("A", "2025-01-31 21:30:00", "2025-02-01 01:30:00", 3)]


def test_budget_state_updates_incrementally_and_recomputes_on_late_data_or_budget_change(
    spark, tmp_path
):
    source = write_source(
        tmp_path / "source",
        clinics=[("A", "ALPHA")],
        budget=[("2025-01-10", "ALPHA", None, None, 100)],
        exams=[(1,)],
        case_event=[(1, "2025-01-05", "A")],
        account_transact=[(1, 1)],
    )

    def process_postings(amounts_by_serial):
        lines = [
            (serial, 1, None, 1, amount, f"2025-01-{serial}")
            for serial, amount in amounts_by_serial.items()
        ]
        append_source_file(source, "account_journal", lines)
        return collect_sorted_rows(
            stream_budget_reached(spark, source, str(tmp_path)),
            "revenue",
            "reached_serial",
            "reached_at",
        )

    assert process_postings({11: 60}) == [(60, None, None)]
    assert process_postings({12: 40, 13: -50}) == [(50, 12, "2025-01-12 00:00:00")]
    assert process_postings({14: 70}) == [(120, 12, "2025-01-12 00:00:00")]
    assert process_postings({10: -1}) == [(119, 14, "2025-01-14 00:00:00")]
    append_source_file(source, "budget", [("2025-01-20", "ALPHA", None, None, -45)])
    assert process_postings({15: 1}) == [(120, 11, "2025-01-11 00:00:00")]


@pytest.mark.parametrize("name", ["stream_daily_fact", "stream_budget_reached"])
def test_journal_line_stays_pending_until_transaction_and_case_arrive(
    spark, tmp_path, name
):
    source = write_source(
        tmp_path / "source",
        clinics=[("A", "ALPHA")],
        budget=[("2025-01-10", "ALPHA", None, None, 100)],
        exams=[(1, "US")],
        case_event=[(1, "2025-01-05", "A")],
        account_transact=[(1, 1), (3, 3)],
        account_journal=[(1, 1, None, 1, 100), (2, 2, None, 1, 50), (3, 3, None, 1, 1)],
    )

    def run_and_collect_revenue():
        return collect_sorted_rows(JOBS[name](spark, source, str(tmp_path)), "revenue")

    assert run_and_collect_revenue() == [(100,)]
    delete_last_commit(tmp_path)
    append_source_file(source, "account_transact", [(2, 1)])
    assert run_and_collect_revenue() == [(150,)]
    append_source_file(source, "case_event", [(3, "2025-01-05", "A")])
    assert run_and_collect_revenue() == [(151,)]


def test_daily_fact_batch_stores_aggregates_for_matched_and_pending_lines(
    spark, tmp_path
):
    source = write_source(
        tmp_path / "source",
        exams=[(1, "US")],
        case_event=[(1, "2025-01-05", "A"), (2, "2020-01-05", "A")],
        account_transact=[(1, 1)],
        case_procedure=[
            (serial, 1 + serial % 2, 1, 1, "2025-01-06") for serial in range(20)
        ],
        account_journal=[
            (day, 1, None, 2, "0.10", f"2025-01-{day}") for day in range(10, 30)
        ],
    )

    def run_and_collect_facts():
        return collect_sorted_rows(
            stream_daily_fact(spark, source, str(tmp_path)),
            "exams",
            "revenue",
            "last_update",
        )

    assert run_and_collect_facts() == [(10, 0, "2025-01-06 00:00:00")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/parked/daily_fact/0"), "waits"
    ) == [(False,), (True,)]
    append_source_file(source, "exams", [(2, "us")])
    assert run_and_collect_facts() == [(10, 2, "2025-01-29 00:00:00")]


@pytest.mark.parametrize(
    ("name", "table", "early", "late"),
    [
        (
            "stream_case_state",
            "case_event_changes",
            [(1, 1, "I"), (2, 10**6, "I")],
            [(3, 10**6, "U")],
        ),
        (
            "stream_invoice_deadline",
            "case_event",
            [(1, "2025-01-01"), (10**6, "2025-01-01")],
            [(10**6 + 1, "2025-01-01")],
        ),
    ],
)
def test_small_batch_reads_only_affected_state_buckets(
    spark, tmp_path, name, table, early, late
):
    source = write_source(tmp_path / "source", **{table: early})
    JOBS[name](spark, source, str(tmp_path))
    unaffected_files = {
        file: file.read_bytes() for file in tmp_path.glob("*/rows/bucket=0/*.parquet")
    }
    assert unaffected_files
    for file in unaffected_files:
        file.write_bytes(b"made unreadable for the test")
    append_source_file(source, table, late)
    JOBS[name](spark, source, str(tmp_path))
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    assert_matches_sql(JOBS[name](spark, source, str(tmp_path)), load_sql(name), source)
