"""Tests for shuffle sizes, partition skew and per-task row counts."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    input_file_name,
    lit,
    spark_partition_id,
)

from periodgrid.crosscheck import load_sql
from periodgrid.jobs import JOBS
from periodgrid.operators.aggregates import sum_by
from periodgrid.operators.skew import repartition_for_join
from periodgrid.sinks.stepped import Layout, MonthlyTable
from periodgrid.sources.tables import merge_sources, open_tables
from periodgrid.streaming.placement import _join_parents
from tests.support import assert_matches_sql, session_settings, write_source

VISIT_COUNT = 4000
NO_BROADCAST_OR_COALESCING = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write source tables for 50 clinics over 180 days, with one procedure and one journal line per visit."""
    serials = range(VISIT_COUNT)
    days = [date(2024, 7, 1) + timedelta(n) for n in range(180)]
    return write_source(
        tmp_path_factory.mktemp("visits"),
        calendar=list(zip(days)),
        clinics=[(f"C{n}", f"CLINIC {n}") for n in range(50)],
        modalities=[("US", "SONO"), ("CT", "TOMO")],
        exams=[(1, "US")],
        case_event=[(n, days[n % 179], f"C{n % 50}") for n in serials],
        case_procedure=[(n, n, 1, 1) for n in serials],
        account_transact=[(n, n) for n in serials],
        account_journal=[(n, n, n, 1, 10) for n in serials],
    )


def collect_shuffles(df):
    """Run the query with auto-broadcast and partition coalescing disabled and return its completed shuffle stages."""

    def iter_shuffle_stages(node):
        if node.nodeName() == "ShuffleQueryStage":
            yield node
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_stages(node.plan())
        for child_index in range(node.children().size()):
            yield from iter_shuffle_stages(node.children().apply(child_index))

    with session_settings(df.sparkSession, NO_BROADCAST_OR_COALESCING):
        df.collect()
    return list(
        iter_shuffle_stages(df._jdf.queryExecution().executedPlan().executedPlan())
    )


@pytest.mark.parametrize(
    ("at_serial", "ce_serial", "placed"),
    [("NULL", "id", VISIT_COUNT), ("id", "NULL", 0)],
    ids=["procedures", "postings before their transactions"],
)
def test_null_join_keys_in_streamed_lines_do_not_cause_skew(
    spark, source, at_serial, ce_serial, placed
):
    tables = open_tables(spark, source)
    unmatched_transactions_df = tables["account_transact"].withColumn(
        "at_serial", col("at_serial") + VISIT_COUNT
    )
    tables = merge_sources(
        tables,
        {
            "account_transact": unmatched_transactions_df,
            "exams": broadcast(tables["exams"]),
        },
    )
    join_key_exprs = (
        f"bigint({at_serial}) AS at_serial",
        f"bigint({ce_serial}) AS ce_serial",
        "1L AS ex_serial",
    )
    joined_df = _join_parents(
        spark.range(VISIT_COUNT).selectExpr(*join_key_exprs).checkpoint(), tables
    )
    partition_bytes_by_shuffle = [
        list(shuffle.mapStats().get().bytesByPartitionId())
        for shuffle in collect_shuffles(joined_df)
    ]
    assert partition_bytes_by_shuffle and all(
        max(sizes) <= sum(sizes) / 4 for sizes in partition_bytes_by_shuffle
    )
    assert joined_df.selectExpr(
        "count(*)", "count(date)", "count_if(NOT waits)"
    ).first() == (VISIT_COUNT, placed, placed)


def test_snapshot_joins_measures_without_shuffling_full_grid(spark, source):
    snapshot_df = JOBS["comparison_snapshot"](spark, source)
    grid_row_counts = [
        shuffle.getRuntimeStatistics().rowCount().get()
        for shuffle in collect_shuffles(snapshot_df)
        if {"date", "clinic_key", "clinic"}
        <= (columns := set(shuffle.schema().fieldNames()))
        and "budget_exams" not in columns
    ]
    assert max(grid_row_counts) == 50 * 2 * 6


@pytest.mark.parametrize(
    ("name", "module", "lines"),
    [
        ("variance_driver_search", "models.gap_search", 2 * VISIT_COUNT),
        ("snapshot_reconciled", "operators.comparison", 2 * VISIT_COUNT),
        ("same_weekday_comparison", "reports.growth", 2 * VISIT_COUNT),
        # The first backfill run loads July to September (92 days).
        (
            "fact_history_backfill",
            "incremental.facts",
            2 * sum(n % 179 < 92 for n in range(VISIT_COUNT)),
        ),
    ],
)
def test_aggregation_rows_per_task_are_bounded(
    spark, source, monkeypatch, name, module, lines
):
    sum_by_inputs = []
    monkeypatch.setattr("periodgrid.operators.skew.TRIVIAL_BYTES", 0)
    monkeypatch.setattr("periodgrid.operators.skew.ROWS_PER_TASK", 200)
    monkeypatch.setattr(
        f"periodgrid.{module}.sum_by",
        lambda df, *args: sum_by_inputs.append(df) or sum_by(df, *args),
    )
    tables = open_tables(spark, source)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        JOBS[name](spark, merge_sources(tables, {"exams": broadcast(tables["exams"])}))
        partition_row_counts = [
            count
            for _, count in sum_by_inputs[0]
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_row_counts) == lines
    assert max(partition_row_counts) < 300


def test_repartition_for_join_defers_hot_key_to_adaptive_execution(spark, monkeypatch):
    monkeypatch.setattr("periodgrid.operators.skew.TRIVIAL_BYTES", 0)
    monkeypatch.setattr("periodgrid.operators.skew.ROWS_PER_TASK", 200)
    skewed_df = spark.range(VISIT_COUNT).select(
        greatest("id", lit(VISIT_COUNT // 3)).alias("key")
    )
    assert repartition_for_join(skewed_df, ["key"]) is skewed_df


def test_daily_fact_reuses_case_shuffle_for_volume_and_revenue(spark, source):
    shuffles = collect_shuffles(JOBS["daily_fact"](spark, source))
    case_shuffles = [
        shuffle
        for shuffle in shuffles
        if {"ce_serial", "ce_site"} <= set(shuffle.schema().fieldNames())
    ]
    assert len({shuffle.mapStats().get().shuffleId() for shuffle in case_shuffles}) == 1


def test_grid_join_rows_per_task_are_bounded(spark, source, monkeypatch):
    monkeypatch.setattr("periodgrid.operators.skew.ROWS_PER_TASK", 2000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        snapshot_df = (
            JOBS["snapshot_reconciled"](spark, source)
            .withColumn("task", spark_partition_id())
            .checkpoint()
        )
    assert max(Counter(snapshot_df.select("task").collect()).values()) < 2400
    assert_matches_sql(
        snapshot_df.drop("task"), load_sql("snapshot_reconciled"), source
    )


def test_transaction_case_join_rows_per_task_are_bounded(spark, source, monkeypatch):
    monkeypatch.setattr("periodgrid.operators.skew.TRIVIAL_BYTES", 0)
    monkeypatch.setattr("periodgrid.operators.skew.ROWS_PER_TASK", 200)
    comparison_df = JOBS["same_weekday_comparison"](spark, source)
    task_counts = [
        shuffle.shuffle().numMappers()
        for shuffle in collect_shuffles(comparison_df)
        if {"at_serial", "date"} <= set(shuffle.schema().fieldNames())
    ]
    assert task_counts and min(task_counts) >= VISIT_COUNT / 200
    assert_matches_sql(comparison_df, load_sql("same_weekday_comparison"), source)


def test_backfill_rows_per_output_file_are_bounded(spark, source, monkeypatch):
    monkeypatch.setattr("periodgrid.operators.skew.ROWS_PER_TASK", 200)
    history_df = JOBS["fact_history_backfill"](spark, source)
    assert max(Counter(history_df.select(input_file_name()).collect()).values()) < 300
    assert_matches_sql(history_df, load_sql("fact_history_backfill"), source)


@pytest.mark.parametrize(
    "sizes", [{date(2024, 1, 1): 0}, {None: 1, date(2030, 1, 1): 2_000_000}]
)
def test_incorrect_partition_size_estimates_do_not_affect_loaded_data(
    spark, tmp_path, sizes
):
    df = spark.range(90).selectExpr(
        "id", "date'2024-01-01' + int(nullif(id, 0)) AS date"
    )
    table = MonthlyTable(
        spark, str(tmp_path), Layout("days", "id bigint, date date", ["id"])
    )
    table.load(df, "all", sizes=sizes)
    assert sorted(table.read().collect()) == df.collect()
