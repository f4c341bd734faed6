"""Maintain the daily fact table: backfill history, merge late-arriving rows and advance the trailing window."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import count, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit

from periodgrid.functions.dates import to_local_date, trunc_to_month
from periodgrid.functions.labels import first_matching_label
from periodgrid.operators.aggregates import sum_by
from periodgrid.operators.columns import union_by_name
from periodgrid.periods import ONE_DAY, Period, calendar_month, trailing_year
from periodgrid.plans.activity import (
    ACTUAL_MEASURES,
    SERVICE_KEYS,
    SERVICE_DAY_KEYS,
    get_activity_lines,
    cases,
    get_revenue_lines,
)
from periodgrid.sinks.stepped import (
    Layout,
    MonthlyTable,
    in_months,
    collect_distinct_months,
)
from periodgrid.sources.tables import Source, Tables, open_tables
from periodgrid.storage import create_scratch_path, store

SERVICE_DAY_SCHEMA = "date date, clinic_key string, modality_key string"
FACT_SCHEMA = f"{SERVICE_DAY_SCHEMA}, exams bigint, revenue decimal(28,2)"
FACT_HISTORY_LAYOUT = Layout(
    "fact_history", f"month date, {FACT_SCHEMA}", SERVICE_DAY_KEYS
)
MERGED_FACT_LAYOUT = Layout(
    "merged_fact", f"{FACT_SCHEMA}, last_batch int", SERVICE_DAY_KEYS
)
TRAILING_REVENUE_LAYOUT = Layout(
    "trailing_revenue", f"{SERVICE_DAY_SCHEMA}, revenue decimal(28,2)", SERVICE_DAY_KEYS
)


def get_pending_months(tables: Tables, history_table: MonthlyTable) -> list[date]:
    """Return the months that have cases and are not yet marked as loaded, oldest first."""
    months = collect_distinct_months(cases(tables).filter(isnotnull("date")))
    return sorted(
        month for month in months if not history_table.is_done(_format_step_name(month))
    )


def load_months(
    tables: Tables, history_table: MonthlyTable, months: Sequence[date]
) -> None:
    """Compute and write the given months in one pass over the sources, and mark them as loaded."""
    period = Period(min(months), calendar_month(max(months)).last)
    lines = get_activity_lines(tables, SERVICE_KEYS, period).filter(
        in_months(months, trunc_to_month())
    )
    # A case adds at most one row per modality, so case counts estimate partition sizes without computing the fact twice.
    case_counts = dict(
        cases(tables)
        .filter(period.contains())
        .groupBy(trunc_to_month())
        .count()
        .collect()
    )
    history_table.load(
        sum_by(lines, SERVICE_DAY_KEYS, ACTUAL_MEASURES),
        *map(_format_step_name, months),
        sizes=case_counts,
    )


def backfill(
    spark: SparkSession,
    source: Source,
    target: str,
    months_per_pass: int = 24,
    stop_after: int | None = None,
) -> DataFrame:
    """Backfill pending months into the fact table in ``target`` and return the table.

    A failure loses at most one pass of work. ``stop_after`` limits the run to that many months, to fit a
    maintenance window; the next run resumes from there.
    """
    tables = open_tables(spark, source)
    history_table = MonthlyTable(spark, target, FACT_HISTORY_LAYOUT)
    months = get_pending_months(tables, history_table)[:stop_after]
    for start in range(0, len(months), months_per_pass):
        load_months(tables, history_table, months[start : start + months_per_pass])
    return history_table.read()


def fact_history_backfill(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Backfill all history in two runs, the second resuming where the first stopped, and return the table."""
    target = target or create_scratch_path(spark, "history")
    pending_months = get_pending_months(
        open_tables(spark, source), MonthlyTable(spark, target, FACT_HISTORY_LAYOUT)
    )
    backfill(spark, source, target, stop_after=len(pending_months) // 2)
    return backfill(spark, source, target)


def merge_batch(
    fact_table: MonthlyTable, lines: DataFrame, batch_id: int, totals_dir: str
) -> None:
    """Idempotently merge a batch's lines into the fact table by service date.

    Each merge saves the batch's totals in ``totals_dir``, and the next merge of that batch applies only the
    delta. Replaying an unchanged batch is a no-op, while rows added since the last merge are counted.
    """

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return sum_by(
            df,
            SERVICE_DAY_KEYS,
            ACTUAL_MEASURES,
            F.max("last_batch").alias("last_batch"),
        )

    def format_step(version: int) -> str:
        return f"batch-{batch_id}-again-{version}" if version else f"batch-{batch_id}"

    version = next(i for i in count() if not fact_table.is_done(format_step(i)))
    deltas = store(
        sum_by(lines, SERVICE_DAY_KEYS, ACTUAL_MEASURES, F.count("*").alias("lines")),
        totals_dir,
        format_step(version),
    )
    if version:
        measures = [*ACTUAL_MEASURES, "lines"]
        previous_totals = fact_table.spark.read.schema(deltas.schema).parquet(
            f"{totals_dir}/{format_step(version - 1)}"
        )
        signed_totals = union_by_name(
            deltas, previous_totals.withColumns({name: -col(name) for name in measures})
        )
        deltas = sum_by(signed_totals, SERVICE_DAY_KEYS, measures).filter(
            "exams <> 0 OR revenue <> 0 OR lines <> 0"
        )
        if deltas.isEmpty():
            return
    fact_table.merge(
        deltas.withColumn("last_batch", lit(batch_id)),
        aggregate_totals,
        format_step(version),
    )


def late_posting_merge(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoffs: Sequence[date] = (date(2025, 3, 1), date(2025, 3, 8)),
    batches: Sequence[int] = (0, 1, 2, 2),
) -> DataFrame:
    """Update the daily fact table by merging procedures and postings in the order they were recorded.

    ``cutoffs`` split the rows into batches by entry or posting date; rows without one belong to batch 0.
    ``batches`` lists the batch ids to merge. Each row is counted exactly once, even if its batch is
    replayed or the row arrives late.
    """
    target = target or create_scratch_path(spark, "merge")
    fact_table = MonthlyTable(spark, target, MERGED_FACT_LAYOUT)
    lines = get_activity_lines(open_tables(spark, source))
    recorded_date = to_local_date("recorded_at")
    periods = [
        Period(start, next_start - ONE_DAY)
        for start, next_start in pairwise([date.min, *cutoffs])
    ]
    periods.append(Period(first=max(cutoffs, default=date.min)))
    for batch_id in batches:
        in_batch = periods[batch_id].contains(recorded_date)
        batch_lines = lines.filter(
            in_batch | recorded_date.isNull() if batch_id == 0 else in_batch
        )
        merge_batch(fact_table, batch_lines, batch_id, f"{target}/merged_batches")
    return fact_table.read()


def compute_trailing_revenue(tables: Tables, as_of: date) -> DataFrame:
    """Compute daily revenue over the trailing year from postings recorded by the end of ``as_of``."""
    lines = get_revenue_lines(tables, SERVICE_KEYS, trailing_year(as_of)).filter(
        to_local_date("recorded_at") <= as_of
    )
    return sum_by(lines, SERVICE_DAY_KEYS, ["revenue"])


def trailing_window_rollover(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first_run: date = date(2025, 2, 22),
    as_of: date = date(2025, 3, 1),
) -> DataFrame:
    """Advance the trailing-year revenue table to ``as_of`` and return the inserts, updates and deletes.

    A missing table is initialized as of ``first_run``. The changes are written for downstream
    consumers before they are applied, and a rerun returns them again without reapplying them.
    """
    tables = open_tables(spark, source)
    target = target or create_scratch_path(spark, "rollover")
    revenue_table = MonthlyTable(spark, target, TRAILING_REVENUE_LAYOUT)
    if not revenue_table.exists():
        revenue_table.load(compute_trailing_revenue(tables, first_run), "first-run")

    step = f"run-{as_of}"
    if not revenue_table.is_done(step):
        old_totals = revenue_table.read().withColumnRenamed("revenue", "old_revenue")
        new_totals = compute_trailing_revenue(tables, as_of).withColumnRenamed(
            "revenue", "new_revenue"
        )
        change_kind = first_matching_label(
            insert=isnull("old_revenue"),
            delete=isnull("new_revenue"),
            update=expr("old_revenue <> new_revenue"),
        )
        differences = old_totals.join(new_totals, SERVICE_DAY_KEYS, "full").filter(
            change_kind.isNotNull()
        )
        changes = store(
            differences.select(
                *SERVICE_DAY_KEYS,
                change_kind.alias("change_kind"),
                "old_revenue",
                "new_revenue",
            ),
            f"{target}/revenue_changes",
            step,
        )
        revenue_table.upsert(
            changes.withColumn("revenue", col("new_revenue")),
            step,
            delete_when=isnull("revenue"),
        )
    return spark.read.parquet(f"{target}/revenue_changes/{step}")


def _format_step_name(month: date) -> str:
    return f"month-{month:%Y-%m}"
