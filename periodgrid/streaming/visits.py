"""Structured Streaming jobs for visit data."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from periodgrid.functions.dates import time_bucket
from periodgrid.incremental.cases import parse_case_changes
from periodgrid.operators.columns import union_by_name
from periodgrid.operators.series import label_sessions
from periodgrid.periods import DEFAULT_AS_OF
from periodgrid.plans.activity import CLINIC_KEYS, cases
from periodgrid.sinks.stepped import Layout
from periodgrid.storage import materialize
from periodgrid.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

CASE_STATES = Layout(
    "case_states",
    "ce_serial bigint, change_id bigint, change_count bigint, deleted boolean, ce_start timestamp_ntz, ce_site string",
    ["ce_serial"],
    filed_by="ce_serial",
)
CASE_HISTORIES = Layout(
    "case_histories",
    "ce_serial bigint, change_id bigint, deleted boolean, ce_start timestamp_ntz, ce_site string",
    ["ce_serial", "change_id"],
    filed_by="ce_serial",
)
SESSIONS = Layout(
    "clinic_sessions",
    "clinic_key string, first_start timestamp_ntz, last_start timestamp_ntz, case_count bigint",
    [*CLINIC_KEYS, "first_start"],
    filed_by="first_start",
)
# Rows with a ce_start hold a visit and its first on-time invoice. Rows without one are invoices not yet matched to a visit.
VISIT_INVOICES = Layout(
    "visit_invoices",
    "ce_serial bigint, ce_start timestamp_ntz, invoice_serial bigint, invoiced_at timestamp_ntz",
    ["ce_serial"],
    filed_by="ce_serial",
)


def stream_case_state(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest state of each changed case from a change log with duplicate and out-of-order messages.

    Messages are deduplicated per micro-batch to benefit from map-side aggregation. Streaming
    ``dropDuplicates`` would shuffle every duplicate of a repeatedly redelivered message to a single task.
    The history and state tables are bucketed by case, so a batch reads and rewrites only the affected buckets.
    """
    job = StreamJob(spark, "case_state", source, target, pace)
    history_table = job.state(CASE_HISTORIES)
    state_table = job.state(CASE_STATES)
    latest_change = F.max(struct("change_id", "deleted", "ce_start", "ce_site")).alias(
        "latest"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = materialize(batch_df.distinct())
        step = f"batch-{batch_id}"
        history_table.merge(changes_df, lambda df: df.distinct(), step)
        affected_history_df = history_table.read(
            history_table.partitions_of(changes_df)
        )
        latest_state_df = affected_history_df.groupBy("ce_serial").agg(
            count("*").alias("change_count"), latest_change
        )
        state_table.load(
            latest_state_df.select("ce_serial", "change_count", "latest.*"), step
        )

    job.run(
        parse_case_changes(job.stream("case_event_changes")).writeStream.foreachBatch(
            upsert_batch
        )
    )
    return state_table.read()


def stream_clinic_sessions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    gap_minutes: int = 120,
) -> DataFrame:
    """Sessionize each clinic's visits, grouping consecutive visits at most ``gap_minutes`` apart.

    Visits in the same time bucket of that length always share a session, so they are pre-aggregated per bucket,
    leaving only a few rows a day even for the busiest clinic. A late-arriving visit can merge two stored sessions.
    """
    job = StreamJob(spark, "clinic_sessions", source, target, pace)
    session_table = job.table(SESSIONS)
    gap = timedelta(minutes=gap_minutes)

    def aggregate_intervals(df: DataFrame, group_col: str) -> DataFrame:
        agg_exprs = F.min("first_start"), F.max("last_start"), F.sum("case_count")
        return (
            df.groupBy(*CLINIC_KEYS, group_col)
            .agg(*agg_exprs)
            .drop(group_col)
            .toDF(*session_table.columns)
        )

    def merge_sessions(df: DataFrame) -> DataFrame:
        return aggregate_intervals(
            label_sessions(df, CLINIC_KEYS, "first_start", "last_start", gap), "session"
        )

    def find_candidate_sessions(incoming_df: DataFrame) -> DataFrame:
        bounds_df = incoming_df.groupBy(*CLINIC_KEYS).agg(
            (F.min("first_start") - lit(gap)).alias("earliest"),
            (F.max("last_start") + lit(gap)).alias("latest"),
        )
        return (
            session_table.read()
            .join(bounds_df, CLINIC_KEYS)
            .filter("last_start >= earliest AND first_start <= latest")
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        session_table.merge(
            aggregate_intervals(batch_df, "slot"),
            merge_sessions,
            step=f"batch-{batch_id}",
            reach=find_candidate_sessions,
        )

    visits_df = (
        cases({"case_event": job.stream("case_event")})
        .dropna(subset=["ce_start", *CLINIC_KEYS])
        .withColumns(
            {
                "first_start": col("ce_start"),
                "last_start": col("ce_start"),
                "case_count": lit(1),
            }
        )
        .select(*session_table.columns, time_bucket("ce_start", gap).alias("slot"))
    )
    job.run(visits_df.writeStream.foreachBatch(upsert_batch))
    return session_table.read()


def stream_invoice_deadline(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    as_of: date = DEFAULT_AS_OF,
    deadline_hours: int = 72,
) -> DataFrame:
    """Return each visit whose deadline has passed by the end of ``as_of``, with its first on-time invoice, if any.

    An invoice that arrives before its visit is buffered in the state table under its case and evicted once
    the visit arrives. A batch reads and rewrites only the buckets that contain its cases.
    """
    job = StreamJob(spark, "invoice_deadline", source, target, pace)
    state_table = job.state(VISIT_INVOICES)
    visit_cols = ["ce_serial", "ce_start"]
    deadline = col("ce_start") + lit(timedelta(hours=deadline_hours))
    is_on_time = col("invoiced_at").between(col("ce_start"), deadline)
    on_time_invoice = when(is_on_time, struct("invoiced_at", "invoice_serial"))

    def match_invoices_to_visits(df: DataFrame) -> DataFrame:
        visit_starts_df = df.filter(isnotnull("ce_start")).select(*visit_cols)
        # Materialize the join: Spark cannot split a skewed key in a join that feeds an aggregation on the same key.
        joined_df = materialize(
            df.drop("ce_start").join(visit_starts_df, "ce_serial", "left")
        )
        first_invoice_df = (
            joined_df.filter(isnotnull("ce_start"))
            .groupBy(*visit_cols)
            .agg(F.min(on_time_invoice).alias("invoice"))
        )
        return union_by_name(
            first_invoice_df.select(*visit_cols, "invoice.*"),
            joined_df.filter(isnull("ce_start")),
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table.merge(batch_df, match_invoices_to_visits, step=f"batch-{batch_id}")

    visits_df = (
        job.stream("case_event").filter(isnotnull("ce_start")).select(*visit_cols)
    )
    invoices_df = (
        job.stream("account_transact")
        .filter(
            "at_kind = 'INVOICE' AND at_source_key IS NOT NULL AND at_created IS NOT NULL"
        )
        .selectExpr(
            "at_source_key AS ce_serial",
            "at_serial AS invoice_serial",
            "at_created AS invoiced_at",
        )
    )
    job.run(
        union_by_name(visits_df, invoices_df).writeStream.foreachBatch(upsert_batch)
    )
    return (
        state_table.read()
        .filter(deadline.cast("date") <= as_of)
        .withColumn("overdue", isnull("invoice_serial"))
    )
