"""Streaming jobs that ingest and aggregate ledger data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
    window,
)

from periodgrid.functions.dates import to_local_date
from periodgrid.functions.labels import first_matching_label
from periodgrid.functions.numbers import to_money
from periodgrid.incremental.facts import FACT_SCHEMA
from periodgrid.operators.aggregates import sum_by
from periodgrid.periods import DEFAULT_AS_OF, trailing_year
from periodgrid.plans.activity import (
    ACTUAL_MEASURES,
    MODALITY_KEYS,
    SERVICE_KEYS,
    SERVICE_DAY_KEYS,
    get_exam_catalogue,
)
from periodgrid.sinks.stepped import Layout
from periodgrid.streaming.placement import process_line_stream
from periodgrid.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

LIVE_FACT = Layout(
    "live_fact", f"{FACT_SCHEMA}, last_update timestamp_ntz", SERVICE_DAY_KEYS
)
POSTING_WINDOWS = Layout(
    "posting_windows",
    "window_start timestamp_ntz, modality_key string, line_count bigint, charges decimal(28,2), credits decimal(28,2)",
    ["window_start", *MODALITY_KEYS],
    filed_by="window_start",
)


def stream_journal_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest journal lines exactly once, partitioned by posting date; quarantine invalid ones and return daily totals.

    Accepted and quarantined lines are partitions of the same file sink, so each batch commits both atomically.
    """
    job = StreamJob(spark, "journal_ingest", source, target, pace)
    status = first_matching_label(
        no_time=isnull("jo_posted"),
        no_amount=isnull("jo_amount"),
        no_transaction=isnull("jo_at_serial"),
        no_exam=isnull("ex_serial"),
    ).otherwise("accepted")
    is_accepted = col("status") == "accepted"
    # Quarantined lines are rare, so keep them in one partition to avoid a small file for every day.
    partition_cols = {
        "area": when(is_accepted, "accepted").otherwise("quarantine"),
        "day": when(is_accepted, to_local_date("jo_posted")),
    }
    lines_df = (
        job.stream("account_journal")
        .join(
            job.tables["exams"].select("ex_serial"),
            col("jo_ref_key") == col("ex_serial"),
            "left",
        )
        .withColumn("status", status)
        .withColumns(partition_cols)
        .drop("ex_serial")
    )
    path = f"{job.target}/journal"
    job.run(
        lines_df.hint("rebalance", *partition_cols)
        .writeStream.format("parquet")
        .partitionBy(*partition_cols)
        .option("path", path)
    )

    return (
        spark.read.schema(lines_df.schema)
        .parquet(path)
        .groupBy(to_local_date("jo_posted").alias("posted_date"), "status")
        .agg(
            count("*").alias("line_count"), to_money(F.sum("jo_amount")).alias("amount")
        )
    )


def stream_daily_fact(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Incrementally update each service's daily exams and revenue as procedures and journal lines arrive.

    The only state is the fact table and the pending lines with a missing parent row. The streaming query
    itself is stateless, which lets adaptive query execution (AQE) size and split its joins in every batch.
    """
    job = StreamJob(spark, "daily_fact", source, target, pace)
    fact_table = job.table(LIVE_FACT)

    def pre_aggregate(lines_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return sum_by(
            lines_df, keys, ACTUAL_MEASURES, F.max("recorded_at").alias("recorded_at")
        )

    def aggregate_daily(df: DataFrame) -> DataFrame:
        return sum_by(
            df,
            SERVICE_DAY_KEYS,
            ACTUAL_MEASURES,
            F.max("last_update").alias("last_update"),
        )

    def merge_batch(lines_df: DataFrame, batch_id: int) -> None:
        fact_table.merge(
            aggregate_daily(lines_df.withColumnRenamed("recorded_at", "last_update")),
            aggregate_daily,
            step=f"batch-{batch_id}",
        )

    process_line_stream(
        job,
        ["case_procedure", "account_journal"],
        fact_table,
        merge_batch,
        SERVICE_KEYS,
        trailing_year(as_of),
        pre_aggregate,
    )
    return fact_table.read()


def stream_posting_monitor(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Sum charges and credits per modality over sliding 24-hour windows, to detect a stalled or runaway billing run.

    State is four small rows per day and modality, regardless of posting volume. Lines are pre-aggregated by
    exam before the catalogue join, so a skewed exam key produces only one row per window and task.
    """
    job = StreamJob(spark, "posting_monitor", source, target, pace)
    windows_table = job.table(POSTING_WINDOWS)
    measures = ["line_count", "charges", "credits"]
    exam_modalities_df = get_exam_catalogue(job.tables).filter(
        isnotnull("modality_key")
    )

    def aggregate_windows(df: DataFrame) -> DataFrame:
        return sum_by(df, POSTING_WINDOWS.keys, measures)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        exam_totals_df = sum_by(
            batch_df, ["window_start", col("jo_ref_key").alias("ex_serial")], measures
        )
        windows_table.merge(
            aggregate_windows(exam_totals_df.join(exam_modalities_df, "ex_serial")),
            aggregate_windows,
            step=f"batch-{batch_id}",
        )

    lines_df = (
        job.stream("account_journal")
        .withColumns(
            {
                "charges": greatest("jo_amount", lit(0)),
                "credits": least("jo_amount", lit(0)),
            }
        )
        .withColumns(
            {
                "line_count": lit(1),
                "window_start": window("jo_posted", "24 hours", "6 hours").start,
            }
        )
    )
    job.run(lines_df.writeStream.foreachBatch(merge_batch))
    return windows_table.read()
