"""Enrichment of streamed procedures and journal lines, handling late-arriving transactions, cases and exams."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from periodgrid.operators.columns import union_by_name
from periodgrid.periods import ALL_DATES, Period
from periodgrid.plans.activity import (
    cases,
    get_exam_catalogue,
    journal_lines,
    procedures,
    get_transactions,
)
from periodgrid.sinks.stepped import TransactionalTable
from periodgrid.sources.tables import Tables
from periodgrid.storage import store
from periodgrid.streaming.runner import StreamJob

LINE_READERS = {"case_procedure": procedures, "account_journal": journal_lines}
PARENT_TABLES = ["account_transact", "case_event", "exams"]
PARENT_JOIN_KEYS = ["at_serial", "ce_serial", "ex_serial"]


def process_line_stream(
    job: StreamJob,
    source_tables: Sequence[str],
    target_table: TransactionalTable,
    write_batch: Callable[[DataFrame, int], None],
    keys: Sequence[str],
    period: Period = ALL_DATES,
    pre_aggregate: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None,
) -> None:
    """Pass each line of ``source_tables`` to ``write_batch`` once, in the first batch where its parent rows exist.

    ``write_batch`` must commit to ``target_table`` as the step ``batch-<batch_id>``. Lines with a missing parent
    row are buffered and retried in every batch. New parent rows also trigger a batch.

    Jobs that need only totals can pass ``pre_aggregate``, which sums lines by the given keys. Each batch then
    stores one row per date and ``keys`` combination and per set of missing parents, instead of every line.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch must not modify the pending lines, since more of their parent rows may have arrived.
        if target_table.is_done(f"batch-{batch_id}"):
            return
        pending_dir = f"{job.target}/parked/{job.name}"
        if batch_id:
            pending_df = job.spark.read.parquet(
                f"{pending_dir}/{(batch_id - 1) % 2}"
            ).filter("waits")
            batch_df = union_by_name(batch_df, pending_df).select(*batch_df.columns)
        is_in_scope = reduce(and_, map(isnotnull, keys), period.contains())
        enriched_df = _join_parents(batch_df, job.tables).filter(
            col("waits") | is_in_scope
        )
        if pre_aggregate:
            enriched_df = pre_aggregate(
                enriched_df, ["waits", *PARENT_JOIN_KEYS, "date", *keys]
            )
        write_batch(
            store(enriched_df, pending_dir, str(batch_id % 2)).filter("NOT waits"),
            batch_id,
        )

    line_streams = (
        LINE_READERS[name]({name: job.stream(name)}) for name in source_tables
    )
    null_join_keys = (
        lit(None).cast("bigint").alias(key) for key in ("at_serial", "ce_serial")
    )
    parent_trigger_df = union_by_name(
        *(job.stream(name).filter(lit(False)).select() for name in PARENT_TABLES)
    ).select(*null_join_keys)
    job.run(
        union_by_name(*line_streams, parent_trigger_df).writeStream.foreachBatch(
            process_batch
        )
    )


def _join_parents(lines_df: DataFrame, tables: Tables) -> DataFrame:
    """Look up each line's date, clinic and modality. Lines awaiting a parent row (``waits``) keep their join keys."""
    matched = lit(True)
    transactions_df = get_transactions(tables).select(
        "at_serial", col("ce_serial").alias("billed"), matched.alias("has_bill")
    )
    cases_df = cases(tables).select(
        col("ce_serial").alias("visit"), "date", "clinic_key", matched.alias("has_case")
    )
    exams_df = get_exam_catalogue(tables).select(
        "ex_serial", "modality_key", matched.alias("has_exam")
    )
    lines_df = lines_df.filter("ex_serial IS NOT NULL")
    # An outer join shuffles all null keys to one task. To avoid that skew, procedures (which have no transaction)
    # bypass the transaction join, and lines with no case key yet are distributed by their transaction key.
    case_join_condition = (
        coalesce("ce_serial", "at_serial") == col("visit")
    ) & isnotnull("ce_serial")
    return (
        union_by_name(
            lines_df.filter("at_serial IS NOT NULL").join(
                transactions_df, "at_serial", "left"
            ),
            lines_df.filter("at_serial IS NULL"),
        )
        .withColumn("ce_serial", coalesce("billed", "ce_serial"))
        .filter("ce_serial IS NOT NULL OR (at_serial IS NOT NULL AND has_bill IS NULL)")
        .join(cases_df, case_join_condition, "left")
        .join(exams_df, "ex_serial", "left")
        .withColumn("waits", isnull("has_case") | isnull("has_exam"))
        .withColumns({key: when(col("waits"), col(key)) for key in PARENT_JOIN_KEYS})
        .drop("billed", "visit", "has_bill", "has_case", "has_exam")
    )
