"""Streaming job that tracks each clinic's monthly revenue against its budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    min_by,
    nvl2,
    struct,
    when,
    zeroifnull,
)

from periodgrid.functions.dates import trunc_to_month
from periodgrid.functions.numbers import to_money
from periodgrid.operators.aggregates import sum_by
from periodgrid.operators.columns import union_by_name
from periodgrid.operators.ordered import order_by_serial, sum_before
from periodgrid.plans.activity import CLINIC_KEYS, get_budget_lines
from periodgrid.sinks.stepped import Layout, in_months, collect_distinct_months
from periodgrid.storage import materialize
from periodgrid.streaming.placement import process_line_stream
from periodgrid.streaming.runner import AVAILABLE_NOW, BatchLog, Pace, StreamJob

CLINIC_MONTH_KEYS = ["month", *CLINIC_KEYS]
LINE_SCHEMA = "month date, clinic_key string, jo_serial bigint, recorded_at timestamp_ntz, revenue decimal(18,2)"
BUDGET_BALANCES = Layout(
    "budget_standings",
    "month date, clinic_key string, budget_revenue decimal(28,2), revenue decimal(28,2), "
    "reached_serial bigint, reached_at timestamp_ntz, last_serial bigint",
    CLINIC_MONTH_KEYS,
    filed_by="month",
)


def stream_budget_reached(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track each clinic's monthly revenue and identify the posting at which it first reached its budget.

    Lines normally arrive in serial order and are added to the clinic's running balance. An out-of-order
    line triggers a replay of that clinic and month from the batch log. Budgets are read at job startup;
    a changed budget also triggers a replay when the next line arrives for that clinic and month.
    """
    job = StreamJob(spark, "budget_reached", source, target, pace)
    balances_table = job.table(BUDGET_BALANCES)
    batch_log = BatchLog(job, "budget_standing_lines", LINE_SCHEMA)
    month = trunc_to_month().alias("month")
    budgets_df = materialize(
        sum_by(
            get_budget_lines(job.tables, CLINIC_KEYS),
            [month, *CLINIC_KEYS],
            ["budget_revenue"],
        )
    )

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        new_lines_df = batch_log.write(
            lines_df.select(month, *CLINIC_KEYS, "jo_serial", "recorded_at", "revenue"),
            batch_id,
        )
        opening_df = materialize(
            _get_opening_balances(new_lines_df, balances_table.read(), budgets_df)
        )
        balances_table.upsert(
            _update_balances(
                _get_lines_to_process(new_lines_df, opening_df, batch_log), opening_df
            ),
            step=f"batch-{batch_id}",
        )

    process_line_stream(
        job, ["account_journal"], balances_table, process_batch, CLINIC_KEYS
    )
    return balances_table.read().filter("budget_revenue > 0").drop("last_serial")


def _get_opening_balances(
    new_lines_df: DataFrame, balances_df: DataFrame, budgets_df: DataFrame
) -> DataFrame:
    """Return the ``opening`` balance and a ``replay`` flag for each clinic and month with new lines."""
    is_incremental = expr(
        "first_serial > stored.last_serial AND budget_revenue <=> stored.budget_revenue"
    )
    return (
        new_lines_df.groupBy(*CLINIC_MONTH_KEYS)
        .agg(F.min("jo_serial").alias("first_serial"))
        .join(budgets_df, CLINIC_MONTH_KEYS, "left")
        .join(
            balances_df.select(*CLINIC_MONTH_KEYS, struct("*").alias("stored")),
            CLINIC_MONTH_KEYS,
            "left",
        )
        .withColumns(
            {
                "opening": when(is_incremental, col("stored")),
                "replay": isnotnull("stored") & ~is_incremental,
            }
        )
        .drop("first_serial", "stored")
    )


def _get_lines_to_process(
    new_lines_df: DataFrame, opening_df: DataFrame, batch_log: BatchLog
) -> DataFrame:
    """Return the new lines, plus all earlier lines for each clinic and month flagged for replay."""
    replay_df = opening_df.filter("replay")
    months = collect_distinct_months(replay_df, "month")
    if not months:
        return new_lines_df
    history_df = (
        batch_log.read()
        .filter(in_months(months, col("month")))
        .join(replay_df, CLINIC_MONTH_KEYS, "left_semi")
    )
    return union_by_name(
        new_lines_df.join(replay_df, CLINIC_MONTH_KEYS, "left_anti"), history_df
    )


def _find_first_budget_crossings(
    lines_df: DataFrame, opening_df: DataFrame
) -> DataFrame:
    """Find the first line per clinic and month, in serial order, at which cumulative revenue reaches the budget."""
    remaining_budget = (col("budget_revenue") - zeroifnull("opening.revenue")).alias(
        "needed"
    )
    crossings_df = (
        sum_before(
            *order_by_serial(lines_df, CLINIC_MONTH_KEYS, "jo_serial"),
            col("revenue"),
            "earlier",
        )
        .join(
            opening_df.select(*CLINIC_MONTH_KEYS, remaining_budget), CLINIC_MONTH_KEYS
        )
        .filter("earlier < needed AND earlier + revenue >= needed")
    )
    # Materialize first: Spark cannot split a skewed clinic key in a join that feeds an aggregation on the same keys.
    first_crossing_exprs = F.min("jo_serial").alias("serial"), min_by(
        "recorded_at", "jo_serial"
    ).alias("posted")
    return (
        materialize(crossings_df).groupBy(*CLINIC_MONTH_KEYS).agg(*first_crossing_exprs)
    )


def _update_balances(lines_df: DataFrame, opening_df: DataFrame) -> DataFrame:
    """Add ``lines_df`` to the opening balances."""
    return (
        sum_by(
            lines_df,
            CLINIC_MONTH_KEYS,
            ["revenue"],
            F.max("jo_serial").alias("last_serial"),
        )
        .join(opening_df, CLINIC_MONTH_KEYS)
        .join(
            _find_first_budget_crossings(lines_df, opening_df),
            CLINIC_MONTH_KEYS,
            "left",
        )
        .select(
            *CLINIC_MONTH_KEYS,
            "budget_revenue",
            (to_money("opening.revenue") + col("revenue")).alias("revenue"),
            coalesce("opening.reached_serial", "serial").alias("reached_serial"),
            nvl2("opening.reached_serial", "opening.reached_at", "posted").alias(
                "reached_at"
            ),
            "last_serial",
        )
    )
