"""Month-end close: freeze each closed period so that reported revenue never changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, when

from periodgrid.errors import PublishError
from periodgrid.functions.dates import to_local_date, trunc_to_month
from periodgrid.operators.aggregates import sum_by
from periodgrid.operators.columns import union_by_name
from periodgrid.periods import (
    DEFAULT_AS_OF,
    Period,
    add_months,
    date_literal,
    last_month_end,
)
from periodgrid.plans.activity import SERVICE_KEYS, get_revenue_lines
from periodgrid.sinks.stepped import Layout, MonthlyTable, collect_distinct_months
from periodgrid.sources.tables import Source, Tables, open_tables
from periodgrid.storage import materialize, create_scratch_path, store

SERVICE_PERIOD_KEYS = ["period", *SERVICE_KEYS]
AMOUNT_COLUMNS = ["own_revenue", "adjustments", "revenue"]
CLOSED_MONTHS_LAYOUT = Layout(
    "closed_months",
    "period date, clinic_key string, modality_key string, own_revenue decimal(28,2), adjustments decimal(28,2), "
    "revenue decimal(28,2), closed_by date",
    SERVICE_PERIOD_KEYS,
    filed_by="period",
)


def close_books(
    spark: SparkSession,
    source: Source,
    target: str,
    run_day: date,
    closing_day: int = 5,
) -> DataFrame:
    """Store the months closed by the end of ``run_day``, overwrite the open months, and return both.

    A month closes at the end of the next month's ``closing_day``. Each line is assigned to the earliest month,
    starting from its service month, that was open when it was posted. A line that reaches the ledger after
    that month was stored becomes an adjustment in the next month not yet stored.
    """
    if not 1 <= closing_day <= 28:
        raise ValueError("closing_day must be a day that every month has")
    table = MonthlyTable(spark, target, CLOSED_MONTHS_LAYOUT)
    ledger = pending_totals = materialize(
        _aggregate_revenue_by_period(open_tables(spark, source), run_day, closing_day)
    )
    stored_months = [
        month
        for month in collect_distinct_months(table.read(), "period")
        if table.is_done(_format_step_name(month))
    ]
    if stored_months:
        pending_totals = materialize(
            _get_new_periods_with_adjustments(
                ledger, table.read(stored_months), max(stored_months)
            )
        )

    is_closed = Period(
        last=last_month_end(run_day - timedelta(days=closing_day))
    ).contains("period")
    closing_totals = pending_totals.filter(is_closed).withColumn(
        "closed_by", date_literal(run_day)
    )
    if closing_months := sorted(collect_distinct_months(closing_totals, "period")):
        table.load(closing_totals, *map(_format_step_name, closing_months))
    open_totals = store(pending_totals.filter(~is_closed), target, "open_months")

    result = union_by_name(table.read(stored_months + closing_months), open_totals)
    if (
        sum_by(result, [], ["revenue"]).first()
        != sum_by(ledger, [], ["revenue"]).first()
    ):
        raise PublishError(f"the books in {target} do not add up to the ledger")
    return result


def month_end_close(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_days: Sequence[date] = (date(2025, 1, 15), DEFAULT_AS_OF),
    closing_day: int = 5,
) -> DataFrame:
    """Close the books on each of ``run_days``; late postings appear as adjustments in the next open month."""
    target = target or create_scratch_path(spark, "close")
    return [close_books(spark, source, target, day, closing_day) for day in run_days][
        -1
    ]


def _aggregate_revenue_by_period(
    tables: Tables, run_day: date, closing_day: int
) -> DataFrame:
    """Aggregate revenue posted through ``run_day`` by accounting period and service.

    Lines without a posting timestamp are always included, under a null period that never closes.
    """
    posted_date = to_local_date("recorded_at")
    lines = get_revenue_lines(tables).filter(
        posted_date.isNull() | (posted_date <= run_day)
    )
    lines = lines.withColumn(
        "period",
        when(
            posted_date.isNotNull(),
            trunc_to_month(greatest("date", posted_date - closing_day)),
        ),
    )
    is_late = (col("date") < col("period")).eqNullSafe(True)
    revenue = col("revenue")
    revenue_cols = {
        "own_revenue": when(~is_late, revenue),
        "adjustments": when(is_late, revenue),
    }
    return sum_by(lines.withColumns(revenue_cols), SERVICE_PERIOD_KEYS, AMOUNT_COLUMNS)


def _get_new_periods_with_adjustments(
    ledger: DataFrame, stored_totals: DataFrame, last_stored_month: date
) -> DataFrame:
    """Return the periods not yet stored, carrying any ledger difference for stored months into the first one."""
    is_stored = Period(last=last_stored_month).contains("period")
    signed_totals = union_by_name(
        ledger.filter(is_stored), stored_totals.withColumn("revenue", -col("revenue"))
    )
    deltas = sum_by(signed_totals, SERVICE_KEYS, ["revenue"]).filter("revenue <> 0")
    adjustments = deltas.withColumns(
        {
            "period": date_literal(add_months(last_stored_month, 1)),
            "adjustments": col("revenue"),
        }
    )
    return sum_by(
        union_by_name(ledger.filter(~is_stored), adjustments),
        SERVICE_PERIOD_KEYS,
        AMOUNT_COLUMNS,
    )


def _format_step_name(month: date) -> str:
    return f"close-{month:%Y-%m}"
