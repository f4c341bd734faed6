"""Operators on time series with at most one row per key and time step.

Series length is bounded by the time range, not the source row count, so each series fits in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lead,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from periodgrid.functions.numbers import to_money
from periodgrid.session import get_shuffle_partitions


def cumulative_window(keys: Sequence[Column | str], order_col: str) -> WindowSpec:
    """Return a window from the start of each series through the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def label_consecutive_runs(
    df: DataFrame, keys: Sequence[str], date_col: str, step_days: int = 1
) -> DataFrame:
    """Add a ``run`` ID shared by a key's consecutive dates that are ``step_days`` apart (gaps and islands)."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(date_col))
    return df.withColumn("run", unix_date(date_col) - row_number * step_days)


def fill_gaps(
    df: DataFrame, keys: Sequence[str], order_col: str, first: Column, last: Column
) -> DataFrame:
    """Fill in each series' missing ``order_col`` values (dates or integers) from ``first`` through ``last``.

    Gaps are forward-filled, except leading gaps, which are backfilled from the first row.
    ``observed`` holds the source row's ``order_col`` value. The generated rows are never shuffled.
    """
    window = Window.partitionBy(*keys).orderBy(order_col)
    range_cols = {
        "observed": col(order_col),
        "_from": when(F.row_number().over(window) == 1, first).otherwise(
            col(order_col)
        ),
        "_until": coalesce(lead(order_col).over(window) - 1, last),
    }
    filled = df.withColumns(range_cols).withColumn(
        order_col, explode(sequence("_from", "_until"))
    )
    return filled.drop("_from", "_until")


def add_cumulative_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    amount_col: str,
    first: Column,
    last: Column,
) -> DataFrame:
    """Return the monetary amount and its ``cumulative`` total at every step from ``first`` through ``last``."""
    running_totals = df.withColumn(
        "cumulative", F.sum(amount_col).over(cumulative_window(keys, order_col))
    )
    position = col(order_col)
    observed = col("observed")
    return fill_gaps(running_totals, keys, order_col, first, last).select(
        *keys,
        order_col,
        to_money(when(position == observed, col(amount_col))).alias(amount_col),
        to_money(when(position >= observed, col("cumulative"))).alias("cumulative"),
    )


def collect_series_array(
    df: DataFrame, keys: Sequence[str], position: Column, value_col: str, length: int
) -> DataFrame:
    """Return one row per key, with a ``series`` array of ``value_col`` totals at positions 0 to ``length - 1``."""
    totals = df.groupBy(*keys, position.alias("_position")).agg(
        F.sum(value_col).alias(value_col)
    )
    totals_by_position = map_from_entries(collect_list(struct("_position", value_col)))
    dense_array = transform(
        sequence(lit(0), lit(length - 1)), lambda i: zeroifnull(col("_totals")[i])
    )
    # Spark would coalesce the small sparse totals into too few partitions for the work on the dense arrays.
    repartitioned = totals.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return (
        repartitioned.groupBy(*keys)
        .agg(totals_by_position.alias("_totals"))
        .select(*keys, dense_array.alias("series"))
    )


def label_sessions(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: timedelta,
) -> DataFrame:
    """Add a ``session`` ID shared by a key's intervals that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    session_cutoff = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(gap)
    return (
        intervals.withColumn("_opens", col(start_col) > session_cutoff)
        .withColumn("session", count_if("_opens").over(window))
        .drop("_opens")
    )
