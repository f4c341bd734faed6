"""Operators that align prior-period measures with their comparison dates."""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when, year

from periodgrid.functions.dates import is_leap_day, is_leap_year, shift_year
from periodgrid.operators.aggregates import keep_first


class LeapDayPolicy(Enum):
    """How to handle 29 February when shifting dates forward one year."""

    DROP = "drop"
    FOLD = "fold"

    def next_year(self) -> Column:
        """Return ``date`` plus one year. 29 February becomes null (``DROP``) or 28 February (``FOLD``)."""
        return (
            shift_year()
            if self is LeapDayPolicy.FOLD
            else when(~is_leap_day(), shift_year())
        )


def get_prior_column_names(measures: Sequence[str]) -> list[str]:
    return [f"{name}_prior" for name in measures]


def get_anchor_year(current: DataFrame) -> DataFrame:
    """Return one row with the earliest date's year as ``anchor_year``, and ``is_leap`` (false if the year is null)."""
    anchor = current.select(year(F.min("date")).alias("anchor_year"))
    return anchor.withColumn("is_leap", is_leap_year("anchor_year").eqNullSafe(True))


def drop_leap_day(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Drop prior-period rows dated 29 February, unless the current period starts in a leap year."""
    return prior.filter(
        ~is_leap_day() | get_anchor_year(current).select("is_leap").scalar()
    )


def shift_to_next_year(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Apply the leap-day rule and shift dates forward one year, keeping the old value as ``original_date``."""
    return drop_leap_day(prior, current).withColumns(
        {"original_date": col("date"), "date": shift_year()}
    )


def align_prior_year(
    prior: DataFrame, current: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Shift prior rows forward one year and deduplicate by date and key; ``discarded`` counts dropped duplicates.

    Duplicates are not summed. The row with the earliest original date is kept, with ties broken by lowest measures.
    """
    shifted = shift_to_next_year(prior.select("date", *keys, *measures), current)
    return keep_first(shifted, ["date", *keys], ["original_date", *measures]).drop(
        "original_date"
    )


def add_prior_measures(
    df: DataFrame, measures: Sequence[str], comparison_date: Column
) -> DataFrame:
    """Emit each row twice: on its own date, and as ``<measure>_prior`` on ``comparison_date``.

    Summing the result gives both periods side by side from a single scan, without a self-join.
    """
    exploded = df.withColumn("_is_prior", explode(array(lit(False), lit(True))))
    is_prior = col("_is_prior")
    current_cols = {name: when(~is_prior, col(name)) for name in measures}
    prior_cols = {
        alias: when(is_prior, col(name))
        for name, alias in zip(measures, get_prior_column_names(measures))
    }
    report_date = when(is_prior, comparison_date).otherwise(col("date"))
    return exploded.withColumns(
        {"date": report_date, **current_cols, **prior_cols}
    ).drop("_is_prior")
