"""The daily fact table: exams and revenue by day, site and exam type.

The snapshot is built on this established calculation, which preserves two known issues to stay
comparable with past reports. Codes are normalized only after aggregation, so a site with two
spellings produces duplicate keys; and revenue on a day without volume is dropped. The jobs in
:mod:`periodgrid.plans.reconciled` have neither issue.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, day, month

from periodgrid.functions.keys import normalize_key
from periodgrid.operators.columns import rename_columns
from periodgrid.operators.prior_year import align_prior_year, get_prior_column_names
from periodgrid.periods import DEFAULT_AS_OF, Period, calendar_year, trailing_year
from periodgrid.plans.activity import (
    ACTUAL_MEASURES,
    SERVICE_KEYS,
    SERVICE_DAY_KEYS,
    get_exam_lines,
    get_revenue_lines,
)
from periodgrid.sources.tables import Source, Tables, open_tables

# Maps internal column names to the daily fact's output schema.
OUTPUT_COLUMN_NAMES = {
    "date": "ce_start",
    "clinic_key": "ce_site",
    "modality_key": "ex_type",
}


def _aggregate_by_raw_codes(lines_df: DataFrame, measure: str) -> DataFrame:
    totals_df = lines_df.groupBy("date", "ce_site", "ex_type").agg(
        F.sum(measure).alias(measure)
    )
    normalized_keys = normalize_key("ce_site").alias("clinic_key"), normalize_key(
        "ex_type"
    ).alias("modality_key")
    return totals_df.select("date", *normalized_keys, measure)


def aggregate_volume(tables: Tables, period: Period) -> DataFrame:
    """Sum exams by day and raw site and exam type codes, then normalize the codes."""
    return _aggregate_by_raw_codes(get_exam_lines(tables, [], period), "exams")


def aggregate_revenue(tables: Tables, period: Period) -> DataFrame:
    """Sum revenue by day and raw site and exam type codes, then normalize the codes."""
    return _aggregate_by_raw_codes(get_revenue_lines(tables, [], period), "revenue")


def join_volume_and_revenue(
    volume_df: DataFrame, revenue_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join revenue totals to volume totals. ``how="full"`` also keeps revenue without volume."""
    if how == "left":
        # A plain equi-join would filter null sites from the revenue side's cases only, preventing shuffle reuse.
        join_conditions = [
            col(f"done.{key}").eqNullSafe(col(f"billed.{key}"))
            for key in SERVICE_DAY_KEYS
        ]
        joined_df = volume_df.alias("done").join(
            revenue_df.dropna(subset=SERVICE_DAY_KEYS).alias("billed"),
            join_conditions,
            how,
        )
        return joined_df.select(
            "done.*",
            *(
                f"billed.{name}"
                for name in revenue_df.columns
                if name not in SERVICE_DAY_KEYS
            ),
        )
    return volume_df.join(revenue_df, SERVICE_DAY_KEYS, how)


def build_daily_fact(tables: Tables, period: Period) -> DataFrame:
    """Build the daily fact for ``period``, keyed by ``date``, ``clinic_key`` and ``modality_key``."""
    return join_volume_and_revenue(
        aggregate_volume(tables, period), aggregate_revenue(tables, period)
    )


def sort_for_report(fact_df: DataFrame) -> DataFrame:
    """Sort by date, clinic and modality, with nulls last."""
    return fact_df.orderBy(*map(asc_nulls_last, SERVICE_DAY_KEYS))


def daily_fact(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return daily exams and revenue by site and exam type for the trailing year, including bookings."""
    fact_df = sort_for_report(
        build_daily_fact(open_tables(spark, source), trailing_year(as_of))
    )
    return rename_columns(
        fact_df.select(month("date").alias("month"), day("date").alias("day"), "*"),
        OUTPUT_COLUMN_NAMES,
    )


def prior_year_alignment(
    spark: SparkSession, source: Source, year: int = DEFAULT_AS_OF.year
) -> DataFrame:
    """Align the previous calendar year's daily fact to the dates of ``year``, with one row per key."""
    tables = open_tables(spark, source)
    prior_df = build_daily_fact(tables, calendar_year(year - 1))
    # Only the current year's dates are needed, and the exam lines have the same dates as the daily fact.
    current_df = get_exam_lines(tables, [], calendar_year(year))
    return rename_columns(
        align_prior_year(prior_df, current_df, SERVICE_KEYS, ACTUAL_MEASURES),
        dict(zip(ACTUAL_MEASURES, get_prior_column_names(ACTUAL_MEASURES))),
    )
