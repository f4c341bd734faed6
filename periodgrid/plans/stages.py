"""Intermediate results of the weekly run, for debugging a metric stage by stage.

Each function applies one pipeline stage to full source tables and returns its output. Two are illustrative only:
the pipeline derives its cutoff from a single date rather than per row, and leaves date formatting to its sinks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, day, lit, month, year

from periodgrid.functions.dates import (
    format_date,
    is_leap_year,
    shift_year,
    trailing_year_cutoff,
)
from periodgrid.operators.aggregates import keep_first, count_table_rows
from periodgrid.operators.columns import (
    coerce_date,
    fill_zero,
    nan_to_null,
    filter_rows,
    union_by_name,
)
from periodgrid.operators.grid import union_dates, build_date_spine
from periodgrid.operators.prior_year import get_anchor_year, drop_leap_day
from periodgrid.periods import (
    DEFAULT_AS_OF,
    financial_year_of,
    prior_trailing_year,
    trailing_year,
)
from periodgrid.plans.activity import (
    ACTUAL_MEASURES,
    BUDGET_MEASURES,
    SERVICE_DAY_KEYS,
    get_budget_rows,
    cases,
    get_exam_lines,
    procedures,
    get_revenue_lines,
)
from periodgrid.plans.daily_fact import (
    build_daily_fact,
    sort_for_report,
    aggregate_revenue,
    aggregate_volume,
)
from periodgrid.plans.extracts import (
    conformed,
    describe_extracts,
    build_extracts_as_of,
    run_extracts,
)
from periodgrid.plans.snapshot import (
    CALENDAR_INT_COLUMNS,
    SNAPSHOT_TABLE,
    SnapshotInputs,
    build_snapshot,
    comparison_snapshot,
)
from periodgrid.sinks.csv_files import export_csv, read_csv
from periodgrid.sources.queries import spark_sql_runner
from periodgrid.sources.tables import Source, open_tables
from periodgrid.storage import create_scratch_path


def case_sites(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw and normalized site code of each case."""
    return cases(open_tables(spark, source)).select(
        "ce_serial", "ce_site", "clinic_key"
    )


def case_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reporting date of each case."""
    return cases(open_tables(spark, source)).select("ce_serial", "date")


def case_date_parts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the year, month and day of each case."""
    date_parts = {"year": year("date"), "month": month("date"), "day": day("date")}
    return case_dates(spark, source).withColumns(date_parts)


def case_date_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each case's date as a string in the export format."""
    return case_dates(spark, source).withColumn("date_text", format_date(col("date")))


def case_window_cutoffs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the trailing-year cutoff as of each case's date."""
    return case_dates(spark, source).withColumn("cutoff", trailing_year_cutoff("date"))


def case_leap_years(spark: SparkSession, source: Source) -> DataFrame:
    """Flag the cases that fall in a leap year."""
    return case_dates(spark, source).withColumn("is_leap", is_leap_year(year("date")))


def case_dates_next_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return each case's date shifted forward one year for prior-year comparison."""
    return case_dates(spark, source).withColumn("next_year", shift_year())


def cases_in_window(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the cases in the trailing year, including future bookings."""
    return case_dates(spark, source).filter(trailing_year(as_of).contains())


def procedure_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return procedures with the standardized column names that the jobs use."""
    return procedures(open_tables(spark, source))


def placed_procedures(spark: SparkSession, source: Source) -> DataFrame:
    """Join procedures to their dated case and their exam."""
    return get_exam_lines(open_tables(spark, source), []).select(
        "cx_serial", "date", "ce_site", "ex_type", "exams"
    )


def placed_postings(spark: SparkSession, source: Source) -> DataFrame:
    """Join journal lines to their transaction, its dated case and their exam."""
    return get_revenue_lines(open_tables(spark, source), []).select(
        "jo_serial", "date", "ce_site", "ex_type", "revenue"
    )


def daily_volume(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the volume aggregate of the daily fact."""
    return aggregate_volume(open_tables(spark, source), trailing_year(as_of))


def daily_revenue(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the revenue aggregate of the daily fact, including revenue with no matching volume row."""
    return aggregate_revenue(open_tables(spark, source), trailing_year(as_of))


def current_fact(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Join the volume and revenue aggregates into the daily fact."""
    return build_daily_fact(open_tables(spark, source), trailing_year(as_of))


def sorted_fact(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Sort the daily fact by date, clinic and modality, with nulls last."""
    return sort_for_report(current_fact(spark, source, as_of))


def exported_fact(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Export the daily fact as CSV files under ``target`` and read it back."""
    fact_df = current_fact(spark, source, as_of)
    return read_csv(
        spark,
        export_csv(
            fact_df, target or create_scratch_path(spark, "export"), "daily_fact_csv"
        ),
        fact_df.schema,
    )


def renamed_budget(spark: SparkSession, source: Source) -> DataFrame:
    """Return the budget extract with its dotted column names replaced."""
    planning_extracts = run_extracts(
        {"planning": spark_sql_runner(spark, open_tables(spark, source), {})}
    )
    return conformed(planning_extracts, "fetch_budget")


def budget_without_nan(spark: SparkSession, source: Source) -> DataFrame:
    """Return the budget with NaN values replaced by null."""
    return nan_to_null(get_budget_rows(open_tables(spark, source)))


def filled_budget(spark: SparkSession, source: Source) -> DataFrame:
    """Return the budget with missing amounts filled with 0."""
    return fill_zero(get_budget_rows(open_tables(spark, source)), BUDGET_MEASURES)


def inputs_in_report_types(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Union the budget, current fact and calendar, with numeric columns cast to the snapshot's types."""
    inputs = SnapshotInputs.as_of(spark, source, as_of).in_report_types()
    calendar_df = inputs.calendar.select("date", *CALENDAR_INT_COLUMNS)
    input_dfs = {
        "budget": nan_to_null(inputs.budget),
        "current": inputs.current,
        "calendar": calendar_df,
    }
    return union_by_name(
        *(df.select(lit(name).alias("input"), "*") for name, df in input_dfs.items())
    )


def budget_slice(
    spark: SparkSession,
    source: Source,
    clinic: str = "VELMORRAK",
    modality: str = "SONO",
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the financial year's budget rows for one clinic name and modality name."""
    budget_df = get_budget_rows(open_tables(spark, source))
    return filter_rows(
        budget_df, financial_year_of(as_of), clinic=clinic, modality=modality
    )


def revision_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each revision's raw and parsed date. As in extracts, anything but an ISO date or timestamp parses to null."""
    revisions_df = open_tables(spark, source)["budget_revisions"]
    return coerce_date(
        revisions_df.select("revision_id", col("date").alias("typed"), "date")
    )


def extract_summary(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the size and date range of each extract without staging it."""
    return describe_extracts(build_extracts_as_of(spark, source, as_of))


def current_anchor_year(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the anchor year, which determines whether a prior-year 29 February is kept."""
    return get_anchor_year(
        get_exam_lines(open_tables(spark, source), [], trailing_year(as_of))
    )


def prior_after_leap_rule(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the prior-year rows after the leap-day filter, before their dates are shifted."""
    inputs = SnapshotInputs.as_of(spark, source, as_of)
    return drop_leap_day(inputs.prior, inputs.current)


def first_prior_rows(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Deduplicate prior-year rows by key and count the duplicates dropped for each."""
    return keep_first(
        build_daily_fact(open_tables(spark, source), prior_trailing_year(as_of)),
        SERVICE_DAY_KEYS,
        ACTUAL_MEASURES,
    )


def aligned_prior_fact(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the prior-year rows aligned to the snapshot's dates."""
    return SnapshotInputs.as_of(spark, source, as_of).aligned_prior()


def input_dates(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Union the dates of all calendar, current and aligned prior-year rows."""
    return union_dates(*SnapshotInputs.as_of(spark, source, as_of).dated())


def snapshot_dates(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the snapshot's date spine."""
    return build_date_spine(*SnapshotInputs.as_of(spark, source, as_of).dated())


def dates_with_calendar(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Join the snapshot's date spine to the calendar."""
    inputs = SnapshotInputs.as_of(spark, source, as_of)
    return inputs.with_calendar(build_date_spine(*inputs.dated()))


def snapshot_grid(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the snapshot grid before any measures are joined."""
    return SnapshotInputs.as_of(spark, source, as_of).grid()


def grid_with_budget(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Join the budget to the grid, matching clinics and modalities by name."""
    inputs = SnapshotInputs.as_of(spark, source, as_of)
    return inputs.with_budget(inputs.grid())


def grid_with_actuals(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Join current actuals to the grid, matching clinics and modalities by code."""
    inputs = SnapshotInputs.as_of(spark, source, as_of)
    return inputs.with_actuals(inputs.grid())


def grid_with_prior_year(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Join prior-year actuals to the grid, matching clinics and modalities by code."""
    inputs = SnapshotInputs.as_of(spark, source, as_of)
    return inputs.with_prior_year(inputs.grid())


def grid_with_holidays(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Join holidays to the grid on date."""
    inputs = SnapshotInputs.as_of(spark, source, as_of)
    return inputs.with_holidays(inputs.grid())


def checked_snapshot(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return all snapshot rows cast to the reporting table's schema, with any constraint ``violations``."""
    return SNAPSHOT_TABLE.check(comparison_snapshot(spark, source, as_of))


def run_row_counts(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the row counts of the seven extracts and the snapshot."""
    extracts = build_extracts_as_of(spark, source, as_of)
    return count_table_rows(
        {**extracts, "snapshot": build_snapshot(SnapshotInputs.from_extracts(extracts))}
    )
