"""Revenue reports by period, service and exam."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    row_number,
    unix_date,
    when,
)

from periodgrid.functions.dates import financial_year, month_index, trunc_to_month
from periodgrid.functions.numbers import to_money, safe_divide
from periodgrid.operators.aggregates import sum_by
from periodgrid.operators.columns import union_by_name
from periodgrid.operators.ordered import order_by, sum_before
from periodgrid.periods import FINANCIAL_YEAR_START_MONTH
from periodgrid.plans.activity import (
    ACTUAL_MEASURES,
    CLINIC_KEYS,
    SERVICE_KEYS,
    SERVICE_DAY_KEYS,
    cases,
    get_exam_catalogue,
    get_postings,
    procedures,
    get_revenue_lines,
)
from periodgrid.plans.figures import get_revenue_measures
from periodgrid.sources.tables import Source, open_tables
from periodgrid.storage import materialize

MONTH_NAMES = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]


def fiscal_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate exams, revenue and distinct cases per financial year, cubed by month, clinic and modality.

    A case has one month and one clinic, so case counts are additive over those, but it can span modalities.
    Pre-aggregating to one row per case and modality, plus one per case, turns each distinct count into a sum.
    """
    tables = open_tables(spark, source)
    exams_with_modality_df = get_exam_catalogue(tables).filter(
        isnotnull("modality_key")
    )
    lines_df = union_by_name(procedures(tables), get_postings(tables)).join(
        exams_with_modality_df, "ex_serial"
    )
    case_totals_df = lines_df.groupingSets(
        [["ce_serial", "modality_key"], ["ce_serial"]], "ce_serial", "modality_key"
    ).agg(*(F.sum(name).alias(name) for name in ACTUAL_MEASURES))
    enriched_df = case_totals_df.join(
        cases(tables).dropna(subset=["date", *CLINIC_KEYS]), "ce_serial"
    )
    group_keys = [
        financial_year().alias("financial_year"),
        trunc_to_month().alias("month"),
        *SERVICE_KEYS,
    ]
    monthly_df = sum_by(
        enriched_df, group_keys, ACTUAL_MEASURES, count("*").alias("case_count")
    )

    base_keys = ["financial_year", "modality_key"]
    grouping_sets = [
        [*base_keys, "month", *CLINIC_KEYS],
        [*base_keys, "month"],
        [*base_keys, *CLINIC_KEYS],
        base_keys,
    ]
    return monthly_df.groupingSets(
        grouping_sets, "financial_year", "month", *SERVICE_KEYS
    ).agg(
        F.sum("exams").alias("exams"),
        to_money(F.sum("revenue")).alias("revenue"),
        F.sum("case_count").alias("case_count"),
    )


def monthly_revenue_matrix(
    spark: SparkSession, source: Source, start_month: int = FINANCIAL_YEAR_START_MONTH
) -> DataFrame:
    """Pivot revenue to the finance team's layout: one row per service and financial year, one column per month."""
    months = [(start_month - 1 + offset) % 12 + 1 for offset in range(12)]
    group_keys = ["financial_year", *SERVICE_KEYS]
    monthly_df = sum_by(
        get_revenue_measures(open_tables(spark, source)).withColumn(
            "financial_year", financial_year("date", start_month)
        ),
        [*group_keys, F.month("date").alias("month")],
        ["revenue"],
    )
    month_columns = [
        to_money(F.sum(when(col("month") == month, col("revenue")))).alias(
            f"revenue_{MONTH_NAMES[month - 1]}"
        )
        for month in months
    ]
    return monthly_df.groupBy(*group_keys).agg(
        *month_columns, to_money(F.sum("revenue")).alias("revenue_total")
    )


def clinic_league_table(spark: SparkSession, source: Source) -> DataFrame:
    """Rank clinics by monthly revenue within each modality, with their share and previous month's rank.

    Each group has one row per clinic. To avoid ranking a whole group in one task, rank is computed as a
    running count over its distinct revenue values, which are range-partitioned when the group is large.
    """
    group_keys = ["month", "modality_key"]
    lines_df = get_revenue_measures(open_tables(spark, source)).withColumn(
        "month", trunc_to_month()
    )
    clinic_revenue_df = materialize(
        sum_by(lines_df, [*group_keys, *CLINIC_KEYS], ["revenue"])
    )

    revenue_counts_df = (
        clinic_revenue_df.groupBy(*group_keys, "revenue")
        .count()
        .withColumn("descending", -col("revenue"))
    )
    ranks_df = sum_before(
        *order_by(revenue_counts_df, group_keys, ["descending"]), col("count"), "ahead"
    )
    totals_df = clinic_revenue_df.groupBy(*group_keys).agg(
        F.sum("revenue").alias("league_revenue")
    )
    prior_month_window = (
        Window.partitionBy(*SERVICE_KEYS)
        .orderBy(month_index("month"))
        .rangeBetween(-1, -1)
    )
    return (
        clinic_revenue_df.join(
            ranks_df.join(totals_df, group_keys), [*group_keys, "revenue"]
        )
        .select(
            *group_keys,
            *CLINIC_KEYS,
            "revenue",
            (col("ahead") + 1).cast("int").alias("revenue_rank"),
            safe_divide("revenue", "league_revenue").alias("revenue_share"),
        )
        .withColumn("previous_rank", F.max("revenue_rank").over(prior_month_window))
    )


def top_exams_per_clinic(
    spark: SparkSession, source: Source, places: int = 10
) -> DataFrame:
    """Return the top exams by revenue per clinic and financial year, with their cumulative share."""
    tables = open_tables(spark, source)
    clinic_year_keys = ["financial_year", *CLINIC_KEYS]
    lines_df = get_revenue_lines(tables, CLINIC_KEYS).withColumn(
        "financial_year", financial_year()
    )
    # Aggregating first limits each window partition to one row per catalogue entry.
    exam_revenue_df = sum_by(lines_df, [*clinic_year_keys, "ex_serial"], ["revenue"])
    rank_window = Window.partitionBy(*clinic_year_keys).orderBy(
        desc("revenue"), "ex_serial"
    )
    full_year_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = safe_divide(
        F.sum("revenue").over(rank_window), F.sum("revenue").over(full_year_window)
    )
    return (
        exam_revenue_df.withColumns(
            {
                "place": row_number().over(rank_window),
                "cumulative_share": cumulative_share,
            }
        )
        .filter(col("place") <= places)
        .join(tables["exams"], "ex_serial")
        .select(
            *clinic_year_keys,
            "place",
            "ex_serial",
            "ex_description",
            "revenue",
            "cumulative_share",
        )
    )


def moving_revenue_totals(
    spark: SparkSession, source: Source, spans: Sequence[int] = (7, 28, 365)
) -> DataFrame:
    """Compute each service's rolling revenue over the trailing ``spans`` of calendar days, to smooth trend lines."""
    daily_df = sum_by(
        get_revenue_measures(open_tables(spark, source)), SERVICE_DAY_KEYS, ["revenue"]
    )
    day_window = Window.partitionBy(*SERVICE_KEYS).orderBy("day_number")

    def get_cumulative_revenue(days_back: int) -> Column:
        return to_money(
            F.sum("revenue").over(
                day_window.rangeBetween(Window.unboundedPreceding, -days_back)
            )
        )

    # Spark recomputes a sliding frame for every row; subtracting two cumulative sums takes a single pass.
    rolling_totals = {
        f"revenue_{span}": to_money(
            get_cumulative_revenue(0) - get_cumulative_revenue(span)
        )
        for span in spans
    }
    return (
        daily_df.withColumn("day_number", unix_date("date"))
        .withColumns(rolling_totals)
        .drop("day_number")
    )
