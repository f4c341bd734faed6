"""Audit the ledger for missing, duplicate, reversed and mistyped charges."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from periodgrid.functions.dates import to_local_date, financial_year
from periodgrid.functions.labels import first_matching_label
from periodgrid.functions.numbers import to_cents, to_money, integer_divide
from periodgrid.operators.aggregates import sum_by
from periodgrid.operators.columns import union_by_name
from periodgrid.operators.medians import find_middle_values
from periodgrid.operators.ordered import (
    order_by,
    order_by_serial,
    find_duplicates_within_gap,
    sum_before,
)
from periodgrid.periods import DEFAULT_AS_OF, Period
from periodgrid.plans.activity import (
    ACTUAL_MEASURES,
    enrich_lines,
    get_postings,
    procedures,
)
from periodgrid.sources.tables import Source, open_tables
from periodgrid.storage import materialize


def billing_mismatches(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find unbilled or fully credited procedures, and charges with no procedure, per case and exam."""
    tables = open_tables(spark, source)
    lines = union_by_name(procedures(tables), get_postings(tables))
    totals = sum_by(
        lines,
        ["ce_serial", "ex_serial"],
        ACTUAL_MEASURES,
        count("jo_serial").alias("line_count"),
    )
    has_exams = col("exams") > 0
    has_revenue = col("revenue") > 0
    mismatch = first_matching_label(
        unbilled=has_exams & (col("line_count") == 0),
        netted_out=has_exams & ~has_revenue,
        not_performed=~has_exams & has_revenue,
    )
    # Mismatches are rare, so filter to them before joining the cases and the exam catalogue.
    enriched = enrich_lines(
        totals.filter(mismatch.isNotNull()), tables, [], Period(last=as_of)
    )
    return enriched.select(
        "ce_serial", "ex_serial", "date", mismatch.alias("mismatch"), *ACTUAL_MEASURES
    )


def double_postings(
    spark: SparkSession, source: Source, within_seconds: int = 600
) -> DataFrame:
    """Find duplicate journal lines posted in quick succession, and link each to the first in its sequence."""
    lines = open_tables(spark, source)["account_journal"].filter(
        "jo_at_serial IS NOT NULL AND jo_amount <> 0"
    )
    match_keys = ["jo_at_serial", "jo_cx_serial", "jo_ref_key", "jo_amount"]
    duplicates = find_duplicates_within_gap(
        lines, match_keys, "jo_posted", "jo_serial", timedelta(seconds=within_seconds)
    )
    return duplicates.select("jo_serial", "original_serial", "jo_amount")


def duplicate_procedures(
    spark: SparkSession, source: Source, within_seconds: int = 600
) -> DataFrame:
    """Find procedures entered in quick succession with the same case, exam and quantity.

    These duplicates overstate exam counts.
    """
    entries = open_tables(spark, source)["case_procedure"].filter(
        "cx_ce_serial IS NOT NULL AND cx_quantity <> 0"
    )
    match_keys = ["cx_ce_serial", "cx_key", "cx_quantity"]
    return find_duplicates_within_gap(
        entries,
        match_keys,
        "cx_entered",
        "cx_serial",
        timedelta(seconds=within_seconds),
    )


def reversal_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Match each credit to the charge it reverses by case, exam and absolute amount, in FIFO order.

    An unmatched credit is a discount or a write-off. Charges and credits are numbered separately
    and matched by row number, so the cost stays linear however many lines share a key.
    """
    match_keys = ["ce_serial", "ex_serial", "size"]
    candidates = (
        get_postings(open_tables(spark, source))
        .filter("ce_serial IS NOT NULL AND ex_serial IS NOT NULL AND revenue <> 0")
        .withColumns(
            {
                "size": F.abs("revenue"),
                "is_credit": col("revenue") < 0,
                "undated": isnull("recorded_at"),
            }
        )
        .drop("revenue")
    )
    lines, ordering = order_by(
        materialize(candidates),
        [*match_keys, "is_credit"],
        ["undated", "recorded_at", "jo_serial"],
    )

    def max_if(condition: Column, value: Column) -> Column:
        return F.max(when(condition, value))

    is_credit = col("is_credit")
    serial = col("jo_serial")
    posted_date = to_local_date("recorded_at")
    return (
        sum_before(lines, ordering, lit(1), "turn")
        .groupBy(*match_keys, "turn")
        .agg(
            max_if(is_credit, serial).alias("jo_serial"),
            max_if(~is_credit, serial).alias("reversed_serial"),
            datediff(
                max_if(is_credit, posted_date), max_if(~is_credit, posted_date)
            ).alias("days_between"),
        )
        .filter(isnotnull("jo_serial"))
        .select(
            "jo_serial",
            (-col("size")).alias("jo_amount"),
            "reversed_serial",
            "days_between",
        )
    )


def fee_outliers(
    spark: SparkSession, source: Source, factor: int = 5, min_lines: int = 20
) -> DataFrame:
    """Find likely data entry errors: charges above ``factor`` times the median for their exam and financial year."""
    group_keys = ["jo_ref_key", "financial_year"]
    charges = (
        open_tables(spark, source)["account_journal"]
        .filter("jo_ref_key IS NOT NULL AND jo_posted IS NOT NULL AND jo_amount > 0")
        .withColumn("financial_year", financial_year(to_local_date("jo_posted")))
    )
    medians = find_middle_values(charges, group_keys, "jo_amount").filter(
        col("n") >= min_lines
    )
    return (
        charges.join(
            medians.select(*group_keys, col("lower").alias("median_amount")), group_keys
        )
        .filter(col("jo_amount") > col("median_amount") * factor)
        .select("jo_serial", *group_keys, "jo_amount", "median_amount")
    )


def journal_audit_sample(
    spark: SparkSession,
    source: Source,
    first_mark: Decimal = Decimal("5000.00"),
    interval: Decimal = Decimal("10000.00"),
) -> DataFrame:
    """Select a deterministic monetary-unit sample of journal lines.

    A line is selected when it takes the running total of absolute amounts to or past a sampling point.
    """
    abs_amount = F.abs(zeroifnull("jo_amount"))
    lines, ordering = order_by_serial(
        open_tables(spark, source)["account_journal"], [], "jo_serial"
    )

    def count_sample_points(total: Column) -> Column:
        offset = total - first_mark
        # Dividing integer cents is much faster than dividing decimals. Fall back to decimals on 64-bit overflow.
        fast_quotient = integer_divide(
            (offset * 100).try_cast("long"), to_cents(lit(interval))
        )
        return when(
            offset >= 0,
            coalesce(fast_quotient, integer_divide(offset, lit(interval))) + 1,
        ).otherwise(0)

    return (
        sum_before(lines, ordering, abs_amount, "total_before")
        .withColumn("running_total", to_money(to_money("total_before") + abs_amount))
        .withColumn(
            "hits",
            count_sample_points(col("running_total"))
            - count_sample_points(to_money("total_before")),
        )
        .filter("hits > 0")
        .select("jo_serial", "jo_amount", "running_total", "hits")
    )
