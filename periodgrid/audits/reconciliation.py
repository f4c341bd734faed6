"""Reconcile reported figures with the ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, isnull, lit

from periodgrid.functions.dates import to_local_date, trunc_to_month
from periodgrid.functions.labels import first_matching_label
from periodgrid.functions.numbers import to_money
from periodgrid.operators.aggregates import sum_by
from periodgrid.operators.columns import project_columns, union_by_name
from periodgrid.operators.joins import flag_members
from periodgrid.periods import DEFAULT_AS_OF, trailing_year
from periodgrid.plans import activity
from periodgrid.plans.activity import CLINIC_KEYS, SERVICE_KEYS, SERVICE_DAY_KEYS
from periodgrid.plans.snapshot import (
    SNAPSHOT_TABLE,
    SnapshotInputs,
    comparison_snapshot,
    build_exact_snapshot,
)
from periodgrid.sources.tables import Source, open_tables


def snapshot_schema_check(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count snapshot values that violate the reporting table's schema, per constrained column."""
    return SNAPSHOT_TABLE.profile(comparison_snapshot(spark, source, as_of))


def snapshot_control_totals(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile monthly totals per clinic between the snapshot and the source rows, to the cent.

    The snapshot is higher where a duplicate key fans out rows, and lower where a code is not in its lookup table.
    """
    tables = open_tables(spark, source)

    def select_measures(df: DataFrame, prefix: str) -> DataFrame:
        measures = col("exams").alias(f"{prefix}_exams"), col("revenue").alias(
            f"{prefix}_revenue"
        )
        return df.dropna(subset=["date", *CLINIC_KEYS]).select(
            trunc_to_month().alias("month"), *CLINIC_KEYS, *measures
        )

    snapshot_rows = select_measures(
        build_exact_snapshot(SnapshotInputs.as_of(spark, tables, as_of)), "snapshot"
    )
    source_rows = select_measures(
        activity.get_activity_lines(tables, CLINIC_KEYS, trailing_year(as_of)), "source"
    )
    totals = sum_by(
        union_by_name(snapshot_rows.withColumn("snapshot_rows", lit(1)), source_rows),
        ["month", *CLINIC_KEYS],
        [
            "snapshot_rows",
            "snapshot_exams",
            "source_exams",
            "snapshot_revenue",
            "source_revenue",
        ],
    )
    return totals.withColumn(
        "agrees",
        expr("snapshot_exams = source_exams AND snapshot_revenue = source_revenue"),
    )


def ledger_to_report_bridge(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate all journal lines by posting month and outcome: reported, or the first exclusion reason."""
    tables = open_tables(spark, source)
    period = trailing_year(as_of)
    joined = (
        tables["account_journal"]
        .join(
            tables["account_transact"], col("jo_at_serial") == col("at_serial"), "left"
        )
        .join(activity.cases(tables), col("at_source_key") == col("ce_serial"), "left")
        .join(
            activity.get_exam_catalogue(tables),
            col("jo_ref_key") == col("ex_serial"),
            "left",
        )
    )
    exclusion_reason = first_matching_label(
        no_transaction=isnull("at_serial"),
        no_case=isnull("ce_serial"),
        no_exam=isnull("ex_serial"),
        no_date=isnull("date"),
        before_window=~period.contains(),
        null_key=isnull("clinic_key") | isnull("modality_key"),
    )
    # The remaining exclusion reasons depend only on service and date, so aggregate before those lookup joins.
    daily_totals = (
        joined.withColumns(
            {
                "posted_month": trunc_to_month(to_local_date("jo_posted")),
                "fault": exclusion_reason,
            }
        )
        .groupBy("posted_month", "fault", *SERVICE_DAY_KEYS)
        .agg(count("*").alias("line_count"), F.sum("jo_amount").alias("amount"))
    )
    flagged = (
        daily_totals.transform(
            flag_members,
            activity.get_exam_lines(tables, SERVICE_KEYS, period).select(
                *SERVICE_DAY_KEYS
            ),
            "has_volume",
        )
        .transform(flag_members, activity.get_clinic_keys(tables), "clinic_listed")
        .transform(flag_members, activity.get_modality_keys(tables), "modality_listed")
    )
    lookup_outcome = first_matching_label(
        no_volume=~col("has_volume"),
        unknown_clinic=~col("clinic_listed"),
        unknown_modality=~col("modality_listed"),
    ).otherwise("reported")
    outcome = coalesce("fault", lookup_outcome).alias("outcome")
    return sum_by(flagged, ["posted_month", outcome], ["line_count", "amount"])


def revenue_path_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare monthly revenue per service across two join paths: billing documents and procedures.

    The foreign key from a journal line to its procedure is unreliable; ``difference`` measures the discrepancy.
    """
    tables = open_tables(spark, source)
    key_mapping = {"ce_serial": "ce_serial", "ex_serial": "ex_serial"}
    by_document = project_columns(
        activity.get_postings(tables), {**key_mapping, "revenue": "ledger_revenue"}
    )
    by_procedure = project_columns(
        tables["account_journal"].join(
            activity.procedures(tables), col("jo_cx_serial") == col("cx_serial")
        ),
        {**key_mapping, "jo_amount": "procedure_revenue"},
    )
    lines = activity.enrich_lines(union_by_name(by_document, by_procedure), tables)
    totals = sum_by(
        lines,
        [trunc_to_month().alias("month"), *SERVICE_KEYS],
        ["ledger_revenue", "procedure_revenue"],
    )
    return totals.withColumn(
        "difference", to_money(col("ledger_revenue") - col("procedure_revenue"))
    )


def misattributed_postings(spark: SparkSession, source: Source) -> DataFrame:
    """Find journal lines with an incorrect procedure reference, which make the two revenue paths differ.

    ``fault`` indicates whether the procedure is missing, belongs to a different case than the line's
    transaction, or is for a different exam than the one charged.
    """
    tables = open_tables(spark, source)
    mismatch_reason = first_matching_label(
        unknown_procedure=isnull("cx_serial"),
        other_case=col("cx_ce_serial") != col("at_source_key"),
        other_exam=col("cx_key") != col("jo_ref_key"),
    )
    joined = (
        tables["account_journal"]
        .filter(isnotnull("jo_cx_serial"))
        .join(
            tables["account_transact"], col("jo_at_serial") == col("at_serial"), "left"
        )
        .join(tables["case_procedure"], col("jo_cx_serial") == col("cx_serial"), "left")
    )
    return joined.filter(mismatch_reason.isNotNull()).select(
        "jo_serial",
        "jo_cx_serial",
        mismatch_reason.alias("fault"),
        col("at_source_key").alias("ledger_case"),
        col("cx_ce_serial").alias("procedure_case"),
        "jo_amount",
    )
