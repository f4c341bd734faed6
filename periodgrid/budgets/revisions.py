"""Parse, upsert and version manually entered budget revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, trim, when

from periodgrid.functions.dates import trunc_to_month, parse_typed_date
from periodgrid.functions.keys import trim_to_null
from periodgrid.functions.labels import first_matching_label
from periodgrid.functions.numbers import to_money, parse_amount
from periodgrid.operators.aggregates import keep_latest, sum_by
from periodgrid.operators.columns import union_by_name
from periodgrid.operators.ordered import order_by, sum_before, value_after, value_before
from periodgrid.plans.activity import BUDGET_KEYS, BUDGET_MEASURES, get_budget_rows
from periodgrid.sinks.stepped import Layout, MonthlyTable
from periodgrid.sources.tables import Source, open_tables
from periodgrid.storage import materialize, create_scratch_path, store

BUDGET_LAYOUT = Layout(
    "budget",
    "date date, clinic string, modality string, budget_exams double, budget_revenue decimal(28,2), revision_id bigint",
    BUDGET_KEYS,
)


def parse_revisions(raw_revisions: DataFrame) -> DataFrame:
    """Deduplicate revisions and parse them into typed rows.

    ``raw`` holds the original values, and ``status`` holds the first validation error or ``ok``.
    """
    typed_fields = {
        "date": parse_typed_date(trim("date")),
        "clinic": trim_to_null("clinic"),
        "modality": trim_to_null("modality"),
        "budget_exams": parse_amount(trim("budget_exams_amount")).cast("double"),
        "budget_revenue": parse_amount(trim("budget_revenue_amount")),
    }
    status = first_matching_label(
        bad_date=isnull("date"),
        bad_clinic=isnull("clinic"),
        bad_modality=isnull("modality"),
        bad_exams=isnull("budget_exams"),
        bad_revenue=isnull("budget_revenue"),
    ).otherwise("ok")
    return (
        raw_revisions.groupBy(*raw_revisions.columns)
        .agg(count("*").alias("deliveries"))
        .withColumns({"raw": struct(*raw_revisions.columns), **typed_fields})
        .select(
            "revision_id",
            "submitted",
            *typed_fields,
            status.alias("status"),
            "deliveries",
            "raw",
        )
    )


def filter_valid_revisions(parsed: DataFrame) -> DataFrame:
    return parsed.filter("status = 'ok'").drop("status", "raw")


def quarantine_revisions(parsed: DataFrame, target: str) -> None:
    """Quarantine invalid revisions with their raw values, so that their authors can correct them."""
    store(
        parsed.filter("status <> 'ok'").select("raw.*", "status", "deliveries"),
        target,
        "quarantined_revisions",
    )


def budget_revision_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write valid revisions to a typed table, quarantine invalid ones, and return each revision's status."""
    target = target or create_scratch_path(spark, "revisions")
    parsed = materialize(
        parse_revisions(open_tables(spark, source)["budget_revisions"])
    )
    store(filter_valid_revisions(parsed), target, "valid_revisions")
    quarantine_revisions(parsed, target)
    return parsed.drop("submitted", "raw")


def budget_revision_upsert(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert revisions into the stored budget, keeping the latest valid revision per budget key.

    The first run loads the planned budget. Each row stores the ID of the revision applied to it, so
    late-arriving or redelivered older revisions have no effect.
    """
    tables = open_tables(spark, source)
    target = target or create_scratch_path(spark, "budget")
    budget = MonthlyTable(spark, target, BUDGET_LAYOUT)
    if not budget.exists():
        initial_budget = sum_by(
            get_budget_rows(tables).dropna(subset=BUDGET_KEYS),
            BUDGET_KEYS,
            BUDGET_MEASURES,
        )
        budget.load(initial_budget.withColumn("revision_id", lit(None)), "planned")

    parsed = materialize(parse_revisions(tables["budget_revisions"]))
    quarantine_revisions(parsed, target)
    updates = filter_valid_revisions(parsed).select(*budget.columns)
    budget.merge(updates, lambda df: keep_latest(df, BUDGET_KEYS, "revision_id"))
    return budget.read()


def budget_revision_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the change in each revised service's monthly revenue budget, for approval before merging."""
    tables = open_tables(spark, source)
    latest_revisions = keep_latest(
        filter_valid_revisions(parse_revisions(tables["budget_revisions"])),
        BUDGET_KEYS,
        "revision_id",
    )
    daily_totals = sum_by(
        union_by_name(
            get_budget_rows(tables).select(
                *BUDGET_KEYS, col("budget_revenue").alias("planned")
            ),
            latest_revisions.select(
                *BUDGET_KEYS,
                col("budget_revenue").alias("revised"),
                lit(1).alias("revised_days"),
            ),
        ),
        BUDGET_KEYS,
        ["revised_days", "planned", "revised"],
    ).withColumn(
        "revised",
        when(col("revised_days") > 0, col("revised")).otherwise(col("planned")),
    )
    monthly_totals = sum_by(
        daily_totals,
        [trunc_to_month().alias("month"), "clinic", "modality"],
        ["revised_days", "planned", "revised"],
    )
    return monthly_totals.filter("revised_days > 0").withColumn(
        "change", to_money(col("revised") - col("planned"))
    )


def budget_version_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each revised budget key, with a validity interval per version.

    A revision that leaves the measures unchanged does not create a new version.
    """
    parsed = parse_revisions(open_tables(spark, source)["budget_revisions"])
    timestamped = materialize(
        filter_valid_revisions(parsed).filter(isnotnull("submitted"))
    )
    revisions, ordering = order_by(timestamped, BUDGET_KEYS, ["revision_id"])
    measures = struct(*BUDGET_MEASURES)
    versions = (
        revisions.transform(value_before, ordering, measures, "previous")
        .filter(~measures.eqNullSafe(col("previous")))
        .transform(sum_before, ordering, lit(1), "earlier_versions")
        .transform(value_after, ordering, col("submitted"), "valid_to")
        .select(
            *BUDGET_KEYS,
            (col("earlier_versions") + 1).cast("int").alias("version_number"),
            "revision_id",
            *BUDGET_MEASURES,
            col("submitted").alias("valid_from"),
            "valid_to",
        )
    )
    return store(
        versions, target or create_scratch_path(spark, "versions"), "budget_versions"
    )
