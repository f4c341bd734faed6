"""Apply the clinical system's change data capture (CDC) log of case inserts, updates and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from periodgrid.operators.aggregates import keep_latest, sum_by
from periodgrid.operators.columns import union_by_name
from periodgrid.plans.activity import (
    ACTUAL_MEASURES,
    SERVICE_DAY_KEYS,
    get_activity_lines,
)
from periodgrid.sinks.stepped import Layout, MonthlyTable
from periodgrid.sources.tables import Source, merge_sources, open_tables
from periodgrid.storage import materialize, create_scratch_path

CASES_LAYOUT = Layout(
    "cases",
    "ce_serial bigint, ce_start timestamp_ntz, ce_site string, ce_patient bigint, change_id bigint, deleted boolean",
    ["ce_serial"],
    filed_by="ce_start",
)


def parse_case_changes(change_log: DataFrame) -> DataFrame:
    """Convert each insert, update and delete in the change log to the resulting case state."""
    is_deleted = col("change_kind") == "D"
    value_cols = (
        when(~is_deleted, col(name)).alias(name) for name in ("ce_start", "ce_site")
    )
    valid_changes = change_log.filter(col("change_kind").isin("I", "U", "D"))
    return valid_changes.select(
        "ce_serial", "change_id", is_deleted.alias("deleted"), *value_cols
    )


def get_latest_changes(change_log: DataFrame) -> DataFrame:
    """Return the latest change per case by ``change_id``, ignoring timestamps and arrival order."""
    return keep_latest(parse_case_changes(change_log), ["ce_serial"], "change_id")


def case_change_upsert(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert the change log into a stored copy of the case table and return the non-deleted cases.

    The first run creates the copy. Deleted cases are kept as tombstones, so that an older change
    arriving out of order cannot restore them.
    """
    tables = open_tables(spark, source)
    case_table = MonthlyTable(
        spark, target or create_scratch_path(spark, "cases"), CASES_LAYOUT
    )
    if not case_table.exists():
        case_table.load(
            tables["case_event"].withColumns(
                {"change_id": lit(None), "deleted": lit(False)}
            ),
            "copy",
        )

    existing_cases = case_table.read().select(
        "ce_serial", "ce_patient", col("change_id").alias("applied_id")
    )
    pending_changes = (
        get_latest_changes(tables["case_event_changes"])
        .join(existing_cases, "ce_serial", "left")
        .filter("applied_id IS NULL OR change_id > applied_id")
    )
    case_table.upsert(pending_changes.select(*case_table.columns))
    return case_table.read().filter("NOT deleted").drop("deleted")


def case_change_fact_delta(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the daily fact deltas caused by the change log, on both the old and the new dates.

    Only changed cases are processed: their lines are subtracted from the case's previous date and
    clinic, and added to its current ones.
    """
    tables = open_tables(spark, source)
    changes = materialize(get_latest_changes(tables["case_event_changes"]))

    def filter_to_changed_cases(table_name: str, join_key: str) -> DataFrame:
        return tables[table_name].join(
            changes.select(col("ce_serial").alias(join_key)), join_key, "left_semi"
        )

    before = filter_to_changed_cases("case_event", "ce_serial").withColumn(
        "sign", lit(-1)
    )
    after = changes.filter("NOT deleted").withColumn("sign", lit(1))
    table_overrides = {
        "case_event": union_by_name(before, after),
        "case_procedure": filter_to_changed_cases("case_procedure", "cx_ce_serial"),
        "account_transact": filter_to_changed_cases(
            "account_transact", "at_source_key"
        ),
    }
    deltas = {f"{name}_delta": col(name) * col("sign") for name in ACTUAL_MEASURES}
    lines = get_activity_lines(merge_sources(tables, table_overrides), few_cases=True)
    totals = sum_by(lines.withColumns(deltas), SERVICE_DAY_KEYS, list(deltas))
    return totals.filter("exams_delta <> 0 OR revenue_delta <> 0")
