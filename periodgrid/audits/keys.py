"""Find orphaned foreign keys, misspelt codes and duplicate keys that drop or fan out report rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from periodgrid.functions.dates import parse_leading_date
from periodgrid.functions.keys import normalize_key
from periodgrid.operators.aggregates import sum_by
from periodgrid.operators.columns import union_by_name
from periodgrid.operators.joins import flag_members
from periodgrid.sources.tables import Source, Tables, open_tables

# Each entry is (child table, foreign key column, parent table, parent key column).
FOREIGN_KEYS = [
    ("case_procedure", "cx_ce_serial", "case_event", "ce_serial"),
    ("case_procedure", "cx_key", "exams", "ex_serial"),
    ("account_transact", "at_source_key", "case_event", "ce_serial"),
    ("account_transact", "at_parent_serial", "account_transact", "at_serial"),
    ("account_journal", "jo_at_serial", "account_transact", "at_serial"),
    ("account_journal", "jo_cx_serial", "case_procedure", "cx_serial"),
    ("account_journal", "jo_ref_key", "exams", "ex_serial"),
]

# Manually entered codes. Each entry is (table, column, lookup table of valid codes).
CODE_REFERENCES = [
    ("case_event", "ce_site", "clinics"),
    ("exams", "ex_type", "modalities"),
]


def orphan_link_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and orphaned values per foreign key, which silently drop rows from the daily fact table."""
    tables = open_tables(spark, source)
    return union_by_name(
        *(_audit_foreign_key(tables, *relationship) for relationship in FOREIGN_KEYS)
    )


def _audit_foreign_key(
    tables: Tables,
    child_table: str,
    foreign_key: str,
    parent_table: str,
    parent_key: str,
) -> DataFrame:
    """Count null and orphaned values, using a union and aggregation to avoid join skew on hot keys."""
    child_keys = tables[child_table].select(
        col(foreign_key).alias("value"), lit(1).alias("uses")
    )
    parent_keys = tables[parent_table].select(
        col(parent_key).alias("value"), lit(1).alias("found")
    )
    key_counts = sum_by(
        union_by_name(child_keys, parent_keys), ["value"], ["uses", "found"]
    )
    is_orphan = isnotnull("value") & (col("found") == 0)

    def count_child_rows(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("uses"))))

    return key_counts.select(
        lit(foreign_key).alias("link"),
        count_child_rows(lit(True)).alias("total_rows"),
        count_child_rows(isnull("value")).alias("null_rows"),
        count_child_rows(is_orphan).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_values"),
    )


def key_spelling_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List site and exam-type codes that have multiple spellings or are missing from their lookup table."""
    tables = open_tables(spark, source)
    return union_by_name(
        *(_audit_code_variants(tables, *reference) for reference in CODE_REFERENCES)
    )


def _audit_code_variants(
    tables: Tables, table_name: str, column: str, lookup_table: str
) -> DataFrame:
    spellings = (
        tables[table_name]
        .filter(isnotnull(column))
        .groupBy(col(column).alias("spelling"))
        .agg(count("*").alias("row_count"))
        .withColumn("normal_key", normalize_key("spelling"))
    )
    spelling_counts = spellings.groupBy("normal_key").agg(
        count("row_count").alias("spellings")
    )
    lookup_keys = tables[lookup_table].select(col("sl_key").alias("normal_key"))
    suspect_codes = flag_members(spelling_counts, lookup_keys, "listed").filter(
        "spellings > 1 OR NOT listed"
    )
    return spellings.join(suspect_codes, "normal_key").select(
        lit(column).alias("field"),
        "spelling",
        "normal_key",
        "spellings",
        "listed",
        "row_count",
    )


def duplicate_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate keys in the lookup tables and the budget, which fan out snapshot rows.

    ``distinct_rows`` is 1 for exact duplicates, which are safe to delete, and greater than 1 for conflicting rows.
    """
    tables = open_tables(spark, source)
    keys_by_table = {
        "budget": {
            "key_date": col("date"),
            "key_clinic": col("clinic"),
            "key_modality": col("modality"),
        },
        "calendar": {"key_date": col("date_value")},
        "public_holidays": {"key_date": parse_leading_date("date_value")},
        "clinics": {"key_clinic": col("sl_key")},
        "modalities": {"key_modality": col("sl_key")},
    }
    return union_by_name(
        *(
            _find_duplicate_keys(tables[name], name, keys)
            for name, keys in keys_by_table.items()
        )
    )


def _find_duplicate_keys(
    df: DataFrame, table_name: str, keys: dict[str, Column]
) -> DataFrame:
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    return (
        row_counts.withColumns(keys)
        .groupBy(lit(table_name).alias("table_name"), *keys)
        .agg(F.sum("copies").alias("row_count"), count("*").alias("distinct_rows"))
        .filter("row_count > 1")
    )
