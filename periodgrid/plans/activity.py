"""Source rows for all measures, enriched with a date, a clinic and a modality.

Procedures and revenue are attributed to the visit's date and site, regardless of when they were entered or posted.
A *service* is one modality at one clinic.

Every join here is many-to-one and is followed by a shuffle or an aggregation on other keys, which
lets adaptive query execution split skewed partitions. No broadcast hints are used: Spark
broadcasts a side only if its measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from periodgrid.functions.dates import to_local_date
from periodgrid.functions.keys import normalize_key
from periodgrid.operators.columns import project_columns, union_by_name
from periodgrid.operators.skew import repartition_for_join
from periodgrid.periods import ALL_DATES, Period
from periodgrid.sources.tables import Tables, merge_sources

CLINIC_KEYS = ["clinic_key"]
MODALITY_KEYS = ["modality_key"]
SERVICE_KEYS = [*CLINIC_KEYS, *MODALITY_KEYS]
SERVICE_DAY_KEYS = ["date", *SERVICE_KEYS]
BUDGET_KEYS = ["date", "clinic", "modality"]
ACTUAL_MEASURES = ["exams", "revenue"]
BUDGET_MEASURES = ["budget_exams", "budget_revenue"]
FOREIGN_KEYS = {
    "case_procedure": "cx_ce_serial",
    "account_transact": "at_source_key",
    "account_journal": "jo_at_serial",
}


def cases(tables: Tables) -> DataFrame:
    """Return all cases with ``date`` and ``clinic_key`` added."""
    return tables["case_event"].withColumns(
        {"date": to_local_date("ce_start"), "clinic_key": normalize_key("ce_site")}
    )


def get_exam_catalogue(tables: Tables) -> DataFrame:
    """Return the exam catalogue with ``modality_key`` added."""
    return tables["exams"].withColumn("modality_key", normalize_key("ex_type"))


def procedures(tables: Tables) -> DataFrame:
    """Return all procedures with their case and exam foreign keys, and the quantity as ``exams``."""
    column_mapping = {
        "cx_serial": "cx_serial",
        "cx_ce_serial": "ce_serial",
        "cx_key": "ex_serial",
        "cx_quantity": "exams",
        "cx_entered": "recorded_at",
    }
    return project_columns(tables["case_procedure"], column_mapping)


def journal_lines(tables: Tables) -> DataFrame:
    """Return all journal lines with their transaction and exam foreign keys, and the amount as ``revenue``."""
    column_mapping = {
        "jo_serial": "jo_serial",
        "jo_at_serial": "at_serial",
        "jo_ref_key": "ex_serial",
        "jo_amount": "revenue",
        "jo_posted": "recorded_at",
    }
    return project_columns(tables["account_journal"], column_mapping)


def get_transactions(tables: Tables) -> DataFrame:
    """Return all transactions with their case foreign key."""
    return project_columns(
        tables["account_transact"],
        {"at_serial": "at_serial", "at_source_key": "ce_serial"},
    )


def get_postings(tables: Tables) -> DataFrame:
    """Inner join journal lines to their transactions to add the case key."""
    lines_df = journal_lines(tables).join(get_transactions(tables), "at_serial")
    return lines_df.select(
        "jo_serial", "ce_serial", "ex_serial", "revenue", "recorded_at"
    )


def enrich_lines(
    lines_df: DataFrame,
    tables: Tables,
    keys: Sequence[str] = SERVICE_KEYS,
    period: Period = ALL_DATES,
) -> DataFrame:
    """Inner join lines to their case and exam, keeping rows in ``period`` with non-null ``keys``."""
    return _join_exam(
        lines_df.join(cases(tables).filter(period.contains()), "ce_serial"),
        tables,
        keys,
    )


def get_exam_lines(
    tables: Tables, keys: Sequence[str] = SERVICE_KEYS, period: Period = ALL_DATES
) -> DataFrame:
    return enrich_lines(procedures(tables), tables, keys, period)


def get_revenue_lines(
    tables: Tables, keys: Sequence[str] = SERVICE_KEYS, period: Period = ALL_DATES
) -> DataFrame:
    """Return enriched postings. Transactions join the period's cases first, so the journal is shuffled at most once."""
    transactions_df = get_transactions(tables).join(
        cases(tables).filter(period.contains()), "ce_serial"
    )
    return _join_exam(
        journal_lines(tables).join(transactions_df, "at_serial").drop("at_serial"),
        tables,
        keys,
    )


def get_activity_lines(
    tables: Tables,
    keys: Sequence[str] = SERVICE_KEYS,
    period: Period = ALL_DATES,
    few_cases: bool = False,
) -> DataFrame:
    """Return the union of procedures and postings, which avoids the fan-out of joining them.

    The join tasks also run the partial aggregation, holding nearly one aggregation buffer per line. Large
    line tables are therefore counted first and repartitioned to bound task size, as are the transactions
    that link postings to cases. ``few_cases`` skips the repartitioning, since Spark may then broadcast the
    cases and avoid shuffling the lines entirely.
    """
    join_keys = {} if few_cases else FOREIGN_KEYS
    repartitioned = {
        name: repartition_for_join(tables[name].filter(isnotnull(key)), [key])
        for name, key in join_keys.items()
    }
    tables = merge_sources(tables, repartitioned)
    return union_by_name(
        get_exam_lines(tables, keys, period), get_revenue_lines(tables, keys, period)
    )


def _join_exam(lines_df: DataFrame, tables: Tables, keys: Sequence[str]) -> DataFrame:
    enriched_df = lines_df.join(get_exam_catalogue(tables), "ex_serial")
    for key in keys:
        enriched_df = enriched_df.filter(isnotnull(key))
    return enriched_df


def clinic_list(tables: Tables) -> DataFrame:
    """Return the raw code and budget name from each row of the clinic dimension."""
    return project_columns(
        tables["clinics"], {"sl_key": "clinic_key", "clinic_short": "clinic"}
    )


def modality_list(tables: Tables) -> DataFrame:
    """Return the raw code and budget name from each row of the modality dimension."""
    return project_columns(
        tables["modalities"], {"sl_key": "modality_key", "modality_short": "modality"}
    )


def get_clinic_keys(tables: Tables) -> DataFrame:
    return clinic_list(tables).select("clinic_key").dropna().distinct()


def get_modality_keys(tables: Tables) -> DataFrame:
    return modality_list(tables).select("modality_key").dropna().distinct()


def get_budget_rows(tables: Tables) -> DataFrame:
    """Return the source budget rows, keyed by ``clinic`` and ``modality`` name."""
    column_mapping = {
        "budget_exams_amount": "budget_exams",
        "budget_revenue_amount": "budget_revenue",
    }
    return tables["budget"].withColumnsRenamed(column_mapping)


def get_budget_lines(
    tables: Tables, keys: Sequence[str] = SERVICE_KEYS, period: Period = ALL_DATES
) -> DataFrame:
    """Return the budget rows in ``period``, once for each distinct code that their names map to."""
    dimension_loaders = {"clinic_key": clinic_list, "modality_key": modality_list}
    budget_df = get_budget_rows(tables).filter(period.contains())
    for key in keys:
        budget_df = budget_df.join(
            dimension_loaders[key](tables).dropna().distinct(), key.removesuffix("_key")
        )
    return budget_df.select("date", *keys, *BUDGET_MEASURES)
