"""The seven extracts that the snapshot is built from: three of planning data and four of clinical data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit

from periodgrid.errors import require_settings
from periodgrid.functions.dates import parse_leading_date
from periodgrid.operators.columns import rename_columns, union_by_name
from periodgrid.periods import DEFAULT_AS_OF, Period, prior_trailing_year, trailing_year
from periodgrid.plans.daily_fact import OUTPUT_COLUMN_NAMES, build_daily_fact
from periodgrid.sources.database import Database
from periodgrid.sources.queries import (
    QueryRunner,
    read_query_files,
    run_query_files,
    spark_sql_runner,
    stage_tables,
)
from periodgrid.sources.tables import Source, Tables, merge_sources, open_tables
from periodgrid.sources.text_dates import (
    DateFormats,
    warn_on_invalid_dates,
    parse_extract_dates,
)
from periodgrid.storage import create_scratch_path, stage

QUERY_FOLDER = Path(__file__).parent / "source_queries"

# Extract names by source system. Each has a query file of the same name in the system's folder.
EXTRACTS = {
    "planning": ["fetch_budget", "fetch_dates", "fetch_public_holidays"],
    "clinical": [
        "fetch_current_year",
        "fetch_prior_year",
        "fetch_clinics",
        "fetch_modality",
    ],
}

# Mappings from each extract's column names to the snapshot's.
FACT_KEY_NAMES = {
    "ce_start": "date",
    "ce_site": "clinic_key",
    "ex_type": "modality_key",
}
COLUMN_NAMES = {
    "fetch_budget": {
        "budget_exams.amount": "budget_exams",
        "budget_revenue.amount": "budget_revenue",
    },
    "fetch_dates": {"date_value": "date"},
    "fetch_public_holidays": {"date_value": "date"},
    "fetch_current_year": FACT_KEY_NAMES,
    "fetch_prior_year": {
        **FACT_KEY_NAMES,
        "exams": "exams_prior",
        "revenue": "revenue_prior",
    },
    "fetch_clinics": {"sl_key": "clinic_key", "clinic_short": "clinic"},
    "fetch_modality": {"sl_key": "modality_key", "modality_short": "modality"},
}
# Holidays are entered manually, often with free text after the date.
USUAL_DATE_FORMATS = {"fetch_public_holidays": parse_leading_date}


def query_files(system: str, query_folder: Path) -> list[Path]:
    return [query_folder / system / f"{name}.sql" for name in EXTRACTS[system]]


def build_date_parameters(current: Period, prior: Period) -> dict[str, date]:
    """Return the named date parameters available to query files, such as ``:current_first``."""
    return {
        "current_first": current.first,
        "current_last": current.last,
        "prior_first": prior.first,
        "prior_last": prior.last,
    }


def run_extracts(
    runners: Mapping[str, QueryRunner], query_folder: Path = QUERY_FOLDER
) -> Tables:
    """Run each source system's query files with its runner, and merge the results into one catalog."""
    return merge_sources(
        *(
            run_query_files(query_files(system, query_folder), runner)
            for system, runner in runners.items()
        )
    )


@dataclass(frozen=True)
class SourceDatabases:
    """The two live source databases, each running query files in its own SQL dialect.

    ``query_folder`` must contain ``planning`` and ``clinical`` subfolders, like the built-in folder.
    """

    planning: Database
    clinical: Database
    query_folder: Path

    def __post_init__(self) -> None:
        require_settings(
            planning=self.planning,
            clinical=self.clinical,
            query_folder=self.query_folder,
        )

    def extract(self, as_of: date) -> Tables:
        """Return the extracts for the weekly run at ``as_of``.

        Query files may reference ``:as_of`` and the parameters from `build_date_parameters`. Extracts with
        dates are read in date-range partitions of their period, so no extra query is needed to find the bounds.
        """
        current = trailing_year(as_of)
        prior = prior_trailing_year(as_of)
        date_params = {"as_of": as_of, **build_date_parameters(current, prior)}
        queries_by_system = {
            system: read_query_files(query_files(system, self.query_folder))
            for system in EXTRACTS
        }
        extracts = {}
        for system, queries in queries_by_system.items():
            for name, sql in queries.items():
                bounds = (
                    (prior.first, prior.last)
                    if name == "fetch_prior_year"
                    else (current.first, as_of)
                )
                extracts[name] = getattr(self, system).query(
                    sql, bounds=bounds, dates=date_params
                )
        return extracts


def build_extracts(
    spark: SparkSession,
    tables: Tables,
    current: Period,
    prior: Period,
    fact: DataFrame | None = None,
) -> Tables:
    """Build the extracts from the raw tables, reusing a precomputed daily ``fact`` if provided.

    The ledger is joined once for both periods, and downstream steps read the much smaller staged result.
    """
    if fact is None:
        fact = build_daily_fact(tables, current.spanning(prior))
    views = merge_sources(
        tables,
        {"daily_fact": stage(rename_columns(fact, OUTPUT_COLUMN_NAMES), "daily_fact")},
    )
    runner = spark_sql_runner(
        spark,
        views,
        {
            name: day.isoformat()
            for name, day in build_date_parameters(current, prior).items()
        },
    )
    return run_extracts(dict.fromkeys(EXTRACTS, runner))


def build_extracts_as_of(spark: SparkSession, source: Source, as_of: date) -> Tables:
    """Build the extracts for a weekly run, covering the trailing year and the same period a year earlier."""
    return build_extracts(
        spark,
        open_tables(spark, source),
        trailing_year(as_of),
        prior_trailing_year(as_of),
    )


def conformed(
    extracts: Tables, name: str, date_formats: DateFormats | None = None
) -> DataFrame:
    """Rename an extract's columns to match the snapshot and parse its dates. Invalid dates become null."""
    renamed = {name: rename_columns(extracts[name], COLUMN_NAMES[name])}
    return parse_extract_dates(
        renamed, name, {**USUAL_DATE_FORMATS, **(date_formats or {})}
    )


def check_extract_dates(
    extracts: Tables, date_formats: DateFormats | None = None
) -> dict[str, int]:
    """Warn about dates that `conformed` cannot parse, and return their count per extract."""
    renamed = {
        name: rename_columns(df, COLUMN_NAMES[name]) for name, df in extracts.items()
    }
    return warn_on_invalid_dates(
        renamed, {**USUAL_DATE_FORMATS, **(date_formats or {})}
    )


def stage_query(database: Database, query_file: Path, target: str) -> DataFrame:
    """Run a query file on its database, stage the result in ``target``, and return the conformed extract."""
    staged = stage_tables(
        database.spark, run_query_files([query_file], database.query), target
    )
    return conformed(staged, *staged)


def describe_extracts(extracts: Tables) -> DataFrame:
    """Return each extract's row count and, if it has dates, its null date count and date range."""

    def describe_extract(system: str, name: str) -> DataFrame:
        df = conformed(extracts, name)
        summary_columns = [
            lit(name).alias("extract_name"),
            lit(system).alias("source_system"),
            count("*").alias("row_count"),
        ]
        if "date" not in df.columns:
            return df.select(*summary_columns)
        return df.select(
            *summary_columns,
            count_if(isnull("date")).alias("null_dates"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )

    return union_by_name(
        *(
            describe_extract(system, name)
            for system, names in EXTRACTS.items()
            for name in names
        )
    )


def stage_source_extracts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the seven source queries, stage the results in ``target``, and return a summary of each."""
    staged = stage_tables(
        spark,
        build_extracts_as_of(spark, source, as_of),
        target or create_scratch_path(spark, "extracts"),
    )
    return describe_extracts(staged)
