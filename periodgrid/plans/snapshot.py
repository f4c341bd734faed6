"""The snapshot: budget, actual and prior-year measures for every date, clinic and modality.

Inputs are joined as is, using null-safe equality. Duplicate keys in an input fan out the snapshot's
rows, and rows with no match in the grid are dropped. :mod:`periodgrid.audits` detects both.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from periodgrid.operators.columns import (
    cast_columns,
    fill_zero,
    nan_to_null,
    filter_rows,
)
from periodgrid.operators.grid import cross_join_date_spine, for_each_member
from periodgrid.operators.joins import lookup, salted_lookup
from periodgrid.operators.months import (
    for_each_month_in,
    monthly_lookup,
    salted_monthly_lookup,
    unfold_months,
)
from periodgrid.operators.prior_year import (
    align_prior_year,
    shift_to_next_year,
    get_prior_column_names,
)
from periodgrid.periods import DEFAULT_AS_OF, Period, prior_trailing_year, trailing_year
from periodgrid.plans.activity import (
    ACTUAL_MEASURES,
    BUDGET_KEYS,
    BUDGET_MEASURES,
    SERVICE_KEYS,
    SERVICE_DAY_KEYS,
    cases,
    clinic_list,
)
from periodgrid.plans.daily_fact import (
    join_volume_and_revenue,
    aggregate_revenue,
    aggregate_volume,
)
from periodgrid.plans.extracts import conformed, build_extracts, build_extracts_as_of
from periodgrid.sinks.csv_files import export_csv, read_csv
from periodgrid.sinks.definition import Field, TableDefinition
from periodgrid.sources.tables import Source, Tables, merge_sources, open_tables
from periodgrid.sources.text_dates import DateFormats
from periodgrid.storage import create_scratch_path

# The name, schema and constraints of the reporting table that dashboards read.
SNAPSHOT_NAME = "weekly_snapshot"
SNAPSHOT_TABLE = TableDefinition(
    [
        Field("date", "date", required=True),
        Field("year", "int"),
        Field("month", "int"),
        Field("day", "int"),
        Field("day_name", "string", 10),
        Field("month_name", "string", 10),
        Field("week_number", "int"),
        Field("financial_year", "string", 50),
        Field("financial_week", "int"),
        Field("mtd", "int"),
        Field("fytd", "int"),
        Field("clinic_key", "string", 10),
        Field("clinic", "string", 100),
        Field("clinic_description", "string", 100),
        Field("modality_key", "string", 10),
        Field("modality", "string", 100),
        Field("modality_description", "string", 100),
        Field("budget_exams", "double"),
        Field("budget_revenue", "double"),
        Field("exams", "double"),
        Field("revenue", "double"),
        Field("exams_prior", "double"),
        Field("revenue_prior", "double"),
        Field("public_holiday", "string", 50),
    ]
)
PRIOR_ACTUALS = get_prior_column_names(ACTUAL_MEASURES)
CALENDAR_INT_COLUMNS = [
    field.name for field in SNAPSHOT_TABLE.fields if field.type == "int"
]

Lookup = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class SnapshotInputs:
    """The seven inputs, conformed to the snapshot's column names, with methods to join them to the grid."""

    calendar: DataFrame
    holidays: DataFrame
    clinics: DataFrame
    modalities: DataFrame
    budget: DataFrame
    current: DataFrame
    prior: DataFrame

    @classmethod
    def from_extracts(
        cls, extracts: Tables, date_formats: DateFormats | None = None
    ) -> SnapshotInputs:
        conform = partial(conformed, extracts, date_formats=date_formats)
        return cls(
            calendar=conform("fetch_dates"),
            holidays=conform("fetch_public_holidays").select("date", "public_holiday"),
            clinics=conform("fetch_clinics").select(
                "clinic_key", "clinic", "clinic_description"
            ),
            modalities=conform("fetch_modality").select(
                "modality_key", "modality", "modality_description"
            ),
            budget=conform("fetch_budget").select(*BUDGET_KEYS, *BUDGET_MEASURES),
            current=conform("fetch_current_year").select(
                *SERVICE_DAY_KEYS, *ACTUAL_MEASURES
            ),
            prior=conform("fetch_prior_year").select(*SERVICE_DAY_KEYS, *PRIOR_ACTUALS),
        )

    @classmethod
    def as_of(cls, spark: SparkSession, source: Source, as_of: date) -> SnapshotInputs:
        return cls.from_extracts(build_extracts_as_of(spark, source, as_of))

    def aligned_prior(self) -> DataFrame:
        return align_prior_year(
            self.prior, self.current, SERVICE_KEYS, PRIOR_ACTUALS
        ).drop("discarded")

    def dated(self) -> list[DataFrame]:
        """Return the inputs that define the date spine. Budget and holidays contribute no dates."""
        return [
            self.calendar,
            self.current,
            shift_to_next_year(self.prior, self.current),
        ]

    def grid(self) -> DataFrame:
        """Cross join the date spine with every row of the clinic and modality dimensions."""
        return cross_join_date_spine(
            for_each_member(self.clinics, self.modalities), *self.dated()
        )

    def with_actuals(self, grid_df: DataFrame, join_fn: Lookup = lookup) -> DataFrame:
        return join_fn(grid_df, self.current, SERVICE_DAY_KEYS)

    def with_prior_year(
        self, grid_df: DataFrame, join_fn: Lookup = lookup
    ) -> DataFrame:
        return join_fn(grid_df, self.aligned_prior(), SERVICE_DAY_KEYS)

    def with_budget(
        self, grid_df: DataFrame, join_fn: Lookup = salted_lookup
    ) -> DataFrame:
        """Join the budget, salting by default: it is the only input not pre-aggregated, so its keys may be skewed."""
        return join_fn(grid_df, self.budget, BUDGET_KEYS)

    def with_calendar(self, grid_df: DataFrame) -> DataFrame:
        return lookup(grid_df, self.calendar, ["date"])

    def with_holidays(self, grid_df: DataFrame) -> DataFrame:
        return lookup(grid_df, self.holidays, ["date"])

    def in_report_types(self) -> SnapshotInputs:
        """Cast numeric calendar columns and exam counts to integers, and revenue and fractional budgets to doubles."""
        return replace(
            self,
            calendar=cast_columns(
                nan_to_null(self.calendar), dict.fromkeys(CALENDAR_INT_COLUMNS, "int")
            ),
            budget=cast_columns(self.budget, dict.fromkeys(BUDGET_MEASURES, "double")),
            current=cast_columns(
                nan_to_null(self.current), {"exams": "bigint", "revenue": "double"}
            ),
            prior=cast_columns(
                nan_to_null(self.prior),
                {"exams_prior": "bigint", "revenue_prior": "double"},
            ),
        )


def build_exact_snapshot(inputs: SnapshotInputs) -> DataFrame:
    """Build the snapshot, preserving each measure's input type so that decimal amounts stay exact.

    Actual and prior-year measures share a join key and therefore one shuffle of the grid; the budget needs
    a second. During both shuffles the grid holds only codes and names, with one row per service and month.
    It is then exploded to daily rows. Descriptions and date attributes are joined last, which reintroduces
    any duplicate dimension rows. The result is evaluated lazily.
    """
    clinic_columns = ["clinic_key", "clinic"]
    modality_columns = ["modality_key", "modality"]
    services_df = for_each_member(
        inputs.clinics.select(*clinic_columns),
        inputs.modalities.select(*modality_columns),
    ).distinct()
    snapshot_df = (
        for_each_month_in(services_df, *inputs.dated())
        .transform(inputs.with_actuals, monthly_lookup)
        .transform(inputs.with_prior_year, monthly_lookup)
        .transform(inputs.with_budget, salted_monthly_lookup)
        .transform(unfold_months, *inputs.dated())
        .transform(lookup, inputs.clinics, clinic_columns)
        .transform(lookup, inputs.modalities, modality_columns)
        .transform(inputs.with_calendar)
        .transform(inputs.with_holidays)
    )
    return fill_zero(snapshot_df.select(*SNAPSHOT_TABLE.names), SNAPSHOT_TABLE.names)


def build_snapshot(inputs: SnapshotInputs) -> DataFrame:
    """Build the snapshot with the report's data types. Casting the sparse inputs first also reduces shuffle size."""
    return build_exact_snapshot(inputs.in_report_types())


def comparison_snapshot(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    current: Period | None = None,
    prior: Period | None = None,
) -> DataFrame:
    """Return budget, actual and prior-year exams and revenue for every date, clinic and modality.

    ``current`` defaults to the trailing year at ``as_of``, and ``prior`` to the trailing year one year earlier.
    """
    periods = current or trailing_year(as_of), prior or prior_trailing_year(as_of)
    return build_snapshot(
        SnapshotInputs.from_extracts(
            build_extracts(spark, open_tables(spark, source), *periods)
        )
    )


def snapshot_slice(
    spark: SparkSession,
    source: Source,
    clinic: str = "VELMORRAK",
    modality: str = "SONO",
    first: date = date(2024, 2, 29),
    last: date = date(2025, 2, 28),
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the snapshot rows for one clinic name and modality name, for validation against the source."""
    tables = open_tables(spark, source)
    current = trailing_year(as_of)
    prior = prior_trailing_year(as_of)
    clinic_codes_df = clinic_list(tables).filter(col("clinic") == clinic)
    clinic_tables = merge_sources(
        tables,
        {
            "case_event": lookup(
                cases(tables), clinic_codes_df, ["clinic_key"], "left_semi"
            )
        },
    )
    # The date spine and leap-day rule depend on volume from all clinics, but only this clinic's revenue is needed.
    combined_period = current.spanning(prior)
    fact_df = join_volume_and_revenue(
        aggregate_volume(tables, combined_period),
        aggregate_revenue(clinic_tables, combined_period),
    )

    inputs = SnapshotInputs.from_extracts(
        build_extracts(spark, tables, current, prior, fact_df)
    )
    filters = {"period": Period(first, last), "clinic": clinic, "modality": modality}
    return filter_rows(
        build_snapshot(replace(inputs, budget=filter_rows(inputs.budget, **filters))),
        **filters,
    )


def snapshot_csv_export(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Export the snapshot as CSV files under ``target``, and read them back as a DataFrame."""
    snapshot_df = comparison_snapshot(spark, source, as_of)
    path = export_csv(
        snapshot_df,
        target or create_scratch_path(spark, "export"),
        f"{SNAPSHOT_NAME}_csv",
    )
    return read_csv(spark, path, snapshot_df.schema)
