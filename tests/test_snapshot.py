"""Tests for the snapshot and its extracts, with hand-calculated expected values."""

import shutil
from dataclasses import replace
from datetime import date

import pytest

from periodgrid.periods import calendar_year
from periodgrid.plans.calendar import add_date_attributes, flag_periods_to_date
from periodgrid.plans.extracts import QUERY_FOLDER, run_extracts, stage_source_extracts
from periodgrid.plans.orders import orders_comparison_grid
from periodgrid.plans.snapshot import (
    SnapshotInputs,
    build_snapshot,
    comparison_snapshot,
)
from periodgrid.sources.queries import run_query_files, spark_sql_runner
from periodgrid.sources.tables import merge_sources
from tests.support import make_df, collect_sorted_rows, write_source

MEASURE_COLUMNS = [
    "budget_exams",
    "budget_revenue",
    "exams",
    "revenue",
    "exams_prior",
    "revenue_prior",
]


def january(day, year=2025):
    return date(year, 1, day)


@pytest.fixture
def inputs(spark):
    fact_key_schema = "date date, clinic_key string, modality_key string"
    dates_df = make_df(spark, "date date", [(january(1),), (january(2),)])
    return SnapshotInputs(
        calendar=flag_periods_to_date(add_date_attributes(dates_df), january(1)),
        holidays=make_df(
            spark, "date date, public_holiday string", [(january(1), "New Year")]
        ),
        clinics=make_df(
            spark,
            "clinic_key string, clinic string, clinic_description string",
            [("AAA", "ALPHA", None), ("BBB", "BETA", None)],
        ),
        modalities=make_df(
            spark,
            "modality_key string, modality string, modality_description string",
            [("US", "ULTRA", None)],
        ),
        budget=make_df(
            spark,
            "date date, clinic string, modality string, budget_exams double, budget_revenue double",
            [
                (january(1), "ALPHA", "ULTRA", 1.5, 150.0),
                (january(2), "alpha", "ULTRA", 9.0, 900.0),
                (january(9), "ALPHA", "ULTRA", 9.0, 900.0),
            ],
        ),
        current=make_df(
            spark,
            f"{fact_key_schema}, exams double, revenue double",
            [
                (january(1), "AAA", "US", 2.9, 200.0),
                (january(2), "BBB", "US", 1.0, None),
                (january(2), "ZZZ", "US", 9.0, 900.0),
            ],
        ),
        prior=make_df(
            spark,
            f"{fact_key_schema}, exams_prior double, revenue_prior double",
            [(january(3, 2024), "BBB", "US", 3.0, 300.0)],
        ),
    )


def test_snapshot_fills_every_grid_cell_and_drops_unmatched_rows(inputs):
    assert collect_sorted_rows(
        build_snapshot(inputs),
        "date",
        "clinic_key",
        "year",
        "day_name",
        *MEASURE_COLUMNS,
        "public_holiday",
    ) == [
        ("2025-01-01", "AAA", 2025, "Wednesday", 1.5, 150, 2, 200, 0, 0, "New Year"),
        ("2025-01-01", "BBB", 2025, "Wednesday", 0, 0, 0, 0, 0, 0, "New Year"),
        ("2025-01-02", "AAA", 2025, "Thursday", 0, 0, 0, 0, 0, 0, None),
        ("2025-01-02", "BBB", 2025, "Thursday", 0, 0, 1, 0, 0, 0, None),
        ("2025-01-03", "AAA", 0, None, 0, 0, 0, 0, 0, 0, None),
        ("2025-01-03", "BBB", 0, None, 0, 0, 0, 0, 3, 300, None),
    ]


def test_duplicate_holiday_date_duplicates_snapshot_rows(inputs):
    snapshot_df = build_snapshot(
        replace(inputs, holidays=inputs.holidays.union(inputs.holidays))
    )
    assert snapshot_df.selectExpr("count(*)", "sum(revenue)").first() == (8, 400)


def test_current_and_prior_periods_are_configurable(spark, tmp_path):
    source = write_source(
        tmp_path,
        clinics=[("A",)],
        modalities=[("US",)],
        exams=[(1, "US")],
        case_event=[(year, f"{year}-05-05", "A") for year in (2018, 2019, 2020, 2021)],
        case_procedure=[(year, year, 1, year) for year in (2018, 2019, 2020, 2021)],
    )
    snapshot_df = comparison_snapshot(
        spark, source, current=calendar_year(2020), prior=calendar_year(2019)
    )
    assert collect_sorted_rows(snapshot_df, "date", "exams", "exams_prior") == [
        ("2020-05-05", 2020, 2019)
    ]


def test_orders_grid_accepts_custom_dimensions_measures_and_year(spark, odd_source):
    grid_df = orders_comparison_grid(
        spark, odd_source, 1996, {"n_name": "nation"}, {"l_quantity": "units"}
    )
    assert grid_df.columns == ["date", "n_name", "units", "units_prior"]
    assert grid_df.count() == 366 * 2


def test_results_are_keyed_by_filename_prefix_and_later_source_takes_precedence(
    spark, tmp_path
):
    for system in ("first", "second"):
        (tmp_path / f"totals.{system}.sql").write_text(
            f"SELECT '{system}', count(*) + :extra FROM {{rows}}"
        )
    run_query = spark_sql_runner(spark, {"rows": spark.range(3)}, {"extra": 1})
    catalog = merge_sources(
        *(run_query_files([file], run_query) for file in sorted(tmp_path.iterdir()))
    )
    assert {name: collect_sorted_rows(df) for name, df in catalog.items()} == {
        "totals": [("second", 4)]
    }


def test_missing_query_file_raises_before_any_query_runs(tmp_path):
    shutil.copytree(
        QUERY_FOLDER,
        tmp_path / "queries",
        ignore=shutil.ignore_patterns("fetch_dates.sql"),
    )
    with pytest.raises(FileNotFoundError, match="fetch_dates"):
        run_extracts({"planning": pytest.fail}, tmp_path / "queries")


def test_empty_extracts_are_staged_with_a_warning(
    spark, empty_source, tmp_path, caplog
):
    stage_source_extracts(spark, empty_source, str(tmp_path))
    assert "fetch_clinics has no rows" in caplog.messages
    assert (
        "budget_exams.amount"
        in spark.read.parquet(str(tmp_path / "fetch_budget")).columns
    )
