"""Check the shuffles and scans in physical plans when no table is small enough to broadcast."""

import re

import pytest

from periodgrid.jobs import JOBS
from periodgrid.periods import DEFAULT_AS_OF
from periodgrid.plans import extracts
from periodgrid.plans.snapshot import SnapshotInputs, build_snapshot
from tests.support import session_settings


@pytest.fixture(autouse=True)
def large_tables(spark):
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 2000,
    }
    with session_settings(spark, settings):
        yield


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan()


def get_shuffle_columns(node):
    """Yield the set of column names for each shuffle in a plan."""
    if node.nodeName() == "Exchange":
        yield set(node.schema().fieldNames())
    for index in range(node.children().size()):
        yield from get_shuffle_columns(node.children().apply(index))


@pytest.mark.parametrize("name", ["daily_fact", "month_end_run_rate", "snapshot_slice"])
def test_full_journal_is_shuffled_once(spark, odd_source, monkeypatch, name):
    staged_dfs, original_stage = [], extracts.stage
    monkeypatch.setattr(
        extracts,
        "stage",
        lambda df, label: staged_dfs.append(df) or original_stage(df, label),
    )
    result_df = JOBS[name](spark, odd_source)
    shuffles = list(
        get_shuffle_columns(physical_plan(staged_dfs[0] if staged_dfs else result_df))
    )
    assert [
        columns
        for columns in shuffles
        if "revenue" in columns and not {"date", "clinic_key"} & columns
    ] == [{"at_serial", "ex_serial", "revenue"}]


@pytest.mark.parametrize("name", ["weekly_variance_report", "period_to_date_scorecard"])
@pytest.mark.parametrize("column", ["ce_start", "date"])
def test_calendar_range_is_pushed_down_to_case_and_budget_scans(
    spark, odd_source, name, column
):
    plan = physical_plan(JOBS[name](spark, odd_source)).toString()
    scans = re.findall(rf"PushedFilters: \[(.*IsNotNull\({column}\).*)\]", plan)
    assert scans and all(
        f"GreaterThanOrEqual({column}," in scan and f"({column},2025" in scan
        for scan in scans
    )


def test_build_snapshot_is_lazy_and_joins_descriptions_after_measures(
    spark, odd_source
):
    inputs = SnapshotInputs.as_of(spark, odd_source, DEFAULT_AS_OF)
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    snapshot_df = build_snapshot(inputs)
    assert scheduler.numTotalJobs() == jobs_before

    grid_shuffles = [
        columns
        for columns in get_shuffle_columns(physical_plan(snapshot_df))
        if {"date", "clinic_key", "clinic"} <= columns
    ]
    pre_budget_shuffles = [
        columns for columns in grid_shuffles if "budget_exams" not in columns
    ]
    assert len(pre_budget_shuffles) == 2
    assert not any(
        name.endswith("description")
        for columns in pre_budget_shuffles
        for name in columns
    )
