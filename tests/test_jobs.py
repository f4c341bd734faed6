"""Compare each job with its reference SQL query, run by DuckDB on the same files."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from periodgrid.crosscheck import has_sql, load_sql
from periodgrid.jobs import JOBS
from periodgrid.plans import stages
from tests.support import assert_matches_sql, assert_same_rows, data_folder, run_sql

END_TO_END_JOBS = [
    name for name, job in JOBS.items() if job.__module__ != stages.__name__
]
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
]


@pytest.fixture(scope="module")
def sources(odd_source, empty_source):
    return {"odd": odd_source, "empty": empty_source, "sample": data_folder("sf0.01")}


@pytest.fixture(scope="module")
def runs(request, spark, sources):
    """Return futures for each selected job's rows and plan. Small jobs mostly wait, so they run concurrently."""

    def run_job(name, data):
        result_df = JOBS[name](spark, sources[data])
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    # PySpark starts the foreachBatch callback server lazily, which is not thread-safe, so start it up front.
    ensure_callback_server_started(spark.sparkContext._gateway)
    selected_params = [
        test.callspec.params
        for test in request.session.items
        if "runs" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (params["name"], params["data"]): pool.submit(run_job, **params)
            for params in selected_params
        }


@pytest.mark.parametrize(
    ("name", "data"),
    [(name, "odd") for name in JOBS if has_sql(name)]
    + [(name, "sample") for name in END_TO_END_JOBS if has_sql(name)],
)
def test_matches_sql_with_a_scalable_plan(runs, sources, name, data):
    rows, plan = runs[name, data].result()
    assert rows.num_rows > 0
    assert_same_rows(rows, run_sql(load_sql(name), sources[data]))
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    "name",
    [
        "comparison_snapshot",
        "double_postings",
        "reversal_matching",
        "clinic_league_table",
        "budget_version_history",
    ],
)
def test_skew_handling_preserves_results(spark, odd_source, always_skewed, name):
    assert_matches_sql(JOBS[name](spark, odd_source), load_sql(name), odd_source)
