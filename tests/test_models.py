"""Validate jobs with no SQL equivalent against brute-force implementations or held-out data."""

from datetime import date, timedelta
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from periodgrid.budgets.shaping import budget_balancing
from periodgrid.crosscheck import load_sql
from periodgrid.models.accruals import (
    invoice_credit_risk,
    late_revenue_nowcast,
    unbilled_revenue_accrual,
)
from periodgrid.models.forecast import exam_volume_forecast
from periodgrid.models.gap_search import DIMENSIONS, variance_driver_search
from periodgrid.models.outlook import REVENUE_COMPONENTS, year_end_outlook
from periodgrid.models.peers import clinic_peer_groups
from periodgrid.models.sketches import (
    QUANTILES,
    approx_case_revenue_quantiles,
    approx_distinct_patients,
)
from periodgrid.models.trends import weekly_volume_decomposition
from periodgrid.plans.activity import SERVICE_KEYS, SERVICE_DAY_KEYS
from periodgrid.sources.tables import merge_sources, open_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_folder,
    collect_sorted_rows,
    run_sql,
    write_source,
)

CASES, LINES, SERVICE_LINES, BUDGET = (
    f"({load_sql(name)})"
    for name in ("placed_cases", "placed_lines", "service_lines", "service_budget")
)


@pytest.fixture(params=["odd", "sf0.1"])
def source(request, odd_source):
    return odd_source if request.param == "odd" else data_folder(request.param)


def sql_to_pandas(sql, source):
    return run_sql(sql, source).to_pandas()


def spark_to_pandas(df):
    return df.toArrow().to_pandas()


def with_transformed_table(spark, source, table_name, transform):
    tables = open_tables(spark, source)
    return merge_sources(
        tables, {table_name: transform(tables[table_name]).repartition(5)}
    )


def test_balancing_matches_twenty_raking_iterations(spark, source):
    expected = sql_to_pandas(
        f"""SELECT * FROM (
                SELECT clinic_key, modality_key, sum(revenue) AS revenue
                FROM {SERVICE_LINES} WHERE year(date) = 2024 GROUP BY ALL
            ) NATURAL JOIN (
                SELECT clinic_key, modality_key, sum(budget_revenue) AS budget_revenue
                FROM {BUDGET} WHERE date BETWEEN '2024-07-01' AND '2025-06-30' GROUP BY ALL
            ) WHERE revenue > 0 AND budget_revenue > 0 ORDER BY ALL""",
        source,
    )
    balanced = expected.revenue.astype(float)
    budget = expected.budget_revenue.astype(float)
    for key in SERVICE_KEYS * 20:
        balanced *= budget.groupby(expected[key]).transform("sum") / balanced.groupby(
            expected[key]
        ).transform("sum")
    result = spark_to_pandas(budget_balancing(spark, source).orderBy(*SERVICE_KEYS))
    pd.testing.assert_frame_equal(
        result, expected.assign(balanced=balanced), rtol=1e-10
    )


def test_decomposition_matches_dense_median_polish(spark, source):
    result_df = weekly_volume_decomposition(spark, source)
    weekly_sql = f"""
        SELECT clinic_key, week_start, CAST(coalesce(sum(exams), 0) AS BIGINT) AS exams
        FROM (
            SELECT DISTINCT sl_key AS clinic_key, DATE '2024-03-11' + 7 * unnest(range(52))::INT AS week_start
            FROM clinics
        )
        LEFT JOIN (SELECT *, date_trunc('week', date) AS week_start FROM {LINES}) USING (clinic_key, week_start)
        WHERE clinic_key IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(
        result_df.select("clinic_key", "week_start", "exams"), weekly_sql, source
    )

    matrix = spark_to_pandas(result_df).pivot(index="clinic_key", columns="week_start")
    residual = matrix.exams.to_numpy(float)
    effects = {"clinic_effect": 0, "week_effect": 0}
    for name, axis in [("clinic_effect", 1), ("week_effect", 0)] * 5:
        medians = np.median(residual, axis=axis, keepdims=True)
        residual, effects[name] = residual - medians, effects[name] + medians
    for name, values in {**effects, "residual": residual}.items():
        assert (matrix[name].to_numpy() == values).all()


def test_approx_distinct_patients_is_close_to_exact_counts(spark, source):
    expected = sql_to_pandas(
        f"""WITH visits AS (
                SELECT date_trunc('month', date)::DATE AS month, year(date + INTERVAL 6 MONTH) AS year, ce_patient,
                    unnest([clinic_key, NULL]) AS clinic_key
                FROM {CASES} WHERE date IS NOT NULL AND ce_site IS NOT NULL AND ce_patient IS NOT NULL
            )
            SELECT month, clinic_key, count(*) AS cases, count(DISTINCT ce_patient) AS in_month, (
                SELECT count(DISTINCT ce_patient) FROM visits y
                WHERE y.clinic_key IS NOT DISTINCT FROM m.clinic_key AND y.year = m.year AND y.month <= m.month
            ) AS in_year
            FROM visits m GROUP BY month, year, clinic_key""",
        source,
    )
    merged = spark_to_pandas(approx_distinct_patients(spark, source)).merge(
        expected, how="outer", validate="1:1"
    )
    assert (merged.case_count == merged.cases).all()
    for estimate, exact in [
        (merged.patients_month, merged.in_month),
        (merged.patients_fytd, merged.in_year),
    ]:
        assert ((estimate - exact).abs() <= np.maximum(0.05 * exact, 2)).all()


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, source):
    expected = sql_to_pandas(
        f"""SELECT financial_year, clinic_key, list(revenue ORDER BY revenue) AS revenues FROM (
                SELECT ce_serial, year(date + INTERVAL 6 MONTH) AS financial_year, clinic_key,
                    coalesce(sum(jo_amount), 0) AS revenue
                FROM {CASES} JOIN ({load_sql("source_lines")}) USING (ce_serial)
                WHERE date IS NOT NULL AND ce_site IS NOT NULL AND jo_serial IS NOT NULL GROUP BY ALL
            ) GROUP BY financial_year, ROLLUP (clinic_key)""",
        source,
    )
    for row in (
        spark_to_pandas(approx_case_revenue_quantiles(spark, source))
        .merge(expected, how="outer")
        .itertuples()
    ):
        count = len(row.revenues)
        assert row.case_count == count
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in QUANTILES.items():
            within_tolerance = (
                np.abs(np.arange(1, count + 1) - quantile * count) <= 0.01 * count + 1
            )
            assert getattr(row, name) in row.revenues[within_tolerance]


def test_peer_groups_converge_and_are_deterministic(spark, source):
    exams = sql_to_pandas(
        f"""SELECT clinic_key, modality_key, exams FROM {SERVICE_LINES}
            WHERE exams > 0 AND clinic_key IN (SELECT sl_key FROM clinics)
                AND modality_key IN (SELECT sl_key FROM modalities)""",
        source,
    ).pivot_table("exams", "clinic_key", "modality_key", aggfunc="sum", fill_value=0)
    profiles = exams.div(exams.sum(axis=1), axis=0)
    result_df = clinic_peer_groups(spark, source)
    groups = spark_to_pandas(result_df).set_index("clinic_key").sort_index()

    centroids = profiles.groupby(groups.peer_group).mean()
    distances = np.square(profiles.to_numpy()[:, None] - centroids.to_numpy()).sum(
        axis=2
    )
    assert groups.exams.equals(exams.sum(axis=1))
    assert list(centroids.index) == list(groups.drop_duplicates("peer_group").index)
    assert len(centroids) == min(4, len(profiles.drop_duplicates()))
    np.testing.assert_allclose(groups.distance, distances.min(axis=1), atol=1e-12)
    assert list(centroids.index[distances.argmin(axis=1)]) == list(groups.peer_group)
    repartitioned_tables = with_transformed_table(
        spark, source, "case_procedure", lambda df: df
    )
    assert collect_sorted_rows(
        clinic_peer_groups(spark, repartitioned_tables)
    ) == collect_sorted_rows(result_df)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_prior_year_baseline(spark, scale):
    daily = spark_to_pandas(exam_volume_forecast(spark, data_folder(scale)))
    assert ((daily.forecast - daily.exams) ** 2).sum() <= 0.7 * (
        (daily.baseline - daily.exams) ** 2
    ).sum()


def test_forecast_covers_all_recent_services_without_data_leakage(spark, odd_source):
    forecast = exam_volume_forecast(spark, odd_source).toArrow()
    actuals_sql = f"""
        WITH done AS (FROM {SERVICE_LINES} WHERE cx_serial IS NOT NULL)
        SELECT day AS date, clinic_key, modality_key,
            sum(if(done.date = day, exams, 0))::BIGINT AS exams,
            sum(if(done.date = day - 364, exams, 0))::BIGINT AS baseline
        FROM (
            SELECT DISTINCT clinic_key, modality_key, DATE '2025-02-16' + unnest(range(28))::INT AS day
            FROM done WHERE DATE '2025-02-15' - date BETWEEN 0 AND 363
        ) JOIN done USING (clinic_key, modality_key) GROUP BY 1, 2, 3"""
    assert_same_rows(
        forecast.drop_columns("forecast"), run_sql(actuals_sql, odd_source)
    )
    assert (
        np.isfinite(forecast["forecast"]) & np.greater_equal(forecast["forecast"], 0)
    ).all()

    history_tables = with_transformed_table(
        spark, odd_source, "case_event", lambda df: df.where("ce_start < '2025-02-16'")
    )
    history_only_forecast = exam_volume_forecast(spark, history_tables).toArrow()
    assert_same_rows(
        *(
            table.select([*SERVICE_DAY_KEYS, "forecast"])
            for table in (history_only_forecast, forecast)
        )
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_fee_estimates_outperform_mean_fee_baseline(spark, scale):
    billed = spark_to_pandas(
        unbilled_revenue_accrual(spark, data_folder(scale)).dropna()
    ).astype(float)
    assert (billed.estimate - billed.billed).abs().mean() <= 0.35 * (
        billed.billed.mean() - billed.billed
    ).abs().mean()


def test_accrual_covers_all_recent_procedures_without_target_leakage(spark, odd_source):
    accruals_df = unbilled_revenue_accrual(spark, odd_source)
    recent_procedures_sql = f"""
        SELECT cx_serial, (SELECT sum(j.jo_amount) FROM account_journal j WHERE jo_cx_serial = cx_serial) AS billed
        FROM {LINES} WHERE exams > 0 AND date >= '2025-01-01'"""
    assert_matches_sql(
        accruals_df.select("cx_serial", "billed"), recent_procedures_sql, odd_source
    )
    rows = accruals_df.collect()
    assert all(
        0 <= row.estimate < np.inf
        and row.accrual == (row.billed is None) * row.estimate
        for row in rows
    )

    is_target_charge = col("jo_cx_serial").isin([row.cx_serial for row in rows])
    filtered_tables = with_transformed_table(
        spark, odd_source, "account_journal", lambda df: df.where(~is_target_charge)
    )
    unbilled_df = unbilled_revenue_accrual(spark, filtered_tables)
    assert collect_sorted_rows(
        unbilled_df, "cx_serial", "accrual"
    ) == collect_sorted_rows(accruals_df, "cx_serial", "estimate")


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_credit_risk_meets_auc_threshold(spark, scale):
    invoices = spark_to_pandas(invoice_credit_risk(spark, data_folder(scale)))
    num_positives = invoices.credited.sum()
    num_negatives = (~invoices.credited).sum()
    concordant_pairs = (
        invoices.risk.rank()[invoices.credited].sum()
        - num_positives * (num_positives + 1) / 2
    )
    assert concordant_pairs / (num_positives * num_negatives) >= 0.7


def test_credit_risk_scores_all_invoices_without_target_leakage(spark, odd_source):
    scored_df = invoice_credit_risk(spark, odd_source)
    labels_sql = """
        SELECT at_serial, EXISTS (
            FROM account_transact c WHERE c.at_kind = 'CREDIT' AND c.at_parent_serial = i.at_serial
                AND c.at_created::DATE - i.at_created::DATE BETWEEN 0 AND 30
        ) AS credited
        FROM account_transact i JOIN case_event ON ce_serial = at_source_key
        WHERE at_kind = 'INVOICE' AND at_created::DATE BETWEEN '2024-10-01' AND '2025-02-13'"""
    assert_matches_sql(scored_df.drop("risk"), labels_sql, odd_source)
    assert all(0 <= row.risk <= 1 for row in scored_df.collect())

    cutoff_filter = "at_kind <> 'CREDIT' OR at_created < '2024-10-01'"
    rescored_df = invoice_credit_risk(
        spark,
        with_transformed_table(
            spark, odd_source, "account_transact", lambda df: df.where(cutoff_filter)
        ),
    )
    assert collect_sorted_rows(rescored_df, "at_serial", "risk") == collect_sorted_rows(
        scored_df, "at_serial", "risk"
    )


def test_outlook_reconciles_across_levels(spark, odd_source):
    outlook = spark_to_pandas(year_end_outlook(spark, odd_source))
    amount_cols = [*REVENUE_COMPONENTS, "expected", "budget_revenue"]
    services, clinics, network = (
        outlook[outlook.level == level] for level in ("service", "clinic", "network")
    )
    assert (
        services.groupby("clinic_key")[amount_cols]
        .sum()
        .equals(clinics.set_index("clinic_key")[amount_cols].sort_index())
    )
    assert clinics[amount_cols].sum().equals(network[amount_cols].sum())
    assert (outlook[REVENUE_COMPONENTS].sum(axis=1) == outlook.expected).all()
    assert (
        (outlook.low <= outlook.expected) & (outlook.expected <= outlook.high)
    ).all()
    assert (outlook.low >= outlook.posted).all()
    assert outlook.budget_chance.between(0, 1).equals(outlook.budget_revenue > 0)


def test_outlook_backtest_is_accurate_and_calibrated(spark):
    source = data_folder("sf0.1")
    actuals = sql_to_pandas(
        f"""SELECT clinic_key, modality_key, sum(revenue) AS actual FROM {SERVICE_LINES}
            WHERE financial_year = 2024 GROUP BY ROLLUP (clinic_key, modality_key)""",
        source,
    )
    tables = merge_sources(
        open_tables(spark, source),
        {"budget": spark.read.parquet(f"{source}/budget_archive.parquet")},
    )
    outlook = spark_to_pandas(year_end_outlook(spark, tables, as_of=date(2024, 3, 15)))
    outlook = outlook.merge(actuals, how="left").fillna({"actual": 0})
    outlook.loc[(outlook.level == "service") & (outlook.posted <= 10_000), "level"] = (
        "small service"
    )
    coverage = (
        ((outlook.low <= outlook.actual) & (outlook.actual <= outlook.high))
        .groupby(outlook.level)
        .mean()
    )
    network = outlook[outlook.level == "network"].iloc[0]
    assert float(network.expected) == pytest.approx(float(network.actual), rel=0.03)
    assert coverage["network"] == 1
    assert 0.7 <= coverage["clinic"] <= 0.95
    assert 0.7 <= coverage["service"] <= 0.95
    assert 0.7 <= coverage["small service"] <= 0.95

    budgeted = outlook.dropna(subset="budget_chance")
    met_budget = (budgeted.actual >= budgeted.budget_revenue).astype(float)
    assert ((budgeted.budget_chance - met_budget) ** 2).mean() < 0.6 * met_budget.var()
    assert budgeted.budget_chance.mean() == pytest.approx(met_budget.mean(), abs=0.1)


def test_outlook_forecasts_paused_service(spark, tmp_path):
    days = [date(2025, 3, 15) - timedelta(days=days_ago) for days_ago in range(400)]
    visits = list(
        enumerate(
            [(day, "OPEN") for day in days] + [(day, "PAUSED") for day in days[90:]]
        )
    )
    source = write_source(
        tmp_path,
        exams=[(1, "US")],
        case_event=[(serial, *visit) for serial, visit in visits],
        case_procedure=[(serial, serial, 1, 1) for serial, _ in visits],
        account_transact=[(serial, serial) for serial, _ in visits],
        account_journal=[
            (serial, serial, None, 1, 100, day) for serial, (day, _) in visits
        ],
    )
    unbooked = dict(
        collect_sorted_rows(
            year_end_outlook(spark, source).where("level = 'service'"),
            "clinic_key",
            "unbooked",
        )
    )
    assert 0 < unbooked["PAUSED"] < unbooked["OPEN"] / 2


def test_nowcast_handles_long_billing_lags(spark, tmp_path):
    source = write_source(
        tmp_path,
        exams=[(1, "US")],
        case_event=[
            (1, "2023-01-01", "A"),
            (2, "2025-03-10", "A"),
            (3, "2024-11-01", "A"),
        ],
        account_transact=[(1, 1), (2, 2), (3, 3)],
        account_journal=[
            (1, 1, None, 1, 30, "2023-01-01"),
            (2, 1, None, 1, 30, "2023-05-06"),
            (3, 1, None, 1, 20, "2023-12-01"),
            (4, 2, None, 1, 10, "2025-03-10"),
            (5, 3, None, 1, 20, "2024-11-01"),
        ],
    )
    assert collect_sorted_rows(
        late_revenue_nowcast(spark, source, days=150),
        "date",
        "completion",
        "expected_revenue",
    ) == [
        ("2024-11-01", 0.8, 25),
        ("2025-03-10", 0.5, 20),
    ]


def test_variance_driver_search_detects_injected_price_and_volume_drops(
    spark, tmp_path
):
    visits = list(
        enumerate(product((2023, 2024), range(8, 12), range(1, 8), "ABCDE", (1, 2)))
    )
    quantity = {
        serial: 1 if (year, month, site) == (2024, 9, "D") else 2
        for serial, (year, month, _, site, _) in visits
    }
    price = {
        serial: 60 if (year, site, exam) == (2024, "B", 2) else 100
        for serial, (year, _, _, site, exam) in visits
    }
    source = write_source(
        tmp_path,
        exams=[(1, "US"), (2, "CT")],
        case_event=[(serial, date(*visit[:3]), visit[3]) for serial, visit in visits],
        case_procedure=[
            (serial, serial, visit[4], quantity[serial]) for serial, visit in visits
        ],
        account_transact=[(serial, serial) for serial, _ in visits],
        account_journal=[
            (serial, serial, None, visit[4], quantity[serial] * price[serial])
            for serial, visit in visits
        ],
    )
    drivers_df = variance_driver_search(spark, source).where(
        "comparison = 'prior_year'"
    )
    assert collect_sorted_rows(
        drivers_df,
        "rank",
        "clinic_key",
        "modality_key",
        "month",
        "gap",
        "volume_effect",
        "price_effect",
    ) == [
        (1, "B", "CT", None, -2240, 0, -2240),
        (2, "D", None, "2024-09-01", -1400, -1400, 0),
        (3, None, None, None, 0, 0, 0),
    ]


def test_variance_driver_search_matches_exhaustive_search(spark, odd_source):
    all_cells = sql_to_pandas(
        f"""SELECT comparison, clinic_key, modality_key, ex_serial, strftime(date, '%a') AS weekday,
                date_trunc('month', shown)::DATE AS month,
                sum(ifnull(revenue, 0))::DOUBLE AS revenue, sum(ifnull(baseline, 0))::DOUBLE AS baseline
            FROM (
                SELECT *, date AS shown, 'prior_year' AS comparison FROM {SERVICE_LINES}
                UNION ALL BY NAME
                SELECT * RENAME (revenue AS baseline), date + INTERVAL 1 YEAR AS shown, 'prior_year' AS comparison
                FROM {SERVICE_LINES} WHERE date <> '2024-02-29'
                UNION ALL BY NAME
                SELECT * EXCLUDE (ex_serial), date AS shown, 'budget' AS comparison FROM {SERVICE_LINES}
                UNION ALL BY NAME
                SELECT *, budget_revenue AS baseline, date AS shown, 'budget' AS comparison FROM {BUDGET}
            ) WHERE shown BETWEEN '2024-07-01' AND '2025-03-15' GROUP BY 1, 2, 3, 4, 5, 6""",
        odd_source,
    ).assign(
        gap=lambda df: df.revenue - df.baseline,
        weight=lambda df: df.revenue.abs() + df.baseline.abs(),
    )

    def compute_gain(subtotals, totals):
        excess = np.sign(totals.gap) * (
            subtotals.gap - totals.gap * subtotals.weight / totals.weight
        )
        return excess[totals.weight - subtotals.weight > 0.001]

    result = spark_to_pandas(variance_driver_search(spark, odd_source, length=3))
    for comparison, cells in all_cells.groupby("comparison"):
        segments = result[result.comparison == comparison]
        *drivers, remainder = np.sign(cells.gap.sum()) * segments.gap.astype(float)
        assert list(segments["rank"]) == list(range(1, len(segments) + 1))
        assert min(drivers) > 0 and (len(drivers) == 3 or remainder <= 0)
        assert (segments.volume_effect + segments.price_effect == segments.gap).all()
        for _, segment in segments.iterrows():
            filters = segment[DIMENSIONS].dropna()
            in_segment = (cells[filters.index] == filters).all(axis=1)
            assert float(segment.gap) == pytest.approx(cells.gap[in_segment].sum())
            if len(filters):
                measures = cells[["gap", "weight"]]
                grouping_sets = (
                    list(keys)
                    for depth in (1, 2, 3)
                    for keys in combinations(DIMENSIONS, depth)
                )
                gains = pd.concat(
                    compute_gain(
                        cells.groupby(keys)[measures.columns].sum(), measures.sum()
                    )
                    for keys in grouping_sets
                )
                assert compute_gain(measures.groupby(in_segment).sum(), measures.sum())[
                    True
                ] == pytest.approx(gains.max())
            cells = cells[~in_segment]
        assert cells.empty
