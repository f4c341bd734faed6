"""Revenue forecast for the end of the financial year."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    coalesce,
    col,
    greatest,
    least,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from periodgrid.functions.dates import to_local_date
from periodgrid.functions.numbers import (
    to_double,
    to_money,
    normal_cdf,
    safe_divide,
    deterministic_sum,
)
from periodgrid.models.accruals import (
    SETTLED_DAYS,
    aggregate_by_lag,
    aggregate_revenue_by_lag,
    with_completion_factor,
)
from periodgrid.models.forecast import estimate_network_pattern, estimate_service_levels
from periodgrid.operators.aggregates import sum_by
from periodgrid.operators.columns import union_by_name
from periodgrid.operators.factors import credibility_weighted_ratio, fit_rates
from periodgrid.periods import (
    DAYS_IN_52_WEEKS,
    DEFAULT_AS_OF,
    ONE_DAY,
    Period,
    financial_year_of,
    last_n_days,
)
from periodgrid.plans.activity import (
    CLINIC_KEYS,
    MODALITY_KEYS,
    SERVICE_KEYS,
    SERVICE_DAY_KEYS,
    get_budget_lines,
    get_exam_lines,
)
from periodgrid.plans.calendar import get_holiday_dates
from periodgrid.sources.tables import Source, Tables, open_tables
from periodgrid.storage import materialize

# Components that sum to expected revenue.
REVENUE_COMPONENTS = ["posted", "late_billing", "booked", "unbooked"]
# Revenue and exam count at which a service's own price and prior-year seasonality, respectively, get 50% weight.
PRICE_CREDIBILITY = 2000
SEASON_CREDIBILITY = 200
# Overdispersion relative to a Poisson count, because exams arrive in batches and vary in price.
DISPERSION = 2.5
# Z-score for an 80% prediction interval (10% in each tail).
INTERVAL_Z_SCORE = 1.2816


def year_end_outlook(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    clinic_drift: float = 0.15,
    network_drift: float = 0.05,
) -> DataFrame:
    """Forecast year-end revenue by service, clinic and network, with an 80% interval and the probability of meeting budget.

    Expected revenue is the sum of ``posted`` revenue, ``late_billing`` for completed exams, ``booked``
    exams and forecast ``unbooked`` activity, and rolls up exactly between levels. Intervals are relatively
    narrower at higher levels because independent variation averages out. The drift parameters, given as
    fractions of future revenue, model variation shared by all services in a clinic or in the network.

    Remaining revenue follows a gamma distribution, so intervals for small services are skewed and no interval
    extends below posted revenue. Credits that exceed all future charges are not modelled.
    """
    services = materialize(_compute_service_outlook(open_tables(spark, source), as_of))
    future_revenue = to_double(col("booked") + col("unbooked"))

    def add_drift_variance(df: DataFrame, drift: float) -> DataFrame:
        return df.withColumn(
            "variance", col("variance") + F.pow(future_revenue * drift, 2)
        )

    measures = [*REVENUE_COMPONENTS, "budget_revenue", "variance"]
    clinics = add_drift_variance(sum_by(services, CLINIC_KEYS, measures), clinic_drift)
    rollup = union_by_name(
        add_drift_variance(services, clinic_drift).withColumn("level", lit("service")),
        clinics.withColumn("level", lit("clinic")),
        sum_by(clinics, [], measures).withColumn("level", lit("network")),
    )
    outlook = add_drift_variance(rollup, network_drift)

    expected = to_money(sum(map(col, REVENUE_COMPONENTS)))
    posted = col("posted")
    variance = col("variance")
    outlook = outlook.withColumn("to_come", to_double(expected - posted))
    lower_bound = _gamma_quantile(col("to_come"), variance, -INTERVAL_Z_SCORE)
    # As in the exact Poisson interval, a service's upper bound allows for one more exam than was observed.
    exam_price = zeroifnull("price")
    upper_bound = _gamma_quantile(
        col("to_come") + exam_price,
        variance + exam_price * exam_price,
        INTERVAL_Z_SCORE,
    )
    budget_probability = _gamma_tail_probability(
        col("to_come"), variance, to_double(col("budget_revenue") - posted)
    )
    return outlook.select(
        "level",
        *SERVICE_KEYS,
        *REVENUE_COMPONENTS,
        expected.alias("expected"),
        least(to_money(posted + to_money(lower_bound)), expected).alias("low"),
        greatest(to_money(posted + to_money(upper_bound)), expected).alias("high"),
        "budget_revenue",
        when(col("budget_revenue") > 0, budget_probability).alias("budget_chance"),
    )


def _gamma_quantile(mean: Column, variance: Column, z_score: float) -> Column:
    """Approximate the gamma quantile at ``z_score`` using the Wilson-Hilferty (1931) cube root transformation."""
    sigma = safe_divide(sqrt(variance), 3 * mean)
    return mean * F.pow(greatest(1 - sigma * sigma + z_score * sigma, lit(0.0)), 3)


def _gamma_tail_probability(
    mean: Column, variance: Column, threshold: Column
) -> Column:
    """Approximate the probability that a gamma variable is at least ``threshold``."""
    sigma = safe_divide(sqrt(variance), 3 * mean)
    z_score = safe_divide(1 - sigma * sigma - cbrt(safe_divide(threshold, mean)), sigma)
    return when(threshold <= 0, 1.0).otherwise(
        coalesce(normal_cdf(z_score), (mean >= threshold).cast("double"))
    )


def _compute_service_outlook(tables: Tables, as_of: date) -> DataFrame:
    """Compute each service's revenue components and variance before drift, using only data recorded through ``as_of``."""
    year = financial_year_of(as_of)
    elapsed_period = Period(year.first, as_of)
    remaining_period = Period(as_of + ONE_DAY, year.last)
    full_period = last_n_days(as_of, 2 * DAYS_IN_52_WEEKS).spanning(year)
    daily_exams = materialize(_estimate_daily_exams(tables, elapsed_period, year.last))
    revenue_by_lag = materialize(aggregate_revenue_by_lag(tables, as_of))

    in_settled_period = last_n_days(
        as_of - timedelta(days=SETTLED_DAYS), DAYS_IN_52_WEEKS
    ).contains()
    exams, revenue = col("exams"), col("revenue")
    observed_measures = {
        "posted": when(elapsed_period.contains(), revenue),
        "unbilled_exams": when(
            elapsed_period.contains(), exams * (1 - col("completion"))
        ),
        "booked_exams": when(remaining_period.contains(), exams),
        "settled_exams": when(in_settled_period, exams),
        "settled_revenue": when(in_settled_period, revenue),
    }
    lines = union_by_name(
        union_by_name(
            with_completion_factor(daily_exams, revenue_by_lag, elapsed_period),
            revenue_by_lag,
        )
        .filter(year.contains() | in_settled_period)
        .withColumns(observed_measures),
        _forecast_remaining_work(
            daily_exams, revenue_by_lag, get_holiday_dates(tables), as_of, full_period
        ),
        get_budget_lines(tables, SERVICE_KEYS, year),
    )
    forecast_measures = ["remaining_exams", "fees", "fee_squares"]
    totals = materialize(
        sum_by(
            lines,
            SERVICE_KEYS,
            [*observed_measures, *forecast_measures, "budget_revenue"],
        )
    )
    price_model = fit_rates(
        totals,
        "settled_revenue",
        "settled_exams",
        [MODALITY_KEYS, SERVICE_KEYS],
        PRICE_CREDIBILITY,
    )

    price = col("price")
    unbooked_exams = greatest(col("remaining_exams") - col("booked_exams"), lit(0.0))
    exam_count_variance = (
        F.abs("unbilled_exams") + F.abs("booked_exams") + 2 * unbooked_exams
    )
    return price_model.predict(totals, "price").select(
        *SERVICE_KEYS,
        "posted",
        to_money(price * greatest("unbilled_exams", lit(0))).alias("late_billing"),
        to_money(price * greatest("booked_exams", lit(0))).alias("booked"),
        to_money(price * unbooked_exams + col("fees")).alias("unbooked"),
        "budget_revenue",
        "price",
        # Unbooked variance is doubled for estimation error: the level is fitted on about as many days as are forecast.
        (
            DISPERSION * price * price * exam_count_variance + 2 * col("fee_squares")
        ).alias("variance"),
    )


def _estimate_daily_exams(
    tables: Tables, elapsed_period: Period, end_date: date
) -> DataFrame:
    """Return daily exams recorded by the end of ``elapsed_period``, adjusting dates in that period for data entry lag."""
    recorded_date = coalesce(to_local_date("recorded_at"), "date")
    recorded_lines = get_exam_lines(tables, SERVICE_KEYS, Period(last=end_date)).filter(
        recorded_date <= elapsed_period.last
    )
    exams_by_lag = materialize(aggregate_by_lag(recorded_lines, "exams", recorded_date))
    daily_exams = with_completion_factor(
        sum_by(exams_by_lag, SERVICE_DAY_KEYS, ["exams"]),
        exams_by_lag,
        elapsed_period,
        "exams",
        "keyed_share",
    )
    return daily_exams.select(
        *SERVICE_DAY_KEYS,
        (col("exams") / coalesce("keyed_share", lit(1.0))).alias("exams"),
    )


def _forecast_remaining_work(
    daily_exams: DataFrame,
    revenue_by_lag: DataFrame,
    holidays: DataFrame,
    as_of: date,
    full_period: Period,
) -> DataFrame:
    """Forecast each service's exams after ``as_of`` to the end of ``full_period`` from its level and prior-year seasonality.

    Revenue on days without exams, such as sundries, is projected as ``fees``, with ``fee_squares`` for its variance.
    Levels are exponentially weighted over all history, so a paused service decays gradually instead of dropping out.
    """
    pattern_training_period = last_n_days(as_of, DAYS_IN_52_WEEKS)
    remaining_period = Period(as_of + ONE_DAY, full_period.last)
    network_pattern = estimate_network_pattern(
        daily_exams, holidays, pattern_training_period, full_period
    )
    # Keep only dates with data, so dates before the first record do not bias service levels.
    observed_pattern = materialize(
        network_pattern.join(daily_exams.select("date").distinct(), "date", "left_semi")
    )

    def project_totals(
        df: DataFrame,
        training_period: Period,
        horizon: Period,
        output_col: str = "projected",
    ) -> DataFrame:
        network_total = (
            network_pattern.filter(horizon.contains())
            .select(deterministic_sum(col("typical")))
            .scalar()
        )
        return estimate_service_levels(df, observed_pattern, training_period).select(
            *SERVICE_KEYS, (col("level") * network_total).alias(output_col)
        )

    # The seasonal factor is the actual-to-projected ratio from a backtest 52 weeks earlier, over the services that existed then.
    backtest_training_period = Period(last=as_of - timedelta(weeks=52))
    backtest_horizon = remaining_period.weeks_earlier(52)
    backtest_actuals = sum_by(
        daily_exams.filter(backtest_horizon.contains()), SERVICE_KEYS, ["exams"]
    )
    backtest = project_totals(
        daily_exams, backtest_training_period, backtest_horizon
    ).join(backtest_actuals, SERVICE_KEYS, "left")
    seasonal_factor = credibility_weighted_ratio(
        F.sum("exams"), deterministic_sum(col("projected")), SEASON_CREDIBILITY
    )
    seasonal_forecast = col("projected") * backtest.select(seasonal_factor).first()[0]
    history_period = Period(last=as_of)
    fees = materialize(
        sum_by(revenue_by_lag, SERVICE_DAY_KEYS, ["revenue"]).join(
            daily_exams, SERVICE_DAY_KEYS, "left_anti"
        )
    )
    return union_by_name(
        project_totals(daily_exams, history_period, remaining_period).select(
            *SERVICE_KEYS, seasonal_forecast.alias("remaining_exams")
        ),
        project_totals(
            fees.withColumn("exams", to_double("revenue")),
            history_period,
            remaining_period,
            "fees",
        ),
        project_totals(
            fees.withColumn("exams", F.pow("revenue", 2)),
            history_period,
            remaining_period,
            "fee_squares",
        ),
    )
