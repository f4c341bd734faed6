"""Exam volume forecasting.

Small services have too few exams to estimate their own seasonality. Weekday and holiday effects
are therefore fitted on the whole network, then scaled by each service's recent level.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    datediff,
    greatest,
    lit,
    weekday,
    when,
)

from periodgrid.functions.numbers import safe_divide, deterministic_sum
from periodgrid.operators.aggregates import sum_by
from periodgrid.operators.columns import fill_zero
from periodgrid.operators.factors import credibility_weighted_ratio, fit_rates
from periodgrid.operators.grid import build_date_range, cross_join_date_range
from periodgrid.operators.joins import flag_members
from periodgrid.operators.prior_year import add_prior_measures
from periodgrid.periods import DAYS_IN_52_WEEKS, Period, last_n_days
from periodgrid.plans.activity import CLINIC_KEYS, SERVICE_KEYS, SERVICE_DAY_KEYS
from periodgrid.plans.calendar import get_holiday_dates
from periodgrid.plans.figures import get_exam_measures
from periodgrid.sources.tables import Source, open_tables
from periodgrid.storage import materialize

LEVEL_HALF_LIFE_DAYS = 35
# Number of exams at which a group's own data has the same weight as the prior.
NETWORK_CREDIBILITY = 1
CLINIC_CREDIBILITY = 30


def estimate_network_pattern(
    daily_exams: DataFrame,
    holidays: DataFrame,
    training_period: Period,
    output_period: Period,
) -> DataFrame:
    """Fit weekday and holiday effects and predict ``typical`` network exams for each date in ``output_period``."""
    network_daily = materialize(
        flag_members(
            build_date_range(daily_exams.sparkSession, output_period),
            holidays,
            "is_holiday",
        )
        .join(sum_by(daily_exams, ["date"], ["exams"]), "date", "left")
        .withColumn("weekday", weekday("date"))
    )
    training_data = network_daily.filter(training_period.contains()).withColumn(
        "days", lit(1)
    )
    model = fit_rates(
        training_data,
        "exams",
        "days",
        [["is_holiday"], ["weekday"]],
        NETWORK_CREDIBILITY,
    )
    return materialize(
        model.predict(network_daily, "typical").select("date", "typical")
    )


def estimate_service_levels(
    daily_exams: DataFrame, network_pattern: DataFrame, training_period: Period
) -> DataFrame:
    """Estimate ``level``, the exponentially weighted share of the network pattern, per service active in ``training_period``."""
    weight = F.pow(
        0.5, datediff(lit(training_period.last), "date") / LEVEL_HALF_LIFE_DAYS
    )
    weighted_network_exams = (
        network_pattern.filter(training_period.contains())
        .select(deterministic_sum(weight * col("typical")))
        .scalar()
    )
    weighted_exams = deterministic_sum(weight * col("exams"))
    service_totals = (
        daily_exams.filter(training_period.contains())
        .groupBy(*SERVICE_KEYS)
        .agg(weighted_exams.alias("recent"))
    )
    return service_totals.select(
        *SERVICE_KEYS,
        greatest(safe_divide("recent", weighted_network_exams), lit(0.0)).alias(
            "level"
        ),
    )


def _estimate_weekday_factors(training_data: DataFrame) -> DataFrame:
    """Estimate seven ``weekday_factors`` per clinic, relative to the network's weekday distribution."""
    total = F.sum("exams")
    weekday_totals = [
        F.sum(when(weekday("date") == day, col("exams"))) for day in range(7)
    ]
    network_shares = training_data.select(
        array(*(safe_divide(exams, total) for exams in weekday_totals))
    ).first()[0]
    factors = (
        credibility_weighted_ratio(exams, total * (share or 0.0), CLINIC_CREDIBILITY)
        for exams, share in zip(weekday_totals, network_shares, strict=True)
    )
    return training_data.groupBy(*CLINIC_KEYS).agg(
        array(*factors).alias("weekday_factors")
    )


def exam_volume_forecast(
    spark: SparkSession,
    source: Source,
    learn_through: date = date(2025, 2, 15),
    days: int = 28,
) -> DataFrame:
    """Forecast daily exams per service, alongside actuals and a baseline from 52 weeks earlier."""
    tables = open_tables(spark, source)
    training_period = last_n_days(learn_through, DAYS_IN_52_WEEKS)
    horizon = last_n_days(learn_through + timedelta(days=days), days)
    daily_exams = materialize(
        sum_by(
            get_exam_measures(tables, SERVICE_KEYS, training_period.spanning(horizon)),
            SERVICE_DAY_KEYS,
            ["exams"],
        )
    )
    training_data = daily_exams.filter(training_period.contains())
    network_pattern = estimate_network_pattern(
        training_data,
        get_holiday_dates(tables),
        training_period,
        training_period.spanning(horizon),
    )
    services = estimate_service_levels(
        training_data, network_pattern, training_period
    ).join(_estimate_weekday_factors(training_data), CLINIC_KEYS)

    actuals_with_prior = add_prior_measures(
        daily_exams, ["exams"], col("date") + DAYS_IN_52_WEEKS
    ).filter(horizon.contains())
    forecast = col("level") * col("typical") * col("weekday_factors")[weekday("date")]
    return (
        cross_join_date_range(services, horizon)
        .join(broadcast(network_pattern), "date")
        .withColumn("forecast", forecast)
        .join(
            sum_by(actuals_with_prior, SERVICE_DAY_KEYS, ["exams", "exams_prior"]),
            SERVICE_DAY_KEYS,
            "left",
        )
        .transform(fill_zero, ["exams", "exams_prior"])
        .select(
            *SERVICE_DAY_KEYS, "exams", col("exams_prior").alias("baseline"), "forecast"
        )
    )
