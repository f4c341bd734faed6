"""Draft next year's daily budget from the latest 52 weeks of actuals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    month,
    weekday,
    when,
    zeroifnull,
)

from periodgrid.functions.numbers import safe_divide
from periodgrid.operators.aggregates import sum_by
from periodgrid.operators.columns import union_by_name
from periodgrid.operators.grid import build_date_range, cross_join_date_range
from periodgrid.operators.joins import flag_members
from periodgrid.periods import DEFAULT_AS_OF, financial_year_of, last_complete_weeks
from periodgrid.plans.activity import (
    ACTUAL_MEASURES,
    BUDGET_KEYS,
    BUDGET_MEASURES,
    SERVICE_KEYS,
    SERVICE_DAY_KEYS,
    clinic_list,
    modality_list,
)
from periodgrid.plans.calendar import get_holiday_dates
from periodgrid.plans.figures import get_activity_measures
from periodgrid.sources.tables import Source, Tables, open_tables
from periodgrid.storage import materialize, create_scratch_path, store

DAY_TYPE_KEYS = ["month", "weekday"]


def next_year_budget_draft(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    year: int = 2026,
    growth: float = 1.03,
    price_rise: float = 1.04,
) -> DataFrame:
    """Draft the budget for the financial year ending in ``year``, for each active service in the lookup tables.

    Daily exams are the service's mean for that weekday, multiplied by the network's monthly seasonality factor
    and by ``growth``; holidays are set to zero. The draft overwrites the ``budget`` table in
    ``<target>/draft_<year>``, with revenue rounded to cents, so that the snapshot can read it.
    """
    tables = open_tables(spark, source)
    base_period = last_complete_weeks(as_of, 52)
    holidays = get_holiday_dates(tables)
    base_days = _with_day_type(
        build_date_range(spark, base_period).join(holidays, "date", "left_anti")
    ).withColumn("days", lit(1))
    lines = _with_day_type(
        get_activity_measures(tables, SERVICE_KEYS, base_period).join(
            holidays, "date", "left_anti"
        )
    )
    history = materialize(
        sum_by(lines, [*SERVICE_KEYS, *DAY_TYPE_KEYS], ACTUAL_MEASURES)
    )
    services = materialize(_get_active_services(history, tables))

    active_history = history.join(services, SERVICE_KEYS, "left_semi")
    monthly_totals = materialize(
        sum_by(union_by_name(active_history, base_days), ["month"], ["exams", "days"])
    )
    mean_daily_exams = monthly_totals.select(
        safe_divide(F.sum("exams"), F.sum("days"))
    ).scalar()
    budget_period = financial_year_of(date(year, 1, 1))
    weight = zeroifnull(
        when(~col("is_holiday"), coalesce("factor", lit(1.0)) * growth / col("days"))
    )
    daily_weights = (
        _with_day_type(
            flag_members(build_date_range(spark, budget_period), holidays, "is_holiday")
        )
        .join(
            monthly_totals.select(
                "month",
                safe_divide(safe_divide("exams", "days"), mean_daily_exams).alias(
                    "factor"
                ),
            ),
            "month",
            "left",
        )
        .join(sum_by(base_days, ["weekday"], ["days"]), "weekday", "left")
        .select("date", "weekday", weight.alias("weight"))
    )
    draft = (
        cross_join_date_range(services, budget_period)
        .join(broadcast(materialize(daily_weights)), "date")
        .withColumn(
            "budget_exams", col("exams_by_weekday")[col("weekday")] * col("weight")
        )
        .withColumn(
            "budget_revenue",
            col("budget_exams") * safe_divide("revenue", "exams") * price_rise,
        )
    )
    amount_exprs = (
        "budget_exams AS budget_exams_amount",
        "CAST(budget_revenue AS DECIMAL(18, 2)) AS budget_revenue_amount",
    )
    output_dir = f"{target or create_scratch_path(spark, 'draft')}/draft_{year}"
    store(draft.selectExpr(*BUDGET_KEYS, *amount_exprs), output_dir, "budget.parquet")
    return draft.select(*SERVICE_DAY_KEYS, "clinic", "modality", *BUDGET_MEASURES)


def _with_day_type(df: DataFrame) -> DataFrame:
    return df.withColumns({"month": month("date"), "weekday": weekday("date")})


def _get_active_services(history: DataFrame, tables: Tables) -> DataFrame:
    """Return services in the lookup tables with positive exams and revenue, using the minimum name per code."""
    exams_by_weekday = array(
        *(
            F.sum(when(col("weekday") == day, col("exams")).otherwise(0))
            for day in range(7)
        )
    )
    services = sum_by(
        history,
        SERVICE_KEYS,
        ACTUAL_MEASURES,
        exams_by_weekday.alias("exams_by_weekday"),
    )
    for lookup in (clinic_list(tables), modality_list(tables)):
        key_col, name_col = lookup.columns
        services = services.join(
            lookup.dropna().groupBy(key_col).agg(F.min(name_col).alias(name_col)),
            key_col,
        )
    return services.filter("exams > 0 AND revenue > 0")
