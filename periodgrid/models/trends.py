"""Trend, level shift and anomaly detection for clinic and service time series."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    struct,
    var_pop,
    when,
    zip_with,
)

from periodgrid.functions.dates import weeks_since
from periodgrid.functions.numbers import array_literal, to_double, safe_divide
from periodgrid.operators.aggregates import sum_by
from periodgrid.operators.medians import array_median, median_by
from periodgrid.operators.series import collect_series_array, cumulative_window
from periodgrid.periods import DEFAULT_AS_OF, Period, last_complete_weeks, trailing_year
from periodgrid.plans.activity import CLINIC_KEYS, SERVICE_KEYS, get_clinic_keys
from periodgrid.plans.figures import get_exam_measures, get_revenue_measures
from periodgrid.sources.tables import Source, Tables, open_tables
from periodgrid.storage import materialize

TREND_WEEKS = 52


def _build_weekly_exam_series(tables: Tables, period: Period) -> DataFrame:
    """Build a ``series`` array of weekly exam counts for each clinic with a procedure in the 52-week ``period``."""
    return collect_series_array(
        get_exam_measures(tables, CLINIC_KEYS, period),
        CLINIC_KEYS,
        weeks_since(period.first),
        "exams",
        TREND_WEEKS,
    )


def revenue_trend_fit(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Fit a least-squares trend to each service's last 52 weeks of revenue and report its R-squared.

    Weeks without revenue count as 0. The formulas account for them by count, so no zero-filled rows are generated.
    """
    period = last_complete_weeks(as_of, TREND_WEEKS)
    lines = get_revenue_measures(open_tables(spark, source), SERVICE_KEYS, period)
    weekly_revenue = sum_by(
        lines, [*SERVICE_KEYS, weeks_since(period.first).alias("week")], ["revenue"]
    )

    active_weeks = count("*")
    total = to_double(F.sum("revenue"))
    week_sum_squares = TREND_WEEKS * (TREND_WEEKS**2 - 1) / 12
    revenue_sum_squares = active_weeks * var_pop("revenue") + total * total * (
        TREND_WEEKS - active_weeks
    ) / (active_weeks * TREND_WEEKS)
    slope = (
        to_double(F.sum((2 * col("week") - (TREND_WEEKS - 1)) * col("revenue")))
        / 2
        / week_sum_squares
    )
    is_constant = (F.min("revenue") == F.max("revenue")) & (
        (active_weeks == TREND_WEEKS) | (F.max("revenue") == 0)
    )
    return weekly_revenue.groupBy(*SERVICE_KEYS).agg(
        active_weeks.cast("int").alias("active_weeks"),
        slope.alias("slope"),
        (total / TREND_WEEKS - slope * (TREND_WEEKS - 1) / 2).alias("intercept"),
        when(
            ~is_constant,
            safe_divide(slope * slope * week_sum_squares, revenue_sum_squares),
        ).alias("r_squared"),
    )


def volume_level_shifts(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, min_weeks: int = 8
) -> DataFrame:
    """Find the strongest change point in each clinic's weekly exams, with at least ``min_weeks`` on each side."""
    period = last_complete_weeks(as_of, TREND_WEEKS)
    clinic_series = _build_weekly_exam_series(open_tables(spark, source), period)
    weekly_exams = clinic_series.select(
        *CLINIC_KEYS, posexplode("series").alias("week", "exams")
    )
    running_window = cumulative_window(CLINIC_KEYS, "week")
    splits = weekly_exams.select(
        *CLINIC_KEYS,
        (col("week") + 1).alias("k"),
        F.sum("exams").over(running_window).alias("before"),
        F.sum("exams")
        .over(
            running_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        .alias("total"),
    ).filter(col("k").between(min_weeks, TREND_WEEKS - min_weeks))

    k = col("k")
    total_before = col("before")
    total = col("total")
    contrast = (TREND_WEEKS * total_before - k * total).cast("decimal(16,0)")
    size_product = k * (TREND_WEEKS - k)
    # Compare scores as decimals: six decimal places distinguish any two unequal scores and preserve exact ties.
    sort_key = struct(contrast * contrast / size_product, -k)
    shift = struct(
        (lit(period.first) + 7 * k).alias("shift_week"),
        (total_before / k).alias("mean_before"),
        ((total - total_before) / (TREND_WEEKS - k)).alias("mean_after"),
        (to_double(contrast * contrast) / (TREND_WEEKS * size_product)).alias("score"),
    )
    return (
        splits.groupBy(*CLINIC_KEYS)
        .agg(max_by(shift, sort_key).alias("shift"))
        .select(*CLINIC_KEYS, "shift.*")
    )


def daily_volume_anomalies(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    history_weeks: int = 8,
    threshold: float = 4.0,
) -> DataFrame:
    """Find days when a known clinic's exam count is an outlier against the rolling median for the same weekday.

    ``score`` is the deviation divided by ``spread``, the window's median absolute deviation (floored at 1).
    """
    tables = open_tables(spark, source)
    period = Period(trailing_year(as_of).first - timedelta(weeks=history_weeks), as_of)
    lines = get_exam_measures(tables, CLINIC_KEYS, period).withColumn(
        "weekday", datediff("date", lit(period.first)) % 7
    )
    weekday_series = collect_series_array(
        lines,
        [*CLINIC_KEYS, "weekday"],
        weeks_since(period.first),
        "exams",
        period.day_count // 7 + 1,
    )
    deviations = array(
        *(
            F.abs(col("history")[index] - col("expected"))
            for index in range(history_weeks)
        )
    )
    return (
        weekday_series.join(get_clinic_keys(tables), CLINIC_KEYS, "left_semi")
        .withColumn("week", explode(sequence(lit(history_weeks), size("series") - 1)))
        .select(
            (lit(period.first) + (7 * col("week") + col("weekday"))).alias("date"),
            *CLINIC_KEYS,
            col("series")[col("week")].alias("exams"),
            F.slice("series", col("week") - history_weeks + 1, history_weeks).alias(
                "history"
            ),
        )
        .withColumn("expected", array_median(col("history"), history_weeks))
        .withColumn(
            "spread", greatest(array_median(deviations, history_weeks), lit(1.0))
        )
        .withColumn("score", (col("exams") - col("expected")) / col("spread"))
        # Since spread >= 1, the cheap deviation check safely short-circuits the score calculation for most rows.
        .filter(
            period.contains()
            & (F.abs(col("exams") - col("expected")) > threshold)
            & (F.abs("score") > threshold)
        )
        .drop("history")
    )


def weekly_volume_decomposition(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, sweeps: int = 5
) -> DataFrame:
    """Decompose weekly exams into a clinic effect, a network-wide week effect and a residual using median polish.

    A clinic's effect is the median of its exams after subtracting the week effects, and vice versa. Only the
    52 week effects are therefore carried between iterations, and no intermediate table is rewritten.
    """
    tables = open_tables(spark, source)
    period = last_complete_weeks(as_of, TREND_WEEKS)
    zero_series = array_repeat(lit(0).cast("long"), TREND_WEEKS)
    clinic_series = materialize(
        get_clinic_keys(tables)
        .join(_build_weekly_exam_series(tables, period), CLINIC_KEYS, "left")
        .withColumn("series", coalesce("series", zero_series))
    )

    def subtract_clinic_effects(week_effects: list[float]) -> DataFrame:
        adjusted_series = zip_with(
            "series", array_literal(week_effects), lambda exams, effect: exams - effect
        )
        return (
            clinic_series.withColumn(
                "clinic_effect", array_median(adjusted_series, TREND_WEEKS)
            )
            .select(
                *CLINIC_KEYS,
                "clinic_effect",
                posexplode("series").alias("week", "exams"),
            )
            .withColumn("remainder", col("exams") - col("clinic_effect"))
        )

    previous_effects = effects = [0.0] * TREND_WEEKS
    for _ in range(sweeps):
        medians = dict(
            median_by(subtract_clinic_effects(effects), ["week"], "remainder")
            .drop("n")
            .collect()
        )
        previous_effects = effects
        effects = [medians.get(week, 0.0) for week in range(TREND_WEEKS)]
        if effects == previous_effects:
            break

    week_effect = array_literal(effects)[col("week")]
    return subtract_clinic_effects(previous_effects).select(
        *CLINIC_KEYS,
        (lit(period.first) + 7 * col("week")).alias("week_start"),
        "exams",
        "clinic_effect",
        week_effect.alias("week_effect"),
        (col("remainder") - week_effect).alias("residual"),
    )
