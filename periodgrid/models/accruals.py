"""Revenue accrual estimates and invoice credit risk scoring."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    exists,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    when,
)

from periodgrid.functions.dates import to_local_date
from periodgrid.functions.labels import first_matching_label
from periodgrid.functions.numbers import to_double, to_money, safe_divide
from periodgrid.operators.aggregates import sum_by
from periodgrid.operators.factors import credibility_weighted_ratio, fit_rates
from periodgrid.operators.medians import find_middle_values
from periodgrid.operators.series import add_cumulative_total
from periodgrid.periods import (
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
    cases,
    get_exam_catalogue,
    get_exam_lines,
    procedures,
    get_revenue_lines,
)
from periodgrid.sources.tables import Source, Tables, open_tables
from periodgrid.storage import materialize

# Minimum age in days for a service date to count as settled and be used to estimate billing lag.
SETTLED_DAYS = 120
# Number of observations at which a group's own data has the same weight as the network prior.
CREDIBILITY = 5


def aggregate_by_lag(
    lines: DataFrame, measure: str, recorded_date: Column
) -> DataFrame:
    """Sum ``measure`` by service day and ``lag``, the days from service date to ``recorded_date``."""
    lag = greatest(datediff(recorded_date, "date"), lit(0))
    return sum_by(lines, [*SERVICE_DAY_KEYS, lag.alias("lag")], [measure])


def aggregate_revenue_by_lag(tables: Tables, as_of: date) -> DataFrame:
    """Sum revenue posted on or before ``as_of`` by service day and posting ``lag`` in days."""
    posted_date = to_local_date("recorded_at")
    return aggregate_by_lag(
        get_revenue_lines(tables, SERVICE_KEYS, Period(last=as_of)).filter(
            posted_date <= as_of
        ),
        "revenue",
        posted_date,
    )


def with_completion_factor(
    df: DataFrame,
    totals_by_lag: DataFrame,
    recent_period: Period,
    measure: str = "revenue",
    output_col: str = "completion",
) -> DataFrame:
    """Add a completion factor for ``recent_period``: the modality's share of settled ``measure`` recorded by the same lag."""
    settled_period = Period(last=recent_period.last - timedelta(days=SETTLED_DAYS))
    # Lags longer than the recent period only affect the final total, so group them into one bucket.
    max_lag = lit(recent_period.day_count)
    settled_totals = sum_by(
        totals_by_lag.filter(settled_period.contains()),
        [*MODALITY_KEYS, least("lag", max_lag).alias("lag")],
        [measure],
    )
    final_total = F.sum(measure).over(Window.partitionBy(*MODALITY_KEYS))
    completion_curve = add_cumulative_total(
        settled_totals, MODALITY_KEYS, "lag", measure, first=lit(0), last=max_lag
    ).select(
        *MODALITY_KEYS,
        (lit(recent_period.last) - col("lag")).alias("date"),
        when(col("cumulative") > 0, safe_divide("cumulative", final_total)).alias(
            output_col
        ),
    )
    return df.join(
        completion_curve.filter(recent_period.contains()),
        ["date", *MODALITY_KEYS],
        "left",
    )


def late_revenue_nowcast(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, days: int = 60
) -> DataFrame:
    """Estimate final revenue for the last ``days`` days by dividing posted revenue by its completion factor."""
    revenue_by_lag = materialize(
        aggregate_revenue_by_lag(open_tables(spark, source), as_of)
    )
    recent_period = last_n_days(as_of, days)
    posted_revenue = sum_by(
        revenue_by_lag.filter(recent_period.contains()), SERVICE_DAY_KEYS, ["revenue"]
    )
    expected_revenue = safe_divide("revenue", "completion").alias("expected_revenue")
    return with_completion_factor(posted_revenue, revenue_by_lag, recent_period).select(
        *SERVICE_DAY_KEYS, "revenue", "completion", expected_revenue
    )


def unbilled_revenue_accrual(
    spark: SparkSession, source: Source, since: date = date(2025, 1, 1)
) -> DataFrame:
    """Estimate revenue for each procedure on or after ``since`` and accrue it for unbilled procedures.

    The estimate is quantity times the exam's median fee times the clinic's price level. Fees and price levels
    are fitted on earlier procedures, using medians for robustness to credits and data entry errors.
    """
    tables = open_tables(spark, source)
    procedure_billing = materialize(_get_billed_procedures(tables))
    unit_fee = to_money(col("billed") / col("exams"))
    history = procedure_billing.filter(
        (col("date") < since) & isnotnull("billed")
    ).withColumn("unit_fee", unit_fee)
    fees = materialize(_estimate_fee_schedule(history, get_exam_catalogue(tables)))
    # Fees are revised every financial year, so estimate price levels from the latest year only.
    price_levels = _estimate_price_levels(
        history.filter(financial_year_of(since - ONE_DAY).contains()), fees
    )

    estimate = col("exams") * to_double("fee") * coalesce("price_level", lit(1.0))
    return (
        procedure_billing.filter(col("date") >= since)
        .join(fees, "ex_serial")
        .join(price_levels, CLINIC_KEYS, "left")
        .select("cx_serial", "billed", greatest(estimate, lit(0.0)).alias("estimate"))
        .withColumn("accrual", when(isnull("billed"), col("estimate")).otherwise(0.0))
    )


def _get_billed_procedures(tables: Tables) -> DataFrame:
    """Return dated procedures with a positive quantity and their ``billed`` journal total (null if unbilled)."""
    charges = (
        tables["account_journal"]
        .groupBy(col("jo_cx_serial").alias("cx_serial"))
        .agg(F.sum("jo_amount").alias("billed"))
    )
    exam_lines = (
        get_exam_lines(tables, [])
        .filter("exams > 0")
        .select("cx_serial", "ex_serial", *CLINIC_KEYS, "date", "exams")
    )
    return exam_lines.join(charges, "cx_serial", "left")


def _estimate_price_levels(history: DataFrame, fees: DataFrame) -> DataFrame:
    """Estimate each clinic's ``price_level`` as its median markup on ``fees``, shrunk towards 1 for small samples."""
    markups = history.join(fees, "ex_serial").withColumn(
        "markup", safe_divide("unit_fee", "fee")
    )
    price_level = credibility_weighted_ratio(
        col("n") * col("lower"), col("n"), CREDIBILITY
    )
    return find_middle_values(markups, CLINIC_KEYS, "markup").select(
        *CLINIC_KEYS, price_level.alias("price_level")
    )


def _estimate_fee_schedule(history: DataFrame, exam_catalogue: DataFrame) -> DataFrame:
    """Estimate each exam's ``fee`` as its median, falling back to the modality average, then the catalogue average."""
    medians = find_middle_values(history, ["ex_serial"], "unit_fee")
    exam_fees = materialize(
        exam_catalogue.select("ex_serial", *MODALITY_KEYS).join(
            medians, "ex_serial", "left"
        )
    )
    modality_fees = exam_fees.groupBy(*MODALITY_KEYS).agg(
        avg("lower").alias("modality_fee")
    )
    fee = coalesce("lower", "modality_fee", exam_fees.select(avg("lower")).scalar())
    return exam_fees.join(modality_fees, MODALITY_KEYS, "left").select(
        "ex_serial", to_money(fee).alias("fee")
    )


def invoice_credit_risk(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    learn_before: date = date(2024, 9, 1),
    score_from: date = date(2024, 10, 1),
    within_days: int = 30,
) -> DataFrame:
    """Return each invoice's probability of being credited within ``within_days`` days and the actual outcome.

    The credit rate is modelled from the visit's main modality, the invoicing delay
    and the clinic. Only invoices whose outcome is known by ``as_of`` are scored.
    """
    tables = open_tables(spark, source)
    training_period = Period(last=learn_before - ONE_DAY)
    scoring_period = Period(score_from, as_of - timedelta(days=within_days))
    in_scope = training_period.contains("created") | scoring_period.contains("created")
    invoices = materialize(
        _build_invoice_features(tables, within_days).filter(in_scope)
    )
    features = [*MODALITY_KEYS, "delay", *CLINIC_KEYS]
    training_counts = (
        invoices.filter(training_period.contains("created"))
        .groupBy(*features)
        .agg(count("*").alias("invoices"), count_if("credited").alias("credits"))
    )
    model = fit_rates(
        materialize(training_counts),
        "credits",
        "invoices",
        [[name] for name in features],
        CREDIBILITY,
    )
    predictions = model.predict(
        invoices.filter(scoring_period.contains("created")), "rate"
    )
    return predictions.select(
        "at_serial", "credited", least("rate", lit(1.0)).alias("risk")
    )


def _build_invoice_features(tables: Tables, within_days: int) -> DataFrame:
    """Build the features known at creation time and the ``credited`` label for invoices linked to a case."""
    transactions = tables["account_transact"].withColumn(
        "created", to_local_date("at_created")
    )
    # Deduplicate credit dates so each invoice's array holds at most one entry per calendar day.
    credits = (
        transactions.filter("at_kind = 'CREDIT'")
        .groupBy(col("at_parent_serial").alias("at_serial"))
        .agg(collect_set("created").alias("credit_days"))
    )
    main_modality = (
        procedures(tables)
        .join(get_exam_catalogue(tables), "ex_serial")
        .groupBy("ce_serial")
        .agg(min_by("modality_key", "cx_serial").alias("modality_key"))
    )
    # Materialize: cases with many invoices skew the join, and Spark cannot split skewed partitions right after an aggregation.
    visits = materialize(
        cases(tables)
        .join(main_modality, "ce_serial", "left")
        .select("ce_serial", *SERVICE_DAY_KEYS)
    )
    delay_days = datediff("created", "date")
    delay_bucket = first_matching_label(
        same_day=delay_days <= 0,
        within_a_week=delay_days <= 7,
        within_a_month=delay_days <= 30,
        later=delay_days > 30,
    )
    is_credited = exists(
        "credit_days",
        lambda credit_date: datediff(credit_date, "created").between(0, within_days),
    )
    return (
        transactions.filter("at_kind = 'INVOICE'")
        .join(credits, "at_serial", "left")
        .join(visits, col("at_source_key") == col("ce_serial"))
        .select(
            "at_serial",
            "created",
            *SERVICE_KEYS,
            delay_bucket.alias("delay"),
            is_credited.eqNullSafe(True).alias("credited"),
        )
    )
