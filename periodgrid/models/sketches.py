"""Non-additive metrics (distinct counts and quantiles) approximated with mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from periodgrid.functions.dates import financial_year, trunc_to_month
from periodgrid.operators.aggregates import sum_by
from periodgrid.operators.series import cumulative_window
from periodgrid.plans.activity import CLINIC_KEYS, cases, get_postings
from periodgrid.sources.tables import Source, open_tables

# A sketch of 2^13 registers takes at most 8 KB and has a standard error of about 1.2%.
SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate monthly and financial year-to-date distinct patients, per clinic and overall (null clinic).

    Cases are scanned once into a HyperLogLog sketch per clinic and month. All rollups merge those sketches.
    """
    visits = cases(open_tables(spark, source)).dropna(
        subset=["date", *CLINIC_KEYS, "ce_patient"]
    )
    sketches = (
        visits.groupBy(trunc_to_month().alias("month"), *CLINIC_KEYS)
        .agg(
            count("*").alias("case_count"),
            hll_sketch_agg("ce_patient", SKETCH_BITS).alias("patients"),
        )
        .groupingSets([["month", *CLINIC_KEYS], ["month"]], "month", *CLINIC_KEYS)
        .agg(
            F.sum("case_count").alias("case_count"),
            hll_union_agg("patients").alias("patients"),
        )
    )
    fytd_sketch = hll_union_agg("patients").over(
        cumulative_window([*CLINIC_KEYS, financial_year("month")], "month")
    )
    return sketches.withColumns(
        {
            "patients_month": hll_sketch_estimate("patients"),
            "patients_fytd": hll_sketch_estimate(fytd_sketch),
        }
    ).drop("patients")


def approx_case_revenue_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of revenue per visit by financial year, per clinic and overall (null clinic)."""
    tables = open_tables(spark, source)
    visits = (
        cases(tables)
        .dropna(subset=["date", *CLINIC_KEYS])
        .withColumn("financial_year", financial_year())
    )
    estimates = percentile_approx(
        "revenue", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        sum_by(get_postings(tables), ["ce_serial"], ["revenue"])
        .join(visits, "ce_serial")
        .groupingSets(
            [["financial_year", *CLINIC_KEYS], ["financial_year"]],
            "financial_year",
            *CLINIC_KEYS,
        )
        .agg(
            count("*").alias("case_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
