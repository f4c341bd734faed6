"""Chains of billing corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from periodgrid.functions.numbers import to_money
from periodgrid.operators.aggregates import sum_by
from periodgrid.operators.hierarchy import trace_roots
from periodgrid.sources.tables import Source, open_tables


def correction_chain_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Trace credits, rebills and adjustments to their root transaction, and compute net revenue per chain."""
    tables = open_tables(spark, source)
    amounts = sum_by(
        tables["account_journal"], [col("jo_at_serial").alias("node")], ["jo_amount"]
    )
    corrections = (
        trace_roots(tables["account_transact"], "at_serial", "at_parent_serial")
        .join(amounts, "node", "left")
        .groupBy(col("root").alias("node"))
        .agg(
            count("*").alias("corrections"),
            F.max("depth").alias("depth"),
            F.sum("jo_amount").alias("corrected"),
        )
    )
    return corrections.join(amounts, "node", "left").select(
        col("node").alias("root_serial"),
        (col("corrections") + 1).alias("transaction_count"),
        col("depth").cast("int"),
        to_money("jo_amount").alias("original_amount"),
        to_money(to_money("jo_amount") + to_money("corrected")).alias("net_amount"),
    )
