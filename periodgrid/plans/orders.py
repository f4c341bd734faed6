"""The year-on-year comparison applied to order data instead of clinic data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from periodgrid.functions.dates import to_local_date
from periodgrid.operators.columns import rename_columns
from periodgrid.operators.comparison import build_comparison_grid
from periodgrid.periods import calendar_year
from periodgrid.sources.tables import Source, Tables, open_tables

# Dimension columns map to their dimension tables; measure columns map to their output names.
DIMENSIONS = {"n_name": "nation", "p_type": "part"}
MEASURES = {"l_quantity": "quantity", "l_extendedprice": "revenue"}


def get_order_lines(tables: Tables) -> DataFrame:
    """Return line items enriched with the order ``date``, customer nation and part."""
    orders_df = (
        tables["orders"]
        .withColumn("date", to_local_date("o_orderdate"))
        .join(tables["customer"], col("o_custkey") == col("c_custkey"))
        .join(tables["nation"], col("c_nationkey") == col("n_nationkey"))
    )
    return (
        tables["lineitem"]
        .join(orders_df, col("l_orderkey") == col("o_orderkey"))
        .join(tables["part"], col("l_partkey") == col("p_partkey"))
    )


def orders_comparison_grid(
    spark: SparkSession,
    source: Source,
    year: int = 1997,
    dimensions: Mapping[str, str] = DIMENSIONS,
    measures: Mapping[str, str] = MEASURES,
) -> DataFrame:
    """Compare ordered quantity and revenue with the prior year for every day, nation and part type in ``year``."""
    tables = open_tables(spark, source)
    dimension_dfs = [
        tables[table].select(key).dropna().distinct()
        for key, table in dimensions.items()
    ]
    return build_comparison_grid(
        rename_columns(get_order_lines(tables), measures),
        dimension_dfs,
        list(measures.values()),
        calendar_year(year),
    )
