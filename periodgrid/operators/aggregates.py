"""Aggregations that use map-side combining, so a skewed key shuffles only one row per task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    zeroifnull,
)

from periodgrid.functions.numbers import to_money, null_if_nan
from periodgrid.operators.columns import union_by_name


def sum_by(
    df: DataFrame,
    keys: Sequence[Column | str],
    measures: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Sum ``measures`` by ``keys``, treating null and NaN as 0, and compute any ``extra_aggs``."""
    dtypes = dict(df.dtypes)

    def sum_measure(name: str) -> Column:
        if dtypes[name].startswith("decimal"):
            return to_money(F.sum(name))
        return zeroifnull(
            F.sum(null_if_nan(name) if dtypes[name] in ("float", "double") else name)
        )

    return df.groupBy(*keys).agg(
        *(sum_measure(name).alias(name) for name in measures), *extra_aggs
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by`` (nulls last) and counting the rest as ``discarded``."""
    sort_key = struct(
        *(field for name in order_by for field in (isnull(name), col(name)))
    )
    values = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(
            min_by(values, sort_key).alias("_first"),
            (count("*") - 1).alias("discarded"),
        )
        .select(*keys, "_first.*", "discarded")
    )


def keep_latest(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the highest ``version_col``. Null versions count as oldest."""
    values = struct(
        version_col, *(name for name in df.columns if name not in [*keys, version_col])
    )
    return (
        df.groupBy(*keys).agg(F.max(values).alias("_latest")).select(*keys, "_latest.*")
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each table using a single aggregation."""
    tagged_rows = union_by_name(
        *(
            df.select(lit(index).alias("place"))
            for index, df in enumerate(tables.values())
        )
    )
    counts = (
        struct(
            lit(name).alias("table_name"),
            count_if(col("place") == index).alias("row_count"),
        )
        for index, name in enumerate(tables)
    )
    return tagged_rows.agg(array(*counts).alias("counts")).select(inline("counts"))
