"""Exact medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, log1p, signum, sort_array, when

# Each bucket is about 0.1% wider than the previous one, so 130,000 buckets cover all monetary amounts.
BUCKETS_PER_LOG_UNIT = 1024


def find_middle_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the value count ``n`` and the ``lower`` and ``upper`` middle values for each key.

    Spark's built-in median collects all of a group's distinct values in one task. This function builds
    a log-scale histogram first, then ranks individual values only in the buckets containing the middle values.
    Rows with a null key or value are ignored.
    """
    bucket = floor(signum(value_col) * log1p(F.abs(value_col)) * BUCKETS_PER_LOG_UNIT)
    bucketed = df.dropna(subset=[*keys, value_col]).select(
        *keys, value_col, bucket.alias("_band")
    )
    window = Window.partitionBy(*keys)
    lower_rank = ceil(col("n") / 2)
    upper_rank = floor(col("n") / 2) + 1

    median_buckets = (
        bucketed.groupBy(*keys, "_band")
        .count()
        .withColumns(
            {
                "n": F.sum("count").over(window),
                "_through": F.sum("count").over(window.orderBy("_band")),
            }
        )
        .withColumn("_below", col("_through") - col("count"))
        .filter((col("_through") >= lower_rank) & (col("_below") < upper_rank))
        .select(*keys, "_band", "_below", "n")
    )
    candidates = (
        bucketed.groupBy(*keys, "_band", value_col)
        .count()
        .join(median_buckets, [*keys, "_band"])
    )
    cumulative_count = col("_below") + F.sum("count").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    return (
        candidates.withColumn("_through", cumulative_count)
        .groupBy(*keys, "n")
        .agg(
            F.min(when(col("_through") >= lower_rank, col(value_col))).alias("lower"),
            F.min(when(col("_through") >= upper_rank, col(value_col))).alias("upper"),
        )
    )


def median_by(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the value count ``n`` and the ``median`` (mean of the two middle values) for each key."""
    median = (col("lower").cast("double") + col("upper").cast("double")) / 2
    return find_middle_values(df, keys, value_col).select(
        *keys, "n", median.alias("median")
    )


def array_median(values: Column, length: int) -> Column:
    """Return the median of an array of known length."""
    sorted_values = sort_array(values)
    return (sorted_values[(length - 1) // 2] + sorted_values[length // 2]) / 2
