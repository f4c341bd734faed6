"""Skew detection, so operators incur the cost of splitting large groups only when needed.

These statistics select between equivalent execution strategies and never affect results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, pmod

from periodgrid.session import get_shuffle_partitions

# A partition is skewed if its row count exceeds both this multiple of the mean and TRIVIAL_ROWS.
OVERLOAD_FACTOR = 1.5
TRIVIAL_ROWS = 50_000
# A task can sort, join and aggregate this many narrow rows in a few hundred megabytes.
ROWS_PER_TASK = 500_000
# Inputs smaller than this are not worth a scan to count their rows.
TRIVIAL_BYTES = 8 * 2**20


@dataclass(frozen=True)
class ShuffleStats:
    """The mean (``fair_share``) and maximum (``busiest``) row counts per shuffle partition."""

    fair_share: float
    busiest: int

    @property
    def is_skewed(self) -> bool:
        return self.busiest > max(OVERLOAD_FACTOR * self.fair_share, TRIVIAL_ROWS)


def estimate_shuffle_stats(rows: DataFrame, keys: Sequence[str]) -> ShuffleStats:
    """Estimate partition sizes for a shuffle on ``keys`` from one scan of those columns, without running it."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    row_counts = [
        count
        for _, count in rows.groupBy(pmod(F.hash(*keys), lit(num_partitions)))
        .count()
        .collect()
    ]
    return ShuffleStats(sum(row_counts) / num_partitions, max(row_counts, default=0))


def required_partitions(row_count: float) -> int:
    """Return the minimum number of partitions needed for at most ``ROWS_PER_TASK`` rows each."""
    return ceil(row_count / ROWS_PER_TASK)


def repartition_for_join(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` ahead of a join, with enough partitions to bound the row count of each.

    Adaptive query execution (AQE) sizes partitions by compressed bytes, so one can hold millions of narrow rows.
    Small tables are still left to AQE, as are tables with a heavily skewed key, which it can split.
    """
    spark = rows.sparkSession
    if rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < TRIVIAL_BYTES:
        return rows
    stats = estimate_shuffle_stats(rows, keys)
    shuffle_partitions = get_shuffle_partitions(spark)
    num_partitions = required_partitions(stats.fair_share * shuffle_partitions)
    if (
        num_partitions <= min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        or stats.busiest - stats.fair_share > ROWS_PER_TASK
    ):
        return rows
    return rows.repartition(max(num_partitions, shuffle_partitions), *keys)


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most frequent keys with over ``TRIVIAL_ROWS`` rows, and the number of splits (``pieces``) for each.

    Two keys per shuffle partition suffice at any table size: no other key can exceed half the mean partition size.
    """
    limit = 2 * get_shuffle_partitions(rows.sparkSession)
    num_splits = least(F.ceil(col("count") / max(TRIVIAL_ROWS, 1)), lit(limit))
    top_keys = (
        rows.groupBy(*keys)
        .count()
        .filter(num_splits > 1)
        .orderBy(desc("count"), *keys)
        .limit(limit)
    )
    return top_keys.select(*keys, num_splits.alias("pieces"))
