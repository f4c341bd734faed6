"""Dense grids with one row per date and combination of dimension members.

A grid is a Cartesian product, so its rows are generated on the executors: member combinations are
distributed across the cluster, and each task explodes the date range for its own partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
)

from periodgrid.operators.columns import fill_zero, union_by_name
from periodgrid.operators.skew import required_partitions
from periodgrid.periods import Period
from periodgrid.session import get_shuffle_partitions


def build_date_range(spark: SparkSession, period: Period) -> DataFrame:
    """Return one row for each ``date`` in ``period``."""
    return spark.range(1, numPartitions=1).select(_explode_dates(period).alias("date"))


def union_dates(*dfs: DataFrame) -> DataFrame:
    """Union the ``date`` columns of all inputs, keeping duplicates."""
    return union_by_name(*(df.select("date") for df in dfs))


def build_date_spine(*dfs: DataFrame) -> DataFrame:
    """Return the distinct dates across all inputs, including null. Gaps are not filled."""
    return union_dates(*dfs).distinct()


def for_each_member(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Cross join ``rows`` with the dimension ``members``.

    Rows are hashed into buckets and the dimension is replicated to each bucket through the shuffle,
    so neither side needs a size estimate or has to fit in memory.
    """
    num_buckets = get_shuffle_partitions(rows.sparkSession)
    bucketed = rows.withColumn("_tile", pmod(F.hash(*rows.columns), lit(num_buckets)))
    replicated = members.withColumn(
        "_tile", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    return (
        bucketed.repartition(num_buckets, "_tile")
        .join(replicated.hint("merge"), "_tile")
        .drop("_tile")
    )


def cross_join_date_spine(rows: DataFrame, *dfs: DataFrame) -> DataFrame:
    """Cross join ``rows`` with the date spine of ``dfs``.

    The spine has one row per distinct date, so its size is bounded by the date range, not the data volume.
    """
    return _cross_join_members(_repartition_evenly(rows), build_date_spine(*dfs))


def cross_join_date_range(rows: DataFrame, period: Period) -> DataFrame:
    """Cross join ``rows`` with every ``date`` in ``period``."""
    return _repartition_evenly(rows).withColumn("date", _explode_dates(period))


def densify(
    facts: DataFrame, dimensions: Sequence[DataFrame], period: Period
) -> DataFrame:
    """Expand daily ``facts`` to every date and member combination, filling missing measures with 0.

    Each dimension must have distinct keys; pass the largest first. Facts outside the grid are dropped.

    Grid rows compress so well that adaptive query execution would sort millions of them in one task.
    To avoid this, the dimensions are counted first and a large grid is joined in partitions of bounded size.
    """
    members = reduce(for_each_member, dimensions)
    grain = ["date", *members.columns]
    grid = cross_join_date_range(members, period)
    num_days = (period.last - period.first).days + 1
    num_partitions = required_partitions(
        num_days * prod(dimension.count() for dimension in dimensions)
    )
    shuffle_partitions = get_shuffle_partitions(facts.sparkSession)
    if num_partitions > 1:
        grid = grid.repartition(max(num_partitions, shuffle_partitions), *grain)
    if num_partitions > shuffle_partitions:
        # Otherwise Spark would reshuffle the grid down to the partition count of the aggregated facts.
        facts = facts.repartition(num_partitions, *grain)
    return fill_zero(
        grid.join(facts, grain, "left"),
        (name for name in facts.columns if name not in grain),
    )


def _explode_dates(period: Period) -> Column:
    return explode(sequence(lit(period.first), lit(period.last)))


def _repartition_evenly(rows: DataFrame) -> DataFrame:
    """Repartition round-robin before a fan-out, as Spark would keep such a small input in one partition."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession))


def _cross_join_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    return rows.select(
        "*", inline(members.select(collect_list(struct(*members.columns))).scalar())
    )
