"""Running totals and lag/lead lookups that scale to groups of any size.

A window function processes each group in one task. These operators split a group into ordered blocks,
scan each block independently, and propagate only one aggregate per block to the following blocks.
The results are identical to those of a plain window function.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    shiftright,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from periodgrid.operators.skew import estimate_shuffle_stats
from periodgrid.session import get_shuffle_partitions
from periodgrid.storage import materialize

# Number of low bits dropped from a sequence number to get its block ID at each nesting level.
SERIAL_BLOCK_BITS = {"_coarse_block": 39, "_fine_block": 14}


@dataclass(frozen=True)
class Ordering:
    """A window definition: partition ``keys``, a sort ``order`` without ties, and nested ``blocks`` (coarse to fine).

    Keys must not be null; pack nullable columns into a struct. If the blocks are the existing range
    partitions, ``cut_groups`` holds the last key of each partition, whose group may continue in the next.
    """

    keys: Sequence[str]
    order: Sequence[str]
    blocks: Sequence[str] = ()
    cut_groups: DataFrame | None = None


@dataclass(frozen=True)
class _Fold:
    """The aggregate function, partial-aggregate combiner and sort direction of a prefix scan."""

    aggregate: Callable[[str], Column]
    combine: Callable[[str, str], Column]
    direction: Callable[[str], Column]


_SUM = _Fold(
    F.sum, lambda left, right: coalesce(col(left) + col(right), left, right), asc
)
_LATEST = _Fold(F.max, greatest, asc)
_NEXT = _Fold(F.min, least, desc)


def order_by_serial(
    rows: DataFrame, keys: Sequence[str], serial_col: str
) -> tuple[DataFrame, Ordering]:
    """Order groups by a unique integer column, whose high bits define bounded-size blocks without an extra scan."""
    blocks = {
        name: shiftright(serial_col, bits) for name, bits in SERIAL_BLOCK_BITS.items()
    }
    return rows.withColumns(blocks), Ordering(keys, [serial_col], list(blocks))


def order_by(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> tuple[DataFrame, Ordering]:
    """Order groups by arbitrary columns, range-partitioning the rows if the keys are skewed."""
    if not estimate_shuffle_stats(rows, keys).is_skewed:
        return rows, Ordering(keys, order_cols)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    # Range boundaries can change between evaluations, so materialize the rows to keep them stable.
    ranges = materialize(
        rows.repartitionByRange(num_partitions, *keys, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    boundary_keys = materialize(
        ranges.groupBy("_range")
        .agg(F.max(struct(*keys)).alias("last"))
        .select("last.*")
    )
    return ranges.repartitionById(num_partitions, "_range"), Ordering(
        keys, order_cols, ["_range"], cut_groups=boundary_keys
    )


def sum_before(
    rows: DataFrame, ordering: Ordering, value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the sum of ``value`` over the group's preceding rows, or 0 if there are none."""
    scanned = _prefix_scan(rows.withColumn("_value", value), ordering, _SUM)
    return scanned.withColumn(name, zeroifnull("_passed")).drop("_value", "_passed")


def value_before(
    rows: DataFrame, ordering: Ordering, value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the previous non-null ``value`` in the group."""
    return _with_nearest_value(rows, ordering, value, name, _LATEST)


def value_after(
    rows: DataFrame, ordering: Ordering, value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the next non-null ``value`` in the group."""
    return _with_nearest_value(rows, ordering, value, name, _NEXT)


def find_duplicates_within_gap(
    rows: DataFrame, keys: Sequence[str], time_col: str, serial_col: str, gap: timedelta
) -> DataFrame:
    """Return rows that occur at most ``gap`` after another row with the same ``keys``, using null-safe equality.

    ``original_serial`` identifies the first row in each chain of duplicates. Rows with a null timestamp are ignored.
    """
    events = rows.filter(isnotnull(time_col)).select(
        struct(*keys).alias("_alike"), time_col, serial_col
    )
    events, ordering = order_by(events, ["_alike"], [time_col, serial_col])
    is_duplicate = (col(time_col) <= col("_previous") + lit(gap)).eqNullSafe(True)
    return (
        events.transform(value_before, ordering, col(time_col), "_previous")
        .transform(
            value_before,
            ordering,
            when(~is_duplicate, col(serial_col)),
            "original_serial",
        )
        .filter(is_duplicate)
        .select(serial_col, "original_serial", "_alike.*")
    )


def _with_nearest_value(
    rows: DataFrame, ordering: Ordering, value: Column, name: str, fold: _Fold
) -> DataFrame:
    sortable_value = when(
        value.isNotNull(), struct(*ordering.order, value.alias("_held"))
    )
    scanned = _prefix_scan(rows.withColumn("_value", sortable_value), ordering, fold)
    return scanned.withColumn(name, col("_passed._held")).drop("_value", "_passed")


def _prefix_scan(rows: DataFrame, ordering: Ordering, fold: _Fold) -> DataFrame:
    """Add ``_passed``, the exclusive prefix aggregate of ``_value`` within each group, in the fold's direction."""
    block_keys = [*ordering.keys, *ordering.blocks]
    preceding_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*map(fold.direction, ordering.order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def scan_within_blocks(df: DataFrame) -> DataFrame:
        return df.withColumn("_passed", fold.aggregate("_value").over(preceding_window))

    if not ordering.blocks:
        return scan_within_blocks(rows)
    if ordering.cut_groups is None:
        # Repartition explicitly, or input already partitioned by key would keep each group in one partition.
        partitioned = rows.repartition(*block_keys)
        carry = _compute_block_carry(rows, ordering, fold)
    else:
        # Each range boundary splits at most one group, so both broadcasts have at most one row per partition.
        boundary_rows = rows.join(
            broadcast(ordering.cut_groups), list(ordering.keys), "left_semi"
        )
        partitioned = rows
        carry = broadcast(_compute_block_carry(boundary_rows, ordering, fold))
    joined = scan_within_blocks(partitioned).join(carry, block_keys, "left")
    return joined.withColumn("_passed", fold.combine("_carried", "_passed")).drop(
        "_carried"
    )


def _compute_block_carry(rows: DataFrame, ordering: Ordering, fold: _Fold) -> DataFrame:
    """Return ``_carried``, the aggregate of the preceding blocks, for each block where it is not null."""
    block_keys = [*ordering.keys, *ordering.blocks]
    block_aggs = rows.groupBy(*block_keys).agg(fold.aggregate("_value").alias("_value"))
    if len(ordering.blocks) > 1:
        # The next recursion level reads the block aggregates twice.
        block_aggs = materialize(block_aggs)
    scanned = _prefix_scan(
        block_aggs,
        Ordering(ordering.keys, ordering.blocks[-1:], ordering.blocks[:-1]),
        fold,
    )
    return scanned.filter(isnotnull("_passed")).select(
        *block_keys, col("_passed").alias("_carried")
    )
