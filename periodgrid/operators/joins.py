"""Null-safe lookup joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from periodgrid.operators.columns import rename_columns, union_by_name
from periodgrid.operators.skew import find_skewed_keys
from periodgrid.session import get_shuffle_partitions


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of ``table`` with a null-safe join. Multiple matches produce multiple rows."""
    aliases = {key: f"_matched_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(rename_columns(table, aliases), conditions, how).drop(
        *aliases.values()
    )


def null_safe_join_key(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> Column:
    """Pack ``keys`` into a null-safe struct join key with the same type on both sides.

    Unlike :func:`lookup`, joining on this key does not reshuffle a side that is already grouped by it.
    """
    return struct(*keys).cast(
        union_by_name(rows.select(*keys), table.select(*keys)).schema.toNullable()
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    gather: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Perform a salted :func:`lookup` against a table that may have skewed keys.

    Spark cannot split a skewed key on the nullable side of an outer join. The table's rows for such a
    key are distributed across several salts, and the matching left rows are replicated for each salt.

    ``gather`` optionally aggregates the table by ``_key``, a struct of the keys and ``_salt``. The join's
    partitions are never coalesced by size, because its output may be far larger than its input.
    """
    skewed_keys = broadcast(find_skewed_keys(table, keys))
    num_salts = coalesce("pieces", lit(1))
    # Duplicate rows have the same hash, so salts are assigned by row position within the partition.
    # Sorting first keeps the assignment deterministic across task retries.
    position = monotonically_increasing_id() + spark_partition_id()
    salted_right = (
        lookup(table, skewed_keys, keys)
        .sortWithinPartitions(
            when(isnotnull("pieces"), xxhash64(to_json(struct(*table.columns))))
        )
        .select(*table.columns, (position % num_salts).alias("_salt"))
    )
    salted_left = lookup(rows, skewed_keys, keys).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    join_key = null_safe_join_key(salted_left, salted_right, [*keys, "_salt"])
    keyed_right = salted_right.withColumn("_key", join_key).drop(*keys, "_salt")
    if gather:
        keyed_right = gather(keyed_right)
    return (
        salted_left.withColumn("_key", join_key)
        .repartition(get_shuffle_partitions(rows.sparkSession), "_key")
        .join(keyed_right.withColumn("_found", lit(True)), "_key", "left")
        .filter(col("_found") | isnull("pieces"))
        .drop("pieces", "_salt", "_key", "_found")
    )


def flag_members(rows: DataFrame, members: DataFrame, flag: str) -> DataFrame:
    """Add a boolean ``flag`` column marking rows that match ``members`` on all of its columns.

    Duplicate members do not duplicate rows, and null keys never match.
    """
    distinct_members = members.distinct().withColumn(flag, lit(True))
    return rows.join(distinct_members, members.columns, "left").withColumn(
        flag, isnotnull(flag)
    )
