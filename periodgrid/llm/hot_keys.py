"""Skew-resistant joins for data with hot keys. Joins are null-safe: null keys match each other."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    getbit,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

# Each salt takes one bit of a 64-bit mask. Adaptive query execution splits salted partitions that are still too large.
NUM_SALTS = 64
BROADCAST_BYTES = 16 << 20
# Maximum Bloom filter size in 64-bit words. Below four bits per key, the false positive rate is too high.
FILTER_WORDS = 1 << 19
FILTER_KEYS = 16 * FILTER_WORDS


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str | Column,
    *,
    having: Column | None = None,
    **totals: Column,
) -> DataFrame:
    """Add group aggregates to every row, like a window function, without shuffling a whole group to one task.

    The aggregation also records which salts each group uses and replicates its totals only to those, so small
    groups stay cheap and large ones are spread across tasks. Groups that fail ``having`` are dropped.
    ``rows`` is scanned twice, so it should be materialized or cheap to recompute.
    """
    salted_df = rows.withColumn("salt", _salt(spread_by))
    totals_df = salted_df.groupBy(*keys).agg(
        bit_or(expr("shiftleft(1L, salt)")).alias("salts"),
        *(agg_expr.alias(name) for name, agg_expr in totals.items()),
    )
    if having is not None:
        totals_df = totals_df.filter(having)
    used_salts = F.filter(
        lit(list(range(NUM_SALTS))), lambda salt: getbit("salts", salt) == 1
    )
    replicated_df = totals_df.select(*keys, *totals, explode(used_salts).alias("salt"))
    return join_null_safe(salted_df, replicated_df, [*keys, "salt"]).drop("salt")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str | Column,
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a materialized ``table`` with minimal shuffle. ``how`` is inner, left, left_semi or left_anti.

    A table whose measured size is small enough is broadcast. For a larger one, a fixed-size Bloom filter is
    broadcast instead, and only the rows that pass it are shuffled in a salted join. If the table would saturate
    the filter, all rows are shuffled. Every strategy returns the same result. ``rows`` is scanned up to three
    times, so it should be materialized or cheap to recompute.
    """
    n_keys, size_bytes = table.agg(
        count("*"), F.sum(octet_length(to_json(struct("*"))))
    ).first()
    if (size_bytes or 0) <= BROADCAST_BYTES:
        return join_null_safe(rows, broadcast(table), keys, how)
    if n_keys > FILTER_KEYS:
        return _salted_join(rows, table, keys, spread_by, how)
    candidates_df, unmatched_df = _split_by_bloom_filter(rows, table, keys)
    joined_df = _salted_join(candidates_df, table, keys, spread_by, how)
    if how in ("inner", "left_semi"):
        return joined_df
    null_cols = (
        lit(None).cast(field.dataType)
        for field in joined_df.schema[len(rows.columns) :]
    )
    return joined_df.union(unmatched_df.select("*", *null_cols))


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping only the left side's join key columns."""
    right_keys = {key: f"right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_keys), join_conditions, how
    ).drop(*right_keys.values())


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str | Column,
    how: str,
) -> DataFrame:
    salted_df = rows.withColumn("salt", _salt(spread_by))
    replicated_df = join_null_safe(
        salted_df.select(*keys, "salt").distinct(), table, keys
    )
    return join_null_safe(salted_df, replicated_df, [*keys, "salt"], how).drop("salt")


def _split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches. Each key sets three bits in one filter word."""
    key_hash = xxhash64(
        *(col(key).try_cast(table.schema[key].dataType) for key in keys)
    )
    word_index = pmod(key_hash, lit(FILTER_WORDS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions),
    )
    bloom_df = table.groupBy(word_index.alias("filter_word")).agg(
        bit_or(bitmask).alias("filter_bits")
    )
    probed_df = rows.join(broadcast(bloom_df), word_index == col("filter_word"), "left")
    might_match = coalesce("filter_bits", lit(0)).bitwiseAND(bitmask) == bitmask
    return probed_df.filter(might_match).drop(*bloom_df.columns), probed_df.filter(
        ~might_match
    ).drop(*bloom_df.columns)


def _salt(spread_by: str | Column) -> Column:
    """Derive a deterministic salt from the row's content, so a retried task sends each row to the same partition."""
    return pmod(xxhash64(spread_by), lit(NUM_SALTS)).cast("int")
