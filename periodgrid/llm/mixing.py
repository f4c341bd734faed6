"""Weighted source mixing with a cap on the number of epochs per source.

Targets are computed by capped water-filling: each source is allocated ``level * weight`` words, up to
``max_epochs`` times its size, and the level increases until the budget is exhausted. Each full epoch includes
every document in the source. The remainder of the target is sampled in a seeded random order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    spark_partition_id,
    try_divide,
    try_subtract,
    when,
    xxhash64,
)

from periodgrid.llm.columns import (
    WORD_REGEX,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from periodgrid.llm.hot_keys import join_null_safe, lookup
from periodgrid.session import get_shuffle_partitions
from periodgrid.storage import stage

# Adds a ``weight`` column to a DataFrame with one row per source.
Weighting = Callable[[DataFrame], DataFrame]

# Each source is split into 2 ** 10 ordered buckets by the leading bits of the sampling hash.
DRAW_BUCKET_SHIFT = 54


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources get a weight of 0."""
    weight = lit(0.0)
    for source, value in weights.items():
        weight = when(col("source").eqNullSafe(source), float(value)).otherwise(weight)
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(cycle: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = col("source").asc_nulls_last()
        partitioned = sources.repartitionByRange(
            get_shuffle_partitions(sources.sparkSession), order
        )
        partitioned = stage(
            partitioned.withColumn("part", spark_partition_id()), "source_ranges"
        )
        offset = F.sum("count").over(Window.orderBy("part")) - col("count")
        offsets = (
            partitioned.groupBy("part").count().select("part", offset.alias("earlier"))
        )
        row_index = (
            col("earlier")
            + row_number().over(Window.partitionBy("part").orderBy(order))
            - 1
        )
        weight = get(
            lit([float(value) for value in cycle]), (row_index % len(cycle)).cast("int")
        )
        return partitioned.join(broadcast(offsets), "part").select(
            *sources.columns, weight.alias("weight")
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` (doc_id, source, text) to include in the mix.

    The budget is ``budget_share`` times the total word count. Returns doc_id, size, source_size, target, taken,
    source and copies. Each source's sampled word count is within half a document of its target, and no document
    has more than ``ceil(max_epochs)`` copies. If the caps sum to less than the budget, every source stops at its
    cap. Sources without a positive weight are excluded. The result is deterministic for a given seed,
    regardless of row order and partitioning.

    Null and empty texts have size 0, and sources with no words are not sampled. Null sources form their own group.
    Rows with null or duplicate ids are processed normally; rows with the same id and text are sampled together.
    Other columns are ignored, and empty input returns an empty result.
    """
    sizes = _compute_doc_sizes(docs, seed)
    planned = lookup(
        sizes,
        _plan_sources(sizes, weighting, budget_share, max_epochs),
        ["source"],
        "draw",
    )
    sampled_size = (col("size") * _copy_count()).alias("taken")
    return planned.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_size,
        "source",
        _copy_count().alias("copies"),
    )


def mix(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count from `plan_mix`, preserving all columns."""
    plans = _plan_sources(
        _compute_doc_sizes(docs, seed), weighting, budget_share, max_epochs
    )
    rows = lookup(
        pack_columns(docs, source=col("source"), draw=_sampling_hash(seed)),
        plans,
        ["source"],
        "draw",
    )
    return unpack_columns(
        rows.withColumn(
            "copy", explode(array_repeat(lit(0), _copy_count().cast("int")))
        )
    )


def water_fill(sources: DataFrame, budget_share: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column to a materialized DataFrame of (source, source_size, weight).

    Each iteration clamps the sources that exceed their cap at the current level and redistributes the remaining
    budget among the others. The level never decreases, so it converges once no additional source is clamped.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be positive"
        )
    weight = greatest(col("weight"), lit(0.0))
    cap = col("source_size") * float(max_epochs)
    level, n_clamped = 0.0, -1
    while True:
        is_clamped = weight * level > cap
        stats = sources.agg(
            count_if(is_clamped).alias("n_clamped"),
            (
                F.sum("source_size") * float(budget_share)
                - F.sum(when(is_clamped, cap).otherwise(0))
            ).alias("left"),
            F.sum(when(~is_clamped, weight.cast("decimal(38,18)")))
            .cast("double")
            .alias("open_weight"),
        ).first()
        if stats.n_clamped <= n_clamped or not stats.open_weight:
            return sources.withColumn("target", least(weight * level, cap))
        level = stats.left / stats.open_weight
        n_clamped = stats.n_clamped


def _plan_sources(
    sizes: DataFrame, weighting: Weighting, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target, number of full epochs, and the highest sampling hash that gets an extra copy."""
    bucket = shiftright("draw", DRAW_BUCKET_SHIFT).alias("stretch")
    buckets = stage(
        sizes.groupBy("source", bucket).agg(F.sum("size").alias("size")),
        "mix_stretches",
    )
    sources = stage(
        weighting(buckets.groupBy("source").agg(F.sum("size").alias("source_size"))),
        "mix_sources",
    )
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = water_fill(sources, budget_share, max_epochs).withColumn(
        "epochs", full_epochs
    )
    remainders = targets.select(
        "source", (col("target") - col("epochs") * col("source_size")).alias("wanted")
    )

    # Use bucket totals to find where the remaining quota runs out, so only that bucket needs sorting.
    bucket_quotas = join_null_safe(buckets, remainders, ["source"]).withColumn(
        "wanted", _remaining_quota("stretch")
    )
    cutoff_buckets = bucket_quotas.filter(
        (col("wanted") > 0) & (col("wanted") <= col("size"))
    ).drop("size")
    cutoff_buckets = stage(cutoff_buckets, "mix_last_stretches")
    cutoff_bucket_docs = lookup(
        sizes.select("*", bucket),
        cutoff_buckets,
        ["source", "stretch"],
        "draw",
        "inner",
    )
    sizes_by_hash = cutoff_bucket_docs.groupBy("source", "wanted", "draw").agg(
        F.sum("size").alias("size")
    )
    eligible_hash = when(col("wanted") >= col("size") / 2, col("draw"))
    hash_cutoffs = (
        sizes_by_hash.withColumn("wanted", _remaining_quota("draw"))
        .groupBy("source")
        .agg(
            coalesce(F.max(eligible_hash), try_subtract(F.min("draw"), lit(1))).alias(
                "last_draw"
            )
        )
    )
    return stage(join_null_safe(targets, hash_cutoffs, ["source"], "left"), "mix_plans")


def _remaining_quota(order_col: str) -> Column:
    """Return the source's partial-epoch quota minus the cumulative size of its preceding rows."""
    return col("wanted") - (
        F.sum("size").over(Window.partitionBy("source").orderBy(order_col))
        - col("size")
    )


def _compute_doc_sizes(docs: DataFrame, seed: int) -> DataFrame:
    size = regexp_count(text_or_empty(), lit(WORD_REGEX)).cast("long")
    return stage(
        docs.select(
            "doc_id", "source", size.alias("size"), _sampling_hash(seed).alias("draw")
        ),
        "mix_sizes",
    )


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text")


def _copy_count() -> Column:
    return col("epochs") + when(col("draw") <= col("last_draw"), 1).otherwise(0)
