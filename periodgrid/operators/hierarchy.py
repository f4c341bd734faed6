"""Root resolution for parent-child hierarchies of arbitrary depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    zeroifnull,
)

from periodgrid.operators.columns import union_by_name
from periodgrid.storage import materialize


def trace_roots(df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return the ``root`` and ``depth`` of every descendant ``node``. Nodes must be unique.

    A root is a node whose parent is null or unknown. Nodes in or below a cycle have no root and are
    excluded. Pointer jumping doubles the distance covered in each iteration, so a chain of a million
    edges takes twenty iterations over a shrinking set of unresolved nodes.
    """
    edges = df.select(col(node_col).alias("node"), col(parent_col).alias("ancestor"))
    nodes = edges.select(col("node").alias("ancestor"))
    pending = materialize(
        edges.join(nodes, "ancestor", "left_semi").withColumns(
            {"depth": lit(1).cast("long"), "rooted": lit(False)}
        )
    )
    resolved = [pending.filter(lit(False))]
    while True:
        progress = Observation()
        metrics = count_if("rooted").alias("rooted"), count("*").alias("open")
        updated = materialize(
            _jump_pointers(pending, union_by_name(pending, *resolved)).observe(
                progress, *metrics
            )
        )
        resolved.append(updated.filter("rooted"))
        pending = updated.filter("NOT rooted")
        # Each iteration resolves at least one node while any pending node has a root, so it is safe to stop at zero.
        if progress.get["rooted"] in (0, progress.get["open"]):
            return union_by_name(*resolved).select(
                "node", col("ancestor").alias("root"), "depth"
            )


def _jump_pointers(pending: DataFrame, pointers: DataFrame) -> DataFrame:
    """Advance each pending node's pointer to its ancestor's ancestor. An ancestor with no pointer is a root."""
    next_hops = pointers.select(
        col("node").alias("ancestor"),
        struct("ancestor", "depth", "rooted").alias("onward"),
    )
    return pending.join(next_hops, "ancestor", "left").select(
        "node",
        coalesce("onward.ancestor", "ancestor").alias("ancestor"),
        (col("depth") + zeroifnull("onward.depth")).alias("depth"),
        coalesce("onward.rooted", lit(True)).alias("rooted"),
    )
