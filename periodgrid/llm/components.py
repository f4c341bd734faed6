"""Connected components: distributed using large-star/small-star, and within a single task by relabelling."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from periodgrid.llm.hot_keys import with_group_totals
from periodgrid.storage import stage


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (node, component_id) for each node in a two-column edge list, except each component's minimum node.

    Implements the large-star/small-star algorithm of Kiveris et al. (2014). The edge count never grows, the
    iteration count is roughly logarithmic in component size, and each iteration is materialized to shared storage.
    """
    edges_df = edges_df.toDF("one", "other").filter(col("one") != col("other"))
    edges_df = edges_df.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("smaller")
    )
    while True:
        edges_df = stage(edges_df.distinct(), "links")
        symmetric_edges_df = _symmetrize_edges(edges_df, "smaller", "neighbour")
        if _is_star_forest(symmetric_edges_df):
            return edges_df.withColumnRenamed("smaller", "component_id")
        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        large_star_df = with_group_totals(
            symmetric_edges_df,
            ["node"],
            "neighbour",
            least=F.min(least("node", "neighbour")),
        )
        large_star_df = (
            large_star_df.filter(col("neighbour") > col("node"))
            .select("neighbour", "least")
            .toDF("node", "smaller")
        )
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        small_star_df = with_group_totals(
            stage(large_star_df.distinct(), "links"),
            ["node"],
            "smaller",
            least=F.min("smaller"),
        )
        source_node = when(col("smaller") == col("least"), col("node")).otherwise(
            col("smaller")
        )
        edges_df = small_star_df.select(source_node, "least").toDF("node", "smaller")


class SpanningForest:
    """Union-find over nodes 0 to size - 1 that records only the edges that merge two components."""

    def __init__(self, size: int) -> None:
        self.component = np.arange(size)
        self.links: list[tuple[int, int]] = []

    def apart(self, node: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` that are not yet connected to ``node``."""
        return candidates[self.component[candidates] != self.component[node]]

    def join(self, node: int, neighbours: np.ndarray) -> None:
        neighbours = self.apart(node, neighbours)
        if len(neighbours):
            component_ids, first_indices = np.unique(
                self.component[neighbours], return_index=True
            )
            self.links += [
                (node, neighbour) for neighbour in neighbours[first_indices].tolist()
            ]
            self.component[np.isin(self.component, component_ids)] = self.component[
                node
            ]


def _symmetrize_edges(edges_df: DataFrame, dst_col: str, output_col: str) -> DataFrame:
    directed_edges = [
        struct(col(src).alias("node"), col(dst).alias(output_col))
        for src, dst in (("node", dst_col), (dst_col, "node"))
    ]
    return edges_df.select(inline(array(*directed_edges)))


def _is_star_forest(symmetric_edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats_df = symmetric_edges_df.groupBy("node").agg(
        count("*").alias("degree"), F.min("neighbour").alias("least")
    )
    return (
        node_stats_df.filter((col("least") < col("node")) & (col("degree") > 1)).count()
        == 0
    )
