"""Deterministic k-means clustering.

MLlib's result depends on input partitioning and may contain empty clusters. This implementation
returns the same non-empty clusters on every run, and processes multiple initializations in each scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    count,
    inline,
    lit,
    log,
    pmod,
    posexplode,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from periodgrid.functions.numbers import array_literal, deterministic_sum

CONVERGENCE_TOLERANCE = 1e-12

Centroids = list[list[float]]


@dataclass(frozen=True)
class Clustering:
    """A k-means result. Points are assigned to the nearest of ``centres``; ``means`` are the resulting cluster means."""

    centres: Centroids
    means: Centroids
    cost: float

    def assign(self, points: DataFrame, features_col: str) -> DataFrame:
        """Add each point's ``cluster`` and its squared ``distance`` from that cluster's mean."""
        centroids, means = (
            array_literal(values, "array<array<double>>")
            for values in (self.centres, self.means)
        )
        clustered = points.withColumn(
            "cluster", _nearest_centroid(col(features_col), centroids)["cluster"]
        )
        return clustered.withColumn(
            "distance", _squared_distance(col(features_col), means[col("cluster")])
        )


def kmeans(
    points: DataFrame, features_col: str, k: int, starts: int = 32
) -> Clustering:
    """Run Lloyd's algorithm to convergence from ``starts`` initializations and return the lowest-cost result.

    With fewer than ``k`` distinct points, each forms its own cluster. ``points`` is scanned once per initial centroid
    and per iteration, so materialize it first. Only initial centroids and per-cluster aggregates are collected.
    """
    points = points.select(col(features_col).alias("point"))
    active_runs = _init_kmeans_plus_plus(points, k, starts)
    if not active_runs[0]:
        return Clustering([[0.0]], [[0.0]], 0.0)

    dims = range(len(active_runs[0][0]))
    agg_exprs = [
        array(
            *(deterministic_sum(col("point")[dim]) / count("*") for dim in dims)
        ).alias("mean"),
        deterministic_sum(col("distance")).alias("cost"),
        F.max(struct("distance", "point")).alias("farthest"),
    ]
    converged = []
    while active_runs:
        stats = sorted(
            _assign_clusters(points, active_runs)
            .groupBy("start", "cluster")
            .agg(*agg_exprs)
            .collect()
        )
        updates = [
            _update_centroids(active_runs[run_id], list(rows))
            for run_id, rows in groupby(stats, lambda row: row.start)
        ]
        active_runs = []
        for update in updates:
            if (
                np.square(np.subtract(update.means, update.centres)).sum()
                <= CONVERGENCE_TOLERANCE
            ):
                converged.append(update)
            elif update.means not in active_runs:
                active_runs.append(update.means)
    return min(converged, key=lambda clustering: clustering.cost)


def _update_centroids(centroids: Centroids, cluster_stats: list[Row]) -> Clustering:
    """Move centroids to their cluster means, reseeding empty clusters at the point farthest from its centroid."""
    means = {row.cluster: row.mean for row in cluster_stats}
    farthest_point = max(row.farthest for row in cluster_stats).point
    new_centroids = [
        means.get(cluster_id, farthest_point) for cluster_id in range(len(centroids))
    ]
    return Clustering(centroids, new_centroids, sum(row.cost for row in cluster_stats))


def _init_kmeans_plus_plus(points: DataFrame, k: int, starts: int) -> list[Centroids]:
    """Sample initial centroids with k-means++, weighting all points by squared distance to the nearest centroid.

    Each distinct point gets a hash-based exponential variate with its weight as the rate; the smallest is selected.
    """
    centroids: list[Centroids] = [[] for _ in range(starts)]
    for cluster_id in range(k):
        uniform = (
            pmod(xxhash64("point", "start", lit(cluster_id)), lit(2**52)) + 1
        ) / 2**52
        weight = coalesce("distance", lit(1.0))
        sample = F.min(struct((-log(uniform) / weight).alias("wait"), "point"))["point"]
        for run_id, point in (
            _assign_clusters(points, centroids)
            .filter(weight > 0)
            .groupBy("start")
            .agg(sample)
            .collect()
        ):
            centroids[run_id].append(point)
    return centroids


def _assign_clusters(points: DataFrame, runs: list[Centroids]) -> DataFrame:
    """Return one row per point and run (``start``), with the nearest ``cluster`` and its squared ``distance``."""
    exploded_runs = posexplode(
        array_literal(runs, "array<array<array<double>>>")
    ).alias("start", "centres")
    nearest = _nearest_centroid(col("point"), col("centres"))
    return points.select("point", exploded_runs).select(
        "point", "start", inline(array(nearest))
    )


def _squared_distance(point: Column, centroid: Column) -> Column:
    diffs = zip_with(point, centroid, lambda x, y: x - y)
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)


def _nearest_centroid(point: Column, centroids: Column) -> Column:
    def score_centroid(centroid: Column, cluster_id: Column) -> Column:
        return struct(
            _squared_distance(point, centroid).alias("distance"),
            cluster_id.alias("cluster"),
        )

    return array_min(transform(centroids, score_centroid))
