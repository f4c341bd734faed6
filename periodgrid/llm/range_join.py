"""Near-duplicate embedding detection with an exact range join on the unit sphere.

A cosine similarity threshold is equivalent to a Euclidean radius. Pivots partition the vectors into Voronoi
cells, and each vector is a *member* of its nearest pivot's cell, its *home cell*. A link between two cells
crosses their boundary, so by the triangle inequality one endpoint lies within half the radius of that boundary;
such a vector also *probes* the other cell. Vectors within half the radius of their own pivot form the cell's
*core*. They are all linked to each other and only need counting, so a dense cluster of near duplicates takes
linear time. All other members also probe their home cell.

Cells are joined independently, with large cells split into tiles. Each tile returns link counts and a spanning
forest instead of pairs. Pivot selection only affects performance: pruning is less effective in high dimensions,
but no link is ever missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from periodgrid.llm.components import SpanningForest, connected_components
from periodgrid.llm.hot_keys import lookup, with_group_totals
from periodgrid.llm.workers import ROWS_PER_CHUNK, map_rows
from periodgrid.storage import stage

CELL_KEYS = ["label", "dimensions", "cell"]
# Floating-point tolerances for distances, which lose half their precision to a square root, and for cosines.
DISTANCE_TOLERANCE = 1e-6
COSINE_TOLERANCE = 1e-11
SAMPLES_PER_PIVOT = 8


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    cell_rows: int = 256,
    tile_rows: int = 1024,
    max_pivots: int = 8192,
) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for each vector in ``vectors`` (vec_id, embedding, label).

    Two vectors are linked if they have the same label and dimensionality and their double-precision cosine
    similarity is at least ``threshold``. The component id is the minimum vec_id in the connected component, and
    that vector is kept. Pivots are fitted on at most 8 * ``max_pivots`` sampled vectors, targeting ``cell_rows``
    members per cell for the largest label. The join itself covers every vector.

    A vector has no links if its label is null, or if it is null, empty, all zeros or contains a null or
    non-finite element. Rows are deduplicated by id, keeping the maximum (label, embedding); rows with a null id
    are dropped. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    rows = _deduplicate_by_id(vectors)
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_rows = rows.filter(
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    valid_rows = valid_rows.withColumn("dimensions", size("embedding"))
    duplicates = _find_exact_duplicates(valid_rows)
    points = _with_canonical_nodes(valid_rows, duplicates).filter(
        col("vec_id") == col("node")
    )
    points = points.select("node", "weight", "label", "dimensions", "embedding")
    radius = math.sqrt(2 - 2 * threshold)
    pivots = vectors.sparkSession.sparkContext.broadcast(
        _choose_pivots(valid_rows, radius, cell_rows, max_pivots)
    )
    schema = f"{points.schema.toDDL()}, cell int, probed array<int>"
    assigned = stage(
        map_rows(points, partial(_assign_cells, pivots, radius), schema), "cells"
    )

    links = stage(
        _compute_core_links(assigned).unionByName(
            _compute_tile_links(assigned, threshold, tile_rows)
        ),
        "range_links",
    )
    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.select("node", "partner"))
    linked_points = stage(counts.join(components, "node", "left"), "linked_points")
    component = coalesce("component_id", "node")
    node_mapping = stage(
        _with_canonical_nodes(rows.select("vec_id"), duplicates), "members"
    )
    return lookup(node_mapping, linked_points, ["node"], "vec_id").select(
        "vec_id",
        (coalesce("n_links", lit(0)) + col("weight") - 1).alias("n_links"),
        component.alias("component_id"),
        (col("vec_id") == component).alias("kept"),
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Return one (vec_id, label, embedding) row per id. Only vectors with duplicate ids are shuffled."""
    rows = vectors.select(
        col("vec_id").cast("long"), col("label").cast("string"), "embedding"
    )
    rows = rows.filter(col("vec_id").isNotNull())
    dup_ids = stage(
        rows.groupBy("vec_id").count().filter("count > 1").select("vec_id"),
        "repeated_ids",
    )
    unique_rows, dup_rows = (
        lookup(rows, dup_ids, ["vec_id"], "embedding", how)
        for how in ("left_anti", "left_semi")
    )
    deduplicated = dup_rows.groupBy("vec_id").agg(
        F.max(struct("label", "embedding")).alias("content")
    )
    return unique_rows.unionByName(deduplicated.select("vec_id", "content.*"))


def _find_exact_duplicates(vectors: DataFrame) -> DataFrame:
    """Return vectors that have exact duplicates, with their group's minimum id (``node``) and size (``weight``)."""
    # Two hashes with different seeds form a 128-bit fingerprint.
    hash_cols = {
        name: xxhash64(lit(name), "label", "embedding") for name in ("high", "low")
    }
    fingerprints = stage(
        vectors.withColumns(hash_cols).select("vec_id", *hash_cols), "fingerprints"
    )
    aggs = {"node": F.min("vec_id"), "weight": count("*")}
    duplicates = with_group_totals(
        fingerprints, list(hash_cols), "vec_id", having=col("weight") > 1, **aggs
    )
    return stage(duplicates.drop(*hash_cols), "copies")


def _with_canonical_nodes(rows: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add ``node`` and ``weight``, defaulting to the vector's own id and 1 if it has no duplicates."""
    defaults = {
        "node": coalesce("node", "vec_id"),
        "weight": coalesce("weight", lit(1)),
    }
    return lookup(rows, duplicates, ["vec_id"], "vec_id").withColumns(defaults)


def _choose_pivots(
    points: DataFrame, radius: float, cell_rows: int, max_pivots: int
) -> dict[int, np.ndarray]:
    """Return unit-length pivots keyed by dimensionality.

    Each pivot is the centroid of a sampled vector's neighbours, and a dense cluster gets a single pivot.
    """
    max_group_size = (
        points.groupBy("label", "dimensions").count().agg(F.max("count")).first()[0]
        or 0
    )
    n_pivots = min(math.ceil(max_group_size / cell_rows), max_pivots)
    sample = (
        points.orderBy(xxhash64("vec_id")).limit(n_pivots * SAMPLES_PER_PIVOT).toArrow()
    )
    pivots = {}
    for dimensions in set(sample["dimensions"].to_pylist()):
        remaining = _l2_normalize(
            _to_matrix(
                sample["embedding"].filter(
                    sample["dimensions"].to_numpy() == dimensions
                )
            )
        )
        centroids = []
        while len(remaining) and len(centroids) < n_pivots:
            distances = _cosine_to_euclidean(remaining @ remaining[0])
            centroids.append(
                remaining[distances <= radius + DISTANCE_TOLERANCE].sum(axis=0)
            )
            remaining = remaining[distances > 2 * radius + DISTANCE_TOLERANCE]
        pivots[dimensions] = _l2_normalize(np.array(centroids))
    return pivots


def _assign_cells(
    shared: Broadcast, radius: float, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Append each point's home cell and probe cells to its row."""
    while batch := list(islice(rows, ROWS_PER_CHUNK)):
        for dimensions in {len(row[-1]) for row in batch}:
            group = [row for row in batch if len(row[-1]) == dimensions]
            cells = _find_home_and_probe_cells(
                shared.value,
                _l2_normalize(np.array([row[-1] for row in group], float)),
                radius,
            )
            yield from (
                (*row, home_cell, probe_cells)
                for row, (home_cell, probe_cells) in zip(group, cells)
            )


def _find_home_and_probe_cells(
    pivots_by_dim: Mapping[int, np.ndarray], points: np.ndarray, radius: float
) -> list[tuple[int, list[int]]]:
    pivots = pivots_by_dim.get(points.shape[1])
    if pivots is None:
        return [(0, [0])] * len(points)
    cosines = points @ pivots.T
    home_cells = cosines.argmax(axis=1)
    max_cosines = cosines.max(axis=1)
    # The distance to another cell's boundary is the cosine difference divided by the distance between the pivots.
    probe_mask = (
        max_cosines[:, None] - cosines
        <= _cosine_to_euclidean(pivots[home_cells] @ pivots.T) * radius / 2
        + DISTANCE_TOLERANCE
    )
    probe_mask[np.arange(len(points)), home_cells] = (
        _cosine_to_euclidean(max_cosines) > radius / 2 - DISTANCE_TOLERANCE
    )
    return [
        (home_cell, np.flatnonzero(row).tolist())
        for home_cell, row in zip(home_cells.tolist(), probe_mask)
    ]


def _compute_core_links(assigned: DataFrame) -> DataFrame:
    core = assigned.filter(~array_contains("probed", col("cell"))).select(
        *CELL_KEYS, "node", "weight"
    )
    totals = with_group_totals(
        core, CELL_KEYS, "node", core_weight=F.sum("weight"), partner=F.min("node")
    )
    return totals.select(
        "node", (col("core_weight") - col("weight")).alias("n_links"), "partner"
    )


def _compute_tile_links(
    assigned: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Partition each cell into a grid of tiles, with members as rows and probes as columns, and join each tile."""

    def make_entry(cell: Column, is_member: bool) -> Column:
        return struct(cell.alias("cell"), lit(is_member).alias("resides"))

    def explode_tile_indices(count_col: str, is_partitioned: Column) -> Column:
        bucket = array(pmod(xxhash64("node"), count_col))
        return explode(
            when(is_partitioned, bucket).otherwise(
                sequence(lit(0).cast("long"), col(count_col) - 1)
            )
        )

    entry_array = array_append(
        transform("probed", lambda cell: make_entry(cell, False)),
        make_entry(col("home"), True),
    )
    entries = assigned.withColumnRenamed("cell", "home").select(
        "*", inline(entry_array)
    )
    entries = entries.withColumn("probed", when(col("resides"), col("probed")))
    shapes = entries.groupBy(*CELL_KEYS).agg(
        ceil(count_if("resides") / tile_rows).alias("n_rows"),
        ceil(count_if(~col("resides")) / tile_rows).alias("n_columns"),
    )
    tiled = (
        lookup(
            entries,
            stage(shapes.filter("n_rows > 0 AND n_columns > 0"), "cell_shapes"),
            CELL_KEYS,
            "node",
            "inner",
        )
        .withColumn("row", explode_tile_indices("n_rows", col("resides")))
        .withColumn("column", explode_tile_indices("n_columns", ~col("resides")))
    )
    tiles = tiled.groupBy(*CELL_KEYS, "row", "column")
    return tiles.applyInArrow(
        lambda tile: _join_tile(threshold, tile),
        "node long, n_links long, partner long",
    )


def _join_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Return each linked point's partial link count and the minimum node id of its component within the tile."""
    tile = tile.sort_by([("resides", "descending")])
    split = int(tile["resides"].to_numpy().sum())
    nodes, weights, home_cells = (
        tile[name].to_numpy() for name in ("node", "weight", "home")
    )
    vectors = _to_matrix(tile["embedding"])
    adjacency = _cosine_threshold_mask(vectors[:split], vectors[split:], threshold) & (
        nodes[:split, None] != nodes[split:]
    )

    counts = np.zeros(len(nodes), np.int64)
    forest = SpanningForest(len(nodes))
    for member in np.flatnonzero(adjacency.any(axis=1)).tolist():
        probes = split + np.flatnonzero(adjacency[member])
        counts[member] = weights[probes].sum()
        # Avoid double counting: if this member also probes a probe's home cell, that probe's link is counted there.
        counts[
            probes[~np.isin(home_cells[probes], tile["probed"][member].as_py())]
        ] += weights[member]
        forest.join(member, probes)
    min_nodes = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(min_nodes, forest.component, nodes)
    has_links = np.concatenate([adjacency.any(axis=1), adjacency.any(axis=0)])
    return pa.table(
        {
            "node": nodes[has_links],
            "n_links": counts[has_links],
            "partner": min_nodes[forest.component][has_links],
        }
    )


def _cosine_threshold_mask(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the pairs whose cosine similarity meets the threshold.

    Borderline pairs are recomputed with exact summation so that results are consistent across tiles.
    """
    cosines = _l2_normalize(left) @ _l2_normalize(right).T
    for row, column in np.argwhere(np.abs(cosines - threshold) < COSINE_TOLERANCE):
        u, v = _rescale_rows(np.array([left[row], right[column]]))
        cosines[row, column] = math.fsum(u * v) / math.sqrt(
            math.fsum(u * u) * math.fsum(v * v)
        )
    return cosines >= threshold


def _to_matrix(embeddings: pa.ChunkedArray) -> np.ndarray:
    return (
        embeddings.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(embeddings), -1)
    )


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to a magnitude near 1 by a power of two, which is exact and prevents overflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_rows(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
