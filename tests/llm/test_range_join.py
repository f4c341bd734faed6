import math

import numpy as np
import pytest

from periodgrid.llm.queries import embedding_groups
from periodgrid.llm.range_join import find_embedding_duplicates
from tests.llm.support import (
    reference_connected_components,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import data_folder, make_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_similarity_clusters(rows, threshold):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return sorted(
        (vec_id, degree, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, degree in zip(ids.tolist(), adjacency.sum(axis=1))
    )


@pytest.mark.parametrize(("dimensions", "threshold"), [(4, 0.98), (12, 0.75)])
def test_duplicates_match_brute_force_across_cells_tiles_and_dense_clusters(
    spark, no_broadcasts, dimensions, threshold
):
    rng = np.random.default_rng(dimensions)
    noise_scale = rng.uniform(0, 4 * (1 - threshold) + 0.1, (300, 1))
    dense_cluster = (
        np.ones(dimensions) + rng.normal(size=(300, dimensions)) * noise_scale
    )
    vectors = np.vstack([rng.normal(size=(900, dimensions)), dense_cluster])
    vectors = rng.permutation(np.vstack([vectors, vectors[::10], 3 * vectors[::50]]))
    rows = [
        (vec_id, vector, int(vec_id % 5 == 0))
        for vec_id, vector in enumerate(vectors.tolist())
    ]
    result_df = find_embedding_duplicates(
        make_df(spark, VECTORS_SCHEMA, rows), threshold, cell_rows=30, tile_rows=40
    )
    assert collect_sorted_rows(result_df) == brute_force_similarity_clusters(
        rows, threshold
    )


def test_invalid_or_incompatible_vectors_are_unmatched_and_threshold_is_inclusive(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 100)
    ]
    rows += [
        (200, [1.0, 0.0], None),
        (201, [1.0, 0.0], None),
        (202, [1.0, 0.0], 2),
        (203, [1.0, 0.0, 0.0], 1),
    ]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (1, [1e-200, 0.0], 1),
        (1, [1e-200, 0.0], 1),
        (2, [4.0, 3.0], 1),
        (3, [3e200, 4e200], 1),
        (None, [1.0, 0.0], 1),
    ]
    result_df = find_embedding_duplicates(
        with_conflicting_columns(make_df(spark, VECTORS_SCHEMA, rows)), 0.8, cell_rows=1
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 1, True),
        (2, 2, 1, False),
        (3, 1, 1, False),
        *expected_singletons,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(make_df(spark, VECTORS_SCHEMA, [])).count() == 0


def test_sample_embedding_groups_match_brute_force(spark):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_sample_rows("embeddings", "sf0.1")
    ]
    assert collect_sorted_rows(
        embedding_groups(spark, data_folder("sf0.1"))
    ) == brute_force_similarity_clusters(rows, 0.98)
