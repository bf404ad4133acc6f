import itertools
import math

import numpy as np
import pytest

from tests.llm.support import (
    compute_expected_components,
    table,
    with_conflicting_columns,
)
from tests.support import INF, NAN, assert_same_rows
from wickline.llm.embedding_join import (
    Subspaces,
    cluster_by_embedding,
    assign_grid_cells,
)


def make_edge_case_vectors(seed):
    """Build clusters near cosine similarity 0.98, exact and scaled copies, and invalid vectors."""
    rng = np.random.default_rng(seed)
    vectors = []
    for dimensions, count in [(64, 150), (64, 30), (64, 30), (20, 40), (3, 40), (1, 6)]:
        centre = rng.standard_normal(dimensions)
        noise = rng.standard_normal((count, dimensions)) * rng.uniform(
            0.05, 0.25, (count, 1)
        )
        vectors += [
            (np.float32(v).tolist(), int(rng.random() < 0.2)) for v in centre + noise
        ]
    vectors += [(np.float32(v).tolist(), 0) for v in rng.standard_normal((60, 64))]
    vectors += [vectors[0]] * 40 + [([2 * x for x in vectors[1][0]], vectors[1][1])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, INF],
        [-INF, 1.0],
    ]
    vectors += [(vector, 0) for vector in invalid_vectors * 2] + [
        ([1.0, 1.0], None)
    ] * 2
    vectors += [([2.0**120, 2.0**120], 0), ([2.0**-140, 2.0**-140], 0)]
    return [
        (int(id_) - 9, *row) for id_, row in zip(rng.permutation(len(vectors)), vectors)
    ]


def brute_force_clusters(rows, threshold):
    valid_vectors = {
        id_: (np.array(vector) / np.linalg.norm(vector), label)
        for id_, vector, label in rows
        if label is not None
        and any(vector or [])
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    edges = [
        (a, b)
        for (a, (x, label_a)), (b, (y, label_b)) in itertools.combinations(
            valid_vectors.items(), 2
        )
        if label_a == label_b and len(x) == len(y) and x @ y >= threshold
    ]
    components = compute_expected_components([row[0] for row in rows], edges)
    return [
        {
            "vec_id": id_,
            **components[id_],
            "kept": components[id_]["component_id"] == id_,
        }
        for id_, *_ in rows
    ]


def test_clusters_and_link_counts_match_brute_force(spark):
    rows = make_edge_case_vectors(seed=1)
    rows += rows[:10]
    null_id_row = {"vec_id": None, "n_links": 0, "component_id": None, "kept": True}
    vectors = with_conflicting_columns(
        table(spark, "embeddings", [*rows, (None, *rows[0][1:])])
    )
    assert_same_rows(
        cluster_by_embedding(vectors), [*brute_force_clusters(rows, 0.98), null_id_row]
    )


@pytest.mark.parametrize("slice_rows", [24, 7], ids=["paired slices", "grid cells"])
def test_tiling_does_not_drop_or_duplicate_links(spark, at_scale, slice_rows):
    rows = make_edge_case_vectors(seed=2)
    vectors = table(spark, "embeddings", rows).repartition(3)
    result = cluster_by_embedding(
        vectors, 0.97, block_size=16, slice_rows=slice_rows, seed=5
    )
    assert_same_rows(result, brute_force_clusters(rows, 0.97))


def test_batched_link_counts_are_exact_for_large_near_duplicate_cluster(spark):
    rng = np.random.default_rng(3)
    cluster = rng.standard_normal(64) + 0.14 * rng.standard_normal((2500, 64))
    matrix = np.float32(np.vstack([cluster, rng.standard_normal((1500, 64))])).astype(
        float
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors = table(
        spark, "embeddings", [(n, row, 0) for n, row in enumerate(matrix.tolist())]
    )
    link_counts = [
        row.n_links for row in cluster_by_embedding(vectors).orderBy("vec_id").collect()
    ]
    assert (
        link_counts
        == ((unit_vectors @ unit_vectors.T >= 0.98).sum(axis=1) - 1).tolist()
    )
    assert sum(link_counts) > 1_000_000


def test_projection_is_independent_of_batching():
    matrix = np.random.default_rng(0).standard_normal((50, 20))
    subspaces = Subspaces(0.98, 8, 0)
    row_projections = np.vstack(
        [np.hstack(subspaces.project(row[None])) for row in matrix]
    )
    assert (row_projections == np.hstack(subspaces.project(matrix))).all()


@pytest.mark.parametrize("radius", [3, 10])
@pytest.mark.parametrize("axes", [0, 1, 2, 4])
def test_points_within_radius_are_paired_in_exactly_one_cell(axes, radius):
    points = np.random.default_rng(axes).integers(-25, 25, (300, 4))
    rows, cells, replica_mask = assign_grid_cells(points[:, :axes], radius)
    pair_counts = np.zeros((300, 300), int)
    for cell in set(cells):
        cell_rows = rows[cells == cell]
        is_replica = replica_mask[cells == cell]
        pair_counts[np.ix_(cell_rows, cell_rows)] += ~(is_replica[:, None] & is_replica)
    within_radius = ((points[:, None] - points) ** 2).sum(axis=2) <= radius**2
    assert (pair_counts[within_radius] == 1).all()
