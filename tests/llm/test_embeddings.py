import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plantroom.llm.embeddings import find_near_duplicate_vectors, compute_principal_axes
from tests.llm.corpus import (
    to_multiset,
    brute_force_components,
    make_df,
    min_non_null,
    with_conflicting_columns,
)

TYPES = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}


def brute_force_duplicate_groups(rows, threshold):
    def is_near_duplicate(i, j):
        (_, a, label_a), (_, b, label_b) = rows[i], rows[j]
        if (
            i == j
            or label_a is None
            or label_a != label_b
            or not a
            or not b
            or len(a) != len(b)
        ):
            return False
        if (
            not any(a)
            or not any(b)
            or not all(x is not None and math.isfinite(x) for x in a + b)
        ):
            return False
        return np.dot(a, b) / math.sqrt(np.dot(a, a) * np.dot(b, b)) >= threshold

    for i, component in enumerate(brute_force_components(len(rows), is_near_duplicate)):
        vec_id = rows[i][0]
        component_id = min_non_null(rows[member][0] for member in component)
        num_links = sum(is_near_duplicate(i, j) for j in range(len(rows)))
        yield vec_id, num_links, component_id, vec_id is not None and vec_id == component_id


def make_clustered_rows():
    """Generate clusters with internal cosine similarities above and below 0.93 and highly uneven variance per axis."""
    rng = np.random.default_rng(0)
    scales = 1 / np.arange(40, 0, -1) ** 0.7
    centroids = rng.normal(size=(12, 40))
    vectors = [
        ((centroids[i % 12] + 0.33 * rng.normal(size=40)) * scales).tolist()
        for i in range(200)
    ]
    return [
        (vec_id, vector, int(vec_id % 5 == 0))
        for vec_id, vector in enumerate(vectors + vectors[1:2] * 60)
    ]


EDGE_CASE_ROWS = [
    *[(900, None, 0), (901, [], 0), (902, [0.0] * 40, 0), (903, [0.0] * 40, 0)],
    *(
        (904 + 2 * i + copy_index, [1.0, invalid_value], 0)
        for i, invalid_value in enumerate([None, math.nan, math.inf])
        for copy_index in (0, 1)
    ),
    *[
        (910, [1.0, 2.0], None),
        (911, [1.0, 2.0], None),
        (912, [1.0, 2.0], 7),
        (913, [1.0, 2.0], 8),
    ],
    *[
        (914, [3.0, 0.0], 0),
        (914, [3.0, 0.0], 0),
        (915, [3.0, -0.0], 0),
        (None, [6.0, 0.1], 0),
        (914, [0.0, 1.0], 0),
    ],
    *[(916, [3.0, 0.0, 0.0], 0), (None, [1.0], 9), (None, None, None)],
]


@pytest.mark.parametrize(
    ("threshold", "tile_values"), [(0.93, 1 << 21), (0.93, 12 * 40), (0.5, 40 * 40)]
)
def test_links_and_components_match_brute_force(spark, threshold, tile_values):
    rows = make_clustered_rows() + EDGE_CASE_ROWS
    actual = find_near_duplicate_vectors(
        with_conflicting_columns(make_df(spark, rows, **TYPES)), threshold, tile_values
    )
    assert to_multiset(actual) == to_multiset(
        brute_force_duplicate_groups(rows, threshold)
    )


def test_cosine_threshold_is_inclusive_and_scale_invariant(spark):
    rows = [
        (1, [1.0, 0.0], 0),
        (2, [4.0, 3.0], 0),
        (3, [4.0, -3.000000001], 0),
        (4, [2.0**900] * 2, 1),
        (5, [2.0**-900] * 2, 1),
    ]
    actual = find_near_duplicate_vectors(make_df(spark, rows, **TYPES), 0.8)
    assert to_multiset(actual) == to_multiset(
        [
            (1, 1, 1, True),
            (2, 1, 1, False),
            (3, 0, 3, True),
            (4, 1, 4, True),
            (5, 1, 4, False),
        ]
    )


def test_axes_are_orthonormal_and_ordered_by_energy(spark):
    rows = make_clustered_rows()
    axes = compute_principal_axes(
        make_df(spark, rows, **TYPES).withColumn("dimensions", F.size("embedding"))
    )
    vectors = np.array([vector for _, vector, _ in rows])
    energy = (
        (vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ axes) ** 2
    ).sum(axis=0)
    assert np.allclose(axes.T @ axes, np.eye(40)) and (np.diff(energy) < 1e-9).all()


def test_empty_input_returns_no_rows(spark):
    assert not find_near_duplicate_vectors(make_df(spark, [], **TYPES)).collect()
