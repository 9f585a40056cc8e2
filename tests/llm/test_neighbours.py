"""Tests for nearest neighbour search, using brute-force search as the reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from swipelake.llm import queries
from swipelake.llm.neighbours import (
    ForestOptions,
    measure_recall,
    find_nearest_neighbours,
)
from swipelake.llm.projection_forest import ProjectionForest
from tests.builders import values
from tests.llm.builders import add_conflicting_columns, rows

COLUMNS = "vec_id long, embedding array<float>"


def compute_recall(neighbours_df, matrix):
    """Check ranks and distances, then return recall@10 using every hundredth row as a query."""
    hits = 0
    results = neighbours_df.orderBy("query_id", "rank").collect()
    query_ids = range(0, len(matrix), 100)
    for query_id in query_ids:
        distances = np.linalg.norm(matrix.astype(float) - matrix[query_id], axis=1)
        distances[query_id] = np.inf
        neighbours = [row for row in results if row.query_id == query_id]
        assert [row.rank for row in neighbours] == list(range(1, 11))
        assert neighbours == sorted(neighbours, key=lambda row: (row.score, row.vec_id))
        ids = [row.vec_id for row in neighbours]
        assert [row.score for row in neighbours] == pytest.approx(
            distances[ids], rel=1e-12
        )
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / (10 * len(query_ids))


def test_recall_on_sample(spark, sample_dir):
    vectors = queries.table(spark, sample_dir, "embeddings")
    matrix = np.array(values(vectors, "embedding", by="vec_id"))
    assert compute_recall(queries.forest_neighbours(spark, sample_dir), matrix) >= 0.9


def test_recall_with_small_sample_and_many_duplicate_vectors(spark):
    matrix = np.random.default_rng(0).standard_normal((9000, 24)).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors = rows(spark, COLUMNS, enumerate(matrix.tolist()))
    query_vectors = vectors.filter("vec_id % 100 = 0")
    result = find_nearest_neighbours(
        query_vectors, vectors, options=ForestOptions(sample_values=24 * 1500)
    )
    recall = compute_recall(result, matrix)
    assert recall >= 0.9 and measure_recall(
        result, query_vectors, vectors
    ) == pytest.approx(recall)
    assert values(result.filter("query_id = 0"), "vec_id", by="rank") == list(
        range(3, 33, 3)
    )


def test_recall_on_clustered_data_with_more_leaves_than_regions(spark):
    rng = np.random.default_rng(2)
    centres = 50 * rng.standard_normal((30, 6))
    matrix = (
        centres[rng.integers(30, size=9000)] + rng.standard_normal((9000, 6))
    ).astype("f4")
    vectors = rows(spark, COLUMNS, enumerate(matrix.tolist()))
    query_vectors = vectors.filter("vec_id % 100 = 0")
    result = find_nearest_neighbours(
        query_vectors, vectors, options=ForestOptions(leaf_size=4)
    )
    assert compute_recall(result, matrix) >= 0.9


def test_duplicate_ids_do_not_displace_other_neighbours(spark):
    duplicate_id_rows = [(1, [1.0, n / 100]) for n in range(20)]
    vectors = rows(
        spark,
        COLUMNS,
        [(0, [1, 0]), *duplicate_id_rows, (2, [1, 2]), (3, [1, 3]), (4, [1, 4])],
    )
    result = find_nearest_neighbours(vectors.filter("vec_id = 0"), vectors, k=3)
    assert values(result, "vec_id", "score", by="rank") == [(1, 0), (2, 2), (3, 3)]


def test_search_visits_query_leaves_first_and_every_leaf_once():
    points = np.random.default_rng(1).standard_normal((500, 8))
    forest = ProjectionForest.grow(points, trees=3, leaf_size=20, seed=0)
    visit_order = list(forest.nearest_leaves(points[7]))
    assert visit_order[:3] == forest.leaves_of(points)[7].tolist()
    assert sorted(visit_order) == list(range(forest.leaves))
    assert np.bincount(forest.leaves_of(points).ravel()).max() <= 20


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (9, [1, 1]),
        (9, [1, 1]),
        (9, [5, 5]),
        (8, [1, -1]),
        (7, [4, 4]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [1, -math.inf],
        [1, 0, 0],
    ]
    vectors = add_conflicting_columns(
        rows(
            spark,
            COLUMNS,
            [*valid_rows, *enumerate(invalid_embeddings, 10), (None, [1, 0])],
        )
    )
    result = find_nearest_neighbours(
        vectors.filter("vec_id NOT BETWEEN 1 AND 9"), vectors
    )
    assert values(result, *result.columns, by="rank") == [
        (0, 1, 8, 1),
        (0, 2, 9, 1),
        (0, 3, 7, 5),
    ]


def test_float64_queries_against_float32_vectors(spark):
    vectors = rows(spark, COLUMNS, [(1, [1.0, 0.0]), (2, [0.0, 1.0])])
    query_vectors = rows(
        spark, "vec_id long, embedding array<double>", [(0, [1.0, 1e-60])]
    )
    result = find_nearest_neighbours(query_vectors, vectors, k=1)
    assert values(result, "vec_id", "score", by="rank") == [(1, 1e-60)]


def test_empty_inputs_and_self_matches_yield_no_neighbours(spark):
    empty_df = rows(spark, COLUMNS, [])
    single_row_df = rows(spark, COLUMNS, [(1, [1.0])])
    for query_vectors, vectors in (
        (empty_df, empty_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert find_nearest_neighbours(query_vectors, vectors).count() == 0
