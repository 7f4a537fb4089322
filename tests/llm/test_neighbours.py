import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from cupel.llm.hilbert import hilbert_keys
from cupel.llm.neighbours import CurveIndex, nearest_neighbours
from tests.llm.support import create_text_df
from tests.support import collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(points, query_ids, k):
    neighbours = []
    for query_id in query_ids:
        distances = np.sqrt(
            np.cumsum((points.astype(float) - points[query_id]) ** 2, axis=1)[:, -1]
        )
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return neighbours


def recall(actual, ground_truth):
    pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    return sum(
        (query_id, vec_id) in pairs for query_id, _, vec_id, _ in ground_truth
    ) / len(ground_truth)


def create_vector_df(spark, points):
    return create_text_df(spark, list(enumerate(points.tolist())), VECTOR_SCHEMA)


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_full_window_matches_brute_force_and_breaks_ties_by_lowest_id(spark):
    points = np.random.default_rng(1).integers(1, 4, (300, 4)).astype(np.float32)
    points[::3] = points[0]
    index = CurveIndex(
        create_vector_df(spark, points), F.expr("vec_id % 20 = 0"), curves=2
    )
    assert collect_sorted_rows(
        index.search(5, window=300, block_rows=64)
    ) == brute_force_knn(points, range(0, 300, 20), 5)


def test_clustered_vectors_calibrate_to_small_window_that_generalizes_to_unseen_queries(
    spark,
):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(150, 32))[rng.integers(150, size=4000)]
    points = (centroids + 0.15 * rng.normal(size=(4000, 32))).astype(np.float32)
    index = CurveIndex(create_vector_df(spark, points), F.expr("vec_id % 10 = 0"))
    calibration = index.calibrate(10, trial_queries=100)
    assert calibration.recall >= 0.95 and calibration.window < 60
    actual = collect_sorted_rows(index.search(10, calibration.window, block_rows=500))
    assert (
        len(actual) == 4000
        and recall(actual, brute_force_knn(points, range(0, 4000, 10), 10)) >= 0.9
    )


def test_ignores_invalid_rows_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
    ]
    rows += [(2, [4.0, 4.0]), (2, [1.0, 2.0]), (3, [1.0, -1.0])]
    neighbours_df = nearest_neighbours(
        create_text_df(spark, rows, VECTOR_SCHEMA), F.col("vec_id") != 2
    )
    assert collect_sorted_rows(neighbours_df) == [
        (1, 1, 3, 1.0),
        (1, 2, 2, 2.0),
        (3, 1, 1, 1.0),
        (3, 2, 2, 3.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    assert (
        nearest_neighbours(create_text_df(spark, rows, VECTOR_SCHEMA)).collect() == []
    )
