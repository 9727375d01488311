"""Tests for projection-based approximate nearest neighbour search against a brute-force reference."""

import numpy as np
import pytest

from matchlake.llm import jobs
from matchlake.llm.neighbours import (
    KdTree,
    SearchConfig,
    chi_square_quantile,
    nearest_neighbours,
)
from tests.helpers import assert_same_rows

COLUMNS = "vec_id long, embedding array<float>"


def recall_at_k(results: list, vectors: np.ndarray, k: int = 10) -> float:
    hits = []
    for query_id in range(0, len(vectors), 100):
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        ground_truth = [
            vec_id for vec_id in distances.argsort(kind="stable") if vec_id != query_id
        ][:k]
        rows = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (row.score, row.vec_id))
        assert all(
            row.score == pytest.approx(distances[row.vec_id], abs=1e-12) for row in rows
        )
        hits += [row.vec_id in ground_truth for row in rows]
    return np.mean(hits)


@pytest.mark.parametrize(
    "probability, degrees, value", [(0.95, 1, 3.841), (0.5, 7, 6.346), (0.99, 16, 32.0)]
)
def test_chi_square_quantiles(probability, degrees, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, abs=1e-3)


def test_kd_tree_returns_all_points_in_distance_order():
    points = np.random.default_rng(0).integers(0, 30, (5000, 3)).astype(float)
    distances = np.linalg.norm(points - 7.5, axis=1)
    batches = list(KdTree(points, 6).nearest_first(points, np.full(3, 7.5)))
    order = np.concatenate([indices for _, indices in batches])
    assert sorted(order) == list(range(5000)) and (np.diff(distances[order]) >= 0).all()
    offsets = np.cumsum([0] + [len(indices) for _, indices in batches])
    assert all(
        lower_bound <= distances[order[offset]]
        for (lower_bound, _), offset in zip(batches, offsets)
    )


def test_recall_across_many_cells_with_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(0, 3, (6, 24))
    vectors = (
        centroids[rng.integers(6, size=3000)] + rng.normal(size=(3000, 24))
    ).astype(np.float32)
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(enumerate(vectors.tolist()), COLUMNS)
    config = SearchConfig(sample_rows=500, block_rows=300)
    neighbours_df = nearest_neighbours(df, df.where("vec_id % 100 = 0"), 10, config)
    assert recall_at_k(neighbours_df.collect(), vectors) >= 0.95


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (4, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (5, [2.0]),
        (5, [9.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    df = spark.createDataFrame(
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)], COLUMNS
    )
    df = df.selectExpr("*", "0 AS block", "0 AS rank", "0 AS score")
    neighbours_df = nearest_neighbours(df, df.where("vec_id NOT IN (3, 4, 5)"))
    assert_same_rows(neighbours_df, [(1, 1, 5, 1.0), (1, 2, 3, 2.0), (1, 3, 4, 2.0)])


def test_nearest_embeddings_job_meets_recall_target(spark, medium_dir):
    rows = sorted(spark.read.parquet(f"{medium_dir}/embeddings.parquet").collect())
    vectors = np.array([row.embedding for row in rows])
    assert (
        recall_at_k(jobs.nearest_embeddings(spark, medium_dir).collect(), vectors)
        >= 0.9
    )
