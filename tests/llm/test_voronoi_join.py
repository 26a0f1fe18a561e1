"""Tests for the Voronoi join on synthetic vectors, checked against brute-force dot products in Python integers."""

from __future__ import annotations

import math
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from courselens.llm import voronoi_join
from courselens.llm.voronoi_join import VoronoiJoin
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, create_df


def table(spark, rows):
    return create_df(spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")


def clamp_to_int64(value):
    return max(min(value, 2**63 - 1), 1 - 2**63)


def brute_force_knn(queries, vectors, k=5):
    def quantize(rows):
        return [
            (vec_id, [math.floor(clamp_to_int64(256 * x)) for x in vector])
            for vec_id, vector in rows
        ]

    expected, candidates = [], quantize(vectors)
    for query_id, query in quantize(queries):
        dot_products = [
            (sum(map(int.__mul__, query, vector)), n)
            for n, vector in candidates
            if n != query_id
        ]
        scores = [(-clamp_to_int64(dot_product), n) for dot_product, n in dot_products]
        expected += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return to_multiset(expected)


def make_clustered_vectors(num_rows, num_clusters, noise, seed=1):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(num_clusters, 16))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids[rng.integers(num_clusters, size=num_rows)] + rng.normal(
        0, noise, (num_rows, 16)
    )


def search_and_capture_task_inputs(spark, join, queries, vectors):
    """Run a top-k search and return its result along with the input rows sent to its tasks."""
    with patch.object(
        voronoi_join, "map_tiles", side_effect=voronoi_join.map_tiles
    ) as map_tiles_spy:
        result = to_multiset(join.top_k(table(spark, queries), table(spark, vectors)))
    return (
        result,
        map_tiles_spy.call_args.args[0].select("tile", "is_query", "id").collect(),
    )


RNG = np.random.default_rng(3)
VECTOR_DATASETS = {
    "no clusters": RNG.normal(size=(900, 24)),
    "norms of all sizes": make_clustered_vectors(900, 12, 0.05)
    * RNG.lognormal(0, 2, (900, 1)),
    "a plane": RNG.normal(size=(900, 2)),
    "ties everywhere": RNG.integers(-1, 2, (900, 3)) / 256,
    "scores beyond doubles": (
        RNG.integers(-2, 3, (900, 4)) * 2**28 + RNG.integers(0, 3, (900, 4))
    )
    / 256,
    "a few huge vectors": RNG.normal(size=(900, 4))
    * RNG.choice([1, 1e8, 1e30], (900, 1), p=[0.96, 0.03, 0.01]),
    "huge terms that cancel": RNG.integers(-1, 2, (900, 4)) * [2.0**50, 2.0**50, 1, 1],
}


@pytest.mark.parametrize("shape", VECTOR_DATASETS)
def test_top_k_matches_brute_force(spark, shape):
    vectors = list(enumerate(VECTOR_DATASETS[shape].tolist(), -400))
    result_df = VoronoiJoin(tile_bytes=4096).top_k(
        table(spark, vectors[::9]), table(spark, vectors)
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert to_multiset(result_df) == brute_force_knn(vectors[::9], vectors)


def test_returns_highest_scores_when_all_dot_products_are_negative(spark):
    vectors = list(
        enumerate(
            (
                np.abs(make_clustered_vectors(400, 5, 0.1))
                * RNG.uniform(0.5, 4, (400, 1))
            ).tolist()
        )
    )
    queries = [(n + 1000, [-x for x in vector]) for n, vector in vectors[:30]]
    result_df = VoronoiJoin(k=12).top_k(table(spark, queries), table(spark, vectors))
    assert to_multiset(result_df) == brute_force_knn(queries, vectors, k=12)


def test_scores_below_int64_range_tie_and_prefer_smaller_id(spark):
    vectors = [(n, [1e9 * (200 - n), float(n % 7)]) for n in range(200)]
    queries = [(1000, [-1e308, 1.0]), (1001, [-1e9, 0.0]), (1002, [0.0, 1e9])]
    assert to_multiset(
        VoronoiJoin().top_k(table(spark, queries), table(spark, vectors))
    ) == brute_force_knn(queries, vectors)


def test_clustered_vectors_are_replicated_to_few_groups(spark):
    vectors = list(enumerate(make_clustered_vectors(3000, 12, 0.01).tolist()))
    result, task_inputs = search_and_capture_task_inputs(
        spark, VoronoiJoin(tile_bytes=1600), vectors[::10], vectors
    )
    assert result == brute_force_knn(vectors[::10], vectors)
    # There are over 300 / 26 groups, each of which would need all vectors without the pruning bounds.
    assert sum(not row.is_query for row in task_inputs) < 3 * len(vectors)


def test_heavily_duplicated_vector_is_split_across_small_tiles(spark):
    points = make_clustered_vectors(1500, 6, 0.2)
    points[::3] = points[0]
    vectors = list(enumerate(points.tolist()))
    result, task_inputs = search_and_capture_task_inputs(
        spark, VoronoiJoin(tile_bytes=2560), vectors[::4], vectors
    )
    assert result == brute_force_knn(vectors[::4], vectors)
    assert max(Counter((row.tile, row.is_query) for row in task_inputs).values()) < 80


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    valid_rows = [
        (1, [1.0, 0.5]),
        (2, [0.0, 0.0]),
        (3, []),
        (4, [2.0]),
        (5, [-0.001, 1.0, 3.0]),
        (6, [1.0, 0.5]),
    ]
    invalid_rows = [
        (7, None),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [-math.inf]),
        (None, [9.0]),
    ]
    df = with_conflicting_columns(
        table(spark, [*valid_rows, valid_rows[3], *invalid_rows]),
        "id",
        "score",
        "rank",
        "tile",
        "vector",
    )
    assert to_multiset(VoronoiJoin(k=9).top_k(df, df)) == brute_force_knn(
        valid_rows, [*valid_rows, valid_rows[3]], k=9
    )
    assert to_multiset(VoronoiJoin(k=2).top_k(df, df)) == brute_force_knn(
        valid_rows, [*valid_rows, valid_rows[3]], k=2
    )


@pytest.mark.parametrize(
    "queries, vectors",
    [([], []), ([(1, [1.0])], []), ([], [(1, [1.0])]), ([(1, [])], [(1, [])])],
)
def test_returns_empty_result_without_queries_or_candidates(spark, queries, vectors):
    result_df = VoronoiJoin().top_k(table(spark, queries), table(spark, vectors))
    assert result_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert result_df.isEmpty()
