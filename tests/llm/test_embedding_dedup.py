"""Test embedding deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math
from unittest.mock import patch

import numpy as np
import pytest

from courselens.llm import embedding_dedup
from courselens.llm.embedding_dedup import EmbeddingDedup
from courselens.llm.tiling import map_tiles
from tests.llm.corpus import brute_force_components, with_conflicting_columns
from tests.support import to_multiset, create_df

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_planted_embeddings():
    """Generate pairs just above and below the threshold, tight and loose clusters, exact duplicates and a transitive chain."""
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.standard_normal((400, 32)))
    clusters = [
        rotate_to_cosine(rng, np.tile(base[n], (150, 1)), cosine)
        for n, cosine in ((0, 0.999), (0, 0.975), (1, 0.973))
    ]
    chain = [base[2]]
    for _ in range(12):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.96))
    near_threshold = rotate_to_cosine(rng, base[:200], 0.9501), rotate_to_cosine(
        rng, base[200:], 0.9499
    )
    return rng.permutation(
        np.vstack(
            [base, *near_threshold, *clusters, chain, base[:5], base[:5], 3 * base[:5]]
        )
    )


@pytest.mark.parametrize(
    "dedup", [EmbeddingDedup(), EmbeddingDedup(cell_size=16, block_size=40)]
)
def test_degrees_and_components_match_brute_force(spark, dedup):
    vectors = make_planted_embeddings()
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    labels = brute_force_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    actual = dedup.components(create_df(spark, enumerate(vectors.tolist()), SCHEMA))
    assert to_multiset(actual) == to_multiset(
        (n, adjacency[n].sum(), labels[n], labels[n] == n) for n in labels
    )


def test_only_embeddings_passing_collision_filter_are_shuffled(spark):
    def map_tiles_spy(tiles, *args):
        shuffled_rows["embedding" in tiles.columns] += tiles.count()
        return map_tiles(tiles, *args)

    rng = np.random.default_rng(2)
    shuffled_rows = [0, 0]
    base = l2_normalize(rng.standard_normal((2000, 64)))
    vectors = create_df(
        spark,
        enumerate(np.vstack([base, rotate_to_cosine(rng, base[:20], 0.96)]).tolist()),
        SCHEMA,
    )
    with patch.object(embedding_dedup, "map_tiles", map_tiles_spy):
        duplicates = EmbeddingDedup().components(vectors).filter("NOT kept")
    assert to_multiset(duplicates) == to_multiset(
        (2000 + n, 1, n, False) for n in range(20)
    )
    assert shuffled_rows[True] < shuffled_rows[False] / 10


def test_handles_edge_case_vectors_duplicate_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    parallel_vectors = [[1.0, 2.0], [1e300, 2e300], [1e-300, 2e-300]]
    rows = [
        *enumerate(parallel_vectors),
        (0, parallel_vectors[0]),
        (0, None),
        (None, parallel_vectors[0]),
    ]
    rows += enumerate(
        [[1.0, 2.0, 0.0], [-1.0, -2.0], *invalid_vectors, *invalid_vectors], 3
    )
    actual = EmbeddingDedup().components(
        with_conflicting_columns(
            create_df(spark, rows, SCHEMA), "label", "id", "cells", "kept"
        )
    )
    assert to_multiset(actual) == to_multiset(
        [
            *((n, 2, 0, n == 0) for n in range(3)),
            *((n, 0, n, True) for n in range(3, 17)),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert EmbeddingDedup().components(create_df(spark, [], SCHEMA)).isEmpty()


@pytest.mark.parametrize("vectors", [0, 300, 10**6, 10**10])
def test_lsh_parameters_preserve_recall_at_any_scale(vectors):
    dedup = EmbeddingDedup()
    n_tables, n_bits = dedup.cuts(vectors)
    assert vectors / 2**n_bits <= dedup.cell_size
    assert (
        1 - (1 - math.acos(0.95) / math.pi) ** n_bits
    ) ** n_tables <= dedup.miss_rate / 2
