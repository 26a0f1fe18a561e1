"""Test bit-parallel collision counting against a brute-force comparison of all query-target pairs."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from courselens.llm.collisions import find_colliding_pairs

ROW_COUNT_STRATEGY = st.sampled_from([0, 1, 2, 63, 64, 65, 200])


@settings(max_examples=300)
@given(
    ROW_COUNT_STRATEGY,
    ROW_COUNT_STRATEGY,
    st.integers(1, 40),
    st.sampled_from([0, 1, 25, 255]),
    st.sampled_from([1, 40, 400]),
    st.floats(0, 1),
)
def test_colliding_pairs_match_brute_force(
    n_queries, n_targets, n_projections, radius, stddev, min_fraction
):
    values = np.random.default_rng(n_projections).normal(
        0, stddev, (n_queries + n_targets, n_projections)
    )
    queries, targets = np.split(values.clip(-128, 127).astype(np.int8), [n_queries])
    counts = (np.abs(queries[:, None].astype(int) - targets) <= radius).sum(axis=2)
    min_collisions = round(min_fraction * n_projections)
    assert np.array_equal(
        find_colliding_pairs(queries, targets, radius, min_collisions),
        np.nonzero(counts >= min_collisions),
    )
