"""Count window collisions on sorted projections, using bitsets to process 64 pairs per machine word.

Projections are bytes, so a counting sort orders the targets along each one. For every value, this gives a prefix
bitset of the targets below it, and a query's window is the difference of two prefix bitsets. The windows of all
projections are then summed with a bit-sliced adder, which stores one array per bit plane of the counts.
"""

from __future__ import annotations

import numpy as np

_NUM_BYTE_VALUES = 256


def find_colliding_pairs(
    queries: np.ndarray, targets: np.ndarray, radius: int, min_collisions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of query-target pairs within ``radius`` in at least ``min_collisions`` columns.

    Both matrices hold signed bytes, with one column per projection.
    """
    matches = _threshold_bitsets(
        _build_window_bitsets(queries, targets, radius), min_collisions
    )
    query_rows, word_indices = np.nonzero(matches)
    entries, bit_offsets = np.divmod(
        np.flatnonzero(
            np.unpackbits(
                matches[query_rows, word_indices].view(np.uint8), bitorder="little"
            )
        ),
        64,
    )
    target_rows = word_indices[entries] * 64 + bit_offsets
    return (
        query_rows[entries][target_rows < len(targets)],
        target_rows[target_rows < len(targets)],
    )


def _build_window_bitsets(
    queries: np.ndarray, targets: np.ndarray, radius: int
) -> np.ndarray:
    """Build a bitset of the targets within ``radius`` for each projection and query."""
    num_projections = queries.shape[1]
    num_words = len(targets) // 64 + 1
    target_rows = np.arange(len(targets))
    projection_offsets = np.arange(num_projections)[:, None] * (_NUM_BYTE_VALUES + 1)
    centres, values = (
        matrix.T.astype(np.intp, order="C") + _NUM_BYTE_VALUES // 2
        for matrix in (queries, targets)
    )
    prefix_bitsets = np.zeros(
        (num_projections, _NUM_BYTE_VALUES + 1, num_words), np.uint64
    )
    slots = (projection_offsets + values + 1) * num_words + target_rows // 64
    masks = np.uint64(1) << (target_rows % 64).astype(np.uint64)
    np.add.at(prefix_bitsets.ravel(), slots.ravel(), np.tile(masks, num_projections))
    prefix_bitsets = prefix_bitsets.cumsum(axis=1).reshape(-1, num_words)
    start = np.maximum(centres - radius, 0)
    end = np.minimum(centres + radius + 1, _NUM_BYTE_VALUES)
    return prefix_bitsets.take(projection_offsets + end, axis=0) ^ prefix_bitsets.take(
        projection_offsets + start, axis=0
    )


def _threshold_bitsets(bitsets: np.ndarray, min_count: int) -> np.ndarray:
    """Return a mask of the bits set in at least ``min_count`` bitsets. Requires ``min_count <= len(bitsets)``."""
    bit_planes = [bitsets]
    while len(bit_planes[0]) > 1:
        if len(bit_planes[0]) % 2:
            bit_planes = [
                np.concatenate([plane, np.zeros_like(plane[:1])])
                for plane in bit_planes
            ]
        half = len(bit_planes[0]) // 2
        carry = None
        sums = []
        for plane in bit_planes:
            partial_sum = plane[:half] ^ plane[half:]
            partial_carry = plane[:half] & plane[half:]
            sums.append(partial_sum if carry is None else partial_sum ^ carry)
            carry = (
                partial_carry
                if carry is None
                else partial_carry | (partial_sum & carry)
            )
        bit_planes = [*sums, carry]
    meets_threshold = ~np.zeros_like(bitsets[0])
    for bit_index, (plane,) in enumerate(bit_planes):
        meets_threshold = (
            meets_threshold & plane
            if min_count >> bit_index & 1
            else meets_threshold | plane
        )
    return meets_threshold
