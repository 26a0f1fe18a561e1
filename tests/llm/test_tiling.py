"""Tests that tiles cover exactly the required pairs and stay bounded in size."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pyarrow as pa
from pyspark.sql import functions as F

from courselens.llm.calibration import max_collision_threshold
from courselens.llm.runtime import prepare_session
from courselens.llm.tiling import assign_covering_tiles, map_tiles
from tests.support import to_multiset, create_df


def collect_tiles(spark, members, capacity):
    members_df = create_df(
        spark, members, "bucket BIGINT, id BIGINT, label BIGINT"
    ).withColumn("load", F.lit(1))
    tiles = defaultdict(list)
    for row in assign_covering_tiles(members_df, capacity).collect():
        tiles[row.tile].append(row)
    return list(tiles.values())


def test_bucket_members_with_different_labels_are_paired_exactly_once(spark):
    members = [(0, n, 0 if n < 40 else n // 2) for n in range(90)] + [
        (1, 1, 1),
        (1, 2, 2),
        (2, 1, 1),
    ]
    tiles = collect_tiles(spark, members, capacity=10)
    covered_pairs = [
        (a.bucket, *sorted([a.id, b.id]))
        for tile in tiles
        for a, b in combinations(tile, 2)
        if a.side * b.side <= 0 and a.label != b.label
    ]
    assert to_multiset(covered_pairs) == to_multiset(
        (a[0], a[1], b[1])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and a[2] != b[2]
    )
    assert max(map(len, tiles)) < 40


def test_large_single_label_group_is_not_replicated(spark):
    tiles = collect_tiles(
        spark, [(0, n, 0) for n in range(5_000)] + [(0, -1, -1)], capacity=50
    )
    # The row with a different label has its own block and is replicated to each of the group's 100 blocks.
    assert sum(map(len, tiles)) == 5_000 + 1 + 100


def test_tile_is_never_split_across_batches(spark):
    session = prepare_session(spark.newSession())
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    tiles_df = create_df(
        session, [(size,) for size in range(1, 14) for _ in range(size)], "tile BIGINT"
    )

    def count_tile_rows(table):
        return pa.Table.from_struct_array(table["tile"].value_counts())

    assert to_multiset(
        map_tiles(tiles_df, count_tile_rows, "values long, counts long")
    ) == to_multiset((size, size) for size in range(1, 14))


def test_collision_threshold_is_highest_within_miss_rate():
    # For four fair coin flips, the probabilities of fewer than 1, 2 and 3 heads are 1/16, 5/16 and 11/16.
    assert [
        max_collision_threshold(4, 0.5, sixteenths / 16)
        for sixteenths in (0.9, 1, 4.9, 5, 11)
    ] == [0, 1, 1, 2, 3]
    assert max_collision_threshold(64, 1.0, 1e-9) == 64
