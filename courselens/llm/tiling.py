"""Split the pairwise comparisons within a bucket into tiles of bounded size.

Bucket members are hash-partitioned into blocks, and a tile is one block or a pair of blocks. Member
pairs are only materialized inside the task that processes their tile.

Each member has a ``bucket``, an ``id`` and a ``load``, the amount of block capacity it uses. Within a
tile, two members are compared unless they have the same non-zero ``side``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselens.operators.graphs import connected_components
from courselens.operators.joins import lookup_join
from courselens.session import get_shuffle_partitions
from courselens.storage.scratch import materialize


def assign_overlapping_blocks(members: DataFrame, capacity: int) -> DataFrame:
    """Assign each member to one or two single-block tiles, dropping buckets with only one member.

    A bucket that fits in one block is compared exhaustively. Larger buckets are flagged as ``split``.
    Their blocks overlap, so matches found within blocks connect most of a duplicate cluster.
    """
    layout = (
        members.groupBy("bucket")
        .agg(
            F.ceil(F.sum("load") / capacity).alias("blocks"),
            F.count("*").alias("members"),
        )
        .filter(F.col("members") > 1)
    )
    block = F.explode(
        F.array_distinct(
            F.array(*(_hash_to_block(F.col("blocks"), seed) for seed in (0, 1)))
        )
    )
    return (
        lookup_join(members, layout, "bucket")
        .select(
            *members.columns, (F.col("blocks") > 1).alias("split"), block.alias("block")
        )
        .select(
            *members.columns,
            "split",
            F.xxhash64("bucket", "block").alias("tile"),
            F.lit(0).alias("side"),
        )
    )


def assign_covering_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Assign members to tiles so that each pair in a bucket is compared exactly once, unless it shares a ``label``.

    Members with the same label do not need to be compared. A bucket's dominant label gets dedicated
    blocks that are never paired with each other, so however large that group is, it is only compared
    against members outside it.
    """
    dominant_label = F.max(F.struct("load", "label"))
    layout = (
        members.groupBy("bucket", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(F.sum("load").alias("total"), dominant_label.alias("largest"))
        .filter(F.col("total") > F.col("largest.load"))
        .withColumn("largest", F.when(F.col("total") > capacity, F.col("largest")))
        .select(
            "bucket",
            F.col("largest.label").alias("settled_label"),
            F.ceil(F.zeroifnull("largest.load") / capacity).alias("settled"),
            F.ceil((F.col("total") - F.zeroifnull("largest.load")) / capacity).alias(
                "open"
            ),
        )
    )
    is_dominant = F.col("label") == F.col("settled_label")
    n_open = F.col("open")
    own_block = F.when(
        is_dominant, n_open + _hash_to_block(F.col("settled"), 0)
    ).otherwise(_hash_to_block(n_open, 0))
    n_tiles = F.when(is_dominant, n_open).otherwise(n_open + F.col("settled"))
    return (
        lookup_join(members, layout, "bucket")
        .select(
            *members.columns,
            own_block.alias("own"),
            F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("other"),
        )
        .select(
            *members.columns,
            F.xxhash64(
                "bucket", F.least("own", "other"), F.greatest("own", "other")
            ).alias("tile"),
            F.signum(F.col("own") - F.col("other")).cast("int").alias("side"),
        )
    )


def map_tiles(
    tiles: DataFrame, function: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``function`` to Arrow tables containing one or more complete tiles, sorted by ``tile``.

    Tiles are batched because most have only two or three rows, so per-tile call overhead would dominate.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _iter_complete_tiles(batches):
            yield from function(table).to_batches()

    # Use a fixed partition count, since a tile's size in bytes is a poor estimate of its compute cost.
    repartitioned = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), "tile"
    )
    return repartitioned.sortWithinPartitions("tile").mapInArrow(
        process_partition, schema
    )


def lowest_reachable(edges: DataFrame) -> DataFrame:
    """Return each ``id`` linked to another, with the minimum id in its connected component as ``component_id``."""
    components = materialize(connected_components(edges.toDF("node", "neighbour")))
    min_ids = components.groupBy("component").agg(F.min("node").alias("component_id"))
    return lookup_join(components, min_ids, "component").select(
        F.col("node").alias("id"), "component_id"
    )


def _hash_to_block(n_blocks: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64("id", "bucket", F.lit(seed)), n_blocks)


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        if last_tile_start or (pending and pending[0]["tile"][0] != batch["tile"][0]):
            yield pa.Table.from_batches([*pending, batch[:last_tile_start]])
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield pa.Table.from_batches(pending)
