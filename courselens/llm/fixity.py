"""Audit the fixity of two WARC archive replicas using Merkle trees.

Each leaf hashes the records that start in one byte range of a file, each internal node hashes its
children in order, and the root represents the whole file. Comparison starts at the roots and descends
only into mismatched nodes, level by level, until it reaches the records that differ.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselens.llm.runtime import prepare_session
from courselens.llm.warc import READABLE
from courselens.operators.joins import lookup_join
from courselens.storage.scratch import materialize

_DETAIL_COLUMNS = ["length", "state", "record_id", "target_uri"]


class TreeShape(NamedTuple):
    """Bytes per leaf, children per node, and number of levels between the leaves and the root."""

    range_bytes: int = 1 << 16
    fanout: int = 32
    inner_levels: int = 2


@dataclass(frozen=True)
class MerkleForest:
    """One Merkle tree per file in a replica.

    ``levels`` is ordered from the segments up to the roots. Each level has ``file``, ``node``, ``parent``
    and ``digest`` columns. For segments, ``node`` is the byte offset.
    """

    shape: TreeShape
    levels: list[DataFrame]

    @classmethod
    def of(cls, segments: DataFrame, shape: TreeShape = TreeShape()) -> MerkleForest:
        """Build Merkle trees from the output of :func:`~courselens.llm.warc.read_segments`.

        Duplicate rows count once. Rows with a null file, offset or digest are dropped. Extra columns are not read.
        """
        prepare_session(segments.sparkSession)
        nodes = segments.select(
            "file", F.col("offset").alias("node"), "digest", *_DETAIL_COLUMNS
        )
        nodes = nodes.dropna(subset=["file", "node", "digest"])
        levels = []
        for width in (shape.range_bytes, *[shape.fanout] * shape.inner_levels, 2**62):
            levels.append(
                materialize(nodes.withColumn("parent", F.expr(f"node div {width}")))
            )
            children = F.sort_array(F.collect_set(F.struct("node", "digest")))
            serialized_children = F.array_join(
                F.transform(
                    children, lambda child: F.concat_ws(":", child.node, child.digest)
                ),
                ",",
            )
            # Include the level in the hash for domain separation, so nodes at different levels cannot match.
            digest = F.sha2(
                F.concat(F.lit(f"{len(levels)}/"), serialized_children), 256
            )
            nodes = (
                levels[-1]
                .groupBy("file", F.col("parent").alias("node"))
                .agg(digest.alias("digest"))
            )
        return cls(shape, [*levels, nodes.withColumn("parent", F.col("node"))])

    @property
    def roots(self) -> DataFrame:
        """The ``root`` digest of each ``file``, to be stored as the archive's fixity record."""
        return self.levels[-1].select("file", F.col("digest").alias("root"))


def compare_roots(primary: MerkleForest, replica: MerkleForest) -> DataFrame:
    """Return ``primary_root``, ``replica_root`` and an ``equal`` flag for each ``file`` on either side.

    A root is null if the file is missing on that side.
    """
    roots = primary.roots.toDF("file", "primary_root").join(
        replica.roots.toDF("file", "replica_root"), "file", "full"
    )
    return roots.withColumn(
        "equal", F.col("primary_root").eqNullSafe(F.col("replica_root"))
    )


def diff_trees(primary: MerkleForest, replica: MerkleForest) -> list[DataFrame]:
    """Return the nodes visited on each ``side`` by level, top-down: all roots, then children of mismatched nodes."""
    if primary.shape != replica.shape:
        raise ValueError("trees of different shapes cannot be compared")
    visited: list[DataFrame] = []
    for primary_level, replica_level in zip(
        reversed(primary.levels), reversed(replica.levels)
    ):
        nodes = _union_sides(primary_level, replica_level)
        if visited:
            unmatched_parents = _filter_unmatched_nodes(visited[-1]).select(
                "file", F.col("node").alias("parent")
            )
            nodes = lookup_join(
                nodes, unmatched_parents, ["file", "parent"], "left_semi"
            )
        visited.append(nodes)
    return visited


def locate_damage(primary: MerkleForest, replica: MerkleForest) -> DataFrame:
    """Return segments that are corrupt or have no identical segment at the same offset on the other side.

    Each row has ``file``, ``side``, ``offset``, ``length``, ``record_id``, ``target_uri`` and a ``finding``:

    - ``unreadable``, ``bad_digest`` or ``empty``: the segment itself is corrupt. Reported even if both sides match.
    - ``moved``: the other side has the same bytes at a different offset. Contiguous moved records are merged
      into one row with the id and URI of the first.
    - ``differs``: the other side has different bytes for the same record id.
    - ``only_here``: the other side has no readable record with this id, so this is the copy to restore from.
    """
    finding = (
        F.when(_on_both_sides("digest"), "moved")
        .when(_on_both_sides("record_id") & F.isnotnull("record_id"), "differs")
        .otherwise("only_here")
    )
    columns = [
        "file",
        "side",
        F.col("node").alias("offset"),
        "length",
        "record_id",
        "target_uri",
    ]
    is_readable = F.col("state") == READABLE
    unmatched_segments = (
        _filter_unmatched_nodes(diff_trees(primary, replica)[-1])
        .distinct()
        .withColumn("finding", finding)
    )
    corrupt_segments = (
        _union_sides(primary.levels[0], replica.levels[0])
        .filter(~is_readable)
        .select(*columns, "state")
        .distinct()
    )
    return _merge_adjacent_findings(
        unmatched_segments.filter(is_readable).select(*columns, "finding")
    ).union(corrupt_segments)


def audit(primary: MerkleForest, replica: MerkleForest) -> DataFrame:
    """Join :func:`compare_roots` with :func:`locate_damage`, returning one row per finding or ``intact`` file."""
    report = compare_roots(primary, replica).join(
        locate_damage(primary, replica), "file", "left"
    )
    return report.withColumn("intact", F.col("equal") & F.isnull("finding"))


def _merge_adjacent_findings(findings: DataFrame) -> DataFrame:
    offset_window = Window.partitionBy("file", "side").orderBy("offset")
    is_moved = F.col("finding") == "moved"
    prev_moved_end = F.lag(F.when(is_moved, F.col("offset") + F.col("length"))).over(
        offset_window
    )
    continues_run = is_moved & (prev_moved_end == F.col("offset"))
    with_run_starts = findings.withColumn(
        "start", F.when(continues_run, None).otherwise(F.col("offset"))
    )
    first_values = (
        F.min_by(name, "offset").alias(name)
        for name in ("record_id", "target_uri", "finding")
    )
    runs = with_run_starts.withColumn(
        "start", F.max("start").over(offset_window)
    ).groupBy("file", "side", "start")
    return runs.agg(F.sum("length").alias("length"), *first_values).withColumnRenamed(
        "start", "offset"
    )


def _union_sides(primary: DataFrame, replica: DataFrame) -> DataFrame:
    return primary.withColumn("side", F.lit("primary")).union(
        replica.withColumn("side", F.lit("replica"))
    )


def _filter_unmatched_nodes(nodes: DataFrame) -> DataFrame:
    return (
        nodes.withColumn("same", _on_both_sides("node", "digest"))
        .filter(~F.col("same"))
        .drop("same")
    )


def _on_both_sides(*keys: str) -> Column:
    key_window = Window.partitionBy("file", *keys)
    return F.min("side").over(key_window) != F.max("side").over(key_window)
