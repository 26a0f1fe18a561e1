"""Detect near-duplicate embeddings using collision-counting locality-sensitive hashing (LSH).

Vectors are sorted along random one-dimensional projections. Two vectors collide on a projection when
one falls within a window centred on the other. Cosine similarity is computed only for pairs with enough
collisions (Huang et al., "Query-aware locality-sensitive hashing", 2015).

A window covers a fixed fraction of all vectors, so scanning whole projections would be quadratic.
Collisions are therefore counted within buckets defined by the sign bits of additional projections,
using enough independent hash tables for a near-duplicate pair to share a bucket with high probability.

Collision counting needs only ids and one byte per projection. Full vectors are joined in only for buckets
where they belong to a candidate pair. Hash tables are processed in small batches to bound disk usage.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import pairwise, starmap
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselens.llm import arrays
from courselens.llm.calibration import max_collision_threshold
from courselens.llm.collisions import find_colliding_pairs
from courselens.llm.runtime import prepare_session, with_arrow_columns
from courselens.llm.tiling import assign_covering_tiles, lowest_reachable, map_tiles
from courselens.operators.joins import lookup_join
from courselens.storage.scratch import materialize, new_scratch_path, scratch_scope

# Per-projection collision probability for a pair at the threshold. Determines the window width.
_COLLISION_CHANCE = 0.95
# Quantization steps per standard deviation, chosen so that a projection fits in one byte.
_STEPS = 40
_PAIRS_AT_ONCE = 4096
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class EmbeddingDedup:
    """Link vectors whose double-precision cosine similarity is at least ``min_cosine``.

    There are no false positives. A pair exactly at the threshold is missed with probability at most
    ``miss_rate`` regardless of input size, and more similar pairs far less often. The target bucket size
    is ``cell_size``, and buckets with more than ``block_size`` vectors are split across tasks. Hash tables
    are processed in batches of ``ways_at_once``. Identical vectors are first deduplicated by a 128-bit hash.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Neither are vectors of different dimensions. Rows with the same ``vec_id`` are reduced to their
    minimum valid vector. Rows with a null id are dropped. Other columns are not read,
    and empty input produces empty output.
    """

    min_cosine: float = 0.95
    miss_rate: float = 1e-6
    projections: int = 32
    cell_size: int = 256
    block_size: int = 1024
    ways_at_once: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine < 1 and 0 < self.miss_rate < 1):
            raise ValueError("min_cosine and miss_rate must lie between 0 and 1")

    @property
    def min_collisions(self) -> int:
        """Minimum collision count for a candidate pair. Uses half of the ``miss_rate`` budget."""
        return max_collision_threshold(
            self.projections, _COLLISION_CHANCE, self.miss_rate / 2
        )

    def cuts(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of hash tables and sign bits per table needed for ``num_vectors`` vectors."""
        num_bits = math.ceil(math.log2(max(num_vectors / self.cell_size, 1)))
        table_miss_rate = 1 - (1 - math.acos(self.min_cosine) / math.pi) ** num_bits
        return (
            math.ceil(math.log(self.miss_rate / 2, table_miss_rate)) if num_bits else 1
        ), num_bits

    def components(self, embeddings: DataFrame) -> DataFrame:
        """Return ``n_links`` (the number of direct neighbours), ``component_id`` and ``kept`` per ``vec_id``.

        ``component_id`` is the minimum id in the connected component, and the vector with that id is kept.
        """
        prepare_session(embeddings.sparkSession)
        valid_embedding = F.when(
            _is_valid_vector(F.col("embedding")), F.col("embedding")
        )
        rows = embeddings.select(
            F.col("vec_id").cast("long"), valid_embedding.alias("embedding")
        ).dropna(subset="vec_id")
        rows = rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        hash_parts = (F.xxhash64(F.lit(seed), "embedding") for seed in (1, 2))
        rows = materialize(
            rows.withColumn(
                "fingerprint", F.when(F.isnotnull("embedding"), F.array(*hash_parts))
            )
        )
        deduplicated = (
            rows.dropna()
            .groupBy("fingerprint")
            .agg(
                F.min("vec_id").alias("id"),
                F.count("*").alias("copies"),
                F.min("embedding").alias("embedding"),
            )
        )
        vectors = materialize(deduplicated)
        num_tables, num_bits = self.cuts(vectors.count())
        table_batches = [
            range(num_tables)[start : start + self.ways_at_once]
            for start in range(0, num_tables, self.ways_at_once)
        ]
        labels = materialize(
            self._cliques(vectors, self._sketched(vectors, table_batches[0], num_bits))
        )
        edges = reduce(
            DataFrame.union,
            (
                self._links(vectors, labels, table_ids, num_bits)
                for table_ids in table_batches
            ),
        )
        components = lowest_reachable(edges.select("id", "other").union(labels))

        clique_degrees = (
            labels.join(vectors, "id")
            .groupBy("label")
            .agg((F.sum("copies") - 1).alias("links"))
        )
        link_counts = (
            lookup_join(labels, clique_degrees, "label")
            .select("id", "links")
            .union(edges.select("id", "links"))
        )
        vector_stats = vectors.join(
            link_counts.groupBy("id").agg(F.sum("links").alias("links")), "id"
        )
        vector_stats = lookup_join(vector_stats, components, "id", "left").select(
            "fingerprint", "id", "links", "component_id"
        )
        component_id = F.coalesce("component_id", "id", "vec_id")
        return lookup_join(rows, vector_stats, "fingerprint", "left").select(
            "vec_id",
            F.zeroifnull("links").alias("n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("vec_id")).alias("kept"),
        )

    def _links(
        self, vectors: DataFrame, labels: DataFrame, table_ids: range, num_bits: int
    ) -> DataFrame:
        """Return links for pairs whose first shared bucket is in one of the hash tables in ``table_ids``."""
        spark = vectors.sparkSession
        schema = "id long, links long, other long"
        output_path = new_scratch_path(spark)
        with scratch_scope(spark):
            sketches = materialize(
                self._sketched(vectors, table_ids, num_bits).join(labels, "id")
            )
            members = sketches.select(
                "id", "label", "sketch", F.posexplode("cells").alias("way", "bucket")
            )
            tiles = self._tiles(members)
            candidates = materialize(
                map_tiles(tiles, self._passing_members, tiles.schema.toDDL())
            )
            verify = partial(
                _apply_per_dimension, partial(self._links_in_tiles, table_ids, num_bits)
            )
            map_tiles(
                lookup_join(candidates, vectors.drop("fingerprint"), "id"),
                verify,
                schema,
            ).write.parquet(output_path)
        return spark.read.schema(schema).parquet(output_path)

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Assign bucket members to tiles. Only oversized buckets are split, so other rows are shuffled once."""
        oversized_buckets = materialize(
            members.groupBy("bucket").count().filter(F.col("count") > self.block_size)
        )
        unsplit_tiles = lookup_join(
            members, oversized_buckets, "bucket", "left_anti"
        ).withColumns({"tile": F.col("bucket"), "side": F.lit(0)})
        skewed_members = lookup_join(
            members, oversized_buckets, "bucket", "left_semi"
        ).withColumn("load", F.lit(1))
        return unsplit_tiles.unionByName(
            assign_covering_tiles(skewed_members, self.block_size).drop("load")
        ).drop("bucket")

    def _sketched(
        self, vectors: DataFrame, table_ids: range, num_bits: int
    ) -> DataFrame:
        """Return each ``id`` with its bucket per hash table (``cells``) and quantized projections (``sketch``)."""
        compute_sketches = partial(self._sketches, table_ids, num_bits)
        sketches = with_arrow_columns(
            vectors, compute_sketches, "cells array<long>, sketch binary", "embedding"
        )
        return sketches.select("id", "cells", "sketch")

    def _cliques(self, vectors: DataFrame, sketches: DataFrame) -> DataFrame:
        """Assign each ``id`` a clique ``label``, shared only by vectors that are all pairwise linked.

        Vectors within half the threshold angle of an oversized bucket's centroid form a clique. Counting
        their links without enumerating them keeps the cost linear for very large near-duplicate clusters.
        """
        members = sketches.select("id", F.explode("cells").alias("cell"))
        oversized_buckets = (
            members.groupBy("cell").count().filter(F.col("count") > self.block_size)
        )
        largest_bucket = F.max(F.struct("count", "cell"))["cell"].alias("cell")
        assignments = (
            lookup_join(members, oversized_buckets, "cell")
            .groupBy("id")
            .agg(largest_bucket)
        )
        bucket_vectors = materialize(
            vectors.join(assignments, "id").select(
                "id", "cell", _scale_by_max_abs("embedding").alias("vector")
            )
        )
        centroids = (
            bucket_vectors.select("cell", F.posexplode("vector").alias("axis", "value"))
            .groupBy("cell", "axis")
            .agg(F.avg("value").alias("value"))
            .groupBy("cell")
            .agg(
                F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
                    "centre"
                )
            )
        )
        min_centroid_cosine = (
            math.cos(math.acos(self.min_cosine) / 2) + _ROUNDING_MARGIN
        )
        norm_product = F.sqrt(_dot("vector", "vector") * _dot("centre", "centre"))
        clique_members = lookup_join(bucket_vectors, centroids, "cell").filter(
            _dot("vector", "centre") > min_centroid_cosine * norm_product
        )
        clique_members = materialize(clique_members.select("id", "cell"))
        labels = lookup_join(
            clique_members,
            clique_members.groupBy("cell").agg(F.min("id").alias("label")),
            "cell",
        )
        return vectors.join(labels, "id", "left").select(
            "id", F.coalesce("label", "id").alias("label")
        )

    def _sketches(
        self, table_ids: range, num_bits: int, embeddings: pa.Array
    ) -> pa.StructArray:
        lengths = pc.list_value_length(embeddings).to_numpy()
        buckets = np.zeros((len(embeddings), len(table_ids)), np.int64)
        sketches = np.zeros((len(embeddings), self.projections), np.int8)
        for length in np.unique(lengths).tolist():
            vectors = _to_scaled_doubles(embeddings.filter(lengths == length))
            buckets[lengths == length] = self._cells(vectors, table_ids, num_bits)
            unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            projected = unit_vectors @ _random_projections(
                length, self.projections, self.seed, 0
            )
            sketches[lengths == length] = np.rint(projected * _STEPS).clip(-128, 127)
        bucket_lists = arrays.to_list_array(
            buckets.ravel(), np.full(len(buckets), len(table_ids))
        )
        return pa.StructArray.from_arrays(
            [bucket_lists, pa.array(map(bytes, sketches), pa.binary())],
            ["cells", "sketch"],
        )

    def _cells(
        self, vectors: np.ndarray, table_ids: range, num_bits: int
    ) -> np.ndarray:
        length = vectors.shape[1]
        buckets = np.zeros((len(vectors), len(table_ids)), np.uint64)
        for column, table_id in enumerate(table_ids):
            sign_bits = (
                vectors @ _random_projections(length, num_bits, self.seed, table_id + 1)
                > 0
            )
            buckets[:, column] = sign_bits @ (1 << np.arange(num_bits, dtype=np.uint64))
        return arrays.mixed(
            buckets
            + arrays.odd_multipliers(table_ids.stop, seed=length)[table_ids.start :]
        )

    def _passing_pairs(
        self, tiles: pa.Table
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each tile's row slice and the indices of its eligible pairs that meet the collision threshold."""
        sides = tiles["side"].to_numpy()
        labels = tiles["label"].to_numpy()
        sketches = np.frombuffer(b"".join(tiles["sketch"].to_numpy()), np.int8).reshape(
            len(tiles), -1
        )
        radius = math.sqrt(2 - 2 * self.min_cosine) * NormalDist().inv_cdf(
            (1 + _COLLISION_CHANCE) / 2
        )
        # Quantization increases the distance between two projections by less than one step.
        radius = math.ceil(radius * _STEPS)
        min_collisions = self.min_collisions
        for tile in starmap(
            slice,
            pairwise(
                [0, *np.flatnonzero(np.diff(tiles["tile"].to_numpy())) + 1, len(tiles)]
            ),
        ):
            queries = np.flatnonzero(sides[tile] <= 0)
            targets = np.flatnonzero(sides[tile] >= 0)
            left, right = find_colliding_pairs(
                sketches[tile][queries], sketches[tile][targets], radius, min_collisions
            )
            left, right = queries[left], targets[right]
            is_candidate = (labels[tile][left] != labels[tile][right]) & (
                (left < right) | (sides[tile.start] != 0)
            )
            yield tile, left[is_candidate], right[is_candidate]

    def _passing_members(self, tiles: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tiles), bool)
        for tile, left, right in self._passing_pairs(tiles):
            is_candidate[tile][left] = is_candidate[tile][right] = True
        return tiles.filter(is_candidate)

    def _links_in_tiles(
        self, table_ids: range, num_bits: int, tiles: pa.Table
    ) -> pa.Table:
        """Return each linked vector's link count and component representative (``other``) within each tile."""
        ids, duplicate_counts, table_offsets = (
            tiles[name].to_numpy() for name in ("id", "copies", "way")
        )
        vectors = _to_scaled_doubles(tiles["embedding"])
        norms = np.linalg.norm(vectors, axis=1)
        buckets = self._cells(vectors, range(table_ids.stop), num_bits)
        link_counts = np.zeros(len(ids), np.int64)
        representatives = ids.copy()
        for tile, left, right in self._passing_pairs(tiles):
            # A pair may share a bucket in several hash tables. Count it only in the first.
            earlier_buckets = buckets[:, : table_ids[table_offsets[tile.start]]]
            is_linked = np.zeros(len(left), bool)
            for start in range(0, len(left), _PAIRS_AT_ONCE):
                left_rows, right_rows = (
                    rows[start : start + _PAIRS_AT_ONCE] + tile.start
                    for rows in (left, right)
                )
                new_pairs = np.flatnonzero(
                    (earlier_buckets[left_rows] != earlier_buckets[right_rows]).all(
                        axis=1
                    )
                )
                left_rows = left_rows[new_pairs]
                right_rows = right_rows[new_pairs]
                cosines = np.einsum(
                    "ij,ij->i", vectors[left_rows], vectors[right_rows]
                ) / (norms[left_rows] * norms[right_rows])
                is_linked[start + new_pairs] = cosines >= self.min_cosine
            if is_linked.any():
                src = np.append(left[is_linked], right[is_linked])
                dst = np.append(right[is_linked], left[is_linked])
                link_counts[tile] = np.bincount(
                    src, duplicate_counts[tile][dst], len(ids[tile])
                )
                representatives[tile] = ids[tile][
                    _connected_components(len(ids[tile]), src, dst)
                ]
        return pa.table(
            {"id": ids, "links": link_counts, "other": representatives}
        ).filter(link_counts > 0)


def _apply_per_dimension(
    function: Callable[[pa.Table], pa.Table], tiles: pa.Table
) -> pa.Table:
    lengths = pc.list_value_length(tiles["embedding"]).to_numpy()
    return pa.concat_tables(
        function(tiles.filter(lengths == length)) for length in np.unique(lengths)
    )


def _is_valid_vector(vector: Column) -> Column:
    return F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )


def _scale_by_max_abs(vector_col: str) -> Column:
    max_abs = F.greatest(F.array_max(vector_col), -F.array_min(vector_col))
    return F.zip_with(
        vector_col,
        F.array_repeat(max_abs, F.size(vector_col)),
        lambda value, scale: value / scale,
    )


def _dot(left: str, right: str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _to_scaled_doubles(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return float64 vectors, each scaled by a power of two to keep squares in range without changing cosines."""
    vectors = arrays.to_matrix(embeddings).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


@lru_cache(maxsize=256)
def _random_projections(length: int, count: int, seed: int, draw: int) -> np.ndarray:
    return np.random.default_rng([seed, length, draw]).standard_normal((length, count))


def _connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the minimum index in its component. Edges must be given in both directions."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return labels
