"""Exact top-k search by inner product, as a Voronoi kNN join (Lu et al., "Efficient Processing of k Nearest
Neighbor Joins using MapReduce", 2012).

The metric is angular distance, which satisfies the triangle inequality. If a query q is within angle r of
a pivot and a vector x is at angle a >= r from that pivot, their score is at most ``|q| |x| cos(a - r)``.

1. Assign each query and data vector to the Voronoi cell of its nearest pivot.
2. Summarise each data cell by its size, radius, norm range and a few witnesses (representative vectors).
   A query's k-th best witness score is a lower bound (``floor``) on its top-k scores. Summarise each query
   cell by its radius and minimum lower bound.
3. Group neighbouring query cells. Replicate a data vector only to groups whose lower bounds it may reach.
4. For each tile (queries from one group and one block of its data), score every data cell against the
   queries that the bounds do not rule out.

The bounds only affect pruning, never the result. On unclustered data they prune little, and the join
costs the same as a blocked matrix multiplication.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.llm import arrays
from courselens.llm.runtime import prepare_session, with_arrow_columns
from courselens.llm.tiling import map_tiles
from courselens.operators.ranking import first_per_key, top_n_per_key
from courselens.session import get_shuffle_partitions
from courselens.storage.scratch import materialize

_MATCHES = "query_id long, vec_id long, score long"
_INTEGER_BITS = {"tinyint": 7, "smallint": 15, "int": 31, "bigint": 63}
_LONG_MAX = 2**63 - 1

# Angular and relative tolerance applied to every bound. It far exceeds their rounding errors.
_SLACK = 1e-5
# Number of matrix entries a task computes per chunk.
_MATRIX_ENTRIES = 1 << 21


@dataclass(frozen=True)
class VoronoiJoin:
    """Finds the ``k`` vectors with the highest inner product for each query.

    Each component x is quantised to the integer ``floor(scale * x)``, so scores and ties are exact. Up to
    ``max_pivots`` pivots are fitted on ``sample_per_pivot`` rows each. Only that sample and ``k + 1``
    witnesses per cell are collected to the driver. A task holds about ``tile_bytes`` each of queries and
    data. None of those three settings changes the result.
    """

    k: int = 5
    scale: float = 256.0
    max_pivots: int = 1024
    sample_per_pivot: int = 16
    tile_bytes: int = 64 << 20

    def top_k(self, queries: DataFrame, vectors: DataFrame) -> DataFrame:
        """Return each query's top ``k`` matches as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. If either input
        is empty, so is the result.

        Every row of ``vectors`` is a candidate unless it has the query's id, so duplicate rows can occupy
        several ranks. Ties are broken by ascending id, and with fewer than ``k`` candidates all are returned.
        Queries are deduplicated by id, keeping the vector that sorts first. Shorter vectors, including empty
        ones, are zero-padded. A row is dropped if its id, its vector or any component is null or not
        finite. Components and scores that overflow 64 bits are clamped to +/-(2^63 - 1).
        """
        spark = prepare_session(vectors.sparkSession)
        queries, data = first_per_key(
            self._quantised(queries), ["id"], ["vector"]
        ), self._quantised(vectors)
        combined = data.withColumn("is_data", F.lit(True)).union(
            queries.withColumn("is_data", F.lit(False))
        )
        max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"), F.lit(0))
        n_data, n_queries, width, max_abs = combined.agg(
            F.count_if("is_data"),
            F.count_if(~F.col("is_data")),
            F.max(F.size("vector")),
            F.max(max_abs),
        ).first()
        if not n_data or not n_queries:
            return self._ranked(spark.createDataFrame([], _MATCHES))
        width = max(width, 1)
        queries, data = (
            _pad_and_downcast(df, width, max_abs) for df in (queries, data)
        )

        broadcast = spark.sparkContext.broadcast
        pivots = broadcast(self._pivots(data, n_data))
        cell_args = (
            partial(_assign_cells, pivots),
            "cell int, angle double, norm double",
            "vector",
        )
        data = materialize(with_arrow_columns(data, *cell_args))
        bounds_fn = partial(
            _score_lower_bounds, self.k, broadcast(self._witnesses(data))
        )
        queries = materialize(
            with_arrow_columns(
                with_arrow_columns(queries, *cell_args),
                bounds_fn,
                "floor double",
                "id",
                "vector",
            )
        )

        # Square tiles minimise replication. Use the largest that fit in memory and still give every task a tile.
        side = (
            min(
                math.isqrt(n_queries * n_data // get_shuffle_partitions(spark)),
                self.tile_bytes // (4 * width),
            )
            + 1
        )
        layout = broadcast(
            _TileLayout.of(
                pivots.value,
                _collect_cell_stats(queries),
                _collect_cell_stats(data),
                side,
            )
        )
        tiles = _assign_tiles(queries, layout, is_query=True).unionByName(
            _assign_tiles(data, layout, is_query=False), allowMissingColumns=True
        )
        return self._ranked(
            map_tiles(tiles, partial(_search_tiles, self.k, pivots), _MATCHES)
        )

    def _quantised(self, df: DataFrame) -> DataFrame:
        df = df.select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
        ).toDF("id", "vector")
        # Also drops null and NaN components: a null makes the predicate null, and NaN compares greater than any number.
        valid_df = df.filter(
            F.isnotnull("id") & F.forall("vector", lambda x: F.abs(x) < math.inf)
        )
        # floor() already saturates at the int64 limits, but the minimum cannot be negated, so clamp to -_LONG_MAX.
        quantised = F.transform(
            "vector", lambda x: F.greatest(F.floor(x * self.scale), F.lit(-_LONG_MAX))
        )
        return valid_df.withColumn("vector", quantised)

    def _pivots(self, data: DataFrame, n_rows: int) -> np.ndarray:
        """Fit unit-length pivots with a few iterations of spherical k-means on a hash-based sample."""
        n_pivots = min(math.isqrt(n_rows), self.max_pivots)
        sample_size = n_pivots * self.sample_per_pivot
        hash_bucket = F.pmod(F.xxhash64("id"), F.lit(n_rows))
        sample = (
            data.filter(hash_bucket < 2 * sample_size)
            .orderBy(hash_bucket, "id")
            .limit(sample_size)
            .select("vector")
        )
        points = _unit_vectors(
            arrays.to_matrix(
                sample.union(data.select("vector").limit(1)).toArrow()["vector"]
            )
        )
        pivots = points[:n_pivots]
        for _ in range(4):
            sums = np.zeros_like(pivots)
            for chunk in _chunk_slices(len(points), len(pivots)):
                np.add.at(
                    sums, (points[chunk] @ pivots.T).argmax(axis=1), points[chunk]
                )
            pivots = np.unique(_unit_vectors(sums), axis=0)
        return pivots

    def _witnesses(self, data: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Collect the ids and vectors of the ``k + 1`` rows per cell with the largest projection onto the pivot.

        The extra row is needed because one witness may be the query itself.
        """
        projection = F.col("norm") * F.cos("angle")
        witnesses = (
            top_n_per_key(
                data, ["cell"], [projection.desc(), "id"], self.k + 1, "place"
            )
            .select("id", "vector")
            .toArrow()
        )
        return witnesses["id"].to_numpy(), arrays.to_matrix(witnesses["vector"])

    def _ranked(self, matches: DataFrame) -> DataFrame:
        top_matches = top_n_per_key(
            matches, ["query_id"], [F.desc("score"), "vec_id"], self.k, "rank"
        )
        return top_matches.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _TileLayout:
    """Maps queries and data vectors to tiles.

    Each group's queries are hash-partitioned into bands; only a skewed cell produces more than one band.
    The group's candidate data cells are concatenated and split into blocks. A tile is a (band, block) pair.
    """

    side: int
    # One entry per query cell, ordered by group.
    pivots: np.ndarray
    radii: np.ndarray
    floors: np.ndarray
    # One entry per group.
    first_cells: np.ndarray
    bands: np.ndarray
    blocks: np.ndarray
    # Indexed by cell id; `starts` has one row per group, with -1 for cells pruned from that group.
    group_of: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(
        cls,
        pivots: np.ndarray,
        query_stats: dict[str, np.ndarray],
        data_stats: dict[str, np.ndarray],
        side: int,
    ) -> _TileLayout:
        cell_order = _nearest_neighbour_order(pivots[query_stats["cell"]])
        query_stats = {name: values[cell_order] for name, values in query_stats.items()}
        groups = _group_by_size_limit(query_stats["size"], side)
        first_cells = np.flatnonzero(np.diff(groups, prepend=-1))

        min_angles = (
            _pairwise_angles(pivots[query_stats["cell"]], pivots[data_stats["cell"]])
            - query_stats["radius"][:, None]
            - data_stats["radius"]
        )
        is_candidate = (
            _score_upper_bound(
                min_angles, data_stats["least_norm"], data_stats["greatest_norm"]
            )
            >= query_stats["floor"][:, None]
        )
        sizes, group_of = np.zeros((2, len(pivots)), np.int64)
        sizes[data_stats["cell"]], group_of[query_stats["cell"]] = (
            data_stats["size"],
            groups,
        )
        needs_cell = np.zeros((len(first_cells), len(pivots)), bool)
        needs_cell[:, data_stats["cell"]] = np.logical_or.reduceat(
            is_candidate, first_cells
        )
        ends = (needs_cell * sizes).cumsum(axis=1)
        return cls(
            side=side,
            pivots=pivots[query_stats["cell"]],
            radii=query_stats["radius"],
            floors=query_stats["floor"],
            first_cells=first_cells,
            bands=-(-np.add.reduceat(query_stats["size"], first_cells) // side),
            blocks=-(-ends[:, -1] // side),
            group_of=group_of,
            sizes=sizes,
            starts=np.where(needs_cell, ends - sizes, -1),
        )

    def query_tiles(self, cells: np.ndarray, hashes: np.ndarray) -> pa.ListArray:
        """Return the ids of all tiles in each query's band."""
        groups = self.group_of[cells]
        band_starts = (
            self._first_tiles(groups)
            + hashes % self.bands[groups] * self.blocks[groups]
        )
        return arrays.to_list_array(
            arrays.concat_ranges(band_starts, self.blocks[groups]), self.blocks[groups]
        )

    def data_tiles(
        self, cells: np.ndarray, hashes: np.ndarray, vectors: np.ndarray
    ) -> pa.ListArray:
        """Return the tile ids of each vector's block in every group where it may reach a query cell's lower bound."""
        is_candidate = self.starts.T[cells] >= 0
        for chunk in _chunk_slices(len(vectors), len(self.pivots)):
            norms = _norms(vectors[chunk])[:, None]
            upper_bounds = _score_upper_bound(
                _pairwise_angles(_unit_vectors(vectors[chunk]), self.pivots)
                - self.radii,
                norms,
                norms,
            )
            is_candidate[chunk] &= np.logical_or.reduceat(
                upper_bounds >= self.floors, self.first_cells, axis=1
            )
        rows, groups = np.nonzero(is_candidate)
        blocks = (
            self.starts[groups, cells[rows]] + hashes[rows] % self.sizes[cells[rows]]
        ) // self.side
        bands = self.bands[groups]
        band_offsets = arrays.concat_ranges(np.zeros_like(bands), bands) * np.repeat(
            self.blocks[groups], bands
        )
        return arrays.to_list_array(
            np.repeat(self._first_tiles(groups) + blocks, bands) + band_offsets,
            is_candidate @ self.bands,
        )

    def _first_tiles(self, groups: np.ndarray) -> np.ndarray:
        return arrays.lengths_to_offsets(self.bands * self.blocks)[groups]


def _pad_and_downcast(df: DataFrame, width: int, max_abs: int) -> DataFrame:
    """Zero-pad vectors to ``width`` and cast to the narrowest integer type that fits, as they are shuffled repeatedly."""
    element_type = next(
        name for name, bits in _INTEGER_BITS.items() if max_abs < 1 << bits
    )
    padding = F.array_repeat(F.lit(0).cast("long"), width - F.size("vector"))
    return df.withColumn(
        "vector", F.concat("vector", padding).cast(f"array<{element_type}>")
    )


def _collect_cell_stats(df: DataFrame) -> dict[str, np.ndarray]:
    """Collect statistics for each non-empty cell to the driver, at most one row per pivot."""
    stats_df = df.groupBy("cell").agg(
        F.count("*").alias("size"),
        F.max("angle").alias("radius"),
        F.min("norm").alias("least_norm"),
        F.max("norm").alias("greatest_norm"),
        *([F.min("floor").alias("floor")] if "floor" in df.columns else []),
    )
    table = stats_df.toArrow().sort_by("cell")
    return {name: table[name].to_numpy() for name in table.column_names}


def _assign_tiles(df: DataFrame, layout: Broadcast, is_query: bool) -> DataFrame:
    def compute_tile_ids(
        cells: pa.Array, hashes: pa.Array, vectors: pa.Array
    ) -> pa.StructArray:
        cells_and_hashes = cells.to_numpy(), hashes.to_numpy()
        if is_query:
            return pa.StructArray.from_arrays(
                [layout.value.query_tiles(*cells_and_hashes)], ["tile"]
            )
        return pa.StructArray.from_arrays(
            [layout.value.data_tiles(*cells_and_hashes, arrays.to_matrix(vectors))],
            ["tile"],
        )

    tiled_df = with_arrow_columns(
        df, compute_tile_ids, "tile array<long>", "cell", F.xxhash64("id"), "vector"
    )
    return tiled_df.withColumns(
        {"tile": F.explode("tile"), "is_query": F.lit(is_query)}
    )


def _assign_cells(pivots: Broadcast, vectors: pa.Array) -> pa.StructArray:
    matrix = arrays.to_matrix(vectors)
    directions = _unit_vectors(matrix)
    chunks = _chunk_slices(len(matrix), len(pivots.value))
    cells = np.concatenate(
        [(directions[chunk] @ pivots.value.T).argmax(axis=1) for chunk in chunks]
    )
    angles = np.arccos((directions * pivots.value[cells]).sum(axis=1).clip(-1, 1))
    return pa.StructArray.from_arrays(
        [cells.astype(np.int32), angles, _norms(matrix)], ["cell", "angle", "norm"]
    )


def _score_lower_bounds(
    k: int, witnesses: Broadcast, ids: pa.Array, vectors: pa.Array
) -> pa.StructArray:
    """Compute each query's lower bound: its k-th best witness score, divided by the query's norm."""
    witness_ids, witness_vectors = witnesses.value
    ids = ids.to_numpy()
    matrix = arrays.to_matrix(vectors)
    floors = np.full(len(ids), -np.inf)
    if len(witness_ids) >= k:
        tolerance = _SLACK**2 * _norms(witness_vectors)
        for chunk in _chunk_slices(len(ids), len(witness_ids)):
            scores = (
                _unit_vectors(matrix[chunk]) @ witness_vectors.T.astype(float)
                - tolerance
            )
            scores[ids[chunk, None] == witness_ids] = -np.inf
            floors[chunk] = np.partition(scores, -k, axis=1)[:, -k]
    return pa.StructArray.from_arrays(
        [_relax_bounds_for_ties(floors, _norms(matrix))], ["floor"]
    )


def _relax_bounds_for_ties(floors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Relax lower bounds that would prune ties caused by a zero query vector or by scores clamped to int64."""
    limits = _LONG_MAX / 2 / np.maximum(norms, 1)
    return np.where(
        (norms > 0) & (floors > -limits), np.minimum(floors, limits), -np.inf
    )


def _search_tiles(k: int, pivots: Broadcast, tiles: pa.Table) -> pa.Table:
    matches = [
        _search_tile(k, pivots.value, tiles[tile_slice])
        for tile_slice in _run_slices(tiles["tile"].to_numpy())
    ]
    return pa.table(list(np.hstack(matches)), ["query_id", "vec_id", "score"])


def _search_tile(k: int, pivots: np.ndarray, tile: pa.Table) -> np.ndarray:
    """Return each query's top ``k`` matches in a tile, as three rows: query ids, vector ids and scores."""
    is_query = tile["is_query"].to_numpy()
    queries = tile.filter(is_query)
    data = tile.filter(~is_query).sort_by([("cell", "ascending"), ("id", "ascending")])
    if not len(queries) or not len(data):
        return np.zeros((3, 0), np.int64)
    query_ids, query_norms, floors = (
        queries[name].to_numpy() for name in ("id", "norm", "floor")
    )
    ids, cells, angles, norms = (
        data[name].to_numpy() for name in ("id", "cell", "angle", "norm")
    )
    query_vectors, data_vectors = (
        arrays.to_matrix(table["vector"]) for table in (queries, data)
    )
    directions = _unit_vectors(query_vectors)
    top_k = _TopK(len(query_vectors), k)
    for cell_slice in _run_slices(cells):
        min_angles = (
            _pairwise_angles(directions, pivots[cells[cell_slice][:1]])[:, 0]
            - angles[cell_slice].max()
        )
        candidate_rows = np.flatnonzero(
            _score_upper_bound(
                min_angles, norms[cell_slice].min(), norms[cell_slice].max()
            )
            >= floors
        )
        min_scores = (floors - _SLACK * (1 + np.abs(floors))) * np.maximum(
            query_norms, 1
        )
        for chunk in _chunk_slices(len(candidate_rows), len(ids[cell_slice])):
            rows = candidate_rows[chunk]
            scores = _exact_inner_products(
                data_vectors[cell_slice],
                norms[cell_slice],
                query_vectors.take(rows, axis=0),
                query_norms[rows],
            )
            # Most cells have no match for most queries, so only rank queries with a score that reaches their lower bound.
            matched = np.flatnonzero(scores.max(axis=0) >= min_scores[rows])
            rows = rows[matched]
            scores = scores.T[matched].astype(np.int64)
            scores[query_ids[rows, None] == ids[cell_slice]] = _TopK.NONE
            top_k.offer(rows, scores, ids[cell_slice])
        floors = np.maximum(
            floors,
            _relax_bounds_for_ties(
                top_k.scores[:, -1] / np.maximum(query_norms, 1), query_norms
            ),
        )
    rows, ranks = np.nonzero(top_k.scores > _TopK.NONE)
    return np.stack(
        [query_ids[rows], top_k.ids[rows, ranks], top_k.scores[rows, ranks]]
    )


def _exact_inner_products(
    data: np.ndarray,
    data_norms: np.ndarray,
    queries: np.ndarray,
    query_norms: np.ndarray,
) -> np.ndarray:
    """Compute inner products in the fastest dtype that is exact. No partial sum exceeds the product of the norms."""
    upper_bounds = data_norms * query_norms.max()
    dtype = (
        np.float32
        if upper_bounds.max() < 2**23
        else np.float64 if upper_bounds.max() < 2**52 else np.int64
    )
    scores = data.astype(dtype) @ queries.astype(dtype).T
    for row in np.flatnonzero(upper_bounds >= 2**62):
        may_overflow = data_norms[row] * query_norms >= 2**62
        scores[row, may_overflow] = (
            queries[may_overflow].astype(object) @ data[row].astype(object)
        ).clip(-_LONG_MAX, _LONG_MAX)
    return scores


class _TopK:
    """Tracks each query's running top-k scores and vector ids, in descending score order."""

    NONE = -_LONG_MAX - 1

    def __init__(self, n_queries: int, k: int):
        self.scores = np.full((n_queries, k), self.NONE)
        self.ids = np.zeros((n_queries, k), np.int64)

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidate ``scores`` into the top-k of the queries at ``rows``. Vector ``ids`` must be ascending."""
        for _ in range(self.scores.shape[1]):
            columns = scores.argmax(axis=1)
            max_scores = scores[np.arange(len(rows)), columns]
            kth_scores = self.scores[rows, -1]
            is_better = (max_scores > kth_scores) | (
                (max_scores == kth_scores) & (ids[columns] < self.ids[rows, -1])
            )
            rows = rows[is_better]
            scores = scores[is_better]
            columns = columns[is_better]
            self.scores[rows, -1], self.ids[rows, -1] = (
                max_scores[is_better],
                ids[columns],
            )
            scores[np.arange(len(rows)), columns] = self.NONE
            order = rows[:, None], np.lexsort((self.ids[rows], ~self.scores[rows]))
            self.scores[rows], self.ids[rows] = self.scores[order], self.ids[order]


def _score_upper_bound(
    min_angle: np.ndarray, min_norm: np.ndarray, max_norm: np.ndarray
) -> np.ndarray:
    """Return an upper bound on a unit vector's score with vectors in the norm range and at least ``min_angle`` away."""
    cosine = np.cos(np.maximum(min_angle - _SLACK, 0)) + _SLACK
    return np.maximum(cosine * min_norm, cosine * max_norm) + _SLACK


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(float), axis=1)


def _unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Normalise vectors to unit length. Zero vectors map to the first axis, as direction does not affect their scores."""
    norms = _norms(vectors)
    directions = vectors / np.where(norms > 0, norms, 1)[:, None]
    directions[norms == 0, 0] = 1
    return directions


def _pairwise_angles(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.arccos((left @ right.T).clip(-1, 1))


def _nearest_neighbour_order(directions: np.ndarray) -> list[int]:
    """Return indices ordered greedily so that each direction is followed by its nearest unvisited neighbour."""
    similarity, order = directions @ directions.T, [0]
    for _ in directions[1:]:
        similarity[:, order[-1]] = -np.inf
        order.append(int(similarity[order[-1]].argmax()))
    return order


def _group_by_size_limit(sizes: np.ndarray, limit: int) -> np.ndarray:
    """Assign group ids to consecutive entries totalling at most ``limit``. An oversized entry gets its own group."""
    starts_group = np.zeros(len(sizes), bool)
    group_size = limit
    for index, size in enumerate(sizes):
        starts_group[index] = group_size + size > limit
        group_size = size if starts_group[index] else group_size + size
    return starts_group.cumsum() - 1


def _run_slices(values: np.ndarray) -> list[slice]:
    return [
        slice(*bounds)
        for bounds in pairwise(
            [0, *np.flatnonzero(values[1:] != values[:-1]) + 1, len(values)]
        )
    ]


def _chunk_slices(rows: int, columns: int) -> list[slice]:
    chunk_size = max(_MATRIX_ENTRIES // columns, 1)
    return [slice(start, start + chunk_size) for start in range(0, rows, chunk_size)]
