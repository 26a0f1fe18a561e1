"""Near-duplicate document detection using an inverted index on MinHash signature coordinates.

1. Index each document under every coordinate-value pair of its signature. Documents with identical
   shingle sets are indexed once.
2. Apply prefix filtering: two signatures that collide on enough coordinates must share one of their
   rarest few (the prefix). Only those posting lists are merged. Long lists are skipped, and their
   collisions are counted by comparing the two signatures directly (Li, Lu and Lu, "Efficient merging
   and filtering algorithms for approximate string searches", 2008).
3. Verify candidate pairs against their full shingle sets, unless they are already connected.

Posting lists are merged in tiles, and tasks emit only the edges that merge components. A long list
is first merged in overlapping blocks, which connects its duplicates. After that, only documents in
different components need to be compared.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselens.llm import arrays
from courselens.llm.calibration import max_collision_threshold
from courselens.llm.runtime import prepare_session, with_arrow_columns
from courselens.llm.tiling import (
    assign_covering_tiles,
    lowest_reachable,
    map_tiles,
    assign_overlapping_blocks,
)
from courselens.operators.joins import lookup_join
from courselens.operators.ranking import first_per_key
from courselens.storage.scratch import materialize

_SKETCH_SCHEMA = "n_shingles long, set_high long, set_low long, signature array<long>"
_SHINGLE_SET_COLUMNS = ["n_shingles", "set_high", "set_low"]
_TILE_ASSIGNMENT_SCHEMA = "tile long, side int, id long, label long, rarer long"
_SHINGLES_PER_LOAD = 1_000


@dataclass(frozen=True)
class MinHashDedup:
    """Matches documents whose word shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Shingles are compared by
    64-bit hash. Pairs below the threshold never match. A pair exactly at the threshold is missed
    with probability at most ``miss_rate``, and more similar pairs far less often. A block holds about
    ``block_size`` documents, or fewer if they are long.

    A text shorter than a shingle counts as one shingle. A null text, or one without words, has no
    shingles and never matches. Rows with the same ``doc_id`` are treated as one document, using the
    text with the lowest hash. Rows with a null id are ignored. Other columns are not read,
    and empty input produces empty output.
    """

    percent: int = 80
    shingle_words: int = 5
    coordinates: int = 64
    miss_rate: float = 1e-6
    block_size: int = 1024

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and 0 < self.coordinates <= 64
            and self.min_collisions > 0
        ):
            raise ValueError(
                "1 to 64 coordinates must be enough to reach the miss rate at this percentage"
            )

    @property
    def min_collisions(self) -> int:
        """The minimum number of matching signature coordinates for a candidate pair."""
        return max_collision_threshold(
            self.coordinates, self.percent / 100, self.miss_rate
        )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

        ``component_id`` is the lowest id in the connected component, and the document with that id is kept.
        """
        prepare_session(docs.sparkSession)
        texts = docs.select(
            F.col("doc_id").cast("long").alias("id"),
            F.xxhash64("text").alias("text_key"),
            "text",
        )
        texts = texts.filter(F.isnotnull("id"))
        raw_sketches = with_arrow_columns(
            texts, self._sketches, _SKETCH_SCHEMA, "text"
        ).drop("text")
        sketches = materialize(first_per_key(raw_sketches, ["id"], ["text_key"]))
        unique_sets = materialize(
            sketches.filter(F.col("n_shingles") > 0)
            .groupBy(_SHINGLE_SET_COLUMNS)
            .agg(F.min("id").alias("id"))
        )
        components = self._link(sketches.join(unique_sets, "id", "left_semi"), texts)

        set_components = lookup_join(unique_sets, components, "id", "left")
        documents = sketches.select(F.col("id").alias("doc_id"), *_SHINGLE_SET_COLUMNS)
        component_id = F.coalesce("component_id", "id", "doc_id")
        return lookup_join(
            documents, set_components, _SHINGLE_SET_COLUMNS, "left"
        ).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            (component_id == F.col("doc_id")).alias("kept"),
        )

    def drop_copies(self, docs: DataFrame) -> DataFrame:
        """Drop the rows of near-duplicate documents not marked ``kept``, preserving all columns of ``docs``."""
        duplicates = (
            self.components(docs)
            .filter(~F.col("kept"))
            .select(F.col("doc_id").alias("copy"))
        )
        return docs.join(duplicates, docs["doc_id"] == duplicates["copy"], "left_anti")

    def _link(self, sketches: DataFrame, texts: DataFrame) -> DataFrame:
        prefixes = materialize(self._prefixes(sketches))
        # The upper 32 bits of each value are enough to count collisions, and halve the signature data per tile.
        signature32 = F.transform(
            "signature", lambda value: F.shiftright(value, 32).cast("int")
        ).alias("signature")
        indexed_docs = sketches.join(prefixes.select("id").distinct(), "id").select(
            "id", "text_key", "n_shingles", signature32
        )
        indexed_docs = materialize(
            lookup_join(texts, indexed_docs, ["id", "text_key"]).dropDuplicates(
                ["id", "text_key"]
            )
        )

        blocks = materialize(
            assign_overlapping_blocks(
                prefixes.withColumn("label", F.col("id")), self.block_size
            )
        )
        components = materialize(lowest_reachable(self._links_in(blocks, indexed_docs)))
        split_postings = blocks.filter("split").select(prefixes.columns)
        if split_postings.isEmpty():
            return components

        labelled = lookup_join(split_postings.distinct(), components, "id", "left")
        labelled = materialize(
            labelled.select(
                *prefixes.columns, F.coalesce("component_id", "id").alias("label")
            )
        )
        merged = lowest_reachable(
            self._links_in(
                assign_covering_tiles(labelled, self.block_size), indexed_docs
            )
        )
        relabelled = lookup_join(
            components, merged.toDF("component_id", "merged"), "component_id"
        ).select("id", "merged")
        return (
            components.union(merged)
            .union(relabelled)
            .groupBy("id")
            .agg(F.min("component_id").alias("component_id"))
        )

    def _prefixes(self, sketches: DataFrame) -> DataFrame:
        """Return the shared postings in each prefix, with the document's ``rarer`` coordinates as a bit mask."""
        postings = sketches.select(
            "id", F.posexplode("signature").alias("coordinate", "bucket")
        )
        shared_buckets = (
            postings.groupBy("bucket")
            .agg(F.count("*").alias("holders"))
            .filter(F.col("holders") > 1)
        )
        doc_window = Window.partitionBy("id").orderBy("holders", "coordinate")
        full_window = doc_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
        loads = sketches.select(
            "id", F.ceil(F.col("n_shingles") / _SHINGLES_PER_LOAD).alias("load")
        )
        return (
            lookup_join(postings, shared_buckets, "bucket")
            .select(
                "id",
                "bucket",
                F.zeroifnull(
                    F.bit_or(F.expr("shiftleft(1L, coordinate)")).over(preceding_window)
                ).alias("rarer"),
                (
                    F.count("*").over(full_window) - F.count("*").over(preceding_window)
                ).alias("collisions_left"),
            )
            .filter(F.col("collisions_left") >= self.min_collisions)
            .drop("collisions_left")
            .join(loads, "id")
        )

    def _links_in(self, tiles: DataFrame, indexed_docs: DataFrame) -> DataFrame:
        """Return edges between labels. Texts are shuffled only to tiles where their signature has a candidate match."""
        assignments = tiles.select("tile", "side", "id", "label", "rarer")
        candidates = map_tiles(
            lookup_join(assignments, indexed_docs.drop("text", "text_key"), "id"),
            self._with_partner,
            _TILE_ASSIGNMENT_SCHEMA,
        )
        return map_tiles(
            lookup_join(candidates, indexed_docs.drop("text_key"), "id"),
            self._confirmed,
            "label long, other long",
        )

    def _with_partner(self, tiles: pa.Table) -> pa.Table:
        rows = arrays.sorted_distinct(np.concatenate(self._colliding_pairs(tiles)))
        return tiles.select(["tile", "side", "id", "label", "rarer"]).take(rows)

    def _confirmed(self, tiles: pa.Table) -> pa.Table:
        left, right = self._colliding_pairs(tiles)
        shingle_sets = [
            shingles
            for chunk in arrays.iter_text_chunks(tiles["text"])
            for shingles in self._shingle_sets(chunk)
        ]
        labels = tiles["label"].to_numpy()
        components = labels.copy()
        order = np.argsort(left)
        for row, (start, end) in enumerate(
            pairwise(arrays.lengths_to_offsets(np.bincount(left)))
        ):
            candidates = right[order[start:end]]
            candidates = candidates[components[candidates] != components[row]]
            if len(candidates):
                matches = candidates[
                    self._similar(
                        shingle_sets[row],
                        [shingle_sets[candidate] for candidate in candidates],
                    )
                ]
                to_merge = components[np.append(matches, row)]
                components[np.isin(components, to_merge)] = to_merge.min()
        return pa.table({"label": labels, "other": components}).filter(
            labels != components
        )

    def _colliding_pairs(self, tiles: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of pairs with enough collisions, each only in its rarest shared posting list."""
        tile, side, label, size = (
            tiles[name].to_numpy() for name in ("tile", "side", "label", "n_shingles")
        )
        rarer_masks = tiles["rarer"].to_numpy().view(np.uint64)
        signatures = arrays.to_matrix(tiles["signature"])
        rows_after = (
            np.searchsorted(tile, tile, side="right") - np.arange(len(tile)) - 1
        )
        min_collisions = self.min_collisions
        pairs = [np.empty((2, 0), np.int32)]
        for offset in range(1, rows_after.max() + 1):
            left = np.flatnonzero(rows_after >= offset)
            right = left + offset
            min_size = np.minimum(size[left], size[right])
            max_size = np.maximum(size[left], size[right])
            should_compare = (side[left] * side[right] <= 0) & (
                label[left] != label[right]
            )
            left = left[should_compare & (100 * min_size >= self.percent * max_size)]
            collisions = _pack_bit_masks(signatures[left] == signatures[left + offset])
            left = left[
                (np.bitwise_count(collisions) >= min_collisions)
                & (collisions & rarer_masks[left] == 0)
            ]
            pairs.append(np.array([left, left + offset], np.int32))
        return tuple(np.hstack(pairs))

    def _similar(
        self, shingles: np.ndarray, candidate_sets: list[np.ndarray]
    ) -> np.ndarray:
        sizes = np.array([len(candidate) for candidate in candidate_sets])
        candidate_shingles = np.concatenate(candidate_sets)
        is_shared = (
            shingles.take(np.searchsorted(shingles, candidate_shingles), mode="clip")
            == candidate_shingles
        )
        intersection_sizes = np.add.reduceat(
            is_shared, arrays.lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return 100 * intersection_sizes >= self.percent * (
            len(shingles) + sizes - intersection_sizes
        )

    def _sketches(self, texts: pa.Array) -> pa.StructArray:
        return pa.concat_arrays(
            [
                self._sketch(self._shingle_sets(chunk))
                for chunk in arrays.iter_text_chunks(texts)
            ]
        )

    def _sketch(self, shingle_sets: list[np.ndarray]) -> pa.StructArray:
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        shingles = np.concatenate(shingle_sets)
        starts = arrays.lengths_to_offsets(sizes[sizes > 0])[:-1]
        fingerprint = np.zeros((2, len(shingle_sets)), np.int64)
        signatures = np.zeros((len(shingle_sets), self.coordinates), np.int64)
        fingerprint[:, sizes > 0] = np.add.reduceat(
            [shingles, arrays.mixed(shingles)], starts, axis=1
        )
        for coordinate, multiplier in enumerate(
            arrays.odd_multipliers(self.coordinates, seed=1)
        ):
            signatures[sizes > 0, coordinate] = arrays.mixed(
                np.minimum.reduceat(shingles * multiplier, starts)
            )
        signature_lists = arrays.to_list_array(
            signatures.ravel(), np.full(len(shingle_sets), self.coordinates)
        )
        return pa.StructArray.from_arrays(
            [sizes, *fingerprint, signature_lists], [*_SHINGLE_SET_COLUMNS, "signature"]
        )

    def _shingle_sets(self, texts: list[str]) -> list[np.ndarray]:
        word_hashes, offsets = arrays.hash_words(texts, _ascii_folding_table())
        weights = arrays.odd_multipliers(self.shingle_words, seed=2)
        width = self.shingle_words
        shingle_hashes = arrays.mixed(
            sum(
                np.roll(word_hashes, -shift) * weight
                for shift, weight in enumerate(weights)
            )
        )
        return [
            (
                arrays.sorted_distinct(shingle_hashes[start : end - width + 1])
                if end - start >= width
                else arrays.mixed(
                    np.cumsum(word_hashes[start:end] * weights[: end - start])[-1:]
                )
            )
            for start, end in pairwise(offsets)
        ]


def _pack_bit_masks(flags: np.ndarray) -> np.ndarray:
    """Pack each row of up to 64 flags into an integer, with the first flag in the least significant bit."""
    masks = np.zeros((len(flags), 8), np.uint8)
    masks[:, : -(-flags.shape[1] // 8)] = np.packbits(flags, axis=1, bitorder="little")
    return masks.view("<u8").ravel()


@cache
def _ascii_folding_table() -> np.ndarray:
    table = np.arange(1, arrays.CODE_POINTS + 1, dtype=np.uint32)
    table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    table[list(b" \t\n\v\f\r")] = 0
    return table
