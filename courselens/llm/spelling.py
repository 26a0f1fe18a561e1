"""Group the spelling variants in a corpus under their most frequent forms.

The vocabulary is never collected to the driver. The upper levels of its frequency trie are the shuffle
key, and each task searches the branches below them. A word is a resident of its home branch and is
replicated to the branches with one letter fewer. Any two words at edit distance 1 are then compared in
exactly one branch: the one for the letters they share.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.llm import arrays
from courselens.llm.frequency_trie import GROUPS, MAX_COUNT, FrequencyTrie, WordBatch
from courselens.llm.runtime import prepare_session, with_arrow_columns
from courselens.llm.tiling import assign_covering_tiles, map_tiles
from courselens.operators.graphs import find_roots
from courselens.session import get_shuffle_partitions
from courselens.storage.scratch import materialize

LATIN_WORD = r"[A-Za-zÀ-ÿ]+"

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Code points that are equal modulo this value belong to the same letter group.
_LETTER_CLASSES = 256


def extract_word_occurrences(docs: DataFrame, pattern: str = LATIN_WORD) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for each match of ``pattern`` in the full ``text``, with A-Z lowercased.

    Null or empty texts produce no rows. Duplicate input rows are not deduplicated.
    """
    words = F.regexp_extract_all(
        F.translate("text", _CAPITALS, _CAPITALS.lower()), F.lit(pattern), 0
    )
    return docs.select("doc_id", F.explode(words).alias("word"))


@dataclass(frozen=True)
class SpellingVariants:
    """Maps words with at least ``min_length`` code points and ``min_count`` occurrences to a more frequent spelling.

    Two words are neighbours if they differ by one insertion, deletion or substitution. A neighbour can be
    a word's preferred form if it is at least ``ratio`` times as frequent. Trie branches with more than
    ``tile_letters`` letters are split into tiles, which does not affect the result.
    """

    min_length: int = 5
    min_count: int = 3
    ratio: float = 2
    tile_letters: int = 1 << 19

    def __post_init__(self) -> None:
        if self.ratio <= 1:
            raise ValueError(
                "ratio must exceed 1, or words could be forms of one another"
            )

    def group(self, occurrences: DataFrame) -> DataFrame:
        """Return one row per word, given a DataFrame with one row per ``word`` occurrence.

        ``n`` is the occurrence count and ``n_near`` the number of neighbours. ``form`` is the most frequent
        neighbour, with ties broken by code point order, and ``form_n`` is its count; both are null unless it
        meets the ``ratio`` threshold. ``root`` is the end of the chain of forms, or the word itself if it has
        no form. Words are compared in full regardless of length. Null words and other columns are ignored,
        and empty input produces empty output.
        """
        prepare_session(occurrences.sparkSession)
        counts = (
            occurrences.filter(F.length("word") >= self.min_length)
            .groupBy("word")
            .agg(F.count("*").alias("n"))
        )
        vocabulary = materialize(counts.filter(F.col("n") >= self.min_count))
        best_neighbour = F.min(
            F.when(
                F.col("n_near") > 0,
                F.struct((-F.col("near_n")).alias("rarity"), "near"),
            )
        )
        form = F.when(-F.col("best.rarity") >= self.ratio * F.col("n"), F.col("best"))
        words = materialize(
            self._neighbourhoods(vocabulary)
            .unionByName(
                vocabulary.withColumn("n_near", F.lit(0)), allowMissingColumns=True
            )
            .groupBy("word", "n")
            .agg(F.sum("n_near").alias("n_near"), best_neighbour.alias("best"))
            .select(
                "word",
                "n",
                "n_near",
                form["near"].alias("form"),
                (-form["rarity"]).alias("form_n"),
            )
        )
        roots = find_roots(
            words.filter(F.isnotnull("form"))
            .select("word", "form")
            .toDF("node", "parent")
        )
        return words.join(
            roots.withColumnRenamed("node", "word"), "word", "left"
        ).select(
            "word",
            "form",
            F.coalesce("root", "word").alias("root"),
            "n",
            "n_near",
            "form_n",
        )

    def _neighbourhoods(self, vocabulary: DataFrame) -> DataFrame:
        """Return the neighbour count and most frequent neighbour for each (word, tile) that has neighbours."""
        letter_counts = _count_letters(vocabulary)
        groups = _balance_letter_groups(letter_counts)
        # Halving the largest branch takes about 1.5 trie levels.
        n_splits = max(
            letter_counts.sum() / self.tile_letters,
            get_shuffle_partitions(vocabulary.sparkSession),
        )
        depth = min(math.ceil(1.5 * math.log2(2 * n_splits)), GROUPS)

        with_branches = with_arrow_columns(
            vocabulary,
            partial(_branches, groups, depth),
            "branches array<long>",
            "word",
        )
        members = materialize(with_branches).select(
            F.col("word").alias("id"),
            "n",
            (F.length("word") + 1).alias("load"),
            F.posexplode("branches").alias("visit", "bucket"),
            F.col("branches")[0].alias("home"),
        )
        # Replicas from the same home branch share a label because they are already compared in that branch.
        label = F.when(F.col("visit") > 0, F.col("home")).otherwise(F.xxhash64("id"))
        tiles = assign_covering_tiles(
            members.withColumn("label", label), self.tile_letters
        )
        return map_tiles(
            tiles.select(
                "tile",
                "side",
                (F.col("visit") == 0).alias("is_resident"),
                F.col("id").alias("word"),
                "n",
            ),
            partial(_search, groups, depth),
            "word string, n long, n_near long, near string, near_n long",
        )


def _count_letters(vocabulary: DataFrame) -> np.ndarray:
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter"))
    counts = np.zeros(_LETTER_CLASSES, np.int64)
    for letter_class, count in (
        letters.groupBy(F.ascii("letter") % _LETTER_CLASSES).count().collect()
    ):
        counts[letter_class] = count
    return counts


def _balance_letter_groups(letter_counts: np.ndarray) -> np.ndarray:
    """Assign each letter class to a group, balancing group frequencies so that they discriminate between words."""
    groups = np.zeros(len(letter_counts), np.int64)
    group_totals = np.zeros(GROUPS, np.int64)
    for letter_class in np.argsort(-letter_counts, kind="stable"):
        groups[letter_class] = group_totals.argmin()
        group_totals[groups[letter_class]] += letter_counts[letter_class]
    return groups


def _branches(groups: np.ndarray, depth: int, words: pa.Array) -> pa.StructArray:
    """Return each word's home and replica branch keys. A key packs the letter group counts into one integer."""
    counts = (
        WordBatch(arrays.to_strings(words))
        .frequency_vectors(groups)[:, :depth]
        .astype(np.uint64)
    )
    place_values = np.uint64(MAX_COUNT + 1) ** np.arange(depth, dtype=np.uint64)
    branch_keys = (counts @ place_values)[:, None] - np.insert(place_values, 0, 0)
    is_valid = np.insert(counts > 0, 0, True, axis=1)
    branch_lists = arrays.to_list_array(
        branch_keys[is_valid].view(np.int64), is_valid.sum(axis=1)
    )
    return pa.StructArray.from_arrays([branch_lists], ["branches"])


def _search(groups: np.ndarray, depth: int, tiles: pa.Table) -> pa.Table:
    # Sort so that the best neighbour is the one with the lowest row index.
    tiles = tiles.sort_by([("n", "descending"), ("word", "ascending")])
    words = WordBatch(arrays.to_strings(tiles["word"]))
    sides = tiles["side"].to_numpy()
    trie = FrequencyTrie(tiles["tile"].to_numpy(), words.frequency_vectors(groups))
    n_near = np.zeros(len(tiles), np.int64)
    best_neighbour = np.full(len(tiles), len(tiles))
    for pairs in map(
        np.stack, trie.candidates(words, depth, tiles["is_resident"].to_numpy())
    ):
        pairs = pairs[:, sides[pairs[0]] == -sides[pairs[1]]]
        pairs = pairs[:, words.one_edit_apart(*pairs)]
        np.add.at(n_near, pairs.ravel(), 1)
        np.minimum.at(best_neighbour, pairs.ravel(), pairs[::-1].ravel())
    matched = np.flatnonzero(n_near)
    word_cols, neighbour_cols = (
        tiles.select(["word", "n"]).take(rows).columns
        for rows in (matched, best_neighbour[matched])
    )
    return pa.table(
        [*word_cols, n_near[matched], *neighbour_cols],
        ["word", "n", "n_near", "near", "near_n"],
    )
