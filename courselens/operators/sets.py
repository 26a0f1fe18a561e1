"""Equality, containment and similarity of sets stored as one row per member.

Sets are never collected into arrays, so one very large set scales the same way as many small ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselens.operators.joins import lookup_join, spread_join
from courselens.operators.key_bounds import (
    KeyCountBound,
    materialize_with_bounds,
    sketch_bound_metric,
    column_bound_metric,
)
from courselens.storage.scratch import materialize

# Number of hash buckets used to break ties between items of equal frequency.
_NUM_TIE_BUCKETS = 256


def compute_set_fingerprints(
    members: DataFrame, owner_col: str, item_col: str
) -> DataFrame:
    """Return the ``set_id`` fingerprint and ``set_size`` of each owner. ``members`` must have distinct rows.

    The id is the XOR of 128-bit item hashes, which is order-independent and allows partial aggregation
    before the shuffle. Equal sets get equal ids; among a trillion distinct sets, the collision
    probability is under 1e-14.
    """
    hash_halves = [
        F.hex(F.bit_xor(F.xxhash64(F.lit(seed), item_col))) for seed in (1, 2)
    ]
    return members.groupBy(owner_col).agg(
        F.concat_ws("-", *hash_halves).alias("set_id"), F.count("*").alias("set_size")
    )


@dataclass(frozen=True)
class DistinctSets:
    """Deduplicated sets, so that a set shared by many owners is only processed once."""

    owners: DataFrame
    """Each owner with its ``set_id`` and ``set_size``."""

    items: DataFrame
    """One row per ``set_id`` and ``item``, with ``set_size`` and the number of ``copies``."""

    owners_per_set: KeyCountBound
    items_per_set: KeyCountBound

    @classmethod
    def of(cls, members: DataFrame, owner_col: str, item_col: str) -> DistinctSets:
        """Deduplicate the sets in ``members``, which must hold distinct, non-null owner-item pairs and is read repeatedly."""
        members = members.select(owner_col, F.col(item_col).alias("item"))
        owners = compute_set_fingerprints(members, owner_col, "item")
        items = (
            lookup_join(members, owners, owner_col)
            .groupBy("set_id", "set_size", "item")
            .agg(F.count("*").alias("copies"))
        )
        return cls(
            owners,
            *materialize_with_bounds(
                items, column_bound_metric("copies"), column_bound_metric("set_size")
            ),
        )


def find_supersets(
    sets: DistinctSets, containers: DataFrame, container_col: str, item_col: str
) -> DataFrame:
    """Return each ``set_id`` with every container that has all of its items.

    A set is only checked against the containers of its rarest item, so an item that nearly every
    container has does not cause a cross product. ``containers`` must have distinct rows and is
    read several times.
    """
    container_items = containers.select(container_col, F.col(item_col).alias("item"))
    frequency = container_items.groupBy("item").agg(F.count("*").alias("frequency"))
    # An item that no container has sorts first with a null frequency, which eliminates its set.
    rarest_items = (
        lookup_join(sets.items, frequency, "item", "left")
        .groupBy("set_id")
        .agg(F.min(F.struct("frequency", "item"))["item"].alias("item"))
    )
    candidates = spread_join(materialize(rarest_items), container_items, "item").drop(
        "item"
    )
    candidates, candidate_bound = materialize_with_bounds(
        candidates, sketch_bound_metric("set_id")
    )
    required_items = sets.items.select("set_id", "set_size", "item")
    return (
        spread_join(
            candidates, required_items, "set_id", (candidate_bound, sets.items_per_set)
        )
        .join(container_items, [container_col, "item"], "left_semi")
        .groupBy("set_id", container_col, "set_size")
        .agg(F.count("*").alias("found"))
        .filter(F.col("found") == F.col("set_size"))
        .select("set_id", container_col)
    )


def find_similar_sets(sets: DistinctSets, threshold: Fraction) -> DataFrame:
    """Return pairs of distinct sets with a Jaccard similarity (``shared_items / all_items``) of at least ``threshold``.

    Each pair appears once, as ``set_id_1`` and ``set_id_2``. The result is exact: two similar sets
    must share one of their rarest items, so only those are joined (prefix filtering, after Xiao et
    al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
    """
    # The smaller set of a pair needs a higher overlap ratio, so a shorter prefix is sufficient.
    in_index_prefix = _passes_prefix_filter(2 * threshold / (1 + threshold))
    metrics = sketch_bound_metric("item", where=in_index_prefix), sketch_bound_metric(
        "item"
    )
    probe_prefixes, *item_bounds = materialize_with_bounds(
        _prefixes(sets.items, threshold), *metrics
    )
    index_prefixes = probe_prefixes.filter(in_index_prefix)
    smaller, larger = (
        side.select(
            "item",
            F.col("set_id").alias(f"set_id_{n}"),
            F.col("set_size").alias(f"size_{n}"),
        )
        for n, side in ((1, index_prefixes), (2, probe_prefixes))
    )
    size_1, size_2 = F.col("size_1"), F.col("size_2")
    in_order = (size_1 < size_2) | (
        (size_1 == size_2) & (F.col("set_id_1") < F.col("set_id_2"))
    )
    candidates = spread_join(smaller, larger, "item", item_bounds).filter(
        in_order & _meets_min_ratio(size_1, size_2, threshold)
    )
    candidates, candidate_bound = materialize_with_bounds(
        candidates.drop("item").distinct(), sketch_bound_metric("set_id_1")
    )
    items_1, items_2 = (
        sets.items.select(F.col("set_id").alias(f"set_id_{n}"), "item") for n in (1, 2)
    )
    return (
        spread_join(
            candidates, items_1, "set_id_1", (candidate_bound, sets.items_per_set)
        )
        .join(items_2, ["set_id_2", "item"], "left_semi")
        .groupBy("set_id_1", "set_id_2", "size_1", "size_2")
        .agg(F.count("*").alias("shared_items"))
        .withColumn("all_items", size_1 + size_2 - F.col("shared_items"))
        .filter(_meets_min_ratio(F.col("shared_items"), F.col("all_items"), threshold))
        .drop("size_1", "size_2")
    )


def _prefixes(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the rarest shared items of each set, with the count of its items that are strictly ``rarer``.

    Items are ranked by level (frequency, then hash bucket) rather than individually. This keeps a few
    more items than needed, but the window processes one row per level instead of one per item.
    """
    frequency = items.groupBy("item").agg(F.count("*").alias("frequency"))
    level = F.col("frequency") * _NUM_TIE_BUCKETS + F.pmod(
        F.xxhash64("item"), F.lit(_NUM_TIE_BUCKETS)
    )
    item_levels = lookup_join(
        items.select("set_id", "set_size", "item"), frequency, "item"
    ).withColumn("level", level)
    cumulative_size = F.sum("level_size").over(
        Window.partitionBy("set_id").orderBy("level")
    )
    levels = (
        item_levels.groupBy("set_id", "level")
        .agg(F.count("*").alias("level_size"))
        .select(
            "set_id", "level", (cumulative_size - F.col("level_size")).alias("rarer")
        )
    )
    ranked = lookup_join(
        item_levels.filter(F.col("frequency") > 1), levels, ["set_id", "level"]
    )
    return ranked.filter(_passes_prefix_filter(threshold))


def _passes_prefix_filter(min_ratio: Fraction) -> Column:
    """Check whether the items at this item's level or above make up at least ``min_ratio`` of the set."""
    return _meets_min_ratio(
        F.col("set_size") - F.col("rarer"), F.col("set_size"), min_ratio
    )


def _meets_min_ratio(part: Column, total: Column, min_ratio: Fraction) -> Column:
    return part * min_ratio.denominator >= total * min_ratio.numerator
