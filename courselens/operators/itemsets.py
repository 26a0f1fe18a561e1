"""Frequent itemset mining for pairs and triples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselens.operators.joins import lookup_join, generate_ordered_pairs, spread_join
from courselens.operators.ranking import top_n_per_key
from courselens.operators.sets import DistinctSets, compute_set_fingerprints
from courselens.session import pairs_per_task
from courselens.storage.scratch import materialize

_PAIR_COLUMNS = ["item_1", "item_2"]
_SET_COLUMNS = ["set_id", "copies"]


def find_frequent_itemsets(
    members: DataFrame, owner_col: str, item_col: str, min_support: int
) -> DataFrame:
    """Return the pairs and triples that meet ``min_support``, as sorted ``items`` arrays with their ``support``.

    Support is the number of owners that contain the itemset. ``members`` must have distinct rows
    and is read twice. The result is exact, but the input is reduced before counting: infrequent
    items are dropped, items with the same owners are merged into one block, and owners with the
    same blocks are merged into one set. The millions of triples in a large course that was copied
    with small changes thus reduce to a few block combinations, which are only expanded at the end.
    """
    fingerprints = compute_set_fingerprints(members, item_col, owner_col).toDF(
        item_col, "block", "support"
    )
    blocks = materialize(fingerprints.filter(F.col("support") >= min_support))
    rarest_first = F.struct("support", "block").alias("block")
    owner_blocks = materialize(
        lookup_join(members, blocks, item_col)
        .select(owner_col, rarest_first)
        .distinct()
    )
    combinations = _find_frequent_combinations(
        DistinctSets.of(owner_blocks, owner_col, "block").items, min_support
    )
    return _expand_combinations(
        materialize(combinations), blocks.select("block", item_col)
    )


def _find_frequent_combinations(items: DataFrame, min_support: int) -> DataFrame:
    """Return frequent combinations as sorted arrays of two or three ``blocks`` with their ``support``.

    A block may repeat within a combination. Triples are only generated from two frequent pairs
    that share the triple's rarest block, so a very common block never drives the fan-out.
    """

    def count_frequent(occurrences: DataFrame, *block_cols: str) -> DataFrame:
        totals = occurrences.groupBy(*block_cols).agg(F.sum("copies").alias("support"))
        return totals.filter(F.col("support") >= min_support).withColumn(
            "blocks", F.sort_array(F.array(*block_cols))
        )

    occurrences = _generate_candidate_pairs(items, min_support).withColumns(
        {name: F.col(name)["block"] for name in _PAIR_COLUMNS}
    )
    pairs = materialize(count_frequent(occurrences, *_PAIR_COLUMNS))
    extensions = materialize(
        lookup_join(occurrences, pairs, _PAIR_COLUMNS, "left_semi")
    )
    extensions = extensions.withColumnsRenamed({"item_1": "rarest", "item_2": "item"})
    triples = count_frequent(
        generate_ordered_pairs(
            extensions, [*_SET_COLUMNS, "rarest"], "item", or_equal=True
        ),
        "rarest",
        *_PAIR_COLUMNS,
    )
    return pairs.select("blocks", "support").union(triples.select("blocks", "support"))


def _generate_candidate_pairs(items: DataFrame, min_support: int) -> DataFrame:
    """Return one row per set and candidate pair in it, covering at least all frequent pairs.

    An item's largest oversized sets are excluded from the self-join as long as they cannot reach
    ``min_support`` on their own. Any frequent pair with that item also occurs in a smaller set, so
    it is generated there and then looked up in the excluded sets.
    """
    entries = items.select(*_SET_COLUMNS, "item")
    oversized = items.filter(F.pow("set_size", 2) > pairs_per_task(items.sparkSession))
    if oversized.isEmpty():
        return generate_ordered_pairs(entries, _SET_COLUMNS, "item", or_equal=True)

    largest_first = [F.desc("set_size"), F.asc("set_id")]
    excluded = materialize(
        top_n_per_key(oversized, ["item"], largest_first, min_support - 1, "rank")
        .withColumn(
            "so_far",
            F.sum("copies").over(Window.partitionBy("item").orderBy(*largest_first)),
        )
        .filter(F.col("so_far") < min_support)
        .select(entries.columns)
    )
    included = materialize(entries.join(excluded, entries.columns, "left_anti"))
    pairs = generate_ordered_pairs(included, _SET_COLUMNS, "item", or_equal=True)
    candidates = materialize(pairs.select(_PAIR_COLUMNS).distinct())

    def look_up_excluded_pairs(
        excluded_col: str, other_col: str, other_entries: DataFrame
    ) -> DataFrame:
        partial_matches = spread_join(
            candidates, excluded.withColumnRenamed("item", excluded_col), excluded_col
        )
        return lookup_join(
            partial_matches,
            other_entries.withColumnRenamed("item", other_col),
            [*_SET_COLUMNS, other_col],
            "left_semi",
        )

    with_first_excluded = look_up_excluded_pairs("item_1", "item_2", entries)
    with_only_second_excluded = look_up_excluded_pairs("item_2", "item_1", included)
    return pairs.unionByName(with_first_excluded).unionByName(with_only_second_excluded)


def _expand_combinations(combinations: DataFrame, block_items: DataFrame) -> DataFrame:
    """Expand each block combination into all itemsets of distinct ``items`` drawn from its blocks."""

    def append_item(df: DataFrame, index: int) -> DataFrame:
        block = F.get("blocks", index)
        item = F.col("item")
        # Items from the same block are appended in ascending order to avoid duplicate itemsets.
        in_order = ~block.eqNullSafe(F.get("blocks", index - 1)) | (
            F.get("items", index - 1) < item
        )
        candidates = spread_join(
            df.withColumn("block", block), block_items.toDF("block", "item"), "block"
        )
        return candidates.filter(in_order).select(
            "blocks", "support", F.array_append("items", item).alias("items")
        )

    with_one_item = materialize(
        append_item(combinations.withColumn("items", F.array()), 0)
    )
    with_two_items = materialize(append_item(with_one_item, 1))
    is_pair = F.size("blocks") == 2
    itemsets = with_two_items.filter(is_pair).union(
        append_item(with_two_items.filter(~is_pair), 2)
    )
    return itemsets.select(F.sort_array("items").alias("items"), "support")
