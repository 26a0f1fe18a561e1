"""Test the set operators against brute force, using duplicates, near-duplicates, a hot key and one very large set."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from courselens.operators import joins
from courselens.operators import reach as reach_module
from courselens.operators.itemsets import find_frequent_itemsets
from courselens.operators.reach import aggregate_reachable_targets
from courselens.operators.sets import (
    DistinctSets,
    find_supersets,
    compute_set_fingerprints,
    find_similar_sets,
)
from courselens.session import pairs_per_task
from tests.support import to_multiset, create_df, max_task_row_fraction


def generate_sets(seed, owners=60):
    rng = Random(seed)
    items = [f"i{i}" for i in range(25)]
    base_sets = [set(rng.sample(items, size)) for size in (1, 2, 3, 5, 7, 10, 10)]
    sets = {"giant": set(items)}
    for owner in range(owners):
        mutated_set = rng.choice(base_sets) ^ set(
            rng.sample(items, rng.choice([0, 0, 1, 2]))
        )
        sets[f"o{owner}"] = mutated_set | (
            {"hub"} if rng.random() < 0.6 or not mutated_set else set()
        )
    return sets


def create_membership_df(spark, sets, owner_col="owner"):
    rows = [(name, item) for name, items in sets.items() for item in items]
    return create_df(spark, rows, f"{owner_col} STRING, item STRING")


def test_fingerprints_match_iff_sets_are_equal(spark):
    sets = generate_sets(1, owners=300)
    set_ids = {
        row.owner: row.set_id
        for row in compute_set_fingerprints(
            create_membership_df(spark, sets), "owner", "item"
        ).collect()
    }
    assert all(
        (set_ids[a] == set_ids[b]) == (sets[a] == sets[b])
        for a, b in combinations(sets, 2)
    )


def test_supersets_match_brute_force(any_spark):
    sets = generate_sets(2)
    containers = generate_sets(2, owners=20) | {
        "everything": {"hub", *generate_sets(2)["giant"]}
    }
    sets["unheard of"] = {"hub", "elsewhere"}
    distinct_sets = DistinctSets.of(
        create_membership_df(any_spark, sets), "owner", "item"
    )
    result_df = find_supersets(
        distinct_sets, create_membership_df(any_spark, containers, "box"), "box", "item"
    ).join(distinct_sets.owners, "set_id")
    assert to_multiset(result_df.select("owner", "box")) == to_multiset(
        (a, b) for a in sets for b in containers if sets[a] <= containers[b]
    )


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(1, 3)])
def test_similar_sets_match_brute_force(any_spark, threshold):
    sets = generate_sets(3) | {"seven": set("abcdefg"), "ten": set("abcdefghij")}
    distinct_sets = DistinctSets.of(
        create_membership_df(any_spark, sets), "owner", "item"
    )
    sets_by_id = {
        row.set_id: frozenset(sets[row.owner]) for row in distinct_sets.owners.collect()
    }
    actual = [
        (frozenset([sets_by_id[a], sets_by_id[b]]), *sizes)
        for a, b, *sizes in find_similar_sets(distinct_sets, threshold).collect()
    ]
    pairs = combinations(set(map(frozenset, sets.values())), 2)
    expected = [
        (frozenset([a, b]), len(a & b), len(a | b))
        for a, b in pairs
        if len(a & b) >= threshold * len(a | b)
    ]
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("min_support", [2, 5])
def test_frequent_itemsets_match_brute_force(any_spark, min_support):
    sets = generate_sets(4) | {
        f"module {i}": set("abcdefg") - set(removed_item)
        for i, removed_item in enumerate("..a.b.a")
    }
    counts = Counter(
        itemset
        for items in sets.values()
        for size in (2, 3)
        for itemset in combinations(sorted(items), size)
    )
    actual = find_frequent_itemsets(
        create_membership_df(any_spark, sets), "owner", "item", min_support
    ).collect()
    assert to_multiset(
        (tuple(items), support) for items, support in actual
    ) == to_multiset(
        (itemset, support)
        for itemset, support in counts.items()
        if support >= min_support
    )


@pytest.mark.parametrize("exclude_self", [False, True])
def test_each_reachable_target_is_counted_once(any_spark, monkeypatch, exclude_self):
    # Treat only the highest-degree links as hubs, so the rest go through the pairwise join.
    monkeypatch.setattr(
        joins, "pairs_per_task", lambda spark: max(pairs_per_task(spark), 120)
    )
    sources = generate_sets(5, owners=25) | {"alone": {"own"}}
    targets = generate_sets(6, owners=40) | {"alone": {"own"}}
    result_df = aggregate_reachable_targets(
        create_membership_df(any_spark, sources, "a"),
        create_membership_df(any_spark, targets, "b").withColumns(
            {"weight": F.length("b"), "lowest": F.col("b")}
        ),
        source="a",
        link="item",
        target="b",
        sums=["weight"],
        minima=["lowest"],
        exclude_self=exclude_self,
    )
    reachable = {
        a: [
            b
            for b in targets
            if sources[a] & targets[b] and not (exclude_self and a == b)
        ]
        for a in sources
    }
    assert to_multiset(result_df) == to_multiset(
        (a, len(names), sum(map(len, names)), min(names))
        for a, names in reachable.items()
        if names
    )


@pytest.fixture
def multiplied(monkeypatch):
    """Capture the result of every many-to-many join performed during the test."""
    join_results, original_join = [], joins.even_join

    def spy_join(*args):
        join_results.append(original_join(*args))
        return join_results[-1]

    for module in (joins, reach_module):
        monkeypatch.setattr(module, "even_join", spy_join)
    return join_results


def test_links_just_below_hub_threshold_are_distributed_across_tasks(
    cluster_spark, multiplied
):
    input_dfs = [
        create_membership_df(
            cluster_spark, {f"{side}{n}": {f"link {n % 10}"} for n in range(440)}, side
        )
        for side in "ab"
    ]
    assert to_multiset(
        aggregate_reachable_targets(
            *input_dfs, source="a", link="item", target="b"
        ).select("reached")
    ) == {(44,): 440}
    assert max_task_row_fraction(multiplied[-1]) <= 0.3


def test_verification_of_large_near_duplicate_sets_is_distributed_across_tasks(
    cluster_spark, multiplied
):
    sets = {
        f"o{i}": {f"i{item}" for item in range(200) if item != i} for i in range(30)
    }
    assert (
        find_similar_sets(
            DistinctSets.of(create_membership_df(cluster_spark, sets), "owner", "item"),
            Fraction(7, 10),
        ).count()
        == 435
    )
    candidates_df, verification_df = multiplied
    assert candidates_df.count() < 0.25 * 30 * 30 * 200
    assert max_task_row_fraction(verification_df) < 0.25


def test_superset_verification_for_one_set_is_distributed_across_tasks(
    cluster_spark, multiplied
):
    items = {f"i{item}" for item in range(200)}
    distinct_sets = DistinctSets.of(
        create_membership_df(cluster_spark, {"only": items}), "owner", "item"
    )
    containers_df = create_membership_df(
        cluster_spark, {f"b{i}": items for i in range(200)}, "box"
    )
    assert find_supersets(distinct_sets, containers_df, "box", "item").count() == 200
    assert max_task_row_fraction(multiplied[-1]) < 0.25
