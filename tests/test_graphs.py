"""Tests for components, roots and reachability on worst cases for naive propagation: long paths, stars and cycles."""

from __future__ import annotations

from collections import defaultdict
from itertools import pairwise, product
from random import Random
from unittest.mock import patch

import pytest

from courselens.operators import graphs
from courselens.operators.graphs import (
    find_roots,
    connected_components,
    cluster_by_shared_keys,
    find_reachable_nodes,
)
from tests.support import to_multiset, create_df


def to_sorted_groups(components_df):
    groups = defaultdict(list)
    for node, component in components_df.collect():
        groups[component].append(node)
    return sorted(map(sorted, groups.values()))


def test_connected_components_of_long_path_star_and_cycle(spark):
    path, star, cycle = (
        [f"{prefix}{number:03d}" for number in range(size)]
        for prefix, size in zip("psr", (300, 50, 5))
    )
    edges = [
        *pairwise(path),
        *((leaf, star[7]) for leaf in star),
        *pairwise(cycle + cycle),
        ("alone", "alone"),
    ]
    assert to_sorted_groups(
        connected_components(create_df(spark, edges, "node STRING, neighbour STRING"))
    ) == [path, cycle, star]


def test_clustering_by_shared_keys_is_transitive(spark):
    rows = [
        ("a", "x"),
        ("b", "x"),
        ("b", "y"),
        ("c", "y"),
        ("c", "y"),
        ("d", "z"),
        ("e", None),
        ("f", None),
    ]
    members_df = create_df(spark, rows, "course STRING, key STRING")
    assert to_sorted_groups(cluster_by_shared_keys(members_df, "course", "key")) == [
        ["a", "b", "c"]
    ]


def test_find_roots_resolves_chains_and_returns_null_for_cycles(spark):
    chain_edges = [(f"n{depth}", f"n{depth - 1}") for depth in range(1, 71)]
    cyclic_edges = [
        ("self", "self"),
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
        ("tail", "a"),
        ("tail of tail", "tail"),
    ]
    roots_df = find_roots(
        create_df(spark, chain_edges + cyclic_edges, "node STRING, parent STRING")
    )
    expected_roots = [(f"n{depth}", "n0", depth) for depth in range(1, 71)]
    assert to_multiset(roots_df) == to_multiset(
        expected_roots + [(node, None, None) for node, _ in cyclic_edges]
    )


def reference_graph_search(edges, start_nodes):
    adjacency = defaultdict(list)
    visited = set()
    stack = list(start_nodes)
    for source, target in edges:
        adjacency[source].append(target)
    while stack:
        if (node := stack.pop()) not in visited and node is not None:
            visited.add(node)
            stack += adjacency[node]
    return visited


def search(spark, edges, start_nodes):
    """Check reachable nodes against a reference depth-first search and return each iteration's input edges."""
    with patch.object(graphs, "_halved", side_effect=graphs._halved) as contraction_spy:
        reachable_df = find_reachable_nodes(
            create_df(spark, edges, "source INT, target INT"),
            create_df(spark, zip(start_nodes), "node INT"),
        )
    assert to_multiset(reachable_df) == to_multiset(
        zip(reference_graph_search(edges, start_nodes))
    )
    return [call.args[0] for call in contraction_spy.call_args_list]


def test_reachability_on_long_paths_takes_logarithmic_iterations(spark):
    path = list(pairwise(range(1001)))
    topologies = [
        path,
        [*path, (1000, 0)],
        [*path, *((b, a) for a, b in path)],
        # A ladder graph, a comb graph with incoming edges from unreachable nodes, and a reversed path.
        [
            (2 * a + x, 2 * b + y)
            for a, b in path
            for x, y in product(range(2), repeat=2)
        ],
        [*path, *((node + 2000, node) for node in range(1001))],
        [(b, a) for a, b in path],
    ]
    edges = [
        (a + 10_000 * n, b + 10_000 * n)
        for n, topology in enumerate(topologies)
        for a, b in topology
    ]
    assert len(search(spark, edges, [10_000 * n for n in range(len(topologies))])) <= 12


def test_reachability_on_deep_graphs_with_high_in_degree_takes_logarithmic_iterations(
    spark,
):
    ladder = [
        (6 * a + x, 6 * b + y)
        for a, b in pairwise(range(1001))
        for x, y in product(range(6), repeat=2)
    ]
    band = [
        (node, node + step) for node in range(10_000, 18_000) for step in range(1, 9)
    ]
    unreachable = [(a + 20_000, b + 20_000) for a, b in ladder[:720]] + [(20_120, 3000)]
    edges = ladder + band + unreachable
    iterations = search(spark, edges, [0, 10_000])
    assert len(iterations) <= 14
    assert max(edges_df.count() for edges_df in iterations) <= len(edges)


def test_reachability_avoids_edge_explosion_on_graph_with_hub(spark):
    rng = Random(4)
    edges = [(rng.randrange(1500), rng.randrange(1500)) for _ in range(2200)]
    edges += [(node, 7) for node in range(1400, 2400)] + [
        (7, node) for node in range(3000, 4000)
    ]
    edges += [
        (5000, 5001),
        (5001, 5000),
        (5001, 3),
        (None, 5000),
        (3, None),
        (3, 3),
        edges[0],
    ]
    iterations = search(spark, edges, [1, 2, 3, 3, 9999, None])
    assert max(edges_df.count() for edges_df in iterations) < 2 * len(edges)


@pytest.mark.parametrize("edges, starts", [([], [1]), ([(1, 2)], []), ([], [])])
def test_reachability_without_edges_or_start_nodes(spark, edges, starts):
    search(spark, edges, starts)
