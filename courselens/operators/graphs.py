"""Connected components, root finding and reachability, using graph contraction and pointer jumping."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.operators.joins import lookup_join
from courselens.storage.scratch import materialize


def cluster_by_shared_keys(members: DataFrame, node: str, key: str) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that shares a ``key`` with another node.

    Nodes are linked to the minimum node of each of their keys rather than pairwise, so the graph
    has fewer edges than ``members`` has rows. ``members`` is read twice.
    """
    min_nodes = members.groupBy(key).agg(F.min(node).alias("neighbour"))
    edges = lookup_join(members, min_nodes, key).select(
        F.col(node).alias("node"), "neighbour"
    )
    return connected_components(edges).withColumnRenamed("node", node)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has a ``neighbour`` other than itself with its ``component``, a representative node.

    Each iteration relabels every node with the lowest-hashing node in its neighbourhood and merges
    nodes with the same label. The graph shrinks by a constant factor per iteration regardless of
    its topology (Bögeholz et al., "In-database connected component analysis", 2020).
    """
    edges = materialize(_normalize_edges(edges))
    label_mappings = []
    while not edges.isEmpty():
        labels = materialize(
            _assign_min_neighbour_label(edges, seed=len(label_mappings))
        )
        for endpoint in ("node", "neighbour"):
            edges = lookup_join(
                edges, labels.withColumnRenamed("node", endpoint), endpoint
            )
            edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = materialize(_normalize_edges(edges))
        label_mappings.append(labels)

    components = (
        label_mappings.pop() if label_mappings else edges.toDF("node", "component")
    )
    for labels in reversed(label_mappings):
        final_labels = components.toDF("component", "final")
        components = lookup_join(labels, final_labels, "component", "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def find_roots(links: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` by following its single ``parent`` link.

    Both are null if the path leads into a cycle. Each iteration doubles the distance covered
    (pointer jumping). While any acyclic path is unresolved, at least one node resolves per
    iteration, so an iteration that resolves none means that only paths into cycles remain.
    """
    nodes = materialize(links.select("node", "parent"))
    non_roots = nodes.select(F.col("node").alias("parent"), F.lit(False).alias("ended"))
    paths = materialize(
        lookup_join(nodes, non_roots, "parent", "left")
        .fillna(True)
        .select("node", "parent", F.lit(1).alias("depth"), "ended")
    )
    resolved = paths.filter("ended")
    pending = paths.filter(~F.col("ended"))
    while not pending.isEmpty() and not paths.filter("ended").isEmpty():
        parent_paths = resolved.union(pending).toDF(
            "parent", "next", "further", "ended"
        )
        paths = materialize(
            lookup_join(pending.drop("ended"), parent_paths, "parent").select(
                "node",
                F.col("next").alias("parent"),
                (F.col("depth") + F.col("further")).alias("depth"),
                "ended",
            )
        )
        resolved = resolved.union(paths.filter("ended"))
        pending = paths.filter(~F.col("ended"))
    roots = resolved.select("node", F.col("parent").alias("root"), "depth")
    return roots.unionByName(pending.select("node"), allowMissingColumns=True)


def find_reachable_nodes(
    edges: DataFrame, starts: DataFrame, narrow: int = 4
) -> DataFrame:
    """Return each ``node`` in ``starts`` or reachable from it along ``source`` to ``target`` edges.

    Each iteration expands the frontier by one hop and prunes edges that are no longer needed. It
    then rewires edges to start at the parents of their source, which halves every path. Rewiring
    all edges would blow up the edge count, so an edge is only rewired if its source has a single
    parent, or if neither endpoint has an in-degree above ``narrow``. As a result, no node gains
    more than ``narrow`` squared edges.

    To handle higher in-degrees, each node also has one shortcut edge from an ancestor. It starts
    at a random parent and doubles in length with every iteration.

    Chains, cycles, trees and ladder graphs with n edges take about log2(n) iterations. The iteration
    count never exceeds the length of the longest shortest path. Edges and starts with a null are ignored.
    """
    frontier = materialize(starts.select("node").dropna().distinct())
    edges = (
        edges.select("source", "target")
        .filter(F.col("source") != F.col("target"))
        .distinct()
    )
    edges = lookup_join(edges, frontier.toDF("target"), "target", "left_anti")
    visited, shortcuts = [frontier], edges.limit(0)
    while not frontier.isEmpty():
        edges = materialize(edges)
        targets = materialize(
            _summarize_targets(edges, shortcuts, frontier, seed=len(visited))
        )
        frontier = targets.filter("reached").select(F.col("target").alias("node"))
        visited.append(frontier)
        edges = _halved(edges, targets.drop("ancestor"), narrow)
        shortcuts = _build_shortcut_edges(targets)
    return reduce(DataFrame.union, visited)


def _summarize_targets(
    edges: DataFrame, shortcuts: DataFrame, frontier: DataFrame, seed: int
) -> DataFrame:
    """Return each ``target`` with its in-degree (``parents``), whether the frontier ``reached`` it, and an ``ancestor``."""
    # Shortcuts have a null random sort key ("lot"), so they sort before all regular edges.
    hashed_edges = edges.withColumn("lot", F.xxhash64(F.lit(seed), "source", "target"))
    all_edges = hashed_edges.unionByName(shortcuts, allowMissingColumns=True)
    all_edges = lookup_join(
        all_edges,
        frontier.toDF("source").withColumn("is_new", F.lit(True)),
        "source",
        "left",
    )
    return all_edges.groupBy("target").agg(
        F.count("lot").alias("parents"),
        (F.count("is_new") > 0).alias("reached"),
        F.min(F.struct("lot", "source"))["source"].alias("ancestor"),
    )


def _build_shortcut_edges(targets: DataFrame) -> DataFrame:
    """Build an edge to each unreached target from its ancestor's ancestor, or from its ancestor if just reached."""
    next_ancestor = F.when(F.col("reached"), F.col("target")).otherwise(
        F.col("ancestor")
    )
    ancestor_links = targets.select("target", next_ancestor).toDF("ancestor", "source")
    shortcuts = lookup_join(
        targets.filter(~F.col("reached")), ancestor_links, "ancestor"
    ).select("source", "target")
    return shortcuts.filter(F.col("source") != F.col("target"))


def _halved(edges: DataFrame, targets: DataFrame, narrow: int) -> DataFrame:
    """Return the edges to unreached ``targets``, rewired to start at their source's parents where fan-out is low."""
    pending = lookup_join(
        edges, targets.filter(~F.col("reached")).drop("reached"), "target"
    )
    parent_links = (
        pending.filter(F.col("parents") <= narrow)
        .select("target", "source")
        .toDF("source", "parent")
    )
    has_low_fanout = (F.col("source_parents") == 1) | (
        F.greatest("source_parents", "parents") <= narrow
    )
    # A source missing from targets is either already visited or unreachable, so this join drops its edges.
    active_edges = lookup_join(
        pending, targets.toDF("source", "source_parents", "source_reached"), "source"
    )
    active_edges = active_edges.withColumn(
        "moves", has_low_fanout & ~F.col("source_reached")
    )
    return (
        lookup_join(
            active_edges,
            parent_links.withColumn("moves", F.lit(True)),
            ["source", "moves"],
            "left",
        )
        .select(F.coalesce("parent", "source").alias("source"), "target")
        .filter(F.col("source") != F.col("target"))
        .distinct()
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Return deduplicated, undirected edges without self-loops."""
    endpoints = F.least("node", "neighbour").alias("node"), F.greatest(
        "node", "neighbour"
    ).alias("neighbour")
    return (
        edges.filter(F.col("node") != F.col("neighbour")).select(*endpoints).distinct()
    )


def _assign_min_neighbour_label(edges: DataFrame, seed: int) -> DataFrame:
    # The first iteration orders by node id alone, so a star centred on its minimum node contracts in one step.
    sort_keys = [
        F.struct(
            (F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)).alias("hash"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in edges.columns
    ]
    return (
        edges.select(
            F.explode(F.array(*edges.columns)).alias("node"),
            F.least(*sort_keys).alias("lowest"),
        )
        .groupBy("node")
        .agg(F.min("lowest")["name"].alias("component"))
    )
