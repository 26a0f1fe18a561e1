"""Exact aggregates over the distinct targets that each source reaches in two hops."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselens.operators.joins import even_join, hot_keys, lookup_join, spread_join
from courselens.operators.sets import compute_set_fingerprints
from courselens.storage.scratch import materialize, materialize_all

_GROUPS = ["source_group", "target_group"]


def aggregate_reachable_targets(
    sources: DataFrame,
    targets: DataFrame,
    *,
    source: str,
    link: str,
    target: str,
    sums: Sequence[str] = (),
    minima: Sequence[str] = (),
    exclude_self: bool = False,
) -> DataFrame:
    """Return one row per ``source`` that shares a ``link`` with a ``target``, with the target count in ``reached``.

    ``sums`` and ``minima`` name additional columns of ``targets`` to aggregate over the distinct
    targets reached. They must depend on the target only. With ``exclude_self``, a target with the
    same id as the source is ignored. Both inputs must have distinct rows and are read several times.

    Joining on a hub, a link with many sources and many targets, would produce their cross product.
    Instead, each side is grouped by its set of hubs, and the groups are joined and aggregated.
    Only the pairs that share no hub are enumerated individually.
    """
    sources = sources.select(F.col(source).alias("source"), F.col(link).alias("link"))
    targets = targets.select(
        F.col(target).alias("target"), F.col(link).alias("link"), *sums, *minima
    )
    targets = targets.withColumn("reached", F.lit(1))
    agg_exprs = [F.sum(name).alias(name) for name in ("reached", *sums)] + [
        F.min(name).alias(name) for name in minima
    ]

    def find_linked_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        pairs = even_join(left, right, "link").drop("link").distinct()
        return (
            pairs.filter(F.col("source") != F.col("target")) if exclude_self else pairs
        )

    def aggregate_by_source(df: DataFrame) -> DataFrame:
        return df.groupBy(F.col("source").alias(source)).agg(*agg_exprs)

    hubs = hot_keys(sources, targets, "link")
    if hubs is None:
        return aggregate_by_source(find_linked_pairs(sources, targets))

    common_ids = _get_common_ids(sources, targets) if exclude_self else None
    hub_sources, hub_targets = materialize_all(
        _with_group(sources.join(hubs, "link", "left_semi"), "source", common_ids),
        _with_group(targets.join(hubs, "link", "left_semi"), "target", common_ids),
    )
    matches = materialize(_match_groups(hub_sources, hub_targets))
    source_groups, target_groups = (
        edges.drop("link").distinct() for edges in (hub_sources, hub_targets)
    )

    non_hub_pairs = find_linked_pairs(
        sources.join(hubs, "link", "left_anti"), targets.join(hubs, "link", "left_anti")
    )
    non_hub_pairs = lookup_join(non_hub_pairs, source_groups, "source", "left")
    non_hub_pairs = lookup_join(
        non_hub_pairs, target_groups.select("target", "target_group"), "target", "left"
    )
    non_hub_pairs = lookup_join(non_hub_pairs, matches, _GROUPS, "left_anti").drop(
        "target", *_GROUPS
    )
    return aggregate_by_source(
        non_hub_pairs.unionByName(
            _aggregate_via_hubs(source_groups, matches, target_groups, agg_exprs)
        )
    )


def _get_common_ids(sources: DataFrame, targets: DataFrame) -> DataFrame:
    return (
        sources.select("source")
        .toDF("id")
        .distinct()
        .join(targets.select("target").toDF("id").distinct(), "id")
    )


def _with_group(
    edges: DataFrame, side: str, singleton_ids: DataFrame | None
) -> DataFrame:
    """Add ``<side>_group``, a group key shared by nodes with the same links.

    For nodes in ``singleton_ids`` the key also includes the node id as ``own_id``, so that each
    forms its own group and self-matches can be excluded.
    """
    nodes = compute_set_fingerprints(edges, side, "link")
    if singleton_ids is None:
        nodes = nodes.withColumn(
            "own_id", F.lit(None).cast(edges.schema[side].dataType)
        )
    else:
        nodes = nodes.join(
            singleton_ids.toDF(side).withColumn("own_id", F.col(side)), side, "left"
        )
    return lookup_join(
        edges,
        nodes.select(side, F.struct("set_id", "own_id").alias(f"{side}_group")),
        side,
    )


def _match_groups(hub_sources: DataFrame, hub_targets: DataFrame) -> DataFrame:
    sides = (
        hub_sources.select("source_group", "link").distinct(),
        hub_targets.select("target_group", "link").distinct(),
    )
    return spread_join(*sides, "link").select(_GROUPS).distinct()


def _aggregate_via_hubs(
    sources: DataFrame, matches: DataFrame, targets: DataFrame, agg_exprs: list[Column]
) -> DataFrame:
    """Return each of the grouped ``sources`` with aggregates over the target groups that its group matches."""
    is_self = F.coalesce(
        F.col("source_group.own_id") == F.col("target_group.own_id"), F.lit(False)
    )
    per_target_group = targets.groupBy("target_group").agg(*agg_exprs)
    per_source_group = (
        lookup_join(matches.filter(~is_self), per_target_group, "target_group")
        .groupBy("source_group")
        .agg(*agg_exprs)
    )
    return lookup_join(sources, per_source_group, "source_group").drop("source_group")
