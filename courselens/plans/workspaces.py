"""Usage reports for the content library's workspaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.functions.text import is_missing
from courselens.operators.joins import lookup_join
from courselens.operators.ranking import top_n_per_key
from courselens.operators.reach import aggregate_reachable_targets
from courselens.plans.certificates import get_learners_by_channel
from courselens.plans.kinds import (
    classify_channels,
    get_course_ids,
    kind_count_aggregates,
    get_placement_rows,
)
from courselens.plans.library import is_unpublished, library_items
from courselens.sources.catalog import Catalog
from courselens.storage.scratch import materialize


def summarize_workspace_usage(catalog: Catalog) -> DataFrame:
    """Count the items, unpublished items, placements and unused items of every workspace."""
    usage = (
        _get_workspace_items(catalog)
        .join(_count_channels_per_item(catalog), "content_id", "left")
        .groupBy("workspace_id")
        .agg(
            F.count("*").alias("item_count"),
            F.count_if("is_draft").alias("unpublished_items"),
            F.sum("channel_count").alias("placements"),
            F.count_if(F.isnull("channel_count")).alias("unused_items"),
        )
    )
    workspaces = catalog.list_table("workspaces").select(
        F.col("channel_id").alias("workspace_id"), "workspace_name"
    )
    return workspaces.join(usage, "workspace_id", "left").fillna(0)


def get_top_reused_content(catalog: Catalog, count: int = 10) -> DataFrame:
    """Return the top ``count`` items per workspace, ranked by the number of channels that use them."""
    used_items = _get_workspace_items(catalog).join(
        _count_channels_per_item(catalog), "content_id"
    )
    ranked = top_n_per_key(
        used_items,
        ["workspace_id"],
        [F.desc("channel_count"), "content_id"],
        count,
        "reuse_rank",
    )
    return ranked.select("workspace_id", "reuse_rank", "content_id", "channel_count")


def compute_workspace_overlap(catalog: Catalog) -> DataFrame:
    """For every workspace pair, count the courses that use both and either, and compute their Jaccard similarity.

    The number of workspaces per course is bounded by the configured list. Courses are pre-aggregated
    by workspace combination, so only the distinct combinations are exploded into pairs.
    """
    item_workspaces = _get_workspace_items(catalog).select("content_id", "workspace_id")
    combinations = (
        lookup_join(catalog.assignments, item_workspaces, "content_id")
        .select("channel_id", "workspace_id")
        .distinct()
        .groupBy("channel_id")
        .agg(F.array_sort(F.collect_list("workspace_id")).alias("ids"))
        .join(get_course_ids(catalog), "channel_id")
        .groupBy("ids")
        .agg(F.count("*").alias("courses"))
    )
    # Add a zero-count row listing all workspaces so that every pair appears in the output.
    all_workspaces = catalog.list_table("workspaces").agg(
        F.collect_list("channel_id"), F.lit(0)
    )
    cooccurrences = materialize(
        combinations.union(all_workspaces)
        .withColumn("workspace_1", F.explode("ids"))
        .withColumn("workspace_2", F.explode("ids"))
        .filter(F.col("workspace_1") <= F.col("workspace_2"))
        .groupBy("workspace_1", "workspace_2")
        .agg(F.sum("courses").alias("both_courses"))
    )
    is_pair = F.col("workspace_1") < F.col("workspace_2")
    pairs = cooccurrences.filter(is_pair)
    workspace_totals = cooccurrences.filter(~is_pair).drop("workspace_2")
    for side in (1, 2):
        pairs = pairs.join(
            workspace_totals.toDF(f"workspace_{side}", f"courses_{side}"),
            f"workspace_{side}",
        )
    union_count = F.col("courses_1") + F.col("courses_2") - F.col("both_courses")
    return pairs.select(
        "workspace_1",
        "workspace_2",
        "both_courses",
        union_count.alias("either_courses"),
        F.try_divide("both_courses", union_count).alias("overlap"),
    )


def compute_unpublished_content_impact(catalog: Catalog) -> DataFrame:
    """Count the courses, trails, classes and certified learners affected by each unpublished library item."""
    drafts = (
        _get_workspace_items(catalog).filter("is_draft").select("content_id").distinct()
    )
    placements = get_placement_rows(catalog).select("content_id", "channel_id")
    draft_placements = materialize(
        lookup_join(placements, drafts, "content_id", "left_semi").distinct()
    )
    channel_counts = (
        lookup_join(draft_placements, classify_channels(catalog), "channel_id")
        .groupBy("content_id")
        .agg(*kind_count_aggregates())
    )
    certifications = lookup_join(
        get_learners_by_channel(catalog),
        draft_placements.select("channel_id").distinct(),
        "channel_id",
        "left_semi",
    )
    learner_counts = aggregate_reachable_targets(
        draft_placements,
        materialize(certifications),
        source="content_id",
        link="channel_id",
        target="user_id",
    )
    return (
        drafts.join(channel_counts, "content_id", "left")
        .join(
            learner_counts.withColumnRenamed("reached", "learners"),
            "content_id",
            "left",
        )
        .fillna(0)
    )


def _get_workspace_items(catalog: Catalog) -> DataFrame:
    """Return the distinct non-missing content ids of each workspace, with a per-workspace ``is_draft`` flag."""
    return (
        library_items(catalog)
        .filter(~is_missing("content_id"))
        .groupBy(F.col("origin_channel_id").alias("workspace_id"), "content_id")
        .agg((F.count_if(is_unpublished()) > 0).alias("is_draft"))
    )


def _count_channels_per_item(catalog: Catalog) -> DataFrame:
    return (
        get_placement_rows(catalog)
        .groupBy("content_id")
        .agg(F.count_distinct("channel_id").alias("channel_count"))
    )
