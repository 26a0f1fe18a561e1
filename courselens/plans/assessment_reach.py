"""Find assessments that are not placed in any course or not reachable from any trail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselens.operators.joins import hot_keys, lookup_join, spread_join
from courselens.operators.reach import aggregate_reachable_targets
from courselens.plans.assessments import get_assessments
from courselens.plans.kinds import get_teaching_items
from courselens.plans.library import count_placements
from courselens.plans.scope import get_scoped_course_ids, get_scoped_trail_ids
from courselens.sources.catalog import Catalog
from courselens.storage.scratch import materialize, materialize_all


def compute_assessment_reach(catalog: Catalog) -> DataFrame:
    """For each library assessment, count the in-scope courses that contain it and the in-scope trails linked to them."""
    assessment_names = (
        get_assessments(catalog)
        .filter(F.isnotnull("assessment_id"))
        .groupBy("assessment_id")
        .agg(F.min("assessment_name").alias("assessment_name"))
    )
    courses = get_scoped_course_ids(catalog)
    placements = (
        count_placements(catalog.assignments, courses)
        .drop("placed_rows")
        .toDF("course_id", "assessment_id")
    )
    placements, course_items, trail_items = materialize_all(
        lookup_join(placements, assessment_names, "assessment_id", "left_semi"),
        get_teaching_items(catalog, courses).withColumnRenamed(
            "channel_id", "course_id"
        ),
        get_teaching_items(catalog, get_scoped_trail_ids(catalog)).withColumnRenamed(
            "channel_id", "trail_id"
        ),
    )
    source_edges, target_edges = materialize_all(
        *_build_two_hop_edges(placements, course_items, trail_items)
    )
    trail_reach = aggregate_reachable_targets(
        source_edges,
        target_edges,
        source="assessment_id",
        link="link",
        target="trail_id",
    )
    status = (
        F.when(F.col("courses") == 0, "unplaced")
        .when(F.col("trails") == 0, "no_trail")
        .otherwise("reached")
    )
    return (
        assessment_names.join(
            placements.groupBy("assessment_id").agg(F.count("*").alias("courses")),
            "assessment_id",
            "left",
        )
        .join(
            trail_reach.withColumnRenamed("reached", "trails"), "assessment_id", "left"
        )
        .fillna(0)
        .withColumn("status", status)
    )


def _build_two_hop_edges(
    placements: DataFrame, course_items: DataFrame, trail_items: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Reduce assessment -> course -> item -> trail paths to assessment -> ``link`` -> trail edges.

    The link node is usually the course, joined to the trails that share an item with it. A hot item
    (one shared by many courses and trails) becomes the link node instead, to avoid a join explosion.
    """

    def build_course_trail_edges(items: DataFrame) -> DataFrame:
        neighbours = spread_join(items, trail_items, "content_id").filter(
            F.col("course_id") != F.col("trail_id")
        )
        return neighbours.select(_link("course_id"), "trail_id").distinct()

    source_edges = placements.select("assessment_id", _link("course_id"))
    hot_content_ids = hot_keys(course_items, trail_items, "content_id")
    if hot_content_ids is None:
        return source_edges, build_course_trail_edges(course_items)

    hot_course_items, hot_trail_items = (
        df.join(hot_content_ids, "content_id", "left_semi")
        for df in (course_items, trail_items)
    )
    # A course that is also a trail must remain the link node so that its self-loop can be filtered out.
    trail_ids = trail_items.select(F.col("trail_id").alias("course_id")).distinct()
    hot_course_items = materialize(
        lookup_join(hot_course_items, trail_ids, "course_id", "left_anti")
    )
    remaining_items = course_items.join(
        hot_course_items, course_items.columns, "left_anti"
    )
    hot_item_edges = (
        spread_join(placements, hot_course_items, "course_id")
        .select("assessment_id", _link("content_id"))
        .distinct()
    )
    return (
        source_edges.union(hot_item_edges),
        build_course_trail_edges(remaining_items).union(
            hot_trail_items.select(_link("content_id"), "trail_id")
        ),
    )


def _link(column: str) -> Column:
    """Prefix the id in ``column`` with the column name so that course and item ids cannot collide."""
    return F.concat(F.lit(f"{column}:"), column).alias("link")
