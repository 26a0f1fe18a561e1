"""Map assessments to the courses that contain them and the trails that reach them.

Trails do not list their courses. A trail is linked to a course by any teaching content they share,
and through the course's external id to every assessment placed under that id.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselens.functions.text import contains, is_one_of, unquote
from courselens.operators.copies import replicate_rows
from courselens.operators.joins import lookup_join, spread_join
from courselens.operators.key_bounds import materialize_with_bounds, sketch_bound_metric
from courselens.plans.kinds import has_teaching_name
from courselens.plans.scope import get_scoped_course_rows, get_scoped_trail_rows
from courselens.session import run_concurrently
from courselens.sources.catalog import Catalog
from courselens.storage.scratch import materialize

_PATH_COLUMNS = (
    "trail_external_id",
    "trail_name",
    "trail_content_name",
    "course_content_name",
    "course_name",
    "assessment_id",
    "assessment_name",
)


def get_assessments(catalog: Catalog) -> DataFrame:
    """Return the items in the assessment workspaces whose name contains the assessment marker."""
    workspace_ids = [
        workspace.channel_id
        for workspace in catalog.workspaces
        if workspace.holds_assessments
    ]
    return (
        catalog.content_items.filter(is_one_of("origin_channel_id", workspace_ids))
        .select(
            F.col("content_id").alias("assessment_id"),
            unquote("name", '"').alias("assessment_name"),
        )
        .filter(contains("assessment_name", catalog.settings.assessment_marker))
    )


def get_course_assessments(catalog: Catalog) -> DataFrame:
    """Return each assessment with the external id of every matching in-scope course row, or null if unplaced."""
    id_counts = materialize(
        get_assessments(catalog)
        .groupBy("assessment_id")
        .agg(F.count("*").alias("copies"))
    )
    placed = materialize(
        lookup_join(
            get_scoped_course_rows(catalog).withColumnRenamed(
                "content_id", "assessment_id"
            ),
            id_counts,
            "assessment_id",
        )
        .groupBy(
            "assessment_id", unquote("channel_external_id").alias("course_external_id")
        )
        .agg(F.sum(F.col("copies") * F.col("times_scoped")).alias("copies"))
    )
    unplaced = lookup_join(
        id_counts,
        placed.select("assessment_id").distinct(),
        "assessment_id",
        "left_anti",
    )
    return replicate_rows(
        placed.unionByName(unplaced, allowMissingColumns=True), "copies"
    ).drop("copy_number")


def get_teaching_content(catalog: Catalog) -> DataFrame:
    """Return the teaching rows of in-scope courses whose external id has an assessment."""
    assessment_ids = (
        get_assessments(catalog)
        .select(F.col("assessment_id").alias("content_id"))
        .distinct()
    )
    assessed_courses = (
        lookup_join(get_scoped_course_rows(catalog), assessment_ids, "content_id")
        .select(unquote("channel_external_id").alias("course_external_id"))
        .distinct()
    )
    name_columns = unquote("channel_name").alias("course_name"), unquote(
        "content_name"
    ).alias("content_name")
    teaching_content = _count_content_copies(
        get_scoped_course_rows(catalog).filter(has_teaching_name(catalog.settings)),
        "course",
        name_columns,
    )
    return replicate_rows(
        materialize(
            lookup_join(teaching_content, assessed_courses, "course_external_id")
        ),
        "course_copies",
    ).select("content_id", "course_name", "content_name", "course_external_id")


def trail_assessments(catalog: Catalog) -> DataFrame:
    """Return every path from an in-scope trail to an assessment, preserving duplicates from repeated source rows."""
    return replicate_rows(_build_weighted_paths(catalog), "copies").select(
        *_PATH_COLUMNS
    )


def distinct_trail_assessments(
    catalog: Catalog, columns: Sequence[str] = _PATH_COLUMNS
) -> DataFrame:
    """Return the paths from in-scope trails to assessments, projected to ``columns`` and deduplicated."""
    return _build_weighted_paths(catalog, columns).select(*columns).distinct()


def _build_weighted_paths(
    catalog: Catalog, columns: Sequence[str] = _PATH_COLUMNS
) -> DataFrame:
    """Return the requested ``columns`` of each path, with its multiplicity in ``copies``.

    Duplicates are counted before each join and the counts multiplied afterwards. Courses without an
    assessment are filtered out before the trail join, so no join produces more rows than the report has.
    Spark cannot prune columns across materialized steps, so unused name columns are dropped up front.
    """

    def get_name_columns(kind: str) -> list[Column]:
        source_by_alias = {
            f"{kind}_name": "channel_name",
            f"{kind}_content_name": "content_name",
        }
        return [
            unquote(source).alias(alias)
            for alias, source in source_by_alias.items()
            if alias in columns
        ]

    has_content = F.isnotnull("content_id")
    is_teaching = F.col("is_teaching")
    teaching_flag = has_teaching_name(catalog.settings).alias("is_teaching")
    courses = _count_content_copies(
        get_scoped_course_rows(catalog).filter(has_content),
        "course",
        [*get_name_columns("course"), teaching_flag],
    )
    trails = _count_content_copies(
        get_scoped_trail_rows(catalog).filter(has_content),
        "trail",
        get_name_columns("trail"),
    )
    (trails, courses), content_id_bounds = zip(
        *run_concurrently(
            catalog.spark,
            partial(materialize_with_bounds, trails, sketch_bound_metric("content_id")),
            partial(
                materialize_with_bounds,
                courses,
                sketch_bound_metric("content_id", where=is_teaching),
            ),
        )
    )
    course_bound_metric = sketch_bound_metric("course_external_id")
    assessments, assessments_bound = materialize_with_bounds(
        _get_assessments_by_course(catalog, courses), course_bound_metric
    )
    assessed_courses = assessments.select("course_external_id").distinct()
    teaching_content = lookup_join(
        courses.filter(is_teaching), assessed_courses, "course_external_id", "left_semi"
    )
    links = spread_join(trails, teaching_content, "content_id", content_id_bounds).drop(
        "content_id", "is_teaching"
    )
    links, links_bound = materialize_with_bounds(links, course_bound_metric)
    paths = spread_join(
        links, assessments, "course_external_id", (links_bound, assessments_bound)
    )
    copies = F.col("trail_copies") * F.col("course_copies") * F.col("assessment_copies")
    return paths.select(*columns, copies.alias("copies"))


def _count_content_copies(
    scoped_rows: DataFrame, kind: str, group_columns: Sequence[Column]
) -> DataFrame:
    external_id = unquote("channel_external_id").alias(f"{kind}_external_id")
    return scoped_rows.groupBy(external_id, "content_id", *group_columns).agg(
        F.sum("times_scoped").alias(f"{kind}_copies")
    )


def _get_assessments_by_course(catalog: Catalog, courses: DataFrame) -> DataFrame:
    """Return the assessments for each course external id.

    An assessment is joined once to find the course and again to get its name, so its row count
    is multiplied into ``assessment_copies`` twice.
    """
    name_counts = (
        get_assessments(catalog)
        .groupBy("assessment_id", "assessment_name")
        .agg(F.count("*").alias("name_rows"))
    )
    id_counts = name_counts.groupBy("assessment_id").agg(
        F.sum("name_rows").alias("id_rows")
    )
    match_counts = (
        lookup_join(
            courses.withColumnRenamed("content_id", "assessment_id"),
            id_counts,
            "assessment_id",
        )
        .groupBy("course_external_id", "assessment_id")
        .agg(F.sum(F.col("course_copies") * F.col("id_rows")).alias("matches"))
    )
    return lookup_join(match_counts, name_counts, "assessment_id").select(
        "course_external_id",
        "assessment_id",
        "assessment_name",
        (F.col("matches") * F.col("name_rows")).alias("assessment_copies"),
    )
