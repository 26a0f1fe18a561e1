"""Row-level listings of the placements in the team's courses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.functions.text import flag
from courselens.operators.copies import replicate_rows
from courselens.operators.joins import lookup_join
from courselens.operators.sequences import RangePartitionedRows
from courselens.plans.evidence import summarize_content, with_evidence
from courselens.plans.library import (
    count_placements,
    get_course_library_items,
    build_library_index,
)
from courselens.plans.profiles import get_scoped_course_identities
from courselens.plans.scope import get_scoped_course_ids
from courselens.sources.catalog import Catalog
from courselens.storage.scratch import materialize


def course_content_listing(catalog: Catalog) -> DataFrame:
    """Return one row per library placement in the team's courses, or a placeholder row for a course with none."""
    courses = _get_course_names(catalog)
    return list_content(
        courses, materialize(get_course_library_items(catalog, courses))
    )


def list_content(courses: DataFrame, course_items: DataFrame) -> DataFrame:
    """Build the :func:`course_content_listing` output from named ``courses`` and their library items."""
    courses = courses.select("channel_id", "course_name")
    placements = replicate_rows(
        course_items.select("channel_id", "content_id", "placements"), "placements"
    )
    # Add a placeholder row with null content per course. It is kept only if the course has no placements.
    listing_rows = placements.unionByName(
        courses.select("channel_id"), allowMissingColumns=True
    )
    is_placement = F.isnotnull("content_id")
    return (
        lookup_join(
            listing_rows,
            with_evidence(courses, summarize_content(course_items)),
            "channel_id",
        )
        .filter(is_placement | (F.col("library_items") == 0))
        .select(
            "course_name",
            "channel_id",
            "content_id",
            F.when(is_placement, F.col("channel_id")).alias("content_channel_id"),
            flag(F.col("blank_items") > 0).alias("blank_content_id"),
        )
    )


def content_reuse(catalog: Catalog) -> DataFrame:
    """Number each library item's placements in the team's courses by descending channel id."""
    courses = _get_course_names(catalog)
    course_items = get_course_library_items(catalog, courses).select(
        "content_id", "channel_id", "placements"
    )
    ordered = RangePartitionedRows.of(
        lookup_join(course_items, courses, "channel_id"),
        "content_id",
        [F.desc("channel_id")],
    )
    return replicate_rows(
        ordered.with_sum_before("earlier", F.col("placements")).rows, "placements"
    ).select(
        "content_id",
        "channel_id",
        "course_name",
        (F.col("earlier") + F.col("copy_number")).alias("reuse_number"),
    )


def find_repeated_placements(catalog: Catalog) -> DataFrame:
    """Find library items placed more than once in one of the team's courses, and count the extra rows.

    The as-written reuse rule flags such a course even if no other course contains the item.
    """
    placement_counts = count_placements(
        catalog.assignments, get_scoped_course_ids(catalog)
    )
    placement_counts = lookup_join(
        placement_counts, build_library_index(catalog), "content_id", "left_semi"
    )
    duplicate_count = F.col("placed_rows") - 1
    return placement_counts.filter(duplicate_count > 0).select(
        "channel_id", "content_id", duplicate_count.alias("surplus_rows")
    )


def _get_course_names(catalog: Catalog) -> DataFrame:
    return materialize(
        get_scoped_course_identities(catalog).select("channel_id", "course_name")
    )
