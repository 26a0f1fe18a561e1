"""Catalog visibility and coverage by audience segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.functions.lists import entries_of
from courselens.functions.text import is_one_of, replace_ignoring_case, unquote
from courselens.operators.joins import lookup_join, spread_join, materialize_and_join
from courselens.plans.kinds import get_course_ids
from courselens.plans.scope import get_scoped_trail_ids
from courselens.plans.trails import TrailContents
from courselens.sources.catalog import Catalog
from courselens.storage.scratch import materialize


def get_channel_segments(catalog: Catalog) -> DataFrame:
    """Explode the audience lists into one row per channel and distinct ``segment``, trimmed and lower-cased."""
    segment = F.explode(entries_of(unquote("profile_ids"))).alias("segment")
    return (
        catalog.visibility.filter(F.isnotnull("channel_id"))
        .select("channel_id", segment)
        .distinct()
    )


def find_misspelt_segments(catalog: Catalog, max_edits: int = 2) -> DataFrame:
    """Find channels hidden from a ``required_segment`` by a misspelling within edit distance ``max_edits``.

    Channels that also list the correct spelling are excluded.
    """
    required_segments = sorted(
        {segment.lower() for segment in catalog.settings.required_segments}
    )
    segments = materialize(get_channel_segments(catalog))
    is_required = is_one_of("segment", required_segments)
    typos = (
        segments.filter(~is_required)
        .select("segment")
        .distinct()
        .withColumn("required_segment", F.explode(F.lit(required_segments)))
        .withColumn("distance", F.levenshtein("segment", "required_segment", max_edits))
        .filter(F.col("distance") > 0)
    )
    visible = segments.filter(is_required).toDF("channel_id", "required_segment")
    hidden = lookup_join(segments, typos, "segment").join(
        visible, visible.columns, "left_anti"
    )
    return hidden.select("channel_id", "segment", "required_segment", "distance")


def find_trail_audience_gaps(catalog: Catalog) -> DataFrame:
    """Find segments that can see an in-scope trail but cannot see one of its courses.

    Missing segments are computed once per course for all its trails, so (trail, course, segment) rows
    are only generated for actual gaps.
    """
    contents = TrailContents.of(catalog)
    segments = materialize(get_channel_segments(catalog))
    trail_groups = materialize(
        lookup_join(
            contents.contained,
            get_scoped_trail_ids(catalog).toDF("trail_id"),
            "trail_id",
        )
    )
    trail_segments = materialize(
        spread_join(trail_groups, segments.toDF("trail_id", "segment"), "trail_id")
    )
    expected_segments = spread_join(
        contents.courses, trail_segments.drop("trail_id").distinct(), "group_id"
    )
    segment_counts = segments.groupBy("channel_id").agg(
        F.count("*").alias("course_segments")
    )
    missing_segments = materialize(
        lookup_join(
            expected_segments.join(segments, segments.columns, "left_anti"),
            segment_counts,
            "channel_id",
            "left",
        )
    )
    return spread_join(
        trail_segments, missing_segments.fillna(0), ["group_id", "segment"]
    ).select(
        "trail_id", F.col("channel_id").alias("course_id"), "segment", "course_segments"
    )


def compute_segment_category_coverage(catalog: Catalog) -> DataFrame:
    """Count courses per audience segment and category. A null means "any" and marks a subtotal.

    Each course gets an extra null entry on both sides of the join. A course then appears at most once
    per combination, so a plain count is enough where a cube would need a distinct count.
    """

    def explode_with_subtotal(
        df: DataFrame, list_column: str, output_column: str
    ) -> DataFrame:
        entries = entries_of(
            replace_ignoring_case(unquote(list_column), catalog.settings.category_noise)
        )
        return (
            df.select("channel_id", list_column)
            .distinct()
            .select("channel_id", F.explode(entries).alias(output_column))
            .select(
                "channel_id",
                F.explode(F.array(output_column, F.lit(None))).alias(output_column),
            )
            .distinct()
        )

    segments = lookup_join(
        explode_with_subtotal(catalog.visibility, "profile_ids", "segment"),
        get_course_ids(catalog),
        "channel_id",
    )
    categories = explode_with_subtotal(
        catalog.assignments, "channel_categories", "category"
    )
    segment_categories = materialize_and_join(segments, categories, "channel_id")
    return segment_categories.groupBy("segment", "category").agg(
        F.count("*").alias("courses")
    )
