"""Per-course metrics from the other tables, aggregated to one row per channel.

The audit rules read these summaries instead of querying the large tables for each course.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselens.functions.text import is_blank, name_key, unquote
from courselens.operators.joins import lookup_join
from courselens.plans.library import is_survey_template, get_survey_placements
from courselens.sources.catalog import Catalog


def with_evidence(courses: DataFrame, *summaries: DataFrame) -> DataFrame:
    """Left join per-channel summaries to ``courses``, filling missing counts with 0."""
    for summary in summaries:
        courses = courses.join(summary, "channel_id", "left")
    return courses.fillna(
        0, [column for summary in summaries for column in summary.columns]
    )


def summarize_certificates(catalog: Catalog) -> DataFrame:
    """Count certificates per channel as ``certificate_rows``, including duplicates."""
    return catalog.certificates.groupBy("channel_id").agg(
        F.count("*").alias("certificate_rows")
    )


def summarize_surveys(catalog: Catalog) -> DataFrame:
    """Count each channel's survey placements (``survey_rows``) and uncloned templates (``template_rows``)."""
    return (
        get_survey_placements(catalog)
        .groupBy("channel_id")
        .agg(
            F.count("*").alias("survey_rows"),
            F.count_if(is_survey_template(catalog)).alias("template_rows"),
        )
    )


def summarize_content(course_items: DataFrame) -> DataFrame:
    """Aggregate each course's library items into counts and the ``last_publisher`` of its drafts."""
    return course_items.groupBy("channel_id").agg(
        F.count("*").alias("library_items"),
        F.count_if(is_blank("content_id")).alias("blank_items"),
        F.count_if(F.col("placements") > 1).alias("repeated_items"),
        F.count_if("is_draft").alias("unpublished_items"),
        F.min("publication")["publisher_name"].alias("last_publisher"),
    )


def summarize_sharing(course_items: DataFrame) -> DataFrame:
    """Compute the per-course library item counts used to detect shared content.

    ``exclusive_items`` appear in no other course, and ``last_held_items`` in no course with a higher
    id. All other items in the course are shared. Attributing each item to a single course avoids
    joining its course count back to every course that contains it.
    """
    return (
        course_items.groupBy("content_id")
        .agg(F.count("*").alias("holders"), F.max("channel_id").alias("channel_id"))
        .groupBy("channel_id")
        .agg(
            F.count_if(F.col("holders") == 1).alias("exclusive_items"),
            F.count("*").alias("last_held_items"),
        )
    )


def shared_items() -> Column:
    """Count the library items shared with another course. Requires the content and sharing summaries."""
    return F.col("library_items") - F.col("exclusive_items")


def get_names_by_external_id(
    catalog: Catalog, course_rows: DataFrame, courses: DataFrame
) -> DataFrame:
    """Return the distinct ``external_id``, ``name`` and ``name_key`` values in ``course_rows`` for ``courses``."""
    course_rows = course_rows.select(
        "channel_id", "channel_external_id", "channel_name"
    )
    return (
        lookup_join(
            course_rows.filter(F.isnotnull("channel_external_id")).distinct(),
            courses.select("channel_id"),
            "channel_id",
        )
        .select(
            F.col("channel_external_id").alias("external_id"),
            unquote("channel_name").alias("name"),
        )
        .distinct()
        .withColumn("name_key", _join_key(catalog, "name"))
    )


def with_later_duplicate_name_flag(courses: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``has_later_namesake``, set when the course's external id shares a name with a higher external id.

    Comparing against the maximum id per name avoids a pairwise self-join of the courses.
    """
    max_ids = names.groupBy("name_key").agg(F.max("external_id").alias("greatest_id"))
    flagged_ids = (
        lookup_join(names, max_ids, "name_key")
        .filter(F.col("external_id") < F.col("greatest_id"))
        .select(
            F.col("external_id").alias("channel_external_id"),
            F.lit(True).alias("has_later_namesake"),
        )
        .distinct()
    )
    return lookup_join(courses, flagged_ids, "channel_external_id", "left")


def with_same_name_count(
    catalog: Catalog, courses: DataFrame, reference_courses: DataFrame
) -> DataFrame:
    """Add ``same_name_courses``, the number of ``reference_courses`` with the same name as the course."""
    join_key = _join_key(catalog, "course_name")
    name_counts = reference_courses.groupBy(join_key.alias("name_key")).agg(
        F.count("*").alias("same_name_courses")
    )
    duplicate_names = name_counts.filter(F.col("same_name_courses") > 1)
    joined = lookup_join(
        courses.withColumn("name_key", join_key), duplicate_names, "name_key", "left"
    )
    return joined.fillna(1, ["same_name_courses"]).drop("name_key")


def _join_key(catalog: Catalog, name_column: str) -> Column:
    # Course names are never null. Making the key non-nullable stops a join from null-checking it on every source row.
    return name_key(F.coalesce(name_column, F.lit("")), catalog.settings.name_collation)
