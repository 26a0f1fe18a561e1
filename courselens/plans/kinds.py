"""Channel classification and channel contents, derived from ``assignments`` rows.

The platform stores courses, trails and classes as channels. A class references the master it was
copied from. Courses and trails have the literal string ``NULL`` in that column and are distinguished
by the trail prefix in the name. A channel whose rows disagree is classified as more than one kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselens.functions.text import (
    contains,
    is_missing,
    is_word,
    starts_with,
    unquote,
)
from courselens.operators.joins import lookup_join
from courselens.settings import Settings
from courselens.sources.catalog import Catalog


def is_class_row() -> Column:
    """Whether an ``assignments`` row references a master."""
    return ~is_missing("master_external_id")


def is_trail_row(settings: Settings) -> Column:
    """Whether an ``assignments`` row has the string ``NULL`` as its master and a name with the trail prefix."""
    return is_word("master_external_id", "NULL") & _has_trail_name(settings)


def is_course_row(settings: Settings) -> Column:
    """Whether an ``assignments`` row has the string ``NULL`` as its master and a name without the trail prefix."""
    return is_word("master_external_id", "NULL") & ~_has_trail_name(settings)


def has_teaching_name(settings: Settings) -> Column:
    """Whether ``content_name`` contains neither the assessment marker nor the survey marker."""
    return ~contains(
        unquote("content_name"), settings.assessment_marker, settings.survey_marker
    )


def get_placement_rows(catalog: Catalog) -> DataFrame:
    """Return the ``assignments`` rows with a non-null ``channel_id``."""
    return catalog.assignments.filter(F.isnotnull("channel_id"))


def get_course_rows(catalog: Catalog) -> DataFrame:
    """Return the ``assignments`` rows that classify their channel as a course."""
    return get_placement_rows(catalog).filter(is_course_row(catalog.settings))


def get_trail_rows(catalog: Catalog) -> DataFrame:
    """Return the ``assignments`` rows that classify their channel as a trail."""
    return get_placement_rows(catalog).filter(is_trail_row(catalog.settings))


def get_class_rows(catalog: Catalog) -> DataFrame:
    """Return the ``assignments`` rows that classify their channel as a class."""
    return get_placement_rows(catalog).filter(is_class_row())


def get_external_ids(
    assignments: DataFrame, column: str = "channel_external_id"
) -> DataFrame:
    """Return the distinct pairs of ``channel_id`` and unquoted ``external_id``, read from ``column``."""
    return assignments.select(
        "channel_id", unquote(column).alias("external_id")
    ).distinct()


def get_course_ids(catalog: Catalog) -> DataFrame:
    """Return the ``channel_id`` of every course, regardless of owner."""
    return get_course_rows(catalog).select("channel_id").distinct()


def get_trail_ids(catalog: Catalog) -> DataFrame:
    """Return the ``channel_id`` of every trail, regardless of owner."""
    return get_trail_rows(catalog).select("channel_id").distinct()


def classify_channels(catalog: Catalog) -> DataFrame:
    """Return one row per channel with ``is_course``, ``is_trail`` and ``is_class`` flags."""
    predicates = {
        "is_course": is_course_row(catalog.settings),
        "is_trail": is_trail_row(catalog.settings),
        "is_class": is_class_row(),
    }
    kind_flags = [
        (F.count_if(predicate) > 0).alias(kind)
        for kind, predicate in predicates.items()
    ]
    return get_placement_rows(catalog).groupBy("channel_id").agg(*kind_flags)


def kind_count_aggregates() -> list[Column]:
    """Return per-kind count expressions over :func:`classify_channels`. A channel of two kinds counts in both."""
    return [
        F.count_if("is_course").alias("courses"),
        F.count_if("is_trail").alias("trails"),
        F.count_if("is_class").alias("classes"),
    ]


def get_channel_items(
    catalog: Catalog, channels: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Join ``channels`` to their distinct non-missing content ids, optionally filtered by ``condition``."""
    assignments = catalog.assignments.filter(~is_missing("content_id"))
    if condition is not None:
        assignments = assignments.filter(condition)
    return lookup_join(
        assignments.select("channel_id", "content_id"), channels, "channel_id"
    ).distinct()


def get_teaching_items(catalog: Catalog, channels: DataFrame) -> DataFrame:
    """Return :func:`get_channel_items`, excluding assessments and surveys."""
    return get_channel_items(catalog, channels, has_teaching_name(catalog.settings))


def _has_trail_name(settings: Settings) -> Column:
    return starts_with(unquote("channel_name"), settings.trail_prefix)
