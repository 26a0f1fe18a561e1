"""Standalone checks that return each curation rule's flag with its supporting metrics.

Every check returns one row per in-scope course and reads only the data its rule needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselens.functions.parsing import age_in_days, minutes_of
from courselens.functions.text import count_token, flag, is_blank
from courselens.operators.joins import lookup_join
from courselens.plans import evidence, rules
from courselens.plans.kinds import get_course_ids
from courselens.plans.kinds import get_course_rows
from courselens.plans.library import (
    count_placements,
    is_unpublished,
    get_course_library_items,
    build_library_index,
    library_items,
    get_publications,
)
from courselens.plans.profiles import (
    get_channel_details,
    get_course_identities,
    get_scoped_course_identities,
)
from courselens.plans.scope import get_scoped_course_ids
from courselens.sources.catalog import Catalog
from courselens.storage.scratch import materialize


def check_certificates(catalog: Catalog) -> DataFrame:
    """Check whether each course has ever issued a certificate, excluding those issued by its classes."""
    courses = evidence.with_evidence(
        get_scoped_course_ids(catalog), evidence.summarize_certificates(catalog)
    )
    return courses.select(
        "channel_id", "certificate_rows", _original_flag(catalog, rules.has_certificate)
    )


def check_surveys(catalog: Catalog) -> DataFrame:
    """Check whether each course has a closing survey, and whether it is a template instead of a clone."""
    return evidence.with_evidence(
        get_scoped_course_ids(catalog), evidence.summarize_surveys(catalog)
    ).select(
        "channel_id",
        "survey_rows",
        _original_flag(catalog, rules.has_survey),
        _original_flag(catalog, rules.survey_not_cloned),
    )


def check_publication(catalog: Catalog) -> DataFrame:
    """Flag courses with unpublished library content and report that content's last publisher."""
    courses = materialize(get_scoped_course_ids(catalog))
    drafts = get_course_library_items(catalog, courses).filter("is_draft")
    return evidence.with_evidence(courses, evidence.summarize_content(drafts)).select(
        "channel_id",
        "unpublished_items",
        _original_flag(catalog, rules.has_unpublished),
        "last_publisher",
    )


def check_library_content(catalog: Catalog) -> DataFrame:
    """Flag courses that have no library content, or a library item with a blank id."""
    courses = materialize(get_scoped_course_ids(catalog))
    is_library_item = F.isnotnull("item_rows")
    content_summary = (
        lookup_join(
            count_placements(catalog.assignments, courses),
            build_library_index(catalog),
            "content_id",
            "left",
        )
        .groupBy("channel_id")
        .agg(
            F.count_if(is_library_item).alias("library_items"),
            F.count_if(~is_library_item).alias("other_items"),
            F.max(flag(is_library_item & is_blank("content_id"))).alias(
                "blank_content_id"
            ),
        )
    )
    return evidence.with_evidence(courses, content_summary).select(
        "channel_id",
        "library_items",
        "other_items",
        _original_flag(catalog, rules.no_library_content),
        "blank_content_id",
    )


def check_shared_content(catalog: Catalog) -> DataFrame:
    """Flag courses that reuse library content, under both the original and repaired rules."""
    courses = materialize(get_scoped_course_ids(catalog))
    course_items = get_course_library_items(catalog, courses)
    return evidence.with_evidence(
        courses,
        evidence.summarize_content(course_items),
        evidence.summarize_sharing(course_items),
    ).select(
        "channel_id",
        _original_flag(catalog, rules.shares_content),
        evidence.shared_items().alias("shared_items"),
        _repaired(catalog, rules.shares_content),
    )


def check_descriptions(catalog: Catalog) -> DataFrame:
    """Validate each description's field count, under both the original and repaired rules."""
    return _get_course_details(catalog, "description").select(
        "channel_id",
        count_token("description", "|").alias("pipe_count"),
        _original_flag(catalog, rules.bad_description),
        _repaired(catalog, rules.bad_description),
    )


def check_durations(catalog: Catalog) -> DataFrame:
    """Validate the ``HH:MM`` duration format, under both the lenient original rule and the strict repaired rule."""
    return _get_course_details(catalog, "duration").select(
        "channel_id",
        "duration",
        _original_flag(catalog, rules.bad_duration),
        minutes_of("duration").alias("duration_minutes"),
        _repaired(catalog, rules.bad_duration),
    )


def check_segments(catalog: Catalog) -> DataFrame:
    """Check whether each course is visible to exactly the required audience segments."""
    return _get_course_details(catalog, "segments").select(
        "channel_id",
        _original_flag(catalog, rules.bad_segments),
        rules.absent_segments(catalog.settings).alias("absent_segments"),
        rules.extra_entries(catalog.settings).alias("extra_entries"),
        _repaired(catalog, rules.bad_segments),
    )


def cover_check(catalog: Catalog) -> DataFrame:
    """Flag courses without a cover image."""
    return _get_course_details(catalog, "icon_href").select(
        "channel_id", _original_flag(catalog, rules.no_cover)
    )


def check_duplicate_names(catalog: Catalog) -> DataFrame:
    """Flag duplicate names among in-scope courses, under both the original and repaired rules."""
    courses = materialize(get_scoped_course_identities(catalog))
    names = evidence.get_names_by_external_id(
        catalog, get_course_rows(catalog), courses
    )
    return evidence.with_same_name_count(
        catalog, evidence.with_later_duplicate_name_flag(courses, names), courses
    ).select(
        "channel_id",
        _original_flag(catalog, rules.duplicate_name),
        "same_name_courses",
        _repaired(catalog, rules.duplicate_name),
    )


def check_stale_tests(catalog: Catalog) -> DataFrame:
    """Flag test courses that exceed the maximum age as of the audit date."""
    courses = get_course_identities(catalog).join(
        get_channel_details(catalog, "created_on"), "channel_id"
    )
    return courses.select(
        "channel_id",
        age_in_days("created_on", catalog.settings.audit_date).alias("age_days"),
        _original_flag(catalog, rules.stale_test_course),
    )


def get_library_last_publisher(catalog: Catalog) -> DataFrame:
    """Return the library's last publisher as the single contact for all courses with unpublished content."""
    items = library_items(catalog)
    last_publisher = get_publications(catalog, items).agg(
        F.min("publication")["publisher_name"]
    )
    drafts = (
        items.filter(is_unpublished() & ~is_blank("publisher_username"))
        .select("content_id")
        .distinct()
    )
    draft_counts = (
        lookup_join(catalog.assignments, drafts, "content_id", "left_semi")
        .groupBy("channel_id")
        .agg(F.count("*").alias("draft_rows"))
    )
    needs_contact = F.col("draft_rows") > 0
    return evidence.with_evidence(get_scoped_course_ids(catalog), draft_counts).select(
        "channel_id",
        flag(needs_contact).alias("needs_contact"),
        F.when(needs_contact, last_publisher.scalar()).alias("contact_name"),
    )


def _get_course_details(catalog: Catalog, last_column: str) -> DataFrame:
    return get_channel_details(catalog, last_column).join(
        get_course_ids(catalog), "channel_id"
    )


def _original_flag(catalog: Catalog, rule: rules.Rule) -> Column:
    return rules.build_rule_flag(rule, catalog.settings)


def _repaired(catalog: Catalog, rule: rules.Rule) -> Column:
    return rules.build_rule_flag(rule, catalog.settings, rules.Mode.REPAIRED).alias(
        f"{rule.__name__}_repaired"
    )
