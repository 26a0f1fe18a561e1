"""Curation rules, expressed as predicates on a course's profile and evidence columns.

The legacy versions of five rules do not check what their names describe. They are kept so that
audits stay comparable over time, and each has a repaired version that implements the intended check.
"""

from __future__ import annotations

from collections.abc import Callable
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from courselens.functions.lists import split_and_normalize
from courselens.functions.parsing import age_in_days, looks_like_duration, minutes_of
from courselens.functions.text import (
    contains,
    count_token,
    flag,
    is_missing,
    length_lost_without,
)
from courselens.plans.evidence import shared_items
from courselens.settings import Settings


class Mode(StrEnum):
    """Whether to apply the legacy or the repaired version of the five defective rules."""

    AS_WRITTEN = "as_written"
    REPAIRED = "repaired"


Rule = Callable[[Settings, Mode], Column]


def has_certificate(settings: Settings, mode: Mode) -> Column:
    """Check whether a certificate references the course."""
    return F.col("certificate_rows") > 0


def has_survey(settings: Settings, mode: Mode) -> Column:
    """Check whether the course contains a closing survey."""
    return F.col("survey_rows") > 0


def survey_not_cloned(settings: Settings, mode: Mode) -> Column:
    """Check whether the course uses a survey template directly instead of a clone."""
    return F.col("template_rows") > 0


def has_unpublished(settings: Settings, mode: Mode) -> Column:
    """Check whether the course contains an unpublished library item."""
    return F.col("unpublished_items") > 0


def shares_content(settings: Settings, mode: Mode) -> Column:
    """Check whether the course shares a library item with another of the team's courses.

    ``AS_WRITTEN`` exempts the course with the highest id for each item and flags items repeated within a course.
    """
    if mode == Mode.REPAIRED:
        return shared_items() > 0
    return (F.col("library_items") > F.col("last_held_items")) | (
        F.col("repeated_items") > 0
    )


def no_library_content(settings: Settings, mode: Mode) -> Column:
    """Check whether the course has no library items."""
    return F.col("library_items") == 0


def bad_description(settings: Settings, mode: Mode) -> Column:
    """Check whether the description has the wrong number of pipe delimiters.

    ``AS_WRITTEN`` counts spaces before a trailing pipe as pipes and accepts a null description.
    """
    if mode == Mode.REPAIRED:
        return ~count_token("description", "|").eqNullSafe(settings.description_pipes)
    return length_lost_without("description", "|") != settings.description_pipes


def bad_duration(settings: Settings, mode: Mode) -> Column:
    """Check whether the duration is not ``HH:MM``. ``AS_WRITTEN`` accepts any two number-like parts around a colon."""
    if mode == Mode.REPAIRED:
        return F.isnull(minutes_of("duration"))
    return F.isnull("duration") | ~looks_like_duration("duration")


def bad_segments(settings: Settings, mode: Mode) -> Column:
    """Check whether the audience differs from the required segments.

    ``AS_WRITTEN`` rejects every segment list, so only courses with a null list pass.
    """
    if mode == Mode.REPAIRED:
        return absent_segments(settings) + extra_entries(settings) > 0
    return F.isnotnull("segments")


def no_cover(settings: Settings, mode: Mode) -> Column:
    """Check whether the course has no cover image."""
    return is_missing("icon_href")


def duplicate_name(settings: Settings, mode: Mode) -> Column:
    """Check whether another of the team's courses has the same name.

    ``AS_WRITTEN`` exempts the duplicate with the highest external id, including ties.
    """
    if mode == Mode.REPAIRED:
        return F.col("same_name_courses") > 1
    return F.col("has_later_namesake")


def stale_test_course(settings: Settings, mode: Mode) -> Column:
    """Check whether the course has the test marker in its name and is older than ``stale_after_days``."""
    is_stale = (
        age_in_days("created_on", settings.audit_date) > settings.stale_after_days
    )
    return contains("course_name", settings.test_marker) & is_stale


# Listed in audit column order.
AUDIT_RULES: tuple[Rule, ...] = (
    has_certificate,
    has_survey,
    survey_not_cloned,
    has_unpublished,
    shares_content,
    no_library_content,
    bad_description,
    bad_duration,
    bad_segments,
    no_cover,
    duplicate_name,
    stale_test_course,
)

# These rules are violated when their condition is not met; all others are violated when it is met.
REQUIREMENTS: tuple[Rule, ...] = (has_certificate, has_survey)


def build_rule_flag(
    rule: Rule, settings: Settings, mode: Mode = Mode.AS_WRITTEN
) -> Column:
    """Return the rule as a non-null 0/1 column named after the rule."""
    return flag(rule(settings, Mode(mode))).alias(rule.__name__)


def absent_segments(settings: Settings) -> Column:
    """Count the required segments missing from the course's segment list."""
    return len(_get_required_segments(settings)) - _matched_segment_count(settings)


def extra_entries(settings: Settings) -> Column:
    """Count the unexpected, duplicate or empty entries in the course's segment list."""
    return F.size(_segment_entries()) - _matched_segment_count(settings)


def _get_required_segments(settings: Settings) -> list[str]:
    return sorted({segment.lower() for segment in settings.required_segments})


def _segment_entries() -> Column:
    return F.coalesce(split_and_normalize("segments", ","), F.array())


def _matched_segment_count(settings: Settings) -> Column:
    return F.size(
        F.array_intersect(_segment_entries(), F.lit(_get_required_segments(settings)))
    )
