"""Build the two curation outputs for in-scope courses: the content listing and the rule audit."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.operators.key_sets import KeySet, observe_row_count
from courselens.plans import evidence
from courselens.plans.library import join_library, is_survey, is_survey_template
from courselens.plans.listing import list_content
from courselens.plans.profiles import (
    PROFILE_COLUMNS,
    get_channel_details,
    get_course_headers,
    extract_course_identities,
    with_details,
)
from courselens.plans.rules import AUDIT_RULES, Mode, build_rule_flag, has_unpublished
from courselens.sources.catalog import Catalog
from courselens.storage.scratch import materialize_all


@dataclass(frozen=True)
class Curation:
    """Profiles and library items of in-scope courses, computed once and shared by downstream queries.

    The placements are scanned twice: once for channel attributes and once for content.
    """

    catalog: Catalog
    headers: DataFrame
    courses: DataFrame
    details: DataFrame
    held: DataFrame
    surveys: DataFrame

    @classmethod
    def of(cls, catalog: Catalog) -> Curation:
        catalog.open_all()
        details, count_observation = observe_row_count(get_channel_details(catalog))
        headers, details = materialize_all(get_course_headers(catalog), details)
        scoped_ids = details.select("channel_id")
        scoped_course_keys = KeySet(
            scoped_ids.join(headers, "channel_id", "left_semi"),
            count_observation.get["size"],
        )
        courses, contents = materialize_all(
            extract_course_identities(headers).join(
                scoped_ids, "channel_id", "left_semi"
            ),
            _get_library_items_and_surveys(catalog, scoped_course_keys),
        )
        surveys = (
            contents.filter(F.col("survey_rows") > 0)
            .groupBy("channel_id")
            .agg(
                F.sum("survey_rows").alias("survey_rows"),
                F.sum(F.when(is_survey_template(catalog), F.col("survey_rows"))).alias(
                    "template_rows"
                ),
            )
        )
        return cls(
            catalog,
            headers,
            courses,
            details,
            contents.filter(F.isnotnull("placements")),
            surveys,
        )

    def content_listing(self) -> DataFrame:
        """Return one row per library placement in a course; a course with none still gets one row."""
        return list_content(self.courses, self.held)

    def audit(self, mode: Mode = Mode.AS_WRITTEN) -> DataFrame:
        """Return one row per course with its profile, a flag per rule, and the contact for its drafts."""
        profile_columns = [name for name in PROFILE_COLUMNS if name != "icon_href"]
        audit_columns = [
            build_rule_flag(rule, self.catalog.settings, mode) for rule in AUDIT_RULES
        ]
        audit_columns.insert(AUDIT_RULES.index(has_unpublished) + 1, "last_publisher")
        return self.evidence([mode]).select(*profile_columns, *audit_columns)

    def evidence(self, modes: Collection[Mode]) -> DataFrame:
        """Return the course profiles with every column the rules need in the given ``modes``."""
        courses = self.courses
        if Mode.AS_WRITTEN in modes:
            names = evidence.get_names_by_external_id(
                self.catalog, self.headers, self.courses
            )
            courses = evidence.with_later_duplicate_name_flag(courses, names)
        if Mode.REPAIRED in modes:
            courses = evidence.with_same_name_count(self.catalog, courses, self.courses)
        return evidence.with_evidence(
            with_details(self.catalog, courses, self.details),
            evidence.summarize_certificates(self.catalog),
            self.surveys,
            evidence.summarize_content(self.held),
            evidence.summarize_sharing(self.held),
        )


def course_audit(catalog: Catalog, mode: Mode = Mode.AS_WRITTEN) -> DataFrame:
    """Evaluate every curation rule for each in-scope course."""
    return Curation.of(catalog).audit(mode)


def _get_library_items_and_surveys(catalog: Catalog, course_keys: KeySet) -> DataFrame:
    """Return the given courses' library items with their ``survey_rows``, plus surveys from outside the library."""
    placements = catalog.assignments.select(
        "channel_id", "content_id", is_survey(catalog).alias("is_survey")
    )
    placement_counts = (
        course_keys.matching(placements)
        .groupBy("channel_id", "content_id")
        .agg(
            F.count("*").alias("placed_rows"),
            F.count_if("is_survey").alias("survey_rows"),
        )
    )
    return join_library(catalog, placement_counts, "left").filter(
        F.isnotnull("placements") | (F.col("survey_rows") > 0)
    )
